"""Keep or drop texts by statistics of their words and lines.

Two fixed rules drop texts of fewer than 50 words and texts of which more than
half the words lie in repeated runs of three. The rest is judged by boosted trees
over the statistics, learnt from labelled texts. More symbols, repeated lines or
repeated words can only count against a text, however the trees were fitted.

A null text has no words and is dropped by the first rule; equal texts are
treated alike.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from courierbook.llm.boosted_trees import BoostedTrees, fit_trees
from courierbook.llm.common import map_rows, read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: What the trees see, and whether a larger value may only raise (1) or lower (-1) the result.
FEATURES = {"n_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
            "distinct_words": 0, "capitals": 0, "exclamations": 0, "words_per_line": 0}


def text_statistics(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """Counts (words, their characters, symbols, repeated lines, words in repeated runs) and the trees' features."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()  # at ASCII white space only
    n = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated_lines = len(lines) - len(set(lines))
    runs = list(zip(words, words[1:], words[2:]))
    repeated_words = 0
    if len(set(runs)) < len(runs):
        counts = Counter(runs)
        repeated = np.fromiter((counts[r] > 1 for r in runs), dtype=bool, count=len(runs))
        covered = np.zeros(n, dtype=bool)
        for shift in range(3):
            covered[shift:shift + len(runs)] |= repeated
        repeated_words = int(covered.sum())
    m, capitals = max(n, 1), sum(map(bytes.isupper, words))
    features = (n, word_chars / m, symbols / m, repeated_lines / max(len(lines), 1), repeated_words / m,
                len(set(words)) / m, capitals / m, text.count("!") / m, n / max(len(lines), 1))
    return (n, word_chars, symbols, repeated_lines, repeated_words), features


def fit_rules(documents: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> BoostedTrees:
    """Fit the trees on labelled documents (doc_id, quality 0 or 1).

    At most ``most_rows`` labelled documents, taken by the hash of their id, are
    measured; only their features come to the driver.
    """
    chosen = {r.doc_id: r.quality for r in labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows).collect()}
    measured = map_rows(documents.select("doc_id", "text").where(F.col("doc_id").isin(list(chosen))),
                        lambda: lambda rows: [[text_statistics(t)[1] for t in rows["text"]]],
                        "features array<double>", keep=["doc_id"]).collect() if chosen else []
    measured.sort(key=lambda r: (r.doc_id, r.features))
    x = np.array([r.features for r in measured]).reshape(-1, len(FEATURES))
    return fit_trees(x, np.array([chosen[r.doc_id] for r in measured], dtype=float), list(FEATURES.values()))


def apply_rules(documents: DataFrame, trees: BoostedTrees, least: float = 0.3) -> DataFrame:
    """Add the counts, ``quality`` (0 to 1), ``base_failed`` and ``kept`` to the documents."""
    def judge(rows):
        counts, features = zip(*map(text_statistics, rows["text"]))
        quality = trees.probability(np.array(features))
        failed = [n < 50 or 100 * repeated > 50 * n for n, _, _, _, repeated in counts]
        return [*zip(*counts), quality, failed, [not f and q >= least for f, q in zip(failed, quality.tolist())]]

    return map_rows(documents, lambda: judge,
                    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                    "quality double, base_failed boolean, kept boolean", keep=documents.columns)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = apply_rules(documents, fit_rules(documents, read_table(spark, sf_dir, "labels")))
    return judged.select(*[c for c in judged.columns if c not in ("text", "quality")], "quality")
