"""Text quality from how well a text compresses against good and against bad examples.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is cut into short pieces, each piece is compressed
with either dictionary, and the sizes are summed over the whole text: a good
text becomes smaller with the good dictionary. The difference, divided by the
larger size, is turned into a probability by a logistic curve fitted on labelled
texts that the dictionaries have not seen. Very repetitive texts shrink to
almost nothing with either dictionary, so the curve also sees how far a text
shrank.

A null or empty text has no size and gets the score of a text without evidence.
Equal texts get equal scores. Labelled rows with a null text or label are not
learnt from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courierbook.llm.common import map_rows, read_table

#: Pieces are short, so that the dictionary, not the text itself, explains each of them.
PIECE_BYTES = 512
LEVEL = 3


@dataclass(frozen=True)
class CompressionClassifier:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from a list of texts to their scores, for use inside one task."""
        measure = _size_measure(self.good, self.bad)
        weights = np.array(self.weights)
        return lambda texts: _sigmoid(np.array([measure(t) for t in texts]).reshape(-1, 3) @ weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _size_measure(good: bytes, bad: bytes):
    compressors = []
    for content in (good or b" ", bad or b" "):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False))
    empty = len(compressors[0].compress(b""))

    def measure(text: str) -> tuple[float, float, float]:
        data = text.encode("utf-8", "replace")
        if not data:
            return 1.0, 0.0, 1.0
        sizes = [sum(len(c.compress(data[i:i + PIECE_BYTES])) - empty for i in range(0, len(data), PIECE_BYTES))
                 for c in compressors]
        return 1.0, (sizes[1] - sizes[0]) / max(*sizes, 1), min(1.0, min(sizes) / len(data))

    return measure


def fit_classifier(documents: DataFrame, labels: DataFrame, examples_per_class: int = 2000,
                   dictionary_bytes: int = 1 << 18, longest: int = 1_000_000) -> CompressionClassifier:
    """Build the dictionaries and the curve from documents with a label (doc_id, quality 0 or 1).

    At most ``examples_per_class`` documents of each label, taken by the hash of
    their id and of at most ``longest`` characters each, come to the driver; this
    is the only bounded sample. Half of them feed the dictionaries, the other
    half the curve. Without texts of both labels every text gets the share of
    good labels, or 0.5 if there are no labels.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = {}
    for label in (1, 0):
        rows = (usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(examples_per_class).collect())
        chosen |= {r.doc_id: label for r in rows}
    texts = (documents.where(F.col("doc_id").isin(list(chosen)) & (F.length("text") <= longest))
             .select("doc_id", "text").collect()) if chosen else []
    texts.sort(key=lambda r: (r.doc_id, r.text))
    by_label = {label: [r.text for r in texts if chosen[r.doc_id] == label] for label in (1, 0)}
    good, bad = by_label[1], by_label[0]
    if min(len(good), len(bad)) < 8:
        share = (len(good) + 0.5) / (len(good) + len(bad) + 1)
        return CompressionClassifier(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    dictionaries = [_dictionary(texts[::2], dictionary_bytes) for texts in (good, bad)]
    measure = _size_measure(*dictionaries)
    x = np.array([measure(t) for t in good[1::2] + bad[1::2]])
    y = np.r_[np.ones(len(good[1::2])), np.zeros(len(bad[1::2]))]
    # the classes are sampled evenly; weights restore their share among all labelled rows
    counts = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    weight = np.where(y == 1, counts[1] / max(y.sum(), 1), counts[0] / max((1 - y).sum(), 1))
    return CompressionClassifier(*dictionaries, tuple(_fit_logistic(x, y, weight / weight.mean())))


def _dictionary(texts: list[str], size: int) -> bytes:
    pieces = [data[i:i + 1024] for data in (t.encode("utf-8", "replace") for t in texts)
              for i in range(0, len(data), 1024)]
    total = sum(map(len, pieces))
    if total < 8 * size or len(pieces) < 64:  # too little to choose from: the examples themselves serve
        return b"\n".join(pieces)[-size:] or b"\n"
    return zstandard.train_dictionary(size, pieces, k=256, d=8).as_bytes()


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ w)
        gradient = x.T @ (weight * (p - y)) + ridge * w
        curvature = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_quality(documents: DataFrame, classifier: CompressionClassifier,
                  column: str = "quality_score") -> DataFrame:
    """Add a column with the score (0 to 1) of each row's text."""
    def prepare():
        scores = classifier.scorer()
        return lambda rows: [scores([text or "" for text in rows["text"]])]

    return map_rows(documents, prepare, f"{column} double", keep=documents.columns)


def in_held_out_fold(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold that is never learnt from: CRC-32 of the id's digits, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def learn_quality(spark: SparkSession, sf_dir: str) -> CompressionClassifier:
    """The classifier learnt from the labelled documents outside the held-out fold."""
    labels = (read_table(spark, sf_dir, "labels").select("doc_id", "quality")
              .where(~in_held_out_fold(F.col("doc_id"))))
    return fit_classifier(read_table(spark, sf_dir, "documents"), labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.3."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, learn_quality(spark, sf_dir))
    return scored.select(
        "doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
