"""Ranked search for the words of many short texts in all documents.

Each task holds the posting lists of a run of documents. A list is cut into
blocks of similar documents, and a block's summary has, for every word, the
highest weight that any of its documents gives it. The summed summary of a
search's words is a bound on all scores in the block: only if it is below the
score of the present k-th best document is the block skipped. The result is
therefore exact. Lists come in the order of their highest weights, and the search
ends when the lists left can't lift an unseen document into the best k.

A word is a run of letters, digits and signs beyond ASCII, with A-Z in lower case.
Rare words weigh more, and repeated ones count less each time, less so in long
documents. All scores are whole numbers, so that every engine gets the same ones.

Null and empty texts have no words; such documents are never found and such items
find nothing. Items that repeat both id and text are one item. Documents are rows:
those that share an id are ranked separately. Equal scores are ordered by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from courierbook.llm.common import map_rows, read_table, runs, stage, whole_text
from courierbook.llm.decontamination import words_of

#: About so many documents of a posting list make a block.
BLOCK = 64
#: A final ranking is drawn from groups of this many tasks' rankings first.
MERGED_TOGETHER = 256


class BestRows:
    """The ``k`` best (score, id) so far; ``least`` is the score that a new row needs."""

    def __init__(self, k: int):
        self.k, self.least, self.rows = k, 1, []

    def add(self, scores: np.ndarray, ids: list) -> None:
        self.rows += [(-score, doc_id is not None, doc_id) for score, doc_id in zip(scores.tolist(), ids)]
        self.rows = sorted(self.rows, key=lambda r: r if r[1] else r[:2])[:self.k]
        if len(self.rows) == self.k:
            self.least = -self.rows[-1][0]


class BlockedPostings:
    """Posting lists of some documents, whose words and weights stand one after another from ``starts`` on.

    The documents must be in the order of their ids. Lists are cut into blocks when a search first needs them.
    """

    def __init__(self, ids: list, starts: np.ndarray, words: np.ndarray, weights: np.ndarray, n_words: int):
        self.ids, self.starts, self.words, self.weights, self.n_words = ids, starts, words, weights, n_words
        self.lengths = np.diff(starts)
        order = np.argsort(words, kind="stable")
        self.documents = np.repeat(np.arange(len(ids)), self.lengths)[order]
        self.list_starts = np.searchsorted(words[order], np.arange(n_words + 1))
        self.highest = np.zeros(n_words, dtype=np.int64)
        np.maximum.at(self.highest, words, weights)
        self.sketches = self._sketches()
        self.lists: dict[int, tuple] = {}

    def _sketches(self, size: int = 64) -> np.ndarray:
        """Short vectors whose products are near those of the documents' whole vectors."""
        signs = np.random.default_rng(0).choice(np.array([-1, 1], dtype=np.float32), (self.n_words, size))
        sums = np.zeros((len(self.ids), size), dtype=np.float32)
        for i in range(0, len(self.ids), 500):
            starts = self.starts[i:i + 501]
            own = slice(starts[0], starts[-1])
            sums[i:i + 500] = np.add.reduceat(signs[self.words[own]] * self.weights[own, None].astype(np.float32),
                                              starts[:-1] - starts[0])
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)

    def blocks(self, word: int) -> tuple:
        """A word's documents by block, the blocks' starts, and the summaries' words, weights and starts."""
        if word not in self.lists:
            documents = self.documents[self.list_starts[word]:self.list_starts[word + 1]]
            leaders = self.sketches[documents[::BLOCK]]
            nearest = (self.sketches[documents] @ leaders.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            documents, nearest = documents[order], nearest[order]
            starts = np.flatnonzero(np.r_[True, nearest[1:] != nearest[:-1]])
            lengths = self.lengths[documents]
            at = runs(self.starts[documents], lengths)
            entries = np.repeat(nearest, lengths) * self.n_words + self.words[at]
            order = np.argsort(entries)
            entries = entries[order]
            firsts = np.flatnonzero(np.r_[True, entries[1:] != entries[:-1]])
            highest = np.maximum.reduceat(self.weights[at][order], firsts)
            block, words = np.divmod(entries[firsts], self.n_words)
            self.lists[word] = (documents, np.r_[starts, len(documents)], words, highest,
                                np.flatnonzero(np.r_[True, block[1:] != block[:-1]]))
        return self.lists[word]

    def search(self, words: np.ndarray, best: BestRows) -> None:
        """Add the documents that belong to the best for these words."""
        wanted, seen = np.zeros(self.n_words, dtype=np.int64), np.zeros(len(self.ids), dtype=bool)
        wanted[words] = 1
        words = words[np.argsort(-self.highest[words], kind="stable")]
        for word, reachable in zip(words.tolist(), np.cumsum(self.highest[words][::-1])[::-1].tolist()):
            if reachable < best.least:
                return
            documents, starts, summary_words, highest, summary_starts = self.blocks(word)
            bounds = np.add.reduceat(highest * wanted[summary_words], summary_starts)
            order = np.argsort(-bounds, kind="stable")
            for at in range(0, len(order), 4):
                chosen = order[at:at + 4]
                chosen = chosen[bounds[chosen] >= best.least]
                if not len(chosen):
                    break
                found = documents[runs(starts[chosen], starts[chosen + 1] - starts[chosen])]
                self._score(found[~seen[found]], wanted, best)
                seen[found] = True

    def _score(self, documents: np.ndarray, wanted: np.ndarray, best: BestRows) -> None:
        if not len(documents):
            return
        lengths = self.lengths[documents]
        at = runs(self.starts[documents], lengths)
        scores = np.add.reduceat(self.weights[at] * wanted[self.words[at]], np.cumsum(lengths) - lengths)
        good = scores >= best.least
        documents, scores = documents[good], scores[good]
        top = np.lexsort((documents, -scores))[:best.k]
        best.add(scores[top], [self.ids[i] for i in documents[top].tolist()])


def word_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of words, and how often it has which words of the vocabulary (by their numbers)."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        numbers = shared.value

        def count(rows):
            totals, words, times = [], [], []
            for text in rows["text"]:
                own = words_of(text or "")
                found, n = np.unique([i for i in map(numbers.get, own) if i is not None], return_counts=True)
                totals.append(len(own))
                words.append(found.astype(np.int32))
                times.append(n.astype(np.int32))
            return totals, words, times
        return count

    return map_rows(documents.select("doc_id", "text"), prepare, "n_words bigint, words array<int>, times array<int>",
                    keep=["doc_id"])


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 1_000_000) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    The items come in blocks of about ``block_chars`` characters; all documents are searched for one block at a time.
    """
    found = [_rank_for_block(documents, block, items.schema["item_id"], k)
             for block in _item_blocks(items.select("item_id", whole_text().alias("text")).distinct(), block_chars)]
    best = reduce(DataFrame.unionAll, found)
    by_score = [F.desc("score"), F.asc("doc_id")]
    for group in (["item", "tasks"], ["item"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*by_score))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    block, size, number = [], 0, 0
    for row in items.toLocalIterator():
        block.append((number, row.item_id, sorted(set(words_of(row.text)))))
        size, number = size + len(row.text), number + 1
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def _rank_for_block(documents: DataFrame, block: list[tuple], item_id: StructField, k: int) -> DataFrame:
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, _, words in block for w in words}))}
    counted = stage(word_counts(documents, vocabulary), "word-counts")
    totals = counted.agg(F.count(F.when(F.col("n_words") > 0, 1)).alias("n"), F.sum("n_words").alias("words")).first()
    holding = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    rarity = np.array([math.floor(1000 * math.log((2 * totals.n + 2) / (2 * holding.get(i, 0) + 1)))
                       for i in range(len(vocabulary))], dtype=np.int64)
    searches = [(number, name, np.array([vocabulary[w] for w in words], dtype=np.int64)) for number, name, words in block]
    shared = documents.sparkSession.sparkContext.broadcast((rarity, searches, totals.n, totals.words))
    result = StructType([StructField("item", LongType()), item_id, documents.schema["doc_id"],
                         StructField("score", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, searches, n_documents, n_words = shared.value
        best = [BestRows(k) for _ in searches]
        for batch in batches:
            postings = _postings(batch, rarity, n_documents, n_words)
            if postings is not None:
                for (_, _, words), own in zip(searches, best):
                    if len(words):
                        postings.search(words, own)
        rows = [(number, name, doc_id, -score) for (number, name, _), own in zip(searches, best)
                for score, _, doc_id in own.rows]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), arrow_types)],
                                             names=result.names)

    arrow_types = [f.type for f in to_arrow_schema(result)]
    return counted.where(F.size("words") > 0).mapInArrow(run, result).withColumn(
        "tasks", F.floor(F.spark_partition_id() / MERGED_TOGETHER))


def _postings(batch: pa.RecordBatch, rarity: np.ndarray, n_documents: int, n_words: int) -> BlockedPostings | None:
    if batch.num_rows == 0:
        return None
    ids = batch.column("doc_id").to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] if ids[i] is not None else 0))
    batch = batch.take(pa.array(order))
    words, times = batch.column("words"), batch.column("times")
    starts = np.r_[0, np.cumsum([len(w) for w in words])]
    own, times = words.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
    damping = np.array([10 + 90 * n * n_documents // n_words for n in batch.column("n_words").to_pylist()], dtype=np.int64)
    weights = rarity[own] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(damping, np.diff(starts))))
    return BlockedPostings([ids[i] for i in order], starts, own, weights, len(rarity))


def benchmark_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
