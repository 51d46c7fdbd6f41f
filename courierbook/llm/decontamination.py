"""Find test-set passages in training documents with a generalised suffix automaton.

Test items are lower-cased (A to Z), cut into words and put into one automaton
that knows every run of words in any of them. A document is streamed through it
word by word; the automaton keeps the length of the longest run that ends at the
current word and occurs in an item. Where that length reaches the window (13
words), the last 13 words are a hit; an item with fewer words must occur whole.

The items are put into blocks of bounded size, one automaton each, so what a
task holds does not grow with the test set: a larger set means more blocks, and
the documents are streamed through each block in turn.

Null texts have no words; neither has an item of separators only, so it matches
nothing. Repeated items match alike, each under its own id. Items with a null id
are matched but named by no list of ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from courierbook.llm.common import map_rows, read_table, whole_text

WINDOW = 13
#: ASCII bytes that aren't letters or digits separate words; A to Z become lower case.
NORMALISE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(NORMALISE).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names: list[set[str]] = [set()]
        #: state -> (words, id) of the short items that are whole there
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        encoded = [(name, [self.words.setdefault(w, len(self.words)) for w in words]) for name, words in items if words]
        for _, ids in encoded:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        self.names = [set() for _ in self.next]
        for name, ids in encoded:
            state = 0
            for word in ids:
                state = self.next[state][word]
                above = state
                while above > 0 and name is not None and name not in self.names[above]:
                    self.names[above].add(name)
                    above = self.link[above]
            if len(ids) < window:
                self.short.setdefault(state, []).append((len(ids), name))
        self.least = min([window, *(len(ids) for _, ids in encoded)])
        #: nearest state at or above each one that holds a short item
        self.shorter = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.shorter[state] = state if state in self.short else self.shorter[self.link[state]]

    def _new(self, length: int, link: int, arrows: dict[int, int]) -> int:
        self.next.append(arrows)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the longest run of ``state`` followed by ``word``, split off if it shares one with longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs (first word, end) inside ``words`` that are hit, and the ids of the items they come from."""
        known = self.words.get
        ids = np.array([known(w, -1) for w in words], dtype=np.int64)
        edges = np.flatnonzero(np.diff(np.r_[0, ids >= 0, 0]))
        spans, found = [], set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.least:  # only runs of known words can hold a window
                self._stream(ids[start:end].tolist(), start, spans, found)
        return spans, found

    def _stream(self, ids: list[int], offset: int, spans: list, found: set) -> None:
        state = matched = 0
        for i, word in enumerate(ids, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            longest = 0
            if matched >= self.window:
                longest, window = self.window, state
                while self.length[self.link[window]] >= self.window:
                    window = self.link[window]
                found |= self.names[window]
            at = self.shorter[state]
            while at > 0:
                for size, name in self.short[at]:
                    if size <= matched:
                        longest = max(longest, size)
                        found |= {name} - {None}
                at = self.shorter[self.link[at]]
            if longest:
                start = i - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items (item_id, text) in blocks of about ``block_chars`` characters, one at a time."""
    block, size = [], 0
    for row in items.select("item_id", whole_text().alias("text")).toLocalIterator():
        block.append((None if row.item_id is None else str(row.item_id), words_of(row.text)))
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def _match_block(documents: DataFrame, block: list, window: int) -> DataFrame:
    automaton = documents.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))

    def prepare():
        def match(rows):
            counts, runs, names = [], [], []
            for text in rows["text"]:
                words = words_of(text or "")
                spans, found = automaton.value.hits(words)
                counts.append(len(words))
                runs.append([{"first": a, "end": b} for a, b in spans])
                names.append(sorted(found))
            return counts, runs, names
        return match

    return map_rows(documents, prepare, FOUND, keep=documents.columns)


FOUND = "text_words bigint, hit_runs array<struct<first:bigint,end:bigint>>, hit_items array<string>"


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW,
                       block_chars: int = 5_000_000) -> DataFrame:
    """Add ``text_words`` (their number), ``hit_runs`` (runs of hit words) and ``hit_items`` (ids of the items found).

    Columns that have these names already are replaced.

    With one block of items nothing is shuffled. With more, the rows found for
    one document are brought together by a hash of all its columns.
    """
    documents = documents.drop("text_words", "hit_runs", "hit_items")
    found = [_match_block(documents, block, window) for block in item_blocks(items, block_chars)]
    if len(found) == 1:
        return found[0]
    columns = documents.columns
    together = (reduce(DataFrame.unionAll, found)
                .groupBy(F.xxhash64(*columns).alias("row_key"), F.sha2(F.to_json(F.struct(*columns)), 256).alias("row_sha"))
                .agg(*[F.first(c).alias(c) for c in columns], F.first("text_words").alias("text_words"),
                     F.flatten(F.collect_list("hit_runs")).alias("hit_runs"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_items")))).alias("hit_items"),
                     (F.count("*") / len(found)).cast("int").alias("copies")))

    def prepare():
        def merge(rows):
            merged = [merge_runs([(r["first"], r["end"]) for r in runs]) for runs in rows["hit_runs"]]
            return [[{"first": a, "end": b} for a, b in runs] for runs in merged],
        return merge

    merged = map_rows(together, prepare, "hit_runs array<struct<first:bigint,end:bigint>>", keep=together.columns)
    return (merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*columns, "text_words", "hit_runs", "hit_items"))


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW,
                         most_words: int = 0, largest_share: float = 0.0) -> DataFrame:
    """Cut hit runs of more than ``most_words`` words out of the texts.

    A text whose hit words make up at most ``largest_share`` of it stays as it
    is, and so does a null text. Other columns are left alone.
    """
    found = find_contamination(documents, items, window)

    def prepare():
        def clean(rows):
            texts = []
            for text, count, spans in zip(rows["text"], rows["text_words"], rows["hit_runs"]):
                runs = [(r["first"], r["end"]) for r in spans]
                if text is not None and sum(b - a for a, b in runs) > largest_share * count:
                    text = _without(text, [r for r in runs if r[1] - r[0] > most_words])
                texts.append(text)
            return [texts]
        return clean

    return map_rows(found, prepare, "text string", keep=documents.columns).select(*documents.columns)


def _without(text: str, runs: list[tuple[int, int]]) -> str:
    data = text.encode("utf-8", "replace")
    plain, at, starts, ends = data.translate(NORMALISE), 0, [], []
    for word in plain.split():
        at = plain.index(word, at)
        starts.append(at)
        at += len(word)
        ends.append(at)
    kept, last = [], 0
    for first, end in runs:
        kept.append(data[last:starts[first]])
        last = ends[end - 1]
    return b"".join([*kept, data[last:]]).decode("utf-8", "replace")


def is_contaminated():
    """True if at least a twentieth of the words are hit."""
    return (n_hit_words() > 0) & (20 * n_hit_words() >= F.col("text_words"))


def n_hit_words():
    return F.aggregate("hit_runs", F.lit(0).cast("bigint"), lambda total, run: total + run.end - run.first)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from the benchmark's items, and from which."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_contamination(documents, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id", F.col("text_words").alias("n_words"), n_hit_words().alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
