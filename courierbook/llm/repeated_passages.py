"""Remove passages that occur more than once, found by sorting suffixes.

A passage is ``LENGTH`` bytes that also start somewhere else, in the same text or
another. Sorting the suffixes at every byte of a large corpus would cost many
times its size, so only suffixes at anchors are sorted. The anchor of a window of
``LENGTH`` bytes is where the smallest hash of its ``GRAM``-byte pieces lies; two
equal windows have it at the same place. So

1. anchors are listed with their hash, and those whose hash is unique are done;
2. equal surroundings of equal anchors are collapsed to one, with their number;
3. what is left is sorted by the bytes after the anchor and by the bytes before it (read backwards), with
   deep-shallow sorting. Neighbours' common lengths tell which surroundings agree over any stretch, and so
   which windows around the anchor occur more than once;
4. those windows are cut out of every text that has them.

Anchors with more than ``most_surroundings`` different surroundings are not sorted
in one place: their windows are counted one by one, spread over all tasks.

A null text is empty and nothing is removed from it. Repeated rows are copies of each other, so all
their passages go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from courierbook.llm.common import map_rows, read_table, slices, stage, whole_text
from courierbook.llm.suffix_sorting import sort_strings

LENGTH, GRAM = 200, 48
BEFORE = LENGTH - GRAM  # bytes before an anchor that a window with it can reach
CHUNK = 1 << 19
ROW = ["doc_key", "text_key"]
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _widen(values: np.ndarray, width: int, join) -> tuple[dict[int, np.ndarray], int]:
    """Combine ``width`` neighbours starting at each place, by doubling the span; ``join`` gets both halves."""
    spans, size = {1: values}, 1
    while 2 * size <= width:
        half = spans[size]
        spans[2 * size] = join(half[:-size], half[size:])
        size *= 2
    return spans, size


def _extreme(values: np.ndarray, width: int, choose) -> np.ndarray:
    spans, size = _widen(values, width, choose)
    rest = width - size
    return choose(spans[size][:len(values) - width + 1], spans[size][rest:rest + len(values) - width + 1])


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    def join(a, b):
        mixed = a * MULTIPLIER + b
        mixed ^= mixed >> np.uint64(29)
        return mixed * np.uint64(0xBF58476D1CE4E5B9)

    spans, _ = _widen(data.astype(np.uint64) + np.uint64(1), GRAM, join)
    n = len(data) - GRAM + 1
    return join(spans[32][:n], spans[16][32:32 + n]) | np.uint64(1)


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors in texts that lie one after another and end at ``ends``."""
    places, hashes = [], []
    for low in range(0, len(data) - LENGTH + 1, CHUNK):
        piece = data[low:low + CHUNK + LENGTH - 1]
        grams = _gram_hashes(piece)
        least = _extreme(grams, BEFORE + 1, np.minimum)  # of each window
        starts = np.arange(low, low + len(least))
        least[starts + LENGTH > ends[np.searchsorted(ends, starts, side="right")]] = 0  # runs into the next text
        around = _extreme(np.r_[np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)], BEFORE + 1, np.maximum)
        found = np.flatnonzero(around == grams)
        places.append(found + low)
        hashes.append(grams[found])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, hashes = np.concatenate(places), np.concatenate(hashes)
    places, first = np.unique(places, return_index=True)  # chunks overlap
    return places, hashes[first]


def list_anchors(documents: DataFrame) -> DataFrame:
    """(gram, surroundings, doc_key, text_key, at) for each anchor."""
    def run(batches):
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for part in slices(batch, 2 * CHUNK):
                texts = [t.encode("utf-8", "replace") for t in part.column("text").to_pylist()]
                data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
                places, hashes = anchors(np.frombuffer(data, np.uint8), ends)
                owner = np.searchsorted(ends, places, side="right")
                first = np.r_[0, ends][owner]
                low, high = np.maximum(places - BEFORE, first), np.minimum(places + LENGTH, ends[owner])
                around = np.array([digest(data[a:b], c) for a, b, c in zip(
                    low.tolist(), high.tolist(), (places - low).tolist())], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64)),
                     *(part.column(k).take(pa.array(owner)) for k in ROW), pa.array(places - first)],
                    names=["gram", "surroundings", *ROW, "at"])

    return documents.select("text", *ROW).mapInArrow(
        run, "gram bigint, surroundings bigint, doc_key bigint, text_key bigint, at bigint")


def repeated_windows(before: list[bytes], after: list[bytes], copies: np.ndarray) -> np.ndarray:
    """Which windows around each anchor occur more than once: a row per anchor, a column per byte before it."""
    count = len(before)
    left_size, right_size = (np.array([len(s) for s in side]) for side in (before, after))
    left = np.frombuffer(b"".join(s[::-1].ljust(BEFORE, b"\0") for s in before), np.uint8).reshape(count, -1)
    right = np.frombuffer(b"".join(s.ljust(LENGTH, b"\0") for s in after), np.uint8).reshape(count, -1)
    (left_order, left_match), (right_order, right_match) = sort_strings(left), sort_strings(right)
    left_class, right_class = np.empty(count, np.int64), np.empty(count, np.int64)
    repeated = np.zeros((count, BEFORE + 1), dtype=bool)
    for reach in range(BEFORE + 1):
        left_class[left_order] = np.cumsum(left_match < reach)
        right_class[right_order] = np.cumsum(right_match < LENGTH - reach)
        inside = np.flatnonzero((left_size >= reach) & (right_size >= LENGTH - reach))
        _, which = np.unique(left_class[inside] * (count + 1) + right_class[inside], return_inverse=True)
        repeated[inside, reach] = np.bincount(which, weights=copies[inside])[which] > 1
    return repeated


def _window_runs(grams, surroundings, repeated: np.ndarray) -> pa.RecordBatch:
    """Stretches covered by repeated windows, as (low, high) relative to the anchor."""
    edges = np.diff(np.pad(repeated.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    (who, nearest), (_, beyond) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return pa.RecordBatch.from_arrays(
        [pa.array(grams[who]), pa.array(surroundings[who]), pa.array(1 - beyond), pa.array(LENGTH - nearest)],
        names=["gram", "surroundings", "low", "high"])


def _sort_groups(batches, block: int = 8_000):
    """Handle rows sorted by gram in blocks of whole groups."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        repeated = repeated_windows(*(table.column(c).to_pylist() for c in ("before", "after")),
                                    table.column("copies").to_numpy())
        return _window_runs(table.column("gram").to_numpy(), table.column("surroundings").to_numpy(), repeated)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, block):
            held.append(batch.slice(start, block))
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            last = int(np.searchsorted(grams, grams[-1]))
            if last >= block:
                yield solve(table.slice(0, last))
                held = table.slice(last).combine_chunks().to_batches()
    if held:
        yield solve(pa.Table.from_batches(held))


def _window_digests(rows: dict) -> list:
    """A digest of every window around an anchor, for anchors with too many surroundings to sort."""
    return [[[xxhash.xxh3_64_intdigest(text[start:start + LENGTH], len(before) - start) - (1 << 63)
              for start in range(len(text) - LENGTH + 1)]
             for before, text in ((b, b + a) for b, a in zip(rows["before"], rows["after"]))]]


def find_repeats(documents: DataFrame, most_surroundings: int = 50_000) -> DataFrame:
    """(doc_key, text_key, stretches) with the byte ranges that repeated passages cover in each text."""
    listed = list_anchors(documents)
    # Staged, so that the join reads both sides from plain shuffles and can split a frequent hash.
    again = stage(listed.groupBy("gram").count().where("count > 1").select("gram"), "repeated_hashes")
    listed = stage(listed.join(again, "gram", "left_semi"), "anchors")
    around = listed.groupBy("gram", "surroundings").agg(
        F.count("*").alias("copies"), F.min(F.struct(*ROW, "at")).alias("sample"))
    around = around.join(around.groupBy("gram").agg(F.count("*").alias("group_size")), "gram")
    wanted = around.groupBy(*[F.col(f"sample.{k}").alias(k) for k in ROW]).agg(F.collect_list(F.struct(
        "gram", "surroundings", "copies", "group_size", F.col("sample.at").alias("at"))).alias("wanted"))

    def cut(batches):
        for batch in batches:
            for part in slices(batch, 2 * CHUNK):
                out = {k: [] for k in ("gram", "surroundings", "copies", "group_size", "before", "after")}
                for text, items in zip(part.column("text").to_pylist(), part.column("wanted").to_pylist()):
                    data = text.encode("utf-8", "replace")
                    for item in items:
                        at = item.pop("at")
                        for k, v in (item | {"before": data[max(0, at - BEFORE):at], "after": data[at:at + LENGTH]}).items():
                            out[k].append(v)
                yield pa.RecordBatch.from_pydict(out)

    pieces = documents.join(wanted.dropDuplicates(ROW), ROW).select("text", "wanted").mapInArrow(
        cut, "gram bigint, surroundings bigint, copies bigint, group_size bigint, before binary, after binary")
    pieces = stage(pieces.dropDuplicates(["gram", "surroundings"]), "surroundings")
    runs = (pieces.where(F.col("group_size") <= most_surroundings).repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(_sort_groups, "gram bigint, surroundings bigint, low bigint, high bigint"))
    windows = map_rows(pieces.where(F.col("group_size") > most_surroundings), lambda: _window_digests,
                       "windows array<bigint>", keep=["gram", "surroundings", "copies", "before"]).select(
        "gram", "surroundings", "copies", F.length("before").alias("size"), F.posexplode("windows").alias("i", "window"))
    frequent = windows.groupBy("gram", "window").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    more = windows.join(frequent, ["gram", "window"], "left_semi").select(
        "gram", "surroundings", (F.col("i") - F.col("size")).cast("bigint").alias("low"),
        (F.col("i") - F.col("size") + LENGTH).cast("bigint").alias("high"))
    return listed.join(runs.unionByName(more), ["gram", "surroundings"]).groupBy(*ROW).agg(F.collect_set(F.struct(
        (F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high")).alias("end"))).alias("stretches"))


def remove_repeats(documents: DataFrame, most_surroundings: int = 50_000) -> DataFrame:
    """Add ``n_bytes``, ``removed`` (merged byte ranges) and ``kept`` (the bytes that stay) to the documents."""
    keyed = documents.withColumn("text", whole_text()).withColumn(
        "doc_key", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1))).withColumn("text_key", F.xxhash64("text"))
    found = keyed.join(find_repeats(keyed, most_surroundings), ROW, "left")

    def cut(rows):
        sizes, removed, kept = [], [], []
        for text, stretches in zip(rows["text"], rows["stretches"]):
            data, merged = text.encode("utf-8", "replace"), []
            for start, end in sorted((s["start"], s["end"]) for s in stretches or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            borders = [0, *(x for m in merged for x in m), len(data)]
            sizes.append(len(data))
            removed.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
        return sizes, removed, kept

    return map_rows(found, lambda: cut, "n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary",
                    keep=documents.columns)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of the bytes that stay."""
    cut = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r.end - r.start).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
