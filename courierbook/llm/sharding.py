"""Deal documents into shards of near equal size by a consistent-hash ring with bounded loads.

Each shard stands at many points of a ring. A document starts at the place its
text hashes to and goes clockwise to the first shard that still has room. The
room is a little more than an equal share, so no shard grows beyond it, and when
shards are added or texts change, only few documents move. Equal texts start at
the same place and stay together until their shard is full.

Documents are not placed one by one: the ring is cut into cells, Spark sums the
sizes per cell, and whole cells are placed. A cell that holds too much, such as
one with very many copies of a text, is cut into parts by row first. What reaches
the driver is bounded by the number of cells, not by the data.

A null text has no bytes, as an empty one. Rows are told apart by their place in
the table, so repeated rows and null ids each get a slot of their own.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courierbook.llm.common import read_table, stage, whole_text
from courierbook.operators.sequence import global_index

CELL_BITS = 16
#: A cell or part with more than this share of everything is cut, or placed before the small ones.
LARGE = 1 / 20_000


class Ring:
    """Shards at ``points`` places each; ``cells`` are placed by their number on the ring."""

    def __init__(self, shards: int, points: int = 128):
        self.shards = shards
        self.places = sorted((xxhash.xxh64_intdigest(f"{shard}:{i}") >> 64 - CELL_BITS, shard)
                             for shard in range(shards) for i in range(points))

    def clockwise(self, cell: int):
        """The shards in the order in which one meets them from a cell on."""
        at, met = bisect_left(self.places, (cell, 0)), set()
        for _, shard in self.places[at:] + self.places[:at]:
            if shard not in met:
                met.add(shard)
                yield shard

    def place(self, loads: list[tuple[int, int, int]], slack: float) -> list[int]:
        """A shard for each (cell, part, load), none above an equal share by more than ``slack`` of it.

        Only what fits in no shard, such as a document larger than the room
        left, goes to the one with the least load instead.
        """
        total = sum(load for _, _, load in loads)
        room = [total * (1 + slack) / self.shards] * self.shards
        large_first = sorted(range(len(loads)), key=lambda i: (
            -loads[i][2] if loads[i][2] > total * LARGE else 0, xxhash.xxh64_intdigest(repr(loads[i][:2]))))
        chosen = [0] * len(loads)
        for i in large_first:
            cell, _, load = loads[i]
            shard = next((s for s in self.clockwise(cell) if room[s] >= load), None)
            chosen[i] = shard = room.index(max(room)) if shard is None else shard
            room[shard] -= load
        return chosen


def ring_cell(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int")


def deal_into_shards(documents: DataFrame, shards: int, slack: float = 0.001) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, its ``shard`` and its ``slot`` there.

    ``size`` is the number of the text's bytes and one more; ``slot`` counts from
    0 without gaps. The texts are read once and never shuffled.
    """
    spark = documents.sparkSession
    data = whole_text().cast("binary")
    rows = stage(documents.select("doc_id", (F.length(data) + 1).cast("bigint").alias("size"),
                                  F.crc32(data).alias("text_crc32"), ring_cell(whole_text()).alias("cell"),
                                  F.monotonically_increasing_id().alias("row")), "sizes")
    loads = rows.groupBy("cell").agg(F.sum("size").alias("load")).collect()
    most = sum(r.load for r in loads) * LARGE
    cuts = spark.createDataFrame([(r.cell, int(r.load / most) + 1) for r in loads if r.load > most], "cell int, parts int")
    rows = rows.join(F.broadcast(cuts), "cell", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("row"), "parts"), F.lit(0)).cast("int")).drop("parts")
    parts = rows.join(F.broadcast(cuts), "cell", "left_semi").groupBy("cell", "part").agg(F.sum("size").alias("load"))
    whole = [(r.cell, 0, r.load) for r in loads if r.load <= most]
    units = whole + [(r.cell, r.part, r.load) for r in parts.collect()]
    chosen = [(cell, part, shard) for (cell, part, _), shard in zip(units, Ring(shards).place(units, slack))]
    placed = rows.join(F.broadcast(spark.createDataFrame(chosen, "cell int, part int, shard int")), ["cell", "part"])
    numbered = stage(global_index(placed.drop("cell", "part"), ["shard", "row"], "place"), "numbered")
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 8 shards of near equal size."""
    dealt = deal_into_shards(read_table(spark, sf_dir, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
