"""Ordering operators that stay balanced when one key dominates.

``latest_by``/``earliest_by`` pick one row per key with a partial aggregate
(``max``/``min`` of a struct), so repeated keys are merged map-side.

``global_index`` numbers rows 0..n-1 in a total order without a window over
the whole frame: rows are range-partitioned on the full sort key (so a hot key
is split over several partitions), sorted within partitions and tagged with
``monotonically_increasing_id``; one row of counts per partition then gives
each partition its offset. The frame is staged first because range
boundaries are sampled and must not change between the two uses.

``with_previous`` pairs every row with the row before it in the same key by an
equi-join on that index: each index value occurs once, so the join has no hot
key however long a key's sequence is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierbook.session import staged

_PART_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_by(df: DataFrame, key: list[str], order: list[str], values: list[str],
              earliest: bool = False) -> DataFrame:
    """One row per ``key``: the ``values`` of the last (or first) row by ``order``."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in values])
    pick = F.min(packed) if earliest else F.max(packed)
    return df.groupBy(*key).agg(pick.alias("_pick")).select(
        *key, *[F.col(f"_pick.{c}").alias(c) for c in values])


def earliest_by(df: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    return latest_by(df, key, order, values, earliest=True)


def global_index(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Add ``name``: a consecutive 0-based position in the order of ``order``.

    ``order`` should be unique per row for a deterministic numbering.
    """
    ranged = (df.repartitionByRange(*_cols(order)).sortWithinPartitions(*_cols(order))
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = staged(ranged, "indexed")
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    stats = ranged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_mid").alias("_first"))
    # One row per partition: the window below and the broadcast are bounded by
    # the partition count, not by the data.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    indexed = ranged.join(F.broadcast(offsets), part == F.col("_pid"))
    return indexed.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first")).drop(
        "_mid", "_pid", "_first", "_offset")


def with_previous(df: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` for each value column and ``has_prev``: the preceding row of the same key."""
    indexed = global_index(df, [*key, *order], "_seq")
    prev = indexed.select((F.col("_seq") + 1).alias("_seq"),
                          *[F.col(k).alias(f"_pk_{k}") for k in key],
                          *[F.col(v).alias(f"prev_{v}") for v in values])
    joined = indexed.join(prev, "_seq", "left")
    same = F.lit(True)
    for k in key:
        same = same & F.col(f"_pk_{k}").eqNullSafe(F.col(k))
    out = joined.withColumn("has_prev", F.coalesce(same, F.lit(False)))
    for v in values:
        out = out.withColumn(f"prev_{v}", F.when(F.col("has_prev"), F.col(f"prev_{v}")))
    return out.drop("_seq", *[f"_pk_{k}" for k in key])
