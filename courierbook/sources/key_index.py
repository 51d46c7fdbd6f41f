"""Indexes that tell where the rows of a key are, so that few keys don't need a scan of a large table.

An index has a row (bucket, key, place) for every place in which a key has ever
been: the order month that an order or delivery is stored under, or the load day
of a feed record. It is stored by bucket, a hash of the key, so a lookup reads
only the buckets that its keys fall into. Rows are only ever added. A key that
moved has several places, and adding a row again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 64
#: Up to so many keys, of some 30 bytes each, are sent to the rows looked up, which then need no shuffle.
MOST_SENT = 1_000_000


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def are_few(keys: DataFrame) -> bool:
    return keys.limit(MOST_SENT + 1).count() <= MOST_SENT


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Keys for a semi join: broadcast if they are few, else Spark picks the join."""
    return F.broadcast(keys) if are_few(keys) else keys


def _keys_for(table: DataFrame, column: str, keys: DataFrame, stage: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """``keys`` to look up in ``table``: all of them if they can be sent, else those that the table may hold.

    The latter are found by their hashes, so that the table's other columns are
    shuffled only if most of its rows are wanted.
    """
    keys = keys.select(column)
    if are_few(keys):
        return F.broadcast(keys)
    hashed = F.xxhash64(column).alias("_hash")
    held = stage(f"held-{column}", table.select(hashed).join(keys.select(hashed), "_hash", "left_semi").distinct())
    return sent_if_few(stage(f"held-{column}-keys", keys.withColumn("_hash", hashed).join(
        sent_if_few(held), "_hash", "left_semi").select(column).distinct()))


def rows_with(table: DataFrame, column: str, keys: DataFrame, stage: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``table`` whose ``column`` is among ``keys``, which have a column of that name."""
    return table.join(_keys_for(table, column, keys, stage), column, "left_semi")


def rows_with_any(table: DataFrame, keys: dict[str, DataFrame], stage: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``table`` of which any of several columns is among the keys given for it, found in one scan."""
    found = table
    for column, wanted in keys.items():
        wanted = _keys_for(table, column, wanted, stage).distinct().withColumn(f"_by_{column}", F.lit(True))
        found = found.join(wanted, column, "left")
    return found.where(F.coalesce(*[F.col(f"_by_{column}") for column in keys])).select(*table.columns)


def index_rows(rows: DataFrame, key: str, place: str) -> DataFrame:
    """The different (bucket, key, place) of ``rows``; null keys are left out."""
    return rows.where(F.col(key).isNotNull()).select(
        bucket_of(F.col(key)).alias("bucket"), F.col(key).alias("key"), F.col(place).alias("place")).distinct()


def look_up(index: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The index rows of the values in column ``key`` of ``keys``; reads only their buckets."""
    buckets = [r[0] for r in keys.where(F.col(key).isNotNull()).select(bucket_of(F.col(key))).distinct().collect()]
    return index.where(F.col("bucket").isin(buckets)).join(
        sent_if_few(keys.select(F.col(key).alias("key"))), "key", "left_semi")


def places(index: DataFrame, keys: DataFrame, key: str) -> list:
    """The places of the keys, each once: months or days, so as many as the calendar has at most."""
    return sorted(r[0] for r in look_up(index, keys, key).select("place").distinct().collect())
