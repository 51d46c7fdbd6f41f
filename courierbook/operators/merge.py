"""Keyed merges and surrogate keys for the core tables.

* :func:`assign_ids` numbers new natural keys after a given id in
  natural-key order. The numbering is a distributed global index (see
  :mod:`courierbook.operators.sequence`), so the same set of new keys always
  gets the same ids whatever the partitioning.
* :func:`keyed_changes` is an upsert: it overwrites every attribute of matched
  keys with the batch's values (NULL included), keeps their ids, adds new keys
  with new ids and never deletes. The batch must hold one row per key.
* :func:`new_rows` adds only keys the table lacks.

New ids follow the largest one of the table, or come from ``claim``: a function
that takes a number of ids for this run alone and returns the id before the first.

Both look the batch up once and stage the outcome, since it is read several
times: for the rows themselves, and to number the new ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierbook.operators.sequence import global_index
from courierbook.session import staged
from courierbook.sources.key_index import sent_if_few


def max_id(table: DataFrame) -> int:
    """Largest id of a table, 0 when empty (a single value reaches the driver)."""
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def number_new(fresh: DataFrame, key: str, current: DataFrame, claim: Callable[[int], int] | None) -> DataFrame:
    return assign_ids(fresh, key, claim(fresh.count()) if claim else max_id(current))


def assign_ids(new_rows: DataFrame, key: str, after: int) -> DataFrame:
    """Give each row an ``id`` above ``after``, consecutive in the order of ``key``."""
    indexed = global_index(new_rows, [key], "_seq")
    return indexed.withColumn("id", (F.col("_seq") + F.lit(after + 1)).cast("bigint")).drop("_seq")


def keyed_changes(current: DataFrame, batch: DataFrame, key: str, columns: list[str],
                  claim: Callable[[int], int] | None = None):
    """Rows an upsert of ``batch`` (one row per key) writes, and the table after it.

    Returns ``(changes, view)``: ``changes`` are the batch rows with their ids
    (an existing key keeps its id, a new key gets a new one); ``view`` is the
    whole table after the upsert, lazily, for lookups. Only the key and id
    columns of ``current`` are joined with the batch, so a small batch against a
    large table reads two columns of it (and runtime filters prune the scan).
    """
    ids = current.select("id", key)
    joined = staged(batch.select(key, *columns).join(ids, key, "left"), "looked-up")
    existing = joined.where(F.col("id").isNotNull())
    fresh = number_new(joined.where(F.col("id").isNull()).drop("id"), key, current, claim)
    changes = existing.unionByName(fresh).select("id", key, *columns)
    view = current.select("id", key, *columns).join(joined.select(key), key, "left_anti").unionByName(changes)
    return changes, view


def rows_left(table: DataFrame, part: DataFrame, changes: DataFrame, key: str = "object_id") -> DataFrame:
    """The rows of ``table`` that ``changes`` don't replace; ``part`` has those of its rows that they may replace."""
    replaced = part.select(key).join(changes.select(key), key, "left_semi")
    return table.join(sent_if_few(replaced), key, "left_anti")


def new_rows(current: DataFrame, batch: DataFrame, key: str, match: list[str] | None = None,
             claim: Callable[[int], int] | None = None):
    """Batch rows whose key the table lacks, with new ids; repeats collapse.

    ``match`` adds columns that are functions of the key (such as a partition
    column) to the lookup so partition pruning can apply to ``current``.
    Returns ``(new, view)`` with ``view`` the table after inserting them.
    """
    on = [*(match or []), key]
    fresh = staged(batch.dropDuplicates([key]).join(current.select(*on), on, "left_anti"), "new-rows")
    fresh = number_new(fresh, key, current, claim).select(*current.columns)
    return fresh, current.unionByName(fresh)


def changed_keys(current: DataFrame, updated: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys whose attributes differ between two versions of a table (new keys excluded)."""
    old = current.select(key, *[F.col(c).alias(f"_old_{c}") for c in columns])
    new = updated.select(key, *columns)
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return old.join(new, key).where(~same)
