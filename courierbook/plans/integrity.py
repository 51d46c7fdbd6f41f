"""Constraint checks over the stored warehouse and checked inserts.

``core_integrity_report`` checks whole tables and lists every violation.
``checked_append`` appends a batch only if it keeps every constraint: in
``fail`` mode one bad row rejects the batch and the table keeps its rows; in
``quarantine`` mode passing rows are appended and failing rows are written
aside with their reasons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.operators import quality
from courierbook.sources.store import CORE_PARTITIONS, TableStore, laid_out
from courierbook.sources.tables import read_stored_warehouse

STORED_NAMES = schemas.STORED_TABLE_NAMES


def core_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Not-null, range, uniqueness and reference violations of the four stored tables."""
    tables = read_stored_warehouse(spark, root).as_dict()
    report = quality.integrity_report(tables)
    names = F.create_map(*[x for k, v in STORED_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return report.select(names[F.col("table_name")].alias("table_name"), "rule", "row_id")


@dataclass
class AppendOutcome:
    rows_before: int
    rows_after: int
    rejected: bool
    flagged: DataFrame


def composite_key_rules(table: str, required: list[str], key: list[str]) -> tuple[quality.TableRules, list[str]]:
    """Rules for tables whose unique key spans several columns (raw pages, ledger).

    The key columns are packed into one ``_key`` column so the single-column
    uniqueness check applies.
    """
    return quality.TableRules(table, required, unique=["_key"]), key


def with_packed_key(df: DataFrame, key: list[str]) -> DataFrame:
    return df.withColumn("_key", F.to_json(F.struct(*key)))


def checked_append(store: TableStore, name: str, batch: DataFrame, rules: quality.TableRules,
                   parents: dict[str, DataFrame] | None = None, mode: str = "fail",
                   key: list[str] | None = None, partition_by=None) -> AppendOutcome:
    """Append ``batch`` to table ``name`` of the store only where it keeps the constraints.

    ``key`` (several columns) replaces single-column uniqueness for tables
    with a composite key. Returns the row counts before and after, whether
    anything was rejected, and the batch with a ``violations`` array.
    """
    store.materialise(name)
    current = store.read(name).select(*batch.columns)
    table, rows = (with_packed_key(current, key), with_packed_key(batch, key)) if key else (current, batch)
    flagged = quality.flag_batch(table, rows, rules, parents or {})
    flagged = store.stage(f"{name}-checked", flagged)
    before = current.count()
    bad = flagged.where(F.size("violations") > 0)
    good = flagged.where(F.size("violations") == 0).select(*batch.columns)
    any_bad = not bad.isEmpty()
    key_name = name.split("/", 1)[1] if name.startswith("core/") else None
    if key_name in CORE_PARTITIONS:
        # Core tables keep their storage layout: place the rows in their partitions.
        good = laid_out(key_name, good, store.core())
        partition_by = CORE_PARTITIONS[key_name] or None
    if mode == "fail":
        if not any_bad:
            _append(store, name, good, partition_by)
    elif mode == "quarantine":
        _append(store, name, good, partition_by)
        store.append(f"quarantine/{name.replace('/', '_')}", bad)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    after = store.read(name).count()
    return AppendOutcome(before, after, any_bad, flagged.drop("_key") if key else flagged)


def _append(store: TableStore, name: str, rows: DataFrame, partition_by=None) -> None:
    key = name.removeprefix("core/")
    if key in CORE_PARTITIONS and name != key:
        store.track_appended(key, rows)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(store.path(name))


def append_outcomes(outcome: AppendOutcome, id_column: str = "object_id") -> DataFrame:
    """One row per batch row: its id and whether it was appended (quarantine mode)."""
    return outcome.flagged.select(F.col(id_column), (F.size("violations") == 0).alias("appended"))


def duplicate_insert_report(results: dict[str, AppendOutcome], spark: SparkSession) -> DataFrame:
    """One row per table: rows before, whether the insert was rejected, rows after."""
    rows = [(name, r.rows_before, r.rejected, r.rows_after) for name, r in results.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rejected boolean, rows_after bigint")
