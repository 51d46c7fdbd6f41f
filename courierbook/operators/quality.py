"""Table constraints as distributed checks that return their violations.

Each check returns rows ``(table_name, rule, row_id)``; an empty result means
the constraint holds. NULL passes range and reference rules, as in SQL CHECK
and FOREIGN KEY constraints. :func:`validated_append` uses the same checks to
accept or reject a batch before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierbook.sources.key_index import MOST_SENT

VIOLATION_COLUMNS = ["table_name", "rule", "row_id"]
#: Keys that one task of a whole-table check compares, on average. Sorted ids compress so well that
#: partitions cut by their stored size would hold tens of millions of them.
KEYS_A_TASK = 500_000


def tasks_for(rows: int) -> int:
    return rows // KEYS_A_TASK + 1


def _violations(df: DataFrame, table: str, rule: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), rule.alias("rule"),
                     F.col("id").cast("bigint").alias("row_id"))


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per row and NULL required column; a single scan for all columns."""
    flags = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns]),
                     lambda r: r.isNotNull())
    return df.select("id", F.explode(flags).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", F.col("id").cast("bigint").alias("row_id"))


def check_ranges(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """``rules`` maps a column to the condition it must meet; NULL results pass."""
    flags = F.filter(F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(f"range:{c}"))
                               for c, cond in rules.items()]), lambda r: r.isNotNull())
    return df.select("id", F.explode(flags).alias("rule")).select(
        F.lit(table).alias("table_name"), "rule", F.col("id").cast("bigint").alias("row_id"))


def repeated_keys(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that ``rows`` name and ``table`` holds more than once.

    The table is reduced to the values named before it is grouped, so checking
    a small batch doesn't shuffle a large table.
    """
    named = rows.select(column).where(F.col(column).isNotNull())
    return (table.select(column).join(named, column, "left_semi")
            .groupBy(column).count().where("count > 1").select(column))


def check_unique(df: DataFrame, table: str, column: str, within: DataFrame | None = None,
                 rows: int | None = None) -> DataFrame:
    """Every row sharing a non-null value of ``column`` with another row of ``df``, or of ``within`` if given.

    ``rows`` is the size of ``df``, if known; large tables are then spread over enough tasks.
    """
    if within is not None:
        shared = df.join(repeated_keys(within, df, column), column, "left_semi")
    else:
        keyed = df.select("id", F.col(column).alias("_key")).where("_key IS NOT NULL")
        if rows is not None:
            keyed = keyed.repartition(tasks_for(rows), "_key")
        shared = keyed.withColumn("_sharing", F.count(F.lit(1)).over(Window.partitionBy("_key"))).where("_sharing > 1")
    return _violations(shared, table, F.lit(f"unique:{column}"))


def check_reference(child: DataFrame, table: str, column: str, parent: DataFrame,
                    parent_column: str = "id", rows: tuple[int, int] | None = None) -> DataFrame:
    """Rows whose non-null ``column`` matches no ``parent_column`` of ``parent``.

    ``rows`` are the sizes of ``child`` and ``parent``, if known. A small parent is then sent to
    every task; else both are spread over enough tasks, which hold only the parent's keys.
    """
    keys = parent.select(F.col(parent_column).alias("_key"))
    referring = child.select("id", F.col(column).alias("_key")).where("_key IS NOT NULL")
    if rows is not None and rows[1] <= MOST_SENT:
        keys = F.broadcast(keys)
    elif rows is not None:
        tasks = tasks_for(sum(rows))
        referring, keys = referring.repartition(tasks, "_key"), keys.repartition(tasks, "_key").hint("shuffle_hash")
    return _violations(referring.join(keys, "_key", "left_anti"), table, F.lit(f"reference:{column}"))


@dataclass
class TableRules:
    """The constraints of one table."""

    table: str
    required: list[str]
    ranges: dict = field(default_factory=dict)          # column -> lambda returning a condition
    unique: list[str] = field(default_factory=list)
    references: dict = field(default_factory=dict)      # column -> parent table name


def row_faults(rules: TableRules) -> list[Column]:
    """How many rows break each not-null and range rule, as aggregates named after the rules."""
    return ([F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in rules.required]
            + [F.count_if(~F.coalesce(f(), F.lit(True))).alias(f"range:{c}") for c, f in rules.ranges.items()])


def core_rules() -> dict[str, TableRules]:
    """Constraints of the four core tables."""
    return {
        "couriers": TableRules("couriers", ["id", "object_id", "name"], unique=["id", "object_id"]),
        "calendar": TableRules(
            "calendar", ["id", "year", "month", "day", "date", "timestamp"],
            ranges={"month": lambda: F.col("month").between(1, 12), "day": lambda: F.col("day").between(1, 31)},
            unique=["id", "timestamp"]),
        "orders": TableRules(
            "orders", ["id", "object_id", "calendar_id", "sum"],
            ranges={"sum": lambda: F.col("sum") >= 0},
            unique=["id", "object_id"], references={"calendar_id": "calendar"}),
        "deliveries": TableRules(
            "deliveries", ["id", "object_id", "order_id", "address", "courier_id", "calendar_id", "tip_sum"],
            ranges={"rate": lambda: F.col("rate").between(1, 5), "tip_sum": lambda: F.col("tip_sum") >= 0},
            unique=["id", "object_id"],
            references={"order_id": "orders", "courier_id": "couriers", "calendar_id": "calendar"}),
    }


def table_sizes(tables: dict[str, DataFrame]) -> dict[str, int]:
    return {name: df.count() for name, df in tables.items()}


def table_violations(rows: DataFrame, rules: TableRules, tables: dict[str, DataFrame],
                     within: DataFrame | None = None, sizes: dict[str, int] | None = None) -> DataFrame:
    """All violations of ``rules`` by ``rows``; ``within`` is the table that holds them, if they are a part of one.

    ``sizes`` has the number of rows per table if ``rows`` is a whole table.
    """
    parts = [check_not_null(rows, rules.table, rules.required)]
    if rules.ranges:
        parts.append(check_ranges(rows, rules.table, {c: f() for c, f in rules.ranges.items()}))
    for column in rules.unique:
        parts.append(check_unique(rows, rules.table, column, within, sizes and sizes[rules.table]))
    for column, parent in rules.references.items():
        parts.append(check_reference(rows, rules.table, column, tables[parent],
                                     rows=sizes and (sizes[rules.table], sizes[parent])))
    return reduce(DataFrame.unionByName, parts)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Table-wide constraint check of the four core tables."""
    rules, sizes = core_rules(), table_sizes(tables)
    return reduce(DataFrame.unionByName,
                  [table_violations(tables[name], rules[name], tables, sizes=sizes) for name in rules])


class ValidationError(Exception):
    """A batch broke a table constraint and nothing was written."""


def flag_batch(table: DataFrame, batch: DataFrame, rules: TableRules,
               tables: dict[str, DataFrame]) -> DataFrame:
    """The batch with a ``violations`` array per row (empty when the row passes).

    Uniqueness is judged over table plus batch, so a batch row repeating an
    existing key, or another batch row, is a violation. The table and its
    parents are reduced to the keys that the batch names before anything else.
    """
    cols = batch.columns
    scope = table.select(*cols).unionByName(batch.select(*cols))
    out = batch
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in rules.required]
    checks += [F.when(~F.coalesce(f(), F.lit(True)), F.lit(f"range:{c}")) for c, f in rules.ranges.items()]
    helpers = []
    for c in rules.unique:
        dup = repeated_keys(scope, batch, c).withColumn(f"_dup_{c}", F.lit(True))
        out = out.join(dup, c, "left")
        checks.append(F.when(F.col(f"_dup_{c}").isNotNull(), F.lit(f"unique:{c}")))
        helpers.append(f"_dup_{c}")
    for c, parent in rules.references.items():
        keys = (tables[parent].select(F.col("id").alias(c)).join(batch.select(c), c, "left_semi").distinct()
                .withColumn(f"_ref_{c}", F.lit(True)))
        out = out.join(keys, c, "left")
        checks.append(F.when(F.col(c).isNotNull() & F.col(f"_ref_{c}").isNull(), F.lit(f"reference:{c}")))
        helpers.append(f"_ref_{c}")
    flagged = out.withColumn("violations", F.filter(F.array(*checks), lambda r: r.isNotNull()))
    return flagged.select(*cols, "violations")
