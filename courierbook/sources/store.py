"""A folder of Parquet tables forming the warehouse: raw, core, mart and quarantine.

Layout below ``root``::

    raw/<feed>/update_ts=.../source=.../   fetched pages, one row per page
    core/<table>/                          couriers, calendar, orders, deliveries
    mart/ledger/settlement_year=.../settlement_month=.../
    quarantine/<name>/run=.../             rejected records of each run
    index/<table>/bucket=.../              order months that orders and deliveries are stored under
    state/<name>/                          small notes, each in a file of its own
    fetching/                              pages of fetches that may not have ended yet

Parquet has no in-place update, and overwriting a path that the same plan
reads fails. Every replacement therefore writes the new rows to a fresh
staging folder first and overwrites the target from there; the staging folder
is removed once the overwrite has succeeded. One writer per table is assumed.

A load that changes several tables stages all of their new content first and
then notes what it is about to do. If it is interrupted,
:meth:`TableStore.finish_interrupted` repeats the noted writes, so the tables
never stay half changed. Staging folders of an interrupted run are left behind.

A load finds the stored rows of its keys through the index, so it reads only the
order months that these keys are in. It takes new ids from a counter, which is
raised before any of them is used: an interrupted load leaves a gap, and no id
is given twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierbook import schemas
from courierbook.operators import merge
from courierbook.operators.quality import TableRules, row_faults
from courierbook.sources import key_index
from courierbook.sources.pages import live_feed_pages
from courierbook.sources.tables import Warehouse, conform

RAW_PARTITIONS = ["update_ts", "source"]
LEDGER_PARTITIONS = ["settlement_year", "settlement_month"]
# Storage layout of the core tables. Couriers are small and unpartitioned; the
# calendar only grows and is stored by year and month; orders and deliveries
# are stored by their order's month, so a monthly ledger run reads one month
# and a daily load rewrites only the months it touches.
CORE_PARTITIONS = {"couriers": [], "calendar": ["year", "month"], "orders": ["order_month"],
                   "deliveries": ["order_month"]}
# Tables whose keys are indexed by the order months they are stored under.
INDEXED = ["orders", "deliveries"]


def with_order_month(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders with their storage partition: the first day of the order's month."""
    cal = calendar.select(F.col("id").alias("calendar_id"), F.trunc("date", "month").alias("order_month"))
    return orders.join(cal, "calendar_id")


def laid_out(key: str, rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Rows of core table ``key`` with the storage partition columns it is kept under.

    ``wh`` supplies the orders and calendar that place an order or a delivery
    in its order month. Orders that come with their ``order_month`` need no calendar.
    """
    if key == "orders":
        return with_order_month(rows, wh.calendar)
    if key == "deliveries":
        orders = wh.orders if "order_month" in wh.orders.columns else with_order_month(wh.orders, wh.calendar)
        return rows.join(orders.select(F.col("id").alias("order_id"), "order_month"), "order_id")
    return rows


class TableStore:
    """Tables below ``root``; core tables not yet written are read from ``seed``.

    ``seed`` is a starting state (for example the stored warehouse tables); it
    is never written to, and a core table is copied below ``root`` only when a
    load first replaces it.
    """

    def __init__(self, spark: SparkSession, root: str, seed: Warehouse | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self._staged: list[str] = []
        #: Broken rules and their number of rows, per frame staged by :meth:`stage_checked`.
        self.faults: dict[str, dict[str, int]] = {}

    # -- paths and files ------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self, name: str) -> bool:
        fs, jpath = self._fs(self.path(name))
        return fs.exists(jpath)

    def _remove_staged(self, path: str) -> None:
        # Only folders this store created under _staging in this run are removed.
        if path in self._staged:
            fs, jpath = self._fs(path)
            fs.delete(jpath, True)
            self._staged.remove(path)

    def stage(self, name: str, df: DataFrame, partition_by=None, gather: bool = True) -> DataFrame:
        """Write ``df`` to a fresh staging folder and return it read back.

        Unless ``gather`` is false, the rows of a partition are brought together first.
        """
        path = f"{self.root}/_staging/{name.replace('/', '_')}-{uuid.uuid4().hex[:12]}"
        self._staged.append(path)
        if partition_by and gather:
            # Rows of a partition come together, so its files don't grow in number with the tasks;
            # a partition that holds most of the rows is still split.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_checked(self, name: str, df: DataFrame, rules: TableRules) -> DataFrame:
        """Stage ``df`` and count, while it is written, the rows that break the rules for single rows."""
        counts = Observation()
        staged = self.stage(name, df.observe(counts, *row_faults(rules)))
        self.faults[name] = {rule: n for rule, n in counts.get.items() if n}
        return staged

    # -- tables ----------------------------------------------------------------------
    def read(self, name: str, schema=None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return conform(df, schema) if schema is not None else df

    def write_new(self, name: str, df: DataFrame, partition_by=None) -> None:
        """Write ``df`` as the whole table, dropping every old partition.

        Static overwrite is forced: with the session's dynamic mode a
        partition the new rows lack would otherwise survive.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        """Replace a whole table through a staging copy; returns the table read back."""
        staged = self.stage(name, df, partition_by)
        staged_path = self._staged[-1]
        self.write_new(name, staged, partition_by)
        self._remove_staged(staged_path)
        return self.spark.read.schema(staged.schema).parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_by) -> DataFrame:
        """Overwrite only the partitions ``df`` has rows for (dynamic overwrite), staged."""
        staged = self.stage(name, df, partition_by)
        staged_path = self._staged[-1]
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        self._remove_staged(staged_path)
        return self.spark.read.schema(staged.schema).parquet(self.path(name))

    def write_part(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder below ``name``, which appears whole or not at all; returns it read back."""
        path = self.path(f"{name}/part-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def cleanup(self) -> None:
        for path in list(self._staged):
            self._remove_staged(path)

    # -- core tables -------------------------------------------------------------------
    def create_missing(self, seed: Warehouse | None = None) -> None:
        """Create absent raw, core and mart tables; existing tables are left alone.

        With a seed (given here or to the store) a missing core table is read
        from the seed until first replaced; without one it is created empty.
        The orders of a seed may come with their ``order_month``, which is then
        not looked up again.
        """
        self.seed = seed if seed is not None else self.seed
        for key, schema in schemas.CORE_SCHEMAS.items():
            name = f"core/{key}"
            if self.seed is None and not self.exists(name):
                self.write_new(name, self.spark.createDataFrame([], schema))
        for feed in schemas.FEEDS:
            if not self.exists(f"raw/{feed}"):
                self.write_new(f"raw/{feed}", self.spark.createDataFrame([], schemas.RAW_PAGES), RAW_PARTITIONS)
        if not self.exists("mart/ledger"):
            self.write_new("mart/ledger", self.spark.createDataFrame([], schemas.LEDGER), LEDGER_PARTITIONS)

    def core_table(self, key: str) -> DataFrame:
        schema = schemas.CORE_SCHEMAS[key]
        name = f"core/{key}"
        if self.seed is not None and not self.exists(name):
            return conform(getattr(self.seed, key), schema)
        return conform(self.stored_core(key), schema)

    def materialise(self, name: str) -> None:
        """Copy a seed-backed core table below the root, laid out by partition, before it is appended to."""
        key = name.split("/", 1)[1] if name.startswith("core/") else None
        if key in schemas.CORE_SCHEMAS and self.seed is not None and not self.exists(name):
            rows = conform(getattr(self.seed, key), schemas.CORE_SCHEMAS[key])
            self.write_core(key, laid_out(key, rows, self.seed))

    def core(self) -> Warehouse:
        return Warehouse(**{k: self.core_table(k) for k in schemas.CORE_SCHEMAS})

    # -- partitioned core tables ---------------------------------------------------------
    def stored_core(self, key: str) -> DataFrame:
        """A core table as stored, with its storage partition columns."""
        stored = T.StructType(list(schemas.CORE_SCHEMAS[key].fields))
        if "order_month" in CORE_PARTITIONS[key]:
            stored = stored.add("order_month", T.DateType())
        return self.spark.read.schema(stored).parquet(self.path(f"core/{key}"))

    def is_stored(self, key: str) -> bool:
        return self.exists(f"core/{key}")

    def write_core(self, key: str, rows: DataFrame) -> None:
        """Write a whole core table (rows carry the partition columns).

        Replacing an existing table goes through a staging copy; the first
        write of a table cannot read its own target and is written directly.
        """
        if self.is_stored(key):
            self.replace(f"core/{key}", rows, CORE_PARTITIONS[key] or None)
        else:
            self.write_new(f"core/{key}", rows, CORE_PARTITIONS[key] or None)
        if self.is_indexed(key):
            self._write_index(key)

    def is_indexed(self, key: str) -> bool:
        """Whether a core table has an index yet: the first lookup of keys in the stored table makes it."""
        return self.exists(f"index/{key}")

    def _write_index(self, key: str) -> None:
        index = key_index.index_rows(self.stored_core(key), "object_id", "order_month")
        self.write_new(f"index/{key}", index.hint("rebalance", "bucket"), ["bucket"])

    def lay_out(self, base: Warehouse, keys) -> None:
        """Store those core tables that are still read from the starting tables ``base``."""
        for key in keys:
            if not self.is_stored(key):
                if key == "deliveries" and self.is_stored("orders"):
                    base = replace(base, orders=self.stored_core("orders"))
                self.write_core(key, laid_out(key, getattr(base, key), base))

    def starting_orders_by_month(self) -> DataFrame | None:
        """The orders of the starting tables with their ``order_month``, if these tables have it and are still read."""
        if self.seed is None or self.is_stored("orders") or "order_month" not in self.seed.orders.columns:
            return None
        return self.seed.orders

    # -- rows of given keys ------------------------------------------------------------------
    def months_of(self, key: str, keys: DataFrame) -> list[dt.date]:
        """The order months under which table ``key`` may hold the keys (column ``object_id``)."""
        if not self.is_indexed(key):
            self._write_index(key)
        index = self.spark.read.schema("key string, place date, bucket int").parquet(self.path(f"index/{key}"))
        return key_index.places(index, keys, "object_id")

    def track_appended(self, key: str, rows: DataFrame) -> None:
        """Index rows that are about to be appended to a core table, and keep new ids above theirs."""
        if self.is_indexed(key):
            self._put_in_place(self.staged_index(key, rows))
        noted, top = self._note_of(f"ids-{key}"), merge.max_id(rows)
        if noted is not None and top > noted:
            self._note(f"ids-{key}", top)

    def stored_rows(self, key: str, keys: DataFrame) -> DataFrame:
        """The stored rows of the keys, with their order month.

        Only months that hold any of them are read, unless the keys are too many for the index to help.
        """
        rows = self.stored_core(key)
        if keys.limit(key_index.MOST_SENT + 1).count() <= key_index.MOST_SENT:
            rows = rows.where(F.col("order_month").isin(self.months_of(key, keys)))
        return key_index.rows_with(rows, "object_id", keys, self.stage)

    def part_for(self, records: DataFrame, more_orders: DataFrame | None = None) -> Warehouse:
        """The part of the core tables that delivery records can touch, for :func:`core_loads.load_feed`.

        It has all couriers, the orders and deliveries that the records name, the
        orders of these deliveries, and at least the calendar months of all of them. The
        ``object_id`` of further orders may be given.
        """
        def keys_of(column: str) -> DataFrame:
            keys = records.select(F.col(column).alias("object_id"))
            if column == "order_id" and more_orders is not None:
                keys = keys.unionByName(more_orders.select("object_id"))
            return keys.where("object_id IS NOT NULL")

        def named(column: str) -> DataFrame:
            return self.stage(f"named-{column}", keys_of(column).distinct())

        if not (self.is_stored("orders") and self.is_stored("deliveries")):
            return self._part_of_start(keys_of("order_id"), keys_of("delivery_id"))
        times = records.select(F.explode(F.array("order_ts", "delivery_ts")).alias("time"))
        months_named = times.select(F.trunc("time", "month").alias("order_month"))
        deliveries = self.stage("named-deliveries", self.stored_rows("deliveries", named("delivery_id")))
        months = [r[0] for r in deliveries.select("order_month").distinct().collect()]
        of_deliveries = self.stored_core("orders").where(F.col("order_month").isin(months)).join(
            deliveries.select(F.col("order_id").alias("id")), "id", "left_semi")
        orders = self.stored_rows("orders", named("order_id"))
        orders = self.stage("named-orders", orders.unionByName(of_deliveries).dropDuplicates(["id"]))
        return Warehouse(self.core_table("couriers"), self._calendar_of(months_named.unionByName(orders.select("order_month"))),
                         conform(orders, schemas.ORDERS), conform(deliveries, schemas.DELIVERIES))

    def _calendar_of(self, months: DataFrame) -> DataFrame:
        """The calendar rows of ``months``, given by their first days."""
        months = months.where("order_month IS NOT NULL").distinct().collect()
        return self.core_table("calendar").where(
            self._partition_filter(["year", "month"], [(m[0].year, m[0].month) for m in months]))

    def _part_of_start(self, order_keys: DataFrame, delivery_keys: DataFrame) -> Warehouse:
        """As :meth:`part_for`, from starting tables that are not stored by month yet; their calendar comes whole."""
        wh = self.core()
        deliveries = self.stage("named-deliveries", key_index.rows_with(wh.deliveries, "object_id", delivery_keys, self.stage))
        orders = key_index.rows_with_any(wh.orders, {
            "object_id": order_keys, "id": deliveries.select(F.col("order_id").alias("id"))}, self.stage)
        return Warehouse(wh.couriers, wh.calendar, self.stage("named-orders", orders.dropDuplicates(["id"])), deliveries)

    def with_named_times(self, part: Warehouse, records: DataFrame) -> Warehouse:
        """``part`` with only those calendar rows that its orders and the times of delivery records refer to."""
        times = records.select(F.explode(F.array("order_ts", "delivery_ts")).alias("timestamp")).where("timestamp IS NOT NULL")
        named = key_index.rows_with_any(part.calendar, {
            "timestamp": times, "id": part.orders.select(F.col("calendar_id").alias("id"))}, self.stage)
        return Warehouse(part.couriers, self.stage("named-calendar", named), part.orders, part.deliveries)

    # -- new ids -------------------------------------------------------------------------------
    def claim_ids(self, key: str, count: int) -> int:
        """Take ``count`` new ids of a core table; returns the id before the first."""
        noted = self._note_of(f"ids-{key}")
        last = merge.max_id(self.core_table(key)) if noted is None else noted
        if count or noted is None:
            self._note(f"ids-{key}", last + count)
        return last

    def claims(self) -> dict:
        """Per core table a function that claims new ids."""
        return {key: partial(self.claim_ids, key) for key in schemas.CORE_SCHEMAS}

    # -- notes -----------------------------------------------------------------------------------
    def _notes(self, name: str) -> list[str]:
        fs, folder = self._fs(self.path(f"state/{name}"))
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def _note_of(self, name: str):
        """The last value noted under ``name``, or None."""
        notes = [n for n in self._notes(name) if n.endswith(".json")]
        return json.loads(self.spark.read.text(self.path(f"state/{name}/{notes[-1]}"), wholetext=True).first()[0]) if notes else None

    def _note(self, name: str, value) -> None:
        """Note a value. It gets a new file, which appears whole, so there is always a last value to read."""
        number = int(self._notes(name)[-1].split(".")[0]) + 1 if self._notes(name) else 0
        path = self.path(f"state/{name}/{number:012d}")
        fs, unfinished = self._fs(path + ".part")
        out = fs.create(unfinished, True)
        out.write(bytearray(json.dumps(value).encode()))
        out.close()
        if not fs.rename(unfinished, self._fs(path + ".json")[1]):
            raise OSError(f"{path}.json was written by another load")

    def partition_upsert(self, key: str, changes: DataFrame, natural: str, removed: DataFrame | None = None):
        """New content of the partitions an upsert touches, and which these are.

        ``changes`` are the new versions of rows (with partition columns) and
        ``removed`` the keys that go. The partitions touched are those of the
        changes and those that the changed and removed keys were stored in
        before, which the index tells. Returns ``(content, touched)``.
        """
        parts = CORE_PARTITIONS[key]
        stored = self.stored_core(key)
        keys = changes.select(natural)
        if removed is not None:
            keys = keys.unionByName(removed.select(natural))
        touched = changes.select(*parts)
        if key in INDEXED:
            touched = touched.unionByName(self.stored_rows(key, keys).select(*parts))
        touched = [tuple(r) for r in touched.distinct().collect()]
        kept = stored.where(self._partition_filter(parts, touched)).join(keys, natural, "left_anti")
        return kept.unionByName(changes.select(*stored.columns)), touched

    @staticmethod
    def _partition_filter(parts, values):
        cond = F.lit(False)
        for value in values:
            term = F.lit(True)
            for col, v in zip(parts, value):
                term = term & (F.col(col) == F.lit(v))
            cond = cond | term
        return cond

    # -- replacing several tables together -------------------------------------------------
    def staged_write(self, key: str, content: DataFrame, touched=None) -> dict:
        """Stage new content of a core table; returns the write that puts it in place.

        The content replaces the ``touched`` partitions, or the whole table if
        none are given. A dynamic overwrite can't empty a partition, so if one
        would lose all its rows the rest of the table is staged too and the
        table is replaced whole.
        """
        parts = CORE_PARTITIONS[key]
        staged = self.stage(f"core-{key}", content, parts)
        whole = touched is None
        if not whole and set(touched) - {tuple(r) for r in staged.select(*parts).distinct().collect()}:
            others = self.stored_core(key).where(~self._partition_filter(parts, touched))
            staged = self.stage(f"core-{key}", others.unionByName(staged.select(*others.columns)), parts)
            whole = True
        return {"table": f"core/{key}", "staged": self._staged[-1], "schema": staged.schema.json(),
                "partitions": parts, "mode": "whole" if whole else "partitions"}

    def staged_first(self, key: str, content: DataFrame) -> dict:
        """Stage the first content of a core table; the staged folder itself becomes the table."""
        staged = self.stage(f"core-{key}", content, CORE_PARTITIONS[key], gather=False)
        return {"table": f"core/{key}", "staged": self._staged[-1], "schema": staged.schema.json(),
                "partitions": CORE_PARTITIONS[key], "mode": "first"}

    def staged_index(self, key: str, rows: DataFrame) -> dict:
        """Stage what the index must gain for changed rows of a core table, as :meth:`staged_write` does."""
        staged = self.stage(f"index-{key}", key_index.index_rows(rows, "object_id", "order_month"), ["bucket"])
        return {"table": f"index/{key}", "staged": self._staged[-1], "schema": staged.schema.json(),
                "partitions": ["bucket"], "mode": "append"}

    def staged_content(self, write: dict) -> DataFrame:
        return self.spark.read.schema(T.StructType.fromJson(json.loads(write["schema"]))).parquet(write["staged"])

    def _put_in_place(self, write: dict) -> None:
        if write["mode"] == "first":
            if not self.exists(write["table"]):
                fs, target = self._fs(self.path(write["table"]))
                fs.mkdirs(target.getParent())
                if not fs.rename(self._fs(write["staged"])[1], target):
                    raise OSError(f"{write['staged']} could not be made the table {write['table']}")
            return
        staged = self.staged_content(write)
        if write["mode"] == "whole":
            self.write_new(write["table"], staged, write["partitions"] or None)
        elif write["mode"] == "append":
            staged.write.mode("append").partitionBy(*write["partitions"]).parquet(self.path(write["table"]))
        else:
            (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*write["partitions"]).parquet(self.path(write["table"])))

    def write_together(self, writes: list[dict], months: list[tuple[int, int]], renamed: bool = False) -> None:
        """Put staged writes in place; ``months`` are the order months whose ledger rows they make stale.

        The note stays until :meth:`ledger_is_current`.
        """
        self._note("pending", {"writes": writes, "months": months, "renamed": renamed})
        for write in writes:
            self._put_in_place(write)
        self._note("pending", {"writes": [], "months": months, "renamed": renamed})

    def finish_interrupted(self) -> tuple[list[tuple[int, int]], bool]:
        """Repeat the writes of an interrupted load.

        Returns the order months whose ledger rows are still stale, and whether
        courier names in the ledger are.
        """
        pending = self._note_of("pending")
        if pending is None:
            return [], False
        for write in pending["writes"]:
            self._put_in_place(write)
        return [tuple(m) for m in pending["months"]], pending["renamed"]

    def ledger_is_current(self) -> None:
        """Note that the ledger reflects every write."""
        self._note("pending", {"writes": [], "months": [], "renamed": False})

    def core_for_order_months(self, months=None) -> Warehouse:
        """Core tables restricted to orders of the given (year, month) pairs, if any, by partition pruning.

        Stored orders come with their ``order_month``, so that settling them needs no calendar.
        """
        wh = self.core()
        if not (self.is_stored("orders") and self.is_stored("deliveries")):
            starting = self.starting_orders_by_month()
            return wh if starting is None else replace(wh, orders=starting)
        orders, deliveries = self.stored_core("orders"), self.stored_core("deliveries")
        if months is not None:
            in_months = self._partition_filter(["order_month"], [(dt.date(y, m, 1),) for y, m in months])
            orders, deliveries = orders.where(in_months), deliveries.where(in_months)
        return Warehouse(wh.couriers, wh.calendar, orders, conform(deliveries, schemas.DELIVERIES))

    def ledger(self) -> DataFrame:
        df = self.spark.read.schema(schemas.LEDGER).parquet(self.path("mart/ledger"))
        return df.select(*schemas.LEDGER_COLUMNS)

    # -- raw layer -----------------------------------------------------------------------
    def raw(self, feed: str) -> DataFrame | None:
        name = f"raw/{feed}"
        if not self.exists(name):
            return None
        df = self.spark.read.schema(schemas.RAW_PAGES).parquet(self.path(name))
        return df.select(*[F.col(f.name) for f in schemas.RAW_PAGES.fields])

    def land_pages(self, pages: DataFrame) -> None:
        """Land fetched pages (with a ``feed`` column) into the raw layer.

        Per feed, source and day only the latest fetch is kept, comparing the
        incoming pages with what the raw layer already holds for those days;
        only the (day, source) partitions of the incoming pages are rewritten.
        Landing the same pages again changes nothing. Pages of days that the raw
        layer lacks are written once, without a staging copy.
        """
        page = [*RAW_PARTITIONS, "batch_id", "page_offset"]
        incoming = pages.select(*[F.col(f.name) for f in schemas.RAW_PAGES.fields])
        for feed in schemas.FEEDS:
            batch = incoming.where(F.col("feed") == feed)
            existing = self.raw(feed)
            landed_before = False
            if existing is not None:
                held = existing.join(batch.select(*RAW_PARTITIONS).distinct(), RAW_PARTITIONS, "left_semi")
                landed_before = not held.isEmpty()
            if landed_before:
                batch = batch.unionByName(held)
            kept = live_feed_pages(batch)
            # A page of the same fetch landed twice is one page. Page bodies are only compared if there is one.
            if not kept.groupBy(*page).count().where("count > 1").isEmpty():
                kept = kept.dropDuplicates(page)
            target = f"raw/{feed}"
            if landed_before:
                self.replace_partitions(target, kept, RAW_PARTITIONS)
            else:
                (kept.hint("rebalance", *RAW_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*RAW_PARTITIONS).parquet(self.path(target)))

    def raw_pages(self, days=None) -> DataFrame:
        """All landed pages with a ``feed`` column, optionally for some load days only."""
        frames = []
        for feed in schemas.FEEDS:
            df = self.raw(feed)
            if df is None:
                continue
            if days is not None:
                df = df.where(F.col("update_ts").isin(list(days)))
            frames.append(df.withColumn("feed", F.lit(feed)))
        return reduce(DataFrame.unionByName, frames, self.spark.createDataFrame([], schemas.RAW_PAGES))

    # -- ledger ----------------------------------------------------------------------------
    def replace_ledger_months(self, fresh: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
        """Make the ledger rows of the given settlement months exactly ``fresh``.

        Months with fresh rows are rewritten partition by partition. If a month
        that holds rows gets none (every courier of it left), the ledger is
        rewritten whole so that its rows disappear.
        """
        fresh = fresh.select(*schemas.LEDGER_COLUMNS)
        staged = self.stage("ledger-fresh", fresh)
        staged_path = self._staged[-1]
        fresh_months = {(r[0], r[1]) for r in staged.select(*LEDGER_PARTITIONS).distinct().collect()}
        current = self.ledger()
        held = {(r[0], r[1]) for r in current.select(*LEDGER_PARTITIONS).distinct().collect()}
        emptied = (set(months) & held) - fresh_months
        if emptied:
            keep = current
            for y, m in months:
                keep = keep.where(~((F.col("settlement_year") == y) & (F.col("settlement_month") == m)))
            self.replace("mart/ledger", keep.unionByName(staged), LEDGER_PARTITIONS)
        elif fresh_months:
            (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*LEDGER_PARTITIONS).parquet(self.path("mart/ledger")))
        self._remove_staged(staged_path)
        return self.ledger()
