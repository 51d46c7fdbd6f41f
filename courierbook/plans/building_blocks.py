"""The building blocks of the loads and the ledger, each runnable on its own.

The daily load and the ledger are compositions of smaller steps: unnesting
page arrays, typing records, key lookups, the settlement joins, the period and
tier arithmetic, the aggregates, merges, surrogate keys and table checks. Each
function here runs one step over a folder of stored tables and returns its
output, so a step can be inspected, profiled or tested in isolation. They use
exactly the operators the jobs use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.functions import feed_json as fj
from courierbook.operators import core_loads, merge, quality, settlement
from courierbook.operators.sequence import latest_by
from courierbook.plans import feed_reports
from courierbook.plans import warehouse_jobs as jobs
from courierbook.policy import CODED_POLICY
from courierbook.session import scratch_path
from courierbook.sources.pages import all_feed_pages, live_pages
from courierbook.sources.store import TableStore
from courierbook.sources.tables import read_pages, read_stored_warehouse

KEY = schemas.LEDGER_KEY


def latest_order_month(wh) -> tuple[int, int]:
    """The most recent order month of the stored orders (a single value reaches the driver)."""
    cal = wh.calendar.select(F.col("id").alias("calendar_id"), "year", "month")
    row = wh.orders.select("calendar_id").join(cal, "calendar_id").agg(
        F.max(F.struct("year", "month")).alias("m")).first()["m"]
    return row["year"], row["month"]


# -- raw layer ----------------------------------------------------------------------------------

def layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the raw, core and mart tables of an empty warehouse; list each table's columns."""
    store = TableStore(spark, scratch_path(spark, "layers"))
    store.create_missing()
    store.land_pages(all_feed_pages(spark, root))
    tables = {f"raw/{f}": store.raw(f) for f in schemas.FEEDS}
    tables.update({f"core/{k}": v for k, v in store.core().as_dict().items()})
    tables["mart/ledger"] = store.ledger()
    rows = [(name, i, f.name, f.dataType.simpleString()) for name, df in tables.items()
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def scan_raw_day(spark: SparkSession, root: str) -> DataFrame:
    """Land the pages, then read back one load day of the raw layer (partition-pruned)."""
    store = TableStore(spark, scratch_path(spark, "raw-day"))
    store.land_pages(all_feed_pages(spark, root))
    latest_day = store.raw("deliveries").agg(F.max("update_ts")).first()[0]
    return store.raw_pages(days=[latest_day])


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """The three feeds' pages as one frame (UNION ALL by column name, duplicates kept)."""
    return all_feed_pages(spark, root)


# -- parsing ---------------------------------------------------------------------------------------

def explode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every live delivery page that is a JSON array."""
    elements = fj.explode_elements(live_pages(read_pages(spark, root, "deliveries")))
    return elements.select("source", "update_ts", "page_offset", "batch_id", "position", "is_object", "text")


def typed_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed delivery records with per-field presence and cast-failure flags."""
    return feed_reports.live_delivery_records(spark, root).drop("elem", "text")


def distinct_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order and delivery timestamps of the feed (one scan, deduplicated after parsing)."""
    return core_loads.feed_timestamps(feed_reports.live_delivery_records(spark, root))


# -- settlement joins and arithmetic -------------------------------------------------------------

def order_calendar_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Orders joined to the calendar row of their order time (inner)."""
    wh = read_stored_warehouse(spark, root)
    return settlement.orders_with_dates(wh.orders, wh.calendar)


def snowflake_join(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries with their order, courier and order calendar row: the ledger's input rows."""
    wh = read_stored_warehouse(spark, root)
    facts = settlement.settlement_facts(wh)
    names = wh.couriers.select(F.col("id").alias("courier_id"), F.col("name").alias("courier_name"))
    return facts.join(names, "courier_id")


def settlement_period(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery with its settlement year and month (order month plus one)."""
    return settlement.settlement_facts(read_stored_warehouse(spark, root))


def month_filter(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of orders in the warehouse's latest order month; the date range reaches the scan."""
    wh = read_stored_warehouse(spark, root)
    return settlement.settlement_facts(wh, order_months=[latest_order_month(wh)])


def _settled(spark: SparkSession, root: str) -> DataFrame:
    return settlement.settle(read_stored_warehouse(spark, root), CODED_POLICY)


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order amounts (once per delivery) and tips per courier and settlement month."""
    return _settled(spark, root).select(*KEY, "orders_total_sum", "courier_tips_sum", "deliveries")


def distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Exact count of distinct orders per courier and settlement month."""
    return _settled(spark, root).select(*KEY, "orders_count")


def average_rating(spark: SparkSession, root: str) -> DataFrame:
    """Rating sum, count and the mean rounded half up to two places, per courier and month."""
    return _settled(spark, root).select(*KEY, "rating_sum", "rating_count", "rate_avg")


def tier_commission(spark: SparkSession, root: str) -> DataFrame:
    """The rating tier and the commission before any minimum."""
    return _settled(spark, root).select(*KEY, "tier", "commission")


def tier_minimum(spark: SparkSession, root: str) -> DataFrame:
    """The tier's minimum and the commission raised to it."""
    return _settled(spark, root).select(*KEY, "tier", "commission", "tier_minimum", "courier_order_sum")


def processing_fee(spark: SparkSession, root: str) -> DataFrame:
    """The 25 % of the order total the company keeps."""
    return _settled(spark, root).select(*KEY, "orders_total_sum", "order_processing_fee")


def courier_reward(spark: SparkSession, root: str) -> DataFrame:
    """Commission before the minimum plus 95 % of tips."""
    return _settled(spark, root).select(*KEY, "commission", "courier_tips_sum", "courier_reward_sum")


# -- merges and keys -----------------------------------------------------------------------------------

def _window_records(spark: SparkSession, root: str):
    return jobs.feed_records(all_feed_pages(spark, root, ["deliveries", "couriers"]))


def delivery_key_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Feed records with order, courier and time keys resolved against the stored tables."""
    wh = read_stored_warehouse(spark, root)
    deliveries, _ = _window_records(spark, root)
    recs = core_loads.resolve_delivery_keys(deliveries, wh.orders, wh.couriers, wh.calendar)
    return recs.select("source", "update_ts", "page_offset", "position", "delivery_id",
                       F.col("order_id_key").alias("order_key"), F.col("courier_id_key").alias("courier_key"),
                       F.col("delivery_ts_key").alias("calendar_key"), "reasons")


def upsert(spark: SparkSession, root: str) -> DataFrame:
    """The courier dimension after upserting the window's latest snapshot names."""
    wh = read_stored_warehouse(spark, root)
    _, couriers = _window_records(spark, root)
    ok = core_loads.courier_candidates(couriers).where(F.size("reasons") == 0)
    latest = latest_by(ok, ["object_id"], fj.RECORD_ORDER, ["name"])
    return merge.keyed_changes(wh.couriers, latest, "object_id", ["name"])[1]


def insert_missing(spark: SparkSession, root: str) -> DataFrame:
    """The calendar after inserting the feed's unseen timestamps."""
    wh = read_stored_warehouse(spark, root)
    deliveries, _ = _window_records(spark, root)
    rows = core_loads.calendar_rows(core_loads.feed_timestamps(deliveries))
    return merge.new_rows(wh.calendar, rows, "timestamp", match=["year", "month"])[1]


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the feed's new orders: above the stored maximum, consecutive in order-id order."""
    wh = read_stored_warehouse(spark, root)
    deliveries, _ = _window_records(spark, root)
    new = (core_loads.order_candidates(deliveries).where(F.size("reasons") == 0)
           .select(F.col("order_id").alias("object_id")).distinct()
           .join(wh.orders.select("object_id"), "object_id", "left_anti"))
    return merge.assign_ids(new, "object_id", merge.max_id(wh.orders))


# -- table checks ------------------------------------------------------------------------------------------

def _checks(spark: SparkSession, root: str, check) -> DataFrame:
    wh = read_stored_warehouse(spark, root)
    tables = wh.as_dict()
    rules = quality.core_rules()
    return reduce(DataFrame.unionByName, [check(tables[name], rules[name], tables) for name in rules])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns of the four core tables."""
    return _checks(spark, root, lambda df, r, t: quality.check_not_null(df, r.table, r.required))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Range rules of the core tables (month, day, rating, amounts); NULL passes."""
    tables = read_stored_warehouse(spark, root).as_dict()
    parts = [quality.check_ranges(tables[name], r.table, {c: f() for c, f in r.ranges.items()})
             for name, r in quality.core_rules().items() if r.ranges]
    return reduce(DataFrame.unionByName, parts)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing a unique key value with another row."""
    tables = read_stored_warehouse(spark, root).as_dict()
    sizes = quality.table_sizes(tables)
    parts = [quality.check_unique(tables[name], r.table, c, rows=sizes[name])
             for name, r in quality.core_rules().items() for c in r.unique]
    return reduce(DataFrame.unionByName, parts)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys that match no parent row."""
    tables = read_stored_warehouse(spark, root).as_dict()
    sizes = quality.table_sizes(tables)
    parts = [quality.check_reference(tables[name], r.table, c, tables[parent], rows=(sizes[name], sizes[parent]))
             for name, r in quality.core_rules().items() for c, parent in r.references.items()]
    return reduce(DataFrame.unionByName, parts)
