"""Finding deliveries that the daily feed lost, in the feed by restaurant, and loading them.

Unreadable pages and failed checks keep deliveries out of the warehouse, and
their couriers unpaid. The per-restaurant feed may hold them as well.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook.functions import feed_json as fj
from courierbook.operators import core_loads
from courierbook.operators.sequence import latest_by
from courierbook.plans import warehouse_jobs as jobs
from courierbook.plans.restaurant_reports import restaurant_delivery_records
from courierbook.session import scratch_path
from courierbook.sources import key_index
from courierbook.sources.pages import all_feed_pages
from courierbook.sources.store import TableStore
from courierbook.sources.tables import Warehouse, read_stored_warehouse

RECOVERY_ORDER = ["update_ts", "source", "restaurant_id", "page_offset", "position"]


def missing_deliveries(wh: Warehouse, records: DataFrame) -> DataFrame:
    """The last record of each delivery that ``wh`` lacks and whose courier it knows."""
    records = records.drop("elem", "text")
    known = wh.couriers.select(F.col("object_id").alias("courier_id"))
    loaded = wh.deliveries.select(F.col("object_id").alias("delivery_id"))
    lost = records.join(loaded, "delivery_id", "left_anti").join(known, "courier_id", "left_semi")
    return latest_by(lost, ["delivery_id"], RECOVERY_ORDER, [c for c in records.columns if c != "delivery_id"])


def recover_into(store: TableStore, records: DataFrame) -> DataFrame:
    """Load the deliveries that the store's tables lack, with their orders; returns their records.

    Orders that are stored already keep their values. The ledger months of the
    recovered deliveries are refreshed. Running it again finds nothing more.
    """
    spark = store.spark
    stale = store.finish_interrupted()
    records = store.stage("restaurant-records", records.drop("elem", "text"))
    named = records.select(F.col("delivery_id").alias("object_id"))
    loaded = key_index.rows_with(store.core_table("deliveries").select("object_id"), "object_id", named, store.stage)
    folder = scratch_path(spark, "recovered")
    missing_deliveries(replace(store.core(), deliveries=loaded), records).write.parquet(folder)
    found = spark.read.parquet(folder)
    # The store lacks these deliveries, so only their orders and times are looked up in it.
    base = jobs.touched_part(store, found.withColumn("delivery_id", F.lit(None).cast("string")))
    new_orders = found.join(base.orders.select(F.col("object_id").alias("order_id")), "order_id", "left_anti")
    no_couriers = fj.snapshot_records(fj.explode_elements(store.raw_pages().limit(0)))
    result = core_loads.load_feed(base, found, no_couriers, order_records=new_orders,
                                  stage=jobs.checked_stage(store), claims=store.claims())
    wh, months, renamed = jobs.write_result(store, base, result, store.raw_pages().limit(0), "recovered", stale)
    jobs.refresh_ledger(store, wh, months, renamed)
    order_month = F.trunc("order_ts", "month")
    return found.select(*fj.DELIVERY_FIELDS, F.date_add(F.add_months(order_month, 1), 9).alias("payout_date"))


def recover_missing_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Load the window's feed, then the deliveries it lacks; returns these with the day they are paid."""
    store = jobs.open_store(spark, scratch_path(spark, "recovery"), read_stored_warehouse(spark, root))
    jobs.load_delivery_facts_of(store, all_feed_pages(spark, root, ["deliveries", "couriers"]))
    store.cleanup()
    return recover_into(store, restaurant_delivery_records(spark, root)).select(
        "delivery_id", "order_id", "courier_id", "address", "order_ts", "delivery_ts", "rate", "sum", "tip_sum",
        "payout_date")
