"""How many feed records the loads set aside, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook.operators import core_loads
from courierbook.plans.feed_reports import live_delivery_records, live_snapshot_records
from courierbook.sources.tables import read_table


def _known_from(stored: DataFrame, loadable: DataFrame, key: str) -> DataFrame:
    """The first load day on which an id resolves; ids that are stored already have an early date."""
    always = stored.select(F.col("object_id").alias(key), F.lit("0001-01-01").cast("date").alias("day"))
    return always.unionByName(loadable.select(key, F.col("update_ts").alias("day"))).groupBy(key).agg(
        F.min("day").alias(f"{key}_from"))


def quarantine_summary_of(deliveries: DataFrame, couriers: DataFrame, stored_couriers: DataFrame,
                          stored_orders: DataFrame) -> DataFrame:
    """Records per load, load day and reason; a record counts under each of its reasons.

    Deliveries are first counted per (day, order, courier, reasons of their own
    fields), so a courier with most of the records is a few rows per order when
    the known ids are looked up.
    """
    courier_records = core_loads.courier_candidates(couriers)
    order_records = core_loads.order_candidates(deliveries)
    no_reason = F.size("reasons") == 0
    known_couriers = _known_from(
        stored_couriers, courier_records.where(no_reason).withColumnRenamed("object_id", "courier_id"), "courier_id")
    known_orders = _known_from(stored_orders, order_records.where(no_reason), "order_id")

    own = F.filter(F.array(*core_loads.delivery_field_checks()), lambda r: r.isNotNull())
    counted = deliveries.where("is_object").select("update_ts", "order_id", "courier_id", own.alias("own")).groupBy(
        "update_ts", "order_id", "courier_id", "own").agg(F.count(F.lit(1)).alias("n"))
    looked_up = counted.join(known_orders, "order_id", "left").join(known_couriers, "courier_id", "left")

    def unknown(key: str, reason: str):
        known = F.coalesce(F.col(f"{key}_from") <= F.col("update_ts"), F.lit(False))
        return F.when(F.col(key).isNotNull() & ~known, F.lit(reason))

    lookups = F.filter(F.array(unknown("order_id", "unknown_order"), unknown("courier_id", "unknown_courier")),
                       lambda r: r.isNotNull())
    frames = [
        courier_records.select(F.lit("couriers").alias("load"), "update_ts", "reasons", F.lit(1).alias("n")),
        order_records.select(F.lit("orders").alias("load"), "update_ts", "reasons", F.lit(1).alias("n")),
        looked_up.select(F.lit("deliveries").alias("load"), "update_ts", F.concat("own", lookups).alias("reasons"), "n"),
    ]
    return reduce(DataFrame.unionByName, frames).select(
        "load", "update_ts", F.explode("reasons").alias("reason"), "n").groupBy("load", "update_ts", "reason").agg(
        F.sum("n").cast("bigint").alias("records"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Feed records that the courier, order and delivery loads set aside, per load day and reason."""
    return quarantine_summary_of(
        live_delivery_records(spark, root), live_snapshot_records(spark, root, "couriers"),
        read_table(spark, root, "courier_dim"), read_table(spark, root, "order_facts"))
