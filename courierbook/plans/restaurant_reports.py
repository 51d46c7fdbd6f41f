"""Reports on restaurants: how their names changed, and what they sold each month.

Deliveries carry no restaurant. The link comes from fetches that ask a source
for one restaurant's deliveries of one calendar month; ``update_ts`` is the
first day of that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.functions import feed_json as fj
from courierbook.operators.sequence import latest_by
from courierbook.operators.settlement import rounded_mean_rating
from courierbook.plans.feed_reports import daily_names, name_periods
from courierbook.sources.pages import live_pages
from courierbook.sources.tables import read_page_table, read_table

# Snapshots of restaurants: the common list first, then the lists of single zones.
NAME_TABLES = ["restaurant_pages", "zone_restaurant_pages"]
FETCH_KEY = ["source", "restaurant_id", "update_ts"]
POSITION = ["source", "page_offset", "position"]


def restaurant_day_names(spark: SparkSession, root: str) -> DataFrame:
    """One name per restaurant and day over both kinds of snapshots."""
    snapshots = [
        fj.snapshot_records(fj.explode_elements(live_pages(read_page_table(spark, root, name))).where("is_object"))
        .select(F.lit(rank).alias("list_rank"), *POSITION, "update_ts", "object_id", "name")
        for rank, name in enumerate(NAME_TABLES)]
    return daily_names(snapshots[0].unionByName(snapshots[1]), ["list_rank", *POSITION])


def restaurant_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unchanged restaurant name over the daily snapshots."""
    return name_periods(restaurant_day_names(spark, root))


def restaurant_delivery_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid records of the per-restaurant feed that were delivered in the month asked for."""
    pages = live_pages(read_table(spark, root, "restaurant_delivery_pages"), FETCH_KEY)
    elements = fj.explode_elements(pages, keep=(*FETCH_KEY, "page_offset", "batch_id"))
    same_month = F.trunc("delivery_ts", "month") == F.trunc("update_ts", "month")
    return fj.delivery_records(elements).where(F.col("valid") & same_month)


def month_report_of(records: DataFrame, names: DataFrame) -> DataFrame:
    """Deliveries, orders, amounts and mean rating per restaurant and month.

    ``names`` has one row per restaurant (object_id, clean_name). Every step is
    a partial aggregate, so a restaurant with most of the deliveries is summed
    up before it is shuffled.
    """
    month = ["restaurant_id", "update_ts"]
    counted = latest_by(records, [*month, "delivery_id"], POSITION, [*POSITION, "order_id", "rate", "sum", "tip_sum"])
    orders = counted.groupBy(*month, "order_id").agg(
        F.max(F.struct(*POSITION, "delivery_id", "sum"))["sum"].alias("order_sum"),
        F.count(F.lit(1)).alias("deliveries"), F.sum("tip_sum").alias("tips"),
        F.sum("rate").alias("rating_sum"), F.count("rate").alias("rating_count"))
    totals = orders.groupBy(*month).agg(
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("orders"),
        F.sum("order_sum").cast(schemas.AMOUNT).alias("orders_total_sum"),
        F.sum("tips").cast(schemas.AMOUNT).alias("tips_sum"),
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count"))
    names = names.select(F.col("object_id").alias("restaurant_id"), F.col("clean_name").alias("restaurant_name"))
    return totals.join(names, "restaurant_id", "left").select(
        "restaurant_id", F.col("update_ts").alias("month"), "restaurant_name", "deliveries", "orders",
        "orders_total_sum", "tips_sum", rounded_mean_rating().alias("rate_avg"))


def restaurant_month_report(spark: SparkSession, root: str) -> DataFrame:
    """What each restaurant sold in each month, under its latest name."""
    names = latest_by(restaurant_day_names(spark, root), ["object_id"], ["update_ts"], ["clean_name"])
    return month_report_of(restaurant_delivery_records(spark, root), names)
