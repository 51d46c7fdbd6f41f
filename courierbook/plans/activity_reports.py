"""How many couriers, orders and open deliveries there are at a time.

Distinct couriers don't add up over months, so each month keeps bitmaps of the
surrogate ids that were active. Bitmaps of several months merge into exact counts
for any longer period without reading deliveries again.

Open deliveries are counted by adding up changes in time order. No day is added up
in one task: each minute is, then the minutes of a day from their sums, then the days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierbook.operators import settlement
from courierbook.session import staged
from courierbook.sources.tables import Warehouse, read_stored_warehouse

PERIODS = ["month", "quarter", "year"]


# -- distinct couriers and orders ----------------------------------------------------------

def monthly_bitmaps(wh: Warehouse) -> DataFrame:
    """Per settlement month the ids of its couriers and orders: ``month``, ``kind``, ``bucket``, ``ids``.

    A bitmap holds one bucket of 32,768 neighbouring ids.
    """
    month = F.make_date("settlement_year", "settlement_month", F.lit(1))
    active = settlement.settlement_facts(wh).select(month.alias("month"), F.explode(F.create_map(
        F.lit("courier"), "courier_id", F.lit("order"), "order_id")).alias("kind", "id"))
    return active.groupBy("month", "kind", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))


def distinct_over(bitmaps: DataFrame, period: Column) -> DataFrame:
    """Exact numbers of couriers and orders per ``period``, an expression over ``month``."""
    merged = bitmaps.groupBy(period.alias("period_start"), "kind", "bucket").agg(F.bitmap_or_agg("ids").alias("ids"))
    count = lambda kind: F.sum(F.when(F.col("kind") == kind, F.bitmap_count("ids")).otherwise(0))
    return merged.groupBy("period_start").agg(count("courier").alias("couriers"), count("order").alias("orders"))


def activity_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Couriers paid and orders settled in each month, quarter and year, each counted once per period."""
    bitmaps = staged(monthly_bitmaps(read_stored_warehouse(spark, root)), "monthly-bitmaps")
    found = None
    for period in PERIODS:
        rows = distinct_over(bitmaps, F.trunc("month", period)).select(F.lit(period).alias("period"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found


# -- open deliveries -------------------------------------------------------------------------

def open_delivery_changes(wh: Warehouse) -> DataFrame:
    """How the number of open deliveries changes at each ``time``, with a row of no change at each midnight.

    A delivery is open from its order's time until its own; one delivered no later than ordered never is.
    """
    stamps = wh.calendar.select(F.col("id").alias("calendar_id"), F.col("timestamp").alias("time"))
    orders = wh.orders.join(stamps, "calendar_id").select(F.col("id").alias("order_id"), F.col("time").alias("ordered"))
    times = wh.deliveries.select("order_id", "calendar_id").join(orders, "order_id").join(stamps, "calendar_id")
    is_open = (F.col("ordered") < F.col("time")).cast("int")
    changes = times.select(F.explode(F.array(
        F.struct(F.col("ordered").alias("time"), is_open.alias("change")),
        F.struct("time", (-is_open).alias("change")))).alias("c")).select("c.*")
    changes = staged(changes.groupBy("time").agg(F.sum("change").alias("change")), "open-changes")
    ends = changes.agg(F.to_date(F.min("time")).alias("first"), F.to_date(F.max("time")).alias("last"))
    midnights = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("time"), F.lit(0).cast("bigint").alias("change"))
    return changes.unionByName(midnights)


def peak_open_deliveries_of(wh: Warehouse) -> DataFrame:
    """Per day the most deliveries open at once, and the first moment at which that many were."""
    changes = open_delivery_changes(wh).groupBy("time").agg(F.sum("change").alias("change")).select(
        F.to_date("time").alias("day"), (F.hour("time") * 60 + F.minute("time")).alias("minute"), "time", "change")
    rising = changes.withColumn("level", F.sum("change").over(Window.partitionBy("day", "minute").orderBy("time")))
    # The earlier of two equal levels counts as the higher one.
    earlier = -F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("time"))
    minutes = rising.groupBy("day", "minute").agg(
        F.sum("change").alias("change"), F.max(F.struct("level", earlier.alias("earlier"), "time")).alias("peak"))

    def before(order: str, *within: str) -> Column:
        window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("change").over(window), F.lit(0))

    placed = minutes.withColumn("open", before("minute", "day"))
    days = placed.groupBy("day").agg(F.sum("change").alias("change"), F.max(F.struct(
        (F.col("open") + F.col("peak.level")).alias("level"), F.col("peak.earlier").alias("earlier"),
        F.col("peak.time").alias("time"))).alias("peak"))
    return days.withColumn("open", before("day")).select(
        "day", (F.col("open") + F.col("peak.level")).alias("peak"), F.col("peak.time").alias("peak_at"))


def peak_open_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The most deliveries under way at the same time on each day, to plan how many couriers are needed."""
    return peak_open_deliveries_of(read_stored_warehouse(spark, root))
