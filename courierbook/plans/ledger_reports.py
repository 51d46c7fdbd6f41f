"""Ledger and settlement reports over the stored warehouse.

Each public function takes a session and the folder holding the warehouse
tables and returns a lazy DataFrame; the ``*_of`` variants take the tables
directly so callers can run them over freshly loaded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.operators import settlement
from courierbook.policy import CODED_POLICY, WRITTEN_POLICY
from courierbook.sources.tables import Warehouse, read_stored_warehouse

KEY = schemas.LEDGER_KEY
MONTH = ["settlement_year", "settlement_month"]


# -- the ledger itself -------------------------------------------------------

def courier_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payout ledger under the coded rules, for every settlement month."""
    return settlement.courier_ledger(read_stored_warehouse(spark, root), CODED_POLICY)


def courier_ledger_per_order(spark: SparkSession, root: str) -> DataFrame:
    """The ledger under the written rules: 5 % low tier, minimum per order, minimum in the reward."""
    return settlement.courier_ledger(read_stored_warehouse(spark, root), WRITTEN_POLICY)


def payouts_due_of(ledger: DataFrame) -> DataFrame:
    """What is paid on the 10th of each settlement month; unrated rows cannot be paid."""
    return ledger.where(F.col("courier_reward_sum").isNotNull()).select(
        "courier_id", "courier_name", *MONTH,
        F.make_date(F.col("settlement_year"), F.col("settlement_month"), F.lit(10)).alias("payout_date"),
        F.col("courier_reward_sum").alias("amount"),
    )


def payouts_due(spark: SparkSession, root: str) -> DataFrame:
    """Payments due on the 10th of every settlement month under the coded ledger."""
    return payouts_due_of(courier_ledger(spark, root))


def ledger_policy_diff_of(wh: Warehouse) -> DataFrame:
    """Coded against written pay per courier and settlement month.

    Both policies are columns of one aggregated row: the per-order pay of every
    written tier is computed in the same pass as the coded totals.
    """
    totals = settlement.courier_month_totals(settlement.settlement_facts(wh), WRITTEN_POLICY)
    totals = totals.join(wh.couriers.select(F.col("id").alias("courier_id")), "courier_id", "left_semi")
    coded, written = settlement.policy_amounts(CODED_POLICY), settlement.policy_amounts(WRITTEN_POLICY)
    return totals.select(
        *KEY, coded["courier_order_sum"].alias("code_order_sum"), coded["courier_reward_sum"].alias("code_reward_sum"),
        written["courier_order_sum"].alias("prose_order_sum"), written["courier_reward_sum"].alias("prose_reward_sum"),
        (written["courier_reward_sum"] - coded["courier_reward_sum"]).cast("decimal(21,4)").alias("reward_gap"))


def ledger_policy_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per courier and settlement month, pay under the coded and the written rules."""
    return ledger_policy_diff_of(read_stored_warehouse(spark, root))


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Couriers per rating tier and settlement month, and how many are raised to the minimum."""
    rows = settlement.settle(read_stored_warehouse(spark, root), CODED_POLICY)
    tier = F.coalesce(F.col("tier"), F.lit("unrated"))
    return rows.groupBy(*MONTH, tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("couriers"),
        F.count(F.when(F.col("commission") < F.col("tier_minimum"), 1)).alias("raised"),
        F.sum("courier_order_sum").cast("decimal(30,4)").alias("payout"),
    )


def top_couriers_by_reward(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` best-paid couriers of each settlement month (ties by courier id).

    ``row_number`` filtered by a constant lets Spark keep only the top rows of
    each month per task before the shuffle.
    """
    ledger = courier_ledger(spark, root).where(F.col("courier_reward_sum").isNotNull())
    w = Window.partitionBy(*MONTH).orderBy(F.col("courier_reward_sum").desc(), F.col("courier_id"))
    ranked = ledger.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(*MONTH, F.col("rank").cast("int"), "courier_id", "courier_name",
                         "courier_reward_sum")


def settlement_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Finance summary per settlement month under the coded rules."""
    ledger = courier_ledger(spark, root)
    return ledger.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("couriers"),
        F.count(F.when(F.col("rate_avg").isNull(), 1)).alias("unrated"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
        F.sum("orders_total_sum").cast("decimal(28,2)").alias("orders_total_sum"),
        F.sum("order_processing_fee").cast("decimal(30,4)").alias("order_processing_fee"),
        F.sum("courier_order_sum").cast("decimal(30,4)").alias("courier_order_sum"),
        F.sum("courier_tips_sum").cast("decimal(28,2)").alias("courier_tips_sum"),
        F.sum("courier_reward_sum").cast("decimal(30,4)").alias("courier_reward_sum"),
    )


def cumulative_payouts(spark: SparkSession, root: str) -> DataFrame:
    """Running total owed per courier over its settlement months.

    The window is partitioned by courier; a courier has one row per month, so
    each partition is bounded by the number of months, not by deliveries.
    """
    ledger = courier_ledger(spark, root)
    w = (Window.partitionBy("courier_id").orderBy(*MONTH)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.coalesce(F.sum("courier_reward_sum").over(w), F.lit(0))
    return ledger.select(*KEY, F.col("courier_reward_sum").alias("month_reward"),
                         running.cast("decimal(30,4)").alias("total_to_date"))


def unrated_courier_months(spark: SparkSession, root: str) -> DataFrame:
    """Courier-months without a single rating, to be settled by hand."""
    rows = settlement.settle(read_stored_warehouse(spark, root), CODED_POLICY)
    return rows.where(F.col("rating_count") == 0).select(
        *KEY, F.col("deliveries").cast("bigint"), "orders_total_sum")


# -- delivery-level analytics -------------------------------------------------

def approx_monthly_activity(spark: SparkSession, root: str, sketch_bits: int = 17) -> DataFrame:
    """Approximate distinct orders and couriers per settlement month, from one small sketch per month and task.

    A sketch has 2 to the power of ``sketch_bits`` registers; with 17 bits its
    standard error is about 0.3 %.
    """
    facts = settlement.settlement_facts(read_stored_warehouse(spark, root))
    return facts.groupBy(*MONTH).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", sketch_bits)).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("courier_id", sketch_bits)).alias("approx_couriers"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def _deliveries_with_times(wh: Warehouse) -> DataFrame:
    """Deliveries with their order and both calendar rows (order time and delivery time)."""
    orders = settlement.orders_with_dates(wh.orders, wh.calendar)
    delivery_cal = wh.calendar.select(F.col("id").alias("delivery_calendar_id"),
                                      F.col("date").alias("delivery_date"),
                                      F.col("timestamp").alias("delivery_ts"))
    deliveries = wh.deliveries.select(F.col("object_id").alias("delivery_object_id"), "order_id",
                                      "courier_id", "rate",
                                      F.col("calendar_id").alias("delivery_calendar_id"))
    return deliveries.join(orders, "order_id").join(delivery_cal, "delivery_calendar_id")


def delivery_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order-to-delivery minutes per order month."""
    df = _deliveries_with_times(read_stored_warehouse(spark, root))
    minutes = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("delivery_ts")) / F.lit(60_000_000.0)
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    out = df.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
    return out.select("order_year", "order_month", "deliveries",
                      F.col("q")[0].cast("double").alias("p50_minutes"),
                      F.col("q")[1].cast("double").alias("p90_minutes"))


def courier_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per rating (1-5 and unrated) per courier and order month."""
    wh = read_stored_warehouse(spark, root)
    facts = wh.deliveries.select("order_id", "courier_id", "rate").join(
        settlement.orders_with_dates(wh.orders, wh.calendar).select("order_id", "order_date"), "order_id")
    counts = [F.count(F.when(F.col("rate") == k, 1)).alias(f"r{k}") for k in range(1, 6)]
    return facts.groupBy("courier_id", F.year("order_date").alias("order_year"),
                         F.month("order_date").alias("order_month")).agg(
        *counts, F.count(F.when(F.col("rate").isNull(), 1)).alias("unrated"))


def cross_month_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries made in a later calendar month than their order."""
    df = _deliveries_with_times(read_stored_warehouse(spark, root))
    order_month = F.trunc("order_date", "month")
    delivery_month = F.trunc("delivery_date", "month")
    return df.where(delivery_month > order_month).select(
        F.col("delivery_object_id").alias("delivery_id"),
        F.col("order_object_id").alias("order_id"),
        order_month.alias("order_month"), delivery_month.alias("delivery_month"))


def repeat_delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with two or more deliveries, which the coded ledger sums once per delivery."""
    wh = read_stored_warehouse(spark, root)
    per_order = wh.deliveries.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("courier_id").alias("couriers")).where(F.col("deliveries") >= 2)
    orders = wh.orders.select(F.col("id").alias("order_id"), F.col("object_id").alias("order_object_id"),
                              F.col("sum").alias("order_sum"))
    return per_order.join(orders, "order_id").select(
        F.col("order_object_id").alias("order_id"), "deliveries", "couriers", "order_sum",
        (F.col("order_sum") * F.col("deliveries")).cast("decimal(38,2)").alias("counted_sum"))


def courier_tier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per courier and settlement month, the coded tier and the tier of its previous settled month.

    Shows couriers moving between commission tiers. ``changed`` is true when the
    courier had an earlier ledger month in a different tier ('unrated' counts as
    a tier). The window is partitioned by courier over one row per month.
    """
    rows = settlement.settle(read_stored_warehouse(spark, root), CODED_POLICY)
    tier = F.coalesce(F.col("tier"), F.lit("unrated"))
    w = Window.partitionBy("courier_id").orderBy(*MONTH)
    previous = F.lag(tier).over(w)
    return rows.select(*KEY, tier.alias("tier"), previous.alias("previous_tier")).withColumn(
        "changed", F.coalesce(F.col("previous_tier") != F.col("tier"), F.lit(False)))
