"""Monthly courier settlement: from delivery facts to the payout ledger.

A courier is settled once per *settlement month*, the month after the order
month. The computation is two partial aggregations:

1. per (order, courier, settlement month): the order's amount once, the number
   of its deliveries, and the rating sum, rating count and tips of those
   deliveries;
2. per (courier, settlement month): order count, order totals (once per
   delivery and once per order), rating sum and count, tips, and for every
   tier the per-order pay the written rules would give.

Grouping first by order keeps the shuffle after the order join (which is
already partitioned by order) and makes the second shuffle carry one row per
order, merged map-side, so a courier with a large share of all deliveries does
not pile up in one task. Courier names are joined to the aggregated rows, not
to the deliveries.

Amounts are exact decimals. Tier bounds are compared on the exact mean rating
as integer/decimal inequalities (``rating_sum >= bound * rating_count``), so a
mean of 4.895 stays in the 4.5 tier although it is shown as 4.90.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.policy import CODED_POLICY, PayoutPolicy
from courierbook.sources.tables import Warehouse

KEY = schemas.LEDGER_KEY


def orders_with_dates(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders joined to the calendar row of their order time (inner join)."""
    cal = calendar.select(F.col("id").alias("calendar_id"), F.col("date").alias("order_date"),
                          F.col("timestamp").alias("order_ts"))
    return orders.select(F.col("id").alias("order_id"), F.col("object_id").alias("order_object_id"),
                         F.col("sum").alias("order_sum"), "calendar_id").join(cal, "calendar_id")


def orders_with_months(orders: DataFrame) -> DataFrame:
    """Orders stored by month, with the first day of that month as their date."""
    return orders.select(F.col("id").alias("order_id"), F.col("object_id").alias("order_object_id"),
                         F.col("sum").alias("order_sum"), F.col("order_month").alias("order_date"))


def month_range_filter(date_col: Column, months) -> Column:
    """Half-open date ranges for a set of (year, month) pairs, pushed to the scan."""
    cond = F.lit(False)
    for year, month in months:
        start = dt.date(year, month, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1)
        cond = cond | ((date_col >= F.lit(start)) & (date_col < F.lit(end)))
    return cond


def settlement_facts(wh: Warehouse, order_months=None) -> DataFrame:
    """One row per delivery with its order amount and settlement period.

    Inner joins to the order and the order's calendar row. ``order_months``
    restricts to orders dated in the given (year, month) pairs; the range
    predicate reaches the calendar scan. Orders that come with their
    ``order_month`` aren't looked up in the calendar, and their ``order_date`` is
    the first day of that month.
    """
    if "order_month" in wh.orders.columns:
        orders = orders_with_months(wh.orders)
    else:
        orders = orders_with_dates(wh.orders, wh.calendar)
    if order_months is not None:
        orders = orders.where(month_range_filter(F.col("order_date"), order_months))
    deliveries = wh.deliveries.select(F.col("id").alias("delivery_id"), F.col("object_id").alias("delivery_object_id"),
                                      "order_id", "courier_id", "rate", "tip_sum")
    settle = F.add_months(F.col("order_date"), 1)
    return (deliveries.join(orders.select("order_id", "order_object_id", "order_sum", "order_date"), "order_id")
            .withColumn("settlement_year", F.year(settle))
            .withColumn("settlement_month", F.month(settle)))


def courier_month_totals(facts: DataFrame, policy: PayoutPolicy = CODED_POLICY) -> DataFrame:
    """Aggregates per (courier_id, settlement_year, settlement_month)."""
    per_order = facts.groupBy("order_id", "courier_id", "settlement_year", "settlement_month").agg(
        F.max("order_sum").alias("order_sum"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("rate").alias("rating_sum"),
        F.count("rate").alias("rating_count"),
        F.sum("tip_sum").alias("tips"),
    )
    tier_pay = [
        F.sum(F.greatest(F.col("order_sum") * F.lit(t.rate), F.lit(t.minimum))).alias(f"order_pay_{i}")
        for i, t in enumerate(policy.tiers)
    ]
    return per_order.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("deliveries").alias("deliveries"),
        F.sum(F.col("order_sum") * F.col("deliveries")).alias("total_per_delivery"),
        F.sum("order_sum").alias("total_per_order"),
        F.coalesce(F.sum("rating_sum"), F.lit(0)).alias("rating_sum"),
        F.sum("rating_count").alias("rating_count"),
        F.sum("tips").alias("tips"),
        *tier_pay,
    )


def tier_index(rating_sum: Column, rating_count: Column, policy: PayoutPolicy) -> Column:
    """Index of the tier whose bound the exact mean rating reaches; NULL if unrated."""
    expr = None
    for i, t in reversed(list(enumerate(policy.tiers))):
        if t.lower is None:
            cond = F.lit(True)
        else:
            cond = rating_sum.cast("decimal(20,0)") >= F.lit(t.lower) * rating_count.cast("decimal(20,0)")
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(rating_count > 0, expr)


def _by_tier(idx: Column, values) -> Column:
    out = None
    for i, v in enumerate(values):
        out = F.when(idx == i, v) if out is None else out.when(idx == i, v)
    return out


def rounded_mean_rating(rating_sum: str = "rating_sum", rating_count: str = "rating_count") -> Column:
    """Mean rating rounded half up to two places, computed in integers.

    ``(200 * sum + count) div (2 * count)`` is the mean in hundredths rounded
    half up; no floating point is involved.
    """
    hundredths = F.expr(f"({rating_sum} * 200 + {rating_count}) div ({rating_count} * 2)")
    return F.when(F.col(rating_count) > 0,
                  (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(schemas.RATING_AVG))


def policy_amounts(policy: PayoutPolicy = CODED_POLICY) -> dict[str, Column]:
    """Ledger amounts as expressions over the columns of :func:`courier_month_totals`.

    Besides the ledger columns there are ``tier`` (name, NULL when unrated),
    ``commission`` (before any minimum) and ``tier_minimum``. Under the coded
    rules the minimum is applied once to the month's commission and the reward
    uses the commission before the minimum; under the written rules every order
    is paid at least the minimum and the reward includes it.
    """
    tier = tier_index(F.col("rating_sum"), F.col("rating_count"), policy)
    total = F.col("total_per_order" if policy.count_each_order_once else "total_per_delivery").cast(schemas.AMOUNT)
    minimum = _by_tier(tier, [F.lit(t.minimum) for t in policy.tiers])
    commission = (total * _by_tier(tier, [F.lit(t.rate) for t in policy.tiers])).cast(schemas.DERIVED_AMOUNT)
    if policy.minimum_per_order:
        pay = _by_tier(tier, [F.col(f"order_pay_{i}") for i in range(len(policy.tiers))])
    else:
        pay = F.when(commission < minimum, minimum).otherwise(commission)
    pay = pay.cast(schemas.DERIVED_AMOUNT)
    tips = F.col("tips").cast(schemas.AMOUNT)
    reward_base = pay if policy.reward_includes_minimum else commission
    return {
        "orders_count": F.col("orders_count").cast("bigint"),
        "orders_total_sum": total,
        "rate_avg": rounded_mean_rating(),
        "order_processing_fee": (total * F.lit(policy.processing_fee)).cast(schemas.DERIVED_AMOUNT),
        "courier_order_sum": pay,
        "courier_tips_sum": tips,
        "courier_reward_sum": (reward_base + tips * F.lit(policy.tip_share)).cast(schemas.DERIVED_AMOUNT),
        "tier": _by_tier(tier, [F.lit(t.name) for t in policy.tiers]),
        "commission": commission,
        "tier_minimum": minimum,
    }


def apply_policy(totals: DataFrame, policy: PayoutPolicy = CODED_POLICY) -> DataFrame:
    """The amounts of :func:`policy_amounts` for aggregated courier-months, with their counts."""
    amounts = [column.alias(name) for name, column in policy_amounts(policy).items()]
    return totals.select(*KEY, *amounts, "deliveries", "rating_sum", "rating_count")


def with_courier_names(ledger: DataFrame, couriers: DataFrame) -> DataFrame:
    """Inner join of aggregated rows to the courier dimension for ``courier_name``."""
    names = couriers.select(F.col("id").alias("courier_id"), F.col("name").alias("courier_name"))
    return ledger.join(names, "courier_id")


def settle(wh: Warehouse, policy: PayoutPolicy = CODED_POLICY, order_months=None) -> DataFrame:
    """Ledger rows with their working columns (tier, commission, counts)."""
    facts = settlement_facts(wh, order_months)
    rows = apply_policy(courier_month_totals(facts, policy), policy)
    return with_courier_names(rows, wh.couriers)


def courier_ledger(wh: Warehouse, policy: PayoutPolicy = CODED_POLICY, order_months=None) -> DataFrame:
    """The monthly payout ledger in its stored column layout."""
    return settle(wh, policy, order_months).select(*schemas.LEDGER_COLUMNS)
