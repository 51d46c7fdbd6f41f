"""Payouts in detail: what each delivery adds to a reward, and what was paid too much or too little."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.operators import core_loads, merge, settlement
from courierbook.plans.warehouse_jobs import feed_records, next_month, staged_feed_records, touched_part
from courierbook.policy import CODED_POLICY, PayoutPolicy
from courierbook.session import scratch_path
from courierbook.sources.pages import all_feed_pages, live_feed_pages
from courierbook.sources.store import TableStore, with_order_month
from courierbook.sources.tables import Warehouse, read_stored_warehouse

PAYOUT_DAY = 10
MONTH = ["settlement_year", "settlement_month"]


# -- statement lines -------------------------------------------------------------------

def payout_statement_lines_of(wh: Warehouse, policy: PayoutPolicy = CODED_POLICY) -> DataFrame:
    """One line per delivery; a courier-month's lines add up to its reward in the coded ledger.

    The commission rate depends on the month's mean rating, so the month's
    ratings are summed first and joined back to the deliveries.
    """
    facts = settlement.settlement_facts(wh)
    ratings = facts.groupBy(*schemas.LEDGER_KEY).agg(F.sum("rate").alias("rating_sum"),
                                                    F.count("rate").alias("rating_count"))
    tier = settlement.tier_index(F.col("rating_sum"), F.col("rating_count"), policy)
    rate = F.array(*[F.lit(t.rate).cast("decimal(3,2)") for t in policy.tiers])
    rates = ratings.join(wh.couriers.select(F.col("id").alias("courier_id")), "courier_id", "left_semi").select(
        *schemas.LEDGER_KEY, F.get(rate, tier).alias("commission_rate"))
    lines = facts.join(rates, schemas.LEDGER_KEY)
    commission = (F.col("order_sum") * F.col("commission_rate")).cast(schemas.DERIVED_AMOUNT)
    tip_share = (F.col("tip_sum") * F.lit(policy.tip_share)).cast(schemas.DERIVED_AMOUNT)
    return lines.select(
        F.col("delivery_id").alias("id"), F.col("delivery_object_id").alias("delivery_id"),
        F.col("order_object_id").alias("order_id"), *schemas.LEDGER_KEY, "order_sum", "commission_rate",
        commission.alias("commission"), tip_share.alias("tip_share"),
        (commission + tip_share).cast(schemas.DERIVED_AMOUNT).alias("line_total"))


def payout_statement_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each stored delivery adds to its courier's reward."""
    return payout_statement_lines_of(read_stored_warehouse(spark, root))


# -- corrections -----------------------------------------------------------------------

def payout_date() -> Column:
    return F.make_date("settlement_year", "settlement_month", F.lit(PAYOUT_DAY))


def rewards(wh: Warehouse, order_months=None) -> DataFrame:
    """Reward per courier's feed id and settlement month; a month without ratings counts as 0."""
    ids = wh.couriers.select(F.col("id").alias("courier_id"), F.col("object_id").alias("courier_object_id"))
    return settlement.courier_ledger(wh, order_months=order_months).join(ids, "courier_id").select(
        "courier_object_id", *MONTH, F.coalesce("courier_reward_sum", F.lit(0)).cast(
            schemas.DERIVED_AMOUNT).alias("reward"))


class KnownPages:
    """Fetched pages, parsed once, and the tables as they are after loading those known at some time onto ``base``.

    Nothing is written to a store. Only the rows that the pages name take part
    in the loads; the others join their results.
    """

    def __init__(self, base: Warehouse, pages: DataFrame):
        self.pages = pages
        self.store = store = TableStore(pages.sparkSession, scratch_path(pages.sparkSession, "as-known"), base)
        self.records = staged_feed_records(store, pages, feed_records(pages, every_fetch=True, more=["fetched_at"]))
        self.part = touched_part(store, self.records[0])
        #: The starting tables; orders come with their month, so that settling them needs no calendar.
        self.base = replace(base, orders=store.stage(
            "orders-by-month", with_order_month(base.orders, base.calendar), ["order_month"]))
        # Each load is made on its own, so the new ids of all follow the largest ones of the starting tables.
        largest = {key: merge.max_id(table) for key, table in base.as_dict().items()}
        self.claims = {key: partial(lambda last, count: last, last) for key, last in largest.items()}

    def loaded_warehouse(self, until: dt.datetime | None = None) -> Warehouse:
        """The tables after loading every day of the pages, or of those fetched before ``until``."""
        known = F.lit(True) if until is None else F.col("fetched_at") < F.lit(until)
        deliveries, couriers = (
            live_feed_pages(self.pages.where(known), records.where(known).withColumn("feed", F.lit(feed)))
            for feed, records in zip(("deliveries", "couriers"), self.records))
        base, part = self.base, self.part
        loaded = core_loads.load_feed(part, deliveries, couriers, day_by_day=True, stage=self.store.stage, claims=self.claims)
        changes = loaded.changes
        calendar = base.calendar.unionByName(changes["calendar"])
        orders = with_order_month(changes["orders"], part.calendar.unionByName(changes["calendar"]))
        orders, facts = (merge.rows_left(getattr(base, key), getattr(part, key), changes[key]).unionByName(changed)
                         for key, changed in (("orders", orders), ("deliveries", changes["deliveries"])))
        return Warehouse(loaded.warehouse.couriers, calendar, orders, facts)


def payout_corrections_of(base: Warehouse, pages: DataFrame) -> DataFrame:
    """Rewards as known on each payout date against the rewards known now, where they differ.

    ``pages`` are fetched pages with a ``feed`` column. Payout dates up to the
    first fetch were paid from ``base``; each later one is computed again from
    the pages fetched before it, for its own month alone. The loop runs once per
    month between the first and the last fetch.
    """
    first, last = pages.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    known = KnownPages(base, pages)
    owed = rewards(known.loaded_warehouse())
    if first is None:
        return _differences(rewards(known.base), owed)
    paid = [rewards(known.base).where(payout_date().cast("timestamp_ntz") <= F.lit(first))]
    year, month = first.year, first.month
    while (payday := dt.datetime(year, month, PAYOUT_DAY)) <= last:
        if payday > first:
            order_month = (year - 1, 12) if month == 1 else (year, month - 1)
            paid.append(rewards(known.loaded_warehouse(until=payday), [order_month]))
        year, month = next_month(year, month)
    settled = payout_date().cast("timestamp_ntz") <= F.lit(last)
    return _differences(reduce(DataFrame.unionByName, paid), owed.where(settled))


def _differences(paid: DataFrame, owed: DataFrame) -> DataFrame:
    key = ["courier_object_id", *MONTH]
    both = paid.withColumnRenamed("reward", "paid").join(owed.withColumnRenamed("reward", "owed"), key, "full_outer")
    amounts = [F.coalesce(c, F.lit(0)).cast(schemas.DERIVED_AMOUNT).alias(c) for c in ("paid", "owed")]
    return both.select(*key, *amounts).where("paid != owed").withColumn(
        "correction", (F.col("owed") - F.col("paid")).cast("decimal(21,4)"))


def payout_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Per courier and settlement month, how much too little (or, negative, too much) was paid."""
    return payout_corrections_of(read_stored_warehouse(spark, root),
                                 all_feed_pages(spark, root, ["deliveries", "couriers"]))
