"""Statement lines, corrections, restaurant reports, the quarantine summary, fetching and recovery."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from courierbook.operators import core_loads
from courierbook.plans import payout_reports, quarantine_reports, recovery, restaurant_reports, warehouse_jobs as J
from courierbook.plans.ledger_reports import courier_ledger
from courierbook.session import scratch_path
from courierbook.sources.fetch_days import land_days
from courierbook.sources.pages import all_feed_pages
from courierbook.sources.store import TableStore
from courierbook.sources.tables import read_stored_warehouse
from made_up_feed import PAGES, day_pages, delivery


def test_statement_lines_add_up_to_the_ledger(spark, sf001):
    lines = payout_reports.payout_statement_lines(spark, sf001)
    key = ["courier_id", "settlement_year", "settlement_month"]
    sums = {tuple(r)[:3]: r.total for r in lines.groupBy(*key).agg(F.sum("line_total").alias("total")).collect()}
    ledger = {(r.courier_id, r.settlement_year, r.settlement_month): r.courier_reward_sum
              for r in courier_ledger(spark, sf001).collect()}
    assert sums == ledger and ledger


def test_late_delivery_is_a_correction(spark):
    """A delivery of June that arrives after the tenth of July was not in July's payout."""
    base = J.open_store(spark, scratch_path(spark, "corrections")).core()
    first = day_pages(spark, dt.date(2023, 7, 1), [delivery(1, "2023-06-30")])
    late = day_pages(spark, dt.date(2023, 7, 12), [delivery(2, "2023-06-30"), delivery(3, "2023-07-11")], batch=2)
    rows = payout_reports.payout_corrections_of(base, first.unionByName(late)).collect()
    # One delivery earns 10 % of 1000 and 95 % of 10. July's own deliveries are not due yet.
    assert [tuple(r) for r in rows] == [("c1", 2023, 7, Decimal("109.5"), Decimal("219"), Decimal("109.5"))]


def test_payouts_of_several_dates_share_the_parsed_pages_and_the_lookups(spark, monkeypatch):
    """A later fetch lowers a rating after July's payout, and brings a delivery of July after August's."""
    start = J.open_store(spark, scratch_path(spark, "start"))
    J.load_delivery_facts_of(start, day_pages(spark, dt.date(2023, 6, 1), [delivery(9, "2023-05-20")]))
    staged, stage = [], TableStore.stage
    monkeypatch.setattr(TableStore, "stage", lambda store, name, *args, **kwargs: (
        staged.append(name), stage(store, name, *args, **kwargs))[1])
    day = dt.date(2023, 7, 1)
    pages = [day_pages(spark, day, [delivery(1, "2023-06-30")]),
             day_pages(spark, day, [delivery(1, "2023-06-30", rate=1)], batch=2, fetched=dt.datetime(2023, 7, 10)),
             day_pages(spark, dt.date(2023, 8, 12), [delivery(2, "2023-07-30")], batch=3)]
    rows = payout_reports.payout_corrections_of(start.core(), reduce(DataFrame.unionByName, pages)).collect()
    # One delivery earns 95 % of 10 and, by its rating, 10 % or 6 % of 1000; its courier had no pay in August.
    assert {tuple(r)[1:] for r in rows} == {(2023, 7, Decimal("109.5"), Decimal("69.5"), Decimal("-40")),
                                            (2023, 8, Decimal(0), Decimal("109.5"), Decimal("109.5"))}
    assert staged.count("deliveries-changed") + staged.count("orders-changed") == 6      # the loads known now, in July and in August
    assert all(staged.count(name) == 1 for name in ("records-deliveries", "named-orders", "named-calendar"))


def _snapshots(spark, folder, table, days):
    rows = [(i, i, "zone-00", day, 0, dt.datetime(2023, 7, 9), body, "") for i, (day, body) in enumerate(days)]
    spark.createDataFrame(rows, PAGES).drop("feed").write.parquet(f"{folder}/{table}.parquet")


def test_restaurant_names_return_and_days_off_do_not_end_a_period(spark, scratch):
    day = [dt.date(2023, 7, d) for d in range(1, 6)]
    named = lambda name: json.dumps([{"_id": "r1", "name": name}])
    _snapshots(spark, scratch, "restaurant_pages", [(day[0], named(" Old \t name")), (day[1], "[]"), (day[2], "[{")])
    _snapshots(spark, scratch, "zone_restaurant_pages",
               [(day[0], named("Old name")), (day[3], named("OLD NAME")), (day[4], named("Old name"))])
    rows = restaurant_reports.restaurant_name_history(spark, scratch).orderBy("valid_from").collect()
    assert [tuple(r) for r in rows] == [("r1", "Old name", day[0], day[3]), ("r1", "OLD NAME", day[3], day[4]),
                                        ("r1", "Old name", day[4], None)]


def test_month_report_counts_each_delivery_and_order_once(spark):
    month = dt.date(2023, 7, 1)
    rows = [("r1", month, "z", 0, 0, "d1", "o1", 4, Decimal(100), Decimal(1)),
            ("r1", month, "z", 0, 1, "d1", "o1", 5, Decimal(200), Decimal(2)),    # sent again: this one counts
            ("r1", month, "z", 50, 0, "d2", "o1", None, Decimal(300), Decimal(3)),
            ("r2", month, "z", 0, 0, "d3", "o3", None, Decimal(7), Decimal(0))]
    records = spark.createDataFrame(
        rows, "restaurant_id string, update_ts date, source string, page_offset bigint, position int, "
              "delivery_id string, order_id string, rate int, sum decimal(18,2), tip_sum decimal(18,2)")
    names = spark.createDataFrame([("r1", "One")], "object_id string, clean_name string")
    got = {tuple(r) for r in restaurant_reports.month_report_of(records, names).collect()}
    assert got == {("r1", month, "One", 2, 1, Decimal(300), Decimal(5), Decimal(5)),
                   ("r2", month, None, 1, 1, Decimal(7), Decimal(0), None)}


def test_quarantine_summary_counts_what_the_loads_reject(spark, sf01):
    store = J._fresh_store(spark, sf01, "summary-test")
    records = J.staged_feed_records(store, all_feed_pages(spark, sf01))
    result = core_loads.load_feed(read_stored_warehouse(spark, sf01), *records, day_by_day=True, stage=store.stage)
    expected = {}
    for load, rows in {"couriers": result.courier_rejects, "orders": result.order_rejects,
                       "deliveries": result.delivery_quarantine}.items():
        for r in rows.select("update_ts", F.explode("reasons")).collect():
            expected[load, r[0], r[1]] = expected.get((load, r[0], r[1]), 0) + 1
    got = {tuple(r)[:3]: r.records for r in quarantine_reports.quarantine_summary(spark, sf01).collect()}
    assert got == expected and {k[0] for k in got} == {"couriers", "orders", "deliveries"}


def test_days_are_landed_whole_or_not_at_all(spark):
    day = dt.date(2023, 7, 1)
    # Made-up answers by (source, fetch, offset); other offsets are empty. b's second fetch is cut off.
    answers = {("a", 1, 0): '[{"x":  1}]', ("a", 1, 50): "[2]", ("a", 3, 0): "[3]",
               ("b", 2, 0): "[4]", ("b", 4, 0): "[5]", ("b", 4, 50): "[{", ("d", 6, 0): '{"error": "busy"}'}
    requests = spark.createDataFrame(
        [("deliveries", s, day, b) for s, b in [("a", 1), ("a", 3), ("b", 2), ("b", 4), ("c", 5), ("d", 6)]],
        "feed string, source string, update_ts date, batch_id bigint")
    store = J.open_store(spark, scratch_path(spark, "fetch-test"))
    for _ in range(2):
        failed = land_days(store, requests, lambda feed, source, day, batch, offset: answers.get((source, batch, offset), "[]"))
        assert {(r.source, r.batch_id, r.page_offset) for r in failed.collect()} == {("b", 4, 50), ("d", 6, 0)}
        landed = {(r.source, r.batch_id, r.page_offset, r.object_value) for r in store.raw_pages().collect()}
        assert landed == {("a", 3, 0, "[3]"), ("b", 2, 0, "[4]"), ("c", 5, 0, "[]")}
        assert spark.read.parquet(store.path("quarantine/fetches")).count() == 2


def test_recovered_deliveries_are_loaded_once(spark, sf001):
    store = J._fresh_store(spark, sf001, "recovery-test")
    records = restaurant_reports.restaurant_delivery_records(spark, sf001)
    before = store.core().deliveries.count()
    found = recovery.recover_into(store, records).count()
    assert found > 0 and store.core().deliveries.count() == before + found
    assert recovery.missing_deliveries(store.core(), records).isEmpty()
    assert store.ledger().count() > 0


def test_recovery_looks_up_rows_of_lost_deliveries_alone(spark, monkeypatch):
    """Of eight loaded deliveries and a lost one of a known order, only that order and its times are looked up."""
    store = J.open_store(spark, scratch_path(spark, "lost"))
    known = [delivery(n, f"2023-05-{n + 9}") for n in range(1, 9)]
    J.load_delivery_facts_of(store, day_pages(spark, dt.date(2023, 7, 1), known))
    pages = day_pages(spark, dt.date(2023, 7, 1), [*known, delivery(9, "2023-05-10", order="o1")])
    records = J.feed_records(pages)[0].withColumn("restaurant_id", F.lit("r1"))
    rows, stage = {}, store.stage

    def counted(name, df, *args, **kwargs):
        staged = stage(name, df, *args, **kwargs)
        rows[name] = staged.count()
        return staged

    monkeypatch.setattr(store, "stage", counted)
    assert [r.delivery_id for r in recovery.recover_into(store, records).collect()] == ["d9"]
    assert rows["named-orders"] == 1 and rows["named-calendar"] == 2
    assert store.core().deliveries.count() == 9 and store.core().orders.count() == 8
