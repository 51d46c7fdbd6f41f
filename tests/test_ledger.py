"""The monthly ledger against its reference SQL and against worked payout cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.operators import settlement
from courierbook.plans import activity_reports, integrity, ledger_reports
from courierbook.plans.oracles import reference_sql
from courierbook.policy import CODED_POLICY, WRITTEN_POLICY
from courierbook.sources.tables import Warehouse, read_stored_warehouse
from conftest import assert_same_rows, duckdb_rows

SQL = reference_sql()


REPORTS = {**{n: getattr(module, n) for module in (ledger_reports, activity_reports) for n in SQL if hasattr(module, n)},
           "core_integrity_report": integrity.core_integrity_report}


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, sf01, name):
    expected, columns = duckdb_rows(sf01, SQL[name])
    assert_same_rows(REPORTS[name](spark, sf01), expected, columns)


def _one_courier_month(spark, amounts, ratings, tips):
    """A warehouse with one courier and one order month, one delivery per order."""
    stamp = dt.datetime(2023, 5, 10, 12, 0, 0)
    couriers = spark.createDataFrame([(1, "c1", "Courier One")], schemas.COURIERS)
    calendar = spark.createDataFrame([(1, 2023, 5, 10, stamp.date(), stamp)], schemas.CALENDAR)
    orders = spark.createDataFrame(
        [(i + 1, f"o{i}", 1, Decimal(a)) for i, a in enumerate(amounts)], schemas.ORDERS)
    deliveries = spark.createDataFrame(
        [(i + 1, f"d{i}", i + 1, "addr", 1, r, 1, Decimal(t)) for i, (r, t) in
         enumerate(zip(ratings, tips))], schemas.DELIVERIES)
    return Warehouse(couriers, calendar, orders, deliveries)


# Worked cases: amounts, ratings, tips -> (rate_avg, fee, coded pay, coded reward, written pay, written reward)
CASES = [
    ([4500] * 11 + [4945], [5] * 12, [8161] + [0] * 11,
     ("5.00", "13611.25", "5444.5", "13197.45", "5444.5", "13197.45")),
    ([5000], [3], [0], ("3.00", "1250", "300", "300", "250", "250")),
    ([1000, 3000], [4, 4], [0, 0], ("4.00", "1000", "280", "280", "360", "360")),
    ([500], [5], [100], ("5.00", "125", "200", "145", "200", "295")),
    ([1000, 3000], [4, 5], [0, 0], ("4.50", "1000", "320", "320", "415", "415")),
    ([1000] * 10, [5] * 9 + [4], [0] * 10, ("4.90", "2500", "1000", "1000", "2000", "2000")),
    ([1000] * 200, [5] * 179 + [4] * 21, [0] * 200, ("4.90", "50000", "16000", "16000", "35000", "35000")),
    ([2000, 2000], [5, None], [0, 0], ("5.00", "1000", "400", "400", "400", "400")),
    ([2000], [None], [0], (None, "500", None, None, None, None)),
]


@pytest.mark.parametrize("amounts,ratings,tips,expected", CASES)
def test_worked_payout_cases(spark, amounts, ratings, tips, expected):
    wh = _one_courier_month(spark, amounts, ratings, tips)
    coded = settlement.courier_ledger(wh, CODED_POLICY).collect()
    written = settlement.courier_ledger(wh, WRITTEN_POLICY).collect()
    assert len(coded) == 1 and len(written) == 1
    c, w = coded[0], written[0]
    dec = lambda v: None if v is None else Decimal(v)
    rate_avg, fee, c_pay, c_reward, w_pay, w_reward = map(dec, expected)
    assert (c.settlement_year, c.settlement_month) == (2023, 6)
    assert c.rate_avg == rate_avg
    assert c.order_processing_fee == fee
    assert c.courier_order_sum == c_pay and c.courier_reward_sum == c_reward
    assert w.courier_order_sum == w_pay and w.courier_reward_sum == w_reward


def test_december_settles_in_january(spark):
    stamp = dt.datetime(2022, 12, 31, 23, 50, 0)
    wh = _one_courier_month(spark, [500], [5], [0])
    wh.calendar = spark.createDataFrame([(1, 2022, 12, 31, stamp.date(), stamp)], schemas.CALENDAR)
    row = settlement.courier_ledger(wh).collect()[0]
    assert (row.settlement_year, row.settlement_month) == (2023, 1)


def test_order_delivered_twice_counts_once_but_sums_twice(spark):
    wh = _one_courier_month(spark, [1000], [5], [0])
    wh.deliveries = spark.createDataFrame(
        [(1, "d1", 1, "a", 1, 5, 1, Decimal(0)), (2, "d2", 1, "a", 1, 5, 1, Decimal(0))],
        schemas.DELIVERIES)
    coded = settlement.courier_ledger(wh, CODED_POLICY).collect()[0]
    written = settlement.courier_ledger(wh, WRITTEN_POLICY).collect()[0]
    assert coded.orders_count == 1 and coded.orders_total_sum == Decimal(2000)
    assert written.orders_count == 1 and written.orders_total_sum == Decimal(1000)


def test_month_filter_reaches_the_scan(spark, sf01):
    df = settlement.courier_ledger(read_stored_warehouse(spark, sf01), order_months=[(2023, 5)])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2023-05-01)" in plan
    assert {(r.settlement_year, r.settlement_month) for r in df.collect()} == {(2023, 6)}


def test_ledger_restatement_marks_added_removed_and_changed_rows(spark):
    from courierbook.plans.warehouse_jobs import ledger_restatement_of

    def ledger(rows):
        full = [(c, f"courier {c}", y, m, 1, Decimal(100), rate, Decimal(25), pay, Decimal(0), reward)
                for c, y, m, rate, pay, reward in rows]
        return spark.createDataFrame(full, schemas.LEDGER)

    d = Decimal
    before = ledger([(1, 2023, 6, d("5.00"), d(10), d(10)), (2, 2023, 6, None, None, None),
                     (3, 2023, 6, d("4.00"), d(7), d(7)), (4, 2023, 6, d("3.00"), d(6), d(6))])
    after = ledger([(1, 2023, 6, d("5.00"), d(10), d(10)), (2, 2023, 6, None, None, None),
                    (3, 2023, 6, d("4.50"), d(8), d(8)), (5, 2023, 7, d("5.00"), d(9), d(9))])
    got = {(r.courier_id, r.change, r.old_reward, r.new_reward)
           for r in ledger_restatement_of(before, after).collect()}
    assert got == {(3, "changed", d(7), d(8)), (4, "removed", d(6), None), (5, "added", None, d(9))}


def test_approximate_counts_stay_within_two_percent(spark, sf01):
    month = ["settlement_year", "settlement_month"]
    exact = settlement.settlement_facts(read_stored_warehouse(spark, sf01)).groupBy(*month).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("courier_id").alias("couriers"))
    rows = ledger_reports.approx_monthly_activity(spark, sf01).join(exact, month).collect()
    assert len(rows) == exact.count() > 0
    for r in rows:
        assert abs(r.approx_orders - r.orders) <= 0.02 * r.orders
        assert abs(r.approx_couriers - r.couriers) <= 0.02 * r.couriers


def test_delivery_time_quantiles_have_their_rank(spark, sf01):
    times = ledger_reports._deliveries_with_times(read_stored_warehouse(spark, sf01)).select(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        (F.timestamp_diff("MICROSECOND", "order_ts", "delivery_ts") / 60_000_000.0).alias("minutes"))
    found = ledger_reports.delivery_time_quantiles(spark, sf01)
    ranks = times.join(found, ["order_year", "order_month"]).groupBy("order_year", "order_month").agg(*[
        F.avg(F.expr(f"double(minutes {sign} p{q}_minutes)")).alias(f"{name}{q}")
        for q in (50, 90) for name, sign in (("below", "<"), ("up_to", "<="))]).collect()
    assert ranks
    for r in ranks:
        for q in (50, 90):
            assert r[f"below{q}"] <= q / 100 + 0.002 and r[f"up_to{q}"] >= q / 100 - 0.002


def test_tier_changes_compare_with_the_month_before(spark, tmp_path):
    stamps = [dt.datetime(2023, month, 10, 12) for month in (5, 6, 8, 9)]
    ratings = [5, 3, 3, None]
    tables = {
        "courier_dim": spark.createDataFrame([(1, "c1", "Courier One")], schemas.COURIERS),
        "calendar_dim": spark.createDataFrame(
            [(i, s.year, s.month, s.day, s.date(), s) for i, s in enumerate(stamps)], schemas.CALENDAR),
        "order_facts": spark.createDataFrame([(i, f"o{i}", i, Decimal(100)) for i in range(4)], schemas.ORDERS),
        "delivery_facts": spark.createDataFrame(
            [(i, f"d{i}", i, "a", 1, r, i, Decimal(0)) for i, r in enumerate(ratings)], schemas.DELIVERIES)}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = ledger_reports.courier_tier_changes(spark, str(tmp_path)).orderBy("settlement_month").collect()
    assert [r.changed for r in rows] == [False, True, False, True]
    assert [r.previous_tier for r in rows] == [None, *(r.tier for r in rows[:-1])]
