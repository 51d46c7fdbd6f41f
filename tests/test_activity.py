"""Distinct couriers over longer periods and open deliveries against plain SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import assert_same_rows, duckdb_rows
from courierbook import schemas
from courierbook.plans import activity_reports
from courierbook.plans.oracles import reference_sql
from courierbook.sources.tables import Warehouse


def test_activity_equals_plain_sql(spark, sf01, odd):
    for root in (sf01, odd):
        for name in ("activity_by_period", "peak_open_deliveries"):
            expected, _ = duckdb_rows(root, reference_sql()[name])
            assert_same_rows(getattr(activity_reports, name)(spark, root), expected)


def test_open_deliveries_of_a_few_days(spark):
    """Two are open over midnight, one is delivered when it is ordered, one at midnight itself; a day has none."""
    at = lambda day, hour, minute=0: dt.datetime(2023, 7, day, hour, minute)
    ordered = [at(1, 22), at(1, 23), at(2, 9), at(4, 0)]
    delivered = [at(2, 1), at(2, 0), at(2, 9), at(4, 0, 30)]
    times = ordered + delivered
    calendar = spark.createDataFrame([(i, t.year, t.month, t.day, t.date(), t) for i, t in enumerate(times)], schemas.CALENDAR)
    orders = spark.createDataFrame([(i, f"o{i}", i, Decimal(1)) for i in range(4)], schemas.ORDERS)
    deliveries = spark.createDataFrame([(i, f"d{i}", i, "a", 1, 5, i + 4, Decimal(0)) for i in range(4)], schemas.DELIVERIES)
    wh = Warehouse(spark.createDataFrame([(1, "c", "C")], schemas.COURIERS), calendar, orders, deliveries)
    rows = activity_reports.peak_open_deliveries_of(wh).orderBy("day").collect()
    assert [(r.day.day, r.peak, r.peak_at) for r in rows] == [
        (1, 2, at(1, 23)), (2, 1, at(2, 0)), (3, 0, at(3, 0)), (4, 1, at(4, 0))]
    nothing = Warehouse(wh.couriers, calendar, orders, deliveries.where("false"))
    assert activity_reports.peak_open_deliveries_of(nothing).count() == 0
