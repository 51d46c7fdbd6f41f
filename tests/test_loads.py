"""Core table loads against a plain-Python model, and load equivalences.

Compared on natural keys: surrogate ids are only required to stay fixed for
existing rows and to be unique and larger than every existing id for new ones.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import feed_model as M
from courierbook.plans import warehouse_jobs as J
from courierbook.sources.pages import all_feed_pages


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _check_ids(loaded, stored, key):
    old = {r[key]: r["id"] for r in stored}
    top = max(old.values())
    ids = [r["id"] for r in loaded]
    assert len(ids) == len(set(ids))
    for r in loaded:
        if r[key] in old:
            assert r["id"] == old[r[key]]
        else:
            assert r["id"] > top


@pytest.fixture(scope="module")
def model(sf01):
    """Window-wide loads of the live pages onto the stored tables, in plain Python."""
    recs = sorted(M.delivery_records(sf01), key=M.order_key)
    couriers = {r["object_id"]: r["name"] for r in M.read_rows(sf01, "courier_dim")}
    for r in sorted(M.snapshot_records(sf01, "courier_pages"),
                    key=lambda r: (r["update_ts"], r["page_offset"], r["position"], r["source"])):
        if r["object_id"] is not None and r["name_is_string"]:
            couriers[r["object_id"]] = r["name"]
    cal_rows = M.read_rows(sf01, "calendar_dim")
    stamps = {r["timestamp"] for r in cal_rows}
    for r in recs:
        if r["is_object"]:
            stamps |= {t for t in (r["order_ts"], r["delivery_ts"]) if t is not None}
    cal_by_id = {r["id"]: r["timestamp"] for r in cal_rows}
    orders = {r["object_id"]: (cal_by_id[r["calendar_id"]], r["sum"]) for r in M.read_rows(sf01, "order_facts")}
    for r in recs:
        if (r["is_object"] and r["order_id"] is not None and r["order_ts"] is not None
                and r["sum"] is not None and r["sum"] >= 0):
            orders[r["order_id"]] = (r["order_ts"], r["sum"])
    order_by_id = {r["id"]: r["object_id"] for r in M.read_rows(sf01, "order_facts")}
    courier_by_id = {r["id"]: r["object_id"] for r in M.read_rows(sf01, "courier_dim")}
    deliveries = {r["object_id"]: (order_by_id[r["order_id"]], r["address"], courier_by_id[r["courier_id"]],
                                   r["rate"], cal_by_id[r["calendar_id"]], r["tip_sum"])
                  for r in M.read_rows(sf01, "delivery_facts")}
    loaded = quarantined = 0
    for r in recs:
        if not r["is_object"]:
            continue
        ok = all(r["present"][f] for f in ["delivery_id", "order_id", "courier_id", "address", "delivery_ts", "tip_sum"])
        ok = ok and not any(r["cast_failed"][f] for f in ["delivery_ts", "tip_sum", "rate"])
        ok = ok and (r["rate"] is None or 1 <= r["rate"] <= 5) and r["tip_sum"] is not None and r["tip_sum"] >= 0
        ok = ok and r["order_id"] in orders and r["courier_id"] in couriers and r["delivery_ts"] in stamps
        if ok:
            loaded += 1
            deliveries[r["delivery_id"]] = (r["order_id"], r["address"], r["courier_id"], r["rate"],
                                            r["delivery_ts"], r["tip_sum"])
        else:
            quarantined += 1
    return {"couriers": couriers, "stamps": stamps, "orders": orders, "deliveries": deliveries,
            "objects": loaded + quarantined, "quarantined": quarantined}


def test_load_courier_dim(spark, sf01, model):
    loaded = _rows(J.load_courier_dim(spark, sf01))
    assert {r["object_id"]: r["name"] for r in loaded} == model["couriers"]
    _check_ids(loaded, M.read_rows(sf01, "courier_dim"), "object_id")


def test_load_calendar_dim(spark, sf01, model):
    loaded = _rows(J.load_calendar_dim(spark, sf01))
    assert {r["timestamp"] for r in loaded} == model["stamps"]
    stored = {r["timestamp"]: r for r in M.read_rows(sf01, "calendar_dim")}
    for r in loaded:
        if r["timestamp"] in stored:
            assert r == stored[r["timestamp"]]
        else:
            t = r["timestamp"]
            assert (r["date"], r["year"], r["month"], r["day"]) == (t.date(), t.year, t.month, t.day)
    _check_ids(loaded, list(stored.values()), "timestamp")


def test_load_order_facts(spark, sf01, model):
    store = J._fresh_store(spark, sf01, "orders-test")
    orders = _rows(J.load_order_facts_of(store, all_feed_pages(spark, sf01, ["deliveries"])))
    cal = {r.id: r.timestamp for r in store.core().calendar.collect()}
    assert {r["object_id"]: (cal[r["calendar_id"]], r["sum"]) for r in orders} == model["orders"]
    _check_ids(orders, M.read_rows(sf01, "order_facts"), "object_id")
    rejected = spark.read.parquet(store.path("quarantine/orders")).count()
    assert rejected > 0


def test_load_delivery_facts(spark, sf01, model):
    store = J._fresh_store(spark, sf01, "deliveries-test")
    deliveries = _rows(J.load_delivery_facts_of(store, all_feed_pages(spark, sf01, ["deliveries", "couriers"])))
    wh = store.core()
    orders = {r.id: r.object_id for r in wh.orders.collect()}
    couriers = {r.id: r.object_id for r in wh.couriers.collect()}
    cal = {r.id: r.timestamp for r in wh.calendar.collect()}
    got = {r["object_id"]: (orders[r["order_id"]], r["address"], couriers[r["courier_id"]], r["rate"],
                            cal[r["calendar_id"]], r["tip_sum"]) for r in deliveries}
    assert got == model["deliveries"]
    _check_ids(deliveries, M.read_rows(sf01, "delivery_facts"), "object_id")
    quarantine = spark.read.parquet(store.path("quarantine/deliveries"))
    assert quarantine.count() == model["quarantined"] > 0
    assert quarantine.where(F.size("reasons") == 0).count() == 0


def _natural_state(store):
    """Core tables and ledger keyed by natural keys, for comparing two stores."""
    wh = store.core()
    couriers = {r.id: r.object_id for r in wh.couriers.collect()}
    cal = {r.id: r.timestamp for r in wh.calendar.collect()}
    orders = {r.id: (r.object_id, cal[r.calendar_id], r.sum) for r in wh.orders.collect()}
    deliveries = {r.object_id: (orders[r.order_id][0], r.address, couriers[r.courier_id], r.rate,
                                cal[r.calendar_id], r.tip_sum) for r in wh.deliveries.collect()}
    names = {r.object_id: r.name for r in wh.couriers.collect()}
    ledger = {(couriers[r.courier_id], r.settlement_year, r.settlement_month): tuple(r)[1:]
              for r in store.ledger().collect()}
    return names, set(cal.values()), set(orders.values()), deliveries, ledger


WINDOW = [dt.date(2023, 7, 12), dt.date(2023, 7, 13), dt.date(2023, 7, 14), dt.date(2023, 7, 15)]


def test_backfill_equals_daily_loads(spark, sf01):
    pages = all_feed_pages(spark, sf01).where(F.col("update_ts").isin(WINDOW))
    daily = J._fresh_store(spark, sf01, "daily-seq")
    for day in WINDOW:
        J.run_daily_load(daily, pages, day)
    once = J._fresh_store(spark, sf01, "backfill-once")
    J.run_backfill(once, pages)
    a, b = _natural_state(daily), _natural_state(once)
    for part_a, part_b in zip(a[:4], b[:4]):
        assert part_a == part_b
    # the daily store's ledger only holds refreshed months; each must equal the backfill's
    assert a[4] and all(b[4].get(k) == v for k, v in a[4].items())


def test_daily_load_is_repeatable(spark, sf01):
    store = J._fresh_store(spark, sf01, "repeat")
    day = dt.date(2023, 7, 14)
    pages = all_feed_pages(spark, sf01)
    first = sorted(map(tuple, J.run_daily_load(store, pages, day).collect()))
    state = _natural_state(store)
    second = sorted(map(tuple, J.run_daily_load(store, pages, day).collect()))
    assert first == second and _natural_state(store) == state
    assert first and {(r[2], r[3]) for r in first} == {(2023, 8)}


def test_land_raw_pages_keeps_latest_fetch_and_is_repeatable(spark, sf01):
    store = J.TableStore(spark, J.scratch_path(spark, "raw-test"))
    pages = all_feed_pages(spark, sf01)
    latest = pages.groupBy("feed", "source", "update_ts").agg(F.max("batch_id").alias("batch_id"))
    older = pages.join(latest, ["feed", "source", "update_ts", "batch_id"], "left_anti")
    assert older.count() > 0, "the feed is expected to hold re-fetched days"
    store.land_pages(pages.join(latest, ["feed", "source", "update_ts", "batch_id"], "left_semi"))
    first = sorted(map(tuple, store.raw_pages().collect()))
    store.land_pages(older)          # an older fetch landing late changes nothing
    store.land_pages(pages)          # neither does landing everything again
    assert sorted(map(tuple, store.raw_pages().collect())) == first
    expected = pages.join(latest, ["feed", "source", "update_ts", "batch_id"], "left_semi")
    assert len(first) == expected.count()


def test_core_integrity_report_finds_planted_defects(spark, sf01, tmp_path):
    from courierbook.plans.integrity import core_integrity_report

    root = str(tmp_path)
    for name in ["courier_dim", "calendar_dim", "order_facts"]:
        spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    d = spark.read.parquet(os.path.join(sf01, "delivery_facts.parquet"))
    first = d.orderBy("id").limit(3).collect()
    defects = spark.createDataFrame([
        (first[0].id, "dup-id", first[0].order_id, "a", first[0].courier_id, 5, first[0].calendar_id, first[0].tip_sum),
        (10**9, first[1].object_id, first[1].order_id, None, first[1].courier_id, 7, first[1].calendar_id, first[1].tip_sum),
        (10**9 + 1, "orphan", -5, "a", first[2].courier_id, None, first[2].calendar_id, -first[2].tip_sum - 1),
    ], d.schema)
    d.unionByName(defects).write.parquet(os.path.join(root, "delivery_facts.parquet"))
    rows = {(r.table_name, r.rule, r.row_id) for r in core_integrity_report(spark, root).collect()}
    assert ("delivery_facts", "unique:id", first[0].id) in rows
    assert ("delivery_facts", "unique:object_id", 10**9) in rows
    assert ("delivery_facts", "unique:object_id", first[1].id) in rows
    assert ("delivery_facts", "not_null:address", 10**9) in rows
    assert ("delivery_facts", "range:rate", 10**9) in rows
    assert ("delivery_facts", "reference:order_id", 10**9 + 1) in rows
    assert ("delivery_facts", "range:tip_sum", 10**9 + 1) in rows
    assert not any(r[1] == "range:rate" and r[2] == 10**9 + 1 for r in rows), "NULL rate passes"
    assert len(rows) == 7


def test_order_moving_month_moves_its_deliveries_and_empties_the_old_month(spark):
    """A re-sent order with a new order time moves to June; its delivery follows it."""
    from decimal import Decimal

    from courierbook import schemas
    from courierbook.sources.tables import Warehouse

    may, may_d = dt.datetime(2023, 5, 10, 12, 0), dt.datetime(2023, 5, 10, 13, 0)
    start = Warehouse(
        spark.createDataFrame([(1, "c1", "Courier One")], schemas.COURIERS),
        spark.createDataFrame([(1, 2023, 5, 10, may.date(), may), (2, 2023, 5, 10, may_d.date(), may_d)],
                              schemas.CALENDAR),
        spark.createDataFrame([(1, "o1", 1, Decimal(1000))], schemas.ORDERS),
        spark.createDataFrame([(1, "d1", 1, "addr", 1, 5, 2, Decimal(10))], schemas.DELIVERIES))
    store = J.open_store(spark, J.scratch_path(spark, "move-test"), start)
    J.run_backfill(store, _made_up_pages(spark, [], dt.date(2023, 6, 30)))
    assert {(r.settlement_year, r.settlement_month) for r in store.ledger().collect()} == {(2023, 6)}
    # Made-up feed record: the same order and delivery, now ordered and delivered in June.
    record = ('[{"order_id": "o1", "order_ts": "2023-06-10 12:00:00.000000", "delivery_id": "d1", '
              '"courier_id": "c1", "address": "addr", "delivery_ts": "2023-06-10 13:00:00.000000", '
              '"rate": 4, "sum": 1000, "tip_sum": 10}]')
    day = dt.date(2023, 7, 1)
    rows = J.run_days(store, _made_up_pages(spark, [record], day), [day]).collect()
    assert {(r.settlement_year, r.settlement_month) for r in rows} == {(2023, 7)}
    assert {(r.settlement_year, r.settlement_month) for r in store.ledger().collect()} == {(2023, 7)}
    stored = store.stored_core("deliveries").collect()
    assert [(r.object_id, r.order_month) for r in stored] == [("d1", dt.date(2023, 6, 1))]
    assert [r.order_month for r in store.stored_core("orders").collect()] == [dt.date(2023, 6, 1)]


def _made_up_pages(spark, delivery_bodies, day):
    """Fetched pages for one day: the given delivery page bodies (or []) and a one-courier snapshot."""
    fetched = dt.datetime.combine(day, dt.time(1))
    bodies = delivery_bodies or ["[]"]
    rows = [(i + 1, 1, "zone-00", day, 50 * i, fetched, body, "deliveries") for i, body in enumerate(bodies)]
    rows.append((100, 2, "zone-00", day, 0, fetched, '[{"_id": "c1", "name": "Courier One"}]', "couriers"))
    return spark.createDataFrame(rows, "id bigint, batch_id bigint, source string, update_ts date, "
                                       "page_offset bigint, fetched_at timestamp_ntz, object_value string, feed string")
