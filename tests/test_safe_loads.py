"""Loads that start from nothing, are interrupted, or get a day again."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from courierbook.plans import warehouse_jobs as J
from courierbook.session import scratch_path, staged
from courierbook.sources import key_index
from courierbook.sources.tables import Warehouse
from courierbook.streaming.incremental import IncrementalLoader
from made_up_feed import day_pages, delivery

FIRST, SECOND = dt.date(2023, 7, 1), dt.date(2023, 7, 2)


def _state(store):
    """Stored deliveries with their order's month, and the ledger, without surrogate ids."""
    deliveries = {(r.object_id, r.rate, r.order_month) for r in store.stored_core("deliveries").collect()}
    orders = {(r.object_id, r.sum, r.order_month) for r in store.stored_core("orders").collect()}
    return orders, deliveries, {tuple(r)[1:] for r in store.ledger().collect()}


def _month_files(store, month: str):
    folder = store.path(f"core/deliveries/order_month={month}").removeprefix("file:")
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_interrupted_load_is_finished_by_the_next(spark, monkeypatch):
    """The process ends between two tables; the order moves to June and takes its delivery along."""
    before = day_pages(spark, FIRST, [delivery(1, "2023-05-10"), delivery(2, "2023-05-11")])
    after = day_pages(spark, SECOND, [delivery(3, "2023-06-10", order="o1")])
    stores = []
    for interrupted in (False, True):
        store = J.open_store(spark, scratch_path(spark, "safe"))
        assert all(store.exists(f"raw/{feed}") for feed in ("deliveries", "couriers", "restaurants"))
        J.run_days(store, before, [FIRST])
        if interrupted:
            put = store._put_in_place

            def fail_at_deliveries(write):
                if write["table"] == "core/deliveries":
                    raise KeyboardInterrupt
                put(write)

            monkeypatch.setattr(store, "_put_in_place", fail_at_deliveries)
            with pytest.raises(KeyboardInterrupt):
                J.run_days(store, after, [SECOND])
            store = J.open_store(spark, store.root)
        J.run_days(store, after, [SECOND])
        stores.append(_state(store))
    assert stores[0] == stores[1]
    assert {(d, m.month) for d, _, m in stores[0][1]} == {("d1", 6), ("d2", 5), ("d3", 6)}


def test_fetching_a_day_again_replaces_its_effects_and_leaves_other_months_alone(spark):
    empty = J.open_store(spark, scratch_path(spark, "empty")).core()
    loader = IncrementalLoader(spark, scratch_path(spark, "again"), Warehouse(**empty.as_dict()))
    loader.process(day_pages(spark, FIRST, [delivery(1, "2023-05-10"), delivery(2, "2023-06-11")]), 0)
    loader.process(day_pages(spark, SECOND, [delivery(3, "2023-06-12")], batch=2), 1)
    may = _month_files(loader.store, "2023-05-01")
    # The second fetch of the first day lacks d2 and its order, and rates d1 as before.
    again = day_pages(spark, FIRST, [delivery(1, "2023-05-10"), delivery(4, "2023-06-13", rate=3)], batch=3)
    loader.process(again, 2)
    orders, deliveries, ledger = _state(loader.store)
    assert {d[0] for d in deliveries} == {"d1", "d3", "d4"} and {o[0] for o in orders} == {"o1", "o3", "o4"}
    assert {(r[1], r[2], r[3]) for r in ledger} == {(2023, 6, 1), (2023, 7, 2)}
    assert _month_files(loader.store, "2023-05-01") == may
    loader.process(again, 2)       # a repeated epoch changes nothing
    assert _state(loader.store) == (orders, deliveries, ledger)


def test_starting_tables_are_stored_once_with_the_changes_in_them(spark, monkeypatch):
    """A new rating and an order that moves to June replace starting rows; no table is written twice."""
    start = J.open_store(spark, scratch_path(spark, "start"))
    J.load_delivery_facts_of(start, day_pages(spark, FIRST, [delivery(1, "2023-05-10"), delivery(2, "2023-05-11")]))
    store = J.open_store(spark, scratch_path(spark, "first"), start.core())
    written = []
    monkeypatch.setattr(store, "write_core", lambda key, rows: written.append(key))
    J.load_delivery_facts_of(store, day_pages(
        spark, SECOND, [delivery(2, "2023-05-11", rate=2), delivery(3, "2023-06-10", order="o1")], batch=2))
    orders, deliveries, _ = _state(store)
    assert not written and len(orders) == 2
    assert {(d, rate, month.month) for d, rate, month in deliveries} == {("d1", 5, 6), ("d2", 2, 5), ("d3", 5, 6)}


def _staged_rows(store, monkeypatch):
    """The number of rows of every frame that the store stages from now on."""
    rows, stage = {}, store.stage

    def counted(name, df, *args, **kwargs):
        staged = stage(name, df, *args, **kwargs)
        rows[name] = staged.count()
        return staged

    monkeypatch.setattr(store, "stage", counted)
    return rows


def test_loads_look_up_only_the_rows_that_they_need(spark, monkeypatch):
    """Of the starting tables, an order load takes the named orders and times, and no deliveries."""
    start = J.open_store(spark, scratch_path(spark, "start"))
    known = [delivery(n, f"2023-05-{n + 9}") for n in range(1, 9)]
    J.load_delivery_facts_of(start, day_pages(spark, FIRST, known))
    pages = day_pages(spark, SECOND, [delivery(2, "2023-05-11", rate=2)], batch=2)
    for load, deliveries in ((J.load_order_facts_of, 0), (J.load_delivery_facts_of, 1)):
        store = J.open_store(spark, scratch_path(spark, "part"), start.core())
        rows = _staged_rows(store, monkeypatch)
        load(store, pages)
        assert (rows["named-orders"], rows["named-deliveries"]) == (1, deliveries)
        assert 1 <= rows["named-calendar"] <= 2
        assert store.core().orders.count() == store.core().deliveries.count() == 8
        assert "orders-tagged" not in rows and "deliveries-months" not in rows


def test_pages_of_new_days_are_landed_without_a_staging_copy(spark, monkeypatch):
    """A page that comes twice is landed once; the day's second fetch replaces the first through a staging copy."""
    store = J.open_store(spark, scratch_path(spark, "landing"))
    rows = _staged_rows(store, monkeypatch)
    first, other = (day_pages(spark, day, [delivery(1, "2023-05-10")]) for day in (FIRST, SECOND))
    store.land_pages(first.unionByName(first))
    store.land_pages(other)
    assert not rows and store.raw_pages().count() == first.count() + other.count()
    store.land_pages(day_pages(spark, FIRST, [delivery(2, "2023-05-10")], batch=2))
    assert rows["raw/deliveries"] == 1 and store.raw_pages().count() == first.count() + other.count()


def test_many_keys_are_found_without_sending_them(spark, monkeypatch):
    monkeypatch.setattr(key_index, "MOST_SENT", 3)
    table = spark.createDataFrame([(f"k{n}" if n else None, n) for n in range(20)] + [("k4", 40)], "key string, n int")
    for wanted in (["k4", "k4", "other", "k7", "none"], [f"k{n}" for n in range(1, 15)]):
        keys = spark.createDataFrame([(k,) for k in wanted], "key string")
        found = key_index.rows_with(table, "key", keys, lambda name, df: staged(df, name))
        assert sorted(r.n for r in found.collect()) == sorted(r.n for r in table.collect() if r.key in wanted)


def test_rows_of_several_keys_are_found_in_one_scan(spark, monkeypatch):
    """Null and repeated keys and rows that both columns name change nothing; rows that repeat stay."""
    values = [(1, "a"), (2, "b"), (3, None), (4, "d"), (4, "d"), (None, "e"), (6, None)]
    table = spark.createDataFrame(values, "id int, name string")
    ids = spark.createDataFrame([(3,), (4,), (4,), (None,), (9,)], "id int")
    names = spark.createDataFrame([("a",), ("d",), ("e",), ("e",), (None,), ("x",)], "name string")
    for most_sent in (key_index.MOST_SENT, 2):
        monkeypatch.setattr(key_index, "MOST_SENT", most_sent)
        found = key_index.rows_with_any(table, {"name": names, "id": ids}, lambda name, df: staged(df, name))
        assert found.columns == table.columns
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [values[i] for i in (0, 2, 3, 4, 5)]))


def _plans_staged(store, monkeypatch) -> dict[str, str]:
    """The physical plan of every frame that the store stages from now on."""
    plans, stage = {}, store.stage

    def noted(name, df, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stage(name, df, *args, **kwargs)

    monkeypatch.setattr(store, "stage", noted)
    return plans


def test_new_days_are_parsed_once_and_starting_orders_keep_their_months(spark, monkeypatch):
    """A second fetch in the same batch counts alone, and a page that came twice reports its rejects once."""
    start = J.open_store(spark, scratch_path(spark, "start"))
    J.load_delivery_facts_of(start, day_pages(spark, FIRST, [delivery(1, "2023-05-10"), delivery(2, "2023-05-11")]))
    old = day_pages(spark, SECOND, [delivery(4, "2023-06-10")], batch=2)
    new = day_pages(spark, SECOND, [delivery(2, "2023-05-11", rate=2), delivery(3, "2023-06-10", order="o1"),
                                    delivery(5, "2023-06-10", rate=9)], batch=3)
    states = []
    for pages, parsed_again in ((old.unionByName(new), False), (old.unionByName(new).unionByName(new), True)):
        loader = IncrementalLoader(spark, scratch_path(spark, "stream"), start.core())
        assert {r.settlement_month for r in loader.ledger().collect()} == {6}
        plans = _plans_staged(loader.store, monkeypatch)
        loader.process(pages, 0)
        assert ("from_json" in plans["records-deliveries"]) == parsed_again
        assert "start/core/calendar" not in plans["core-orders"]
        rejects = spark.read.parquet(loader.store.path("quarantine/deliveries")).collect()
        assert [(r.delivery_id, *r.reasons) for r in rejects] == [("d5", "range:rate")]
        states.append(_state(loader.store))
    assert states[0] == states[1]
    assert {(d, rate, month.month) for d, rate, month in states[0][1]} == {("d1", 5, 6), ("d2", 2, 5), ("d3", 5, 6)}
