"""Sequence operators, checked appends, the paged source, JDBC, the feed monitor and the monthly refresh."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.operators import quality, settlement
from courierbook.operators.sequence import global_index, latest_by, with_previous
from courierbook.plans import integrity
from courierbook.plans import warehouse_jobs as J
from courierbook.session import scratch_path
from courierbook.sources.paged_source import read_feed, write_page_dump
from courierbook.sources.store import TableStore
from courierbook.sources.tables import Warehouse, read_stored_warehouse


def test_global_index_is_consecutive_with_a_hot_key(spark):
    # A third of the rows share one key; the order within it is by a second column.
    rows = [("hot", i) for i in range(300)] + [(f"k{i:03d}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(7)
    got = [(r.key, r.n, r.seq) for r in global_index(df, ["key", "n"], "seq").collect()]
    expected = [(k, n, i) for i, (k, n) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda r: r[2]) == expected


def test_with_previous_pairs_neighbours_within_a_key(spark):
    rows = [("a", 1, 5), ("a", 2, None), ("a", 3, None), ("a", 4, 4), ("b", 1, 3), ("c", 1, None)]
    df = spark.createDataFrame(rows, "key string, n int, v int")
    got = {(r.key, r.n): (r.has_prev, r.prev_v) for r in with_previous(df, ["key"], ["n"], ["v"]).collect()}
    assert got == {("a", 1): (False, None), ("a", 2): (True, 5), ("a", 3): (True, None),
                   ("a", 4): (True, None), ("b", 1): (False, None), ("c", 1): (False, None)}


def test_latest_by_picks_the_last_row_per_key(spark):
    rows = [("a", 1, "x"), ("a", 3, "z"), ("a", 2, "y"), ("b", 1, None)]
    df = spark.createDataFrame(rows, "key string, n int, v string")
    assert {(r.key, r.v) for r in latest_by(df, ["key"], ["n"], ["v"]).collect()} == {("a", "z"), ("b", None)}


@pytest.mark.parametrize("records,pages", [(0, 0), (50, 1), (51, 2), (120, 3)])
@pytest.mark.parametrize("partitions", [1, 2, 3, 7])
def test_paged_source_reads_every_page_for_any_partition_count(spark, records, pages, partitions):
    folder = scratch_path(spark, "dump")
    # Made-up courier records for the test.
    df = spark.createDataFrame([(f"c{i:04d}", f"Имя {i}") for i in range(records)], "_id string, name string")
    write_page_dump(df, folder, "couriers", ["_id"])
    got = read_feed(spark, "file:" + folder, "couriers", headers={"X-API-KEY": "made-up"},
                    partitions=partitions).collect()
    assert len(got) == pages
    assert sorted(r.page_offset for r in got) == [50 * i for i in range(pages)]
    ids = [item["_id"] for r in got for item in json.loads(r.object_value)]
    assert sorted(ids) == [f"c{i:04d}" for i in range(records)]


def test_checked_append_fail_and_quarantine_modes(spark, sf001):
    wh = read_stored_warehouse(spark, sf001)
    store = TableStore(spark, scratch_path(spark, "append-test"), seed=wh)
    store.create_missing()
    existing = wh.deliveries.orderBy("id").limit(2).collect()
    top = wh.deliveries.agg(F.max("id")).first()[0]
    batch = spark.createDataFrame([
        (top + 1, "new-1", existing[0].order_id, "addr", existing[0].courier_id, 5, existing[0].calendar_id, Decimal(1)),
        (top + 2, "new-2", -1, "addr", existing[0].courier_id, None, existing[0].calendar_id, Decimal(1)),
        (top + 3, "new-3", existing[0].order_id, "addr", existing[0].courier_id, 9, existing[0].calendar_id, Decimal(1)),
        tuple(existing[1]),
    ], schemas.DELIVERIES)
    rules = quality.core_rules()["deliveries"]
    before = wh.deliveries.count()
    failed = integrity.checked_append(store, "core/deliveries", batch, rules, store.core().as_dict(), mode="fail")
    assert failed.rejected and failed.rows_before == failed.rows_after == before
    kept = integrity.checked_append(store, "core/deliveries", batch, rules, store.core().as_dict(),
                                    mode="quarantine")
    outcome = {r.object_id: r.appended for r in integrity.append_outcomes(kept).collect()}
    assert outcome == {"new-1": True, "new-2": False, "new-3": False, existing[1].object_id: False}
    assert kept.rows_after == before + 1
    assert spark.read.parquet(store.path("quarantine/core_deliveries")).count() == 3


def test_written_rows_are_checked_for_keys_that_the_table_has_already(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (2, "c", "x"), (3, "b", "x")], schemas.COURIERS)
    rules = quality.core_rules()["couriers"]
    found = quality.table_violations(table.where("object_id = 'c'"), rules, {}, within=table).collect()
    assert [tuple(r) for r in found] == [("couriers", "unique:id", 2)]


def test_whole_table_reference_check_spreads_keys_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_A_TASK", 100)
    parent = spark.range(0, 1000)
    child = spark.range(0, 1000).select("id", F.when(F.col("id") > 1, F.col("id") + 2).alias("order_id"))
    for most_sent in (0, 10_000):
        monkeypatch.setattr(quality, "MOST_SENT", most_sent)
        found = quality.check_reference(child, "deliveries", "order_id", parent, rows=(1000, 1000))
        assert sorted(map(tuple, found.collect())) == [("deliveries", "reference:order_id", i) for i in (998, 999)]
        assert most_sent or found.rdd.getNumPartitions() == 21


def test_integrity_report_spreads_large_tables_over_tasks(spark, sf001, monkeypatch):
    tables = read_stored_warehouse(spark, sf001).as_dict()
    few = quality.integrity_report(tables).rdd.getNumPartitions()
    monkeypatch.setattr(quality, "KEYS_A_TASK", 100)
    assert quality.integrity_report(tables).rdd.getNumPartitions() > few + tables["orders"].count() // 100


def test_whole_table_uniqueness_check_spreads_keys_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_A_TASK", 100)
    key = F.when(F.col("id") < 2, F.lit("same")).when(F.col("id") > 3, F.col("id").cast("string"))
    found = quality.check_unique(spark.range(0, 1000).select("id", key.alias("object_id")), "orders", "object_id", rows=1000)
    assert sorted(map(tuple, found.collect())) == [("orders", "unique:object_id", i) for i in (0, 1)]
    assert found.rdd.getNumPartitions() == 11


def test_paged_reader_hands_over_few_pages_at_once(monkeypatch):
    from courierbook.sources import paged_source

    monkeypatch.setattr(paged_source, "MOST_CHARS", 10)
    monkeypatch.setattr(paged_source, "fetch_page", lambda options, offset: '["page"]' if offset < 500 else "[]")
    reader = paged_source.PagedFeedReader({"entity": "deliveries"})
    batches = list(reader.read(paged_source.StridePartition(0, 2)))
    assert [b.num_rows for b in batches] == [2, 2, 1]
    assert [o for b in batches for o in b.column("page_offset").to_pylist()] == [0, 100, 200, 300, 400]


def test_refresh_ledger_month_rewrites_only_that_month(spark, sf01):
    wh = read_stored_warehouse(spark, sf01)
    cal = wh.calendar.where(F.col("date") < F.lit(dt.date(2023, 6, 1))).select(F.col("id").alias("calendar_id"))
    older = settlement.courier_ledger(Warehouse(wh.couriers, wh.calendar, wh.orders,
                                                wh.deliveries.join(cal, "calendar_id", "left_semi")))
    store = TableStore(spark, scratch_path(spark, "refresh-test"))
    store.write_new("mart/ledger", older, ["settlement_year", "settlement_month"])
    before = {tuple(r[:4]): tuple(r) for r in older.collect()}
    after = {tuple(r[:4]): tuple(r) for r in J.refresh_ledger_month(store, wh, 2023, 5).collect()}
    fresh = {tuple(r[:4]): tuple(r) for r in settlement.courier_ledger(wh, order_months=[(2023, 5)]).collect()}
    for key, row in after.items():
        if key in fresh:
            assert row == fresh[key]
        else:
            assert row == before[key]
    assert set(after) == set(before) | set(fresh)
