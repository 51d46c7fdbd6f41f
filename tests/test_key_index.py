"""Loads find stored rows by their keys, number new rows once, and change nothing when a rule would break."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courierbook.operators import core_loads
from courierbook.operators.quality import ValidationError
from courierbook.plans import warehouse_jobs as J
from courierbook.session import scratch_path
from courierbook.sources import key_index
from made_up_feed import day_pages, delivery

FIRST, SECOND = dt.date(2023, 7, 1), dt.date(2023, 7, 2)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark):
    """A store with a day of three deliveries, ordered in two months."""
    store = J.open_store(spark, scratch_path(spark, "indexed"))
    J.run_days(store, day_pages(spark, FIRST, [delivery(1, "2023-05-10"), delivery(2, "2023-05-11"), delivery(3, "2023-06-12")]),
               [FIRST])
    return store


def content(store):
    return {name: sorted(map(str, store.core_table(name).collect())) for name in ("couriers", "calendar", "orders", "deliveries")}


def test_stored_rows_are_found_in_their_months_alone(spark, loaded):
    keys = spark.createDataFrame([("d1",), ("d2",), ("unknown",), (None,)], "object_id string")
    rows = loaded.stored_rows("deliveries", keys)
    assert {(r.object_id, r.order_month) for r in rows.collect()} == {("d1", dt.date(2023, 5, 1)), ("d2", dt.date(2023, 5, 1))}
    plan = plan_of(rows)
    assert "2023-05-01" in plan.split("PartitionFilters: ")[1].split("]")[0] and "2023-06-01" not in plan
    assert "Exchange hashpartitioning" not in plan      # the keys are sent to the stored rows
    index = spark.read.schema("key string, place date, bucket int").parquet(loaded.path("index/deliveries"))
    found = key_index.look_up(index, keys.where("object_id = 'd1'"), "object_id")
    assert "PartitionFilters: [isnotnull(bucket" in plan_of(found) and "Exchange hashpartitioning" not in plan_of(found)
    assert [r.place for r in found.collect()] == [dt.date(2023, 5, 1)]


def test_ids_are_given_once(loaded):
    top = max(r.id for r in loaded.core_table("deliveries").collect())
    assert loaded.claim_ids("deliveries", 5) == top            # as if a load had claimed them and then stopped
    assert loaded.claim_ids("deliveries", 0) == loaded.claim_ids("deliveries", 2) == top + 5
    assert J.open_store(loaded.spark, loaded.root).claim_ids("deliveries", 1) == top + 7


def test_appended_rows_are_found_by_later_loads(spark, loaded):
    from courierbook.operators import quality
    from courierbook.plans.integrity import checked_append

    row = loaded.core_table("deliveries").where("object_id = 'd1'")
    batch = row.withColumn("id", F.lit(5000).cast("bigint")).withColumn("object_id", F.lit("d50"))
    assert not checked_append(loaded, "core/deliveries", batch, quality.core_rules()["deliveries"], loaded.core().as_dict()).rejected
    J.run_days(loaded, day_pages(spark, SECOND, [delivery(50, "2023-05-10", rate=2, order="o1"), delivery(51, "2023-05-10")], batch=2), [SECOND])
    assert {r.object_id: (r.id, r.rate) for r in loaded.core_table("deliveries").where("object_id >= 'd50'").collect()} == {
        "d50": (5000, 2), "d51": (5001, 5)}


def test_upserted_ledger_rows_replace_add_and_keep(spark):
    from courierbook import schemas

    def ledger(*rows):
        values = [(c, "x", y, m, 1, *[None] * 6) for c, y, m in rows]
        return spark.createDataFrame(values, schemas.LEDGER)

    merged = J.upsert_ledger_rows(ledger((1, 2023, 1), (1, 2023, 2), (2, 2023, 2)),
                                  ledger((1, 2023, 2), (3, 2023, 2)).withColumn("courier_name", F.lit("fresh")))
    assert {(r.courier_id, r.settlement_month, r.courier_name) for r in merged.collect()} == {
        (1, 1, "x"), (1, 2, "fresh"), (2, 2, "x"), (3, 2, "fresh")}


def with_more(function, place, row_of):
    """``function`` with an additional row, made from its first, in the frame at ``place`` of its result."""
    def changed(*args, **options):
        result = list(function(*args, **options))
        frame = result[place]
        result[place] = frame.unionByName(row_of(frame.limit(1)))
        return tuple(result)
    return changed


FAULTS = {
    "a courier without a name": ("load_couriers", 0, lambda r: r.withColumn("name", F.lit(None).cast("string")), "not_null:name"),
    "a repeated courier": ("load_couriers", 0, lambda r: r.withColumn("id", F.col("id") + 900), "unique:object_id"),
    "a thirteenth month": ("load_calendar", 1, lambda r: r.withColumn("month", F.lit(13)), "range:month"),
    "a repeated time": ("load_calendar", 1, lambda r: r.withColumn("id", F.col("id") + 900), "unique:timestamp"),
    "a negative amount": ("load_orders", 3, lambda r: r.withColumn("sum", -F.col("sum")), "range:sum"),
    "an order at no time": ("load_orders", 3, lambda r: r.withColumn("calendar_id", F.lit(-1).cast("bigint")), "reference:calendar_id"),
    "six stars": ("load_deliveries", 2, lambda r: r.withColumn("rate", F.lit(6)), "range:rate"),
    "a repeated delivery": ("load_deliveries", 2, lambda r: r, "unique:object_id"),
}


@pytest.mark.parametrize("fault", FAULTS)
def test_a_fault_in_any_table_leaves_all_unchanged(spark, loaded, monkeypatch, fault):
    name, place, row_of, rule = FAULTS[fault]
    before = content(loaded)
    monkeypatch.setattr(core_loads, name, with_more(getattr(core_loads, name), place, row_of))
    with pytest.raises(ValidationError, match=rule):
        J.run_days(loaded, day_pages(spark, SECOND, [delivery(4, "2023-06-14", rate=4)], batch=3), [SECOND])
    assert content(loaded) == before


def test_rejected_records_stay_readable(spark):
    """Loading, recovering and loading again keeps each rejected record once."""
    from courierbook.functions import feed_json as fj
    from courierbook.plans import recovery

    store = J.open_store(spark, scratch_path(spark, "rejects"))
    pages = day_pages(spark, FIRST, [delivery(1, "2023-05-10"), delivery(2, "2023-05-11", rate=9), delivery(3, "2023-05-12", courier="c9")])
    records = fj.delivery_records(fj.explode_elements(
        day_pages(spark, FIRST, [delivery(2, "2023-05-11", rate=4)]).where("feed = 'deliveries'").withColumn("restaurant_id", F.lit("r1")),
        keep=("source", "update_ts", "page_offset", "batch_id", "restaurant_id")))

    def rejected():
        return sorted((r.run, r.delivery_id, *r.reasons) for r in spark.read.parquet(store.path("quarantine/deliveries")).collect())

    J.load_delivery_facts_of(store, pages)
    first = rejected()
    assert [r[1:] for r in first] == [("d2", "range:rate"), ("d3", "unknown_courier")]
    assert [r.delivery_id for r in recovery.recover_into(store, records).collect()] == ["d2"]
    assert rejected() == first
    J.load_delivery_facts_of(store, pages)
    assert rejected() == first
