"""Page bodies of every odd form, amounts of every size, and where page bodies travel."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from courierbook.functions import feed_json as fj
from courierbook.sources.pages import keep_batches, live_batches, live_pages

SCHEMA = "source string, update_ts date, page_offset bigint, batch_id bigint, object_value string"


def pages_of(spark, *bodies):
    return spark.createDataFrame([("z", dt.date(2023, 7, 1), i, 1, b) for i, b in enumerate(bodies)], SCHEMA)


def test_page_kinds(spark):
    cases = {'[{"a":1,"a":2}]': "array", " [ ]": "array", "[1] xyz": "malformed", "[": "malformed", "": "malformed",
             "['a']": "malformed", "[NaN]": "malformed", '[1],"w":2': "malformed", '{"a":1}': "not_array",
             '"[x"': "not_array", "null": "not_array"}
    rows = fj.with_page_kind(pages_of(spark, *cases, None)).collect()
    assert {r.object_value: r.kind for r in rows} == cases | {None: "malformed"}


def test_amounts_keep_their_value_however_they_are_sent(spark):
    body = ('[{"sum":12345678.9,"tip_sum":"5.50"},{"sum":1,"sum":2,"tip_sum":0.005},'
            '{"sum":1234567890123456.78,"tip_sum":"x"},7]')
    rows = fj.delivery_records(fj.explode_elements(pages_of(spark, body))).orderBy("position").collect()
    assert [(r["sum"], r.tip_sum, r.is_object) for r in rows] == [
        (Decimal("12345678.90"), Decimal("5.50"), True), (Decimal("2.00"), None, True),
        (Decimal("1234567890123456.78"), None, True), (None, None, False)]


def test_page_bodies_are_not_shuffled(spark):
    pages = pages_of(spark, "[]", "[1]")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = live_pages(pages)._jdf.queryExecution().executedPlan().toString()
        other = keep_batches(pages, live_batches(pages), most_rows=0)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(map(tuple, other.collect())) == sorted(map(tuple, live_pages(pages).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
