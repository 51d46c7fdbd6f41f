"""Fetches that break off go on where they stopped."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from courierbook.plans import warehouse_jobs as J
from courierbook.session import scratch_path
from courierbook.sources.fetch_days import spread
from courierbook.sources.resumed_fetch import fetch_from, resume_fetches

DAY = dt.date(2023, 7, 1)


def test_broken_fetches_resume_at_the_missing_page(spark):
    # Made-up answers by source; b's second page is not an array, c has nothing to send, d never answers.
    answers = {"a": ['[{"n": 1}]', '[{"n": 2}]', '[{"n":  3}]'], "b": ["[1]", '{"error": 1}'], "c": [" []"], "d": ["[1]"]}
    breaks = {("a", 50), ("a", 100), ("b", 0)}
    log = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def fetch_page(feed, source, day, batch_id, offset):
        asked = len([f for f in os.listdir(log) if f.startswith(f"{source}-{offset}-")])
        open(f"{log}/{source}-{offset}-{asked}", "x").close()
        if source == "d" or asked == 0 and (source, offset) in breaks:
            raise ConnectionError
        pages = answers[source]
        return pages[offset // 50] if offset // 50 < len(pages) else "[]"

    requests = spark.createDataFrame([("couriers", s, DAY, 1) for s in "abcd"], "feed string, source string, update_ts date, batch_id bigint")
    store = J.open_store(spark, scratch_path(spark, "resumed"))
    rows = lambda frame: sorted((r.source, r.page_offset, r.object_value, r.run) for r in frame.collect())
    expected = [("a", 0, '[{"n": 1}]', 1), ("a", 50, '[{"n": 2}]', 2), ("a", 100, '[{"n":  3}]', 3),
                ("b", 0, "[1]", 2), ("b", 50, '{"error": 1}', 2), ("c", 0, " []", 1)]
    first = rows(resume_fetches(store, requests, fetch_page, most_runs=1))      # stopped after one run
    assert first == [r for r in expected if r[3] == 1]
    assert rows(resume_fetches(store, requests, fetch_page)) == expected
    landed = sorted((r.source, r.page_offset, r.object_value) for r in store.raw_pages().collect())
    assert landed == [r[:3] for r in expected]
    asked = sorted(f for f in os.listdir(log) if f[0] != "d")
    assert rows(resume_fetches(store, requests, fetch_page)) == expected
    assert sorted(f for f in os.listdir(log) if f[0] != "d") == asked            # nothing kept is asked for again
    assert len(asked) == sum(map(len, answers.values())) - 1 + len(breaks) + 2   # each page once, breaks, closing answers


def test_a_fetch_goes_on_after_each_break_within_one_task():
    broken = set()

    def fetch_page(feed, source, day, batch_id, offset):
        if offset % 100 == 50 and offset not in broken:      # made up: every second page breaks off once
            broken.add(offset)
            raise ConnectionError
        return "[1]" if offset < 1000 else "[]"

    def pages(last_run):
        broken.clear()
        return list(fetch_from(("couriers", "a", DAY, 1), 1, last_run, 0, fetch_page, 50))

    every = pages(last_run=100)
    assert [(run, offset) for run, offset, _, outcome in every if outcome == "page"] == [
        (1 + (i + 1) // 2, i * 50) for i in range(20)]
    assert every[-1] == (11, 1000, None, "complete")
    assert pages(last_run=2)[-1] == (2, 150, None, "broken")


def test_each_request_has_a_task_of_its_own(spark):
    requests = spark.range(6).distinct()
    assert spread(requests).select(F.spark_partition_id()).distinct().count() == 6
