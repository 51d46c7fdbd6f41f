"""What a load sets aside is complete and the same after a rerun."""

from __future__ import annotations

import datetime as dt

from courierbook.plans import warehouse_jobs as jobs
from courierbook.sources.pages import all_feed_pages
from courierbook.sources.tables import read_stored_warehouse


def test_rerun_leaves_the_quarantine_as_it_was(spark, sf01, scratch):
    store = jobs.open_store(spark, scratch, read_stored_warehouse(spark, sf01))
    pages, day = all_feed_pages(spark, sf01), dt.date(2023, 8, 20)
    kept = []
    for _ in range(2):
        jobs.run_daily_load(store, pages, day).count()
        kept.append({name: sorted(map(str, spark.read.parquet(store.path(f"quarantine/{name}")).collect()))
                     for name in ("pages", "couriers", "orders", "deliveries")})
    assert kept[0] == kept[1]
    assert kept[0]["pages"], "this day holds an unreadable page"
