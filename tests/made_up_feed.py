"""Made-up feed pages for tests."""

from __future__ import annotations

import datetime as dt
import json

PAGES = ("id bigint, batch_id bigint, source string, update_ts date, page_offset bigint, "
         "fetched_at timestamp_ntz, object_value string, feed string")


def delivery(number: int, ordered: str, rate=5, total=1000, courier="c1", order=None) -> dict:
    """A made-up delivery record of an order made at noon of day ``ordered``."""
    return {"order_id": order or f"o{number}", "order_ts": f"{ordered} 12:00:00.000000", "delivery_id": f"d{number}",
            "courier_id": courier, "address": "addr", "delivery_ts": f"{ordered} 13:00:00.000000", "rate": rate,
            "sum": total, "tip_sum": 10}


def day_pages(spark, day: dt.date, records: list[dict], batch: int = 1, fetched: dt.datetime | None = None):
    """One fetch of ``day``: a page of deliveries and a courier snapshot of c1."""
    fetched = fetched or dt.datetime.combine(day, dt.time(1))
    rows = [(batch * 10, batch, "zone-00", day, 0, fetched, json.dumps(records), "deliveries"),
            (batch * 10 + 1, batch, "zone-00", day, 0, fetched, '[{"_id": "c1", "name": "Courier One"}]', "couriers")]
    return spark.createDataFrame(rows, PAGES)
