"""From a feed endpoint to the raw layer: fetch whole days, land each of them whole or not at all.

A *fetch* asks one source for one feed's pages of one load day, from offset 0
until an empty array. Fetches are spread over tasks; each task keeps a few
pages at a time. An answer that is not a JSON array makes the fetch fail: nothing of
it is landed, and it is reported with its feed, source, day and offset.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.session import scratch_path
from courierbook.sources.store import TableStore

FETCH_KEY = ["feed", "source", "update_ts", "batch_id"]
FETCHED = "feed string, source string, update_ts date, batch_id bigint, page_offset bigint, object_value string, failed boolean"


#: Pages are handed over together up to about so many characters.
MOST_CHARS = 4_000_000
MOST_TASKS = 1_000


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def page_records(text: str | None) -> list | None:
    """The elements of a page, or None if it is not a JSON array."""
    try:
        value = json.loads(text, parse_constant=_refuse)
    except (TypeError, ValueError, RecursionError):
        return None
    return value if isinstance(value, list) else None


def fetch_pages(request: tuple, fetch_page: Callable[..., str], page_size: int = 50) -> Iterator[tuple]:
    """(offset, text, failed) of each page of one fetch; a day without records is one empty page."""
    offset = 0
    while True:
        text = fetch_page(*request, offset)
        records = page_records(text)
        if records is None:
            yield offset, text, True
            return
        if records or offset == 0:
            yield offset, text if records else "[]", False
        if not records:
            return
        offset += page_size


def spread(requests: DataFrame) -> DataFrame:
    """Deal requests out to a task each, as far as there are tasks.

    The number of tasks is given, since Spark would else put these few small rows into one.
    """
    return requests.repartitionByRange(max(1, min(MOST_TASKS, requests.count())), *requests.columns)


def handed_over(pages: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of pages, whose texts are in ``object_value``, in frames of bounded size."""
    text = columns.index("object_value")
    rows, size = [], 0
    for page in pages:
        rows.append(page)
        size += len(page[text] or "")
        if size > MOST_CHARS:
            yield pd.DataFrame(rows, columns=columns)
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=columns)


def fetch_days(requests: DataFrame, fetch_page: Callable[..., str], page_size: int = 50) -> DataFrame:
    """Fetch every row of ``requests`` (feed, source, update_ts, batch_id).

    ``fetch_page(feed, source, update_ts, batch_id, offset)`` returns the text of
    a page and runs in tasks. An exception in it, such as a lost connection,
    fails the task, which Spark repeats.
    """
    def run(batches):
        pages = ((*request, *page) for batch in batches for request in batch.itertuples(index=False, name=None)
                 for page in fetch_pages(request, fetch_page, page_size))
        return handed_over(pages, [*FETCH_KEY, "page_offset", "object_value", "failed"])

    return spread(requests.select(*FETCH_KEY)).mapInPandas(run, FETCHED)


def land_days(store: TableStore, requests: DataFrame, fetch_page: Callable[..., str], page_size: int = 50) -> DataFrame:
    """Fetch days and land the complete ones; returns the failed fetches.

    A complete fetch replaces what was landed for its feed, source and day by a
    fetch with a smaller ``batch_id``. Landing the same fetches again changes
    nothing. Failed fetches are kept in ``quarantine/fetches`` with the answer
    that made them fail.
    """
    folder = scratch_path(store.spark, "fetched")
    fetch_days(requests, fetch_page, page_size).write.parquet(folder)
    fetched = store.spark.read.parquet(folder)
    failed = fetched.where("failed")
    complete = fetched.join(failed.select(*FETCH_KEY), FETCH_KEY, "left_anti")
    store.land_pages(complete.select(*[f.name for f in schemas.RAW_PAGES.fields]))
    report = failed.select("feed", "source", "update_ts", "batch_id", "page_offset", "object_value")
    known = store.path("quarantine/fetches")
    if store.exists("quarantine/fetches"):
        report = report.join(store.spark.read.parquet(known).select(*FETCH_KEY), FETCH_KEY, "left_anti")
    report.write.mode("append").parquet(known)
    return failed.select(*FETCH_KEY, F.col("page_offset"))
