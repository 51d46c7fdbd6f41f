"""Fetch feeds page by page and go on after an interruption where each fetch stopped.

Every page that arrives is kept under ``fetching/`` with its offset, which is also
the note of how far its fetch has come: the next run asks for the page after it.
So no page is lost, and none that was kept is asked for again. A fetch ends with an
empty array. It is landed in the raw layer once it is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.sources.fetch_days import FETCH_KEY, handed_over, page_records, spread
from courierbook.sources.store import TableStore

KEPT = ("feed string, source string, update_ts date, batch_id bigint, run int, page_offset bigint, "
        "object_value string, outcome string")
#: So many pages of a fetch are kept together; a task that is lost asks for no more than these again.
MOST_PAGES = 2_000


def fetch_from(request: tuple, run: int, last_run: int, offset: int, fetch_page: Callable[..., str],
               page_size: int) -> Iterator[tuple]:
    """(run, offset, text, outcome) of the pages from ``offset`` on, until the end or ``MOST_PAGES``.

    A lost connection ends a run. The next one follows at once if this one got
    any page and wasn't the last allowed.
    """
    began = offset
    for _ in range(MOST_PAGES):
        try:
            text = fetch_page(*request, offset)
        except ConnectionError:
            yield run, offset, None, "broken"
            if offset == began or run >= last_run:
                return
            run, began = run + 1, offset
            continue
        if page_records(text) == []:
            yield run, offset, text if offset == 0 else None, "complete"
            return
        yield run, offset, text, "page"
        offset += page_size


def fetch_open(requests: DataFrame, fetch_page: Callable[..., str], page_size: int) -> DataFrame:
    """Go on with every request (the fetch's key, its ``run``, ``last_run`` and ``page_offset`` to start at)."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pages = ((*request, *page) for batch in batches
                 for *request, run, last_run, start in batch.itertuples(index=False, name=None)
                 for page in fetch_from(tuple(request), run, last_run, start, fetch_page, page_size))
        return handed_over(pages, [*FETCH_KEY, "run", "page_offset", "object_value", "outcome"])

    return spread(requests.select(*FETCH_KEY, "run", "last_run", "page_offset")).mapInPandas(fetch, KEPT)


def kept_pages(store: TableStore) -> DataFrame:
    """Every page kept so far, and where fetches broke off or ended."""
    spark = store.spark
    return (spark.read.schema(KEPT).parquet(store.path("fetching/*")) if store.exists("fetching")
            else spark.createDataFrame([], KEPT))


def fetches_reached(store: TableStore, page_size: int) -> DataFrame:
    """Per fetch the next offset to ask for, how often it broke off, and whether it is complete."""
    return kept_pages(store).groupBy(*FETCH_KEY).agg(
        F.max(F.when(F.col("outcome") == "page", F.col("page_offset") + page_size)).alias("next"),
        F.count_if(F.col("outcome") == "broken").alias("breaks"), F.bool_or(F.col("outcome") == "complete").alias("complete"))


def resume_fetches(store: TableStore, requests: DataFrame, fetch_page: Callable[..., str], page_size: int = 50,
                   most_runs: int | None = None) -> DataFrame:
    """Bring the fetches in ``requests`` (feed, source, update_ts, batch_id) to their end; returns their pages.

    ``fetch_page(feed, source, update_ts, batch_id, offset)`` returns a page's text and
    raises ConnectionError if the connection is lost. That ends the fetch's run; the
    next one goes on at that offset. Runs follow each other until all fetches are
    complete, each has had ``most_runs``, or none gets further. A later call
    goes on from there, and changes nothing once all are complete.
    """
    breaks = F.coalesce("breaks", F.lit(0))
    last_run = F.lit(2 ** 31 - 1) if most_runs is None else breaks + most_runs
    requests = store.write_part("state/fetches", requests.select(*FETCH_KEY).distinct().join(
        fetches_reached(store, page_size), FETCH_KEY, "left").select(*FETCH_KEY, last_run.cast("int").alias("last_run")))
    while True:
        still_open = requests.join(fetches_reached(store, page_size), FETCH_KEY, "left").select(
            "*", (breaks + 1).cast("int").alias("run"), F.coalesce("next", F.lit(0)).cast("bigint").alias("page_offset"))
        still_open = store.stage("open-fetches", still_open.where(
            "(complete IS NULL OR NOT complete) AND run <= last_run").drop("next", "breaks", "complete"))
        if still_open.isEmpty():
            break
        got = store.write_part("fetching", fetch_open(still_open, fetch_page, page_size))
        complete = got.where("outcome = 'complete'").select(*FETCH_KEY)
        if got.where("outcome != 'broken'").isEmpty():
            break
        ended = kept_pages(store).where("object_value IS NOT NULL").join(complete, FETCH_KEY, "left_semi")
        store.land_pages(ended.select(*[f.name for f in schemas.RAW_PAGES.fields]))
    store.cleanup()
    pages = kept_pages(store).where("object_value IS NOT NULL").join(requests, FETCH_KEY, "left_semi")
    return pages.select(*FETCH_KEY, "page_offset", "object_value", "run")
