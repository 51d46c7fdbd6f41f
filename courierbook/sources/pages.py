"""Fetched feed pages: picking the live fetch of each source and day.

Every load day of every source may be fetched more than once; each fetch has
its own ``batch_id`` and a later fetch supersedes the earlier one completely,
including offsets the later fetch lacks. The *live* pages of a feed are those
of the largest ``batch_id`` per (source, update_ts).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.sources.tables import read_pages

DAY_KEY = ["source", "update_ts"]


def live_batches(pages: DataFrame, key: list[str] = DAY_KEY) -> DataFrame:
    """The live batch id per (source, update_ts), or per another ``key`` that fetches are made for.

    One row per source and day: its size is bounded by sources x days, never
    by the page volume, so the join back below is small on one side.
    """
    return pages.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))


# Rows of (source, day, batch) that are sent to every task; about 100 bytes each.
MOST_BROADCAST_ROWS = 200_000


def keep_batches(pages: DataFrame, latest: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """The pages of the batches in ``latest``, which has a row per source and day.

    Up to ``most_rows`` such rows are broadcast, so that page bodies stay where
    they were read. With more of them, or on a stream, Spark picks the join.
    """
    if not pages.isStreaming and latest.limit(most_rows + 1).count() <= most_rows:
        latest = F.broadcast(latest)
    return pages.join(latest, on=latest.columns, how="left_semi")


def live_pages(pages: DataFrame, key: list[str] = DAY_KEY) -> DataFrame:
    """Keep only the pages of the latest fetch of each source and day (or each ``key``)."""
    return keep_batches(pages, live_batches(pages, key))


def all_feed_pages(spark: SparkSession, root: str, feeds=schemas.FEEDS) -> DataFrame:
    """The pages of several feeds in one frame, tagged with a ``feed`` column."""
    frames = [read_pages(spark, root, feed).withColumn("feed", F.lit(feed)) for feed in feeds]
    return reduce(DataFrame.unionByName, frames)


def live_feed_pages(pages: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Live pages of a multi-feed frame (live batch chosen per feed, source and day), or those of its ``records``."""
    latest = pages.groupBy("feed", *DAY_KEY).agg(F.max("batch_id").alias("batch_id"))
    return keep_batches(pages if records is None else records, latest)
