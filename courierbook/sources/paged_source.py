"""Reading a paged feed endpoint with the Python Data Source API.

The endpoint returns a JSON array of up to ``page_size`` records for
``?offset=k``; an empty array ends the feed, and an HTTP error fails the read.
The pages are spread over tasks: of ``partitions`` tasks, task *i* fetches
pages *i, i+N, i+2N, ...* and stops at its first empty page, so the whole feed
is read whatever the partition count and no page reaches the driver. A stable
sort order (``sort_field``) must be sent so that pages do not shift while the
tasks read them; repeats that slip through are collapsed by the keyed merges
downstream.

Options:

* ``url``: endpoint base, ``https://host/path/`` or a ``file:`` folder holding
  a page dump (one folder ``<entity>/page_offset=<k>/`` per page, as written by
  :func:`write_page_dump`);
* ``entity``: ``couriers``, ``restaurants`` or ``deliveries``;
* ``headers``: JSON object of request headers (API key, nickname, cohort);
* ``page_size`` (50), ``partitions`` (4), ``load_day`` (tags the rows);
* ``from`` / ``to``: delivery-time window for deliveries; ``sort_field``,
  ``sort_direction`` and ``restaurant_id`` pass through to the API.

Rows: entity, load_day, page_offset, fetched_at, object_value (the page text).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import urllib.parse
import urllib.request

import pyarrow as pa
from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "entity string, load_day date, page_offset bigint, fetched_at timestamp_ntz, object_value string"
ARROW_SCHEMA = pa.schema([("entity", pa.string()), ("load_day", pa.date32()), ("page_offset", pa.int64()),
                          ("fetched_at", pa.timestamp("us")), ("object_value", pa.string())])
#: Pages are handed to Spark together up to about so many characters; by rows alone, a task would hold thousands of pages.
MOST_CHARS = 4_000_000
PASS_THROUGH = ("from", "to", "sort_field", "sort_direction", "restaurant_id")


class StridePartition(InputPartition):
    def __init__(self, index: int, stride: int):
        super().__init__(index)
        self.index = index
        self.stride = stride


def page_url(options: dict, offset: int) -> str:
    params = {"offset": offset, "limit": int(options.get("page_size", 50))}
    params.update({k: options[k] for k in PASS_THROUGH if options.get(k)})
    base = options["url"].rstrip("/") + "/" + options["entity"] + "/"
    return base + "?" + urllib.parse.urlencode(params)


def fetch_page(options: dict, offset: int) -> str:
    """Text of the page at ``offset``; raises on HTTP errors."""
    url = options["url"]
    if url.startswith("file:"):
        folder = os.path.join(urllib.parse.urlparse(url).path, options["entity"], f"page_offset={offset}")
        if not os.path.isdir(folder):
            return "[]"
        parts = sorted(f for f in os.listdir(folder) if not f.startswith((".", "_")))
        texts = [open(os.path.join(folder, f), encoding="utf-8").read().strip() for f in parts]
        return "".join(t for t in texts if t) or "[]"
    headers = json.loads(options.get("headers", "{}"))
    request = urllib.request.Request(page_url(options, offset), headers=headers)
    with urllib.request.urlopen(request, timeout=float(options.get("timeout", 60))) as response:
        return response.read().decode("utf-8")


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        n = int(self.options.get("partitions", 4))
        return [StridePartition(i, n) for i in range(n)]

    def read(self, partition: StridePartition):
        size = int(self.options.get("page_size", 50))
        day = self.options.get("load_day")
        load_day = dt.date.fromisoformat(day) if day else None
        page, rows, chars = partition.index, [], 0
        while True:
            offset = page * size
            text = fetch_page(self.options, offset)
            if not json.loads(text):
                break
            rows.append((self.options["entity"], load_day, offset, dt.datetime.now(), text))
            chars += len(text)
            if chars > MOST_CHARS:
                yield self.together(rows)
                rows, chars = [], 0
            page += partition.stride
        if rows:
            yield self.together(rows)

    @staticmethod
    def together(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), ARROW_SCHEMA)],
                               schema=ARROW_SCHEMA)


class PagedFeedSource(DataSource):
    """``spark.read.format("courier_pages")``: a paged JSON feed endpoint."""

    @classmethod
    def name(cls) -> str:
        return "courier_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(dict(self.options))


# Ship this module's classes to the Python workers by value, so executors need
# no installed copy of the package to run the reader.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_feed(spark: SparkSession, url: str, entity: str, headers: dict | None = None,
              partitions: int = 4, page_size: int = 50, **params) -> DataFrame:
    """Read one entity's pages; registers the data source on first use."""
    spark.dataSource.register(PagedFeedSource)
    reader = (spark.read.format("courier_pages").option("url", url).option("entity", entity)
              .option("headers", json.dumps(headers or {})).option("partitions", partitions)
              .option("page_size", page_size))
    for key, value in params.items():
        if value is not None:
            reader = reader.option(key, str(value))
    return reader.load()


def write_page_dump(records: DataFrame, folder: str, entity: str, order: list[str], page_size: int = 50) -> None:
    """Write records as a page dump readable through a ``file:`` url.

    Records are numbered in ``order`` with a balanced global index and grouped
    into pages of ``page_size``; each page is one JSON array text.
    """
    from pyspark.sql import functions as F

    from courierbook.operators.sequence import global_index

    indexed = global_index(records, order, "_seq")
    offset = (F.floor(F.col("_seq") / page_size) * page_size).cast("bigint")
    fields = [c for c in records.columns]
    pages = indexed.groupBy(offset.alias("page_offset")).agg(
        F.sort_array(F.collect_list(F.struct("_seq", F.struct(*fields).alias("r")))).alias("items"))
    body = F.to_json(F.transform("items", lambda x: x["r"]), {"ignoreNullFields": "false"})
    (pages.select("page_offset", body.alias("value")).write.mode("errorifexists")
     .partitionBy("page_offset").text(f"{folder}/{entity}"))
