"""Keeping the warehouse and the ledger current from a stream of fetched pages.

Every micro-batch first lands its pages in an append-only inbox, one folder
per epoch written with overwrite, so a retried epoch replaces its own folder
and no page is applied twice. Then:

* **in-order days** (every day of the batch is later than every day already
  loaded) are loaded on top of the current tables in one run equal to loading
  them day by day, refreshing only the order months they touch;
* otherwise (more pages of a loaded day, a late day, or a re-fetch that
  supersedes an earlier fetch) only the couriers, orders and deliveries that
  any fetch of those days names are worked out again, from the typed records
  kept of every page received. An index from order, courier and delivery ids to
  the load days that name them tells which days' records to read. Other rows and
  order months stay as they are.

Either way the ledger equals the ledger over the loaded tables after every
micro-batch, whatever the batch sizes or the arrival order. State is the
tables in the store plus the stream checkpoint, so a restart resumes where
the previous run stopped. No watermark is used: a late rating may change a
month's tier, and dropping late pages would drop payable deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierbook import schemas
from courierbook.operators import core_loads, settlement
from courierbook.plans import warehouse_jobs as jobs
from courierbook.policy import CODED_POLICY, PayoutPolicy
from courierbook.sources import key_index
from courierbook.sources.pages import keep_batches, live_batches
from courierbook.sources.store import LEDGER_PARTITIONS, TableStore
from courierbook.sources.tables import Warehouse
from courierbook.streaming.sources import all_page_streams

PAGE_KEY = ["source", "update_ts", "page_offset"]
#: Ids of delivery records by which the days that name them are found.
INDEXED_IDS = ["order_id", "courier_id", "delivery_id"]


class IncrementalLoader:
    """foreachBatch handler that applies page micro-batches to a table store."""

    def __init__(self, spark: SparkSession, root: str, start: Warehouse, policy: PayoutPolicy = CODED_POLICY):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.policy = policy
        # The starting tables stay as they are: a key that no fetch has any more gets its row in them back.
        self.start = TableStore(spark, self.store.path("start"))
        self.start.lay_out(start, schemas.CORE_SCHEMAS)
        self.store.create_missing(self.start.core_for_order_months())
        if not self.store.exists("state/ledger_initialised"):
            self.store.replace("mart/ledger", settlement.courier_ledger(self.store.core_for_order_months(), policy),
                               LEDGER_PARTITIONS)
            self.spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(
                self.store.path("state/ledger_initialised"))

    def _loaded_until(self):
        pages = [self.store.raw(feed) for feed in schemas.FEEDS]
        days = [p.agg(F.max("update_ts")).first()[0] for p in pages if p is not None]
        days = [d for d in days if d is not None]
        return max(days) if days else None

    @staticmethod
    def _typed(pages: DataFrame) -> dict[str, DataFrame]:
        deliveries, couriers = jobs.feed_records(pages, every_fetch=True)
        return {"deliveries": deliveries.drop("elem", "text"), "couriers": couriers.drop("elem", "text")}

    def _keep_records(self, arrived: DataFrame, epoch_id: int) -> None:
        """Keep the typed records of an epoch's pages by load day, and index the days by the ids they name."""
        for name, records in self._typed(arrived).items():
            records.hint("rebalance", "update_ts").write.mode("overwrite").partitionBy("update_ts").parquet(
                self.store.path(f"records/{name}/epoch={epoch_id}"))
        deliveries = self._records("deliveries").where(F.col("epoch") == epoch_id)
        for column in INDEXED_IDS:
            rows = key_index.index_rows(deliveries, column, "update_ts")
            rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
                self.store.path(f"index/days-by-{column}/epoch={epoch_id}"))

    def _records(self, name: str) -> DataFrame:
        """The kept records of all pages received, with the epoch that brought them."""
        schema = self._typed(self.spark.createDataFrame([], schemas.RAW_PAGES))[name].schema
        return self.spark.read.schema(schema.add("epoch", T.IntegerType())).parquet(self.store.path(f"records/{name}"))

    def _parsed(self, arrived: DataFrame, epoch_id: int) -> tuple[DataFrame, DataFrame] | None:
        """The live records kept of an epoch whose days are all new, or None if a page came twice and is landed once."""
        if not arrived.groupBy("feed", *PAGE_KEY, "batch_id").count().where("count > 1").isEmpty():
            return None
        return tuple(keep_batches(self._records(name).where(F.col("epoch") == epoch_id).drop("epoch"),
                                  live_batches(arrived.where(F.col("feed") == name))) for name in ("deliveries", "couriers"))

    def _live(self, name: str, days=None) -> DataFrame:
        """The kept records, of some days or all, that belong to the latest fetch of their source and day."""
        records, pages = self._records(name).drop("epoch"), self.store.raw(name)
        if days is not None:
            records, pages = (df.where(F.col("update_ts").isin(days)) for df in (records, pages))
        return keep_batches(records, live_batches(pages))

    def _live_records_of(self, column: str, keys: DataFrame) -> DataFrame:
        """The live delivery records that name one of the ids ``keys``; reads only the days that do."""
        index = self.spark.read.schema("key string, place date, bucket int, epoch int").parquet(
            self.store.path(f"index/days-by-{column}"))
        days = key_index.places(index, keys, "object_id")
        return self._live("deliveries", days).join(
            keys.select(F.col("object_id").alias(column)), column, "left_semi")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        pages = batch.select(*[f.name for f in schemas.RAW_PAGES.fields])
        pages.write.mode("overwrite").parquet(self.store.path(f"inbox/epoch={epoch_id}"))
        arrived = self.spark.read.schema(schemas.RAW_PAGES).parquet(self.store.path(f"inbox/epoch={epoch_id}"))
        days = sorted(r[0] for r in arrived.select("update_ts").distinct().collect())
        if not days:
            return
        self._keep_records(arrived, epoch_id)
        loaded_until = self._loaded_until()
        if loaded_until is None or days[0] > loaded_until:
            jobs.run_days(self.store, arrived, days, self.policy, f"epoch-{epoch_id}", self._parsed(arrived, epoch_id))
        else:
            self.reload(arrived, days, epoch_id)

    def reload(self, arrived: DataFrame, days: list, epoch_id: int) -> None:
        """Load ``days`` again, of which some were loaded before or come late."""
        store = self.store
        store.land_pages(arrived)
        stale = store.finish_interrupted()
        store.lay_out(store.core(), schemas.CORE_SCHEMAS)
        received = tuple(self._records(name).drop("epoch").where(F.col("update_ts").isin(days))
                         for name in ("deliveries", "couriers"))
        again = core_loads.ReloadedDays(days, received, self._live("deliveries", days), self._live("couriers"),
                                        self.start.core_table("couriers"), self._live_records_of)
        base, result = core_loads.reload_days(again, store.part_for, self.start.part_for, jobs.checked_stage(store),
                                              store.claims())
        # Each page is reported by the epoch that brought it.
        for name, feed in {"courier_rejects": "couriers", "order_rejects": "deliveries",
                           "delivery_quarantine": "deliveries"}.items():
            own = arrived.where(F.col("feed") == feed).select(*PAGE_KEY)
            setattr(result, name, getattr(result, name).join(own, PAGE_KEY, "left_semi"))
        loaded, months, renamed = jobs.write_result(store, base, result, arrived, f"epoch-{epoch_id}", stale)
        jobs.refresh_ledger(store, loaded, months, renamed, self.policy)

    def ledger(self) -> DataFrame:
        return self.store.ledger()


def run_incremental(spark: SparkSession, pages: DataFrame, root: str, checkpoint: str, start: Warehouse,
                    policy: PayoutPolicy = CODED_POLICY, available_now: bool = True):
    """Start the streaming load of ``pages`` (a page stream with a ``feed`` column).

    Returns the streaming query and the loader; with ``available_now`` the
    query processes what is there and stops.
    """
    loader = IncrementalLoader(spark, root, start, policy)
    writer = pages.writeStream.foreachBatch(loader.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), loader


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the three page tables of ``root`` through the loader; return the final ledger."""
    from courierbook.session import scratch_path
    from courierbook.sources.tables import read_stored_warehouse

    work = scratch_path(spark, "incremental")
    query, loader = run_incremental(spark, all_page_streams(spark, root), f"{work}/store",
                                    f"{work}/checkpoint", read_stored_warehouse(spark, root))
    query.awaitTermination()
    return loader.ledger()
