"""Reading the stored tables.

A *table folder* holds one Parquet table per name (``courier_dim.parquet``,
``delivery_pages.parquet`` ...). Paths are always passed in by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def read_pages(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read the fetched pages of one feed ('deliveries', 'couriers' or 'restaurants')."""
    return read_page_table(spark, root, schemas.FEED_PAGE_TABLES[feed])


def read_page_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of fetched pages by its name."""
    df = read_table(spark, root, name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAGES.fields])


@dataclass
class Warehouse:
    """The four core tables: courier and calendar dimensions, order and delivery facts."""

    couriers: DataFrame
    calendar: DataFrame
    orders: DataFrame
    deliveries: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"couriers": self.couriers, "calendar": self.calendar,
                "orders": self.orders, "deliveries": self.deliveries}


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_stored_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Read ``courier_dim``, ``calendar_dim``, ``order_facts`` and ``delivery_facts``."""
    parts = {key: conform(read_table(spark, root, name), schemas.CORE_SCHEMAS[key])
             for key, name in schemas.STORED_TABLE_NAMES.items()}
    return Warehouse(**parts)
