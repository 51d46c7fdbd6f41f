"""Typed schemas of the raw, core and mart tables.

Money is exact: DECIMAL(18,2) for amounts as sent, DECIMAL(20,4) for derived
amounts. Timestamps carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
DERIVED_AMOUNT = T.DecimalType(20, 4)
RATING_AVG = T.DecimalType(3, 2)

PAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("update_ts", T.DateType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("object_value", T.StringType()),
])

RAW_PAGES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("update_ts", T.DateType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("object_value", T.StringType()),
])

COURIERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("object_id", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
])

CALENDAR = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("day", T.IntegerType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("timestamp", T.TimestampNTZType(), False),
])

ORDERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("object_id", T.StringType(), False),
    T.StructField("calendar_id", T.LongType(), False),
    T.StructField("sum", AMOUNT, False),
])

DELIVERIES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("object_id", T.StringType(), False),
    T.StructField("order_id", T.LongType(), False),
    T.StructField("address", T.StringType(), False),
    T.StructField("courier_id", T.LongType(), False),
    T.StructField("rate", T.IntegerType(), True),
    T.StructField("calendar_id", T.LongType(), False),
    T.StructField("tip_sum", AMOUNT, False),
])

LEDGER = T.StructType([
    T.StructField("courier_id", T.LongType()),
    T.StructField("courier_name", T.StringType()),
    T.StructField("settlement_year", T.IntegerType()),
    T.StructField("settlement_month", T.IntegerType()),
    T.StructField("orders_count", T.LongType()),
    T.StructField("orders_total_sum", AMOUNT),
    T.StructField("rate_avg", RATING_AVG),
    T.StructField("order_processing_fee", DERIVED_AMOUNT),
    T.StructField("courier_order_sum", DERIVED_AMOUNT),
    T.StructField("courier_tips_sum", AMOUNT),
    T.StructField("courier_reward_sum", DERIVED_AMOUNT),
])

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
LEDGER_KEY = ["courier_id", "settlement_year", "settlement_month"]

CORE_SCHEMAS = {
    "couriers": COURIERS,
    "calendar": CALENDAR,
    "orders": ORDERS,
    "deliveries": DELIVERIES,
}

# The stored warehouse tables as the engine reads them from a folder of Parquet tables.
STORED_TABLE_NAMES = {
    "couriers": "courier_dim",
    "calendar": "calendar_dim",
    "orders": "order_facts",
    "deliveries": "delivery_facts",
}

FEEDS = ("deliveries", "couriers", "restaurants")
FEED_PAGE_TABLES = {
    "deliveries": "delivery_pages",
    "couriers": "courier_pages",
    "restaurants": "restaurant_pages",
}
