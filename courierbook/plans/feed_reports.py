"""Reports over the fetched feed pages: parsing, quality and change tracking.

All reports read only the *live* pages (latest fetch per source and day)
unless they count fetches. Record order within the feed is
(update_ts, page_offset, position), with the source as a final tie-break.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.functions import feed_json as fj
from courierbook.operators.sequence import earliest_by, global_index, latest_by, with_previous
from courierbook.session import staged
from courierbook.sources.pages import live_pages
from courierbook.sources.tables import read_pages, read_table

ORDER = fj.RECORD_ORDER
TYPED = ["delivery_id", "order_id", "courier_id", "address", "order_ts", "delivery_ts", "rate",
         "sum", "tip_sum"]


# -- shared record sets ---------------------------------------------------------

def delivery_elements(pages: DataFrame) -> DataFrame:
    """Typed delivery records of every element of the given pages (objects or not)."""
    return fj.delivery_records(fj.explode_elements(pages))


def live_delivery_records(spark: SparkSession, root: str) -> DataFrame:
    return delivery_elements(live_pages(read_pages(spark, root, "deliveries")))


def live_snapshot_records(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """``object_id``/``name`` of the object elements of a snapshot feed's live pages."""
    elements = fj.explode_elements(live_pages(read_pages(spark, root, feed)))
    return fj.snapshot_records(elements.where("is_object"))


def known_courier_ids(spark: SparkSession, root: str) -> DataFrame:
    """Courier ids known to the warehouse or to any live courier snapshot."""
    stored = read_table(spark, root, "courier_dim").select("object_id")
    fed = live_snapshot_records(spark, root, "couriers").where(
        F.col("object_id").isNotNull()).select("object_id")
    return stored.unionByName(fed).distinct()


# -- parsing -----------------------------------------------------------------------

def parse_feed_records_of(pages: DataFrame) -> DataFrame:
    records = delivery_elements(live_pages(pages)).where("is_object")
    return records.select("source", "update_ts", "page_offset", "position", *TYPED, "valid")


def parse_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed delivery records of the live pages, one per JSON object, with validity."""
    cols = ["source", "update_ts", "page_offset", "position", "delivery_id", "order_id",
            "courier_id", "address", "order_ts", "delivery_ts", "rate", "sum", "tip_sum", "valid"]
    return parse_feed_records_of(read_pages(spark, root, "deliveries")).select(*cols)


def page_parse_errors_of(pages_by_feed: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for feed, pages in pages_by_feed.items():
        live = fj.with_page_kind(live_pages(pages)).where(F.col("kind") != "array")
        frames.append(live.select(F.lit(feed).alias("feed"), "source", "update_ts", "page_offset",
                                  "batch_id", "kind"))
    return reduce(DataFrame.unionByName, frames)


def page_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Live pages of the three feeds whose body is not a JSON array: malformed or not_array."""
    return page_parse_errors_of({f: read_pages(spark, root, f) for f in schemas.FEEDS})


def feed_record_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every rule each element of the live delivery feed breaks, one row per element and rule."""
    records = live_delivery_records(spark, root)
    known = known_courier_ids(spark, root).withColumn("_known", F.lit(True))
    records = records.join(known.withColumnRenamed("object_id", "courier_id"), "courier_id", "left")
    checks = [F.when(~F.col("is_object"), F.lit("not_object"))]
    obj = F.col("is_object")
    checks += [F.when(obj & ~F.col(f"present_{f}"), F.lit(f"missing:{f}"))
               for f in fj.REQUIRED_DELIVERY_FIELDS]
    checks += [F.when(obj & F.col(f"cast_failed_{f}"), F.lit(f"cast:{f}")) for f in fj.CAST_DELIVERY_FIELDS]
    checks += [
        F.when(obj & ~F.col("rate").between(1, 5), F.lit("range:rate")),
        F.when(obj & (F.col("sum") < 0), F.lit("range:sum")),
        F.when(obj & (F.col("tip_sum") < 0), F.lit("range:tip_sum")),
        F.when(obj & F.col("courier_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_courier")),
    ]
    rules = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return records.select("source", "update_ts", "page_offset", "position", "delivery_id",
                          F.explode(rules).alias("rule"))


# -- repeats, late data and revisions ------------------------------------------------

def repeated_feed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Delivery ids sent more than once in one source's load day, and whether copies differ.

    Two partial aggregations: distinct typed versions per key, then versions and
    copies per key; no group is ever materialised as a list.
    """
    records = live_delivery_records(spark, root).where("is_object").where(F.col("delivery_id").isNotNull())
    key = ["source", "update_ts", "delivery_id"]
    versions = records.groupBy(*key, *[c for c in TYPED if c != "delivery_id"]).agg(
        F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*key).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("copies") >= 2).select(
        *key, F.col("copies").cast("bigint"), (F.col("versions") > 1).alias("conflicting"))


def valid_delivery_records(spark: SparkSession, root: str) -> DataFrame:
    return live_delivery_records(spark, root).where("valid")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """New deliveries first sent on a load day after the day they were delivered."""
    stored = read_table(spark, root, "delivery_facts").select(F.col("object_id").alias("delivery_id"))
    fresh = valid_delivery_records(spark, root).join(stored, "delivery_id", "left_anti")
    first = earliest_by(fresh, ["delivery_id"], ORDER, ["update_ts", "delivery_ts"])
    day = F.to_date("delivery_ts")
    return first.where(F.col("update_ts") > day).select(
        "delivery_id", day.alias("delivery_day"), F.col("update_ts").alias("first_load_day"),
        F.datediff("update_ts", day).cast("int").alias("days_late"))


def _stored_then_fed(stored: DataFrame, fed: DataFrame, value: str) -> DataFrame:
    """A per-delivery sequence: the stored value first, then feed records in feed order."""
    first = F.lit(None).cast("date")
    stored_rows = stored.select("delivery_id", F.lit(0).alias("_src"), first.alias("update_ts"),
                                F.lit(-1).cast("bigint").alias("page_offset"),
                                F.lit(-1).alias("position"), F.lit("").alias("source"), value)
    fed_rows = fed.select("delivery_id", F.lit(1).alias("_src"), "update_ts", "page_offset",
                          "position", "source", value)
    return stored_rows.unionByName(fed_rows)


def rating_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose rating changed after first being loaded; NULL counts as a value."""
    facts = read_table(spark, root, "delivery_facts").select(
        F.col("object_id").alias("delivery_id"), F.col("rate").cast("int").alias("rate"))
    # Staged: the pages are parsed once, though the sequence is read several times below.
    seq = staged(_stored_then_fed(facts, valid_delivery_records(spark, root), "rate"), "ratings")
    # Only sequences holding two different values (NULL counted as one) can change;
    # finding them is a partial aggregate, so only those rows are ordered below.
    varied = seq.groupBy("delivery_id").agg(
        F.count_distinct(F.coalesce(F.col("rate"), F.lit(-1))).alias("_values")).where("_values > 1")
    seq = seq.join(varied.select("delivery_id"), "delivery_id", "left_semi")
    order = ["_src", *ORDER]
    paired = with_previous(seq, ["delivery_id"], order, ["rate"])
    changed = F.col("has_prev") & ~F.col("rate").eqNullSafe(F.col("prev_rate"))
    ends = F.struct(*[F.col(c) for c in order], F.col("rate"))
    summary = paired.groupBy("delivery_id").agg(
        F.min(ends).alias("_first"), F.max(ends).alias("_last"),
        F.count(F.when(changed, 1)).alias("changes"))
    return summary.where(F.col("changes") > 0).select(
        "delivery_id", F.col("_first.rate").alias("first_rate"), F.col("_last.rate").alias("last_rate"),
        F.col("changes").cast("int"))


def courier_reassignments(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose courier a later feed record changed."""
    couriers = read_table(spark, root, "courier_dim").select(F.col("id").alias("courier_key"),
                                                             F.col("object_id").alias("courier"))
    facts = read_table(spark, root, "delivery_facts").select(
        F.col("object_id").alias("delivery_id"), F.col("courier_id").alias("courier_key")).join(
        couriers, "courier_key").select("delivery_id", "courier")
    known = known_courier_ids(spark, root).withColumnRenamed("object_id", "courier")
    fed = valid_delivery_records(spark, root).withColumnRenamed("courier_id", "courier").join(
        known, "courier", "left_semi")
    seq = _stored_then_fed(facts, fed, "courier")
    order = ["_src", *ORDER]
    ends = F.struct(*[F.col(c) for c in order], F.col("courier"))
    summary = seq.groupBy("delivery_id").agg(
        F.min(ends).alias("_first"), F.max(ends).alias("_last"),
        F.count_distinct("courier").alias("couriers"))
    return summary.where(F.col("couriers") >= 2).select(
        "delivery_id", F.col("_first.courier").alias("first_courier"),
        F.col("_last.courier").alias("last_courier"))


# -- couriers and restaurants ---------------------------------------------------------

def daily_names(records: DataFrame, order: list[str]) -> DataFrame:
    """The name that the last record by ``order`` gives each object on each day, white space tidied."""
    # (?U) makes \s match every Unicode space (no-break spaces included), for trimming and collapsing.
    clean = F.regexp_replace(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    named = records.where(F.col("object_id").isNotNull() & F.col("name").isNotNull())
    return latest_by(named.withColumn("clean_name", clean), ["object_id", "update_ts"], order, ["clean_name"])


def name_periods(daily: DataFrame) -> DataFrame:
    """Periods of unchanged name from one row per object and day.

    The window is partitioned by object, so its partitions are bounded by the
    number of load days.
    """
    w = Window.partitionBy("object_id").orderBy("update_ts")
    starts = daily.withColumn("_prev", F.lag("clean_name").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("clean_name")))
    return starts.select(
        "object_id", F.col("clean_name").alias("name"), F.col("update_ts").alias("valid_from"),
        F.lead("update_ts").over(w).alias("valid_to"))


def courier_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unchanged courier name over the daily snapshots."""
    records = live_snapshot_records(spark, root, "couriers")
    return name_periods(daily_names(records, ["page_offset", "position", "source"]))


def new_couriers(spark: SparkSession, root: str) -> DataFrame:
    """Couriers in the window's snapshots but not in the stored courier table."""
    stored = read_table(spark, root, "courier_dim").select("object_id")
    seen = (live_snapshot_records(spark, root, "couriers").where(F.col("object_id").isNotNull())
            .join(stored, "object_id", "left_anti")
            .groupBy("object_id").agg(F.min("update_ts").alias("first_day")))
    work = (valid_delivery_records(spark, root).select(F.col("courier_id").alias("object_id"), "delivery_id")
            .join(seen.select("object_id"), "object_id", "left_semi")
            .groupBy("object_id").agg(F.count_distinct("delivery_id").alias("deliveries")))
    return seen.join(work, "object_id", "left").select(
        "object_id", "first_day", F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"))


def restaurant_list(spark: SparkSession, root: str) -> DataFrame:
    """Current restaurants with their latest name and the last day they were listed."""
    records = live_snapshot_records(spark, root, "restaurants").where(F.col("object_id").isNotNull())
    named = latest_by(records.where(F.col("name_is_string")), ["object_id"], ORDER, ["name"])
    seen = records.groupBy("object_id").agg(F.max("update_ts").alias("last_seen"))
    return named.join(seen, "object_id").select("object_id", "name", "last_seen")


# -- monitoring -------------------------------------------------------------------------

def feed_volume_of(pages: DataFrame, id_field: str) -> DataFrame:
    """Per source and day: fetches, and page, element, object and id counts of the live fetch."""
    key = ["source", "update_ts"]
    fetches = pages.groupBy(*key).agg(F.count_distinct("batch_id").alias("fetches"))
    live = fj.with_page_kind(live_pages(pages))
    page_counts = live.groupBy(*key).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("kind") != "array", 1)).alias("bad_pages"))
    elements = fj.explode_elements(live.where(F.col("kind") == "array"))
    objects = elements.select(*key, "is_object", F.from_json(
        F.when(F.col("is_object"), F.col("text")),
        f"struct<{id_field}:string>").getField(id_field).alias("_id"))
    element_counts = objects.groupBy(*key).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count(F.when(F.col("is_object"), 1)).alias("objects"),
        F.count_distinct("_id").alias("distinct_ids"))
    out = fetches.join(page_counts, key).join(element_counts, key, "left")
    return out.select(*key, "fetches", "pages", "bad_pages",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["elements", "objects", "distinct_ids"]])


def daily_feed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Arrival monitoring per feed, source and load day."""
    id_fields = {"deliveries": "delivery_id", "couriers": "_id", "restaurants": "_id"}
    frames = [feed_volume_of(read_pages(spark, root, feed), id_fields[feed]).withColumn("feed", F.lit(feed))
              for feed in schemas.FEEDS]
    out = reduce(DataFrame.unionByName, frames)
    return out.select("feed", "source", "update_ts", "fetches", "pages", "bad_pages", "elements",
                      "objects", "distinct_ids")


# -- extracts and serialisation -----------------------------------------------------------

def windowed_extract_of(records: DataFrame, ds: dt.date) -> DataFrame:
    start = dt.datetime.combine(ds, dt.time())
    end = start + dt.timedelta(days=1)
    window = records.where("valid").where(
        (F.col("delivery_ts") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("delivery_ts") < F.lit(end).cast("timestamp_ntz")))
    fields = ["order_id", "courier_id", "delivery_ts", "rate", "sum", "tip_sum", "update_ts"]
    return latest_by(window, ["delivery_id"], ORDER, fields).select("delivery_id", *fields)


def windowed_extract(spark: SparkSession, root: str, ds: dt.date = dt.date(2023, 8, 15)) -> DataFrame:
    """Deliveries made on day ``ds`` (half-open), whatever load day brought them."""
    return windowed_extract_of(live_delivery_records(spark, root), ds)


def current_delivery_records(records: DataFrame) -> DataFrame:
    """The last valid record of every delivery id."""
    fields = ["order_id", "order_ts", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]
    return latest_by(records.where("valid"), ["delivery_id"], ORDER, fields).select("delivery_id", *fields)


def pack_json_batches_of(records: DataFrame, page_size: int = 50) -> DataFrame:
    """Serialise records into JSON array pages of at most ``page_size`` objects per delivery day.

    Records are numbered in one balanced global order (day, delivery_id); the
    first number of each day (one row per day) gives page numbers, and each
    page is assembled from at most ``page_size`` rows, so no task ever holds a
    whole day.
    """
    ts_fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    rows = records.withColumn("update_ts", F.to_date("delivery_ts"))
    indexed = global_index(rows, ["update_ts", "delivery_id"], "seq")
    day_start = indexed.groupBy("update_ts").agg(F.min("seq").alias("_day_start"))
    paged = indexed.join(day_start, "update_ts").withColumn(
        "page_offset", ((F.col("seq") - F.col("_day_start")).cast("bigint") / page_size).cast("bigint") * page_size)
    obj = F.struct(
        "order_id", F.date_format("order_ts", ts_fmt).alias("order_ts"), "delivery_id", "courier_id",
        "address", F.date_format("delivery_ts", ts_fmt).alias("delivery_ts"), "rate",
        F.col("sum"), F.col("tip_sum"))
    pages = paged.groupBy("update_ts", "page_offset").agg(
        F.count(F.lit(1)).cast("int").alias("records"),
        F.sort_array(F.collect_list(F.struct(F.col("seq"), obj.alias("o")))).alias("_items"))
    body = F.to_json(F.transform("_items", lambda x: x["o"]), {"ignoreNullFields": "false"})
    return pages.select("update_ts", "page_offset", "records", body.alias("object_value"))


def pack_json_batches(spark: SparkSession, root: str) -> DataFrame:
    """Current delivery records packed back into JSON pages of at most 50 per delivery day."""
    return pack_json_batches_of(current_delivery_records(live_delivery_records(spark, root)))
