"""Warehouse jobs: landing pages, loading the core tables and keeping the ledger current.

* :func:`run_daily_load` takes one load day from fetched pages to the ledger,
  dimensions first, and refreshes every order month the day touches.
* :func:`run_backfill` loads any number of days in one run with the same
  result as loading them one after another.
* The ``load_*`` jobs load the window's live pages into one core table each.

Each job writes through a :class:`~courierbook.sources.store.TableStore`:
new table versions are staged and validated before any target is replaced,
each run's rejected records are kept in a quarantine folder of their own, and
rerunning a job with the same input leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.functions import feed_json as fj
from courierbook.operators import core_loads, merge, quality, settlement
from courierbook.operators.core_loads import LoadResult
from courierbook.policy import CODED_POLICY, PayoutPolicy
from courierbook.session import scratch_path
from courierbook.sources.pages import all_feed_pages, live_feed_pages
from courierbook.sources.store import LEDGER_PARTITIONS, TableStore, with_order_month
from courierbook.sources.tables import Warehouse, read_stored_warehouse

CORE = list(schemas.CORE_SCHEMAS)


# -- records of landed pages ---------------------------------------------------------

def feed_records(pages: DataFrame, every_fetch: bool = False, more=()):
    """Delivery records and courier snapshot records of the live pages of a multi-feed frame.

    With ``every_fetch`` those of superseded pages are among them. ``more`` names further page columns to keep.
    """
    keep = ["source", "update_ts", "page_offset", "batch_id", *more]
    pages = pages if every_fetch else live_feed_pages(pages)
    deliveries = fj.delivery_records(fj.explode_elements(pages.where(F.col("feed") == "deliveries"), keep))
    couriers = fj.snapshot_records(fj.explode_elements(pages.where(F.col("feed") == "couriers"), keep).where("is_object"))
    return deliveries, couriers


# -- validation before writing -------------------------------------------------------------

#: The staged frames with the rows that a load writes, and the column that is unique besides the id.
CHANGES = {"couriers": ("couriers", "object_id"), "calendar": ("calendar-new", "timestamp"),
           "orders": ("orders-changed", "object_id"), "deliveries": ("deliveries-changed", "object_id")}


def checked_stage(store: TableStore):
    """A function (name, frame) that stages a load's frames and checks rows of core tables on the way."""
    rules = {frame: quality.core_rules()[table] for table, (frame, _) in CHANGES.items()}

    def stage(name: str, df: DataFrame) -> DataFrame:
        return store.stage_checked(name, df, rules[name]) if name in rules else store.stage(name, df)
    return stage


def validate_loaded(store: TableStore, result: LoadResult) -> None:
    """Check the rows a load writes against the core constraints; raise if any fails.

    Missing values and values out of range were counted while the rows were
    staged. Repeated keys and missing parents are looked for among these rows
    alone, so a daily load does not rescan history. The loads reject bad records
    before this point, so a failure here means a defect, and nothing is replaced.
    """
    tables = result.warehouse.as_dict()
    bad = []
    for table, rows in result.changes.items():
        frame, natural = CHANGES[table]
        bad += [(table, rule, n) for rule, n in store.faults.get(frame, {}).items()]
        references = quality.core_rules()[table].references
        checks = [quality.check_unique(rows, table, column) for column in ("id", natural)]
        checks += [quality.check_reference(rows, table, column, tables[parent]) for column, parent in references.items()]
        bad += [tuple(r) for r in reduce(DataFrame.unionByName, checks).limit(5).collect()]
    if bad:
        raise quality.ValidationError(f"a load would break these rules: {bad}")


def set_aside(store: TableStore, run: str, rejects: dict[str, DataFrame]) -> None:
    """Keep what a run could not load, by kind of record.

    Each run has its own partition, which a rerun replaces, so nothing is kept twice.
    """
    for name, rows in rejects.items():
        rows.write.mode("overwrite").parquet(store.path(f"quarantine/{name}/run={run}"))


def _quarantine(store: TableStore, result: LoadResult, pages: DataFrame, run: str) -> None:
    """Set aside a whole load's unreadable pages and rejected records."""
    unreadable = fj.with_page_kind(live_feed_pages(pages)).where(F.col("kind") != "array").select(
        "feed", "source", "update_ts", "page_offset", "batch_id", "kind", "object_value")
    set_aside(store, run, {"pages": unreadable, "couriers": result.courier_rejects, "orders": result.order_rejects,
                           "deliveries": result.delivery_quarantine})


def write_loaded(store: TableStore, base: Warehouse, result: LoadResult, months=(), renamed: bool = False) -> Warehouse:
    """Write a load's changes into the store, touching only what changed.

    Couriers (small) are replaced whole; the calendar, orders and deliveries
    are rewritten only in the months their changed rows are in now or were in
    before, and the deliveries of an order that moved to another month move
    with it. Tables still read from the starting tables are written once, with
    the changes in them. All new content is staged before the first table is written, and
    an interrupted write is finished by the next load. ``base`` is the part of
    the tables that was loaded onto, and ``months`` are the order months whose
    ledger rows the load makes stale.
    """
    wh, ch = result.warehouse, result.changes
    writes = []
    if "couriers" in ch:
        writes.append(store.staged_write("couriers", ch["couriers"]))
    if "calendar" in ch:
        writes.append(store.staged_write("calendar", *store.partition_upsert("calendar", ch["calendar"], "timestamp"))
                      if store.is_stored("calendar") else
                      store.staged_first("calendar", store.core_table("calendar").unionByName(ch["calendar"])))
    if "orders" in ch:
        writes += _upserts(store, result) if store.is_stored("orders") else _first_writes(store, base, ch)
    store.write_together(writes, list(months), renamed)
    return store.core()


def _upserts(store: TableStore, result: LoadResult) -> list[dict]:
    """Writes of changed orders and deliveries, with their order months, into the stored tables."""
    wh, ch, removed = result.warehouse, result.changes, result.removed
    orders = store.stage("orders-tagged", with_order_month(ch["orders"], wh.calendar))
    changed = None
    if "deliveries" in ch:
        month_of = with_order_month(wh.orders, wh.calendar).select(F.col("id").alias("order_id"), "order_month")
        changed = store.stage("deliveries-months", ch["deliveries"].join(month_of, "order_id"))
    previous = store.stored_rows("orders", orders).select("object_id", F.col("order_month").alias("_was"))
    moved = store.stage("orders-moved", orders.join(previous, "object_id").where(
        F.col("_was") != F.col("order_month")).select(F.col("id").alias("order_id"), "order_month", "_was"))
    left = [r[0] for r in moved.select("_was").distinct().collect()]
    followers = store.stored_core("deliveries").where(F.col("order_month").isin(left)).drop("order_month").join(
        moved.drop("_was"), "order_id")
    gone = removed.get("deliveries")
    if gone is not None:
        followers = followers.join(gone, "object_id", "left_anti")
    if changed is not None:
        followers = followers.join(changed.select("object_id"), "object_id", "left_anti")
        followers = followers.unionByName(changed.select(*followers.columns))
    deliveries = store.stage("deliveries-tagged", followers)
    tables = [store.staged_write("orders", *store.partition_upsert("orders", orders, "object_id", removed.get("orders"))),
              store.staged_write("deliveries", *store.partition_upsert("deliveries", deliveries, "object_id", gone))]
    # An index made after these writes has their rows from the tables.
    return [store.staged_index(key, rows) for key, rows in (("orders", orders), ("deliveries", deliveries))
            if store.is_indexed(key)] + tables


def _first_writes(store: TableStore, base: Warehouse, changes: dict[str, DataFrame]) -> list[dict]:
    """Writes that store the starting orders and deliveries by order month, with the changes in them.

    Without changed deliveries these stay in the starting tables.
    """
    def kept(key: str, table: DataFrame) -> DataFrame:
        return merge.rows_left(table, getattr(base, key), changes[key])

    by_month = store.starting_orders_by_month()
    calendar = store.core_table("calendar") if by_month is None else base.calendar
    if "calendar" in changes:
        calendar = calendar.unionByName(changes["calendar"])
    if by_month is None:
        orders = with_order_month(kept("orders", store.core_table("orders")).unionByName(changes["orders"]), calendar)
    else:
        orders = kept("orders", by_month).unionByName(with_order_month(changes["orders"], calendar))
    writes = [store.staged_first("orders", orders)]
    if "deliveries" in changes:
        month_of = store.staged_content(writes[0]).select(F.col("id").alias("order_id"), "order_month")
        writes.append(store.staged_first("deliveries", kept("deliveries", store.core_table("deliveries")).unionByName(
            changes["deliveries"]).join(month_of, "order_id")))
    return writes


def staged_feed_records(store: TableStore, pages: DataFrame, parsed: tuple[DataFrame, DataFrame] | None = None):
    """Parse the pages once and keep the typed records for all four loads; ``parsed`` records are kept instead if given."""
    deliveries, couriers = parsed or feed_records(pages)
    deliveries = store.stage("records-deliveries", deliveries.drop("elem", "text"))
    couriers = store.stage("records-couriers", couriers.drop("elem", "text"))
    return deliveries, couriers


def _load(store: TableStore, pages: DataFrame, day_by_day: bool, run: str, parsed=None):
    """Load pages onto the store's core tables; ``parsed`` may give their live records.

    Returns the new tables, the order months whose ledger rows are stale and
    whether any courier was renamed (a rename changes that courier's name in
    every ledger month).
    """
    stale = store.finish_interrupted()
    deliveries, couriers = staged_feed_records(store, pages, parsed)
    base = touched_part(store, deliveries)
    result = core_loads.load_feed(base, deliveries, couriers, day_by_day=day_by_day, stage=checked_stage(store),
                                  claims=store.claims())
    return write_result(store, base, result, pages, run, stale)


def touched_part(store: TableStore, deliveries: DataFrame) -> Warehouse:
    """The rows of the store's core tables that delivery records can touch."""
    if store.is_stored("orders") or store.is_stored("deliveries"):
        store.lay_out(store.core(), ["calendar", "orders", "deliveries"])
    return store.with_named_times(store.part_for(deliveries), deliveries)


def write_result(store: TableStore, base: Warehouse, result: LoadResult, pages: DataFrame, run: str, stale=([], False)):
    """Validate a load, set aside what it could not use, and write it; returns as :func:`_load` does."""
    validate_loaded(store, result)
    touched = {(r.year, r.month) for r in core_loads.touched_order_months(base, result).collect()}
    months = sorted(touched | set(stale[0]))
    renamed = stale[1] or not merge.changed_keys(
        base.couriers, result.warehouse.couriers, "object_id", ["name"]).isEmpty()
    _quarantine(store, result, pages, run)
    loaded = write_loaded(store, base, result, months, renamed)
    store.cleanup()
    return loaded, months, renamed


def next_month(year: int, month: int) -> tuple[int, int]:
    return (year + 1, 1) if month == 12 else (year, month + 1)


# -- the jobs ---------------------------------------------------------------------------------

def open_store(spark: SparkSession, root: str, seed: Warehouse | None = None) -> TableStore:
    store = TableStore(spark, root)
    store.create_missing(seed)
    return store


def run_days(store: TableStore, pages: DataFrame, days=None, policy: PayoutPolicy = CODED_POLICY,
             run: str = "load", parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Land ``pages`` and load their days (or ``days``) on top of the store's tables.

    The days are loaded in one run that equals loading them one after another.
    If the (delivery, courier) records that are live after landing are at hand,
    ``parsed`` saves parsing the pages again.
    The ledger rows of every settlement month following a touched order month
    are replaced; those rows are returned.
    """
    store.land_pages(pages)
    wh, months, renamed = _load(store, store.raw_pages(days=days), day_by_day=True, run=run, parsed=parsed)
    return refresh_ledger(store, wh, months, renamed, policy)


def refresh_ledger(store: TableStore, wh: Warehouse, months, renamed: bool,
                   policy: PayoutPolicy = CODED_POLICY) -> DataFrame:
    """Replace the ledger rows that follow the given order months; returns those rows."""
    settlement_months = [next_month(y, m) for y, m in months]
    fresh = settlement.courier_ledger(store.core_for_order_months(months), policy, order_months=months)
    ledger = store.replace_ledger_months(fresh, settlement_months)
    if renamed:
        ledger = refresh_ledger_names(store, wh.couriers)
    store.ledger_is_current()
    return _in_months(ledger, settlement_months)


def refresh_ledger_names(store: TableStore, couriers: DataFrame) -> DataFrame:
    """Rewrite ``courier_name`` of every ledger row from the courier dimension.

    The ledger has one row per courier and month, far fewer than deliveries;
    the courier side is joined by id.
    """
    names = couriers.select(F.col("id").alias("courier_id"), F.col("name").alias("_name"))
    ledger = store.ledger().join(names, "courier_id", "left").withColumn(
        "courier_name", F.coalesce(F.col("_name"), F.col("courier_name"))).select(*schemas.LEDGER_COLUMNS)
    return store.replace("mart/ledger", ledger, LEDGER_PARTITIONS).select(*schemas.LEDGER_COLUMNS)


def run_daily_load(store: TableStore, pages: DataFrame, ds: dt.date,
                   policy: PayoutPolicy = CODED_POLICY) -> DataFrame:
    """Load day ``ds`` of the fetched ``pages`` (with a ``feed`` column) into the store.

    Lands the day's pages, loads couriers and calendar, then orders, then
    deliveries, and replaces the ledger rows of every settlement month that
    follows a touched order month. Returns those ledger rows.
    """
    day_pages = pages.where(F.col("update_ts") == F.lit(ds))
    return run_days(store, day_pages, [ds], policy, run=f"day-{ds.isoformat()}")


def run_backfill(store: TableStore, pages: DataFrame, policy: PayoutPolicy = CODED_POLICY) -> DataFrame:
    """Load every day of ``pages`` in one run; equal to daily loads in day order.

    Returns the whole ledger, recomputed over all settlement months.
    """
    store.land_pages(pages)
    _load(store, store.raw_pages(), day_by_day=True, run="backfill")
    fresh = settlement.courier_ledger(store.core_for_order_months(), policy)
    ledger = store.replace("mart/ledger", fresh, LEDGER_PARTITIONS)
    store.ledger_is_current()
    return ledger.select(*schemas.LEDGER_COLUMNS)


def _in_months(ledger: DataFrame, months) -> DataFrame:
    cond = reduce(lambda a, b: a | b,
                  [(F.col("settlement_year") == y) & (F.col("settlement_month") == m) for y, m in months],
                  F.lit(False))
    return ledger.where(cond)


# -- single-table loads of the window's live pages -------------------------------------------------

def load_courier_dim_of(store: TableStore, pages: DataFrame) -> DataFrame:
    _, couriers = staged_feed_records(store, pages)
    table, rejects, _ = core_loads.load_couriers(store.core().couriers, couriers, store.claims()["couriers"])
    set_aside(store, "courier-load", {"couriers": rejects})
    return store.replace("core/couriers", table)


def load_calendar_dim_of(store: TableStore, pages: DataFrame) -> DataFrame:
    deliveries, _ = staged_feed_records(store, pages)
    base = store.core()
    _, new = core_loads.load_calendar(base.calendar, deliveries, store.claims()["calendar"])
    new = checked_stage(store)("calendar-new", new)
    return _write_changes(store, base, base, {"calendar": new}).calendar


def load_order_facts_of(store: TableStore, pages: DataFrame) -> DataFrame:
    deliveries, _ = staged_feed_records(store, pages)
    # No deliveries are loaded, so the stored ones aren't looked up.
    base = touched_part(store, deliveries.withColumn("delivery_id", F.lit(None).cast("string")))
    stage, claims = checked_stage(store), store.claims()
    _, new_calendar = core_loads.load_calendar(base.calendar, deliveries, claims["calendar"])
    new_calendar = stage("calendar-new", new_calendar)
    calendar = base.calendar.unionByName(new_calendar)
    _, rejects, _, changes = core_loads.load_orders(base.orders, calendar, deliveries, claims["orders"])
    set_aside(store, "order-load", {"orders": rejects})
    changes = stage("orders-changed", changes)
    orders = base.orders.join(changes.select("object_id"), "object_id", "left_anti").unionByName(changes)
    return _write_changes(store, base, Warehouse(base.couriers, calendar, orders, base.deliveries),
                          {"calendar": new_calendar, "orders": changes}).orders


def _write_changes(store: TableStore, base: Warehouse, loaded: Warehouse, changes: dict[str, DataFrame]) -> Warehouse:
    """Validate and write the changed rows of single tables; ``loaded`` holds the rows that they refer to."""
    result = LoadResult(loaded, None, None, None, None, None, changes)
    validate_loaded(store, result)
    return write_loaded(store, base, result)


def load_delivery_facts_of(store: TableStore, pages: DataFrame) -> DataFrame:
    deliveries, couriers = staged_feed_records(store, pages)
    base = touched_part(store, deliveries)
    result = core_loads.load_feed(base, deliveries, couriers, day_by_day=False, stage=checked_stage(store),
                                  claims=store.claims())
    validate_loaded(store, result)
    _quarantine(store, result, pages, "delivery-load")
    return write_loaded(store, base, result).deliveries


# -- jobs over a folder of stored tables ---------------------------------------------------------------

def _fresh_store(spark: SparkSession, root: str, purpose: str) -> TableStore:
    return open_store(spark, scratch_path(spark, purpose), read_stored_warehouse(spark, root))


def land_raw_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land the three page tables into a raw layer and return it read back."""
    store = TableStore(spark, scratch_path(spark, "raw"))
    store.land_pages(all_feed_pages(spark, root))
    return store.raw_pages().select(*[f.name for f in schemas.RAW_PAGES.fields])


def load_courier_dim(spark: SparkSession, root: str) -> DataFrame:
    """Merge the window's courier snapshots into the stored courier dimension."""
    store = _fresh_store(spark, root, "couriers")
    table = load_courier_dim_of(store, all_feed_pages(spark, root, ["couriers"]))
    store.cleanup()
    return table.select("id", "object_id", "name")


def load_calendar_dim(spark: SparkSession, root: str) -> DataFrame:
    """Add every new order and delivery timestamp of the window's feed to the calendar."""
    store = _fresh_store(spark, root, "calendar")
    table = load_calendar_dim_of(store, all_feed_pages(spark, root, ["deliveries"]))
    store.cleanup()
    return table.select(*[f.name for f in schemas.CALENDAR.fields])


def load_order_facts(spark: SparkSession, root: str) -> DataFrame:
    """Derive the window's orders from the delivery feed and merge them into the order table."""
    store = _fresh_store(spark, root, "orders")
    table = load_order_facts_of(store, all_feed_pages(spark, root, ["deliveries"]))
    store.cleanup()
    return table.select(*[f.name for f in schemas.ORDERS.fields])


def load_delivery_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load the window's deliveries with resolved keys; bad records go to quarantine."""
    store = _fresh_store(spark, root, "deliveries")
    table = load_delivery_facts_of(store, all_feed_pages(spark, root, ["deliveries", "couriers"]))
    store.cleanup()
    return table.select(*[f.name for f in schemas.DELIVERIES.fields])


def daily_load(spark: SparkSession, root: str, ds: dt.date = dt.date(2023, 7, 14)) -> DataFrame:
    """One load day from the fetched pages onto the stored tables; returns the refreshed ledger months."""
    store = _fresh_store(spark, root, "daily")
    return run_daily_load(store, all_feed_pages(spark, root), ds)


def backfill_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every load day of the window onto the stored tables in one run; returns the full ledger."""
    store = _fresh_store(spark, root, "backfill")
    return run_backfill(store, all_feed_pages(spark, root))


def ledger_restatement_of(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ledger rows added, removed or changed between two versions of the ledger."""
    key = schemas.LEDGER_KEY
    values = [c for c in schemas.LEDGER_COLUMNS if c not in key]
    old = before.select(*key, *[F.col(c).alias(f"_old_{c}") for c in values]).withColumn("_in_old", F.lit(True))
    new = after.select(*key, *[F.col(c).alias(f"_new_{c}") for c in values]).withColumn("_in_new", F.lit(True))
    both = old.join(new, key, "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")) for c in values])
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *key, "change", F.col("_old_courier_reward_sum").alias("old_reward"),
        F.col("_new_courier_reward_sum").alias("new_reward"))


def ledger_restatement(spark: SparkSession, root: str) -> DataFrame:
    """What loading the window's feed changes in the ledger of the stored warehouse."""
    before = settlement.courier_ledger(read_stored_warehouse(spark, root))
    after = backfill_ledger(spark, root)
    return ledger_restatement_of(before, after)


# -- monthly ledger run ----------------------------------------------------------------------------

def upsert_ledger_rows(ledger: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace rows of the same (courier, year, month); other rows stay."""
    key = schemas.LEDGER_KEY
    kept = ledger.join(fresh.select(*key), key, "left_anti")
    return kept.select(*schemas.LEDGER_COLUMNS).unionByName(fresh.select(*schemas.LEDGER_COLUMNS))


def refresh_ledger_month(store: TableStore, wh: Warehouse, year: int, month: int,
                         policy: PayoutPolicy = CODED_POLICY) -> DataFrame:
    """The monthly run: recompute order month (year, month) and upsert it into the stored ledger.

    Only the settlement month that follows the order month is rewritten (a
    dynamic partition overwrite from a staged copy); rows of that month
    without a fresh row stay as they are.
    """
    fresh = settlement.courier_ledger(wh, policy, order_months=[(year, month)])
    sy, sm = next_month(year, month)
    current = store.ledger().where((F.col("settlement_year") == sy) & (F.col("settlement_month") == sm))
    merged = upsert_ledger_rows(current, fresh)
    store.replace_partitions("mart/ledger", merged, LEDGER_PARTITIONS)
    return store.ledger()
