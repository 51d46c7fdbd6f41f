"""Loading feed records into the core tables.

Dimensions first, then facts, as the warehouse's constraints require:

1. couriers: the last snapshot record with a string name wins per courier id;
2. calendar: every parsable order and delivery timestamp is added once;
3. orders: derived from delivery records that carry an order id, a parsable
   order time and a non-negative amount; the last such record wins per order;
4. deliveries: records whose required fields cast and whose order, courier and
   delivery time resolve; the last loadable record wins per delivery and
   replaces every attribute, a NULL rating included.

Records that cannot load are returned with their reasons; nothing is dropped
silently (valid plus rejected equals input).

**Several days in one run.** Loading days d1 < d2 < ... one after another
equals one run over all of them when a delivery record of day d only resolves
couriers and orders that were known by the end of day d. The loads therefore
track the first day each new courier and order became loadable, and
:func:`load_deliveries` can resolve "as of" each record's load day. The later
day still wins for every key because records are ordered by
(update_ts, page_offset, position, source).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierbook import schemas
from courierbook.functions import feed_json as fj
from courierbook.operators import merge
from courierbook.operators.sequence import latest_by
from courierbook.session import staged
from courierbook.sources.tables import Warehouse, conform

ORDER = fj.RECORD_ORDER
POSITION = ["source", "update_ts", "page_offset", "position"]
ORDER_VALUES = ["calendar_id", "sum"]
DELIVERY_TEXTS = ["delivery_id", "order_id", "courier_id", "address"]
DELIVERY_VALUES = ["order_id", "address", "courier_id", "rate", "calendar_id", "tip_sum"]


def _reasons(*checks: Column) -> Column:
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


# -- couriers ------------------------------------------------------------------------

def courier_candidates(records: DataFrame) -> DataFrame:
    """Snapshot object records with ``reasons`` they cannot load (empty when loadable)."""
    reasons = _reasons(
        F.when(F.col("object_id").isNull(), F.lit("missing:_id")),
        F.when(F.col("name").isNull() | ~F.col("name_is_string"), F.lit("missing:name")),
    )
    return records.withColumn("reasons", reasons)


def load_couriers(current: DataFrame, records: DataFrame, claim=None):
    """New courier table, rejected records and each new courier's first loadable day."""
    cand = courier_candidates(records)
    ok = cand.where(F.size("reasons") == 0)
    latest = latest_by(ok, ["object_id"], ORDER, ["name"])
    _, table = merge.keyed_changes(current, latest, "object_id", ["name"], claim)
    rejects = cand.where(F.size("reasons") > 0).select(*POSITION, "object_id", "reasons")
    return conform(table, schemas.COURIERS), rejects, first_loadable_day(ok, "object_id", current)


def first_loadable_day(loadable: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """(object_id, known_from) of the keys that ``known`` lacks."""
    return loadable.groupBy(F.col(key).alias("object_id")).agg(F.min("update_ts").alias("known_from")).join(
        known.select("object_id"), "object_id", "left_anti")


# -- calendar --------------------------------------------------------------------------

def feed_timestamps(records: DataFrame) -> DataFrame:
    """Distinct parsable order and delivery timestamps of object records."""
    stamps = records.where("is_object").select(F.explode(F.array("order_ts", "delivery_ts")).alias("timestamp"))
    return stamps.where(F.col("timestamp").isNotNull()).distinct()


def calendar_rows(stamps: DataFrame) -> DataFrame:
    day = F.to_date("timestamp")
    return stamps.select(F.year(day).alias("year"), F.month(day).alias("month"),
                         F.dayofmonth(day).alias("day"), day.alias("date"), "timestamp")


def load_calendar(current: DataFrame, records: DataFrame, claim=None):
    """New calendar rows for unseen timestamps, and the calendar after adding them.

    The lookup matches (year, month, timestamp), so a calendar stored by year
    and month is only read in the months the records mention.
    """
    new, table = merge.new_rows(current, calendar_rows(feed_timestamps(records)), "timestamp",
                                match=["year", "month"], claim=claim)
    return conform(table, schemas.CALENDAR), conform(new, schemas.CALENDAR)


def _calendar_ids(calendar: DataFrame, alias: str) -> DataFrame:
    """Calendar id per timestamp, keyed by (year, month, timestamp) for partition pruning."""
    return calendar.select(F.col("year").alias(f"_{alias}_y"), F.col("month").alias(f"_{alias}_m"),
                           F.col("timestamp").alias(alias), F.col("id").alias(f"{alias}_key"))


def _with_calendar_id(df: DataFrame, calendar: DataFrame, ts: str, how: str = "inner") -> DataFrame:
    cal = _calendar_ids(calendar, ts)
    keyed = df.withColumn(f"_{ts}_y", F.year(ts)).withColumn(f"_{ts}_m", F.month(ts))
    return keyed.join(cal, [f"_{ts}_y", f"_{ts}_m", ts], how).drop(f"_{ts}_y", f"_{ts}_m")


# -- orders --------------------------------------------------------------------------------

def order_candidates(records: DataFrame) -> DataFrame:
    reasons = _reasons(
        F.when(~F.col("present_order_id"), F.lit("missing:order_id")),
        F.when(~F.col("present_order_ts"), F.lit("missing:order_ts")),
        F.when(F.col("cast_failed_order_ts"), F.lit("cast:order_ts")),
        F.when(~F.col("present_sum"), F.lit("missing:sum")),
        F.when(F.col("cast_failed_sum"), F.lit("cast:sum")),
        F.when(F.col("sum") < 0, F.lit("range:sum")),
    )
    return records.where("is_object").withColumn("reasons", reasons)


def order_batch(calendar: DataFrame, loadable: DataFrame) -> DataFrame:
    """The last loadable record of each order as a row of the order table without its id."""
    latest = latest_by(loadable, ["order_id"], ORDER, ["order_ts", "sum"])
    return _with_calendar_id(latest, calendar, "order_ts").select(
        F.col("order_id").alias("object_id"), F.col("order_ts_key").alias("calendar_id"), "sum")


def order_rejects(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.size("reasons") > 0).select(
        *POSITION, F.col("order_id").alias("object_id"), "reasons")


def load_orders(current: DataFrame, calendar: DataFrame, records: DataFrame, claim=None):
    """New order table, rejected order records and each new order's first loadable day."""
    cand = order_candidates(records)
    ok = cand.where(F.size("reasons") == 0)
    changes, table = merge.keyed_changes(current, order_batch(calendar, ok), "object_id", ORDER_VALUES, claim)
    return (conform(table, schemas.ORDERS), order_rejects(cand), first_loadable_day(ok, "order_id", current),
            conform(changes, schemas.ORDERS))


# -- deliveries -------------------------------------------------------------------------------

def delivery_field_checks() -> list[Column]:
    """The reasons a delivery record's own fields give for setting it aside."""
    return [
        *[F.when(~F.col(f"present_{f}"), F.lit(f"missing:{f}"))
          for f in ["delivery_id", "order_id", "courier_id", "address", "delivery_ts", "tip_sum"]],
        F.when(F.col("cast_failed_delivery_ts"), F.lit("cast:delivery_ts")),
        F.when(F.col("cast_failed_tip_sum"), F.lit("cast:tip_sum")),
        F.when(F.col("cast_failed_rate"), F.lit("cast:rate")),
        F.when(~F.col("rate").between(1, 5), F.lit("range:rate")),
        F.when(F.col("tip_sum") < 0, F.lit("range:tip_sum")),
    ]


def _lookup(table: DataFrame, natural: str, alias: str, known_from: DataFrame | None) -> DataFrame:
    keys = table.select(F.col("id").alias(f"{alias}_key"), F.col(natural).alias(alias))
    if known_from is None:
        return keys.withColumn(f"{alias}_from", F.lit(None).cast("date"))
    since = known_from.select(F.col("object_id").alias(alias), F.col("known_from").alias(f"{alias}_from"))
    return keys.join(since, alias, "left")


def _resolves(alias: str) -> Column:
    return F.col(f"{alias}_key").isNotNull() & (
        F.col(f"{alias}_from").isNull() | (F.col(f"{alias}_from") <= F.col("update_ts")))


def resolve_delivery_keys(records: DataFrame, orders: DataFrame, couriers: DataFrame, calendar: DataFrame,
                          order_known_from: DataFrame | None = None,
                          courier_known_from: DataFrame | None = None) -> DataFrame:
    """Object records with their order, courier and delivery-time keys looked up.

    Three left joins on natural keys: a miss leaves the key NULL and adds a
    reason, so nothing is dropped. ``reasons`` lists every rule the record
    breaks; an empty list means it loads.
    """
    # What the joins move is kept small: the flags of each field become reasons before them.
    recs = records.where("is_object").select(
        *POSITION, *DELIVERY_TEXTS, "rate", "delivery_ts", "tip_sum", "present_order_id", "present_courier_id",
        _reasons(*delivery_field_checks()).alias("_own_reasons"))
    recs = recs.join(_lookup(orders, "object_id", "order_id", order_known_from), "order_id", "left")
    recs = recs.join(_lookup(couriers, "object_id", "courier_id", courier_known_from), "courier_id", "left")
    recs = _with_calendar_id(recs, calendar, "delivery_ts", "left")
    reasons = _reasons(
        F.when(F.col("present_order_id") & ~_resolves("order_id"), F.lit("unknown_order")),
        F.when(F.col("present_courier_id") & ~_resolves("courier_id"), F.lit("unknown_courier")),
        F.when(F.col("delivery_ts").isNotNull() & F.col("delivery_ts_key").isNull(), F.lit("unknown_time")),
    )
    return recs.withColumn("reasons", F.concat("_own_reasons", reasons)).select(
        *POSITION, "delivery_id", "address", "rate", "tip_sum", "order_id_key", "courier_id_key", "delivery_ts_key", "reasons")


def delivery_batch(resolved: DataFrame) -> DataFrame:
    """The last loadable record of each delivery as a row of the delivery table without its id."""
    latest = latest_by(resolved.where(F.size("reasons") == 0), ["delivery_id"], ORDER,
                       ["order_id_key", "address", "courier_id_key", "rate", "delivery_ts_key", "tip_sum"])
    return latest.select(F.col("delivery_id").alias("object_id"), F.col("order_id_key").alias("order_id"),
                         "address", F.col("courier_id_key").alias("courier_id"), "rate",
                         F.col("delivery_ts_key").alias("calendar_id"), "tip_sum")


def delivery_rejects(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.size("reasons") > 0).select(*POSITION, "delivery_id", "reasons")


def load_deliveries(current: DataFrame, orders: DataFrame, couriers: DataFrame, calendar: DataFrame,
                    records: DataFrame, order_known_from: DataFrame | None = None,
                    courier_known_from: DataFrame | None = None, claim=None):
    """The delivery table after the load, the quarantined records, and the changed rows.

    With ``*_known_from`` frames (object_id, known_from) an order or courier
    first loaded in this run only resolves records of that day or later.
    """
    recs = staged(resolve_delivery_keys(records, orders, couriers, calendar, order_known_from, courier_known_from),
                  "resolved")
    changes, table = merge.keyed_changes(current, delivery_batch(recs), "object_id", DELIVERY_VALUES, claim)
    return conform(table, schemas.DELIVERIES), delivery_rejects(recs), conform(changes, schemas.DELIVERIES)


# -- all four, in order --------------------------------------------------------------------------

@dataclass
class LoadResult:
    warehouse: Warehouse
    courier_rejects: DataFrame
    order_rejects: DataFrame
    delivery_quarantine: DataFrame
    order_keys: DataFrame
    delivery_keys: DataFrame
    changes: dict
    #: Keys (object_id) of orders and deliveries that the load takes out of their tables.
    removed: dict = field(default_factory=dict)


def load_feed(base: Warehouse, delivery_records: DataFrame, courier_records: DataFrame,
              day_by_day: bool = False, stage=None, order_records: DataFrame | None = None,
              claims: dict | None = None) -> LoadResult:
    """Load feed records onto ``base``: couriers and calendar, then orders, then deliveries.

    ``day_by_day`` resolves each delivery record against the couriers and
    orders known by the end of its own load day, which makes a multi-day run
    equal to loading the days one after another. ``stage`` (name, frame) ->
    frame may materialise each new table before the next load reads it. Orders
    come from ``order_records`` if given, else from the delivery records.

    ``base`` needs only those orders and deliveries that the records name, with
    the orders of these deliveries, and the calendar months that they fall in.
    ``claims`` may give new ids per table (see :mod:`courierbook.operators.merge`).
    """
    stage = stage or (lambda name, df: df)
    claims = claims or {}
    order_records = delivery_records if order_records is None else order_records
    couriers, courier_rejects, courier_from = load_couriers(
        base.couriers, courier_records, claims.get("couriers"))
    couriers = stage("couriers", couriers)
    _, new_calendar = load_calendar(base.calendar, delivery_records, claims.get("calendar"))
    new_calendar = stage("calendar-new", new_calendar)
    calendar = base.calendar.unionByName(new_calendar)
    _, rejected_orders, order_from, order_changes = load_orders(
        base.orders, calendar, order_records, claims.get("orders"))
    order_changes = stage("orders-changed", order_changes)
    orders = base.orders.join(order_changes.select("object_id"), "object_id", "left_anti").unionByName(order_changes)
    _, quarantine, delivery_changes = load_deliveries(
        base.deliveries, orders, couriers, calendar, delivery_records,
        order_known_from=order_from if day_by_day else None,
        courier_known_from=courier_from if day_by_day else None, claim=claims.get("deliveries"))
    delivery_changes = stage("deliveries-changed", delivery_changes)
    deliveries = base.deliveries.join(delivery_changes.select("object_id"), "object_id", "left_anti").unionByName(
        delivery_changes)
    changes = {"couriers": couriers, "calendar": new_calendar, "orders": order_changes,
               "deliveries": delivery_changes}
    return LoadResult(Warehouse(couriers, calendar, orders, deliveries), courier_rejects, rejected_orders,
                      quarantine, order_changes.select("object_id"), delivery_changes.select("object_id"), changes)


# -- loading some days again -----------------------------------------------------------------------

def _with_start_rows(batch: DataFrame, start: DataFrame, keys: DataFrame) -> DataFrame:
    """``batch`` and, for those of ``keys`` that it lacks, their rows in the starting table."""
    fallback = start.join(keys, "object_id", "left_semi").join(batch.select("object_id"), "object_id", "left_anti")
    return batch.unionByName(fallback.select(*batch.columns))


def _differing(current: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that ``current`` lacks or holds with other values."""
    held = current.select("object_id", F.struct(*columns).alias("_held"))
    return rows.join(held, "object_id", "left").where(
        F.col("_held").isNull() | ~F.col("_held").eqNullSafe(F.struct(*columns))).drop("_held")


def _without(table: DataFrame, *keys: DataFrame) -> DataFrame:
    for k in keys:
        table = table.join(k.select("object_id"), "object_id", "left_anti")
    return table


@dataclass
class ReloadedDays:
    """What :func:`reload_days` needs to know about load days whose present fetches differ from those loaded."""

    days: list
    #: (delivery, courier) records of every fetch of the days, superseded ones included: only their keys can change.
    received: tuple[DataFrame, DataFrame]
    #: Delivery records of the present fetches of the days.
    live: DataFrame
    #: Courier records of the present fetches of all days.
    snapshots: DataFrame
    #: The couriers of the starting tables.
    start_couriers: DataFrame
    #: (column, keys) -> the delivery records of the present fetches of all days whose column is one of the keys.
    records_of: Callable[[str, DataFrame], DataFrame]


def reload_days(again: ReloadedDays, part_of: Callable[..., Warehouse], start_of: Callable[..., Warehouse], stage,
                claims: dict | None = None) -> tuple[Warehouse, LoadResult]:
    """Bring the tables to the state they would have, had the present fetches of some days been loaded in their turn.

    Each key that any fetch of the days names gets the value of its last loadable
    live record, else that of the starting tables, else it is removed. A key keeps
    its id. ``part_of`` and ``start_of`` give the part of the present and of the
    starting tables that delivery records can touch. Returns the present part and
    the load.

    A courier or order that is new since the start resolves deliveries from its
    first day on. Where that day can have moved, the deliveries that name the
    courier or order are loaded again as well. Calendar rows are never removed.
    """
    got_deliveries, got_couriers = again.received
    claims, first_day = claims or {}, F.lit(min(again.days))
    in_days = F.col("update_ts").isin(again.days)

    def keys(records: DataFrame, column: str) -> DataFrame:
        return records.select(F.col(column).alias("object_id")).where("object_id IS NOT NULL").distinct()

    def loadable(candidates: DataFrame) -> DataFrame:
        return candidates.where(F.size("reasons") == 0)

    # The records that matter: those of the orders and deliveries named, and of deliveries that may resolve otherwise now.
    courier_keys = stage("reload-courier-keys", keys(got_couriers, "object_id"))
    order_keys = stage("reload-order-keys", keys(got_deliveries, "order_id"))
    courier_records = courier_candidates(again.snapshots)
    ok_couriers = loadable(courier_records)
    late_couriers = stage("reload-late-couriers", _without(
        courier_keys, again.start_couriers, keys(ok_couriers.where(F.col("update_ts") < first_day), "object_id")))
    named = stage("reload-named", again.records_of("order_id", order_keys))
    late_orders = _without(order_keys, keys(loadable(order_candidates(named)).where(
        F.col("update_ts") < first_day), "order_id")).withColumnRenamed("object_id", "order_id")
    delivery_keys = stage("reload-delivery-keys", keys(got_deliveries, "delivery_id").unionByName(
        keys(named.join(late_orders, "order_id", "left_semi"), "delivery_id")).unionByName(
        keys(again.records_of("courier_id", late_couriers), "delivery_id")).distinct())
    reloaded = stage("reload-deliveries", again.records_of("delivery_id", delivery_keys).unionByName(
        again.live.where(F.col("delivery_id").isNull())))
    other_orders = stage("reload-other-orders", _without(keys(reloaded, "order_id"), order_keys))
    ok_orders = loadable(order_candidates(named.unionByName(again.records_of("order_id", other_orders))))

    touched = ["delivery_id", "order_id", "order_ts", "delivery_ts"]
    touched = stage("reload-touched", reduce(DataFrame.unionByName, [
        r.select(*touched) for r in (got_deliveries, named, reloaded)]).distinct())
    start = start_of(touched)
    base = part_of(touched, start.orders)

    # couriers
    names = latest_by(ok_couriers.join(courier_keys, "object_id", "left_semi"), ["object_id"], ORDER, ["name"])
    names = stage("reload-names", _with_start_rows(names, start.couriers, courier_keys))
    gone = courier_keys.join(names, "object_id", "left_anti")
    _, couriers = merge.keyed_changes(base.couriers, names, "object_id", ["name"], claims.get("couriers"))
    couriers = stage("couriers", conform(_without(couriers, gone), schemas.COURIERS))

    # calendar
    _, new_calendar = load_calendar(base.calendar, again.live, claims.get("calendar"))
    new_calendar = stage("calendar-new", new_calendar)
    calendar = base.calendar.unionByName(new_calendar)

    # orders
    own = ok_orders.join(order_keys.withColumnRenamed("object_id", "order_id"), "order_id", "left_semi")
    batch = stage("reload-orders", _with_start_rows(order_batch(calendar, own), start.orders, order_keys))
    removed_orders = stage("orders-removed", base.orders.select("object_id").join(
        order_keys, "object_id", "left_semi").join(batch, "object_id", "left_anti"))
    order_changes, _ = merge.keyed_changes(
        base.orders, _differing(base.orders, batch, ORDER_VALUES), "object_id", ORDER_VALUES, claims.get("orders"))
    order_changes = stage("orders-changed", conform(order_changes, schemas.ORDERS))
    orders = _without(base.orders, order_changes, removed_orders).unionByName(order_changes)

    # deliveries
    resolved = stage("reload-resolved", resolve_delivery_keys(
        reloaded, orders, couriers, calendar, first_loadable_day(ok_orders, "order_id", start.orders),
        first_loadable_day(ok_couriers, "object_id", start.couriers)))
    batch = stage("reload-batch", _with_start_rows(delivery_batch(resolved), start.deliveries, delivery_keys))
    removed_deliveries = stage("deliveries-removed", base.deliveries.select("object_id").join(
        delivery_keys, "object_id", "left_semi").join(batch, "object_id", "left_anti"))
    delivery_changes, _ = merge.keyed_changes(
        base.deliveries, _differing(base.deliveries, batch, DELIVERY_VALUES), "object_id", DELIVERY_VALUES,
        claims.get("deliveries"))
    delivery_changes = stage("deliveries-changed", conform(delivery_changes, schemas.DELIVERIES))

    loaded = Warehouse(couriers, calendar, orders,
                       _without(base.deliveries, delivery_changes, removed_deliveries).unionByName(delivery_changes))
    return base, LoadResult(
        loaded, courier_records.where(in_days & (F.size("reasons") > 0)).select(*POSITION, "object_id", "reasons"),
        order_rejects(order_candidates(again.live)), delivery_rejects(resolved.where(in_days)),
        order_changes.select("object_id").unionByName(removed_orders),
        delivery_changes.select("object_id").unionByName(removed_deliveries),
        {"couriers": couriers, "calendar": new_calendar, "orders": order_changes, "deliveries": delivery_changes},
        {"orders": removed_orders, "deliveries": removed_deliveries})


def touched_order_months(base: Warehouse, result: LoadResult) -> DataFrame:
    """Order months a load touches, as rows (year, month).

    The months of the orders it loaded, the months the loaded deliveries'
    orders fall in now, and the months the loaded orders and deliveries were
    in before the load. Every lookup is a semi join with the load's own keys,
    so a daily load never scans for changes beyond its batch. The result has
    one row per month: bounded by the calendar, not by the data.
    """
    def months(orders: DataFrame, calendar: DataFrame) -> DataFrame:
        cal = calendar.select(F.col("id").alias("calendar_id"), "year", "month")
        return orders.select(F.col("id").alias("order_id"), "object_id", "calendar_id").join(cal, "calendar_id")

    loaded = result.warehouse
    old_orders = months(base.orders, base.calendar)
    new_orders = months(loaded.orders, loaded.calendar)
    order_keys = result.order_keys
    delivery_keys = result.delivery_keys
    parts = [
        new_orders.join(order_keys, "object_id", "left_semi"),
        old_orders.join(order_keys, "object_id", "left_semi"),
        base.deliveries.join(delivery_keys, "object_id", "left_semi").select("order_id").join(
            old_orders.drop("object_id"), "order_id"),
        loaded.deliveries.join(delivery_keys, "object_id", "left_semi").select("order_id").join(
            new_orders.drop("object_id"), "order_id"),
    ]
    out = parts[0].select("year", "month")
    for p in parts[1:]:
        out = out.unionByName(p.select("year", "month"))
    return out.distinct()
