"""A plain-Python model of the feed rules, used as a brute-force reference.

It reads the page tables with pyarrow, parses every page with the standard
json module (keeping number text as sent) and applies the record rules one
record at a time. It is slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
INT = re.compile(r"^-?\d+$")
AMOUNT = re.compile(r"^-?\d+(\.\d{0,2}0*)?$")
FIELDS = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]
REQUIRED = ["delivery_id", "order_id", "courier_id", "address", "order_ts", "delivery_ts", "sum", "tip_sum"]
CAST = ["rate", "sum", "tip_sum", "order_ts", "delivery_ts"]


class Num(str):
    """A JSON number, kept as text."""


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    return json.loads(text, parse_int=Num, parse_float=lambda t: Num(repr(float(t))),
                      parse_constant=_reject_constant)


def read_rows(root: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def live(pages: list[dict]) -> list[dict]:
    top = defaultdict(lambda: None)
    for p in pages:
        k = (p["source"], p["update_ts"])
        if top[k] is None or p["batch_id"] > top[k]:
            top[k] = p["batch_id"]
    return [p for p in pages if p["batch_id"] == top[(p["source"], p["update_ts"])]]


def kind(text) -> tuple[str, object]:
    try:
        value = loads(text)
    except (ValueError, TypeError):
        return "malformed", None
    return ("array", value) if isinstance(value, list) else ("not_array", value)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def parse_ts(t):
    if t is None or not TS.match(t):
        return None
    try:
        return dt.datetime.fromisoformat(t.replace("T", " "))
    except ValueError:
        return None


def parse_rate(t):
    if t is None or not INT.match(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def parse_amount(t):
    if t is None or not AMOUNT.match(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def elements(pages: list[dict]):
    """(page, position, element) of every array page."""
    for p in pages:
        k, value = kind(p["object_value"])
        if k == "array":
            for i, e in enumerate(value):
                yield p, i, e


def delivery_record(p, i, e) -> dict:
    rec = {"source": p["source"], "update_ts": p["update_ts"], "page_offset": p["page_offset"],
           "position": i, "is_object": isinstance(e, dict)}
    raw = {f: as_text(e.get(f)) if isinstance(e, dict) else None for f in FIELDS}
    rec.update({f: raw[f] for f in ["delivery_id", "order_id", "courier_id", "address"]})
    rec["order_ts"] = parse_ts(raw["order_ts"])
    rec["delivery_ts"] = parse_ts(raw["delivery_ts"])
    rec["rate"] = parse_rate(raw["rate"])
    rec["sum"] = parse_amount(raw["sum"])
    rec["tip_sum"] = parse_amount(raw["tip_sum"])
    rec["present"] = {f: raw[f] is not None for f in FIELDS}
    rec["cast_failed"] = {f: raw[f] is not None and rec[f] is None for f in CAST}
    ok = rec["is_object"] and all(rec[f] is not None for f in REQUIRED)
    ok = ok and not any(rec["cast_failed"].values())
    ok = ok and (rec["rate"] is None or 1 <= rec["rate"] <= 5)
    ok = ok and rec["sum"] is not None and rec["sum"] >= 0 and rec["tip_sum"] is not None and rec["tip_sum"] >= 0
    rec["valid"] = bool(ok)
    return rec


def order_key(r):
    return (r["update_ts"], r["page_offset"], r["position"], r["source"])


def delivery_records(root: str) -> list[dict]:
    pages = live(read_rows(root, "delivery_pages"))
    return [delivery_record(p, i, e) for p, i, e in elements(pages)]


def snapshot_records(root: str, table: str) -> list[dict]:
    pages = live(read_rows(root, table))
    out = []
    for p, i, e in elements(pages):
        if not isinstance(e, dict):
            continue
        name = e.get("name")
        out.append({"source": p["source"], "update_ts": p["update_ts"], "page_offset": p["page_offset"],
                    "position": i, "object_id": as_text(e.get("_id")), "name": as_text(name),
                    "name_is_string": isinstance(name, str)})
    return out
