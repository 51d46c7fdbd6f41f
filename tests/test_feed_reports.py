"""Feed reports against the plain-Python model of the feed rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import feed_model as M
from courierbook.plans import feed_reports
from conftest import assert_same_rows


@pytest.fixture(scope="module")
def records(sf01):
    return M.delivery_records(sf01)


def test_parse_feed_records(spark, sf01, records):
    expected = [(r["source"], r["update_ts"], r["page_offset"], r["position"], r["delivery_id"], r["order_id"],
                 r["courier_id"], r["address"], r["order_ts"], r["delivery_ts"], r["rate"], r["sum"],
                 r["tip_sum"], r["valid"]) for r in records if r["is_object"]]
    assert_same_rows(feed_reports.parse_feed_records(spark, sf01), expected)


def test_page_parse_errors(spark, sf01):
    expected = []
    for feed, table in [("deliveries", "delivery_pages"), ("couriers", "courier_pages"),
                        ("restaurants", "restaurant_pages")]:
        for p in M.live(M.read_rows(sf01, table)):
            kind, _ = M.kind(p["object_value"])
            if kind != "array":
                expected.append((feed, p["source"], p["update_ts"], p["page_offset"], p["batch_id"], kind))
    assert expected, "the feed is expected to hold bad pages"
    assert_same_rows(feed_reports.page_parse_errors(spark, sf01), expected)


def _known_couriers(root):
    known = {r["object_id"] for r in M.read_rows(root, "courier_dim")}
    known |= {r["object_id"] for r in M.snapshot_records(root, "courier_pages") if r["object_id"] is not None}
    return known


def test_feed_record_violations(spark, sf01, records):
    known = _known_couriers(sf01)
    expected = []
    for r in records:
        key = (r["source"], r["update_ts"], r["page_offset"], r["position"], r["delivery_id"])
        if not r["is_object"]:
            expected.append((*key, "not_object"))
            continue
        rules = [f"missing:{f}" for f in M.REQUIRED if not r["present"][f]]
        rules += [f"cast:{f}" for f in M.CAST if r["cast_failed"][f]]
        if r["rate"] is not None and not 1 <= r["rate"] <= 5:
            rules.append("range:rate")
        if r["sum"] is not None and r["sum"] < 0:
            rules.append("range:sum")
        if r["tip_sum"] is not None and r["tip_sum"] < 0:
            rules.append("range:tip_sum")
        if r["courier_id"] is not None and r["courier_id"] not in known:
            rules.append("unknown_courier")
        expected += [(*key, rule) for rule in rules]
    assert_same_rows(feed_reports.feed_record_violations(spark, sf01), expected)


def test_repeated_feed_keys(spark, sf01, records):
    groups = defaultdict(list)
    for r in records:
        if r["is_object"] and r["delivery_id"] is not None:
            groups[(r["source"], r["update_ts"], r["delivery_id"])].append(
                tuple(r[f] for f in M.FIELDS))
    expected = [(*k, len(v), len(set(v)) > 1) for k, v in groups.items() if len(v) >= 2]
    assert_same_rows(feed_reports.repeated_feed_keys(spark, sf01), expected)


def test_late_arrivals(spark, sf01, records):
    stored = {r["object_id"] for r in M.read_rows(sf01, "delivery_facts")}
    first = {}
    for r in sorted((r for r in records if r["valid"]), key=M.order_key):
        if r["delivery_id"] not in stored:
            first.setdefault(r["delivery_id"], r)
    expected = []
    for did, r in first.items():
        day = r["delivery_ts"].date()
        if r["update_ts"] > day:
            expected.append((did, day, r["update_ts"], (r["update_ts"] - day).days))
    assert_same_rows(feed_reports.late_arrivals(spark, sf01), expected)


def _sequences(root, records, value):
    """Per delivery id: stored value first (if stored), then valid records' values in feed order."""
    seqs = defaultdict(list)
    for row in M.read_rows(root, "delivery_facts"):
        seqs[row["object_id"]].append(value(row, stored=True))
    for r in sorted((r for r in records if r["valid"]), key=M.order_key):
        v = value(r, stored=False)
        if v is not _SKIP:
            seqs[r["delivery_id"]].append(v)
    return seqs


_SKIP = object()


def test_rating_revisions(spark, sf01, records):
    seqs = _sequences(sf01, records, lambda r, stored: r["rate"])
    expected = []
    for did, seq in seqs.items():
        if len(set(seq)) >= 2:
            changes = sum(1 for a, b in zip(seq, seq[1:]) if a != b)
            expected.append((did, seq[0], seq[-1], changes))
    assert expected
    assert_same_rows(feed_reports.rating_revisions(spark, sf01), expected)


def test_courier_reassignments(spark, sf01, records):
    ids = {r["id"]: r["object_id"] for r in M.read_rows(sf01, "courier_dim")}
    known = _known_couriers(sf01)

    def value(r, stored):
        if stored:
            return ids.get(r["courier_id"], _SKIP)
        return r["courier_id"] if r["courier_id"] in known else _SKIP

    seqs = _sequences(sf01, records, value)
    expected = [(did, s[0], s[-1]) for did, s in seqs.items() if len(set(s)) >= 2]
    assert_same_rows(feed_reports.courier_reassignments(spark, sf01), expected)


def test_courier_name_history(spark, sf01):
    daily = {}
    for r in sorted(M.snapshot_records(sf01, "courier_pages"),
                    key=lambda r: (r["update_ts"], r["page_offset"], r["position"], r["source"])):
        if r["object_id"] is None or r["name"] is None:
            continue
        daily[(r["object_id"], r["update_ts"])] = " ".join(r["name"].split())
    by_id = defaultdict(list)
    for (oid, day), name in sorted(daily.items()):
        by_id[oid].append((day, name))
    expected = []
    for oid, days in by_id.items():
        runs = []
        for day, name in days:
            if not runs or runs[-1][1] != name:
                runs.append((day, name))
        for i, (day, name) in enumerate(runs):
            expected.append((oid, name, day, runs[i + 1][0] if i + 1 < len(runs) else None))
    assert_same_rows(feed_reports.courier_name_history(spark, sf01), expected)


def test_new_couriers(spark, sf01, records):
    stored = {r["object_id"] for r in M.read_rows(sf01, "courier_dim")}
    first = {}
    for r in M.snapshot_records(sf01, "courier_pages"):
        if r["object_id"] is not None and r["object_id"] not in stored:
            first[r["object_id"]] = min(first.get(r["object_id"], r["update_ts"]), r["update_ts"])
    work = defaultdict(set)
    for r in records:
        if r["valid"]:
            work[r["courier_id"]].add(r["delivery_id"])
    expected = [(oid, day, len(work.get(oid, ()))) for oid, day in first.items()]
    assert_same_rows(feed_reports.new_couriers(spark, sf01), expected)


def test_daily_feed_volume(spark, sf01):
    expected = []
    for feed, table, id_field in [("deliveries", "delivery_pages", "delivery_id"),
                                  ("couriers", "courier_pages", "_id"),
                                  ("restaurants", "restaurant_pages", "_id")]:
        pages = M.read_rows(sf01, table)
        fetches = defaultdict(set)
        for p in pages:
            fetches[(p["source"], p["update_ts"])].add(p["batch_id"])
        stats = defaultdict(lambda: [0, 0, 0, 0, set()])
        for p in M.live(pages):
            s = stats[(p["source"], p["update_ts"])]
            s[0] += 1
            kind, value = M.kind(p["object_value"])
            if kind != "array":
                s[1] += 1
                continue
            for e in value:
                s[2] += 1
                if isinstance(e, dict):
                    s[3] += 1
                    if e.get(id_field) is not None:
                        s[4].add(M.as_text(e.get(id_field)))
        for k, s in stats.items():
            expected.append((feed, *k, len(fetches[k]), s[0], s[1], s[2], s[3], len(s[4])))
    assert_same_rows(feed_reports.daily_feed_volume(spark, sf01), expected)


def test_restaurant_list(spark, sf01):
    name, seen = {}, {}
    for r in sorted(M.snapshot_records(sf01, "restaurant_pages"),
                    key=lambda r: (r["update_ts"], r["page_offset"], r["position"], r["source"])):
        if r["object_id"] is None:
            continue
        seen[r["object_id"]] = max(seen.get(r["object_id"], r["update_ts"]), r["update_ts"])
        if r["name_is_string"]:
            name[r["object_id"]] = r["name"]
    expected = [(oid, n, seen[oid]) for oid, n in name.items()]
    assert_same_rows(feed_reports.restaurant_list(spark, sf01), expected)


def test_windowed_extract(spark, sf01, records):
    day = dt.date(2023, 8, 15)
    start = dt.datetime.combine(day, dt.time())
    last = {}
    for r in sorted((r for r in records if r["valid"]), key=M.order_key):
        if start <= r["delivery_ts"] < start + dt.timedelta(days=1):
            last[r["delivery_id"]] = r
    expected = [(d, r["order_id"], r["courier_id"], r["delivery_ts"], r["rate"], r["sum"], r["tip_sum"],
                 r["update_ts"]) for d, r in last.items()]
    assert expected
    assert_same_rows(feed_reports.windowed_extract(spark, sf01, day), expected)


def test_pack_json_batches_round_trip(spark, sf01, records):
    pages = feed_reports.pack_json_batches(spark, sf01).collect()
    current = {}
    for r in sorted((r for r in records if r["valid"]), key=M.order_key):
        current[r["delivery_id"]] = r
    by_day = Counter(r["delivery_ts"].date() for r in current.values())
    seen = Counter()
    for page in pages:
        items = M.loads(page.object_value)
        assert page.records == len(items) <= 50
        for item in items:
            rec = M.delivery_record({"source": "", "update_ts": page.update_ts, "page_offset": 0}, 0, item)
            want = current[rec["delivery_id"]]
            assert all(rec[f] == want[f] for f in M.FIELDS), rec["delivery_id"]
            assert rec["delivery_ts"].date() == page.update_ts
            seen[rec["delivery_id"]] += 1
    assert set(seen) == set(current) and max(seen.values()) == 1
    for day, n in by_day.items():
        offsets = sorted(p.page_offset for p in pages if p.update_ts == day)
        assert offsets == list(range(0, 50 * len(offsets), 50)) and len(offsets) == -(-n // 50)
    assert any(not page.object_value.isascii() for page in pages), "non-ASCII text must stay unescaped"
