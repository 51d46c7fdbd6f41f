"""Near copies and repeated passages against plain versions that compare everything."""

from __future__ import annotations

import numpy as np
import pytest
from sample_texts import make_docs, words
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_copies
from courierbook.llm import repeated_passages, simhash
from courierbook.llm.components import connected_components
from courierbook.llm.suffix_sorting import sort_strings


def test_any_two_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(0)
    first = rng.integers(-2 ** 63, 2 ** 63, 5000, dtype=np.int64)
    flips = np.zeros_like(first)
    for _ in range(3):
        flips |= np.int64(1) << rng.integers(0, 64, len(first))
    errors = simhash._error_patterns()
    keys = [set(zip(*(a.tolist() for a in simhash.bucket_keys(f, errors)))) for f in (first, first ^ flips)]
    assert {owner for _, owner in keys[0] & keys[1]} == set(range(len(first)))


def differing_bits(a: int, b: int) -> int:
    return ((int(a) ^ int(b)) & (1 << 64) - 1).bit_count()


def test_links_count_the_highest_bit_like_any_other(spark):
    flips = [0, 1 << 63, 1 << 63 | 1, 1 << 63 | 1 << 40 | 1, 1 << 63 | 7, 7, 15]
    for base in (0, 0x0123456789ABCDEF, 0xFEDCBA9876543210):
        a, b = (np.array(v, dtype=np.uint64).view(np.int64) for v in ([base] * len(flips), [base ^ f for f in flips]))
        assert simhash.near(a, b, 3).tolist() == [differing_bits(x, y) <= 3 for x, y in zip(a, b)]
    pairs = [(5 << 32, 5 << 32 ^ 1 - 2 ** 63), (-1, 2 ** 63 - 1 - (1 << 40) - 1)]
    prints = spark.createDataFrame([(p,) for pair in pairs for p in pair], "fingerprint bigint")
    assert {frozenset(r) for r in simhash.link_fingerprints(prints).collect()} == {frozenset(p) for p in pairs}


def test_groups_equal_a_comparison_of_all_pairs(make_docs):
    base = words(1, 400)
    texts = [base, base, base.replace(" ", "  ").upper(), base + " end", words(2, 300), None, "", " \n", "one", "one two"]
    rows = simhash.simhash_groups(make_docs(*texts)).orderBy("doc_id").collect()
    prints = np.array([simhash.fingerprint(t) for t in texts])
    assert [r.fingerprint for r in rows] == prints.tolist()
    group = list(range(1, len(texts) + 1))
    for _ in texts:
        group = [min(g for g, p in zip(group, prints) if differing_bits(p, own) <= 3) for own in prints]
    assert [r.component_id for r in rows] == group
    assert group[:3] == [1, 1, 1] and group[5:8] == [6, 6, 6]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c, d = (words(i, 300) for i in range(20, 24))
    rows = [(1, a), (1, b), (None, a), (None, c), (None, c), (2, d), (2, d), (3, d.upper()), (4, None), (None, "")]
    kept = keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (1, b), (None, c), (2, d), (4, None)], key=str)


def test_no_documents(make_docs):
    none = make_docs("x").where("false")
    assert simhash.simhash_groups(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.unionAll(links.selectExpr("a + 1000", "b + 1000"))).collect()
    assert {(r.node, r.root) for r in found} == {(s + i, s) for s in (0, 1000) for i in range(1, 201)}


def test_strings_are_sorted_with_their_common_lengths():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 2, (200, 160)).astype(np.uint8)
    rows[:, 3:100], rows[::3, :140], rows[5] = 1, rows[0, :140], rows[6]
    order, shared = sort_strings(rows)
    strings = [rows[i].tobytes() for i in order]
    assert strings == sorted(strings)
    common = [next((i for i in range(160) if a[i] != b[i]), 160) for a, b in zip(strings, strings[1:])]
    assert shared.tolist() == [0, *common]


@pytest.mark.parametrize("most", [50_000, 1])
def test_repeats_equal_a_count_of_all_windows(make_docs, most):
    passage, long_run = words(3, 60), "ab" * 400
    texts = [words(4, 50) + passage + words(5, 50), "é" + passage, passage[:199], long_run, None, "", words(6, 80),
             words(6, 80), words(7, 40) + passage[:230] + "ü" + passage[100:]]
    data, length = [(t or "").encode() for t in texts], repeated_passages.LENGTH
    windows = [[d[i:i + length] for i in range(len(d) - length + 1)] for d in data]
    everything = [w for own in windows for w in own]
    expected = []
    for text, own in zip(data, windows):
        gone = {i + k for i, w in enumerate(own) if everything.count(w) > 1 for k in range(length)}
        expected.append(bytes(b for i, b in enumerate(text) if i not in gone))
    rows = repeated_passages.remove_repeats(make_docs(*texts), most_surroundings=most).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == expected
