"""Near-duplicate texts by SimHash fingerprints that are matched through Golay codewords.

A fingerprint has 64 bits: each is set if more than half of the text's word
shingles have it set in their hash. Two texts are linked if their fingerprints
differ in at most 3 bits. To find such pairs without comparing all, each
fingerprint is filed under some 40 keys of which any linked pair shares one:

* of the two 32-bit halves, one has at most one error. Without an error the half itself is a key;
* with one error the other half has at most two, so one of its three blocks is exact and joins the key;
* the half with one error is 23 + 9 bits. If the error is in the 9, the 23 are exact and serve as key;
* if it is in the 23, they are filed under every codeword of the binary Golay code within 4 bits. The
  code is perfect: each word has one codeword within 3 bits, which is within 4 of any word one bit away.

Fingerprints under one key are compared there, and only a spanning tree of the
links found is passed on, so a large group of near copies costs a row per member
and not one per pair. Equal fingerprints are collapsed before anything else.

A null text counts as empty. Texts without words have the fingerprint zero and are linked like
any other; a text of fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from courierbook.llm.common import map_rows, read_table, stage
from courierbook.llm.components import connected_components

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the binary Golay code of length 23.
GENERATOR = 0b101011100011
MOST_BITS = 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # both act on ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.r_[0, ends[:n - 1] + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 65_536):
        ones += np.unpackbits(hashes[i:i + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _error_patterns() -> np.ndarray:
    """For each syndrome the errors of at most 4 bits that cause it; the first is repeated to fill 6 places."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], dtype=np.int64)
        for syndrome, error in zip(_syndromes(errors).tolist(), errors.tolist()):
            found[syndrome].append(error)
    return np.array([(e + e[:1] * 6)[:6] for e in found], dtype=np.int64)


def bucket_keys(fingerprints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the position of the fingerprint that each belongs to."""
    keys, owners = [], []
    everyone = np.arange(len(fingerprints))
    halves = (fingerprints & 0xFFFFFFFF, fingerprints >> 32 & 0xFFFFFFFF)

    def add(kind: int, values: np.ndarray, who: np.ndarray = everyone) -> None:
        keys.append(kind << 40 | values)
        owners.append(who)

    for side, (half, other) in enumerate((halves, halves[::-1])):
        add(side * 7, half)
        word, rest = half & 0x7FFFFF, half >> 23
        near = (word[:, None] ^ errors[_syndromes(word)]) >> 11  # a codeword's upper 12 bits are its index
        fresh = np.c_[np.ones(len(near), bool), near[:, 1:] != near[:, :1]]
        for block, (shift, width) in enumerate(((0, 11), (11, 11), (22, 10))):
            exact = other >> shift & ((1 << width) - 1)
            add(side * 7 + 1 + block, word << 11 | exact)
            for place in range(6):
                some = fresh[:, place]
                add(side * 7 + 4 + block, (near[:, place] << 20 | rest << 11 | exact)[some], everyone[some])
    return np.concatenate(keys), np.concatenate(owners)


def near(a: np.ndarray, b: np.ndarray, most_bits: int) -> np.ndarray:
    """Whether the fingerprints differ in few bits; of signed numbers NumPy would count the absolute value's bits."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= most_bits


def links_in_bucket(members: np.ndarray, most_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Spanning links of one bucket: every member joined to the first one found of its component."""
    left, links = np.sort(members), []
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            hit = near(left, queue.pop(), most_bits)
            if hit.any():
                found, left = left[hit], left[~hit]
                queue.extend(found)
                links.append((np.full(len(found), root), found))
    return links


def link_sorted_buckets(most_bits: int):
    """A task's function over (bucket, member) batches sorted by bucket; gives the links (a, b)."""
    def links(keys: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        found = []
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        pairs = pairs[near(members[pairs], members[pairs + 1], most_bits)] if len(pairs) else pairs
        found.append((members[pairs], members[pairs + 1] if len(pairs) else members[:0]))
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found += links_in_bucket(members[start:start + size], most_bits)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b"])

    def run(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last bucket, which may go on in the next batch
        for batch in batches:
            keys, members = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or held and held[0][0][0] != keys[0]:
                complete = [*held, (keys[:last], members[:last])]
                yield links(*(np.concatenate(c) for c in zip(*complete)))
                held = []
            held.append((keys[last:], members[last:]))
        if held:
            yield links(*(np.concatenate(c) for c in zip(*held)))
    return run


def link_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find pairs that differ in at most {MOST_BITS} bits")

    def file_under_keys(batches):
        errors = _error_patterns()
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), 20_000):
                keys, owners = bucket_keys(values[i:i + 20_000], errors)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[i:i + 20_000][owners])],
                                                 names=["bucket", "member"])

    filed = fingerprints.select("fingerprint").mapInArrow(file_under_keys, "bucket bigint, member bigint")
    return (filed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(link_sorted_buckets(most_bits), "a bigint, b bigint").distinct())


def simhash_groups(documents: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row; component_id is the smallest doc_id reachable by links.

    Rows with a null id take part and get the component of the others. Ids may be of any type
    that has an order.
    """
    prints = stage(map_rows(
        documents.select("doc_id", "text"),
        lambda: lambda rows: [[fingerprint(t, shingle) for t in rows["text"]]],
        "fingerprint bigint", keep=["doc_id"]), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(link_fingerprints(distinct, most_bits))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint as 16 hexadecimal digits and the group of near copies it is in."""
    groups = simhash_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
