"""Ranked search, token alignment and sharding against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sample_texts import make_docs, words
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courierbook.llm import lexical_search, sharding, token_alignment


# -- search ------------------------------------------------------------------------------

def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked_plainly(docs, items, k=10):
    """Every document's score for every item."""
    counts = [(doc_id, Counter(terms_of(t))) for doc_id, t in docs]
    total, n = sum(sum(c.values()) for _, c in counts), sum(1 for _, c in counts if c)
    holding, found = Counter(w for _, c in counts for w in c), []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            damping = 10 + 90 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 8 * damping)) for w in set(terms_of(text)) if c[w])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_finds_the_best_of_all_documents(make_docs, spark):
    rng = random.Random(5)
    common = words(0, 40).split()
    text = lambda n: " ".join(rng.choice(common[:rng.randint(1, 40)]) for _ in range(n))
    texts = [*(text(rng.randint(1, 60)) for _ in range(700)), *["same text again"] * 30, "Ärger ärger_x2 Íñ", None, "", "...",
             text(60_000)]
    rng.shuffle(texts)
    items = [(i, text(rng.randint(1, 12))) for i in range(20)] + [
        (90, "same"), (91, "ÄRGER Ärger x2"), (92, None), (93, "--"), (94, "nowhere")]
    item_table = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    docs = make_docs(*texts)
    expected = ranked_plainly(enumerate(texts, 1), items)
    for frame, block_chars in ((docs.repartition(3), 10 ** 6), (docs.coalesce(1), 300)):
        found = lexical_search.rank_documents(frame, item_table, block_chars=block_chars)
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_search_skips_blocks_below_the_present_best():
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 20, 3000)  # a document has word 0 and words of its topic
    own = [np.unique(np.r_[0, 1 + 20 * t + rng.integers(0, 20, 8)]) for t in topics]
    weights = [rng.integers(500, 1000, len(w)) * np.where(w == 0, 3, 1) for w in own]
    postings = lexical_search.BlockedPostings(list(range(3000)), np.r_[0, np.cumsum([len(w) for w in own])],
                                              np.concatenate(own), np.concatenate(weights), 401)
    scored, score = [], postings._score
    postings._score = lambda documents, *rest: (scored.append(len(documents)), score(documents, *rest))
    best, wanted = lexical_search.BestRows(10), np.array([0, 21, 22, 23, 24, 25])
    postings.search(wanted, best)
    plain = sorted((-sum(x for i, x in zip(w.tolist(), v.tolist()) if i in wanted), d) for d, (w, v) in enumerate(zip(own, weights)))
    assert [(s, d) for s, _, d in best.rows] == plain[:10]
    assert sum(scored) < 1500


def test_search_of_no_documents_or_items(make_docs, spark):
    docs, items = make_docs("a b"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.rank_documents(docs.where("false"), items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0
    assert lexical_search.rank_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


# -- alignment ------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_plainly(text, a_file, b_file):
    """Groups as text and the counts of linked id pairs, by comparing all byte ranges."""
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    signs = token_alignment.byte_signs()
    a_tokens = [(i, bytes(signs[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    b_tokens = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text)]
    if not text or any(b"".join(t for _, t in tokens) != f" {text}".encode() for tokens in (a_tokens, b_tokens)):
        return "", Counter()
    ranges = []
    for tokens in (a_tokens, b_tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        ranges.append([(i, end - len(t), end) for (i, t), end in zip(tokens, ends)])
    links = Counter((i, j) for i, s, e in ranges[0] for j, u, v in ranges[1] if s < v and u < e)
    common, groups = sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]}), []
    for start, end in zip([0, *common], common):
        groups.append("|".join(",".join(str(i) for i, s, _ in own if start <= s < end) for own in ranges))
    return ";".join(groups), links


def test_alignment_equals_a_comparison_of_all_tokens(spark, files):
    texts = [words(1, 60), words(1, 60), "The quick  brown fox,\n\tdon't   jump! ", "Ünïcödé 日本語のテキスト 🙂 ½x", " a", "  ", " ",
             "a \x1c b 　 c", "<|endoftext|> <s></s> <0x41>", "a▁b ▁", "x" * 3000, "\x00 y", None, "",
             "and the end of the quick brown fox"]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "row bigint, text string, n_a int, doc_id string")
    plain = [aligned_plainly(t or "", *files) for t in texts]
    total = sum((links for _, links in plain), Counter())
    highest = defaultdict(int)
    for (_, b), n in total.items():
        highest[b] = max(highest[b], n)
    aligned = token_alignment.align_tokens(docs.repartition(2), *files)
    for most_frequent in (500_000, 300, 1):  # all, some and no pairs count as frequent
        rows = token_alignment.compare_with_corpus(aligned, 32_000, most_frequent).orderBy("row").collect()
        assert len(rows) == len(texts)
        for row, text, (groups, links) in zip(rows, texts, plain):
            assert row.groups == groups, text
            assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            own = [g.split("|") for g in groups.split(";")] if groups else []
            assert (row.n_a, row.n_b, row.n_groups) == (
                sum(len(a.split(",")) for a, _ in own), sum(len(b.split(",")) for _, b in own), len(own))
            assert row.n_links == sum(links.values())
            assert row.count_sum == sum(n * total[pair] for pair, n in links.items())
            assert row.n_best == sum(n for pair, n in links.items() if total[pair] == highest[pair[1]])
    empty = token_alignment.align_tokens(docs.where("false"), *files)
    assert token_alignment.compare_with_corpus(empty, 32_000).count() == 0


def test_galloping_finds_each_place():
    rng = random.Random(2)
    for _ in range(200):
        last = rng.randint(1, 300)
        lists = [sorted({*rng.choices(range(1, last + 1), k=rng.randint(0, 200)), last}) for _ in range(2)]
        shorter, longer = sorted(lists, key=len)
        assert token_alignment.gallop(shorter, longer) == np.searchsorted(longer, shorter).tolist()


# -- shards ------------------------------------------------------------------------------

def test_shards_hold_all_documents_evenly(make_docs):
    texts = [*(words(i, i % 50) for i in range(600)), *["copy of a text"] * 900, None, "", "é" * 500]
    docs = make_docs(*texts)
    docs = docs.unionAll(docs.where("doc_id < 20"))  # repeated rows get slots of their own
    rows = sharding.deal_into_shards(docs.repartition(5), 8).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, size(t), zlib.crc32((t or "").encode())) for i, t in [*enumerate(texts, 1), *list(enumerate(texts, 1))[:19]])
    loads = Counter()
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        loads[shard] = sum(r.size for r in own)
    assert max(loads.values()) - min(loads.values()) < 0.02 * np.mean(list(loads.values()))
    assert sharding.deal_into_shards(docs.where("false"), 8).count() == 0


def test_another_shard_moves_few_documents():
    rng = random.Random(3)
    loads = [(cell, 0, rng.randint(1, 40)) for cell in range(0, 1 << sharding.CELL_BITS, 5)]
    before, after = (sharding.Ring(n).place(loads, 0.02) for n in (16, 17))
    for shards, placed in ((16, before), (17, after)):
        own = Counter()
        for (_, _, load), shard in zip(loads, placed):
            own[shard] += load
        assert len(own) == shards and max(own.values()) <= 1.02 * sum(own.values()) / shards
    assert np.mean([a != b for a, b in zip(before, after)]) < 0.3


def test_equal_texts_stay_together_while_there_is_room(make_docs):
    docs = make_docs(*(words(i, 30) for i in range(3000)), *["a passage that five documents share"] * 5)
    placed = sharding.deal_into_shards(docs, 8).groupBy("text_crc32").agg(F.countDistinct("shard").alias("shards"))
    assert placed.where("shards > 1").count() == 0
