"""Page texts, quality, decontamination and packing."""

from __future__ import annotations

import os
import time
import zlib

import numpy as np
from pyspark.sql import functions as F
from sample_texts import make_docs, words
from tokenizers import Tokenizer

from courierbook.llm import decontamination, packing, page_text, quality_compression, quality_rules
from courierbook.llm.boosted_trees import fit_trees
from courierbook.llm.labelled_pages import labelled_pages
from courierbook.llm.page_tree import parse_page


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([
        (1, '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p><b>One<br>two.<p>Three\n  <i>fo</i>ur.</article>'
            '<footer>&copy; x</footer>'),
        (2, '<div class="top menu"><a href=x>Home</a></div><div class="post-content"><p>One two.</p><script>a="</p>"</script>'
            '<p>See <a href=y>this</a>.</p></div><div class="comments"><p>I liked it very much, thank you all.</p></div>'),
        (3, None), (4, ""), (5, "<")], "text int, html string")
    rows = page_text.extract_text(pages).collect()
    assert [r.text for r in rows] == ["A & B\nOne two.\nThree four.", "One two.\nSee this.", "", "", ""]


def test_text_after_a_self_closing_svg_stays():
    text = lambda html: "".join(t for _, t in parse_page(html).texts)
    for icon in ("<svg/>", "<svg class='i'/>", '<SVG a="x>y" b=1 />', "<svg\nhidden/>", "<svg><path d=''/>no</svg>",
                 "<svg class=i/>no</svg>", "<svg viewBox='0 0 1 1'>no</svg>"):
        assert text(f"<article><p>One {icon} two</p><p>three</p></article>") == "One  twothree", icon


def test_text_of_bare_and_careless_pages():
    model = page_text.train_model(labelled_pages())
    long = "The bridge across the river was opened after a long winter of work."
    for html, text in {
        "<html><body>text</body></html>": "text", "A page of plain text": "A page of plain text", "5 > 4 and 3 < 4": "5 > 4 and 3 < 4",
        "<article><p title=it's>One of two.</p><p>Second it's here.</p></article>": "One of two.\nSecond it's here.",
        f'<article><p>{long} See <a href="x"">this link</a></p></article>': f"{long} See this link",
        f'<article><p>{long}</p><div class="reader-comments"><p>I liked it very much.</p></div></article>': long,
        f"<body><nav><a href=/>Home</a></nav>{long}<p>{long}</p><!-- cut off <p>{long}</p>": f"{long}\n{long}",
    }.items():
        assert page_text.main_text(html, model) == text


def test_parsing_takes_time_in_proportion_to_length():
    for part in ("<svg ", "<svg a='", "<p <p ", "<!-- ", "<title>", "<a b=\"", "<a>"):
        times = []
        for count in (10_000, 80_000):
            start = time.process_time()
            parse_page(part * count)
            times.append(time.process_time() - start)
        assert times[1] < 20 * max(times[0], 0.02), part


def test_page_model_on_its_labelled_pages():
    model = page_text.train_model(labelled_pages())
    wrong = [(p > 0.5) != label for tree, labels in labelled_pages() for p, label in zip(model.content(tree), labels)]
    assert np.mean(wrong) < 0.02


def test_compression_tells_good_texts_from_bad(make_docs, spark):
    good, bad = [words(i, 80) for i in range(60)], [words(i, 80).upper().replace(" ", "!! ") for i in range(60, 120)]
    docs = make_docs(*good, *bad, None, "")
    labels = spark.createDataFrame([(i, int(i <= 60)) for i in range(1, 121) if i % 3], "doc_id bigint, quality int")
    model = quality_compression.fit_classifier(docs, labels)
    scores = [r.quality_score for r in quality_compression.score_quality(docs, model).orderBy("doc_id").collect()]
    held_out = [(i, scores[i - 1]) for i in range(3, 121, 3)]
    assert np.mean([(s > 0.5) == (i <= 60) for i, s in held_out]) > 0.95 and scores[-1] == scores[-2]
    none = quality_compression.fit_classifier(docs, labels.where("false"))
    assert {r.quality_score for r in quality_compression.score_quality(docs, none).collect()} == {0.5}


def test_statistics_of_a_text():
    counts = lambda t: quality_rules.text_statistics(t)[0]
    assert counts(None) == counts("") == (0, 0, 0, 0, 0)
    # a no-break space does not part words
    assert counts("a b c a b c\n\n#x\u00a0y\n#x\u00a0y\n \n ") == (8, 14, 2, 1, 6)


def test_trees_keep_to_their_directions():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    trees = fit_trees(x, (rng.random(2000) < 0.5 + 0.4 * np.sin(9 * x[:, 0])).astype(float), [-1, 0])
    grid = np.c_[np.linspace(0, 1, 200), np.full(200, 0.5)]
    assert (np.diff(trees.probability(grid)) <= 1e-12).all()


def test_hits_equal_a_search_for_all_windows(make_docs, spark):
    items = [words(1, 30), words(2, 13), "Few, words!", "words", None, "--", words(2, 13)]
    item_table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = make_docs(words(9, 20) + " " + words(1, 30)[20:], words(2, 13).upper() + " few words", None, "", "few", words(3, 50))
    windows = {}
    for i, item in enumerate(items):
        own = decontamination.words_of(item or "")
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k:k + size]), set()).add(str(i))
    for block_chars in (1_000_000, 10):  # one block of items, then several
        rows = decontamination.find_contamination(docs, item_table, block_chars=block_chars).orderBy("doc_id").collect()
        for row in rows:
            own, hit, found = decontamination.words_of(row.text or ""), set(), set()
            for window, names in windows.items():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found |= names
            assert {i for r in row.hit_runs for i in range(r.first, r.end)} == hit
            assert row.hit_items == sorted(found)
    clean = decontamination.remove_contamination(make_docs(f"before, {words(2, 13)}. After"), item_table).first()
    assert clean.text == "before, . After"


def test_packing_is_an_exact_partition_of_the_ids(make_docs):
    texts = [words(1, 4000), "Don't STOP: 12½ ΣΑΣ İ <|endoftext|> x", None, "", *(words(i, i) for i in range(2, 60))]
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=200)
    docs = make_docs(*texts).withColumn("prompt", F.when(F.col("doc_id") % 2 == 0, F.lit("answer this question now")))
    rows = packing.pack_documents(docs.coalesce(2), packing.default_tokenizer(), limits).collect()
    plain = Tokenizer.from_file(packing.default_tokenizer())
    ids = lambda t: plain.encode(t or "", add_special_tokens=False).ids
    for doc_id, text in enumerate(texts, 1):
        pieces = sorted((r.start, r) for r in rows if r.doc_id == doc_id)
        together = [i for _, r in pieces for i in r.ids]
        assert together == (ids("answer this question now") if doc_id % 2 == 0 else []) + ids(text) + [2]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for _, r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length, r.loss_tokens) for r in rows if r.sequence_id == sequence)
        assert [o for o, _, _ in own] == [0, *np.cumsum([n for _, n, _ in own])][:-1]
        assert sum(n for _, n, _ in own) <= 256 and len(own) <= 8 and sum(x for _, _, x in own) <= 200


def test_short_documents_leave_no_padding():
    """Whichever limit is met first, a sequence is full or ends at a power of two."""
    for limits in (packing.Limits(), packing.Limits(segments=4096), packing.Limits(segments=7), packing.Limits(loss_tokens=2000)):
        for length in (1, 2, 3, 5, 6, 7, 8, 700):
            packer = packing.Packer(limits)
            for doc_id in range(3000):
                packer.add(doc_id, np.arange(length), 1)
            packer.finish()
            pieces = {}
            for doc_id, start, ids, total, sequence, offset, loss in packer.placed:
                pieces.setdefault(doc_id, []).append((start, ids.tolist()))
                assert total == length
            assert all(sum((ids for _, ids in sorted(own)), []) == list(range(length)) for own in pieces.values())
            assert len(pieces) == 3000
            for sequence in {p[4] for p in packer.placed}:
                own = [p for p in packer.placed if p[4] == sequence]
                tokens = sum(len(p[2]) for p in own)
                assert tokens & (tokens - 1) == 0 and tokens <= limits.tokens
                assert len(own) <= limits.segments and sum(p[6] for p in own) <= limits.loss_tokens
                assert [p[5] for p in own] == [0, *np.cumsum([len(p[2]) for p in own])][:-1]


def test_tokenizer_file_is_named_by_the_environment():
    assert os.path.exists(packing.default_tokenizer())
