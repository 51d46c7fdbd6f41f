"""Secrets, personal data and licences against Python's own regular expressions."""

from __future__ import annotations

import random
import re

from courierbook.llm import licences, personal_data, secrets
from courierbook.llm.spans import listed
from pyspark.sql import functions as F
from sample_texts import make_docs

# Invented keys and numbers, none of which was ever issued.
SECRETS = ['x token = "abcdef123" y', "PASSWORD:short secret=token : abcdefg", "AKIA" + "Z9" * 9 + " " + "Ab3/" * 10,
           "Ab3/" * 10, "𝒳 " + "0123456789abcdef" * 2, None, "", "api_key=" + "q" * 70_000]


def test_strong_secrets_and_linked_parts(make_docs):
    rows = secrets.find_secrets(make_docs(*SECRETS)).select(
        listed(F.col("strong_spans")).alias("strong"), listed(F.col("linked_spans")).alias("linked")).collect()
    assign = re.compile(secrets.STRONG[0][1], re.ASCII)
    for text, row in zip(SECRETS, rows):
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text or "") if len(m[2]) > 5]
        for rank, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
            found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "")
                      if len(m[0]) >= least]
        assert row.strong == ",".join(f[2] for f in sorted(found))
    assert [r.linked for r in rows[2:4]] == ["key:23:63", ""]  # a key counts beside an identifier, not alone


def linked_plainly(text: str) -> list[str]:
    """Weak finds apart from strong ones that have a complement in scope, by comparing all pairs."""
    strong, weak = [], []
    for kind, pattern, group, least in secrets.STRONG:
        strong += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    for kind, pattern in secrets.WEAK:
        weak += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text, re.ASCII)]
    apart = [w for w in weak if not any(a < w[1] and w[0] < b for a, b, _ in strong)]
    return sorted(f"{kind}:{a}:{b}" for a, b, kind in apart
                  if any(c <= b + secrets.SCOPE and a <= d + secrets.SCOPE and other in secrets.COMPLEMENTS[kind]
                         for c, d, other in strong + apart))


def test_linked_parts_equal_a_comparison_of_all_pairs(make_docs):
    # Invented parts in random order and distance.
    rng = random.Random(4)
    parts = ["token=abcdefg1", "AKIA" + "Z9" * 9, "Ab3/" * 10, "username: ann_b", "https://host.example", "0123456789abcdef" * 2,
             "secret=" + "Ab3/" * 10]
    texts = ["".join(rng.choice(parts) + " " * rng.choice((1, 30, 390, 401, 900)) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    rows = secrets.find_secrets(make_docs(*texts, parts[4])).select(listed(F.col("linked_spans")).alias("linked")).collect()
    assert [sorted(filter(None, r.linked.split(","))) for r in rows] == [linked_plainly(t) for t in [*texts, parts[4]]]


def test_many_finds_in_one_text(make_docs):
    text = "https://a.example token=abcdefgh " * 5000
    row = secrets.find_secrets(make_docs(text)).select(F.size("strong_spans").alias("strong"), F.size("linked_spans").alias("linked")).first()
    assert (row.strong, row.linked) == (5000, 5000)
    docs = make_docs("mit license " * 5000)
    rarity = {w: 9.0 if w == "license" else 1.0 for t in licences.TEMPLATES for w in t.words}
    assert licences.find_licences(docs, rarity).select(F.size("licences").alias("n")).first().n == 5000


PERSONAL = ["a@b.c_d@e.f.g 1.2.3.4.5.6.7.8.9 300.1.1.1 001.002.3.4", "9" * 30_000 + " 1.2.3.4@5.6.7",
            "4111 1111 1111 1111 and 4111-1111-1111-1112", "+7 (495) 123-45-67, +1-2 +" + "1" * 20, None, "",
            "call phone (495) 555-1234, order no 123 456 7890"]


def test_certain_personal_data(make_docs):
    docs = make_docs(*PERSONAL)
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))
    rows = found.select(listed(F.col("certain_spans"), "rank", "start").alias("spans")).collect()
    assert [r.spans for r in rows] == [
        "email:0:5,email:5:13,ip:14:21,ip:22:29,ip:42:53", "email:30001:30014,ip:30001:30008", "card:0:19", "phone:0:18",
        "", "", ""]


def test_masked_texts(make_docs):
    docs = make_docs("write to ann@mail.example or +7 (495) 123-45-67!", "nothing here", None)
    masked = personal_data.mask_personal_data(docs, personal_data.learn_spans(docs))
    assert masked.columns == docs.columns
    assert [r.text for r in masked.collect()] == ["write to [EMAIL] or [PHONE]!", "nothing here", None]


def test_votes_agree_with_the_better_labeller():
    import numpy as np
    right, accuracy = personal_data.estimate_votes(
        np.array([[1, 1, 1], [1, 1, 0], [0, 0, 0], [0, 0, 1]]), np.array([40.0, 30, 40, 30]))
    assert right[1] > 0.5 > right[3] and accuracy[0] > accuracy[2]


def test_licences_by_place(make_docs):
    texts = ["MIT License; the mit-license, not MIT a License.", "x GNU General  Public\nLicense", "cc by cc by", None, "",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]
    docs = make_docs(*texts)
    rows = licences.find_licences(docs, licences.word_rarity(docs)).collect()
    names = [sorted((f.start, f.label) for f in r.licences or [] if f.is_name) for r in rows]
    assert names == [[(0, "mit"), (3, "mit")], [(1, "gpl")], [(0, "cc-by"), (2, "cc-by")], [], [], []]
    assert {f.label for f in rows[5].licences} == {"mit"}
    assert [r.n_words for r in rows] == [9, 5, 4, 0, 0, 16]
