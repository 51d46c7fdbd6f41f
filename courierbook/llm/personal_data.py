"""Find personal data in texts with labellers that vote and a classifier that learns from them.

Four kinds of span are certain by their form: mail addresses, IP addresses, card
numbers that pass their check digit, and international phone numbers. Numbers
written like a local phone number may be anything, so each of them is put to the
vote of several labellers: one looks at the number's form, one for words such as
"phone" before it, one for signs of another meaning such as "order no", one for
other personal data close by. Any labeller may abstain.

Expectation-maximisation over all texts estimates how reliable each labeller is
and how likely each combination of votes is right. A logistic classifier on
features of the span is then trained on these estimates, and it decides which
candidates are reported. Only counts per combination come to the driver, and
there are at most a few hundred combinations.

A null text is empty. Repeated rows count and are reported once each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courierbook.llm.common import read_table, whole_text
from courierbook.llm.spans import count_kind, digest, find_spans, listed

# A match starts where the one before ended or at the edge of its run of characters, so that no run is read twice.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-]?[0-9]{3,4}(?![0-9A-Za-z-])"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT, NEARBY = 40, 200
PHONE_WORDS = r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|whatsapp|telefon|teléfono|téléphone)\b"
OTHER_WORDS = r"(?i)(?:\b(?:order|invoice|no|id|isbn|version|part|page)\b|#)[\x20.:#]*$"
LABELLERS = ("form", "word_before", "other_meaning", "neighbour")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check-digit rule of card numbers."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def certain_spans(text: Column) -> Column:
    def card(span: Column) -> Column:
        digits = digits_of(span["value"])
        return F.when(F.char_length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)

    return F.concat(
        find_spans(text, 0, "email", EMAIL),
        F.filter(find_spans(text, 1, "ip", IP), lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter(find_spans(text, 2, "card", CARD), card),
        F.filter(find_spans(text, 3, "phone", PHONE), lambda s: F.char_length(digits_of(s["value"])).between(8, 15)))


def with_candidates(documents: DataFrame) -> DataFrame:
    """Add ``certain_spans`` and ``candidates_spans``; the latter carry a vote of each labeller (1, 0 or -1 for none) and features."""
    text, certain = whole_text(), F.col("certain_spans")

    def judged(span: Column) -> Column:
        start = F.greatest(span["start"] - CONTEXT, F.lit(0))
        before = F.substring(text, start + 1, span["start"] - start)
        digits = F.char_length(digits_of(span["value"]))
        grouped = span["value"].rlike(r"^\(|[\x20.-].*[\x20.-]").cast("int")
        word, other = before.rlike(PHONE_WORDS), before.rlike(OTHER_WORDS)
        close = F.exists(certain, lambda c: (c["start"] <= span["end"] + NEARBY) & (span["start"] <= c["end"] + NEARBY))
        return F.struct(
            *[span[f].alias(f) for f in ("rank", "kind", "start", "end", "value")],
            F.when(digits.between(9, 11), grouped).otherwise(0).alias("form"),
            F.when(word, 1).otherwise(-1).alias("word_before"), F.when(other, 0).otherwise(-1).alias("other_meaning"),
            F.when(close, 1).otherwise(-1).alias("neighbour"),
            F.array(F.lit(1), grouped, word.cast("int"), other.cast("int"), close.cast("int"),
                    (digits == 10).cast("int")).alias("features"))

    def apart(span: Column) -> Column:
        return ~F.exists(certain, lambda c: (c["start"] < span["end"]) & (span["start"] < c["end"]))

    return (documents.withColumn("certain_spans", certain_spans(text))
            .withColumn("candidates_spans", find_spans(text, 4, "local_phone", LOCAL_PHONE))
            .withColumn("candidates_spans", F.transform(F.filter("candidates_spans", apart), judged)))


@dataclass(frozen=True)
class SpanClassifier:
    weights: tuple[float, ...]
    reliability: dict[str, float]

    def accepts(self, span: Column) -> Column:
        return reduce(Column.__add__, [span["features"][i] * w for i, w in enumerate(self.weights)]) > 0


def estimate_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely each combination of votes is right, and how often each labeller is right when it votes.

    ``votes`` has a row per combination; -1 abstains. Starts from the belief that
    labellers are right four times in five.
    """
    accuracy, prior = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + np.where(
            votes < 0, 0, (2 * votes - 1) * np.log(accuracy / (1 - accuracy))).sum(axis=1)
        right = 1 / (1 + np.exp(-odds))
        agrees = np.where(votes == 1, right[:, None], 1 - right[:, None]) * (votes >= 0) * counts[:, None]
        # eight earlier votes, of which 6.4 were right, keep the estimates away from 0, 1 and from changing sides
        accuracy = np.clip((agrees.sum(0) + 6.4) / (((votes >= 0) * counts[:, None]).sum(0) + 8), 0.55, 0.99)
        prior = np.clip((right @ counts + 1) / (counts.sum() + 2), 0.05, 0.95)
    return right, accuracy


def learn_spans(documents: DataFrame) -> SpanClassifier:
    """Estimate the labellers over all texts and train the classifier. Without candidates it accepts none."""
    rows = (with_candidates(documents.select("text")).select(F.explode("candidates_spans").alias("c"))
            .groupBy(*[F.col(f"c.{name}").alias(name) for name in LABELLERS], F.col("c.features").alias("features"))
            .count().collect())
    if not rows:
        return SpanClassifier((0.0,) * 6, dict.fromkeys(LABELLERS, 0.8))
    counts = np.array([r["count"] for r in rows], dtype=float)
    right, accuracy = estimate_votes(np.array([[r[name] for name in LABELLERS] for r in rows]), counts)
    x, weights = np.array([r.features for r in rows], dtype=float), np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(6)
        weights -= np.linalg.solve(curve, x.T @ (counts * (p - right)) + weights)
    return SpanClassifier(tuple(weights.tolist()), dict(zip(LABELLERS, accuracy.tolist())))


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``certain_spans`` spans and the ``accepted_spans`` candidates to the documents."""
    return (with_candidates(documents)
            .withColumn("accepted_spans", F.transform(
                F.filter("candidates_spans", classifier.accepts),
                lambda s: F.struct(*[s[f].alias(f) for f in ("rank", "kind", "start", "end", "value")])))
            .drop("candidates_spans"))


def mask_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace every span in the texts by its kind, as in ``[EMAIL]``. Overlapping spans become one mark."""
    found = find_personal_data(documents, classifier)
    spans = F.array_sort(F.transform(F.concat("certain_spans", "accepted_spans"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    text, begin = F.col("text"), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["parts"])
                        .otherwise(F.concat(done["parts"], F.array(gap, mark))).alias("parts"))

    masked = F.aggregate(spans, begin, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    return found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text)).select(*documents.columns)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the certain finds, and all places."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, learn_spans(documents))
    certain = F.col("certain_spans")
    return found.select(
        "doc_id", *[count_kind(certain, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        digest(listed(certain, "rank", "start")).alias("base_sha256"),
        listed(F.concat("certain_spans", "accepted_spans"), "rank", "start").alias("spans"))
