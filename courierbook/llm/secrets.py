"""Find credentials in texts, and link the parts of one credential to each other.

Strong finds stand alone: a value assigned to a name such as ``token``, a cloud
access identifier, a long hexadecimal string. Weak ones are parts that mean
little by themselves: a 40-character key without a name, a login name, a service
address. They are reported only where complementary parts lie in one scope, that
is within ``SCOPE`` characters of each other: a key needs an identifier or login,
and a login or an address needs a key or an assigned value.

A null text is empty and has no finds. Everything happens within a row, so
repeated rows are reported once each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courierbook.llm.common import read_table, whole_text
from courierbook.llm.spans import count_kind, digest, find_spans, lies_within, listed, with_neighbours

SCOPE = 400
#: name, pattern, group that must be long enough, its least length
STRONG = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
WEAK = [
    ("key", r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"),
    ("login", r"(?i)\b(?:user(?:name)?|login|client_id|account)\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{3,64}"),
    ("endpoint", r"\bhttps?://[A-Za-z0-9.:-]+"),
]
#: Which parts make a weak one worth reporting.
COMPLEMENTS = {"key": ["access", "login"], "login": ["key", "assign"], "endpoint": ["key", "assign", "access"]}


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Add ``strong_spans`` and ``linked_spans`` to documents with a text."""
    text = whole_text()

    def long_enough(least: int):
        return lambda span: F.char_length(span["value"]) >= least

    strong = F.concat(*[F.filter(find_spans(text, rank, kind, pattern, group), long_enough(least))
                        for rank, (kind, pattern, group, least) in enumerate(STRONG)])
    weak = F.concat(*[find_spans(text, len(STRONG) + rank, kind, pattern) for rank, (kind, pattern) in enumerate(WEAK)])
    found = documents.withColumn("strong_spans", strong).withColumn("weak_spans", weak)
    return found.withColumn("linked_spans", linked(F.col("weak_spans"), F.col("strong_spans"), scope)).drop("weak_spans")


def linked(weak: Column, strong: Column, scope: int) -> Column:
    """The weak spans that lie apart from strong ones and have a complement within ``scope`` characters.

    Each span is compared with its nearest neighbours of each kind alone, so many finds in one text take little time.
    """
    is_strong = lambda s: s["rank"] < len(STRONG)
    apart = F.transform(F.filter(with_neighbours(F.concat(strong, weak), {"strong": is_strong}),
                                 lambda n: is_strong(n["span"]) | ~lies_within(n, "strong", -1)), lambda n: n["span"])
    kinds = sorted({kind for others in COMPLEMENTS.values() for kind in others})
    placed = with_neighbours(apart, {kind: lambda s, kind=kind: s["kind"] == kind for kind in kinds})
    complete = F.filter(placed, lambda n: reduce(Column.__or__, [
        (n["span"]["kind"] == kind) & reduce(Column.__or__, [lies_within(n, other, scope) for other in others])
        for kind, others in COMPLEMENTS.items()]))
    return F.when(F.size(weak) > 0, F.transform(complete, lambda n: n["span"])).otherwise(weak)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the strong finds, and all places."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    strong = F.col("strong_spans")
    return found.select(
        "doc_id", *[count_kind(strong, kind).alias(f"n_{kind}") for kind, *_ in STRONG],
        digest(listed(strong)).alias("base_sha256"), listed(F.concat(strong, "linked_spans")).alias("spans"))
