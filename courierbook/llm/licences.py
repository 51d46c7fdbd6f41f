"""Recognise licence texts by where their rarest words stand.

Every template is a run of words from a licence with a key phrase that must be
present. How rare each template word is gets counted over all texts; the rarest
ones of a template are its entries in the index, with their places in it. A
text's words are looked up there: each hit says where the template would have to
begin. At such a beginning the other rare words must stand at their own places
and the key phrase at its own. Short names of licences, such as "mit license",
are templates that are all key phrase.

A null text is empty. Repeated rows are treated alike. Without any texts there is nothing to count and nothing to find.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courierbook.llm.common import read_table, whole_text
from courierbook.llm.spans import once

#: ASCII characters that are neither letters nor digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Names of licences: the phrase and its label.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Opening words of licences and notices: the text, its key phrase, the label.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free of charge", "mit"),
    ("you may not use this file except in compliance with the license", "except in compliance with the license",
     "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms",
     "free software you can redistribute it", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted",
     "in source and binary forms", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mozilla public license", "mpl"),
    ("licensed under a creative commons attribution", "creative commons attribution", "cc-by"),
    ("licensed under cc by nc", "cc by nc", "cc-by-nc"),
]


@dataclass(frozen=True)
class Template:
    label: str
    words: list[str]
    phrase: list[str]
    is_name: bool

    @property
    def phrase_at(self) -> int:
        return next(i for i in range(len(self.words)) if self.words[i:i + len(self.phrase)] == self.phrase)


TEMPLATES = [Template(label, name.split(), name.split(), True) for name, label in NAMES.items()] + [
    Template(label, text.split(), phrase.split(), False) for text, phrase, label in NOTICES]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def without_repeats(values: Column) -> Column:
    """The different values in order; unlike ``array_distinct``, it doesn't compare each with all others."""
    return once(F.array_sort(values), lambda v: F.filter(v, lambda x, i: (i == 0) | (F.get(v, i - 1) != x)))


def word_rarity(documents: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each template word over all texts."""
    vocabulary = sorted({w for t in TEMPLATES for w in t.words})
    present = F.array_intersect(F.split(F.lower(whole_text()), SEPARATORS), F.array(*map(F.lit, vocabulary)))
    counts = {r.word: r["count"] for r in documents.select(F.explode(present).alias("word")).groupBy("word").count()
              .collect()}
    total = documents.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def find_licences(documents: DataFrame, rarity: dict[str, float], rare_words: int = 4, least: float = 0.6) -> DataFrame:
    """Add ``n_words`` and ``licences``: label, whether it is a name, place of the first word, score of each find.

    ``least`` is the share of a template's rare words, weighted by rarity, that must be in place.
    """
    rare = [sorted(range(len(t.words)), key=lambda i: (-rarity[t.words[i]], i))[:rare_words] for t in TEMPLATES]
    # one entry per name, so that a place is found once; several for a notice, any of which may be missing
    entries: dict[str, list[tuple[int, int]]] = {}
    for number, (template, places) in enumerate(zip(TEMPLATES, rare)):
        for place in places[:1] if template.is_name else places:
            entries.setdefault(template.words[place], []).append((number, place))
    words = F.col("text_words")
    indexed = F.array(*map(F.lit, entries))

    def starts(word: str) -> Column:
        return F.array(*[F.struct(F.lit(n).alias("template"), F.lit(at).alias("at")) for n, at in entries[word]])

    index = F.create_map(*[c for word in entries for c in (F.lit(word), starts(word))])
    placed = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("i"))),
                      lambda x: F.array_contains(indexed, x["word"]))
    begins = without_repeats(F.flatten(F.transform(placed, lambda x: F.transform(
        F.element_at(index, x["word"]),
        lambda e: F.struct(e["template"].alias("template"), (x["i"] - e["at"]).alias("start"))))))

    def score(begin: Column) -> Column:
        result = F.lit(None).cast("double")
        for number, (template, places) in enumerate(zip(TEMPLATES, rare)):
            at = begin["start"] + template.phrase_at + 1
            phrase = F.when(at > 0, F.slice(words, F.greatest(at, F.lit(1)), len(template.phrase)) == F.array(
                *map(F.lit, template.phrase)))
            total = sum(rarity[template.words[i]] for i in places)
            share = sum((F.when(F.get(words, begin["start"] + i) == template.words[i],
                                F.lit(rarity[template.words[i]] / total)).otherwise(0.0) for i in places), F.lit(0.0))
            result = F.when((begin["template"] == number), F.when(phrase, share)).otherwise(result)
        return result

    labels = F.array(*[F.struct(F.lit(t.label).alias("label"), F.lit(t.is_name).alias("is_name")) for t in TEMPLATES])
    scored = F.filter(F.transform(begins, lambda b: F.struct(
        F.get(labels, b["template"])["label"].alias("label"), F.get(labels, b["template"])["is_name"].alias("is_name"),
        b["start"].alias("start"), F.round(score(b), 6).alias("score"))),
        lambda f: f["score"] >= least)
    # Only the Kelvin sign becomes an ASCII letter in lower case, and k is in no licence's name.
    return (documents.withColumn("text_words", words_of(whole_text()))
            .withColumn("n_words", F.size("text_words").cast("bigint"))
            .withColumn("text_words", F.when(whole_text().rlike("(?i)" + "|".join(entries)),
                                             F.transform("text_words", F.lower)))
            .withColumn("licences", F.when(F.col("text_words").isNotNull(), scored)).drop("text_words"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_licences(documents, word_rarity(documents)).withColumn(
        "licences", F.coalesce("licences", F.array().cast("array<struct<label:string,is_name:boolean,start:int,score:double>>")))
    names = F.filter("licences", lambda f: f["is_name"])
    starts = F.transform(names, lambda f: f["start"].cast("bigint"))
    joined = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(names).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(names).alias("base_labels"),
        joined(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda f: f["score"])), F.lit(0.0)).alias("score"))
