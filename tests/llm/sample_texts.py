"""Rows for the text operators' tests. All texts, names, numbers and keys in these tests are made up."""

from __future__ import annotations

import random

import pytest


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(count))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 1, with columns whose names the operators use themselves."""
    def make(*texts):
        return spark.createDataFrame([(i, t, "x", -1.0) for i, t in enumerate(texts, 1)],
                                     "doc_id bigint, text string, n_words string, score double")
    return make
