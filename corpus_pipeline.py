"""Prepare a corpus for training: each stage takes the documents that the one before kept.

``run`` reads the documents table of a folder, sends it through ``STAGES`` and
returns the last stage's result. Between stages the documents are written as
Parquet on the shared folder of ``spark.checkpoint.dir`` and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courierbook.llm.common import read_table, stage, whole_text
from courierbook.llm.decontamination import find_contamination, is_contaminated
from courierbook.llm.packing import default_tokenizer, pack_documents
from courierbook.llm.personal_data import learn_spans, mask_personal_data
from courierbook.llm.quality_compression import learn_quality, score_quality
from courierbook.llm.simhash import simhash_groups

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier finds bad."""
    scored = score_quality(docs, learn_quality(spark, sf_dir), column="text_quality_score")
    return scored.where(F.col("text_quality_score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group.

    Rows are told apart by id and text, so different texts under one id are
    documents of their own. A row without an id stays only if no copy has one,
    and of rows that repeat both id and text one stays.
    """
    no_id = F.col("doc_id").isNull()
    key = F.struct(no_id.alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.sha2(whole_text(), 256).alias("text_sha256"))
    groups = simhash_groups(docs.select(key.alias("doc_id"), "text"))
    first = stage(groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct(), "kept_rows")
    return (docs.withColumn("row_key", key).join(first, "row_key", "left_semi").dropDuplicates(["row_key"])
            .select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from the benchmark."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated()).select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by marks such as [EMAIL]."""
    return mask_personal_data(docs, learn_spans(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of at most 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
