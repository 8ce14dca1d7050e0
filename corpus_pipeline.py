"""From raw documents to token ids: the stages of a training-data pipeline, in order.

Each stage takes (spark, docs, source_dir) and returns what is left of ``docs``; ``run`` writes every
result to shared storage and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.llm import byte_bpe, decontamination, importance, secrets, simhash
from shortsight.llm.common import read_table, store


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that importance resampling does not select."""
    return importance.select_good(docs, read_table(spark, source_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return simhash.drop_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark text to a noticeable part."""
    return decontamination.decontaminate(docs, read_table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts; every document stays."""
    return secrets.redact(docs, secrets.scan(docs)).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids per document, and whether they decode to exactly its text."""
    coded = byte_bpe.round_trip(docs, byte_bpe.vocabulary_path())
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"),
                        "token_ids", exact.alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_dir), f"pipeline-{name}")
    return docs
