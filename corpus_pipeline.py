"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, written as Parquet and read again, so
a failed stage can start over from its input. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm import jobs, packing, rule_ensemble, secrets, simhash, substrings
from hourlake.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    scored = rule_ensemble.score(docs, jobs.quality_model(docs, spark, data_dir))
    return scored.where(F.col("score") >= jobs.QUALITY_THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle=3, max_distance=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    return _resized(substrings.without_repeats(docs, window=13)).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secrets.scan(docs)
    return _resized(found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence, with their token ids."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"), length=2048, end_id=1)


def _resized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the stored documents."""
    docs = jobs.documents(spark, data_dir)
    root = scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
