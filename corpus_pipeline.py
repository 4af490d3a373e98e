"""A training corpus from raw documents, in stages that each read what the last one wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.llm import contamination, packing, pii, quality, simhash, tokens
from delaylab.llm.jobs import GOOD, quality_weights
from delaylab.session import fresh_path
from delaylab.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score(docs, quality_weights(spark, docs, sf_dir))
    return scored.where(F.col("score") >= GOOD).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` and are copies, one stays; if their texts differ, all do.
    A row without ``doc_id`` stays if no row of its group has one, and then only one does.
    """
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))  # doc_id alone can be null or repeated
    groups = simhash.near_duplicates(docs.select(F.col("key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = docs.select("key", "doc_id").join(groups, "key").groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    return docs.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows without any passage of the benchmark, each judged by its own text."""
    docs = docs.withColumn("key", F.xxhash64("text"))
    leaks = contamination.contaminated(docs.select(F.col("key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("key")), "key", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token sequences in padded batches."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(tokens.with_token_counts(docs.select("doc_id", "text"), tokenizer, end_ids=1))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs, path = read_table(spark, sf_dir, "documents"), fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
