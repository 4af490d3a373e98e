"""Token totals of a changing corpus by source, language and tokenizer, kept as signed deltas.

Totals are never rewritten. Each batch of changes adds a few rows of differences, and the
totals are their sums, so a commit costs as much as its batch and not as the corpus.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]


def commit_changes(changes: DataFrame, path: str, batch: str) -> None:
    """Adds one batch of changes to the totals in folder ``path``.

    ``changes`` has the ``KEYS``, ``old_tokens`` (the count that a document had, null if it is
    new) and ``new_tokens`` (the count that it has now, null if it is deleted). A document that
    moves to another source or language is deleted there and inserted here. Null keys are
    kept as such.

    A batch counts once, however often it is committed: each attempt writes files of its own,
    and reading takes one attempt per batch. An attempt's rows appear together in one file.
    """
    size = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    there = lambda name: F.col(name).isNotNull().cast("long")
    deltas = changes.groupBy(*KEYS).agg(
        F.sum(there("new_tokens") - there("old_tokens")).alias("documents"),
        F.sum(size("new_tokens") - size("old_tokens")).alias("tokens"),
    )
    named = deltas.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(uuid.uuid4().hex))
    named.coalesce(1).write.mode("append").parquet(path)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """``documents`` and ``tokens`` by ``KEYS`` after all committed batches. Keys whose
    documents are all gone are left out."""
    deltas = spark.read.parquet(path)
    counted = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = deltas.join(counted, ["batch", "attempt"]).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.where("documents <> 0 or tokens <> 0")
