"""Length buckets with the least padding, and batches within a token budget.

Sequences in a batch are padded to their bucket's length. The buckets' lengths come from the
histogram of all sequence lengths by dynamic programming, so no other choice of as many
lengths pads less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylab.session import fresh_path


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` lengths, ending with the largest, that minimise the padding of
    ``counts`` sequences of each of the ``lengths``, which are sorted and differ."""
    if not len(lengths):
        return []
    before = np.append(0, np.cumsum(counts))
    tokens = np.append(0, np.cumsum(counts * lengths))
    n = len(lengths)
    # least[j]: the padding of the j shortest lengths in the buckets so far.
    least = np.full(n + 1, np.inf)
    least[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = least.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            cost = least[:j] + (before[j] - before[:j]) * lengths[j - 1] - (tokens[j] - tokens[:j])
            i = int(cost.argmin())
            if cost[i] < new[j]:
                new[j], cut[j] = cost[i], i
        least = new
        cuts.append(cut)
    chosen, j = [], n
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            chosen.append(int(lengths[j - 1]))
            j = int(cut[j])
    return chosen[::-1]


def pack(
    lengths: DataFrame, context: int = 2048, buckets: int = 12, batch_tokens: int = 65_536, share_rows: int = 50_000
) -> DataFrame:
    """Sequences of at most ``context`` tokens in batches of at most ``batch_tokens``.

    ``lengths`` needs ``doc_id`` and ``n_tokens``. A longer document is cut into sequences
    of ``context`` tokens and a rest. Returns ``doc_id``, ``start`` and ``n_tokens`` (the
    stretch of the document), ``bucket`` (the length to pad to) and ``batch`` (numbered
    from 0 in each bucket). All batches of a bucket are full but the last. Empty documents
    make no sequence; rows that repeat a ``doc_id`` are packed each.

    The position in a bucket is counted within shares of about ``share_rows`` sequences
    and moved by the sizes of the shares before, so no task sees a whole bucket.
    """
    if batch_tokens < context:
        raise ValueError("a batch must hold at least one sequence")
    spark = lengths.sparkSession
    starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(context))
    cut = lengths.where("n_tokens > 0").select("doc_id", "n_tokens", F.explode(starts).alias("start"))
    path = fresh_path(spark, "sequences")
    cut.withColumn("n_tokens", F.least(F.col("n_tokens") - F.col("start"), F.lit(context))).write.parquet(path)
    sequences = spark.read.parquet(path)

    found = sequences.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # at most ``context`` rows
    sizes, counts = np.array([x.n_tokens for x in found], np.int64), np.array([x["count"] for x in found], np.int64)
    limits = best_lengths(sizes, counts, buckets)
    held = np.bincount(np.searchsorted(limits, sizes), counts, len(limits)).astype(int) if limits else []
    plan = [(limit, batch_tokens // limit, max(1, -(-int(n) // share_rows))) for limit, n in zip(limits, held, strict=True)]
    bucket = F.lit(None).cast("struct<bucket: long, per_batch: long, shares: long>")
    for limit, per_batch, shares in reversed(plan):
        row = F.struct(F.lit(limit).cast("long").alias("bucket"), F.lit(per_batch).cast("long").alias("per_batch"), F.lit(shares).cast("long").alias("shares"))
        bucket = F.when(F.col("n_tokens") <= limit, row).otherwise(bucket)
    placed = sequences.withColumn("plan", bucket).select("doc_id", "start", "n_tokens", "plan.*")
    placed = placed.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.col("shares")))

    before = Window.partitionBy("bucket").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    moved = placed.groupBy("bucket", "share").count().select(
        "bucket", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("bucket", "share").orderBy("doc_id", "start")
    numbered = placed.withColumn("row", F.row_number().over(within) - 1).join(moved, ["bucket", "share"])
    return numbered.select(
        "doc_id", "start", "n_tokens", "bucket", F.floor((F.col("row") + F.col("before")) / F.col("per_batch")).alias("batch")
    )
