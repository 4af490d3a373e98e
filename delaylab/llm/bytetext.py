"""Vectorised work on whole text columns as arrays of UTF-8 bytes, inside one task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes handled at once; each array over them then takes 8 MB.
SLICE_BYTES = 1 << 20

#: Bytes that Spark hands to a Python task at once, beyond which it begins a new batch.
BATCH_BYTES = 1 << 22


def bound_batches(spark: SparkSession) -> None:
    """Limits Arrow batches by bytes, as rows alone don't bound them: texts can be long.

    The setting is the session's and stays, since queries run after they are made.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` (string) of each row, in batches of bounded size."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column end to end as bytes, and where each begins, plus the end.

    A null text counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows with at most ``limit`` bytes together, or one longer row."""
    low = 0
    while low < len(offsets) - 1:
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = max(low + 1, high)
        yield low, high
        low = high


def stretches(offsets: np.ndarray, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """Rows ``low`` to ``high`` as in ``slices``, and the bytes to look at together. A row too
    long for one slice comes in several stretches that share ``overlap`` bytes."""
    for low, high in slices(offsets):
        begin, end = int(offsets[low]), int(offsets[high])
        while end - begin > SLICE_BYTES:
            yield low, high, begin, begin + SLICE_BYTES
            begin += SLICE_BYTES - overlap
        yield low, high, begin, end


@lru_cache(maxsize=1)
def _powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class RollingHash:
    """64-bit polynomial hashes of any stretches of one array of bytes or code points.

    Equal stretches have equal hashes wherever they lie; each hash takes constant time.
    """

    BASE = 0x9E3779B97F4A7C15
    SPREAD = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)

    def __init__(self, values: np.ndarray):
        usual = SLICE_BYTES + SLICE_BYTES // 4
        up, self._down = _powers(usual if len(values) < usual else 1 << len(values).bit_length(), self.BASE)
        if values.dtype == np.uint8:
            spread = self.SPREAD[values]
        else:
            spread = mixed(values.astype(np.uint64) + np.uint64(1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(spread * up[: len(values)], out=self._sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of the stretch of ``length`` values from each position that has one."""
        n = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:n]) * self._down[:n]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their bits stirred, so that any of the bits can serve as an order."""
    out = hashes ^ (hashes >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out
