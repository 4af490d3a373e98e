"""Token ids of a corpus in files of Simple-8b words, and the way back.

A 64-bit word holds a 4-bit selector and 60 bits of payload. The selector says how many ids
share the payload: 60 ids of 1 bit, 30 of 2 and so on to 4 ids of 15 bits. An id that needs
more than 15 bits leaves the largest 15-bit value as an escape in its place and stands in a
list beside the words, in order. Every ``BLOCK`` ids of a document begin a new word, and the
number of words before each block is stored, so that blocks can be decoded alone, and many
at once.

The files are Parquet files with one row per document, in ascending ``doc_id`` order over
all files: ``doc_id``, ``n_tokens``, ``words`` (little-endian 64-bit), ``blocks`` (words
before each block), ``escapes`` (little-endian 32-bit) and ``file`` (its place in the order).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylab.llm.bytetext import bound_batches, joined, slices, texts_of
from delaylab.llm.tokens import encoder

BLOCK = 240
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15])
COUNTS = 60 // WIDTHS
ESCAPE = (1 << 15) - 1
#: Ids that are decoded together, or those of one longer document.
IDS_AT_ONCE = 1 << 18


def pack(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simple-8b words for runs of ids (``counts`` long, end to end): all words, the number
    of words in each block, and the escaped ids. Blocks never span two runs."""
    ids = ids.astype(np.int64)
    small = np.minimum(ids, ESCAPE)
    n_blocks = -(-counts // BLOCK)
    run = np.repeat(np.arange(len(counts)), n_blocks)
    inner = np.arange(len(run)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    begin = (np.cumsum(counts) - counts)[run] + inner * BLOCK
    end = np.minimum(begin + BLOCK, np.cumsum(counts)[run])

    # The widest id that a selector's payload would cover from each place on.
    padded = np.append(small, np.zeros(COUNTS[0], np.int64))
    choice = np.full(len(small), len(WIDTHS) - 1, np.int8)
    for i in range(len(WIDTHS) - 2, -1, -1):
        large = np.append(0, np.cumsum(padded >= 1 << WIDTHS[i]))
        choice[large[COUNTS[i] : COUNTS[i] + len(small)] == large[: len(small)]] = i

    at, block = begin.copy(), np.arange(len(begin))
    starts, blocks = [], []
    while len(block):  # the next word of every unfinished block
        starts.append(at)
        blocks.append(block)
        at = at + COUNTS[choice[at]]
        left = at < end[block]
        at, block = at[left], block[left]
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    starts, blocks = np.concatenate(starts), np.concatenate(blocks)
    order = np.argsort(starts, kind="stable")
    starts, blocks = starts[order], blocks[order]

    chosen = choice[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for i in np.unique(chosen):
        own = np.flatnonzero(chosen == i)
        place = starts[own, None] + np.arange(COUNTS[i])
        values = np.where(place < end[blocks[own], None], padded[place], 0).astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(values << (np.arange(COUNTS[i]) * WIDTHS[i]).astype(np.uint64), axis=1)
    return words, np.bincount(blocks, minlength=len(begin)), ids[small == ESCAPE].astype(np.uint32)


def unpack(words: np.ndarray, blocks: np.ndarray, n: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of blocks with ``n`` ids and ``blocks`` words each."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = COUNTS[selector]
    before = np.cumsum(held) - held
    first = np.cumsum(blocks) - blocks
    block = np.repeat(np.arange(len(blocks)), blocks)
    held = np.minimum(held, n[block] - (before - before[first[block]]))  # the last word of a block may have room left
    word = np.repeat(np.arange(len(words)), held)
    slot = np.arange(len(word)) - np.repeat(np.cumsum(held) - held, held)
    width = WIDTHS[selector[word]]
    ids = (words[word] >> (slot * width).astype(np.uint64)) & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))
    ids[ids == ESCAPE] = escapes
    return ids.astype(np.uint32)


def _encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for low, high in slices(joined(whole.column(1))[1]):
            batch = whole.slice(low, high - low)
            ids, counts = encoder(path).encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            words, sizes, escapes = pack(ids, counts)
            n_blocks = -(-counts // BLOCK)
            last = np.cumsum(n_blocks)
            before = np.append(0, np.cumsum(sizes))
            escaped = np.append(0, np.cumsum(ids >= ESCAPE))[np.append(0, np.cumsum(counts))]
            offsets = before[:-1] - np.repeat(before[last - n_blocks], n_blocks)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(counts), _binary(words, before[np.append(0, last)]),
                    pa.ListArray.from_arrays(pa.array(np.append(0, last).astype(np.int32)), pa.array(offsets.astype(np.int32))),
                    _binary(escapes, escaped),
                ],
                ["doc_id", "n_tokens", "words", "blocks", "escapes"],
            )


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` cut into one binary value per row."""
    cuts = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(values))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, file_docs: int = 25_000) -> None:
    """Encodes whole texts with a tokenizer file, adds ``end_id`` to each document and
    writes them to the new folder ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty and has the end id alone. Documents that share a ``doc_id`` lie side by side, and
    those without one come first. A file holds about ``file_docs`` documents.
    """
    texts = texts_of(docs)
    files = max(1, -(-texts.count() // file_docs))
    ordered = texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, n_tokens long, words binary, blocks array<int>, escapes binary"
    encoded = ordered.mapInArrow(lambda batches: _encoded(batches, tokenizer, end_id), schema)
    encoded.withColumn("file", F.spark_partition_id()).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by ``write_token_files``: ``doc_id``, ``file``,
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    bound_batches(spark)
    return spark.read.parquet(path).mapInArrow(_decoded, "doc_id long, file int, n_tokens long, ids binary")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for low, high in slices(np.append(0, np.cumsum(whole.column("n_tokens").to_numpy())), IDS_AT_ONCE):
            batch = whole.slice(low, high - low)
            counts = batch.column("n_tokens").to_numpy()
            words = np.frombuffer(b"".join(batch.column("words").to_pylist()), "<u8")
            escapes = np.frombuffer(b"".join(batch.column("escapes").to_pylist()), "<u4")
            n_blocks = -(-counts // BLOCK)
            offsets = batch.column("blocks").flatten().to_numpy()
            sizes = pa.compute.binary_length(batch.column("words")).to_numpy() // 8
            starts = offsets + np.repeat(np.cumsum(sizes) - sizes, n_blocks)
            n = np.full(len(starts), BLOCK)
            n[np.cumsum(n_blocks) - 1] = counts - (n_blocks - 1) * BLOCK
            ids = unpack(words, np.diff(starts, append=len(words)), n, escapes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), batch.column("n_tokens"), _binary(ids, np.append(0, np.cumsum(counts)))],
                ["doc_id", "file", "n_tokens", "ids"],
            )


def with_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``: the ids of all documents before each in the files' order.

    Totals per file are summed first, so the running sums stay within one file each.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = documents.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return documents.join(offsets, "file").withColumn(
        "start", F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    ).drop("offset")
