"""Removal of long byte strings that occur earlier in a corpus.

Every suffix of every text is ordered by its first ``length`` bytes only, in passes from
coarse to fine digits, and suffixes that stay equal through all passes begin a repeated
string:

1. A run of neighbouring suffixes is sampled by one short string that all of their first
   ``length`` bytes hold (the one with the smallest hash, so equal suffixes always choose
   equal ones). Runs are grouped by the hash of that string. A run alone in its group has
   no equal anywhere and is done; a run whose whole stretch of bytes equals an earlier
   one's is repeated throughout; the others go on.
2. The suffixes of the remaining runs are grouped one by one by the hash of their first
   ``length`` bytes. Each but the earliest of a group is a repeat.

Hashes have 64 bits or more; no text is compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.bytetext import SLICE_BYTES, RollingHash, joined, mixed, slices, stretches, texts_of
from delaylab.session import fresh_path

SAMPLED = 32
_RUNS = "part long, digest long, doc long, start long, n int, repeated boolean"
_PLACE_BITS = np.uint64(SLICE_BYTES.bit_length() + 1)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each document's bytes without those covered by a ``length``-byte string that also
    starts earlier: in a document with a smaller ``doc_id``, or further left in the same one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes``, ``spans`` (the removed stretches, as start and end in bytes, sorted and
    apart) and ``kept`` (the remaining bytes). Strings are judged on the input, so the
    order of removal doesn't matter, and matches never cross documents. A null text counts
    as empty and an empty one stays empty. Rows without ``doc_id`` are left out, as they
    have no place in the order; rows that repeat a ``doc_id`` with the same text don't
    count as earlier than each other.
    """
    if length < 2 * SAMPLED:
        raise ValueError(f"length must be at least {2 * SAMPLED} bytes")
    spark = docs.sparkSession
    texts = texts_of(docs).withColumnRenamed("doc_id", "doc").where("doc is not null")
    path = fresh_path(spark, "repeats")
    _grouped(texts.mapInArrow(lambda batches: _runs(batches, length), _RUNS)).write.parquet(path)
    runs = spark.read.parquet(path)

    texts = texts.repartition("doc")
    open_runs = texts.join(_by_doc(runs.where("not repeated")), "doc", "left")
    suffixes = _grouped(open_runs.mapInArrow(lambda batches: _suffixes(batches, length), _RUNS))
    repeated = runs.where("repeated").unionByName(suffixes.where("repeated"))
    return texts.join(_by_doc(repeated), "doc", "left").mapInArrow(
        lambda batches: _cut(batches, length),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _by_doc(runs: DataFrame) -> DataFrame:
    """One row per document; its runs are at most as many as its bytes."""
    return runs.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))


def _grouped(runs: DataFrame) -> DataFrame:
    """The runs that are repeated, or that share a digit with a different run."""
    ordered = runs.repartition("part").sortWithinPartitions("part", "digest", "doc", "start")
    return ordered.mapInArrow(_classified, "doc long, start long, n int, repeated boolean")


def _table(part, digest, doc, start, n) -> pa.RecordBatch:
    """Runs of one slice of texts. Repeats within it are found here, so that a string that
    is everywhere reaches its group once per slice; they travel on by document."""
    order = np.lexsort((start, doc, digest, part))
    part, digest, doc, start, n = (x[order] for x in (part, digest, doc, start, n))
    same = np.zeros(len(part), bool)
    same[1:] = (part[1:] == part[:-1]) & (digest[1:] == digest[:-1])
    same[1:] &= (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])
    part = np.where(same, mixed(doc.astype(np.uint64) + start.astype(np.uint64)), part)
    columns = [part.view(np.int64), digest.view(np.int64), doc, start, n.astype(np.int32), same]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "digest", "doc", "start", "n", "repeated"])


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = joined(batch.column(1))
        for low, high, begin, end in stretches(offsets, length - 1):
            if end - begin < length:
                continue
            sums = RollingHash(data[begin:end])
            short = sums.every(SAMPLED)
            place = _smallest(short, length - SAMPLED + 1)
            at = np.arange(begin, begin + len(place))
            row = np.searchsorted(offsets, at, "right") - 1
            whole = at + length <= offsets[row + 1]
            first = np.ones(len(place), bool)
            first[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
            starts = np.flatnonzero(first)
            n = np.add.reduceat(whole.astype(np.int64), starts)
            starts, n = starts[n > 0], n[n > 0]
            yield _table(
                short[place[starts]], sums.between(starts, starts + n - 1 + length),
                docs[row[starts]], begin + starts - offsets[row[starts]], n,
            )


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each full window of ``width`` hashes, the place of its smallest, the first of equals."""
    low = mixed(hashes) >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    low = np.minimum(low[: len(low) - rest], low[rest:])
    return (low & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column("doc").to_numpy(zero_copy_only=False)
        data, offsets = joined(batch.column("text"))
        row, start, n = _listed(batch)
        for low, high in slices(offsets):
            for a, b in _pieces(row, low, high):
                if a == b:
                    continue
                at = np.repeat(offsets[row[a:b]] + start[a:b] - np.cumsum(n[a:b]) + n[a:b], n[a:b]) + np.arange(n[a:b].sum())
                begin, end = int(at.min()), int(at.max()) + length
                sums, of = RollingHash(data[begin:end]), np.repeat(row[a:b], n[a:b])
                hashes = sums.between(at - begin, at - begin + length)
                yield _table(hashes, np.zeros_like(hashes), docs[of], at - offsets[of], np.ones(len(at), np.int64))


def _pieces(row: np.ndarray, low: int, high: int, most: int = 1 << 15) -> Iterator[tuple[int, int]]:
    a, b = np.searchsorted(row, (low, high))
    for i in range(int(a), int(b), most):
        yield i, min(int(b), i + most)


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs in a batch's list columns: row, start and count, sorted by place."""
    lists = batch.column("starts")
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    n = batch.column("counts").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.lexsort((start, row))
    return row[order], start[order], n[order]


def _classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads runs in the order of their digits, then place, across batches.

    The last run that was the first of its kind waits for the next batch, which may hold
    a different run with the same first digit.
    """
    held = None
    for batch in batches:
        rows = [x.to_numpy(zero_copy_only=False) for x in batch.columns]
        known = rows[5]
        yield _found(*(x[known] for x in rows[2:5]), True)
        rows = [x[~known] for x in rows[:5]] + [np.zeros(int((~known).sum()), bool)]
        if held is not None:
            rows = [np.concatenate([h, x]) for h, x in zip(held, rows, strict=True)]
        part, digest, doc, start, n, shared = rows
        if not len(part):
            continue
        alike = np.zeros(len(part), bool)
        alike[1:] = (part[1:] == part[:-1]) & (digest[1:] == digest[:-1])
        firsts = np.flatnonzero(~alike)
        leader = firsts[np.cumsum(~alike) - 1]
        repeated = alike & ((doc != doc[leader]) | (start != start[leader]))
        yield _found(doc[repeated], start[repeated], n[repeated], True)
        meets = part[firsts[1:]] == part[firsts[:-1]]
        shared[firsts[1:]] |= meets
        shared[firsts[:-1]] |= meets
        ready = firsts[:-1][shared[firsts[:-1]]]
        yield _found(doc[ready], start[ready], n[ready], False)
        held = [x[firsts[-1:]] for x in (part, digest, doc, start, n, shared)]
    if held is not None and held[5][0]:
        yield _found(*held[2:5], False)


def _found(doc, start, n, repeated: bool) -> pa.RecordBatch:
    columns = [doc.astype(np.int64), start.astype(np.int64), n.astype(np.int32), np.full(len(doc), repeated)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc", "start", "n", "repeated"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = joined(batch.column("text"))
        row, start, n = _listed(batch)
        begin = offsets[row] + start
        end = begin + n - 1 + length
        reach = np.maximum.accumulate(end) if len(end) else end
        apart = np.ones(len(begin), bool)
        apart[1:] = (begin[1:] > reach[:-1]) | (row[1:] != row[:-1])
        opens = np.flatnonzero(apart)
        begin, row = begin[opens], row[opens]
        end = reach[np.append(opens[1:], len(reach)) - 1] if len(opens) else end
        kept, spans = [], np.searchsorted(row, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            a, b = spans[i], spans[i + 1]
            edges = [offsets[i], *np.stack([begin[a:b], end[a:b]], 1).ravel(), offsets[i + 1]]
            kept.append(b"".join(data[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2], strict=True)))
        pairs = pa.StructArray.from_arrays([pa.array(begin - offsets[row]), pa.array(end - offsets[row])], ["start", "end"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(spans.astype(np.int32)), pairs), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )
