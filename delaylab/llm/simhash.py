"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A BK-tree keys the children of a node by their Hamming distance to it. A search that looks
for fingerprints within ``radius`` of one at distance d from the node needs to follow only
the edges from d - ``radius`` to d + ``radius``.

One tree over all fingerprints would not fit one machine, and most of it would be searched.
So the 64 bits are cut into ``radius`` + 2 blocks: fingerprints that differ in ``radius``
bits or fewer agree in two whole blocks at least. Each pair of blocks and its bits names a
shard with a small tree of its own, and each fingerprint is sent to the shards of its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.bytetext import texts_of
from delaylab.llm.components import connected_components
from delaylab.session import fresh_path

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``fingerprint`` (a signed long) of each text.

    A-Z are lower-cased; words are parted by ASCII white space; every run of ``shingle``
    words counts, repeats included, and a shorter text counts as one run. A bit is set if
    it is set in over half the runs' hashes. Null, empty and blank texts have fingerprint 0.
    """
    columns = texts_of(docs)
    return columns.mapInArrow(lambda batches: _hashed(batches, shingle), "doc_id long, fingerprint long")


def _hashed(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((_simhash(x.as_py(), shingle) for x in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def _simhash(text: str | None, shingle: int, at_once: int = 1 << 16) -> int:
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    runs = max(1, len(words) - shingle + 1)
    starts, ends = starts[:runs].tolist(), (ends[-runs:] - 1).tolist()
    digest, bits = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, runs, at_once):
        hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts[i : i + at_once], ends[i : i + at_once], strict=True)])
        bits += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bits > runs).tobytes())


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, shard_rows: int = 8192) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``: the smallest ``doc_id`` that is
    reachable over links between fingerprints with at most ``radius`` differing bits.

    Copies share one fingerprint and are searched once. A shard with more than
    ``shard_rows`` fingerprints is split into parts, and each two parts meet in a task of
    their own, so no task grows with a large group and no link is lost. Rows without
    ``doc_id`` keep their fingerprint and get the component of the others with it.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    distinct.write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    found = connected_components(_links(distinct, radius, shard_rows))
    joined = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    grouped = joined.join(smallest, "component").select("fingerprint", "component_id")
    whole = distinct.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return prints.join(whole, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def _masks(radius: int) -> list[int]:
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [a | b for a, b in combinations(blocks, 2)]


def _links(distinct: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """Enough links between fingerprints to connect all that have a chain of near ones."""
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    shards = F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("bits"))
        for i, mask in enumerate(_masks(radius))
    ])
    sent = distinct.select("fingerprint", F.explode(shards).alias("shard")).select("shard.*", "fingerprint")
    sizes = sent.groupBy("blocks", "bits").count().where(F.col("count") > shard_rows)
    parts = F.coalesce(F.ceil(F.col("count") / shard_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    sent = sent.join(sizes, ["blocks", "bits"], "left").withColumn("parts", parts).withColumn("own", own)
    meeting = sent.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "blocks", "bits", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fingerprint"
    )
    keys = ["blocks", "bits", "one", "two"]
    return (
        meeting.repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: _searched(batches, radius), "a long, b long").distinct()
    )


def _searched(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each shard; one that goes on in the next batch waits for it."""
    held: list[np.ndarray] = []
    for batch in batches:
        columns = [x.to_numpy(zero_copy_only=False).astype(np.int64) for x in batch.columns]
        if held:
            columns = [np.concatenate(x) for x in zip(held, columns, strict=True)]
        changes = np.any([x[1:] != x[:-1] for x in columns[:4]], axis=0)
        last = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
        held = [x[last:] for x in columns]
        if last:
            yield _linked(np.cumsum(np.append(0, changes[: last - 1])), columns[4][:last], radius)
    if held:
        yield _linked(np.zeros(len(held[4]), np.int64), held[4], radius)


def _linked(shard: np.ndarray, prints: np.ndarray, radius: int) -> pa.RecordBatch:
    crowd = np.bincount(shard)[shard] > 1
    shard, prints = np.unique(shard[crowd], return_inverse=True)[1], prints[crowd].view(np.uint64)
    root = np.arange(len(prints))
    for a, b in near_pairs(shard, prints, radius):
        root = merged(root, a, b)
    joined = np.flatnonzero(root != np.arange(len(root)))
    pairs = [pa.array(prints[x].view(np.int64)) for x in (joined, root[joined])]
    return pa.RecordBatch.from_arrays(pairs, ["a", "b"])


def merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each, after the links from ``a`` to ``b`` are added."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def near_pairs(shard: np.ndarray, prints: np.ndarray, radius: int, at_once: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the same shard within ``radius`` bits of each other, found in one BK-tree for
    each shard. ``shard`` numbers the shards from 0 in sorted order. All trees grow and are
    searched together, a level at a time, for as many rows at once as bound the memory."""
    if not len(prints):
        return
    distance = lambda a, b: np.bitwise_count(prints[a] ^ prints[b]).astype(np.int64)
    roots = np.searchsorted(shard, np.arange(shard[-1] + 1))
    parent, rows = roots[shard], np.arange(len(prints))
    rows = rows[parent != rows]
    edges, nodes = [], []
    parent = parent[rows]
    while len(rows):  # rows still to be placed below their parent: the first at each distance is its child
        edge = parent * 65 + distance(parent, rows)
        order = np.argsort(edge, kind="stable")
        edge, rows = edge[order], rows[order]
        new = np.append(True, edge[1:] != edge[:-1])
        edges.append(edge[new])
        nodes.append(rows[new])
        parent, rows = rows[new][np.cumsum(new) - 1][~new], rows[~new]
    edge = np.concatenate([*edges, np.zeros(0, np.int64)])
    order = np.argsort(edge, kind="stable")
    edge, child = edge[order], np.concatenate([*nodes, np.zeros(0, np.int64)])[order]

    reach = np.cumsum(np.bincount(shard)[shard])
    low = 0
    while low < len(prints):
        high = max(low + 1, int(np.searchsorted(reach, (reach[low - 1] if low else 0) + at_once, "right")))
        seeker = np.arange(low, high)
        node = roots[shard[seeker]]
        while len(seeker):
            apart = distance(seeker, node)
            near = (apart <= radius) & (seeker != node)
            if near.any():
                yield seeker[near], node[near]
            first = np.searchsorted(edge, node * 65 + np.maximum(apart - radius, 0))
            count = np.searchsorted(edge, node * 65 + np.minimum(apart + radius, 64), "right") - first
            seeker = np.repeat(seeker, count)
            node = child[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(seeker))]
        low = high
