"""Ranked lexical search over an inverted index that is kept in shards."""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.bytetext import texts_of
from delaylab.session import fresh_path

#: What a shard holds: bytes of text, each document counting for some more. One longer text is a shard of its own.
SHARD_BYTES, DOCUMENT_BYTES = 1 << 25, 64
#: Bytes of a text that are cut into terms at once.
PIECE = 1 << 20
#: Bytes of query text that are searched for in one pass over the index.
BLOCK_BYTES = 1 << 21
#: Documents that are looked at together before the score to beat is raised.
STRETCH = 2048

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
_TERM_BYTES = bytes(x if x >= 128 or chr(x).isalnum() else 32 for x in range(256)).lower()


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in the whole text."""
    data, found, begin = (text or "").encode().translate(_TERM_BYTES), Counter(), 0
    while begin < len(data):
        end = data.find(b" ", begin + PIECE)
        end = len(data) if end < 0 else end
        found.update(data[begin:end].split())
        begin = end
    return found


class _Shard:
    """Collects documents and gives their terms' lists."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.terms, self.counts, self.sizes = array("i"), array("i"), array("i")
        self.doc_ids: list[int | None] = []
        self.lengths = array("q")
        self.bytes = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        found = term_counts(text)
        self.terms.extend([self.numbers[x] for x in found])
        self.counts.extend(found.values())
        self.sizes.append(len(found))
        self.doc_ids.append(doc_id)
        self.lengths.append(found.total())
        self.bytes += len(text or "") + DOCUMENT_BYTES

    def lists(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The documents in one row, by ascending id, then each term with its documents' places among them."""
        order = pc.sort_indices(pa.array(self.doc_ids, pa.int64()), null_placement="at_end").to_numpy()
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        places = np.repeat(place, np.frombuffer(self.sizes, np.int32))
        terms = np.frombuffer(self.terms, np.int32)
        by_term = np.lexsort((places, terms))
        ends = np.append(0, np.cumsum(np.bincount(terms, minlength=len(self.numbers)))).astype(np.int32)
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard]), pa.nulls(1, pa.string()), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int32())),
             one([self.doc_ids[i] for i in order], pa.int64()), one(np.frombuffer(self.lengths, np.int64)[order], pa.int64())],
            _COLUMNS,
        )
        names = pa.array(self.numbers, pa.binary()).cast(pa.string())
        listed = lambda values: pa.ListArray.from_arrays(ends, values[by_term])
        nothing = pa.nulls(len(names), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(names), shard)), names, listed(places), listed(np.frombuffer(self.counts, np.int32)), nothing, nothing],
            _COLUMNS,
        )


_COLUMNS = ["shard", "term", "places", "counts", "doc_ids", "lengths"]
_INDEX = "shard long, term string, places array<int>, counts array<int>, doc_ids array<long>, lengths array<long>"


def write_index(docs: DataFrame, path: str) -> None:
    """Writes the inverted index of all texts of ``docs`` (``doc_id``, a whole number, and ``text``) to a new folder.

    Each row is a document, also if its id is null or repeated. Each task makes shards of bounded
    size from the rows it reads, so nothing is shuffled. A shard has a row without ``term`` that holds its
    documents' ids and lengths, and a row for each term with the places of its documents in that row.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                shard.add(doc_id, text.as_py())
                if shard.bytes >= SHARD_BYTES:
                    yield from shard.lists(number)
                    number, shard = number + 1, _Shard()
        if shard.doc_ids:
            yield from shard.lists(number)

    texts_of(docs).mapInArrow(indexed, _INDEX).write.parquet(path)


class Posting(NamedTuple):
    """A term's documents in a shard, by ascending place, with what one occurrence in a query adds to each."""

    places: np.ndarray
    scores: np.ndarray

    def at(self, wanted: np.ndarray) -> np.ndarray:
        """The scores at the wanted places, 0 where the term is absent. Skips over the rest of the list."""
        found = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        return np.where(self.places[found] == wanted, self.scores[found], 0)


def best_documents(postings: list[Posting], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` documents with the highest sums above 0; of equal ones the first come first.

    Short lists, together no longer than there are documents, are summed up first, term by term. From
    then on their sums act as one list with a known score for each document. Documents are visited in order:
    one whose known score and the most that the long lists can add don't reach the ``k``-th best score so far is
    skipped, and the long lists are entered only at the places of the others, those that can add most first.
    """
    postings = sorted(postings, key=lambda x: len(x.places))
    short = int(np.searchsorted(np.cumsum([len(x.places) for x in postings]), n_docs, "right"))
    sums = np.zeros(n_docs, np.int64)
    for x in postings[:short]:
        sums[x.places] += x.scores
    most = sorted(((int(x.scores.max()), i) for i, x in enumerate(postings[short:], short)), reverse=True)
    rest = [sum(x for x, _ in most[i:]) for i in range(len(most) + 1)]

    to_beat = max(1, int(np.partition(sums, -k)[-k])) if n_docs >= k else 1  # sums only grow, so k documents reach this
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for begin in range(0, n_docs, STRETCH):
        known = sums[begin : begin + STRETCH]
        at = np.flatnonzero(known + rest[0] >= to_beat)
        score, at = known[at], at + begin
        for (_, i), left in zip(most, rest[1:], strict=True):
            if not len(at):
                break
            score = score + postings[i].at(at)
            keep = score + left >= to_beat
            score, at = score[keep], at[keep]
        if len(at):
            keep = score >= to_beat
            places, scores = np.append(places, at[keep]), np.append(scores, score[keep])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            if len(best) == k:
                to_beat = max(to_beat, int(scores[-1]))
    return places, scores


def _ranking(queries: list[Counter[str]], weights: dict[str, int], n_docs: int, n_terms: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """A function from a shard's lists to its best documents for each query."""

    def ranked(lists: pa.Table) -> pa.Table:
        is_term = pc.is_valid(lists["term"])
        docs = lists.filter(pc.invert(is_term)).to_pylist()[0]
        norm = 75 + 25 * np.array(docs["lengths"], np.int64) * n_docs // n_terms
        postings = {}
        terms = lists.filter(is_term)
        for term, places, counts in zip(terms["term"].to_pylist(), terms["places"], terms["counts"], strict=True):
            places, counts = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            postings[term] = Posting(places, weights[term] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[places])))
        found = []
        for number, query in enumerate(queries):
            own = [Posting(x.places, x.scores * n) if n > 1 else x for term, n in query.items() if (x := postings.get(term))]
            if own:
                places, scores = best_documents(own, len(norm), k)
                found += [(number, docs["doc_ids"][i], score) for i, score in zip(places.tolist(), scores.tolist(), strict=True)]
        kinds = (pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds)], ["query", "doc_id", "score"])

    return ranked


def _blocks(items: DataFrame) -> Iterator[list]:
    """The items with a text, in lists of bounded size."""
    block, size = [], 0
    for item in items.where("text is not null").toLocalIterator():
        block.append(item)
        size += len(item.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(items: DataFrame, index_path: str, k: int = 20) -> DataFrame:
    """The ``k`` best documents of an index for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Takes ``item_id`` and ``text``; other columns are ignored. Each row is a query of its own, also if its id
    is null or repeated; null texts and those without terms find nothing. A document's score sums its
    terms' weights, rarer terms weighing more, each lowered for few occurrences and long documents (BM25 in whole
    numbers). Equal scores are ranked by ascending ``doc_id``, null last.

    Queries are taken in blocks, each of which reads the index once. Each shard gives at most ``k`` documents
    for a query, and these are ranked together.
    """
    spark = items.sparkSession
    index = spark.read.parquet(index_path)
    totals = index.where("term is null").select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
    n_docs, n_terms = totals[0], totals[1] or 0
    id_type = items.schema["item_id"].dataType.simpleString()
    path = fresh_path(spark, "search-results")
    none = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    none.write.parquet(f"{path}/block=0")
    for number, block in enumerate(_blocks(items.select("item_id", F.col("text").cast("string").alias("text"))), 1):
        queries = [Counter({term.decode(): n for term, n in term_counts(item.text).items()}) for item in block]
        terms = sorted(set().union(*queries))
        wanted = F.broadcast(spark.createDataFrame([(x,) for x in terms], "term string"))  # no larger than a block's texts
        lists = index.join(wanted, "term", "left_semi")
        held = lists.groupBy("term").agg(F.sum(F.size("places")).alias("n")).collect()
        weights = {x.term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x.n + 1))) for x in held}
        if not weights:
            continue
        ranking = _ranking(queries, weights, n_docs, n_terms, k)
        columns = ["shard", "term", "places", "counts", "doc_ids", "lengths"]
        found = lists.select(*columns).unionByName(index.where("term is null").select(*columns))
        best = found.groupBy("shard").applyInArrow(ranking, "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(block)], f"query int, item_id {id_type}")
        best.join(ids, "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{path}/block={number}")
    return spark.read.parquet(path).drop("block")
