"""A quality classifier: logistic regression over hashed word n-grams.

Words, numbers and runs of symbols are tokens. Single tokens and pairs of neighbours are
hashed to ``1 << BITS`` weights, and a text's score is the sparse dot product of the weights
with the shares of its n-grams. A word that stood one or two tokens before counts as one
more n-gram, the same for all words, so that repetition is seen in any language.

Training follows the regularised leader: each weight is the one that would have been best
on all rows so far, with penalties that keep most weights at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.bytetext import RollingHash, bound_batches, joined, mixed, slices, texts_of

BITS = 18
#: Bounds of the sample of labelled rows that a model is fitted on, and the models that are
#: fitted on its parts and averaged.
TRAINING_ROWS, PARTS = 16_000, 8
#: By how much the shares of n-grams are scaled; step size and penalties of the training.
SCALE, STEP, BETA, ABSOLUTE, SQUARED, PASSES = 20.0, 0.3, 1.0, 0.02, 0.1, 3

_CLASS = np.full(256, 3, np.uint8)  # symbols
_CLASS[list(b" \t\n\v\f\r")] = 0
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASS[48:58] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams' places among the weights, and the row of each. ``rows`` has where each begins and the end."""
    kind = np.append(_CLASS[data], 0)
    edge = np.zeros(len(kind), bool)
    edge[rows] = True
    starts = np.append(True, kind[1:] != kind[:-1]) | edge
    starts = np.append(np.flatnonzero(starts), len(data))
    starts, ends = starts[:-1], starts[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    tokens = mixed(RollingHash(_LOWER[data]).between(starts, ends))
    row = np.searchsorted(rows, starts, "right") - 1
    near = row[1:] == row[:-1]
    pairs = mixed(tokens[:-1] + np.uint64(3) * tokens[1:])[near]
    word, again = kind[starts] == 1, np.zeros(len(tokens), bool)
    for i in (1, 2):
        again[i:] |= word[i:] & (tokens[i:] == tokens[:-i]) & (row[i:] == row[:-i])
    hashes = np.concatenate([tokens, pairs, np.zeros(again.sum(), np.uint64)])
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([row, row[1:][near], row[again]])


def fit(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """The weights, and last the constant, after ``PASSES`` over the texts in their order."""
    data, offsets = joined(texts)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for low, high in slices(offsets):
        places, row = _features(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        order = np.argsort(row, kind="stable")
        for own in np.split(places[order], np.searchsorted(row[order], np.arange(1, high - low))):
            place, count = np.unique(own, return_counts=True)
            rows.append((np.append(place, 1 << BITS), np.append(SCALE * count / max(1, len(own)), 1.0)))
    total, squares = np.zeros((2, (1 << BITS) + 1))

    def weights(place: np.ndarray) -> np.ndarray:
        lead = total[place]
        size = np.maximum(np.abs(lead) - ABSOLUTE, 0)
        return -np.sign(lead) * size / ((BETA + np.sqrt(squares[place])) / STEP + SQUARED)

    for _ in range(PASSES):
        for (place, value), label in zip(rows, labels, strict=True):
            weight = weights(place)
            slope = (_probability(weight @ value) - label) * value
            grown = squares[place] + slope**2
            total[place] += slope - (np.sqrt(grown) - np.sqrt(squares[place])) / STEP * weight
            squares[place] = grown
    return weights(np.arange(len(total)))


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights fitted on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); the sample is drawn by a hash
    of ``doc_id``, which is the same on every run. Rows without a label or ``doc_id`` are
    not used. Without any labelled row all weights are 0 and every score is one half.
    """
    sample = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .where("doc_id is not null and quality is not null")
        .orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    )
    texts = texts_of(docs)
    chosen = texts.join(F.broadcast(sample), "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)))

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("text", "ascending")]).combine_chunks()
        text = table["text"].combine_chunks()
        text = pa.concat_arrays(text.chunks) if isinstance(text, pa.ChunkedArray) else text
        weights = fit(text, table["quality"].to_numpy())
        return pa.table({"n": pa.array([len(table)]), "weights": pa.array([weights.astype("<f4").tobytes()], pa.binary())})

    parts = (
        chosen.select("part", "text", "quality", F.xxhash64("doc_id", F.lit(2)).alias("order"))
        .groupBy("part").applyInArrow(fitted, "n long, weights binary").collect()
    )
    if not parts:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.average([np.frombuffer(x.weights, "<f4") for x in parts], axis=0, weights=[x.n for x in parts]).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the whole text is good.

    All rows and columns stay, but for an earlier ``score``. A null or empty text has no
    n-grams, and its score is that of the constant alone.
    """
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = joined(texts)
            sums = np.zeros(len(texts))
            for low, high in slices(offsets):
                place, row = _features(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                total = np.bincount(row, weights[place], high - low)
                sums[low:high] = SCALE * total / np.maximum(1, np.bincount(row, minlength=high - low))
            yield pa.array(_probability(sums + weights[-1]))

    bound_batches(docs.sparkSession)
    return docs.withColumn("score", F.arrow_udf(scored, "double")(F.col("text").cast("string")))
