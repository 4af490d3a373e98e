"""Benchmark passages in documents, found by the q-gram lemma and confirmed by alignment.

A string that arises from another of m characters by at most e edits shares at least
m - q + 1 - e q of its q-grams, all on diagonals (place in the document less place in the
passage) that lie within e of each other. So shared q-grams are counted in overlapping bands of
diagonals, and only bands with enough of them are aligned.

Letters and digits count; case, punctuation and white space don't, typographic ones included.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylab.llm.bytetext import RollingHash, joined, mixed, stretches, texts_of

Q = 8
#: Longer items are looked for in passages of this many bytes, each half shared with the next.
PASSAGE = 120
#: Items are also looked for in shorter parts, one from every ``STEP`` bytes on. So any run of
#: ``PART + STEP - 1`` bytes that a document copies holds a whole part.
PART, STEP = 80, 6
#: Edits allowed for each byte of a passage, and the fewest bytes that a passage can have for that.
EDIT_SHARE, LEAST = 0.08, 32
#: Characters of benchmark text that are searched for at once; more are taken in turns.
BENCHMARK_CHARS = 1 << 19

_BAND = int(PASSAGE * EDIT_SHARE) + 1
_MARKS = 22  # bits of the hash that say whether any passage holds a q-gram
_KEPT = np.zeros(256, np.uint8)  # lower-case form of what counts
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _KEPT[_low:_high] = range(_low, _high)
_KEPT[65:91] = range(97, 123)
_KEPT[128:159] += 32  # the second byte of capitals from À to Þ, and of others, becomes that of small letters
#: How the UTF-8 forms of punctuation and spaces beyond ASCII begin, and their length: Latin-1 signs, general
#: punctuation, that of East Asian scripts, and the byte order mark.
_SIGNS = [(b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe2\x81", 3), (b"\xe3\x80", 3), (b"\xef\xbb\xbf", 3)]


def letters(data: np.ndarray) -> np.ndarray:
    """Each byte of a text as it is compared, or 0 where it doesn't count."""
    kept = _KEPT[data]
    for begin, size in _SIGNS:
        at = np.flatnonzero(data[: len(data) - size + 1] == begin[0])
        for i, byte in enumerate(begin[1:], 1):
            at = at[data[at + i] == byte]
        for i in range(size):
            kept[at + i] = 0
    return kept


class Passages(NamedTuple):
    """Passages end to end, padded to ``PASSAGE`` bytes each, and their q-grams in the order of their hashes."""

    items: np.ndarray
    text: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    marks: np.ndarray


def _cuts(n: int) -> list[tuple[int, int]]:
    """Where the passages of an item of ``n`` bytes begin and end."""
    found = set()
    for size, step in ((PASSAGE, PASSAGE // 2), (PART, STEP)):
        last = max(0, n - size)
        found |= {(start, min(n, start + size)) for start in (*range(0, last, step), last)}
    return sorted(found)


def passages(item_ids: list[int], texts: list[str]) -> Passages:
    items, rows = [], []
    for item, text in zip(item_ids, texts, strict=True):
        kept = letters(np.frombuffer(text.encode(), np.uint8))
        kept = kept[kept > 0]
        for start, end in _cuts(len(kept)) if len(kept) >= LEAST else []:
            items.append(item)
            rows.append(kept[start:end])
    sizes = np.array([len(row) for row in rows], np.int64)
    padded = np.zeros((len(rows), PASSAGE), np.uint8)
    for i, row in enumerate(rows):
        padded[i, : len(row)] = row
    counts = sizes - Q + 1
    passage = np.repeat(np.arange(len(rows)), counts)
    place = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = passage * PASSAGE + place
    grams = mixed(RollingHash(padded.ravel()).between(at, at + Q))
    order = np.argsort(grams, kind="stable")
    marks = np.zeros(1 << _MARKS, bool)
    marks[grams >> np.uint64(64 - _MARKS)] = True
    return Passages(np.array(items, np.int64), padded, sizes, grams[order], passage[order], place[order], marks)


def _budget(sizes: np.ndarray) -> np.ndarray:
    return (sizes * EDIT_SHARE).astype(np.int64)


def matches(data: np.ndarray, ends: np.ndarray, known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matches in texts that lie end to end and stop at ``ends``: row, passage and edits."""
    kept = letters(data)
    counts = np.append(0, np.cumsum(kept > 0))[ends]
    gap = _BAND + 1  # so many bytes that match nothing part the texts
    text = np.insert(kept[kept > 0], np.repeat(counts, gap), 0)
    ends = counts + gap * np.arange(1, len(counts) + 1)
    grams = mixed(RollingHash(text).every(Q))
    hits = np.flatnonzero(known.marks[grams >> np.uint64(64 - _MARKS)])

    # No passage can be where fewer q-grams than the least lie within its length.
    least = known.sizes - Q + 1 - Q * _budget(known.sizes)
    near, reach = int(least.min()), PASSAGE + _BAND
    dense = np.zeros(len(hits), bool)
    if len(hits) >= near:
        first = np.flatnonzero(hits[near - 1 :] - hits[: len(hits) - near + 1] < reach)
        cover = np.bincount(first, minlength=len(hits) + 1) - np.bincount(first + near, minlength=len(hits) + 1)[: len(hits) + 1]
        dense = np.cumsum(cover)[: len(hits)] > 0
    hits = hits[dense]

    low = np.searchsorted(known.grams, grams[hits])
    counts = np.searchsorted(known.grams, grams[hits], "right") - low
    pair = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    diagonal = np.repeat(hits, counts) - known.place[pair] + PASSAGE
    band = diagonal // _BAND
    n = len(known.sizes)
    keys, shared = np.unique(np.concatenate([band, band - 1]) * n + np.tile(known.passage[pair], 2), return_counts=True)
    band, passage = np.divmod(keys[shared >= least[keys % n]], n)
    edits = _aligned(text, band * _BAND - PASSAGE, known.text[passage], known.sizes[passage])
    good = edits <= _budget(known.sizes[passage])
    middle = band[good] * _BAND - PASSAGE + _BAND + known.sizes[passage[good]] // 2
    return np.searchsorted(ends, middle, "right"), passage[good], edits[good]


def _aligned(text: np.ndarray, start: np.ndarray, passage: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The fewest edits between each passage and any stretch of text that begins and stays in
    the band of diagonals from ``start``, with as many more on either side as may be edited."""
    width = 4 * _BAND
    start = start - _BAND
    padded = np.concatenate([np.zeros(2 * PASSAGE, np.uint8), text, np.zeros(2 * PASSAGE + width, np.uint8)])
    slope = np.arange(width, dtype=np.int16)
    best = np.zeros(len(start), np.int64)
    for low in range(0, len(start), 4096):
        rows = slice(low, low + 4096)
        cost = np.zeros((len(start[rows]), width), np.int16)
        for i in range(PASSAGE):
            seen = padded[(start[rows, None] + 2 * PASSAGE + i + slope).clip(0, len(padded) - 1)]
            step = cost + (seen != passage[rows, i, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            step = np.minimum.accumulate(step - slope, axis=1) + slope
            cost = np.where(i < sizes[rows, None], step, cost)
        best[rows] = cost.min(1)
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item of which it holds a passage: ``doc_id``,
    ``item_id`` and ``edits``, the fewest of any of the longest passages found.

    A run of ``PART + STEP - 1`` letters and digits copied from an item is found wherever it
    lies in the item, as are shorter items as a whole.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Texts are
    searched whole. Null and empty texts hold nothing, and items with fewer than ``LEAST``
    letters and digits are not looked for, as chance would find them. The benchmark is read
    in turns of about ``BENCHMARK_CHARS`` characters, so what each task is sent is bounded.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    turns = -(-size // BENCHMARK_CHARS) or 1
    columns = texts_of(docs)
    found = None
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        known = passages([row.item_id for row in rows], [row.text for row in rows])
        part = columns.mapInArrow(_searching(known), "doc_id long, item_id long, size long, edits long")
        found = part if found is None else found.unionByName(part)
    best = F.min(F.struct(-F.col("size"), "edits"))
    return found.groupBy("doc_id", "item_id").agg(best["edits"].alias("edits"))


def _searching(known: Passages):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(known.items):
                continue
            docs = batch.column(0).to_numpy(zero_copy_only=False) if not batch.column(0).null_count else batch.column(0)
            data, offsets = joined(batch.column(1))
            for low, high, begin, end in stretches(offsets, 8 * PASSAGE):
                ends = np.clip(offsets[low + 1 : high + 1], begin, end) - begin
                row, passage, edits = matches(data[begin:end], ends, known)
                ids = pa.array(docs).take(pa.array(low + row))
                columns = [ids, *map(pa.array, (known.items[passage], known.sizes[passage], edits))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "size", "edits"])

    return search
