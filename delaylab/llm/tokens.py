"""Token ids of whole text columns, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from delaylab.llm.bytetext import RollingHash, bound_batches, joined, slices

#: Places for different words whose ids one process remembers.
PLACES = 1 << 20
#: Ids that it remembers; beyond them it starts anew.
REMEMBERED_IDS = 1 << 22
#: Bytes of text that it encodes at once.
ENCODED_BYTES = 1 << 19
#: Lower-case words of letters that a tokenizer's normaliser leaves as they are.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_MARK = np.isin(np.arange(256), list(b".,"))
_LETTER = np.isin(np.arange(256), list(range(97, 123)))
_LATIN = np.isin(np.arange(256), [x for x in range(0x9F, 0xC0) if x != 0xB7])  # after a byte 0xC3: a letter from ß to ÿ


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    return Encoder(path)


class Encoder:
    """Encodes texts without adding special tokens.

    A tokenizer that drops white space and never looks past it gives each word the same
    ids wherever it stands. Then only words that the process has forgotten or not yet met
    go through the library, and the others are looked up by a 64-bit hash. Other
    tokenizers encode each text as a whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._by_word = _parts_at_space(path)
        if not self._by_word:
            return
        self._letters = Tokenizer(self._tokenizer.model)  # without the steps that plain words don't need
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has. Null texts have none."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        if self._by_word:
            data, offsets = joined(texts)
            for low, high in slices(offsets, ENCODED_BYTES):
                found, n = self._words(data[offsets[low] : offsets[high]], offsets[low:high] - offsets[low])
                ids.append(found)
                counts.append(n)
        else:
            for text in texts:
                ids.append(np.array(self._tokenizer.encode(text.as_py() or "", add_special_tokens=False).ids, np.int32))
                counts.append(np.array([len(ids[-1])]))
        return np.concatenate(ids), np.concatenate(counts)

    def _forget(self, needed: int = 0) -> None:
        self._hashes = np.zeros(PLACES, np.uint64)
        self._begins, self._sizes = np.zeros(PLACES, np.int32), np.zeros(PLACES, np.int32)
        marks = [self._tokenizer.encode(x, add_special_tokens=False).ids for x in (".", ",")]
        self._ids, self._used = np.zeros(max(REMEMBERED_IDS, needed), np.int32), sum(map(len, marks))
        self._ids[: self._used] = sum(marks, [])
        self._mark_begins, self._mark_sizes = np.array([0, len(marks[0])], np.int32), np.array([*map(len, marks)], np.int32)

    def _words(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``rows`` has the place where each text begins."""
        if b"<|" not in data.tobytes():  # names of special tokens heed case
            data = _LOWER[data]
        inside, edge = np.append(~_SPACE[data], False), np.zeros(len(data) + 1, bool)
        edge[rows] = edge[-1] = True
        starts = np.flatnonzero(inside & (edge | np.append(True, ~inside[:-1])))
        ends = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
        last, before, third = (data[np.maximum(ends - i, 0)] for i in (1, 2, 3))
        letter = _LETTER[before] & (ends - starts > 1) | (third == 0xC3) & _LATIN[before] & (ends - starts > 2)
        marked = _MARK[last] & letter
        begins, sizes = self._found(data, starts, ends - marked)

        place = np.arange(len(starts)) + np.cumsum(marked) - marked  # a mark is a word of its own behind its word
        all_begins, all_sizes = np.zeros((2, len(starts) + marked.sum()), np.int64)
        all_begins[place], all_sizes[place] = begins, sizes
        comma = (last[marked] == ord(",")).astype(int)
        all_begins[place[marked] + 1], all_sizes[place[marked] + 1] = self._mark_begins[comma], self._mark_sizes[comma]
        total = np.append(0, np.cumsum(all_sizes))
        ids = self._ids[np.repeat(all_begins - total[:-1], all_sizes) + np.arange(total[-1])]
        first = np.append(place, len(all_sizes))[np.searchsorted(starts, np.append(rows, len(data)))]
        return ids, np.diff(total[first])

    def _found(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = RollingHash(data).between(starts, ends)
        place = (hashes >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int64)
        new = np.flatnonzero(self._hashes[place] != hashes)
        begins, sizes = self._begins[place], self._sizes[place]
        if len(new):
            _, one, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            text, one = data.tobytes(), new[one]
            words = [text[a:b].decode() for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
            found, n = self._encoded(words)
            if self._used + len(found) > len(self._ids):
                self._forget(2 * len(found))
                return self._found(data, starts, ends)
            self._ids[self._used : self._used + len(found)] = found
            at = self._used + np.cumsum(n) - n
            self._used += len(found)
            self._hashes[place[one]], self._begins[place[one]], self._sizes[place[one]] = hashes[one], at, n
            begins[new], sizes[new] = at[back], n[back]
        return begins, sizes

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.array([_PLAIN.fullmatch(word) is not None for word in words])
        letters = [word for word, x in zip(words, plain, strict=True) if x]
        lines = [" ".join(letters[i : i + 1000]) for i in range(0, len(letters), 1000)]
        found = [self._letters.encode(x, add_special_tokens=False).ids for x in lines]  # one by one: each takes much memory
        ids = np.concatenate([np.array(x, np.int32) for x in [[], *found]])
        n = np.zeros(len(words), np.int64)
        n[plain] = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        if plain.all():
            return ids, n
        rest = [self._tokenizer.encode(word, add_special_tokens=False).ids for word, x in zip(words, plain, strict=True) if not x]
        n[~plain] = [len(x) for x in rest]
        out, at = np.zeros(n.sum(), np.int32), np.repeat(plain, n)
        out[at], out[~at] = ids, np.concatenate([np.array(x, np.int32) for x in rest])
        return out, n


def _parts_at_space(path: str) -> bool:
    """Whether a tokenizer encodes words parted by white space independently.

    So it is if it ends words with a mark of their own, lower-cases, and first of all
    drops whatever its word pattern doesn't match, white space included.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    steps = lambda x, name: x.get(name, [x]) if x else []
    first = next(iter(steps(parts["pre_tokenizer"], "pretokenizers")), {})
    drops = first.get("type") == "Split" and first.get("invert") and first.get("behavior") == "Removed"
    normal = [x["type"] for x in steps(parts["normalizer"], "normalizers")]
    return bool(drops and normal == ["NFC", "Replace", "Lowercase"] and parts["model"].get("end_of_word_suffix") == "</w>")


def with_token_counts(docs: DataFrame, tokenizer: str, end_ids: int = 0) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole ``text`` by a tokenizer file, without
    special ones but for ``end_ids`` that are to end each document. All rows and other columns
    stay; a null text has no tokens of its own."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(encoder(tokenizer).encode(texts)[1] + end_ids)

    bound_batches(docs.sparkSession)
    once = F.arrow_udf(count, "long").asNondeterministic()  # else filters on the count would count again
    return docs.withColumn("n_tokens", once(F.col("text").cast("string")))
