"""Words of a corpus with their spelling variants: near words that are much more frequent."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylab.llm.bytetext import bound_batches
from delaylab.session import fresh_path

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_WORD = re.compile(f"[{LETTERS}]+")

#: Different words that a task counts before it hands them on, and characters of a text that it takes at once.
HELD_WORDS, PIECE = 200_000, 1 << 20


def plain_lower(text: str) -> str:
    """``text`` with only A-Z lower-cased."""
    return text.encode().lower().decode()


def words(text: str) -> Iterator[list[str]]:
    """The runs of letters of a text, lower-cased, in lists of bounded length if it has spaces."""
    begin = 0
    while begin < len(text):
        end = text.find(" ", begin + PIECE)
        end = len(text) if end < 0 else end
        yield _WORD.findall(plain_lower(text[begin:end]))
        begin = end


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``shortest`` letters
    that occur ``fewest`` times or more. Null texts have no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held() -> pa.RecordBatch:
            long = [(word, n) for word, n in found.items() if len(word) >= shortest]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in long], kind) for i, kind in enumerate((pa.string(), pa.int64()))], ["word", "n"])

        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                for some in words(text.as_py() or ""):
                    found.update(some)
                    if len(found) > HELD_WORDS:
                        yield held()
        yield held()

    bound_batches(docs.sparkSession)
    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def reduced(word: Column, symbols: str) -> Column:
    """``word`` with each letter replaced by one of a few symbols, chosen by the letter's hash."""
    return F.translate(word, LETTERS, "".join(symbols[zlib.crc32(x.encode()) % len(symbols)] for x in LETTERS))


def one_edit_away(word: Column, symbols: str) -> Column:
    """All strings that one inserted, deleted or replaced symbol makes of ``word``, and itself."""
    letters = F.array(*map(F.lit, symbols))
    until = lambda i: F.substring(word, F.lit(1), i)
    after = lambda i: F.substring(word, i + 1, F.length(word))
    gaps, places = F.sequence(F.lit(0), F.length(word)), F.sequence(F.lit(1), F.length(word))
    inserted = F.flatten(F.transform(gaps, lambda i: F.transform(letters, lambda x: F.concat(until(i), x, after(i)))))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(letters, lambda x: F.concat(until(i - 1), x, after(i)))))
    deleted = F.transform(places, lambda i: F.concat(until(i - 1), after(i)))
    return F.array_distinct(F.concat(inserted, replaced, deleted))  # a symbol replaced by itself gives the word


def near_words(vocabulary: DataFrame, symbols: str = "abcdef") -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter, each in both
    directions: ``word``, ``near`` and ``near_n``.

    Words that are one edit apart are at most one edit apart in reduced letters too. All edits of the
    reduced words are few, since there are few symbols, and are made once for words that look alike in
    them. Those that are reduced words themselves lead to candidates, whose real letters decide.
    More ``symbols`` mean more edits and fewer candidates.
    """
    looks = vocabulary.withColumn("look", reduced(F.col("word"), symbols))
    alike = looks.select("look").distinct()
    edits = alike.select("look", F.explode(one_edit_away(F.col("look"), symbols)).alias("near_look"))
    links = edits.join(alike.select(F.col("look").alias("near_look")), "near_look", "left_semi")
    wanted = looks.select("word", "look").join(links, "look").drop("look")
    others = looks.select(F.col("look").alias("near_look"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # with a threshold, larger distances are -1
    return wanted.join(others, "near_look").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def spelling_variants(docs: DataFrame, shortest: int = 5, fewest: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the texts with the word that it is taken to be a variant of.

    Takes ``text``; other columns are ignored. Returns ``word``, ``form`` (its most frequent near
    word, the first in code-point order if several are, provided that it is at least ``ratio`` times
    as frequent as the word; else null), ``root`` (where the forms lead in the end, the word
    itself if it has none), ``n``, ``n_near`` (how many near words it has) and ``form_n``. An empty table gives none.

    Each form is ``ratio`` times as frequent as its word, so forms make no circles, and the
    way to a root is short: each pass doubles the steps taken.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead to an end")
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "spelling")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    vocabulary = written(word_counts(docs, shortest, fewest), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near = written(near.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n")), "near")
    is_form = F.col("form_n") >= ratio * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    judged = written(judged, "forms")

    steps = written(judged.where("form is not null").select("word", F.col("form").alias("root")), "steps-1")
    most, taken = judged.agg(F.max("n")).first()[0] or 0, 1
    while fewest * ratio**taken < most:  # words with longer ways than the steps taken are possible
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        taken *= 2
        steps = written(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"steps-{taken}")
    found = judged.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
