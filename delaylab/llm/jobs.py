"""Jobs over the stored corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.llm import (
    chat, contamination, hosts, line_rules, packing, pii, quality, repeats, search, simhash, token_files, tokens,
)
from delaylab.session import fresh_path
from delaylab.sources.tables import read_table

#: From this probability on a document counts as good.
GOOD = 0.7

RULES = [
    hosts.Rule("allow", "org"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
]


def _tokenizer() -> str:
    """The word tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_weights(spark: SparkSession, docs: DataFrame, folder: str):
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    return quality.train(docs, labels)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by a classifier fitted on the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_weights(spark, docs, folder))
    return scored.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def judge_page_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by rule or by its host's reputation.

    A page's url ends in the number of the document that it shows, so that document's labels
    are the page's: bad if of low quality or toxic.
    """
    shown = F.regexp_extract(F.coalesce("url", F.lit("")), r"://[^/?#]*/(?:[^?#]*/)?([0-9]{1,18})(?:\.html)?/?(?:[?#]|$)", 1)
    pages = read_table(spark, folder, "pages").select("page_id", "url", shown.try_cast("long").alias("doc_id"))
    labels = read_table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return hosts.judge_pages(pages.join(labels, "doc_id", "left"), RULES)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to Simple-8b files and reads back where each lies."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _tokenizer(), end_id=1)
    stored = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in padded batches, with the least padding for the buckets."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(tokens.with_token_counts(docs, _tokenizer(), end_ids=1))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and the item."""
    return contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def judge_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    return line_rules.judge_documents(read_table(spark, folder, "documents"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, and all spans in one string."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda x: x["kind"].isin(*kinds))
    basic = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(of(*basic)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def digest_conversations(formatted: DataFrame, template: chat.Template = chat.BRACKETS) -> DataFrame:
    """What the stored pieces of each conversation say when read back: digests of its turns and of the text
    that counts for the loss. Turns stream by in order, so a long conversation takes no more memory."""
    schema = (
        f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long, n_problems long"
    )
    names = [x.split()[0] for x in schema.split(", ")]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            kind = batch["conv_id"].type
            for turn in batch.to_pylist():
                if now is None or now["conv_id"] != turn["conv_id"]:
                    done += [now] if now else []
                    now = dict.fromkeys(names, 0) | {"conv_id": turn["conv_id"], "turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
                role, text = template.turn(turn["segments"])
                now["n_turns"] += 1
                now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                learnt = "".join(template.unescaped(x["text"]) for x in turn["segments"] if x["loss"])
                now["loss_chars"] += len(learnt)
                now["loss_sha256"].update(learnt.encode())
                now["formatted_chars"] += sum(len(x["text"]) for x in turn["segments"])
                now["n_problems"] += turn["problem"] is not None
            if done:
                yield _digests(done, names, kind)
                done = []
        if now:
            yield _digests([now], names, kind)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(digested, schema)


def _digests(conversations: list[dict], names: list[str], id_kind: pa.DataType) -> pa.RecordBatch:
    plain = lambda x: x.hexdigest() if hasattr(x, "hexdigest") else x
    kinds = [id_kind, *[pa.string() if name.endswith("sha256") else pa.int64() for name in names[1:]]]
    columns = [pa.array([plain(x[name]) for x in conversations], kind) for name, kind in zip(names, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)


def format_chats(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Formats all conversations, writes them, and reads back what each holds."""
    path = fresh_path(spark, "chat")
    chat.format_conversations(conversations).write.parquet(path)
    return digest_conversations(spark.read.parquet(path))


def rank_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    path = fresh_path(spark, "search-index")
    search.write_index(read_table(spark, folder, "documents"), path)
    return search.search(read_table(spark, folder, "benchmark"), path, k=20)
