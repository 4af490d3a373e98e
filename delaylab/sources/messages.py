"""Message log source and sink: a Kafka topic, or a folder with the same columns.

Kafka needs the ``spark-sql-kafka`` connector on the classpath; the folder form
(Parquet files with Kafka's source columns) works everywhere and is what batch
replays and tests use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.schema import MESSAGE_SCHEMA

#: Bytes in a row group of a message file. Messages hold hundreds of records each and shrink much in files, while readers
#: take up to 4,096 messages of a group at a time, whole. So larger groups could fill a reader's memory.
ROW_GROUP = {"parquet.block.size": 4 << 20}


def read_messages(spark: SparkSession, source: str | dict, stream: bool = False,
                  starting: str = "earliest", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a message log as a table or a stream.

    ``source`` is either a folder (or file) of Parquet message rows, or a dict of Kafka
    options such as ``{"kafka.bootstrap.servers": ..., "subscribe": "flight-records"}``.
    """
    if isinstance(source, dict):
        reader = spark.readStream if stream else spark.read
        opts = dict(source)
        opts.setdefault("startingOffsets", starting)
        return reader.format("kafka").options(**opts).load()
    if not stream:
        return spark.read.parquet(source)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_messages(messages: DataFrame, target: str | dict, topic: str = "flight-records", partitions: int = 1) -> None:
    """Publish the values of ``messages`` without a key, in the order of ``offset``, which counts from 0.

    To Kafka they are written with the connector, which deals them out, numbers and stamps them itself and
    fails the job on a failed send rather than skipping it. A folder becomes a log of ``partitions``
    partitions, dealt in turn, so each has its own offsets without gaps and the messages' own ``timestamp``.
    Messages that are in the folder already are left out, so a publisher that stopped can publish all again.
    """
    value, no_key = F.col("value").cast("binary").alias("value"), F.lit(None).cast("binary").alias("key")
    if isinstance(target, dict):
        opts = dict(target)
        opts.setdefault("topic", topic)
        messages.orderBy("offset").select(no_key, value).write.format("kafka").options(**opts).save()
        return
    log = messages.select(
        no_key, value, F.lit(topic).alias("topic"), (F.col("offset") % partitions).cast("int").alias("partition"),
        F.floor(F.col("offset") / partitions).cast("long").alias("offset"), "timestamp", F.lit(0).alias("timestampType"),
    )
    spark = messages.sparkSession
    spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("append").parquet(target)
    there = spark.read.parquet(target).select("partition", "offset")
    log.join(there, ["partition", "offset"], "left_anti").select(*MESSAGE_SCHEMA.names).orderBy("offset").write.options(**ROW_GROUP).mode("append").parquet(target)
