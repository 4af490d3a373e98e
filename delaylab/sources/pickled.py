"""Hand-off of a table between jobs as a pickled record file.

Unpickling runs code embedded in the file, so only read files written by a trusted
earlier job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_pickled(df: DataFrame, path: str) -> None:
    """Write a table's rows as a pickled record file (one part per partition)."""
    df.rdd.map(tuple).saveAsPickleFile(path)


def scan_pickled(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a pickled record file as a table with the given schema.

    The records stay distributed: each partition is unpickled on the executors.
    """
    return spark.createDataFrame(spark.sparkContext.pickleFile(path), schema)
