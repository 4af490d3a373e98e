"""Reading the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_glob(folder: str, name: str) -> str:
    """A path pattern matching table ``name`` stored as one Parquet file or as a folder of
    part files; streaming file sources accept patterns but not single-file paths."""
    return f"{folder.rstrip('/')}/{name}.parquet{{,/*.parquet}}"
