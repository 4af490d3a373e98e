"""Session-level helpers: where durable intermediate data goes, and jobs side by side."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); it must be
    a location every executor can reach, so it is never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for this run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def at_once(spark: SparkSession, do: Callable, cases: Iterable, parallelism: int = 4) -> list:
    """What ``do`` returns for each case, with so many Spark jobs side by side."""
    with ThreadPool(parallelism) as pool:
        return pool.map(inheritable_thread_target(spark)(do), list(cases), chunksize=1)
