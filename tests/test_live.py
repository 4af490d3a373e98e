"""Tables kept by streams: the same whatever the micro-batches, restarts and repeated messages."""

from __future__ import annotations

import pytest

from delaylab.functions import envelopes as E


@pytest.fixture(scope="module")
def cut_log(spark, small_dir, tmp_path_factory):
    """The log, and a folder with two files of messages from all over it."""
    log = spark.read.parquet(f"{small_dir}/flight_messages.parquet")
    folder = tmp_path_factory.mktemp("logs")
    log.where("offset % 5 < 2").repartition(2).write.parquet(f"{folder}/log")
    return log, f"{folder}/log"


def test_conditions_on_records_do_not_read_them_again(spark, small_dir):
    records = E.unpack_all(spark.read.parquet(f"{small_dir}/flight_messages.parquet"))
    reads = lambda df: df._jdf.queryExecution().optimizedPlan().toString().lower().count("variant_get")
    assert reads(records.where("YEAR is not null and MONTH is not null and DAY is not null")) == reads(records) > 0
