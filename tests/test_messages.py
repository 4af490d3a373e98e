"""Message-log decoding, counting and replay jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from delaylab.functions import envelopes as E


def _log(spark, values):
    rows = [(None, v.encode(), "flight-records", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")


def test_an_odd_part_loses_no_neighbour(spark):
    """Made-up irregular messages: every object in a valid array is a record, and nothing else."""
    values = ['[1,{"ts":1}]', '{"1":5,"2":[{"ts":2}]}', '{"1":[null,{"ts":3}]}', '\n[{"ts":4}]', "[{'ts':5}]", '[{"ts":6}] x', '{"1":[{"ts":7']
    log = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)], "partition int, offset long, value binary")
    flat = {(r.offset, r.record_index, r.ts) for r in E.unpack_flat(log).collect()}
    keyed = {(r.offset, r.envelope_key, r.ts) for r in E.unpack_keyed(log).collect()}
    assert flat == {(0, 1, 1), (3, 0, 4)} and keyed == {(1, "2", 2), (2, "1", 3)}
    text = F.col("value").cast("string")
    kinds = log.select(E.message_kind(E.keyed_envelope(text), E.flat_envelope(text)).alias("k")).collect()
    assert [r.k for r in kinds] == ["flat", "keyed", "keyed", "flat", "invalid", "invalid", "invalid"]


#: Made-up values: each with the records that its keys 1 and 2 hold, and how many it has in all.
VALUES = [
    ('{"1":[{"YEAR":"1"}],"2":5}', 1, 0, 1),
    (' {"2":[{}, {"YEAR":"x"}],"1":[{"ts":"?"}]}\n', 1, 2, 3),
    ('{"1":"[{}]","2":[{"a":[{}]}]}', 0, 1, 1),
    ('{"1":[{"YEAR":"1"}]}{"2":[]}', 0, 0, 0),
    ('{"1":[{"YEAR":"1"}]} x }', 0, 0, 0),
    ('{"1":[{"YEAR":"1"}]', 0, 0, 0),
    ('[{"YEAR":"1"}] [{}]', 0, 0, 0),
    ('[{"YEAR":"1"},{}]', 0, 0, 2),
    ("{'1':[{}]}", 0, 0, 0),
    ("7", 0, 0, 0),
]
