"""Decoding and encoding of flight-record messages.

A message value is UTF-8 JSON in one of two envelopes:

* keyed: an object from weekday key ("1".."7") to an array of records;
* flat: an array of records.

A record carries the flight columns as JSON strings and ``ts``, event time in
epoch seconds. Members and elements are read as variants, each of a type of its own, so
an odd part loses no neighbour; what isn't an object is no record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylab.functions.parsing import lenient_int
from delaylab.functions.timefns import event_time
from delaylab.schema import FLIGHT_NAMES, FLIGHT_TYPES, RECORD_SCHEMA

KEYED_TYPE, FLAT_TYPE = "map<string, variant>", "array<variant>"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def value_text(value: Column) -> Column:
    """A binary message value as UTF-8 text."""
    return value.cast("string")


def _begins(text: Column, bracket: str) -> Column:
    """Whether the first character that isn't JSON white space is ``bracket``."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)


def whole_json(text: Column, kind: str) -> Column:
    """``text`` read as JSON of a type, NULL unless all of it is one valid JSON value of that type.

    ``from_json`` stops behind the first value. So the text is read as the first member of an
    object, and counts only if the member behind it, the text's own hash, is reached too.
    """
    mark = F.xxhash64(text)
    inside = F.concat(F.lit('{"value":'), text, F.lit(',"mark":'), mark.cast("string"), F.lit("}"))
    parsed = F.from_json(inside, f"value {kind}, mark bigint", STRICT)
    return F.try_element_at(F.filter(F.array(parsed), lambda x: x["mark"] == mark), F.lit(1))["value"]


def keyed_envelope(text: Column) -> Column:
    """Members of a keyed envelope in document order, NULL when the text is not a JSON object."""
    return F.when(_begins(text, "{"), whole_json(text, KEYED_TYPE))


def flat_envelope(text: Column) -> Column:
    """Elements of a flat envelope, NULL unless the text is a JSON array."""
    return F.when(_begins(text, "["), whole_json(text, FLAT_TYPE))


def elements(member: Column) -> Column:
    """The elements of a member, NULL unless it is an array."""
    return F.try_variant_get(member, "$", FLAT_TYPE)


def record_of(element: Column) -> Column:
    """The record in an element, NULL if the element is no object."""
    return F.try_variant_get(element, "$", RECORD_SCHEMA.simpleString())


def message_kind(keyed: Column, flat: Column) -> Column:
    """'keyed', 'flat' or 'invalid' for a message given its two parses."""
    return (
        F.when(keyed.isNotNull(), F.lit("keyed"))
        .when(flat.isNotNull(), F.lit("flat"))
        .otherwise(F.lit("invalid"))
    )


def undecodable(value: Column) -> Column:
    """How many messages are neither envelope, as an aggregate."""
    text = value_text(value)
    return F.count_if(keyed_envelope(text).isNull() & flat_envelope(text).isNull())


def keyed_records(keyed: Column) -> Column:
    """Array of (envelope_key, record) in document order of members, then array order."""
    in_member = lambda e: F.transform(
        elements(e["value"]), lambda x: F.struct(e["key"].alias("envelope_key"), record_of(x).alias("record"))
    )
    members = F.filter(F.transform(F.map_entries(keyed), in_member), lambda x: x.isNotNull())
    return F.filter(F.flatten(members), lambda x: x["record"].isNotNull())


def typed_record_columns(record: Column) -> list[Column]:
    """Flight columns typed from a record's text fields, then ``ts`` and ``event_time``."""
    cols = []
    for name in FLIGHT_NAMES:
        field = record[name]
        cols.append((lenient_int(field) if FLIGHT_TYPES[name] == "int" else field).alias(name))
    cols.append(record["ts"].alias("ts"))
    cols.append(event_time(record["ts"]).alias("event_time"))
    return cols


def unpack_keyed(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per record of every keyed envelope.

    Absent keys, empty arrays, flat arrays and invalid JSON give no rows. ``keep``
    names message columns carried along (default partition and offset).
    """
    keep = keep if keep is not None else ["partition", "offset"]
    parsed = messages.select(*keep, keyed_envelope(value_text(F.col("value"))).alias("_env"))
    exploded = parsed.select(
        *keep, F.posexplode(keyed_records(F.col("_env"))).alias("record_index", "_r")
    )
    return exploded.select(
        *keep,
        F.col("record_index").cast("int").alias("record_index"),
        F.col("_r.envelope_key").alias("envelope_key"),
        *typed_record_columns(F.col("_r.record")),
    )


def unpack_flat(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per record of every flat (JSON array) message."""
    keep = keep if keep is not None else ["partition", "offset"]
    parsed = messages.select(*keep, flat_envelope(value_text(F.col("value"))).alias("_arr"))
    exploded = parsed.select(*keep, F.posexplode("_arr").alias("record_index", "_e"))
    exploded = exploded.select(*keep, "record_index", record_of(F.col("_e")).alias("_r"))
    return exploded.where(F.col("_r").isNotNull()).select(
        *keep,
        F.col("record_index").cast("int").alias("record_index"),
        *typed_record_columns(F.col("_r")),
    )


def _unpack_each(messages: DataFrame, keep: list[str], read: Callable[[Column], Column]) -> DataFrame:
    """One row per element of either envelope, with what ``read`` makes of it as ``_r.element``."""
    text = value_text(F.col("value"))
    parsed = messages.select(*keep, keyed_envelope(text).alias("_env"), flat_envelope(text).alias("_arr"))
    pair = lambda key, element: F.struct(key.alias("envelope_key"), read(element).alias("element"))
    members = F.transform(F.map_entries("_env"), lambda e: F.transform(elements(e["value"]), lambda x: pair(e["key"], x)))
    keyed = F.flatten(F.filter(members, lambda x: x.isNotNull()))
    flat = F.transform("_arr", lambda x: pair(F.lit(None).cast("string"), x))
    found = parsed.select(*keep, F.posexplode(F.coalesce(keyed, flat)).alias("record_index", "_r"))
    return found.withColumn("record_index", F.col("record_index").cast("int"))


def unpack_elements(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per object in either envelope: ``record_index``, ``envelope_key`` (NULL in a flat
    array) and ``element``, the object as a variant with whatever fields it has."""
    keep = keep if keep is not None else ["partition", "offset"]
    is_object = F.try_variant_get("_r.element", "$", KEYED_TYPE).isNotNull()
    return _unpack_each(messages, keep, lambda x: x).where(is_object).select(*keep, "record_index", "_r.*")


def unpack_all(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per record of either envelope; ``envelope_key`` is NULL in a flat array.

    Records are read before they become rows, so that conditions on their columns don't read them again.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    found = _unpack_each(messages, keep, record_of).where("_r.element is not null")
    return found.select(*keep, "record_index", "_r.envelope_key", *typed_record_columns(F.col("_r.element")))


def size_or_zero(arr: Column) -> Column:
    """Array length, 0 for a NULL array (whatever the legacy size-of-NULL setting)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def key_counts(keyed: Column, keys: list[str]) -> list[Column]:
    """Per key, the length of its member array in a keyed envelope, else 0."""
    size = lambda key: size_or_zero(elements(F.try_element_at(keyed, F.lit(key))))
    return [size(key).cast("long").alias(f"k{key}") for key in keys]


def record_as_strings(row: Column, names: list[str]) -> Column:
    """A flight row, given as a struct, as a wire record: every field as a string, NULL as '', plus ``ts``."""
    fields = [F.coalesce(row[n].cast("string"), F.lit("")).alias(n) for n in names]
    return F.struct(*fields, row["ts"].cast("long").alias("ts"))
