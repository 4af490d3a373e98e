"""Column layout of the flight tables.

Flight-specific names live here so that operators can take column names as
arguments and stay generic.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 flight columns in table (and CSV header) order, with their types.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("YEAR", "int"),
    ("MONTH", "int"),
    ("DAY", "int"),
    ("DAY_OF_WEEK", "int"),
    ("AIRLINE", "string"),
    ("FLIGHT_NUMBER", "int"),
    ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"),
    ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "int"),
    ("DEPARTURE_TIME", "int"),
    ("DEPARTURE_DELAY", "int"),
    ("TAXI_OUT", "int"),
    ("WHEELS_OFF", "int"),
    ("SCHEDULED_TIME", "int"),
    ("ELAPSED_TIME", "int"),
    ("AIR_TIME", "int"),
    ("DISTANCE", "int"),
    ("WHEELS_ON", "int"),
    ("TAXI_IN", "int"),
    ("SCHEDULED_ARRIVAL", "int"),
    ("ARRIVAL_TIME", "int"),
    ("ARRIVAL_DELAY", "int"),
    ("DIVERTED", "int"),
    ("CANCELLED", "int"),
    ("CANCELLATION_REASON", "string"),
    ("AIR_SYSTEM_DELAY", "int"),
    ("SECURITY_DELAY", "int"),
    ("AIRLINE_DELAY", "int"),
    ("LATE_AIRCRAFT_DELAY", "int"),
    ("WEATHER_DELAY", "int"),
]

FLIGHT_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]
FLIGHT_TYPES: dict[str, str] = dict(FLIGHT_COLUMNS)
INT_COLUMNS: list[str] = [n for n, t in FLIGHT_COLUMNS if t == "int"]

# The shard header: the column names joined by commas.
FLIGHT_HEADER: str = ",".join(FLIGHT_NAMES)

_SPARK_TYPES = {"int": T.IntegerType(), "string": T.StringType()}

FLIGHT_SCHEMA = T.StructType(
    [T.StructField(n, _SPARK_TYPES[t], True) for n, t in FLIGHT_COLUMNS]
)

# Integer columns that carry categories rather than measures.
CATEGORICAL_INTS: list[str] = [
    "YEAR", "MONTH", "DAY", "DAY_OF_WEEK", "FLIGHT_NUMBER", "DIVERTED", "CANCELLED",
]
# Integer columns that carry measures (summaries and histograms use these).
NUMERIC_MEASURES: list[str] = [c for c in INT_COLUMNS if c not in CATEGORICAL_INTS]

# Model inputs of the offline delay classifiers.
MODEL_CATEGORICAL: list[str] = [
    "MONTH", "SEASON", "DAY", "DAY_OF_WEEK", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
]
MODEL_NUMERIC: list[str] = [
    "DEPARTURE_TIME", "TAXI_OUT", "WHEELS_OFF", "ELAPSED_TIME", "TAXI_IN",
    "SCHEDULED_ARRIVAL", "ARRIVAL_TIME",
]
# The streaming model uses the same inputs without the derived season.
STREAM_CATEGORICAL: list[str] = [c for c in MODEL_CATEGORICAL if c != "SEASON"]
STREAM_NUMERIC: list[str] = list(MODEL_NUMERIC)

# Columns of the split key: a row's side of the train/test split depends only on these.
SPLIT_KEY_COLUMNS: list[str] = [
    "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE",
]
SPLIT_SALT: str = "2021"

# Columns of the correlation screen.
SCREEN_NUMERIC: list[str] = [
    "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "DEPARTURE_DELAY", "TAXI_OUT", "WHEELS_OFF",
    "SCHEDULED_TIME", "ELAPSED_TIME", "AIR_TIME", "DISTANCE", "WHEELS_ON", "TAXI_IN",
    "SCHEDULED_ARRIVAL", "ARRIVAL_TIME", "YEAR", "DIVERTED", "CANCELLED",
]
SCREEN_CATEGORICAL: list[str] = [
    "MONTH", "DAY", "DAY_OF_WEEK", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT",
]

# Order in which the message replay numbers each weekday's rows (the rest follow in table order).
REPLAY_ORDER: list[str] = [
    "MONTH", "DAY", "SCHEDULED_DEPARTURE", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT",
    "DESTINATION_AIRPORT",
]

# Message record: every flight field travels as a JSON string, plus epoch seconds `ts`.
RECORD_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in FLIGHT_NAMES]
    + [T.StructField("ts", T.LongType(), True)]
)

# Columns of a message log as a broker source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

WEEKDAY_KEYS: list[str] = ["1", "2", "3", "4", "5", "6", "7"]
