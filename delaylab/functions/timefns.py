"""Event-time expressions over epoch seconds; independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(epoch_seconds: Column) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(epoch_seconds)


def utc_clock(epoch_seconds: Column) -> Column:
    """UTC clock time of epoch seconds as 'HH:mm:ss'."""
    s = F.pmod(epoch_seconds, F.lit(86400))
    return F.when(epoch_seconds.isNotNull(), F.format_string(
        "%02d:%02d:%02d",
        (s / 3600).cast("int"),
        (F.pmod(s, F.lit(3600)) / 60).cast("int"),
        F.pmod(s, F.lit(60)).cast("int"),
    ))


def next_boundary(epoch_seconds: Column, seconds: int = 120) -> Column:
    """First instant strictly after the time that is a whole multiple of ``seconds``."""
    return F.timestamp_seconds((F.floor(epoch_seconds / F.lit(seconds)) + 1) * F.lit(seconds))
