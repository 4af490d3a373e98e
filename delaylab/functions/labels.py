"""Label and derived-category expressions.

NULL in gives NULL out, so on cleaned data (no NULLs) the labels are total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_label(delay: Column, threshold: int = 0) -> Column:
    """1 when the delay is strictly above ``threshold``, else 0."""
    return F.when(delay.isNull(), F.lit(None).cast("int")).otherwise(
        (delay > F.lit(threshold)).cast("int")
    )


def band_label(delay: Column, early: int = 5, late: int = 20) -> Column:
    """0 below ``early``, 2 above ``late``, else 1; both bounds belong to class 1."""
    return (
        F.when(delay < F.lit(early), F.lit(0))
        .when(delay > F.lit(late), F.lit(2))
        .when(delay.isNotNull(), F.lit(1))
    )


def season(month: Column) -> Column:
    """Spring for months 3-5, Summer 6-8, Autumn 9-11, otherwise Winter."""
    return (
        F.when(month.between(3, 5), F.lit("Spring"))
        .when(month.between(6, 8), F.lit("Summer"))
        .when(month.between(9, 11), F.lit("Autumn"))
        .when(month.isNotNull(), F.lit("Winter"))
    )


def correct_flag(label: Column, prediction: Column) -> Column:
    """1 when the prediction equals the label, else 0."""
    return F.when(label == prediction, F.lit(1)).otherwise(F.lit(0))


def add_labels(df, arrival: str = "ARRIVAL_DELAY", departure: str = "DEPARTURE_DELAY"):
    """The six delay labels used by the reports and the classifiers."""
    a, d = F.col(arrival), F.col(departure)
    return df.withColumns(
        {
            "binaryArrDelay": binary_label(a),
            "binaryDeptDelay": binary_label(d),
            "multiClassArrDelay": band_label(a, 5, 20),
            "multiClassDeptDelay": band_label(d, 5, 20),
            "multiClassArrDelay_1": band_label(a, -10, 10),
            "multiClassDeptDelay_1": band_label(d, -10, 10),
        }
    )
