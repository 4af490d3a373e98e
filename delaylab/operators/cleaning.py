"""Cleaning: drop columns that are mostly NULL, then rows that still hold a NULL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from delaylab.operators.profiling import null_profile


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) in any column, or in ``subset``."""
    return df.na.drop("any", subset=subset)


def drop_sparse(df: DataFrame, names: list[str]) -> DataFrame:
    """The table without the named columns, other columns keeping their order."""
    return df.drop(*names)


@dataclass
class Cleaning:
    """Outcome of cleaning: the cleaned table and what was removed and why."""

    table: DataFrame
    profile: list[dict]
    removed: list[str]

    def removed_shares(self) -> dict[str, float]:
        return {p["column_name"]: p["null_share"] for p in self.profile if p["dropped"]}


def clean(df: DataFrame, percent: float = 10) -> Cleaning:
    """Remove columns whose NULL share is strictly above ``percent``, then incomplete rows.

    The column decision needs the NULL profile first: one aggregate pass whose 31-row
    result is read on the driver; the cleaned table itself stays lazy.
    """
    rows = null_profile(df).collect()
    profile = []
    for r in rows:
        share = None if r["row_count"] == 0 else r["null_count"] / r["row_count"]
        profile.append(
            {
                "column_name": r["column_name"],
                "position": r["position"],
                "null_count": r["null_count"],
                "row_count": r["row_count"],
                "null_share": share,
                "dropped": share is not None and share > percent / 100.0,
            }
        )
    removed = [p["column_name"] for p in profile if p["dropped"]]
    table = drop_incomplete(drop_sparse(df, removed))
    return Cleaning(table=table, profile=profile, removed=removed)


def cleaning_audit(df: DataFrame, percent: float = 10) -> DataFrame:
    """Per column: NULLs before and after cleaning, whether it was dropped, row counts."""
    result = clean(df, percent)
    spark = df.sparkSession
    rows_after = result.table.count()
    data = [
        (
            p["column_name"], p["position"], p["null_count"], p["null_share"], p["dropped"],
            None if p["dropped"] else 0, p["row_count"], rows_after,
        )
        for p in result.profile
    ]
    return spark.createDataFrame(
        data,
        "column_name string, position int, null_before bigint, null_share double, dropped boolean, "
        "null_after bigint, rows_before bigint, rows_after bigint",
    )
