"""Profiling, cleaning and cleaned-table reports compared with SQL and with invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaylab.operators import profiling as Q
from delaylab.plans import profiles as P
from tests.oracle import assert_same, duck_rows

WITH_SQL = [
    "clean_flights", "label_flights", "null_counts", "sparse_columns", "table_shape",
    "distinct_column_values", "value_counts", "cancellation_missing_pattern",
    "missing_cause_delay_summary", "numeric_summary_exact", "suggest_bins_exact",
    "delay_histogram", "month_partition_sizes", "late_rate_by", "airline_month_late_rates",
    "season_late_rates", "label_class_balance", "cleaning_audit",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, sf_dir, name):
    df = getattr(P, name)(spark, sf_dir)
    assert_same(df, getattr(P, name.upper() + "_SQL"), sf_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(P, name)(spark, odd_dir)
    assert_same(df, getattr(P, name.upper() + "_SQL"), odd_dir)


def test_cleaning_leaves_25_columns_and_reports_removed(spark, sf_dir):
    out = P.clean_flights(spark, sf_dir)
    assert len(out.columns) == 25
    assert set(out.removed_columns) == {
        "CANCELLATION_REASON", "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY",
        "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
    }
    assert all(s > 0.1 for s in out.removed_columns.values())


def test_cleaning_audit_is_consistent(spark, sf_dir):
    rows = P.cleaning_audit(spark, sf_dir).collect()
    assert len(rows) == 31
    assert [r.position for r in rows] == list(range(31))
    cleaned = P.cleaned_flights(spark, sf_dir).count()
    for r in rows:
        assert r.rows_after == cleaned
        assert r.dropped == (r.null_share > 0.1)
        assert (r.null_after is None) == r.dropped


def _check_approx(rows, exact_sql, folder):
    names, exact = duck_rows(exact_sql, folder)
    return rows, {r[0]: dict(zip(names, r)) for r in exact}


def test_numeric_summary_approx_within_rank_error(spark, sf_dir):
    approx = {r.column_name: r for r in P.numeric_summary_approx(spark, sf_dir).collect()}
    flights = spark.read.parquet(f"{sf_dir}/flights.parquet")
    for name, r in approx.items():
        n = r["count"]
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below = flights.where(F.col(name) < q).count()
            at_or_below = flights.where(F.col(name) <= q).count()
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_suggest_bins_approx_consistent(spark, sf_dir):
    cleaned = P.cleaned_flights(spark, sf_dir)
    for r in P.suggest_bins_approx(spark, sf_dir).collect():
        for share, q in ((0.25, r.q1), (0.75, r.q3)):
            below, upto = (cleaned.where(F.col(r.column_name) < q).count(), cleaned.where(F.col(r.column_name) <= q).count())
            assert below <= (share + 0.01) * r.n and upto >= (share - 0.01) * r.n
        assert r.iqr == r.q3 - r.q1
        assert abs(r.bin_width - 2 * r.iqr * r.n ** (-1 / 3)) < 1e-9
        assert r.bin_count == round((r["max"] - r["min"]) / r.bin_width)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(-81,), (-80,), (80,), (81,)], "d int")
    rows = Q.histogram(df, "d", -80.0, 80.0, 32).orderBy("bin").collect()
    assert len(rows) == 32
    assert rows[0]["count"] == 1 and rows[31]["count"] == 1
    assert rows[0].density == pytest.approx(0.1) and rows[31].density == pytest.approx(0.1)
    assert sum(r["count"] for r in rows) == 2


def test_sparse_threshold_is_strict(spark):
    df = spark.createDataFrame([(None if i == 0 else 1, None if i < 2 else 1) for i in range(10)],
                               "a int, b int")
    assert [r.column_name for r in Q.sparse_columns(df, 10).collect()] == ["b"]


def test_month_partitions_are_physical(spark, sf_dir):
    placed = Q.partition_by_modulo(spark.read.parquet(f"{sf_dir}/flights.parquet"), "MONTH", 12)
    bad = placed.where(F.spark_partition_id() != F.pmod("MONTH", F.lit(12))).count()
    assert bad == 0 and placed.rdd.getNumPartitions() == 12


def test_partition_sizes_cover_all_rows(spark, sf_dir):
    rows = P.partition_sizes(spark, sf_dir).collect()
    assert sum(r.row_count for r in rows) == spark.read.parquet(f"{sf_dir}/flights.parquet").count()


def test_summaries_of_columns_without_values(spark):
    df = spark.createDataFrame([(1, None), (4, None), (None, None)], "a int, b int")
    for exact in (True, False):
        rows = {r.column_name: r for r in Q.numeric_summary(df, ["a", "b"], exact).collect()}
        assert (rows["a"]["count"], rows["a"].mean, rows["a"].q1, rows["a"].q3, rows["a"]["min"], rows["a"]["max"]) == (2, 2.5, 1, 4, 1, 4)
        assert rows["b"]["count"] == 0 and rows["b"].median is None and rows["b"].stddev is None
        empty = Q.numeric_summary(df.limit(0), ["a"], exact).collect()
        assert len(empty) == 1 and empty[0]["count"] == 0
