"""Profiling and cleaning jobs over the flight table, and reports on the cleaned table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylab.functions.labels import add_labels, season
from delaylab.operators import cleaning as C
from delaylab.operators import profiling as Q
from delaylab.operators import relational as R
from delaylab.schema import FLIGHT_NAMES, NUMERIC_MEASURES
from delaylab.session import fresh_path
from delaylab.sources import parts
from delaylab.sources.tables import read_table

LATE_MINUTES = 20
LABELS = ["binaryArrDelay", "binaryDeptDelay", "multiClassArrDelay", "multiClassDeptDelay"]

# The 25 columns that survive cleaning on the flight tables, as a SQL view body.
KEPT_COLUMNS = FLIGHT_NAMES[:25]
CLEANED_SQL = (
    "cleaned AS (SELECT " + ", ".join(KEPT_COLUMNS) + " FROM flights WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in KEPT_COLUMNS) + ")"
)


def cleaned_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flight table without its mostly-NULL columns and incomplete rows."""
    return C.clean(read_table(spark, sf_dir, "flights")).table


def clean_flights(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the flight table and write it as Parquet; returns the written table.

    The removed columns and their NULL shares are logged with the result
    (``df.removed_columns``).
    """
    result = C.clean(read_table(spark, sf_dir, "flights"))
    path = out_path or fresh_path(spark, "cleaned-flights")
    result.table.write.mode("errorifexists").parquet(path)
    out = spark.read.parquet(path)
    out.removed_columns = result.removed_shares()
    return out


CLEAN_FLIGHTS_SQL = f"WITH {CLEANED_SQL} SELECT * FROM cleaned"


def label_flights(spark: SparkSession, sf_dir: str, out_path: str | None = None) -> DataFrame:
    """Cleaned flights with binary and three-band late labels; written as Parquet."""
    labelled = add_labels(cleaned_flights(spark, sf_dir))
    path = out_path or fresh_path(spark, "labelled-flights")
    labelled.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _band(col: str, lo: int, hi: int) -> str:
    return f"(CASE WHEN {col} < {lo} THEN 0 WHEN {col} > {hi} THEN 2 ELSE 1 END)"


LABELS_SQL = (
    "(CASE WHEN ARRIVAL_DELAY > 0 THEN 1 ELSE 0 END) AS binaryArrDelay, "
    "(CASE WHEN DEPARTURE_DELAY > 0 THEN 1 ELSE 0 END) AS binaryDeptDelay, "
    f"{_band('ARRIVAL_DELAY', 5, 20)} AS multiClassArrDelay, "
    f"{_band('DEPARTURE_DELAY', 5, 20)} AS multiClassDeptDelay, "
    f"{_band('ARRIVAL_DELAY', -10, 10)} AS multiClassArrDelay_1, "
    f"{_band('DEPARTURE_DELAY', -10, 10)} AS multiClassDeptDelay_1"
)

LABEL_FLIGHTS_SQL = f"WITH {CLEANED_SQL} SELECT *, {LABELS_SQL} FROM cleaned"


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per flight column: NULLs before and after cleaning, whether dropped, row counts."""
    return C.cleaning_audit(read_table(spark, sf_dir, "flights"))


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL count of every flight column."""
    return Q.null_counts(read_table(spark, sf_dir, "flights"))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM flights"
    for c in FLIGHT_NAMES
)


def sparse_columns(spark: SparkSession, sf_dir: str, percent: float = 10) -> DataFrame:
    """Flight columns whose NULL share is strictly above ``percent``."""
    return Q.sparse_columns(read_table(spark, sf_dir, "flights"), percent)


SPARSE_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count, (count(*) FILTER (WHERE {c} IS NULL)) / count(*)::DOUBLE AS null_share "
    f"FROM flights"
    for c in FLIGHT_NAMES
) + ") WHERE null_share > 0.1"

SHAPE_TABLES = ["flights", "flight_csv_lines", "flight_messages", "airports"]


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row and column counts of each input table."""
    return Q.table_shape(spark, {t: read_table(spark, sf_dir, t) for t in SHAPE_TABLES})


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS column_count"
    for t in SHAPE_TABLES
)

DISTINCT_COLUMNS = ["MONTH", "DAY_OF_WEEK", "AIRLINE", "CANCELLATION_REASON"]


def distinct_column_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct values of the categorical flight columns, NULL as one value."""
    return Q.distinct_values(read_table(spark, sf_dir, "flights"), DISTINCT_COLUMNS)


DISTINCT_COLUMN_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM flights"
    for c in DISTINCT_COLUMNS
)

VALUE_COUNT_COLUMNS = ["AIRLINE", "MONTH", "DAY_OF_WEEK", "DIVERTED", "CANCELLED", "CANCELLATION_REASON"]


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency table of each categorical flight column, NULL included."""
    return Q.value_counts(read_table(spark, sf_dir, "flights"), VALUE_COUNT_COLUMNS)


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count "
    f"FROM flights GROUP BY {c}"
    for c in VALUE_COUNT_COLUMNS
)


def cancellation_missing_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows without a cancellation reason, counted per cancelled flag."""
    return Q.missing_pattern(read_table(spark, sf_dir, "flights"), "CANCELLATION_REASON", ["CANCELLED"])


CANCELLATION_MISSING_PATTERN_SQL = """
SELECT CANCELLED, count(*) AS row_count FROM flights WHERE CANCELLATION_REASON IS NULL GROUP BY CANCELLED
"""


def missing_cause_delay_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrival delay summary over flights with no recorded delay cause."""
    return Q.missing_summary(read_table(spark, sf_dir, "flights"), "AIR_SYSTEM_DELAY", "ARRIVAL_DELAY")


MISSING_CAUSE_DELAY_SUMMARY_SQL = """
SELECT count(ARRIVAL_DELAY) AS count, avg(ARRIVAL_DELAY) AS mean, stddev_samp(ARRIVAL_DELAY) AS stddev,
       min(ARRIVAL_DELAY) AS min, max(ARRIVAL_DELAY) AS max
FROM flights WHERE AIR_SYSTEM_DELAY IS NULL
"""


def numeric_summary_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, stddev, min, exact quartiles and max of every numeric flight column."""
    return Q.numeric_summary(read_table(spark, sf_dir, "flights"), NUMERIC_MEASURES, exact=True)


def numeric_summary_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The numeric summary with sketch-based quartiles, for large inputs."""
    return Q.numeric_summary(read_table(spark, sf_dir, "flights"), NUMERIC_MEASURES, exact=False)


def refresh_monthly_summaries(spark: SparkSession, sf_dir: str, base: str | None = None,
                              months: list[tuple[int, int]] | None = None) -> DataFrame:
    """The numeric summary of every month and of the whole table, from summaries stored in ``base``.

    Only the flights of ``months``, pairs of year and month, are read, and their summaries replace stored ones;
    by default those of all months. The whole table's figures (period 'all') come from the stored summaries alone.
    """
    base, flights, by = base or fresh_path(spark, "monthly-summaries"), read_table(spark, sf_dir, "flights"), ("YEAR", "MONTH")
    if months is None:
        refreshed = flights.select(*by).distinct()
    else:
        refreshed = spark.createDataFrame(months, "YEAR int, MONTH int")
        wanted = [(F.col("YEAR") == year) & (F.col("MONTH") == month) for year, month in months]
        flights = flights.where(reduce(lambda x, y: x | y, wanted, F.lit(False)))
    summary = Q.mergeable_summary(flights, NUMERIC_MEASURES, by)
    parts.write_parts(summary, base, refreshed)
    stored = parts.read_parts(spark, base, summary.schema)
    period = F.format_string("%04d-%02d", *by)
    periods = stored.withColumn("period", F.explode(F.array(period, F.lit("all"))))
    return Q.summary_figures(Q.merge_summaries(periods, ["period", "column_name"]), ["period", "column_name"])


NUMERIC_SUMMARY_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, quantile_disc({c}, 0.25) AS q1, quantile_disc({c}, 0.5) AS median, "
    f"quantile_disc({c}, 0.75) AS q3, max({c}) AS max FROM flights"
    for c in NUMERIC_MEASURES
)

BIN_COLUMNS = ["ARRIVAL_DELAY", "DEPARTURE_DELAY"]


def suggest_bins_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Freedman-Diaconis bins for the delays of the cleaned table, from exact quartiles."""
    return Q.suggest_bins(cleaned_flights(spark, sf_dir), BIN_COLUMNS, exact=True)


def suggest_bins_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Freedman-Diaconis bins for the delays of the cleaned table, from sketch quartiles."""
    return Q.suggest_bins(cleaned_flights(spark, sf_dir), BIN_COLUMNS, exact=False)


SUGGEST_BINS_EXACT_SQL = f"WITH {CLEANED_SQL}, q AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.75) AS q3, min({c}) AS min, max({c}) AS max FROM cleaned"
    for c in BIN_COLUMNS
) + """)
SELECT column_name, n, q1, q3, q3 - q1 AS iqr, min, max,
       CASE WHEN q3 <> q1 THEN 2 * (q3 - q1) * pow(n, -1.0 / 3) END AS bin_width,
       CASE WHEN q3 <> q1 THEN round_even((max - min) / (2 * (q3 - q1) * pow(n, -1.0 / 3)), 0)::BIGINT END
         AS bin_count
FROM q
"""

HISTOGRAMS = [("ARRIVAL_DELAY", -80.0, 80.0, 32), ("DEPARTURE_DELAY", -50.0, 50.0, 20)]


def delay_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal-width histograms of arrival and departure delay on the cleaned table."""
    cleaned = cleaned_flights(spark, sf_dir)
    parts = [Q.histogram(cleaned, c, lo, hi, n) for c, lo, hi, n in HISTOGRAMS]
    return R.union_all(*parts)


DELAY_HISTOGRAM_SQL = f"WITH {CLEANED_SQL}, " + ", ".join(
    f"""h{i} AS (
  SELECT '{c}' AS column_name, b.range::INTEGER AS bin,
         {lo} + b.range * {(hi - lo) / n} AS bin_low, {lo} + (b.range + 1) * {(hi - lo) / n} AS bin_high,
         (SELECT count(*) FROM cleaned WHERE {c} BETWEEN {lo} AND {hi}
            AND least(floor(({c} - ({lo})) / {(hi - lo) / n}), {n - 1}) = b.range) AS count,
         (SELECT count(*) FROM cleaned WHERE {c} BETWEEN {lo} AND {hi}) AS total
  FROM range({n}) b)"""
    for i, (c, lo, hi, n) in enumerate(HISTOGRAMS)
) + " " + " UNION ALL ".join(
    f"SELECT column_name, bin, bin_low, bin_high, count, "
    f"CASE WHEN total = 0 THEN 0.0 ELSE count / (total * {(hi - lo) / n}) END AS density FROM h{i}"
    for i, (c, lo, hi, n) in enumerate(HISTOGRAMS)
)


def month_partition_sizes(spark: SparkSession, sf_dir: str, n: int = 12) -> DataFrame:
    """Rows per physical partition after placing each flight in partition MONTH mod n."""
    placed = Q.partition_by_modulo(read_table(spark, sf_dir, "flights"), "MONTH", n)
    return Q.partition_sizes(placed, n)


MONTH_PARTITION_SIZES_SQL = """
SELECT r.range::INTEGER AS partition_id, count(f.MONTH) AS row_count
FROM range(12) r LEFT JOIN flights f ON (f.MONTH % 12 + 12) % 12 = r.range
GROUP BY r.range
"""


def partition_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partitions of the loaded flight table and the rows in each, empty ones included."""
    return Q.partition_sizes(read_table(spark, sf_dir, "flights"))


def late_rate_by(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total, late and late share by month, weekday and airline on the cleaned table."""
    cleaned = cleaned_flights(spark, sf_dir)
    return R.rate_by_dimensions(
        cleaned, ["MONTH", "DAY_OF_WEEK", "AIRLINE"], F.col("ARRIVAL_DELAY") > LATE_MINUTES
    )


LATE_RATE_BY_SQL = f"WITH {CLEANED_SQL} " + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS total, "
    f"count(*) FILTER (WHERE ARRIVAL_DELAY > 20) AS late, "
    f"(count(*) FILTER (WHERE ARRIVAL_DELAY > 20)) / count(*)::DOUBLE AS late_rate FROM cleaned GROUP BY {d}"
    for d in ["MONTH", "DAY_OF_WEEK", "AIRLINE"]
)


def airline_month_late_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late share of arrivals per airline and month on the cleaned table."""
    return R.rate_by(cleaned_flights(spark, sf_dir), ["AIRLINE", "MONTH"],
                     F.col("ARRIVAL_DELAY") > LATE_MINUTES)


AIRLINE_MONTH_LATE_RATES_SQL = f"""WITH {CLEANED_SQL}
SELECT AIRLINE, MONTH, count(*) AS total, count(*) FILTER (WHERE ARRIVAL_DELAY > 20) AS late,
       (count(*) FILTER (WHERE ARRIVAL_DELAY > 20)) / count(*)::DOUBLE AS late_rate
FROM cleaned GROUP BY AIRLINE, MONTH
"""


def season_late_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrival and departure late shares per season on the cleaned table."""
    cleaned = cleaned_flights(spark, sf_dir).withColumn("SEASON", season(F.col("MONTH")))
    return (
        cleaned.groupBy("SEASON")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("ARRIVAL_DELAY") > LATE_MINUTES).alias("arrival_late"),
            F.count_if(F.col("DEPARTURE_DELAY") > LATE_MINUTES).alias("departure_late"),
        )
        .withColumn("arrival_late_rate", F.col("arrival_late") / F.col("total"))
        .withColumn("departure_late_rate", F.col("departure_late") / F.col("total"))
    )


_SEASON = """CASE WHEN MONTH BETWEEN 3 AND 5 THEN 'Spring' WHEN MONTH BETWEEN 6 AND 8 THEN 'Summer'
  WHEN MONTH BETWEEN 9 AND 11 THEN 'Autumn' WHEN MONTH IS NOT NULL THEN 'Winter' END"""

SEASON_LATE_RATES_SQL = f"""WITH {CLEANED_SQL}, s AS (SELECT *, {_SEASON} AS SEASON FROM cleaned)
SELECT SEASON, count(*) AS total, count(*) FILTER (WHERE ARRIVAL_DELAY > 20) AS arrival_late,
       count(*) FILTER (WHERE DEPARTURE_DELAY > 20) AS departure_late,
       (count(*) FILTER (WHERE ARRIVAL_DELAY > 20)) / count(*)::DOUBLE AS arrival_late_rate,
       (count(*) FILTER (WHERE DEPARTURE_DELAY > 20)) / count(*)::DOUBLE AS departure_late_rate
FROM s GROUP BY SEASON
"""


def label_class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class balance of the four delay labels on the cleaned table, in one aggregate."""
    labelled = add_labels(cleaned_flights(spark, sf_dir))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("label_name"), F.col(n).alias("value")) for n in LABELS])
    )
    counts = (
        labelled.select(pairs.alias("p")).select("p.*")
        .groupBy("label_name", "value").agg(F.count(F.lit(1)).alias("count"))
    )
    # Every label covers all cleaned rows, so a label's counts sum to the row count.
    rows = F.sum("count").over(Window.partitionBy("label_name"))
    return counts.withColumn("share", F.col("count") / rows)


LABEL_CLASS_BALANCE_SQL = f"WITH {CLEANED_SQL}, l AS (SELECT {LABELS_SQL} FROM cleaned) " + " UNION ALL ".join(
    f"SELECT '{n}' AS label_name, {n} AS value, count(*) AS count, "
    f"count(*) / (SELECT count(*) FROM cleaned)::DOUBLE AS share FROM l GROUP BY {n}"
    for n in LABELS
)


CLEANING_AUDIT_SQL = f"""WITH {CLEANED_SQL}, p AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, count(*) FILTER (WHERE {c} IS NULL) AS null_before, "
    f"count(*) AS rows_before FROM flights"
    for i, c in enumerate(FLIGHT_NAMES)
) + """)
SELECT column_name, position::INTEGER AS position, null_before,
       CASE WHEN rows_before = 0 THEN NULL ELSE null_before / rows_before::DOUBLE END AS null_share,
       coalesce(null_before / nullif(rows_before, 0)::DOUBLE > 0.1, false) AS dropped,
       CASE WHEN coalesce(null_before / nullif(rows_before, 0)::DOUBLE > 0.1, false) THEN NULL ELSE 0 END::BIGINT
         AS null_after,
       rows_before, (SELECT count(*) FROM cleaned) AS rows_after
FROM p
"""
