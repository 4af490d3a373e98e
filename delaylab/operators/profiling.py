"""Table profiling: NULL counts, summaries, frequency tables, histograms and layouts.

Profiles over many columns run as one aggregate pass; the per-column results are
turned into rows afterwards with ``inline``, so the scan happens once however many
columns are profiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _rows_of(agg: DataFrame, structs: list[Column]) -> DataFrame:
    """One output row per struct built over a one-row aggregate."""
    return agg.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: name, 0-based position, NULL count and the table's row count.

    NaN is a value, not a NULL; empty strings are values too.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    return _rows_of(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("position"),
                F.col(f"_n{i}").alias("null_count"),
                F.col("_rows").alias("row_count"),
            )
            for i, c in enumerate(cols)
        ],
    )


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count of every column."""
    return null_profile(df).select("column_name", "null_count")


def sparse_columns(df: DataFrame, percent: float = 10) -> DataFrame:
    """Columns whose NULL share is strictly above ``percent``; an empty table lists none."""
    prof = null_profile(df).withColumn(
        "null_share", F.try_divide(F.col("null_count"), F.col("row_count").cast("double"))
    )
    return prof.where(F.col("null_share") > F.lit(percent / 100.0)).select(
        "column_name", "null_count", "row_count", "null_share"
    )


def missing_pattern(df: DataFrame, missing: str, by: list[str], name: str = "row_count") -> DataFrame:
    """Among rows where ``missing`` is NULL, row counts per value of ``by`` (NULL is a group)."""
    return df.where(F.col(missing).isNull()).groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def missing_summary(df: DataFrame, missing: str, value: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of ``value`` over rows where ``missing`` is NULL."""
    v = F.col(value)
    return df.where(F.col(missing).isNull()).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def _value_groups(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per column and value, with ``upto``: the column's rows with that value or a smaller one.

    The running totals read the distinct values of one column at a time, never its rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in columns]))
    counts = (
        df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    ascending = Window.partitionBy("column_name").orderBy("value")
    return counts.select(
        "column_name", "value", "n", F.sum("n").over(ascending).alias("upto"), F.col("value").cast("double").alias("mean"),
        F.lit(0.0).alias("variance"), F.col("value").alias("low"), F.col("value").alias("high"),
    )


def _sketch_groups(df: DataFrame, columns: list[str], size: int, groups: int = 64, by: tuple[str, ...] = ()) -> DataFrame:
    """A quantile sketch and moments per column and group of scan tasks, so that no task
    merges the sketches of all scan tasks. With ``by``, also per value of those columns."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("long")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.var_pop(v).alias(f"_v{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}"), F.kll_sketch_agg_bigint(v, size).alias(f"_s{i}")]
    merged = df.select(*by, *columns, (F.spark_partition_id() % groups).alias("_group")).groupBy(*by, "_group").agg(*aggs)
    return _rows_of(merged, [
        F.struct(*by, F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"), F.col(f"_m{i}").alias("mean"),
                 F.col(f"_v{i}").alias("variance"), F.col(f"_lo{i}").alias("low"), F.col(f"_hi{i}").alias("high"),
                 F.col(f"_s{i}").alias("sketch"))
        for i, c in enumerate(columns)
    ])


def _merged(groups: DataFrame, columns: list[str], quartiles: list[Column]) -> DataFrame:
    """One row per column from groups of its rows; a column without values counts 0."""
    whole = Window.partitionBy("column_name")
    n, mean = F.col("n"), F.col("mean")
    centred = groups.withColumn("total", F.sum(n).over(whole)).withColumn("centre", F.sum(n * mean).over(whole) / F.col("total"))
    squares = F.sum(n * (F.col("variance") + F.pow(mean - F.col("centre"), F.lit(2))))
    stats = centred.groupBy("column_name").agg(
        F.sum(n).alias("n"), F.max("centre").alias("mean"), F.sqrt(F.try_divide(squares, F.sum(n) - 1)).alias("stddev"),
        F.min("low").cast("int").alias("min"), F.max("high").cast("int").alias("max"), F.array(*quartiles).alias("quartiles"),
    )
    names = groups.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def _sketched(shares: list[float]) -> list[Column]:
    return [F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("sketch"), F.lit(p)) for p in shares]


def numeric_summary(df: DataFrame, columns: list[str], exact: bool = False, sketch_size: int = 2000) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of each integer column, in one pass.

    Exact quartiles are discrete (the smallest value with at least p of the values at
    or below it), taken from the counts of distinct values. Approximate ones come from
    quantile sketches; with the default size a rank is off by about 0.3% of the rows.
    """
    shares = [0.25, 0.5, 0.75]
    if exact:
        smallest = [F.min(F.when(F.col("upto") >= F.col("total") * p, F.col("value"))) for p in shares]
        stats = _merged(_value_groups(df, columns), columns, smallest)
    else:
        stats = _merged(_sketch_groups(df, columns, sketch_size).where("n > 0"), columns, _sketched(shares))
    quartiles = [F.col("quartiles")[i].cast("int").alias(name) for i, name in enumerate(["q1", "median", "q3"])]
    return stats.select("column_name", F.col("n").alias("count"), "mean", "stddev", "min", *quartiles, "max")


def mergeable_summary(df: DataFrame, columns: list[str], by: tuple[str, ...], sketch_size: int = 2000) -> DataFrame:
    """Count, mean, variance, ends and a quantile sketch of each integer column for each value of ``by``.

    Such rows can be stored and merged later by ``merge_summaries`` without the rows they come from.
    """
    return merge_summaries(_sketch_groups(df, columns, sketch_size, by=by), [*by, "column_name"])


def merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """The summaries of separate rows as one for each value of ``keys``, in the same form."""
    n, total = F.col("n"), F.sum("n")
    mean = F.try_divide(F.sum(n * F.col("mean")), total)
    square = F.try_divide(F.sum(n * (F.col("variance") + F.pow("mean", F.lit(2)))), total)
    return summaries.groupBy(*keys).agg(
        total.alias("n"), mean.alias("mean"), F.greatest(square - F.pow(mean, F.lit(2)), F.lit(0.0)).alias("variance"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.kll_merge_agg_bigint(F.when(n > 0, F.col("sketch"))).alias("sketch"),
    )


def summary_figures(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Stored summaries as figures: count, mean, sample stddev, min, approximate quartiles and max."""
    n = F.col("n")
    quartile = lambda p, name: F.when(n > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))).cast("int").alias(name)
    return summaries.select(
        *keys, n.cast("long").alias("count"), "mean", F.when(n > 1, F.sqrt(F.col("variance") * n / (n - 1))).alias("stddev"),
        F.col("low").cast("int").alias("min"), quartile(0.25, "q1"), quartile(0.5, "median"), quartile(0.75, "q3"),
        F.col("high").cast("int").alias("max"),
    )


def _column_value_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                  for c in columns])
    )
    return df.select(pairs.alias("p")).select("p.column_name", "p.value")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of every value (NULL included) of each column, as text, in one aggregate."""
    return _column_value_pairs(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values (NULL counted as one) of each column, as text."""
    return _column_value_pairs(df, columns).distinct()


def _interpolated(share: float) -> Column:
    """The quantile between the two values around its rank, from counts of distinct values."""
    rank = (F.col("total") - 1) * share
    below, above = (F.min(F.when(F.col("upto") > r, F.col("value"))) for r in (F.floor(rank), F.ceil(rank)))
    return below + (above - below) * F.max(rank - F.floor(rank))


def suggest_bins(df: DataFrame, columns: list[str], exact: bool = False, sketch_size: int = 2000) -> DataFrame:
    """Freedman-Diaconis bin width ``2 * IQR * n^(-1/3)`` and bin count per column.

    Exact quartiles interpolate linearly between order statistics; approximate ones
    come from quantile sketches. Width and count are NULL when the IQR is 0.
    """
    shares = [0.25, 0.75]
    if exact:
        stats = _merged(_value_groups(df, columns), columns, [_interpolated(p) for p in shares])
    else:
        stats = _merged(_sketch_groups(df, columns, sketch_size).where("n > 0"), columns, _sketched(shares))
    quartiles = [F.col("quartiles")[i].cast("double").alias(name) for i, name in enumerate(["q1", "q3"])]
    rows = stats.select("column_name", "n", *quartiles, "min", "max")
    iqr = F.col("q3") - F.col("q1")
    width = F.when(iqr != 0, F.lit(2.0) * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3)))
    return rows.select(
        "column_name", "n", "q1", "q3", iqr.alias("iqr"), "min", "max",
        width.alias("bin_width"),
        F.bround((F.col("max") - F.col("min")) / width, 0).cast("long").alias("bin_count"),
    )


def histogram(df: DataFrame, column: str, low: float, high: float, bins: int) -> DataFrame:
    """Equal-width histogram on ``[low, high]``; the last bin is closed, empty bins included.

    Density is the count over (in-range values x bin width), 0 when no value is in range.
    """
    spark = df.sparkSession
    width = (high - low) / bins
    v = F.col(column)
    in_range = df.where(v.between(low, high))
    binned = in_range.select(
        (F.least(F.width_bucket(v, F.lit(low), F.lit(high), F.lit(bins)), F.lit(bins)) - 1)
        .cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    joined = all_bins.join(counts, "bin", "left").select(
        "bin", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
    total = F.sum("count").over(Window.partitionBy(F.lit(column)))
    return joined.select(
        F.lit(column).alias("column_name"),
        "bin",
        (F.lit(low) + F.col("bin") * F.lit(width)).cast("double").alias("bin_low"),
        (F.lit(low) + (F.col("bin") + 1) * F.lit(width)).cast("double").alias("bin_high"),
        "count",
        F.coalesce(F.try_divide(F.col("count"), total * F.lit(width)), F.lit(0.0)).alias("density"),
    )


def partition_by_modulo(df: DataFrame, key: str, n: int = 12) -> DataFrame:
    """Physically place each row in partition ``key mod n`` (non-negative remainder)."""
    return df.repartitionById(n, F.pmod(F.col(key), F.lit(n)).cast("int"))


def partition_sizes(df: DataFrame, n: int | None = None) -> DataFrame:
    """Rows in each partition of a DataFrame, empty partitions included.

    The partition count is plan metadata; counting runs on the executors and only one
    row per partition comes back.
    """
    spark = df.sparkSession
    if n is None:
        n = df.rdd.getNumPartitions()
    counts = df.select(F.spark_partition_id().alias("partition_id")).groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    ids = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def table_shape(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row and top-level column counts of each named table."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(t.columns)).alias("column_count")
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_value_counts(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """How often each value occurs, as rows ``feature``, ``text`` or ``number``, and ``n``.

    NULL is counted as a value with neither text nor number. Counts of separate parts of a table add up.
    """
    text, number = F.lit(None).cast("string").alias("text"), F.lit(None).cast("long").alias("number")
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("text"), number) for c in categorical]
    values += [F.struct(F.lit(c).alias("feature"), text, F.col(c).cast("long").alias("number")) for c in numeric]
    return df.select(F.inline(F.array(*values))).groupBy("feature", "text", "number").agg(F.count(F.lit(1)).alias("n"))


def distribution_drift(history: DataFrame, live: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """How far apart two tables of ``feature_value_counts`` are, per feature, from 0 (same shares) to 1 (nothing shared).

    Categorical features are compared by half the summed differences between the values' shares, numeric
    ones by the largest difference between the shares up to a value. The windows run over distinct
    values, not rows. ``drift`` is NULL if a side has no values.
    """
    both = history.select("*", F.col("n").alias("old"), F.lit(0).alias("new"))
    both = both.unionByName(live.select("*", F.lit(0).alias("old"), F.col("n").alias("new")))
    counts = both.groupBy("feature", "text", "number").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    is_null, whole = F.col("text").isNull() & F.col("number").isNull(), Window.partitionBy("feature")
    total = lambda side: F.sum(F.when(~is_null, F.col(side))).over(whole)
    apart = F.try_divide("old", total("old")) - F.try_divide("new", total("new"))
    shares = counts.withColumn("apart", F.when(~is_null, apart))
    up_to = Window.partitionBy("feature").orderBy(F.asc_nulls_first("number"))
    shares = shares.withColumns({"below": F.sum("apart").over(up_to), "value": ~is_null})
    is_numeric = F.col("feature").isin(numeric)
    of_values = lambda side: F.coalesce(F.sum(F.when(F.col("value"), F.col(side))), F.lit(0)).cast("long")
    found = shares.groupBy("feature").agg(
        of_values("old").alias("history_rows"), of_values("new").alias("live_rows"),
        F.coalesce(F.sum(F.when(~F.col("value"), F.col("new"))), F.lit(0)).cast("long").alias("live_nulls"),
        F.coalesce(F.sum(F.when(F.col("value") & (F.col("old") == 0), F.col("new"))), F.lit(0)).cast("long").alias("unseen"),
        (F.sum(F.abs("apart")) / 2).alias("shares"), F.max(F.abs("below")).alias("steps"),
    )
    names = history.sparkSession.createDataFrame([(c,) for c in categorical + numeric], "feature string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return names.join(found, "feature", "left").select(
        "feature", *[count(name).alias(name) for name in ("history_rows", "live_rows", "live_nulls")],
        F.when(~is_numeric, count("unseen")).alias("unseen_rows"),
        F.when(is_numeric, F.col("steps")).otherwise(F.col("shares")).alias("drift"),
    )
