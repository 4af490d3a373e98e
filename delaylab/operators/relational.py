"""Filters, joins, grouped statistics, sorts and top-k over DataFrames.

Every operator takes column names as arguments and returns a lazy DataFrame, so
Catalyst can push filters and column pruning into the scan and plan partial
(map-side) aggregation before each shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def slice_rows(df: DataFrame, where: dict[str, object], columns: list[str] | None = None) -> DataFrame:
    """Rows whose columns equal the given values (a conjunction), optionally projected.

    Literal equality predicates reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for name, value in where.items():
        cond = cond & (F.col(name) == F.lit(value))
    out = df.where(cond)
    return out.select(*columns) if columns else out


def filter_keys_since(df: DataFrame, key: str, values: list, time: str, start) -> DataFrame:
    """Rows whose key is one of ``values`` and whose time is at or after ``start``."""
    return df.where(F.col(key).isin(values) & (F.col(time) >= F.lit(start)))


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           how: str = "inner") -> DataFrame:
    """Equi-join of facts to a dimension on ``fact_key = dim_key``, keeping both sides' columns.

    No broadcast hint is forced: Spark broadcasts the dimension only when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both
    sides, and adaptive execution re-plans from runtime sizes.
    """
    return facts.join(dim, facts[fact_key] == dim[dim_key], how)


def most_frequent(df: DataFrame, column: str) -> object:
    """The most frequent non-NULL value of a column, ties to the smallest value.

    One grouped pass; only the single winning value reaches the driver.
    """
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .select(column)
        .first()
    )
    return None if row is None else row[0]


def count_by(df: DataFrame, key: str, domain: Iterable[int] | None = None,
             name: str = "count") -> DataFrame:
    """Rows per key; with a domain, every domain value appears and missing ones count 0.

    The domain is a tiny generated table; the grouped counts are joined onto it.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    if domain is None:
        return counts
    spark = df.sparkSession
    values = list(domain)
    dom = spark.createDataFrame([(int(v),) for v in values], f"{key} int")
    return (
        dom.join(counts, key, "left")
        .select(key, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))
    )


def mean_by(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Mean of a column per group, skipping NULLs (NULL when the group has none)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def delay_stats(df: DataFrame, key: str, value: str = "ARRIVAL_DELAY") -> DataFrame:
    """Mean, sum, row count and non-NULL count of a delay per group."""
    return df.groupBy(key).agg(
        F.avg(value).alias("avg_arrival_delay"),
        F.sum(value).cast("long").alias("sum_arrival_delay"),
        F.count(F.lit(1)).alias("flight_count"),
        F.count(value).alias("delay_count"),
    )


def compare_means(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Several means side by side per group; each skips only its own NULLs."""
    return df.groupBy(*keys).agg(*[F.avg(src).alias(out) for out, src in values.items()])


def route_delays(df: DataFrame, year: int, month: int, origin: str,
                 delay: str = "ARRIVAL_DELAY") -> DataFrame:
    """Mean arrival delay per (origin, destination) for one origin and month."""
    return (
        slice_rows(df, {"YEAR": year, "MONTH": month, "ORIGIN_AIRPORT": origin})
        .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .agg(F.avg(delay).alias("avg_arrival_delay"))
    )


def aircraft_profile(df: DataFrame, tail: str, completed: bool = False) -> DataFrame:
    """Flight count and mean departure and arrival delay per weekday and month of one aircraft.

    With ``completed`` only flights with an arrival delay count, so both means share
    a denominator; otherwise each mean skips its own NULLs.
    """
    rows = df.where(F.col("TAIL_NUMBER") == F.lit(tail))
    if completed:
        rows = rows.where(F.col("ARRIVAL_DELAY").isNotNull())
    return rows.groupBy("TAIL_NUMBER", "DAY_OF_WEEK", "MONTH").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"),
        F.avg("ARRIVAL_DELAY").alias("avg_arrival_delay"),
    )


def rate_by(df: DataFrame, keys: list[str], late: Column) -> DataFrame:
    """Total, late count and late share per group; groups with no late row report 0."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(late).alias("late"))
        .withColumn("late_rate", F.col("late") / F.col("total"))
    )


def rate_by_dimensions(df: DataFrame, dimensions: list[str], late: Column) -> DataFrame:
    """Total, late count and late share for each value of each dimension, in one pass.

    Each row is expanded into one (dimension, value) pair per dimension and a single
    grouped aggregate (partial then final) computes all the rates.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                  for d in dimensions])
    )
    expanded = df.select(pairs.alias("p"), late.alias("_late")).select("p.*", "_late")
    return rate_by(expanded, ["dimension", "value"], F.col("_late"))


def all_columns_order(columns: list[str]) -> list[Column]:
    """Ascending order over columns, NULLs first (strings compare by code point)."""
    return [F.col(c).asc_nulls_first() for c in columns]


def extreme_rows(df: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """The whole row with the largest and with the smallest ``by``, NULLs ignored.

    Ties go to the row that sorts first over ``columns`` ascending, NULLs first. One
    aggregate computes both: the minimum of a struct led by the (negated) key picks
    the extreme row and breaks ties in the same comparison.
    """
    key = F.col(by).cast("long")
    payload = [F.col(c) for c in columns]
    agg = df.where(F.col(by).isNotNull()).agg(
        F.min(F.struct((-key).alias("_k"), *payload)).alias("mx"),
        F.min(F.struct(key.alias("_k"), *payload)).alias("mn"),
    )
    rows = agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("max").alias("extreme"), *[F.col(f"mx.{c}").alias(c) for c in columns],
                         F.col("mx").isNull().alias("_empty")),
                F.struct(F.lit("min").alias("extreme"), *[F.col(f"mn.{c}").alias(c) for c in columns],
                         F.col("mn").isNull().alias("_empty")),
            )
        )
    )
    return rows.where(~F.col("_empty")).drop("_empty")


def latest_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The whole row with the largest ``order`` (NULL lowest) for each key. Rows merge before the
    shuffle, and any cut of the rows into pieces, merged in any order, gives the same result."""
    last = F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_last")
    return df.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(last).select("_last.*")


def top_rows(df: DataFrame, order: list[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, with their 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one small merge,
    so no full sort or shuffle of the input happens.
    """
    top = df.orderBy(*order).limit(k)
    if rank_name is None:
        return top
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_rows(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Sort on the given keys (use ``desc_nulls_last`` etc. to state NULL placement)."""
    return df.orderBy(*keys)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union, matching columns by name."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each table under its keyword name and run a SQL query over them."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(text)
