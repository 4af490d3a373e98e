"""Delay statistics over the flight table, as runnable jobs.

Each job takes the Spark session and the folder holding the input tables, reads
what it needs and returns a lazy DataFrame. ``*_SQL`` constants state the same
results in portable SQL over views named after the tables; the tests compare the
jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylab.functions.labels import season
from delaylab.operators import ordered as O
from delaylab.operators import relational as R
from delaylab.schema import FLIGHT_NAMES
from delaylab.sources.tables import read_table

AIRPORT_DETAILS = ["AIRPORT", "CITY", "STATE", "LATITUDE", "LONGITUDE"]


def route_delays_with_airports(spark: SparkSession, sf_dir: str, year: int = 2023,
                               month: int = 1, origin: str | None = None) -> DataFrame:
    """Routes out of one origin in one month, worst mean arrival delay first, with the
    origin airport's details.

    The origin defaults to the busiest one. Filters on year, month and origin reach the
    Parquet scan; the per-route aggregate is tiny and is joined to the airport table.
    """
    flights = read_table(spark, sf_dir, "flights")
    airports = read_table(spark, sf_dir, "airports")
    if origin is None:
        origin = R.most_frequent(flights, "ORIGIN_AIRPORT")
    routes = R.route_delays(flights, year, month, origin)
    joined = R.enrich(routes, airports, "ORIGIN_AIRPORT", "IATA_CODE")
    return R.sort_rows(
        joined.select(
            "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "avg_arrival_delay", "IATA_CODE", "AIRPORT",
            "CITY", "STATE", "COUNTRY", "LATITUDE", "LONGITUDE",
        ),
        [F.col("avg_arrival_delay").desc_nulls_last(), F.col("DESTINATION_AIRPORT").asc()],
    )


ROUTE_DELAYS_WITH_AIRPORTS_SQL = """
WITH origin AS (
  SELECT ORIGIN_AIRPORT AS code FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL
  GROUP BY ORIGIN_AIRPORT ORDER BY count(*) DESC, ORIGIN_AIRPORT LIMIT 1
), routes AS (
  SELECT f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT, avg(f.ARRIVAL_DELAY) AS avg_arrival_delay
  FROM flights f JOIN origin ON f.ORIGIN_AIRPORT = origin.code
  WHERE f.YEAR = 2023 AND f.MONTH = 1
  GROUP BY f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT
)
SELECT r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT, r.avg_arrival_delay, a.IATA_CODE, a.AIRPORT,
       a.CITY, a.STATE, a.COUNTRY, a.LATITUDE, a.LONGITUDE
FROM routes r JOIN airports a ON a.IATA_CODE = r.ORIGIN_AIRPORT
ORDER BY r.avg_arrival_delay DESC NULLS LAST, r.DESTINATION_AIRPORT
"""


def airport_delay_league(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per origin airport: flights, mean delays and late share, with airport details.

    The hub holds about a tenth of all rows, so the aggregate runs partial per task
    before its shuffle; only one row per origin reaches the join.
    """
    flights = read_table(spark, sf_dir, "flights")
    airports = read_table(spark, sf_dir, "airports")
    per_origin = flights.groupBy("ORIGIN_AIRPORT").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.avg("ARRIVAL_DELAY").alias("avg_arrival_delay"),
        F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"),
        F.count_if(F.col("ARRIVAL_DELAY") > 20).alias("late_count"),
        F.count("ARRIVAL_DELAY").alias("_arrivals"),
    )
    joined = R.enrich(per_origin, airports, "ORIGIN_AIRPORT", "IATA_CODE")
    return R.sort_rows(
        joined.select(
            "ORIGIN_AIRPORT", "flight_count", "avg_arrival_delay", "avg_departure_delay",
            "late_count",
            F.try_divide(F.col("late_count"), F.col("_arrivals").cast("double")).alias("late_share"),
            *AIRPORT_DETAILS,
        ),
        [F.col("avg_arrival_delay").desc_nulls_last(), F.col("ORIGIN_AIRPORT")],
    )


AIRPORT_DELAY_LEAGUE_SQL = """
SELECT f.ORIGIN_AIRPORT, count(*) AS flight_count, avg(f.ARRIVAL_DELAY) AS avg_arrival_delay,
       avg(f.DEPARTURE_DELAY) AS avg_departure_delay,
       count(*) FILTER (WHERE f.ARRIVAL_DELAY > 20) AS late_count,
       CASE WHEN count(f.ARRIVAL_DELAY) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE f.ARRIVAL_DELAY > 20)) / count(f.ARRIVAL_DELAY)::DOUBLE END
         AS late_share,
       any_value(a.AIRPORT) AS AIRPORT, any_value(a.CITY) AS CITY, any_value(a.STATE) AS STATE,
       any_value(a.LATITUDE) AS LATITUDE, any_value(a.LONGITUDE) AS LONGITUDE
FROM flights f JOIN airports a ON a.IATA_CODE = f.ORIGIN_AIRPORT
GROUP BY f.ORIGIN_AIRPORT
ORDER BY avg_arrival_delay DESC NULLS LAST, f.ORIGIN_AIRPORT
"""


def route_month_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flight counts and mean arrival delay per route and month for the whole network."""
    flights = read_table(spark, sf_dir, "flights")
    return flights.groupBy("YEAR", "MONTH", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count("ARRIVAL_DELAY").alias("arrival_count"),
        F.avg("ARRIVAL_DELAY").alias("avg_arrival_delay"),
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
    )


ROUTE_MONTH_DELAYS_SQL = """
SELECT YEAR, MONTH, ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS flight_count,
       count(ARRIVAL_DELAY) AS arrival_count, avg(ARRIVAL_DELAY) AS avg_arrival_delay,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled
FROM flights GROUP BY YEAR, MONTH, ORIGIN_AIRPORT, DESTINATION_AIRPORT
"""


def flights_per_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flight rows in each month 1-12; months without flights report 0."""
    flights = read_table(spark, sf_dir, "flights")
    return R.count_by(flights, "MONTH", range(1, 13), "flight_count").orderBy("MONTH")


FLIGHTS_PER_MONTH_SQL = """
SELECT r.range::INTEGER AS MONTH, count(f.MONTH) AS flight_count
FROM range(1, 13) r LEFT JOIN flights f ON f.MONTH = r.range
GROUP BY r.range ORDER BY r.range
"""


def mean_arrival_delay_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean arrival delay per month over flights that have one."""
    flights = read_table(spark, sf_dir, "flights")
    return R.mean_by(flights, ["MONTH"], "ARRIVAL_DELAY", "avg_arrival_delay")


MEAN_ARRIVAL_DELAY_BY_MONTH_SQL = """
SELECT MONTH, avg(ARRIVAL_DELAY) AS avg_arrival_delay FROM flights GROUP BY MONTH
"""


def extreme_arrival_delay_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole row with the largest arrival delay and the one with the smallest."""
    flights = read_table(spark, sf_dir, "flights")
    return R.extreme_rows(flights, "ARRIVAL_DELAY", FLIGHT_NAMES)


_ALL_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in FLIGHT_NAMES)
_ALL_COLS = ", ".join(FLIGHT_NAMES)

EXTREME_ARRIVAL_DELAY_ROWS_SQL = f"""
SELECT * FROM (
  SELECT 'max' AS extreme, {_ALL_COLS} FROM flights WHERE ARRIVAL_DELAY IS NOT NULL
  ORDER BY ARRIVAL_DELAY DESC, {_ALL_ASC} LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'min' AS extreme, {_ALL_COLS} FROM flights WHERE ARRIVAL_DELAY IS NOT NULL
  ORDER BY ARRIVAL_DELAY ASC, {_ALL_ASC} LIMIT 1)
"""


def top_delayed_flights(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k flights with the largest arrival delay, ranked in a repeatable order."""
    flights = read_table(spark, sf_dir, "flights").where(F.col("ARRIVAL_DELAY").isNotNull())
    order = [F.col("ARRIVAL_DELAY").desc()] + R.all_columns_order(FLIGHT_NAMES)
    ranked = R.top_rows(flights, order, k)
    return ranked.select("rank", *FLIGHT_NAMES)


TOP_DELAYED_FLIGHTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY ARRIVAL_DELAY DESC, {_ALL_ASC}))::INTEGER AS rank, {_ALL_COLS}
FROM flights WHERE ARRIVAL_DELAY IS NOT NULL
ORDER BY ARRIVAL_DELAY DESC, {_ALL_ASC} LIMIT 10
"""

# Spark SQL text of the weekday and month delay reports, over a view named ``flights``.
WEEKDAY_DELAYS_SPARK_SQL = """
SELECT DAY_OF_WEEK, avg(ARRIVAL_DELAY) AS avg_arrival_delay,
       CAST(sum(ARRIVAL_DELAY) AS BIGINT) AS sum_arrival_delay,
       count(*) AS flight_count, count(ARRIVAL_DELAY) AS delay_count
FROM flights GROUP BY DAY_OF_WEEK
ORDER BY avg_arrival_delay DESC NULLS LAST, DAY_OF_WEEK
"""

MONTHLY_DELAYS_SPARK_SQL = """
SELECT MONTH, avg(ARRIVAL_DELAY) AS avg_arrival_delay,
       CAST(sum(ARRIVAL_DELAY) AS BIGINT) AS sum_arrival_delay,
       count(*) AS flight_count, count(ARRIVAL_DELAY) AS delay_count
FROM flights GROUP BY MONTH
ORDER BY avg_arrival_delay ASC NULLS FIRST, MONTH
"""

WEEKDAY_DELAYS_SQL = WEEKDAY_DELAYS_SPARK_SQL
MONTHLY_DELAYS_SQL = MONTHLY_DELAYS_SPARK_SQL


def weekday_delays(spark: SparkSession, sf_dir: str, use_sql: bool = False) -> DataFrame:
    """Mean, sum and counts of arrival delay per weekday, highest mean first.

    ``use_sql`` runs the same report from its SQL text over a registered view.
    """
    flights = read_table(spark, sf_dir, "flights")
    if use_sql:
        return R.run_sql(spark, WEEKDAY_DELAYS_SPARK_SQL, flights=flights)
    return R.sort_rows(
        R.delay_stats(flights, "DAY_OF_WEEK"),
        [F.col("avg_arrival_delay").desc_nulls_last(), F.col("DAY_OF_WEEK")],
    )


def monthly_delays(spark: SparkSession, sf_dir: str, use_sql: bool = False) -> DataFrame:
    """Mean, sum and counts of arrival delay per month, lowest mean first."""
    flights = read_table(spark, sf_dir, "flights")
    if use_sql:
        return R.run_sql(spark, MONTHLY_DELAYS_SPARK_SQL, flights=flights)
    return R.sort_rows(
        R.delay_stats(flights, "MONTH"),
        [F.col("avg_arrival_delay").asc_nulls_first(), F.col("MONTH")],
    )


def compare_monthly_delay_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean arrival and departure delay per month, highest departure mean first."""
    flights = read_table(spark, sf_dir, "flights")
    means = R.compare_means(
        flights, ["MONTH"],
        {"avg_arrival_delay": "ARRIVAL_DELAY", "avg_departure_delay": "DEPARTURE_DELAY"},
    )
    return R.sort_rows(means, [F.col("avg_departure_delay").desc_nulls_last(), F.col("MONTH")])


COMPARE_MONTHLY_DELAY_MEANS_SQL = """
SELECT MONTH, avg(ARRIVAL_DELAY) AS avg_arrival_delay, avg(DEPARTURE_DELAY) AS avg_departure_delay
FROM flights GROUP BY MONTH ORDER BY avg_departure_delay DESC NULLS LAST, MONTH
"""

AIRCRAFT_PROFILE_SPARK_SQL = """
SELECT TAIL_NUMBER, DAY_OF_WEEK, MONTH, count(*) AS flight_count,
       avg(DEPARTURE_DELAY) AS avg_departure_delay, avg(ARRIVAL_DELAY) AS avg_arrival_delay
FROM flights WHERE TAIL_NUMBER = :tail {extra}
GROUP BY TAIL_NUMBER, DAY_OF_WEEK, MONTH ORDER BY DAY_OF_WEEK, MONTH
"""


def aircraft_profile(spark: SparkSession, sf_dir: str, tail: str | None = None,
                     use_sql: bool = False, completed: bool = False) -> DataFrame:
    """Flight count and mean delays per weekday and month for one aircraft.

    The tail defaults to the busiest aircraft. ``use_sql`` runs the SQL text form with
    the tail as a bound parameter.
    """
    flights = read_table(spark, sf_dir, "flights")
    if tail is None:
        tail = R.most_frequent(flights, "TAIL_NUMBER")
    if use_sql:
        extra = "AND ARRIVAL_DELAY IS NOT NULL" if completed else ""
        flights.createOrReplaceTempView("flights")
        return spark.sql(AIRCRAFT_PROFILE_SPARK_SQL.format(extra=extra), args={"tail": tail})
    return R.sort_rows(R.aircraft_profile(flights, tail, completed), [F.col("DAY_OF_WEEK"), F.col("MONTH")])


def aircraft_profile_completed(spark: SparkSession, sf_dir: str, tail: str | None = None,
                               use_sql: bool = False) -> DataFrame:
    """The aircraft profile over completed flights only (both means share a denominator)."""
    return aircraft_profile(spark, sf_dir, tail, use_sql=use_sql, completed=True)


_BUSIEST_TAIL = """
WITH tail AS (
  SELECT TAIL_NUMBER AS t FROM flights WHERE TAIL_NUMBER IS NOT NULL
  GROUP BY TAIL_NUMBER ORDER BY count(*) DESC, TAIL_NUMBER LIMIT 1)
"""

AIRCRAFT_PROFILE_SQL = _BUSIEST_TAIL + """
SELECT TAIL_NUMBER, DAY_OF_WEEK, MONTH, count(*) AS flight_count,
       avg(DEPARTURE_DELAY) AS avg_departure_delay, avg(ARRIVAL_DELAY) AS avg_arrival_delay
FROM flights JOIN tail ON TAIL_NUMBER = tail.t
GROUP BY TAIL_NUMBER, DAY_OF_WEEK, MONTH ORDER BY DAY_OF_WEEK, MONTH
"""

AIRCRAFT_PROFILE_COMPLETED_SQL = _BUSIEST_TAIL + """
SELECT TAIL_NUMBER, DAY_OF_WEEK, MONTH, count(*) AS flight_count,
       avg(DEPARTURE_DELAY) AS avg_departure_delay, avg(ARRIVAL_DELAY) AS avg_arrival_delay
FROM flights JOIN tail ON TAIL_NUMBER = tail.t
WHERE ARRIVAL_DELAY IS NOT NULL
GROUP BY TAIL_NUMBER, DAY_OF_WEEK, MONTH ORDER BY DAY_OF_WEEK, MONTH
"""


def season_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Season of each month present, with its row count."""
    flights = read_table(spark, sf_dir, "flights")
    return (
        flights.groupBy("MONTH")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("MONTH", season(F.col("MONTH")).alias("SEASON"), "row_count")
    )


_SEASON_SQL = """CASE WHEN MONTH BETWEEN 3 AND 5 THEN 'Spring' WHEN MONTH BETWEEN 6 AND 8 THEN 'Summer'
  WHEN MONTH BETWEEN 9 AND 11 THEN 'Autumn' WHEN MONTH IS NOT NULL THEN 'Winter' END"""

SEASON_BY_MONTH_SQL = f"""
SELECT MONTH, {_SEASON_SQL} AS SEASON, count(*) AS row_count FROM flights GROUP BY MONTH
"""

CAUSE_COLUMNS = ["AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY"]


def delay_cause_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late-arrival minutes per delay cause, airline and month, with each cause's share.

    Causes are recorded only for flights that landed at least 15 minutes late. Each row
    is expanded into one (cause, minutes) pair per cause with minutes above 0 and one grouped
    aggregate sums them; shares divide by the group's minutes over all causes.
    """
    flights = read_table(spark, sf_dir, "flights")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("cause"), F.col(c).alias("minutes")) for c in CAUSE_COLUMNS
    ]))
    long = flights.select("AIRLINE", "MONTH", pairs.alias("p")).select("AIRLINE", "MONTH", "p.*")
    per_cause = long.where(F.col("minutes") > 0).groupBy("AIRLINE", "MONTH", "cause").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("minutes").cast("long").alias("minutes")
    )
    group_total = F.sum("minutes").over(Window.partitionBy("AIRLINE", "MONTH"))
    return per_cause.withColumn("share", F.try_divide(F.col("minutes"), group_total.cast("double")))


DELAY_CAUSE_BREAKDOWN_SQL = """
WITH long AS (""" + " UNION ALL ".join(
    f"SELECT AIRLINE, MONTH, '{c}' AS cause, {c} AS minutes FROM flights WHERE {c} > 0"
    for c in CAUSE_COLUMNS
) + """),
g AS (SELECT AIRLINE, MONTH, cause, count(*) AS flights, sum(minutes)::BIGINT AS minutes
      FROM long GROUP BY AIRLINE, MONTH, cause)
SELECT *, CASE WHEN sum(minutes) OVER (PARTITION BY AIRLINE, MONTH) = 0 THEN NULL
               ELSE minutes / (sum(minutes) OVER (PARTITION BY AIRLINE, MONTH))::DOUBLE END AS share
FROM g
"""


ROTATION_KEYS = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
ROTATION_COLUMNS = [
    "TAIL_NUMBER", "YEAR", "MONTH", "DAY", "leg_number", "SCHEDULED_DEPARTURE", "AIRLINE", "FLIGHT_NUMBER",
    "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "previous_destination",
    "previous_arrival_delay",
]


def aircraft_rotation_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each leg that an identified aircraft flew on a day beside the leg it flew before.

    Exact repeats count once and cancelled flights weren't flown. Legs are numbered per
    aircraft and date by scheduled departure (then the other columns, NULLs first); the
    previous leg's destination and arrival delay show how delay carries through a rotation.
    An aircraft flies few legs a day, so one shuffle by aircraft and date serves the removal
    of repeats and both windows. Legs without a tail number belong to no rotation.
    """
    flights = read_table(spark, sf_dir, "flights").where("TAIL_NUMBER IS NOT NULL AND CANCELLED = 0")
    legs = flights.repartition(*ROTATION_KEYS).dropDuplicates()
    rest = [c for c in FLIGHT_NAMES if c not in ROTATION_KEYS and c != "SCHEDULED_DEPARTURE"]
    day = Window.partitionBy(*ROTATION_KEYS).orderBy(F.col("SCHEDULED_DEPARTURE").asc_nulls_first(), *R.all_columns_order(rest))
    return legs.select(
        "*", F.row_number().over(day).cast("long").alias("leg_number"),
        F.lag("DESTINATION_AIRPORT").over(day).alias("previous_destination"),
        F.lag("ARRIVAL_DELAY").over(day).alias("previous_arrival_delay"),
    ).select(*ROTATION_COLUMNS)


_ROTATION_ORDER = ", ".join(
    ["SCHEDULED_DEPARTURE ASC NULLS FIRST"]
    + [f"{c} ASC NULLS FIRST" for c in FLIGHT_NAMES if c not in ROTATION_KEYS and c != "SCHEDULED_DEPARTURE"]
)

AIRCRAFT_ROTATION_DELAYS_SQL = f"""
WITH legs AS (
  SELECT *, row_number() OVER w AS leg_number,
         lag(DESTINATION_AIRPORT) OVER w AS previous_destination,
         lag(ARRIVAL_DELAY) OVER w AS previous_arrival_delay
  FROM (SELECT DISTINCT * FROM flights WHERE TAIL_NUMBER IS NOT NULL AND CANCELLED = 0)
  WINDOW w AS (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY {_ROTATION_ORDER}))
SELECT {", ".join(ROTATION_COLUMNS)} FROM legs
"""


def hub_route_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per origin airport: flights, distinct destinations and share of all flights.

    Sizes the hot keys of the network before route joins and groupings. The distinct
    count runs as a two-level aggregate (origin-destination pairs first), so the hub
    is summed per task before any shuffle.
    """
    flights = read_table(spark, sf_dir, "flights")
    pairs = flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(F.count(F.lit(1)).alias("_n"))
    per_origin = pairs.groupBy("ORIGIN_AIRPORT").agg(
        F.sum("_n").cast("long").alias("flight_count"),
        F.count("DESTINATION_AIRPORT").alias("destinations"),
    )
    total = F.sum("flight_count").over(Window.partitionBy(F.lit(1)))
    return per_origin.withColumn("flight_share", F.col("flight_count") / total).orderBy(
        F.col("flight_count").desc(), F.col("ORIGIN_AIRPORT")
    )


HUB_ROUTE_SKEW_REPORT_SQL = """
SELECT ORIGIN_AIRPORT, count(*) AS flight_count, count(DISTINCT DESTINATION_AIRPORT) AS destinations,
       count(*) / (SELECT count(*) FROM flights)::DOUBLE AS flight_share
FROM flights GROUP BY ORIGIN_AIRPORT ORDER BY flight_count DESC, ORIGIN_AIRPORT
"""


def carrier_on_time_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline and month, the share of arrivals at most 15 minutes late and the airline's rank.

    Flights without an arrival delay don't affect the share. The highest share of a month ranks
    first, airlines without arrivals last, and equal shares by code.
    """
    flights = read_table(spark, sf_dir, "flights")
    counts = flights.groupBy("AIRLINE", "MONTH").agg(
        F.count(F.lit(1)).alias("flights"), F.count("ARRIVAL_DELAY").alias("arrivals"),
        F.count_if(F.col("ARRIVAL_DELAY") <= 15).alias("on_time"),
    )
    share = F.try_divide(F.col("on_time").cast("double"), F.col("arrivals"))
    best_first = Window.partitionBy("MONTH").orderBy(F.col("on_time_share").desc_nulls_last(), "AIRLINE")
    return counts.withColumn("on_time_share", share).withColumn("rank", F.row_number().over(best_first))


CARRIER_ON_TIME_RANKING_SQL = """
WITH c AS (SELECT AIRLINE, MONTH, count(*) AS flights, count(ARRIVAL_DELAY) AS arrivals,
                  count(*) FILTER (ARRIVAL_DELAY <= 15) AS on_time FROM flights GROUP BY ALL),
s AS (SELECT *, on_time::DOUBLE / nullif(arrivals, 0) AS on_time_share FROM c)
SELECT *, row_number() OVER (PARTITION BY MONTH ORDER BY on_time_share DESC NULLS LAST, AIRLINE)::INT AS rank FROM s
"""


def cancellation_reason_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline and month, cancelled flights per reason with each reason's share. A missing
    reason is a reason of its own."""
    cancelled = read_table(spark, sf_dir, "flights").where("CANCELLED = 1")
    counts = cancelled.groupBy("AIRLINE", "MONTH", "CANCELLATION_REASON").agg(F.count(F.lit(1)).alias("cancelled_flights"))
    total = F.sum("cancelled_flights").over(Window.partitionBy("AIRLINE", "MONTH"))
    return counts.withColumn("reason_share", F.col("cancelled_flights") / total)


CANCELLATION_REASON_MIX_SQL = """
SELECT AIRLINE, MONTH, CANCELLATION_REASON, count(*) AS cancelled_flights,
       count(*) / (sum(count(*)) OVER (PARTITION BY AIRLINE, MONTH))::DOUBLE AS reason_share
FROM flights WHERE CANCELLED = 1 GROUP BY AIRLINE, MONTH, CANCELLATION_REASON
"""


def recent_delay_features(spark: SparkSession, sf_dir: str, minutes: int = 120) -> DataFrame:
    """How many flights left each flight's origin in the two hours before it, and their mean delay.

    Only flights that were scheduled earlier count, so a forecast made before take-off knows them all.
    Flights whose date or clock time doesn't exist get NULL.
    """
    clock = F.col("SCHEDULED_DEPARTURE")
    planned = F.try_make_timestamp_ntz("YEAR", "MONTH", "DAY", F.floor(clock / 100).cast("int"), clock % 100, F.lit(0))
    key = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE"]
    timed = read_table(spark, sf_dir, "flights").select(
        *key, "DEPARTURE_DELAY",
        (F.unix_date(planned.cast("date")).cast("long") * 1440 + F.hour(planned) * 60 + F.minute(planned)).alias("planned"),
    ).withColumn("actual", F.col("planned") + F.col("DEPARTURE_DELAY"))
    found = O.recent_sums(timed, "ORIGIN_AIRPORT", "planned", "actual", "DEPARTURE_DELAY", minutes, "recent_departures", "recent_minutes")
    return found.select(*key, "recent_departures", F.try_divide("recent_minutes", "recent_departures").alias("recent_delay"))


RECENT_DELAY_FEATURES_SQL = """WITH f AS (
  SELECT *, row_number() OVER () AS id, CASE WHEN SCHEDULED_DEPARTURE < 2400 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
         YEAR, MONTH, DAY, SCHEDULED_DEPARTURE // 100, SCHEDULED_DEPARTURE % 100) AS TIMESTAMP) END AS planned FROM flights),
e AS (SELECT ORIGIN_AIRPORT, planned, planned + DEPARTURE_DELAY * INTERVAL 1 MINUTE AS actual, DEPARTURE_DELAY AS delay FROM f)
SELECT f.YEAR, f.MONTH, f.DAY, f.AIRLINE, f.FLIGHT_NUMBER, f.ORIGIN_AIRPORT, f.SCHEDULED_DEPARTURE,
       CASE WHEN f.planned IS NOT NULL THEN count(e.delay) END AS recent_departures, avg(e.delay) AS recent_delay
FROM f LEFT JOIN e ON e.ORIGIN_AIRPORT = f.ORIGIN_AIRPORT AND e.planned < f.planned AND e.actual < f.planned
                  AND e.actual >= f.planned - INTERVAL 120 MINUTE
GROUP BY f.id, f.YEAR, f.MONTH, f.DAY, f.AIRLINE, f.FLIGHT_NUMBER, f.ORIGIN_AIRPORT, f.SCHEDULED_DEPARTURE, f.planned
"""
