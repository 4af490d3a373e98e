"""Delay statistics jobs compared with their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaylab.plans import flights as P
from delaylab.schema import FLIGHT_NAMES, FLIGHT_TYPES
from tests.oracle import assert_same

ORDERED = [
    ("route_delays_with_airports", True),
    ("airport_delay_league", True),
    ("route_month_delays", False),
    ("flights_per_month", True),
    ("mean_arrival_delay_by_month", False),
    ("extreme_arrival_delay_rows", False),
    ("top_delayed_flights", True),
    ("weekday_delays", True),
    ("monthly_delays", True),
    ("compare_monthly_delay_means", True),
    ("aircraft_profile", True),
    ("aircraft_profile_completed", True),
    ("season_by_month", False),
    ("delay_cause_breakdown", False),
    ("aircraft_rotation_delays", False),
    ("carrier_on_time_ranking", False),
    ("cancellation_reason_mix", False),
    ("hub_route_skew_report", True),
    ("recent_delay_features", False),
]


@pytest.mark.parametrize("name,ordered", ORDERED)
def test_job_matches_sql(spark, sf_dir, name, ordered):
    df = getattr(P, name)(spark, sf_dir)
    assert_same(df, getattr(P, name.upper() + "_SQL"), sf_dir, ordered)


@pytest.mark.parametrize("name,ordered", ORDERED)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, ordered):
    df = getattr(P, name)(spark, odd_dir)
    assert_same(df, getattr(P, name.upper() + "_SQL"), odd_dir, ordered)


@pytest.mark.parametrize("name", ["weekday_delays", "monthly_delays", "aircraft_profile",
                                  "aircraft_profile_completed"])
def test_sql_text_and_dataframe_forms_agree(spark, sf_dir, name):
    job = getattr(P, name)
    a = [tuple(r) for r in job(spark, sf_dir).collect()]
    b = [tuple(r) for r in job(spark, sf_dir, use_sql=True).collect()]
    assert a == b


def test_flagship_routes_out_of_a_given_origin(spark, sf_dir):
    df = P.route_delays_with_airports(spark, sf_dir, 2023, 1, "NO_SUCH_AIRPORT")
    assert df.count() == 0


def _flights(spark, path, rows):
    """Stores made-up flights with the given columns; the others are NULL."""
    names = list(rows[0])
    table = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ", ".join(
        f"{n} {FLIGHT_TYPES[n]}" for n in names))
    rest = [F.lit(None).cast(FLIGHT_TYPES[n]).alias(n) for n in FLIGHT_NAMES if n not in names]
    table.select("*", *rest).write.parquet(f"{path}/flights.parquet")
    return str(path)


def test_rotation_skips_repeats_and_cancelled_flights(spark, tmp_path):
    leg = lambda at, to, cancelled=0, delay=5: dict(
        TAIL_NUMBER="N1", YEAR=2023, MONTH=1, DAY=2, SCHEDULED_DEPARTURE=at, DESTINATION_AIRPORT=to,
        CANCELLED=cancelled, ARRIVAL_DELAY=delay)
    folder = _flights(spark, tmp_path, [leg(800, "AAA"), leg(800, "AAA"), leg(900, "BBB", 1, None), leg(1000, "CCC", delay=9)])
    rows = P.aircraft_rotation_delays(spark, folder).orderBy("leg_number").collect()
    assert [(r.leg_number, r.DESTINATION_AIRPORT, r.previous_destination, r.previous_arrival_delay) for r in rows] == [
        (1, "AAA", None, None), (2, "CCC", "AAA", 5)]


def test_causes_count_only_flights_with_minutes(spark, tmp_path):
    late = lambda security, weather: dict(AIRLINE="XX", MONTH=1, SECURITY_DELAY=security, WEATHER_DELAY=weather)
    rows = P.delay_cause_breakdown(spark, _flights(spark, tmp_path, [late(0, 20), late(10, 10), late(None, None)])).collect()
    assert {r.cause: (r.flights, r.minutes, r.share) for r in rows} == {"SECURITY_DELAY": (1, 10, 0.25), "WEATHER_DELAY": (2, 30, 0.75)}


def test_recent_departures_across_midnight_and_early_ones(spark, tmp_path):
    """Also with repeats, delays of days, clock times that don't exist, and flights that left before their time."""
    flight = lambda day, at, delay, origin="AAA": dict(
        YEAR=2023, MONTH=2, DAY=day, AIRLINE="ZZ", FLIGHT_NUMBER=1, ORIGIN_AIRPORT=origin, SCHEDULED_DEPARTURE=at, DEPARTURE_DELAY=delay)
    rows = [flight(1, at, delay) for at, delay in [(2200, 0), (2230, 100), (2359, -15), (2359, None), (2400, 5), (1275, 5)]] * 2
    rows += [flight(2, at, delay) for at, delay in [(0, 0), (0, -30), (1, 1500), (10, -130), (159, 3), (200, 0)]]
    rows += [flight(3, at, 0) for at in (0, 100, 101, 200)] + [flight(30, 5, 5), flight(2, 1, 0, "aaa")]
    folder = _flights(spark, tmp_path, rows)
    found = P.recent_delay_features(spark, folder)
    assert_same(found, P.RECENT_DELAY_FEATURES_SQL, folder)
    assert found.where("recent_departures is null").count() == 5 and found.where("recent_departures > 2").count() > 0
