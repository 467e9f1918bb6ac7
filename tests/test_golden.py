"""A hand-worked example: a few flights, reports and positions with known mart results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.plans import marts as M
from tarmac.plans import staging as S

FLIGHT_SCHEMA = (
    "flight_iata string, flight_icao string, airline_iata string, dep_iata string, arr_iata string, "
    "dep_time_utc string, arr_time string, arr_time_utc string, dep_delayed double, arr_delayed double, "
    "duration double, status string, cs_flight_iata string, dep_time_ts bigint, _fetched_at string"
)
WEATHER_SCHEMA = (
    "icaoId string, obsTime bigint, temp double, wdir string, wspd double, visib string, cover string, "
    "clouds array<struct<cover:string,base:int>>, fltCat string, name string, rawOb string, "
    "_fetched_at string, _source string"
)
POSITION_SCHEMA = (
    "icao24 string, callsign string, origin_country string, time_position bigint, last_contact bigint, "
    "longitude double, latitude double, baro_altitude double, on_ground boolean, velocity double, "
    "true_track double, vertical_rate double, geo_altitude double, squawk string, spi boolean, "
    "position_source int, _fetched_at string, _source string, date date"
)

DAY = "2024-03-01"
T0 = 1709251200  # 2024-03-01 00:00:00 UTC


def _flight(fid, airline, dep, arr, hour, status, delay, fetched_hour):
    return (fid, None, airline, dep, arr, f"{DAY} {hour:02d}:00", f"{DAY} {hour + 2:02d}:00",
            f"{DAY} {hour + 2:02d}:00", None, delay, 120.0, status, None, T0 + hour * 3600,
            f"{DAY}T{fetched_hour:02d}:00:00.000000+00:00")


@pytest.fixture(scope="module")
def staged(spark):
    flights = spark.createDataFrame(
        [
            _flight("UA1", "UA", "ORD", "EWR", 10, "active", 10.0, 10),
            _flight("UA1", "UA", "ORD", "EWR", 10, "landed", 30.0, 13),
            _flight("DL2", "DL", "ATL", "EWR", 11, "cancelled", None, 13),
            _flight("AA3", "AA", "JFK", "BOS", 12, "landed", 0.0, 13),
            _flight(None, "AA", "JFK", "LAX", 12, "active", 5.0, 13),
        ],
        FLIGHT_SCHEMA,
    )
    weather = spark.createDataFrame(
        [
            ("KEWR", T0 + 9 * 3600 + 51 * 60, 10.0, "270", 5.0, "10+", "CLR", [], "VFR", "Newark", "METAR", f"{DAY}T10:00:00+00:00", "noaa_metar"),
            ("KEWR", T0 + 9 * 3600 + 51 * 60, 10.0, "270", 5.0, "10+", "CLR", [], "VFR", "Newark", "METAR", f"{DAY}T10:30:00+00:00", "noaa_metar"),
            ("KEWR", T0 + 12 * 3600 + 51 * 60, 7.0, "90", 20.0, "2", "OVC", [], "IFR", "Newark", "METAR", f"{DAY}T13:00:00+00:00", "noaa_metar"),
            (None, T0 + 12 * 3600 + 51 * 60, 0.0, "0", 0.0, "10", "CLR", [], "VFR", "?", "METAR", f"{DAY}T13:00:00+00:00", "noaa_metar"),
        ],
        WEATHER_SCHEMA,
    )
    return S.stage_flights(flights), S.stage_weather(weather)


def test_staging_counts(staged):
    flights, weather = staged
    assert flights.count() == 3
    assert weather.count() == 3
    assert flights.filter(F.col("flight_iata") == "UA1").first()["flight_status"] == "landed"


def test_pairs_and_impact(staged):
    flights, weather = staged
    assert M.flights_with_weather(flights, weather).count() == 7
    impact = M.mart_weather_impact(flights, weather)
    got = sorted((r["flight_category"], r["flights_in_category"], r["weather_severity_rank"]) for r in impact.collect())
    assert got == sorted([("VFR", 4, 1)] * 4 + [("IFR", 2, 3)] * 2)


def test_airport_delays(staged):
    flights, weather = staged
    rows = {
        (r["airport_iata"], r["weather_category"]): tuple(r)[3:]
        for r in M.mart_airport_delays(flights, weather).collect()
    }
    assert rows[("EWR", "VFR")] == (4, 2, 2, 30.0, 30, 50.0, 50.0, 10.0, 5.0)
    assert rows[("EWR", "IFR")] == (2, 1, 1, 30.0, 30, 50.0, 50.0, 7.0, 20.0)
    assert rows[("BOS", None)] == (1, 0, 0, 0.0, 0, 0.0, 0.0, None, None)


def _pos(icao, lat, lon, ground, alt, vel, rate):
    return (icao, "TEST    ", "US", T0 + 10 * 3600 + 600, T0 + 10 * 3600 + 600, lon, lat, alt, ground, vel,
            0.0, rate, None, "1200", False, 0, f"{DAY}T10:10:05.000000+00:00", "opensky", dt.date(2024, 3, 1))


def test_unreadable_time_fails_staging(spark):
    bad = spark.createDataFrame([_flight("ZZ9", "ZZ", "EWR", "ORD", 10, "active", 1.0, 11)], FLIGHT_SCHEMA).withColumn(
        "dep_time_utc", F.lit("not a time")
    )
    with pytest.raises(Exception, match="unreadable timestamp"):
        S.stage_flights(bad).collect()


def test_delay_propagation_on_built_rotation(spark):
    from tarmac.plans import flights as FL

    # Made-up rotations for the test: a1 flies UA1, UA2, UA3, then UA4 from elsewhere and UA5 days later;
    # a2 flies only UA9; the shared address seems to fly UA1 and UA2 too.
    day = lambda d, h: dt.datetime(2024, 3, d, h)
    rows = [
        ("UA1", "SFO", "LAX", day(1, 8), day(1, 10), 25, 5),
        ("UA2", "LAX", "JFK", day(1, 11), day(1, 13), 10, 20),
        ("UA3", "JFK", "ORD", day(2, 1), day(2, 3), None, 0),
        ("UA4", "ATL", "DFW", day(2, 6), day(2, 8), 1, 2),
        ("UA5", "DFW", "SFO", day(5, 6), day(5, 8), 1, 2),
        ("UA9", "SFO", "LAX", day(1, 9), day(1, 11), 3, 1),
    ]
    flights = spark.createDataFrame(
        rows,
        "flight_iata string, dep_iata string, arr_iata string, dep_scheduled_utc timestamp_ntz, "
        "arr_scheduled_utc timestamp_ntz, arr_delay_minutes int, dep_delay_minutes int",
    )
    tracked = [(r[0], r[3], "a2" if r[0] == "UA9" else "a1") for r in rows] + [(r[0], r[3], "000000") for r in rows[:2]]
    matches = spark.createDataFrame(tracked, "flight_iata string, dep_scheduled_utc timestamp_ntz, icao24 string")
    got = sorted(
        (r.inbound_flight_iata, r.flight_iata, r.inbound_arr_delay_minutes, r.dep_delay_minutes, r.turnaround_minutes)
        for r in FL.delay_propagation(flights, matches).collect()
    )
    assert got == [("UA1", "UA2", 25, 20, 60.0), ("UA2", "UA3", 10, 0, 720.0)]
