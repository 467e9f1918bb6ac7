"""Properties of the models on the given tables and on generated inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators.dedup import latest_per_key
from tarmac.operators.sequence import with_previous
from tarmac.plans import marts as M
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


def test_pair_count_is_sum_of_max_one_matches(spark, root):
    flights, weather = jobs.stage_flights(spark, root), jobs.stage_weather(spark, root)
    per_station = weather.groupBy(F.substring("icao_id", 2, 100).alias("a")).agg(F.count(F.lit(1)).alias("n"))
    expected = (
        flights.join(per_station, flights.arr_iata == per_station.a, "left")
        .agg(F.sum(F.coalesce("n", F.lit(1)))).first()[0]
    )
    assert M.flights_with_weather(flights, weather).count() == expected


def test_holding_within_airborne_within_aircraft(spark, root):
    mart = jobs.build_mart_airport_congestion(spark, root)
    bad = mart.filter(
        (F.col("possible_holding") > F.col("aircraft_airborne"))
        | (F.col("aircraft_airborne") > F.col("aircraft_count"))
        | (F.col("aircraft_on_ground") > F.col("aircraft_count"))
    )
    assert bad.count() == 0


def test_staging_is_idempotent(spark, root):
    raw = jobs.T.flight_snapshots(spark, root)
    once = jobs.S.latest_flight_snapshots(raw)
    twice = jobs.S.latest_flight_snapshots(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "x", "y", None]),
        st.integers(min_value=0, max_value=20_000),
        st.integers(min_value=0, max_value=3),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_generated_previous_matches_window(spark, data):
    base = dt.datetime(2025, 1, 1)
    uniq = {(k, base + dt.timedelta(seconds=s)): v for k, s, v in data}
    df = spark.createDataFrame([(k, t, v) for (k, t), v in uniq.items()], "k string, ts timestamp_ntz, v int")
    w = Window.partitionBy("k").orderBy("ts")
    want = sorted(map(tuple, df.select("k", "ts", F.lag("v").over(w)).collect()), key=repr)
    got = with_previous(df, ["k"], "ts", ["v"], bucket_seconds=1800).select("k", "ts", F.col("prev")["v"])
    assert sorted(map(tuple, got.collect()), key=repr) == want


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_generated_latest_per_key_matches_max(spark, data):
    df = spark.createDataFrame(data, "k string, s int, v int")
    got = {(r.k): (r.s, r.v) for r in latest_per_key(df, ["k"], ["s"]).collect()}
    want: dict = {}
    for k, s, v in data:
        if k not in want or (s, v) > want[k]:
            want[k] = (s, v)
    assert got == want
