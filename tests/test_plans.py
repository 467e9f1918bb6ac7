"""Physical plans: no Python UDFs, no Cartesian products, geofencing without a join, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tarmac import jobs
from tests.conftest import data_root

PLANNED = [
    "stage_flights", "flights_with_weather", "build_mart_airport_delays", "build_mart_flight_details",
    "build_mart_weather_impact", "build_mart_airport_congestion", "flights_asof_weather", "aircraft_tracks",
    "holding_episodes", "match_tracks_to_flights", "daily_congestion_peak", "congestion_vs_schedule",
    "quality_gate", "payload_type_profile", "land_flight_boards", "position_state_dedup",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_cartesian(spark, name):
    df = getattr(jobs, name)(spark, f"{data_root()}/sf0.01")
    plan = _plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"


def test_geofence_is_a_projection(spark):
    plan = _plan(jobs.geofence_positions(spark, f"{data_root()}/sf0.01"))
    assert "Join" not in plan and "Exchange" not in plan
    assert "Generate" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.scope_weather_stations(spark, f"{data_root()}/sf0.01"))
    assert "rawOb" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [In(icaoId" in plan or "PushedFilters: [IsNotNull(icaoId), In(icaoId" in plan
