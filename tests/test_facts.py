"""Flight records, and the effects on delays against a direct solution."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans.drivers import FACTORS, delay_drivers


def test_flights_find_weather_aircraft_and_landings(spark, sf01):
    facts = jobs.flight_facts(spark, sf01)
    columns = ("arr_flight_category", "icao24", "landed_at")
    found = facts.agg(F.count("*").alias("n"), *[F.count(c).alias(c) for c in columns]).first()
    assert found["n"] == jobs.operating_flights(spark, sf01).count()
    assert all(found[c] > 0 for c in columns)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_effects_solve_the_penalised_equations(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = {(r.factor, r.level): r for r in jobs.delay_drivers(spark, root).collect()}
    rows = [r for r in jobs.flight_facts(spark, root).collect() if r.arr_delay_minutes is not None]
    levels = [
        (r.airline_iata, r.dep_iata, r.arr_iata, r.arr_scheduled_utc and f"{r.arr_scheduled_utc.hour:02}", r.arr_flight_category)
        for r in rows
    ]
    names = sorted({(f, x) for row in levels for f, x in zip(FACTORS, row)}, key=repr)
    place = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(rows), len(names) + 1))
    for i, row in enumerate(levels):
        design[i, [place[name] for name in zip(FACTORS, row)]] = 1
    design[:, -1] = 1
    delays = np.array([r.arr_delay_minutes for r in rows], dtype=float)
    penalty = np.diag([1.0] * len(names) + [0.0])
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ delays)
    assert set(got) == {*names, ("base", None)}
    for name, want in zip([*names, ("base", None)], solution):
        assert got[name].effect_minutes == pytest.approx(want, abs=1e-3)
    for name, i in place.items():
        chosen = delays[design[:, i] == 1]
        assert (got[name].flights, got[name].mean_delay_minutes) == (len(chosen), pytest.approx(chosen.mean()))


def test_no_flights_have_no_drivers(spark, sf01):
    flights = jobs.flight_facts(spark, sf01)
    assert delay_drivers(flights.limit(0)).count() == 0
