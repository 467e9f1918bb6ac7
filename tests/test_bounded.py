"""Approximate and learned jobs: results within their stated bounds of exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans import marts as M
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


def _rel(est, exact):
    return 0.0 if exact == 0 else abs(est - exact) / exact


def test_approx_aircraft_per_airport_hour(spark, root):
    rows = M.congestion_input(jobs.stage_positions(spark, root))
    exact = rows.groupBy("airport_iata", "ingestion_date", "snapshot_date", "hour_window").agg(
        F.count_distinct("icao24").alias("n"),
        F.count_distinct(F.when(F.col("on_ground") == F.lit(False), F.col("icao24"))).alias("a"),
    )
    est = jobs.approx_aircraft_per_airport_hour(spark, root)
    assert est.count() == exact.count()
    pairs = [(r.n, r.a) for r in exact.collect()]
    ests = sorted((r.aircraft_estimate, r.airborne_estimate) for r in est.collect())
    assert sorted(pairs) == ests or all(
        (n <= 20 and e == n) or _rel(e, n) <= 0.15 for (n, _), (e, _) in zip(sorted(pairs), ests)
    )


def test_approx_daily_aircraft(spark, root):
    pos = jobs.stage_positions(spark, root).filter(F.col("position_timestamp").isNotNull())
    exact = {r.day: (r.rows, r.n) for r in pos.groupBy(F.col("position_timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("icao24").alias("n")).collect()}
    got = jobs.approx_daily_aircraft(spark, root).collect()
    assert {r.day for r in got} == set(exact)
    errs = [_rel(r.aircraft_estimate, exact[r.day][1]) for r in got]
    assert all(r.rows == exact[r.day][0] for r in got)
    assert max(errs) <= 0.06 and sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)


def test_approx_delay_percentiles(spark, root):
    flights = jobs.stage_flights(spark, root).filter(
        F.col("arr_iata").isin("EWR", "ORD", "SFO", "JFK", "LAX", "ATL", "DFW") & F.col("arr_delay_minutes").isNotNull()
    )
    delays: dict = {}
    for r in flights.select("arr_iata", "arr_delay_minutes").collect():
        delays.setdefault(r.arr_iata, []).append(r.arr_delay_minutes)
    for r in jobs.approx_delay_percentiles(spark, root).collect():
        vals = sorted(delays[r.arr_iata])
        n = len(vals)
        assert r.flights == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - rank) for k in ranks) <= tol


def test_heavy_hitters(spark, root):
    boxed = jobs.geofence_positions(spark, root)
    counts = {(r.airport_iata, r.icao24): r.n for r in boxed.groupBy("airport_iata", "icao24").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals: dict = {}
    for (a, _), n in counts.items():
        totals[a] = totals.get(a, 0) + n
    got = {(r.airport_iata, r.icao24): r.sightings_estimate for r in jobs.heavy_hitter_aircraft(spark, root).collect()}
    for key, n in counts.items():
        share = n / totals[key[0]]
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]]


def test_delay_risk_model_scores_test_rows(spark):
    root = f"{data_root()}/sf0.1"
    scored = jobs.delay_risk_model(spark, root).collect()
    assert scored and all(0.0 <= r.probability <= 1.0 for r in scored)
    pos = [r.probability for r in scored if r.label]
    neg = [r.probability for r in scored if not r.label]
    if len(scored) >= 500 and pos and neg:
        wins = 0.0
        neg_sorted = sorted(neg)
        import bisect

        for p in pos:
            lo = bisect.bisect_left(neg_sorted, p)
            hi = bisect.bisect_right(neg_sorted, p)
            wins += lo + 0.5 * (hi - lo)
        auc = wins / (len(pos) * len(neg))
        assert auc >= 0.6, auc


def test_holding_hotspots_partition_candidates(spark):
    from tarmac.functions import holding_flag
    from tarmac.operators.geofence import AIRPORT_BOXES

    root = f"{data_root()}/sf0.01"
    candidates = jobs.geofence_positions(spark, root).filter(holding_flag())
    per_airport = {r.airport_iata: r.n for r in candidates.groupBy("airport_iata").agg(F.count(F.lit(1)).alias("n")).collect()}
    clusters = jobs.holding_hotspot_clusters(spark, root, k=3).collect()
    boxes = {b.airport_iata: b for b in AIRPORT_BOXES}
    totals: dict = {}
    for c in clusters:
        b = boxes[c.airport_iata]
        assert b.lat_min <= c.center_latitude <= b.lat_max and b.lon_min <= c.center_longitude <= b.lon_max
        totals[c.airport_iata] = totals.get(c.airport_iata, 0) + c.positions
    assert totals == per_airport
    assert max(sum(1 for c in clusters if c.airport_iata == a) for a in totals) <= 3


def test_congestion_forecast_beats_persistence(spark):
    root = f"{data_root()}/sf0.1"
    rows = jobs.congestion_forecast(spark, root).collect()
    assert rows and all(r.forecast_aircraft >= 0 for r in rows)
    from tarmac.plans import positions as PO

    hourly = {(r.airport_iata, r.hour_window): r.aircraft
              for r in PO.hourly_aircraft(jobs.geofence_positions(spark, root)).collect()}
    import datetime as dt

    # One hour per airport has no count yet: the one after its last observed hour.
    coming = {r.airport_iata: r.forecast_hour for r in rows if r.actual_aircraft is None}
    rows = [r for r in rows if r.actual_aircraft is not None]
    last = {a: max(h for b, h in hourly if b == a and h is not None) for a in coming}
    assert set(coming) == {r.airport_iata for r in rows}
    assert coming == {a: h + dt.timedelta(hours=1) for a, h in last.items()}
    model_err = sum(abs(r.forecast_aircraft - r.actual_aircraft) for r in rows) / len(rows)
    naive_err = sum(
        abs(hourly.get((r.airport_iata, r.forecast_hour - dt.timedelta(hours=1)), 0) - r.actual_aircraft) for r in rows
    ) / len(rows)
    assert model_err <= naive_err
