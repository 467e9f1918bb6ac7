"""Close aircraft and weather spells against brute force, with rows on the borders of cells, hours and spells."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tarmac.operators.proximity import near_pairs
from tarmac.plans.positions import EARTH_RADIUS, close_aircraft_pairs
from tarmac.plans.weather import weather_spells

START = datetime(2025, 1, 6, 10, 59, 30)


@pytest.mark.parametrize("part_rows", [3, 2000])
def test_near_pairs_in_crowded_cells(spark, part_rows):
    rng = random.Random(1)
    # Whole numbers often differ by exactly the reach, and lie on the borders of cells.
    rows = [(i, float(rng.randint(-40, 40)), rng.randint(0, 30)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, x double, t long")
    found = near_pairs(df, {"x": 2.0, "t": 5}, F.col("a.id") < F.col("b.id"), part_rows)
    want = sorted((a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and abs(a[1] - b[1]) <= 2 and abs(a[2] - b[2]) <= 5)
    assert sorted((r.a.id, r.b.id) for r in found.collect()) == want


def test_near_pairs_deal_out_their_rows_once(spark, tmp_path):
    spark.range(500).selectExpr("id", "id / 10.0D as x").write.parquet(str(tmp_path / "rows"))
    found = near_pairs(spark.read.parquet(str(tmp_path / "rows")), {"x": 0.15}, F.col("a.id") < F.col("b.id"))
    assert len(found.collect()) == 499
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_close_aircraft(spark):
    rng = random.Random(2)
    places = [(40.0, -74.0), (89.99, 10.0), (0.0, 180.0), (0.0, -180.0)]
    rows = []
    for _ in range(500):
        lat, lon = rng.choice(places)
        at = START + timedelta(seconds=rng.choice([0, 10, 11, 20, 31, 60, 90]))
        spot = (lat + rng.uniform(-0.06, 0.0099), lon + rng.uniform(-0.06, 0.06), rng.choice([0.0, 299.0, 300.0, 1199.0, 1201.0]))
        rows.append((f"{rng.randint(0, 40):06x}", at, *spot, rng.choice([False, False, False, True, None])))
    rows += rows[:20] + [("a", START, None, 1.0, 1.0, False), ("b", None, 1.0, 1.0, 1.0, False)]

    def meters(a, b):
        (la, lo), (lb, lp) = ((math.radians(r[2]), math.radians(r[3])) for r in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * EARTH_RADIUS * math.asin(min(1, math.sqrt(h)))

    want: dict[tuple, list] = {}
    usable = [r for r in rows if None not in r[:5] and r[5] is False]
    for a in usable:
        for b in usable:
            if a[0] < b[0] and abs((a[1] - b[1]).total_seconds()) <= 10 and abs(a[4] - b[4]) < 300 and meters(a, b) < 5556:
                at = min(a[1], b[1])
                want.setdefault((a[0], b[0], at.replace(minute=0, second=0)), []).append((at, meters(a, b)))
    schema = "icao24 string, position_timestamp timestamp_ntz, latitude double, longitude double, baro_altitude double, on_ground boolean"
    found = {tuple(r[:3]): r for r in close_aircraft_pairs(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == set(want) and len({k[2] for k in want}) == 2
    for key, close in want.items():
        assert found[key].first_close == min(close)[0]
        assert found[key].close_minutes == len({at.replace(second=0) for at, _ in close})
        assert found[key].closest_meters == pytest.approx(min(m for _, m in close), abs=1e-3)


def test_spells_end_where_the_next_observation_or_silence_begins(spark):
    hours = [(0, 1), (1, 1), (4, 1), (7.5, 1), (8, 2), (8.5, 1), (30, 1), (32, 3)]
    at = lambda h: START + timedelta(hours=h)
    df = spark.createDataFrame([("K", at(h), s) for h, s in hours], "icao_id string, obs_timestamp timestamp_ntz, severity int")
    found = sorted((r.started, r.ended, r.severity) for r in weather_spells(df).collect())
    want = [(0, 7, 1), (7.5, 8, 1), (8, 8.5, 2), (8.5, 11.5, 1), (30, 32, 1), (32, 35, 3)]
    assert found == [(at(a), at(b), s) for a, b, s in want]
