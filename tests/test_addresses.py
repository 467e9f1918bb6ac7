"""Aircraft that share a transponder address, against union-find over all pairs of sightings."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tarmac import jobs
from tarmac.operators.graph import connected_components
from tarmac.plans import addresses
from tarmac.plans.addresses import untangle_shared_addresses
from tarmac.plans.positions import EARTH_RADIUS
from tests.conftest import data_root

SCHEMA = "icao24 string, position_timestamp timestamp_ntz, latitude double, longitude double"
START = datetime(2025, 1, 6, 10, 58)


def meters(a, b):
    (la, lo), (lb, lp) = ((math.radians(r[1]), math.radians(r[2])) for r in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(1, math.sqrt(h)))


def aircraft_of(rows):
    """Expected rows, by comparing every two sightings of an address within three minutes."""
    by_address = defaultdict(set)
    for address, *spot in rows:
        if address is not None and None not in spot:
            by_address[address].add(tuple(spot))
    out = []
    for address, spots in by_address.items():
        spots = sorted(spots)
        parent = list(range(len(spots)))

        def root(i):
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for i, a in enumerate(spots):
            for j in range(i + 1, len(spots)):
                seconds = (spots[j][0] - a[0]).total_seconds()
                if seconds > 180:
                    break
                if meters(a, spots[j]) <= 1000 + 300 * seconds:
                    parent[root(j)] = root(i)
        groups = defaultdict(list)
        for i, spot in enumerate(spots):
            groups[root(i)].append(spot)
        found = [(g[0], g[-1][0], len(g)) for g in groups.values()]
        for k, (first, ended, n) in enumerate(found):
            others = (o for m, o in enumerate(found) if m != k)
            shared = any(c >= 5 and o[0] <= ended and e >= first[0] for o, e, c in others)
            out.append((address, *first, ended, n, shared))
    return sorted(out)


def test_crossing_and_repeated_sightings(spark):
    rng = random.Random(4)
    rows = []
    # Several aircraft per address fly on at once, across hours, the date line and a pole; some pause for about three minutes.
    for address, lat, lon in [("000000", 40, -74), ("000000", 40.3, -74), ("000000", 0, 179.8), ("a", 40, -74), ("b", 89.9, 0), ("b", -10, 5)] * 2:
        at, lat, lon = START + timedelta(seconds=rng.randint(0, 400)), lat + rng.uniform(-0.5, 0), float(lon)
        for _ in range(rng.choice([1, 4, 5, 30])):
            rows.append((address, at, lat, (lon + 180) % 360 - 180))
            at += timedelta(seconds=rng.choice([0, 20, 60, 60, 60, 180, 181]))
            lon += rng.uniform(0, 0.2)
    rows += rows[:9] + [("a", None, 1.0, 1.0), ("a", START, None, 1.0), ("c", START, 1.0, 1.0)]
    found = untangle_shared_addresses(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == aircraft_of(rows)
    assert {r[-1] for r in aircraft_of(rows)} == {True, False}
    assert untangle_shared_addresses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_crowded_address_gives_few_links(spark, monkeypatch):
    """Many aircraft at two distant airports send under one address, across the hour."""
    rng = random.Random(5)
    places = [(40.6, -73.8), (33.9, -118.4)]
    rows = []
    for k in range(400):
        lat, lon = places[k % 2]
        rows.append(("000000", START + timedelta(seconds=k), lat + rng.uniform(-0.4, 0.4), lon + rng.uniform(-0.4, 0.4)))
    links = []
    monkeypatch.setattr(addresses, "connected_components", lambda found: links.append(found.distinct().count()) or connected_components(found))
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, 7)  # an hour comes in many batches
    try:
        found = sorted(map(tuple, untangle_shared_addresses(spark.createDataFrame(rows, SCHEMA)).collect()))
    finally:
        spark.conf.set(batch_rows, before)
    assert found == aircraft_of(rows)
    assert links[0] < len(rows) / 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_positions(spark, folder):
    root = f"{data_root()}/{folder}"
    rows = jobs.stage_positions(spark, root).select("icao24", "position_timestamp", "latitude", "longitude").collect()
    assert sorted(map(tuple, jobs.untangle_shared_addresses(spark, root).collect())) == aircraft_of(rows)
