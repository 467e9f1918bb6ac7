"""Flight link components against a union-find over the same edges."""

from __future__ import annotations

from tarmac import jobs
from tarmac.plans import flights as FL
from tests.conftest import data_root


def test_flight_link_components_union_find(spark):
    root = f"{data_root()}/odd"
    flights = jobs.stage_flights(spark, root)
    matches = FL.match_tracks_to_flights(flights, jobs.stage_positions(spark, root)).collect()
    rows = flights.select("flight_iata", "dep_scheduled_utc", "cs_flight_iata").collect()
    nodes = {(r.flight_iata, r.dep_scheduled_utc) for r in rows}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for r in rows:
        if r.cs_flight_iata is not None and r.dep_scheduled_utc is not None and (r.cs_flight_iata, r.dep_scheduled_utc) in nodes:
            union((r.flight_iata, r.dep_scheduled_utc), (r.cs_flight_iata, r.dep_scheduled_utc))
    by_aircraft: dict = {}
    for m in matches:
        by_aircraft.setdefault(m.icao24, []).append((m.flight_iata, m.dep_scheduled_utc))
    for members in by_aircraft.values():
        for other in members[1:]:
            union(members[0], other)
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)

    def order(n):
        return (n[0], n[1] is not None, n[1] or 0)

    want = {n: (min(groups[find(n)], key=order), len(groups[find(n)])) for n in nodes}
    got = jobs.flight_link_components(spark, root).collect()
    assert len(got) == len(nodes)
    for r in got:
        comp, size = want[(r.flight_iata, r.dep_scheduled_utc)]
        assert (r.component_flight_iata, r.component_dep_utc, r.component_size) == (comp[0], comp[1], size)
