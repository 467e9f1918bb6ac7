"""Telling apart aircraft that send under one transponder address.

Unconfigured transponders share default addresses, so counts of addresses
make an airport look emptier than it is.  Two sightings of an address belong
to one aircraft if it can have flown from one to the other, directly or by way
of further sightings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.operators.graph import connected_components
from tarmac.operators.proximity import near_pairs
from tarmac.operators.sequence import HOUR, epoch_seconds, with_running
from tarmac.plans.positions import EARTH_RADIUS, surface_distance
from tarmac.session import stored

# Executors get these functions with the job, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SECONDS, SLACK_METERS, METERS_PER_SECOND = 180, 1_000.0, 300.0
# Aircraft seen less often may be stray positions, and do not make an address shared.
MIN_SIGHTINGS = 5

# Most seconds between linked sightings, and how far apart they may be: metres, and metres for each second.
Limits = tuple[float, float, float]


def _merged(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups`` with each group of ``a`` joined to that of ``b``; a group is named by its first row."""
    root = np.arange(len(groups))
    while len(a):
        root[np.maximum(a, b)] = np.minimum(a, b)
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root[groups]


def _linked_rows(first: np.ndarray, seconds: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, limits: Limits) -> np.ndarray:
    """For each row, the first of the rows it is linked to, directly or through others.

    Rows come by time within stretches, of which ``first`` names the first
    row.  Each is compared with the one before, then with the second before,
    and so on; rows known to belong together are not compared again.
    """
    max_seconds, slack_meters, meters_per_second = limits
    lat, lon = np.radians(latitude), np.radians(longitude)

    def linked(i: np.ndarray, back: int) -> np.ndarray:
        j = i - back
        h = np.sin((lat[i] - lat[j]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[j]) * np.sin((lon[i] - lon[j]) / 2) ** 2
        meters = 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
        return meters <= slack_meters + meters_per_second * (seconds[i] - seconds[j])

    rows = np.arange(len(seconds))
    groups, back = rows, 1
    while True:
        rows = rows[rows - back >= first[rows]]
        rows = rows[seconds[rows] - seconds[rows - back] <= max_seconds]
        if not len(rows):
            return groups
        apart = rows[groups[rows] != groups[rows - back]]
        apart = apart[linked(apart, back)]
        if back == 1:  # a chain of neighbours starts where one is not linked to the one before
            starts = np.arange(len(seconds))
            starts[apart] = 0
            groups = np.maximum.accumulate(starts)
        elif len(apart):
            groups = _merged(groups, groups[apart], groups[apart - back])
        back += 1


def _with_runs(sightings: DataFrame, limits: Limits) -> DataFrame:
    """Add ``run``, which numbers the sets of sightings of an address and hour that are linked, directly or through others of that hour."""
    columns = ["icao24", "hour", "seconds", "at", "latitude", "longitude"]

    def number(table: pa.Table) -> pa.RecordBatch:
        """Number the runs of whole hours."""
        new = _starts(table)
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        spots = [table[name].to_numpy() for name in ("seconds", "latitude", "longitude")]
        groups = _linked_rows(first, *spots, limits)
        return table.append_column("number", pa.array(groups - first)).combine_chunks().to_batches()[0]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the hour that the next batch may go on with
        for batch in filter(len, batches):
            # The last row held tells whether the batch starts with another hour.
            before = [held[-1].slice(len(held[-1]) - 1)] if held else []
            starts = np.flatnonzero(_starts(pa.Table.from_batches([*before, batch]))[len(before) :])
            if held and len(starts):
                yield number(pa.Table.from_batches([*held, batch.slice(0, starts[-1])]))
                held = []
            elif len(starts) and starts[-1]:
                yield number(pa.Table.from_batches([batch.slice(0, starts[-1])]))
            held.append(batch.slice(starts[-1]) if len(starts) else batch)
        if held:
            yield number(pa.Table.from_batches(held))

    hours = sightings.withColumn("hour", F.floor(F.col("seconds") / HOUR)).select(*columns)
    by_time = hours.repartition("icao24", "hour").sortWithinPartitions("icao24", "hour", "seconds")
    placed = by_time.mapInArrow(numbered, StructType([*hours.schema.fields, StructField("number", LongType())]))
    return placed.withColumn("run", F.struct("icao24", "hour", "number")).drop("hour", "number")


def _starts(table: pa.Table) -> np.ndarray:
    """Whether each row has another address or hour than the one before."""
    new = np.ones(len(table), bool)
    for k, name in enumerate(("icao24", "hour")):
        column = table[name].combine_chunks()
        other = pc.fill_null(pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)), True).to_numpy(zero_copy_only=False)
        new[1:] = other if k == 0 else new[1:] | other
    return new


def _with_shared(aircraft: DataFrame, min_sightings: int) -> DataFrame:
    """Add ``shared``: whether another aircraft of the address with enough sightings was seen in an overlapping time.

    Those that overlap are those that started by the end, less those that
    ended before the start; so two running counts replace comparing pairs.
    """
    counts = (F.col("sightings") >= min_sightings).cast("long")
    none = F.lit(0).cast("long")
    starts = aircraft.select("icao24", F.col("started").alias("at"), counts.alias("starts"), none.alias("ends"))
    ends = aircraft.select("icao24", F.col("ended").alias("at"), none.alias("starts"), counts.alias("ends"))
    moments = starts.unionByName(ends).groupBy("icao24", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    moments = stored(moments, "address_moments")
    begun = with_running(moments, ["icao24"], "at", F.col("starts"), "sum", "begun")
    over = with_running(moments, ["icao24"], "at", F.col("ends"), "sum", "over")
    both = aircraft.join(begun.select("icao24", F.col("at").alias("ended"), "begun"), ["icao24", "ended"]).join(
        over.select("icao24", F.col("at").alias("started"), (F.col("over") - F.col("ends")).alias("over")), ["icao24", "started"]
    )
    return both.withColumn("shared", F.col("begun") - F.col("over") - counts > 0)


def untangle_shared_addresses(
    positions: DataFrame,
    max_seconds: int = MAX_SECONDS,
    slack_meters: float = SLACK_METERS,
    meters_per_second: float = METERS_PER_SECOND,
    min_sightings: int = MIN_SIGHTINGS,
) -> DataFrame:
    """One row per aircraft: its address, first and last sighting, their number, and whether others used the address meanwhile.

    Sightings of an address are linked if they are at most ``max_seconds``
    apart and no further than ``slack_meters`` plus ``meters_per_second`` for
    the time between them.  Sightings without a time or place are left out;
    repeated ones count once.

    The sightings of an address and hour are joined to runs first.  Only links
    across the hour are then left to find, between sightings near its start or
    end, so a crowded address does not fill the graph with its links.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    known = F.col("position_timestamp").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    sightings = positions.filter(known).select("icao24", F.col("position_timestamp").alias("at"), "latitude", "longitude").distinct()

    def linked(a: str, b: str) -> Column:
        seconds = F.abs(F.col(f"{a}seconds") - F.col(f"{b}seconds"))
        meters = surface_distance(*[F.col(f"{side}{name}") for side in (a, b) for name in ("latitude", "longitude")])
        return (seconds <= max_seconds) & (meters <= slack_meters + meters_per_second * seconds)

    limits = (max_seconds, slack_meters, meters_per_second)
    runs = stored(_with_runs(sightings.withColumn("seconds", epoch_seconds("at")), limits), "address_runs")
    begins = F.col("run.hour") * HOUR
    at_border = (F.col("seconds") - max_seconds < begins) | (F.col("seconds") + max_seconds >= begins + HOUR)
    spots = runs.filter(at_border).withColumns(
        {
            "x": EARTH_RADIUS * F.cos(lat) * F.cos(lon),
            "y": EARTH_RADIUS * F.cos(lat) * F.sin(lon),
            "z": EARTH_RADIUS * F.sin(lat),
        }
    )
    reach = slack_meters + meters_per_second * max_seconds
    near = near_pairs(
        spots, {"seconds": max_seconds, "x": reach, "y": reach, "z": reach}, F.col("a.run.hour") < F.col("b.run.hour"), same=["icao24"]
    )
    links = near.filter(linked("a.", "b.")).select(F.col("a.run").alias("a"), F.col("b.run").alias("b"))
    first = F.min(F.struct("at", "latitude", "longitude")).alias("first")
    seen = runs.groupBy("run").agg(first, F.max("at").alias("ended"), F.count(F.lit(1)).alias("sightings"))
    joined = seen.join(connected_components(links).withColumnRenamed("node", "run"), "run", "left")
    aircraft = joined.groupBy(F.coalesce("component", "run").alias("run")).agg(
        F.min("first").alias("first"), F.max("ended").alias("ended"), F.sum("sightings").alias("sightings")
    )
    aircraft = aircraft.select("run.icao24", F.col("first.at").alias("started"), "first.latitude", "first.longitude", "ended", "sightings")
    return _with_shared(stored(aircraft, "address_aircraft"), min_sightings).select(
        "icao24",
        "started",
        F.col("latitude").alias("start_latitude"),
        F.col("longitude").alias("start_longitude"),
        "ended",
        "sightings",
        "shared",
    )
