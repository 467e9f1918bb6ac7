"""Aircraft position analytics: scoping, deduplication, tracks, landings, holding and congestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import MONITORED_AIRPORTS, holding_flag, safe_percent, severity_rank, truncate_hour
from tarmac.operators.asof import asof_latest
from tarmac.operators.geofence import CONUS, inside
from tarmac.operators.proximity import near_pairs
from tarmac.operators.sequence import HOUR, epoch_seconds, gap_runs, with_previous, with_running
from tarmac.plans.flights import pearson
from tarmac.plans.marts import congestion_input
from tarmac.session import stored

# Tracks split where sightings are more than this many seconds apart.
TRACK_GAP_SECONDS = 600
# A landing needs its airborne sighting at most this many seconds before touchdown.
LANDING_GAP_SECONDS = 600
# Holding sightings further apart than this end an episode.
HOLDING_GAP_SECONDS = 300
# A position fetched more than this many seconds after its timestamp is stale.
STALE_SECONDS = 60
# Usual separation of aircraft: 3 nautical miles apart or 300 metres in height; sightings this close in time are compared.
SEPARATION_METERS, SEPARATION_HEIGHT, SEPARATION_SECONDS = 5556.0, 300.0, 10
EARTH_RADIUS = 6_371_000.0


def scope_positions_conus(raw_positions: DataFrame) -> DataFrame:
    """Raw aircraft states inside the continental US polling area (bounds inclusive)."""
    return raw_positions.filter(inside(CONUS, F.col("latitude"), F.col("longitude")))


def holding_candidates(boxed: DataFrame) -> DataFrame:
    """Box-matched positions meeting the holding rule (airborne, below 3000, level)."""
    return boxed.filter(holding_flag()).select(
        "airport_iata", "icao24", "position_timestamp", "baro_altitude", "vertical_rate"
    )


def position_state_dedup(raw_positions: DataFrame) -> DataFrame:
    """One row per (icao24, time_position): newest fetch stamp, sightings and distinct coordinates.

    Distinct coordinates are counted in two map-side-combined steps
    (distinct (key, position) first), not with an ``Expand``.
    """
    rows = raw_positions.filter(F.col("icao24").isNotNull() & F.col("time_position").isNotNull())
    key = ["icao24", "time_position"]
    has_pos = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    per_pos = rows.groupBy(*key, F.when(has_pos, F.struct("latitude", "longitude")).alias("_pos")).agg(
        F.max("_fetched_at").alias("_f"), F.count(F.lit(1)).alias("_n")
    )
    return per_pos.groupBy(*key).agg(
        F.max("_f").alias("_fetched_at"),
        F.sum("_n").cast("long").alias("sightings"),
        F.count("_pos").alias("positions"),
    )


def aircraft_tracks(positions: DataFrame, max_gap_seconds: int = TRACK_GAP_SECONDS) -> DataFrame:
    """Each aircraft's sightings split into tracks wherever consecutive timestamps are over the gap apart."""
    stamps = (
        positions.filter(F.col("position_timestamp").isNotNull())
        .groupBy("icao24", "position_timestamp")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("baro_altitude").alias("_min_alt"),
            F.max(F.coalesce(F.col("on_ground"), F.lit(False))).alias("_ground"),
        )
    )
    runs = gap_runs(stamps, ["icao24"], "position_timestamp", max_gap_seconds, HOUR, name="track_start")
    return runs.groupBy("icao24", "track_start").agg(
        F.max("position_timestamp").alias("track_end"),
        F.count(F.lit(1)).alias("sightings"),
        F.sum("_rows").cast("long").alias("rows"),
        F.min("_min_alt").alias("min_baro_altitude"),
        F.max("_ground").alias("touched_ground"),
    ).select("icao24", "track_start", "track_end", "sightings", "rows", "min_baro_altitude", "touched_ground")


def _stamps_with_flag(boxed: DataFrame, flag: F.Column, name: str) -> DataFrame:
    return (
        boxed.filter(F.col("position_timestamp").isNotNull())
        .groupBy("airport_iata", "icao24", "position_timestamp")
        .agg(F.max(flag).alias(name))
    )


def detected_landings(boxed: DataFrame, max_gap_seconds: int = LANDING_GAP_SECONDS) -> DataFrame:
    """Ground sightings whose previous sighting (same airport area and aircraft) was airborne and recent."""
    stamps = _stamps_with_flag(
        boxed.filter(F.col("on_ground").isNotNull()), F.col("on_ground"), "_ground"
    )
    p = with_previous(stamps, ["airport_iata", "icao24"], "position_timestamp", ["_ground"], HOUR, name="_p")
    gap = epoch_seconds("position_timestamp") - epoch_seconds(F.col("_p")["position_timestamp"])
    landed = p.filter(
        F.col("_ground") & F.col("_p").isNotNull() & ~F.col("_p")["_ground"] & (gap <= F.lit(max_gap_seconds))
    )
    return landed.select(
        "airport_iata",
        "icao24",
        F.col("position_timestamp").alias("landed_at"),
        F.col("_p")["position_timestamp"].alias("airborne_at"),
    )


def holding_episodes(boxed: DataFrame, max_gap_seconds: int = HOLDING_GAP_SECONDS) -> DataFrame:
    """Maximal runs of holding sightings per aircraft and airport, at least two sightings long."""
    keys = ["airport_iata", "icao24"]
    stamps = _stamps_with_flag(boxed, holding_flag(), "_hold")
    p = with_previous(stamps, keys, "position_timestamp", ["_hold"], HOUR, name="_p")
    gap = epoch_seconds("position_timestamp") - epoch_seconds(F.col("_p")["position_timestamp"])
    starts = p.filter("_hold").withColumn(
        "_start", F.col("_p").isNull() | ~F.col("_p")["_hold"] | (gap > F.lit(max_gap_seconds))
    )
    labelled = with_running(
        starts, keys, "position_timestamp", F.when(F.col("_start"), F.col("position_timestamp")), "max", "started", HOUR
    )
    episodes = labelled.groupBy(*keys, "started").agg(
        F.max("position_timestamp").alias("ended"), F.count(F.lit(1)).alias("sightings")
    )
    return episodes.filter(F.col("sightings") >= 2).select(
        *keys,
        "started",
        "ended",
        ((epoch_seconds("ended") - epoch_seconds("started")) / F.lit(60.0)).alias("minutes"),
        "sightings",
    )


def position_staleness(boxed: DataFrame, stale_seconds: int = STALE_SECONDS) -> DataFrame:
    """Per airport area and fetch day: rows, rows without a time, stale rows and the oldest age."""
    age_us = F.timestamp_diff("MICROSECOND", F.col("position_timestamp"), F.col("fetched_at"))
    agg = boxed.groupBy("airport_iata", F.col("fetched_at").cast("date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("position_timestamp").isNull(), 1)).alias("no_time"),
        F.count(F.when(age_us > F.lit(stale_seconds * 1_000_000), 1)).alias("stale"),
        F.max(age_us).alias("_max_age_us"),
    )
    return agg.select(
        "airport_iata",
        "snapshot_date",
        "rows",
        "no_time",
        "stale",
        safe_percent("stale", F.col("rows") - F.col("no_time")).alias("stale_pct"),
        F.floor(F.col("_max_age_us") / F.lit(1_000_000)).cast("long").alias("max_age_seconds"),
    )


def hourly_aircraft(boxed: DataFrame) -> DataFrame:
    """Distinct aircraft per (airport area, hour of position time), NULL hours excluded.

    Counted as distinct (airport, hour, aircraft) first, then rows per group:
    two map-side-combined aggregations.
    """
    per_aircraft = (
        boxed.filter(F.col("position_timestamp").isNotNull())
        .select("airport_iata", truncate_hour("position_timestamp").alias("hour_window"), "icao24")
        .distinct()
    )
    return per_aircraft.groupBy("airport_iata", "hour_window").agg(F.count(F.lit(1)).alias("aircraft"))


def top_congested_hours(boxed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest airport-hours by distinct aircraft (a top-k: the limit is the report)."""
    top = hourly_aircraft(boxed).orderBy(
        F.col("aircraft").desc(), F.col("hour_window").desc(), F.col("airport_iata").asc()
    ).limit(k)
    w = Window.orderBy(F.col("aircraft").desc(), F.col("hour_window").desc(), F.col("airport_iata").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "airport_iata", "hour_window", "aircraft")


def daily_congestion_peak(boxed: DataFrame) -> DataFrame:
    """Per airport area and day: busiest hour (earliest on ties), its count, active hours, daily aircraft."""
    hourly = hourly_aircraft(boxed).withColumn("day", F.col("hour_window").cast("date"))
    peaks = hourly.groupBy("airport_iata", "day").agg(
        F.max_by(F.col("hour_window"), F.struct(F.col("aircraft"), -epoch_seconds("hour_window"))).alias("peak_hour"),
        F.max("aircraft").alias("peak_aircraft"),
        F.count(F.lit(1)).alias("hours_observed"),
    )
    daily = (
        boxed.filter(F.col("position_timestamp").isNotNull())
        .select("airport_iata", F.col("position_timestamp").cast("date").alias("day"), "icao24")
        .distinct()
        .groupBy("airport_iata", "day")
        .agg(F.count(F.lit(1)).alias("daily_aircraft"))
    )
    return peaks.join(daily, ["airport_iata", "day"], "inner").select(
        "airport_iata", "day", "peak_hour", "peak_aircraft", "hours_observed", "daily_aircraft"
    )


def congestion_vs_schedule(flights: DataFrame, boxed: DataFrame, airports=MONITORED_AIRPORTS) -> DataFrame:
    """Scheduled departures and arrivals against tracked aircraft per monitored airport and UTC hour."""
    codes = list(airports)
    deps = (
        flights.filter(F.col("dep_iata").isin(codes) & F.col("dep_scheduled_utc").isNotNull())
        .groupBy(F.col("dep_iata").alias("airport_iata"), truncate_hour("dep_scheduled_utc").alias("hour"))
        .agg(F.count(F.lit(1)).alias("scheduled_departures"))
    )
    arrs = (
        flights.filter(F.col("arr_iata").isin(codes) & F.col("arr_scheduled_utc").isNotNull())
        .groupBy(F.col("arr_iata").alias("airport_iata"), truncate_hour("arr_scheduled_utc").alias("hour"))
        .agg(F.count(F.lit(1)).alias("scheduled_arrivals"))
    )
    tracked = hourly_aircraft(boxed.filter(F.col("airport_iata").isin(codes))).select(
        "airport_iata", F.col("hour_window").alias("hour"), F.col("aircraft").alias("tracked_aircraft")
    )
    out = deps.join(arrs, ["airport_iata", "hour"], "full").join(tracked, ["airport_iata", "hour"], "full")
    return out.select(
        "airport_iata",
        "hour",
        F.coalesce("scheduled_departures", F.lit(0)).cast("long").alias("scheduled_departures"),
        F.coalesce("scheduled_arrivals", F.lit(0)).cast("long").alias("scheduled_arrivals"),
        F.coalesce("tracked_aircraft", F.lit(0)).cast("long").alias("tracked_aircraft"),
    )


def congestion_weather_correlation(
    boxed: DataFrame, observations: DataFrame, airports=MONITORED_AIRPORTS, lookback_hours: int = 3
) -> DataFrame:
    """Per monitored airport: correlation of hourly tracked aircraft with the prevailing weather's severity."""
    hourly = hourly_aircraft(boxed.filter(F.col("airport_iata").isin(list(airports)))).withColumn(
        "_station", F.concat(F.lit("K"), F.col("airport_iata"))
    )
    joined = asof_latest(
        hourly,
        observations,
        left_id=["airport_iata", "hour_window"],
        left_station="_station",
        left_time="hour_window",
        right_station="icao_id",
        right_time="obs_timestamp",
        right_columns=["flight_category"],
        lookback_seconds=lookback_hours * HOUR,
    )
    rows = joined.withColumn("_rank", severity_rank("flight_category").cast("double")).filter(
        F.col("_rank").isNotNull()
    ).withColumn("_n", F.col("aircraft").cast("double"))
    return rows.groupBy("airport_iata").agg(F.count(F.lit(1)).alias("hours"), pearson("_n", "_rank").alias("correlation"))


# ---------------------------------------------------------------- approximate counting

# log2 of the register count of the HLL sketches: 2**14 registers, about 0.8% standard error.
HLL_LG_K = 14


def approx_distinct(col: str | F.Column, lg_k: int = HLL_LG_K) -> F.Column:
    """Approximate distinct count from a mergeable HLL sketch (exact while the sketch is in list mode)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_aircraft_per_airport_hour(positions: DataFrame) -> DataFrame:
    """Approximate distinct aircraft and airborne aircraft per congestion group, in one aggregation."""
    rows = congestion_input(positions)
    return rows.groupBy("airport_iata", "ingestion_date", "snapshot_date", "hour_window").agg(
        approx_distinct("icao24").alias("aircraft_estimate"),
        approx_distinct(F.when(F.col("on_ground") == F.lit(False), F.col("icao24"))).alias("airborne_estimate"),
    ).select("airport_iata", "hour_window", "snapshot_date", "aircraft_estimate", "airborne_estimate")


def approx_daily_aircraft(positions: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct aircraft per day of position time."""
    rows = positions.filter(F.col("position_timestamp").isNotNull())
    return rows.groupBy(F.col("position_timestamp").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), approx_distinct("icao24").alias("aircraft_estimate")
    )


def heavy_hitter_aircraft(boxed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Aircraft addresses with at least ``min_share`` of an airport area's sightings.

    Counts per (airport, address) come from a map-side-combined aggregate,
    whose state is one counter per address seen, so every reported count is
    exact; the per-airport total is a seven-row aggregate.
    """
    counts = boxed.groupBy("airport_iata", "icao24").agg(F.count(F.lit(1)).alias("sightings_estimate"))
    totals = boxed.groupBy("airport_iata").agg(F.count(F.lit(1)).alias("_total"))
    joined = counts.join(F.broadcast(totals), "airport_iata")
    return joined.filter(F.col("sightings_estimate") >= F.lit(min_share) * F.col("_total")).select(
        "airport_iata", "icao24", "sightings_estimate"
    )


def surface_distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two points along the surface of a sphere, from degrees."""
    up, across = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    h = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def close_aircraft_pairs(
    positions: DataFrame,
    max_seconds: int = SEPARATION_SECONDS,
    min_height: float = SEPARATION_HEIGHT,
    min_meters: float = SEPARATION_METERS,
) -> DataFrame:
    """Pairs of airborne aircraft that came closer than their separation, per UTC hour.

    Two sightings at most ``max_seconds`` apart are close if they differ by
    less than ``min_height`` in altitude and less than ``min_meters`` along the
    surface.  Points on a sphere are also that near in each coordinate of
    space, which holds at the poles and the date line too, so the grid of
    cells is laid over space, height and time.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    known = F.col("position_timestamp").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude") & ~F.isnan("baro_altitude")
    # Repeated sightings are dropped here; the comparison reads what is left several times.
    sightings = positions.filter((F.col("on_ground") == F.lit(False)) & known).select(
        "icao24", "position_timestamp", "latitude", "longitude", F.col("baro_altitude").alias("height")
    )
    spots = stored(sightings.distinct(), "sightings").withColumns(
        {
            "x": EARTH_RADIUS * F.cos(lat) * F.cos(lon),
            "y": EARTH_RADIUS * F.cos(lat) * F.sin(lon),
            "z": EARTH_RADIUS * F.sin(lat),
            "seconds": epoch_seconds("position_timestamp"),
        }
    )
    reach = {"seconds": max_seconds, "height": min_height, "x": min_meters, "y": min_meters, "z": min_meters}
    pairs = near_pairs(spots, reach, F.col("a.icao24") < F.col("b.icao24"))
    meters = surface_distance(*[F.col(f"{side}.{name}") for side in "ab" for name in ("latitude", "longitude")])
    close = pairs.filter(F.abs(F.col("a.height") - F.col("b.height")) < min_height).select(
        F.col("a.icao24").alias("icao24_a"),
        F.col("b.icao24").alias("icao24_b"),
        F.least("a.position_timestamp", "b.position_timestamp").alias("at"),
        meters.alias("meters"),
    )
    names = ["icao24_a", "icao24_b"]
    by_minute = close.filter(F.col("meters") < min_meters).groupBy(*names, F.floor(epoch_seconds("at") / 60).alias("minute"))
    minutes = by_minute.agg(F.min("at").alias("at"), F.min("meters").alias("meters"))
    return minutes.groupBy(*names, truncate_hour("at").alias("hour")).agg(
        F.min("at").alias("first_close"), F.count(F.lit(1)).alias("close_minutes"), F.min("meters").alias("closest_meters")
    )
