"""Staging models: typed, renamed views over the whole raw history of each feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import epoch_timestamp, parse_timestamp, to_integer, utc_date_of_epoch
from tarmac.operators.dedup import latest_per_key

# Raw flight columns the staged model is derived from.
_FLIGHT_INPUTS = (
    "flight_iata",
    "flight_icao",
    "airline_iata",
    "dep_iata",
    "arr_iata",
    "dep_time_utc",
    "arr_time",
    "arr_time_utc",
    "dep_delayed",
    "arr_delayed",
    "duration",
    "status",
    "cs_flight_iata",
    "dep_time_ts",
    "_fetched_at",
)

FLIGHT_KEY = ("flight_iata", "dep_time_utc")


def latest_flight_snapshots(raw_flights: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Newest raw snapshot per (flight_iata, dep_time_utc) by ``_fetched_at`` text; NULL ids dropped.

    Of equally new snapshots the greatest by the columns ``ties`` stays.  NULL departure times of one flight form one group.  Only the columns the
    staged model uses travel through the shuffle.
    """
    raw = raw_flights.select(*_FLIGHT_INPUTS, *ties).filter(F.col("flight_iata").isNotNull())
    return latest_per_key(raw, FLIGHT_KEY, ["_fetched_at", *ties]).drop(*ties)


def type_flights(latest: DataFrame, keep_key_text: bool = False) -> DataFrame:
    """Cast and rename deduplicated raw flight rows into the staged flight layout.

    With ``keep_key_text`` the raw departure-time text of the key is kept as
    ``dep_time_text``, so (flight_iata, dep_time_text) identifies each row.
    """
    extra = [F.col("dep_time_utc").alias("dep_time_text")] if keep_key_text else []
    return latest.select(
        "flight_iata",
        "flight_icao",
        "airline_iata",
        "dep_iata",
        "arr_iata",
        parse_timestamp("dep_time_utc").alias("dep_scheduled_utc"),
        parse_timestamp("arr_time").alias("arr_scheduled"),
        parse_timestamp("arr_time_utc").alias("arr_scheduled_utc"),
        to_integer("dep_delayed").alias("dep_delay_minutes"),
        to_integer("arr_delayed").alias("arr_delay_minutes"),
        to_integer("duration").alias("duration_minutes"),
        F.col("status").alias("flight_status"),
        "cs_flight_iata",
        utc_date_of_epoch("dep_time_ts").alias("flight_date"),
        parse_timestamp("_fetched_at").alias("fetched_at"),
        *extra,
    )


def stage_flights(raw_flights: DataFrame, keep_key_text: bool = False, ties: Sequence[str] = ()) -> DataFrame:
    """One row per flight and departure time, the newest snapshot, typed.

    Times read as timestamps strictly: a time text that is not a timestamp
    fails the job.  Delays and duration round halves to even.
    """
    return type_flights(latest_flight_snapshots(raw_flights, ties), keep_key_text)


def stage_weather(raw_weather: DataFrame) -> DataFrame:
    """Typed weather observations; every fetched copy is kept, NULL stations dropped."""
    return raw_weather.filter(F.col("icaoId").isNotNull()).select(
        F.col("icaoId").alias("icao_id"),
        epoch_timestamp("obsTime").alias("obs_timestamp"),
        F.col("temp").cast("double").alias("temp_c"),
        F.col("wdir").cast("string").alias("wind_dir"),
        to_integer("wspd").alias("wind_speed_knots"),
        F.lit(None).cast("int").alias("wind_gust_knots"),
        F.col("visib").cast("string").alias("visibility"),
        F.col("cover").alias("sky_cover"),
        F.col("clouds").alias("cloud_layers"),
        F.col("fltCat").alias("flight_category"),
        F.col("name").alias("station_name"),
        F.col("rawOb").alias("raw_observation"),
        parse_timestamp("_fetched_at").alias("fetched_at"),
        F.col("_source").alias("source"),
    )


def stage_positions(raw_positions: DataFrame) -> DataFrame:
    """Typed aircraft states with trimmed callsigns and the write-date partition kept."""
    return raw_positions.filter(F.col("icao24").isNotNull()).select(
        "icao24",
        F.trim(F.col("callsign")).alias("callsign"),
        "origin_country",
        epoch_timestamp("time_position").alias("position_timestamp"),
        epoch_timestamp("last_contact").alias("last_contact_timestamp"),
        "longitude",
        "latitude",
        "baro_altitude",
        "on_ground",
        "velocity",
        "true_track",
        "vertical_rate",
        "geo_altitude",
        "squawk",
        "spi",
        "position_source",
        parse_timestamp("_fetched_at").alias("fetched_at"),
        F.col("_source").alias("source"),
        F.col("date").alias("ingestion_date"),
    )
