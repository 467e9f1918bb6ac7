"""One full record per flight, and what can be learned from such records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import category_of, severity_rank
from tarmac.operators.asof import asof_latest
from tarmac.operators.intervals import within_intervals
from tarmac.operators.sequence import HOUR
from tarmac.plans.flights import SHARED_ADDRESS, with_codeshares
from tarmac.session import stored

# Weather older than this says nothing about a flight; landings count until this long after the scheduled arrival.
WEATHER_AGE = LATEST_LANDING = 3 * HOUR
# A staged flight is known by these; several departure texts can stand for one time.
_FLIGHT = ["flight_iata", "dep_time_text"]


def flights_with_conditions(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Operating flights with the weather category at departure and at arrival.

    The newest observation of the last three hours counts, with the most
    severe known category among its copies.
    """
    timed = weather.filter("obs_timestamp is not null").groupBy("icao_id", "obs_timestamp")
    observed = stored(timed.agg(F.max(severity_rank("flight_category")).alias("severity")), "observed_weather")
    found = with_codeshares(flights)
    for end in ("dep", "arr"):
        placed = found.withColumn("_station", F.concat(F.lit("K"), f"{end}_iata"))
        known = asof_latest(
            placed, observed, _FLIGHT, "_station", f"{end}_scheduled_utc", "icao_id", "obs_timestamp", ["severity"], WEATHER_AGE
        )
        category = category_of(F.col("severity")).alias(f"{end}_flight_category")
        found = stored(known.select(*found.columns, category), f"{end}_conditions")
    return found


def flight_facts(flights: DataFrame, weather: DataFrame, matches: DataFrame, landings: DataFrame) -> DataFrame:
    """Operating flights with the weather at both ends, the aircraft seen most often under their callsign and its landing.

    ``flights`` carries ``dep_time_text``.  Whatever is not found stays NULL;
    no flight is lost or repeated.
    """
    facts = flights_with_conditions(flights, weather)
    seen = F.struct(-F.col("sightings"), "icao24")
    most = F.min_by(F.struct("icao24", "sightings", "first_seen", "last_seen"), seen).alias("aircraft")
    aircraft = matches.filter(F.col("icao24") != SHARED_ADDRESS).groupBy("flight_iata", "dep_scheduled_utc").agg(most)
    facts = stored(facts.join(aircraft, ["flight_iata", "dep_scheduled_utc"], "left").select(*facts.columns, "aircraft.*"), "flown")

    # Landings up to and including the last second of the window.
    until = F.col("arr_scheduled_utc") + F.make_dt_interval(secs=F.lit(LATEST_LANDING)) + F.expr("interval 1 microsecond")
    expected = facts.filter("icao24 is not null and arr_iata is not null").select(
        *_FLIGHT, "icao24", "arr_iata", F.col("dep_scheduled_utc").alias("_from"), until.alias("_until")
    )
    touched = landings.filter(F.col("icao24") != SHARED_ADDRESS).select("airport_iata", F.col("icao24").alias("_aircraft"), "landed_at")
    during = within_intervals(
        touched, "landed_at", expected.filter("_from < _until"), "_from", "_until", [("_aircraft", "icao24"), ("airport_iata", "arr_iata")]
    )
    landed = during.groupBy(*[F.col(c).alias(f"_{c}") for c in _FLIGHT]).agg(F.min("landed_at").alias("landed_at"))
    same = (F.col("flight_iata") == F.col("_flight_iata")) & F.col("dep_time_text").eqNullSafe(F.col("_dep_time_text"))
    return facts.join(landed, same, "left").select(
        "flight_iata",
        "dep_scheduled_utc",
        "airline_iata",
        "dep_iata",
        "arr_iata",
        "arr_scheduled_utc",
        "flight_status",
        "dep_delay_minutes",
        "arr_delay_minutes",
        "codeshares",
        "dep_flight_category",
        "arr_flight_category",
        "icao24",
        "sightings",
        "first_seen",
        "last_seen",
        "landed_at",
    )
