"""Weather analytics: station scoping, observation deduplication, category durations, drifted files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import MONITORED_AIRPORTS, category_of, severity_rank
from tarmac.operators.dedup import latest_per_key, latest_per_key_with_count
from tarmac.operators.intervals import within_intervals
from tarmac.operators.sequence import DAY, HOUR, epoch_seconds, with_next, with_previous, with_running
from tarmac.session import stored


def station_codes(airports=MONITORED_AIRPORTS) -> list[str]:
    """Weather station identifiers of airports: ``K`` + IATA code."""
    return [f"K{a}" for a in airports]


def scope_weather_stations(raw_weather: DataFrame, airports=MONITORED_AIRPORTS) -> DataFrame:
    """Raw observations of the monitored airports' stations (exact identifiers)."""
    return raw_weather.filter(F.col("icaoId").isin(station_codes(airports))).select(
        "icaoId", "obsTime", "fltCat", "temp", "wspd", "visib", "_fetched_at", "date"
    )


def weather_observations_dedup(weather: DataFrame) -> DataFrame:
    """One row per (station, observation time): the newest fetch, with the number of fetches."""
    cols = weather.select(
        "icao_id", "obs_timestamp", "flight_category", "temp_c", "wind_speed_knots", "visibility", "fetched_at"
    )
    return latest_per_key_with_count(cols, ["icao_id", "obs_timestamp"], ["fetched_at"], "fetches")


def station_category_hours(observations: DataFrame, airports=MONITORED_AIRPORTS) -> DataFrame:
    """Hours each monitored station spent in each flight category.

    Each observation holds until the station's next one (the last holds for
    zero hours); the next observation comes from a day-bucketed window.
    """
    obs = observations.filter(
        F.col("icao_id").isin(station_codes(airports)) & F.col("obs_timestamp").isNotNull()
    ).select("icao_id", "obs_timestamp", "flight_category")
    nxt = with_next(obs, ["icao_id"], "obs_timestamp", [], DAY, name="_n")
    held = F.coalesce(epoch_seconds(F.col("_n")["obs_timestamp"]) - epoch_seconds("obs_timestamp"), F.lit(0))
    return nxt.groupBy("icao_id", "flight_category").agg(
        (F.sum(held) / F.lit(3600.0)).alias("hours"), F.count(F.lit(1)).alias("observations")
    )


# An observation says nothing about the weather after this many seconds.
SPELL_GAP = 3 * HOUR


def worst_observations(weather: DataFrame) -> DataFrame:
    """One row per station and observation time with the most severe known category among its copies."""
    known = weather.filter(F.col("icao_id").isNotNull() & F.col("obs_timestamp").isNotNull())
    ranked = known.select("icao_id", "obs_timestamp", severity_rank("flight_category").alias("severity"))
    return ranked.filter("severity is not null").groupBy("icao_id", "obs_timestamp").agg(F.max("severity").alias("severity"))


def weather_spells(observations: DataFrame, max_gap: int = SPELL_GAP) -> DataFrame:
    """Runs of a station's observations with one severity and gaps of at most ``max_gap`` seconds.

    ``ended`` is ``max_gap`` after the last observation of a spell, or the next
    observation if that is sooner.
    """
    key, at = ["icao_id"], "obs_timestamp"
    linked = with_next(with_previous(observations, key, at, ["severity"], DAY), key, at, [], DAY)
    gap = epoch_seconds(at) - epoch_seconds(F.col("prev")[at])
    goes_on = F.coalesce((gap <= max_gap) & (F.col("prev")["severity"] == F.col("severity")), F.lit(False))
    labelled = with_running(linked, key, at, F.when(~goes_on, F.col(at)), "max", "started", DAY)
    last = F.max_by(F.struct(F.col(at).alias("at"), F.col("next")[at].alias("next")), F.col(at))
    spells = labelled.groupBy("icao_id", "started").agg(F.max("severity").alias("severity"), last.alias("last"))
    ended = F.least(F.col("last.at") + F.make_dt_interval(secs=F.lit(max_gap)), "last.next")
    return spells.select("icao_id", "started", ended.alias("ended"), "severity")


def weather_spell_impact(weather: DataFrame, flights: DataFrame, airports=MONITORED_AIRPORTS) -> DataFrame:
    """Arrivals, cancellations and delays during each spell of weather at the monitored ``airports``.

    ``vfr_avg_delay_minutes`` is the airport's mean delay over the arrivals in
    all its spells of good weather.  Spells without arrivals are listed too.
    """
    stations = weather.filter(F.col("icao_id").isin(station_codes(airports)))
    spells = weather_spells(stored(worst_observations(stations), "observations"))
    spells = stored(spells.withColumn("airport_iata", F.substring("icao_id", 2, 3)).drop("icao_id"), "spells")
    arrivals = flights.filter(F.col("arr_iata").isin(list(airports))).select(
        "arr_iata", "arr_scheduled_utc", "flight_status", "arr_delay_minutes"
    )
    during = within_intervals(arrivals, "arr_scheduled_utc", spells, "started", "ended", [("arr_iata", "airport_iata")])
    counts = during.groupBy(F.col("airport_iata").alias("_airport"), F.col("started").alias("_started")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("flight_status") == "cancelled").alias("cancelled"),
        F.count_if(F.col("arr_delay_minutes") > 0).alias("delayed"),
        F.sum("arr_delay_minutes").alias("minutes"),
        F.count("arr_delay_minutes").alias("timed"),
    )
    same = (F.col("airport_iata") == F.col("_airport")) & (F.col("started") == F.col("_started"))
    found = spells.join(counts, same, "left").fillna(0, ["arrivals", "cancelled", "delayed"])
    mean = lambda minutes, timed: minutes / F.nullif(timed, F.lit(0))
    good = F.col("severity") == 1
    airport = Window.partitionBy("airport_iata")
    in_good = [F.sum(F.when(good, F.col(c))).over(airport) for c in ("minutes", "timed")]
    return found.select(
        "airport_iata",
        "started",
        "ended",
        category_of(F.col("severity")).alias("flight_category"),
        "arrivals",
        "cancelled",
        "delayed",
        mean(F.col("minutes"), F.col("timed")).alias("avg_delay_minutes"),
        mean(*in_good).alias("vfr_avg_delay_minutes"),
    )


# Columns of the merged current-plus-older weather layout, in order.
DRIFTED_WEATHER_COLUMNS = (
    ("icaoId", "string"),
    ("obsTime", "bigint"),
    ("temp", "double"),
    ("dewp", "double"),
    ("wdir", "string"),
    ("wspd", "double"),
    ("visib", "string"),
    ("wxString", "string"),
    ("fltCat", "string"),
    ("clouds", "array<struct<cover:string,base:int>>"),
    ("metarType", "string"),
    ("rawOb", "string"),
    ("_fetched_at", "string"),
    ("_source", "string"),
    ("date", "date"),
)


def _decimal_text(col: F.Column) -> F.Column:
    """A double as decimal text with at least one fractional digit (10.0 -> '10.0', 0.25 -> '0.25')."""
    return col.cast("double").cast("string")


def _aligned(df: DataFrame) -> list[F.Column]:
    types = dict(df.dtypes)
    cols = []
    for name, target in DRIFTED_WEATHER_COLUMNS:
        if name not in types:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        src = F.col(name)
        if target == "string" and types[name] in ("double", "float"):
            cols.append(_decimal_text(src).alias(name))
        else:
            cols.append(src.cast(target).alias(name))
    return cols


def align_weather(df: DataFrame) -> DataFrame:
    """Cast one weather file group to the merged layout, by column name; absent columns become NULL.

    Integral values kept as text print without a fraction; doubles print
    with at least one fractional digit.
    """
    return df.select(*_aligned(df))


def in_stored_layout(older: DataFrame, stored: DataFrame) -> DataFrame:
    """Older weather rows in the merged layout, followed by all their other columns in the types of ``stored``."""
    merged = {name for name, _ in DRIFTED_WEATHER_COLUMNS}
    types = dict(older.dtypes) | dict(stored.dtypes)
    return older.select(*_aligned(older), *[F.col(c).cast(types[c]) for c in older.columns if c not in merged])


def scan_drifted_weather(groups: list[DataFrame]) -> DataFrame:
    """Current and older weather files as one table, each schema group cast before the union."""
    aligned = [align_weather(g) for g in groups]
    out = aligned[0]
    for g in aligned[1:]:
        out = out.unionByName(g)
    return out


def backfill_rows(current: DataFrame, older: DataFrame) -> DataFrame:
    """Older rows not already present by (icaoId, obsTime, _fetched_at), one per such triple."""
    key = ["icaoId", "obsTime", "_fetched_at"]
    older_one = latest_per_key(older, key, [])
    present = current.select(*key).distinct()
    cond = None
    for c in key:
        e = older_one[c].eqNullSafe(present[c])
        cond = e if cond is None else cond & e
    return older_one.join(present, cond, "left_anti")
