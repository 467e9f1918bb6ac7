"""The intermediate flight-weather model and the four marts.

The flight-weather model pairs each staged flight with *every* stored
observation of its arrival station, with no time condition; a flight repeats
once per stored report.  Counts in the marts therefore count flight-weather
pairs.  The pair table is quadratic in history, so only the marts that must
list pairs build it; the delay mart and the per-category counts are computed
from per-flight and per-station aggregates and multiplied out, which gives
the same numbers without materialising the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    exact_mean,
    exact_sum,
    holding_flag,
    round_half_away,
    safe_percent,
    severity_rank,
    station_to_airport,
    to_date_of,
    truncate_hour,
)
from tarmac.operators.geofence import AIRPORT_BOXES, airport_name, geofence
from tarmac.operators.joins import attach_group_counts, fits_broadcast, skew_safe_join
from tarmac.session import checkpoint_root

_WEATHER_PAIR_COLUMNS = (
    ("obs_timestamp", "arr_weather_obs_time"),
    ("temp_c", "arr_temp_c"),
    ("wind_speed_knots", "arr_wind_speed_knots"),
    ("wind_gust_knots", "arr_wind_gust_knots"),
    ("visibility", "arr_visibility"),
    ("sky_cover", "arr_sky_cover"),
    ("flight_category", "arr_flight_category"),
)

_FLIGHT_PAIR_COLUMNS = (
    "flight_iata",
    "flight_date",
    "flight_status",
    "airline_iata",
    "dep_iata",
    "arr_iata",
    "arr_scheduled",
    "arr_delay_minutes",
    "fetched_at",
)


def spread_for_fan_out(flights: DataFrame) -> DataFrame:
    """Spread staged flights over the session's shuffle partitions before a join that multiplies them.

    Adaptive execution sizes partitions by their input bytes; a partition of
    few flights may emit many pairs, so the flight side is repartitioned
    explicitly (which adaptive execution keeps) to the configured parallelism.
    """
    n = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return flights.repartition(n, "flight_iata", "arr_scheduled")


def sorted_for_fan_out(flights: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Flights dealt out and sorted by ``order``, for a broadcast join that multiplies them and keeps their order.

    The pairs then need no sort of their own, which would move every one of
    them.  Flights alike in ``order`` are spread by a hash.  The checkpoint is
    needed because Spark drops a sort below a join.
    """
    checkpoint_root(flights.sparkSession)
    n = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = flights.repartitionByRange(n, *order, F.xxhash64(*flights.columns))
    return dealt.sortWithinPartitions(*order).checkpoint()


def _station_weather(weather: DataFrame) -> DataFrame:
    """Staged weather keyed by the airport code its station serves."""
    return weather.select(
        station_to_airport("icao_id").alias("_wx_airport"),
        *[F.col(src).alias(dst) for src, dst in _WEATHER_PAIR_COLUMNS],
    )


def flights_with_weather(flights: DataFrame, weather: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """Left join of staged flights to every weather row of the arrival station, ignoring time.

    Row count is the sum over flights of max(1, matching reports).  The
    arrival airport is a low-cardinality key, so the join broadcasts the
    weather side when it is small and salts the flight side otherwise.  Rows
    come in ``order``, given by flight columns.
    """
    w = _station_weather(weather)
    w_fits = fits_broadcast(w)
    f = flights.select(*_FLIGHT_PAIR_COLUMNS)
    f = sorted_for_fan_out(f, order) if order and w_fits else spread_for_fan_out(f)
    joined = skew_safe_join(
        f,
        w,
        [("arr_iata", "_wx_airport")],
        how="left",
        salt_from=["flight_iata", "arr_scheduled", "fetched_at"],
        small_fits=w_fits,
    )
    pairs = joined.select(*_FLIGHT_PAIR_COLUMNS, *[dst for _, dst in _WEATHER_PAIR_COLUMNS])
    return pairs.orderBy(*order) if order and not w_fits else pairs


def mart_flight_details(pairs: DataFrame) -> DataFrame:
    """Flight-level fact table of flight-weather pairs, same multiplicity as the pair model."""
    return pairs.select(
        "flight_date",
        "flight_status",
        "flight_iata",
        "dep_iata",
        "arr_iata",
        "arr_scheduled",
        "arr_delay_minutes",
        "airline_iata",
        F.col("arr_flight_category").alias("weather_category"),
        "arr_temp_c",
        "arr_wind_speed_knots",
        "arr_wind_gust_knots",
        "arr_visibility",
        "arr_sky_cover",
        "fetched_at",
    )


def flight_details_sides(flights: DataFrame, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The columns of the flight details by the side they come from; a left join on ``arr_iata`` makes the mart's rows."""
    reports = _station_weather(weather).withColumnRenamed("arr_flight_category", "weather_category")
    return flights.select(*_FLIGHT_PAIR_COLUMNS), reports.drop("arr_weather_obs_time")


def flight_details_order() -> list:
    return [F.col("flight_date").desc(), F.col("arr_scheduled").asc_nulls_last()]


def mart_weather_impact(flights: DataFrame, weather: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """Flight-weather pairs with a known category, its pair count per airport and a severity rank.

    ``flights_in_category`` is (flights arriving at the airport) times
    (reports of the station in that category); both factors come from
    map-side-combined counts, so no window has to hold a whole category.
    Rows come in ``order``, given by ``flight_date``, ``delay_minutes``,
    ``flight_status`` and ``weather_severity_rank``: flights are repeated for
    each rank their station reported, sorted, and then joined to its reports.
    """
    w = _station_weather(weather).filter(F.col("arr_flight_category").isNotNull())
    w = w.withColumn("_severity", severity_rank("arr_flight_category"))
    w_fits = fits_broadcast(w)
    w = attach_group_counts(w, ["_wx_airport", "arr_flight_category"], "_reports", counts_fit=w_fits)
    delay = F.col("arr_delay_minutes").alias("delay_minutes")
    f = flights.select("arr_iata", "flight_date", delay, "flight_status", "flight_iata", "arr_scheduled", "fetched_at")
    f = attach_group_counts(f.filter(F.col("arr_iata").isNotNull()), ["arr_iata"], "_flights")
    on = [("arr_iata", "_wx_airport")]
    if order and w_fits:
        ranks = w.select(F.col("_wx_airport").alias("_ranked_airport"), F.col("_severity").alias("weather_severity_rank")).distinct()
        ranked = skew_safe_join(f, ranks, [("arr_iata", "_ranked_airport")], how="inner", small_fits=True)
        f = sorted_for_fan_out(ranked.drop("_ranked_airport"), order)
        on.append(("weather_severity_rank", "_severity"))
    else:
        f = spread_for_fan_out(f)
    pairs = skew_safe_join(
        f,
        w,
        on,
        how="inner",
        salt_from=["flight_iata", "arr_scheduled", "fetched_at"],
        null_safe=True,
        small_fits=w_fits,
    )
    impact = pairs.select(
        F.col("arr_iata").alias("airport_iata"),
        "flight_date",
        F.col("arr_flight_category").alias("flight_category"),
        F.col("arr_visibility").alias("visibility"),
        F.col("arr_wind_speed_knots").alias("wind_speed_knots"),
        F.col("arr_temp_c").alias("temp_c"),
        F.col("arr_sky_cover").alias("sky_cover"),
        "delay_minutes",
        "flight_status",
        (F.col("_flights") * F.col("_reports")).alias("flights_in_category"),
        F.col("_severity").alias("weather_severity_rank"),
    )
    return impact.orderBy(*order) if order and not w_fits else impact


def weather_impact_sides(flights: DataFrame, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The columns of the weather impact by the side they come from; an inner join on ``airport_iata`` makes the mart's rows.

    The flights of an airport are counted on its reports, where their product with the category's reports is the same for all pairs.
    """
    f = flights.filter(F.col("arr_iata").isNotNull()).select(
        F.col("arr_iata").alias("airport_iata"), "flight_date", F.col("arr_delay_minutes").alias("delay_minutes"), "flight_status"
    )
    w = _station_weather(weather).filter(F.col("arr_flight_category").isNotNull())
    w = attach_group_counts(w, ["_wx_airport", "arr_flight_category"], "_reports")
    arriving = f.groupBy("airport_iata").agg(F.count(F.lit(1)).alias("_flights"))
    w = skew_safe_join(w, arriving, [("_wx_airport", "airport_iata")], how="inner")
    return f, w.select(
        "_wx_airport",
        F.col("arr_flight_category").alias("flight_category"),
        F.col("arr_visibility").alias("visibility"),
        F.col("arr_wind_speed_knots").alias("wind_speed_knots"),
        F.col("arr_temp_c").alias("temp_c"),
        F.col("arr_sky_cover").alias("sky_cover"),
        (F.col("_flights") * F.col("_reports")).alias("flights_in_category"),
        severity_rank("arr_flight_category").alias("weather_severity_rank"),
    )


def weather_impact_order() -> list:
    return [F.col("flight_date").desc(), F.col("weather_severity_rank").desc_nulls_last()]


def mart_airport_delays(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Delay and cancellation statistics per arrival airport, flight date and weather category.

    Equal to grouping the flight-weather pairs, computed by eager
    aggregation: flights are summarised per (airport, date), reports per
    (airport, category), and each flight summary is joined to its station's
    category summaries.  A pair count is the flight count times the report
    count; means and maxima are unchanged by the repetition.
    """
    per_day = flights.groupBy("arr_iata", "flight_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("flight_status") == "cancelled", 1)).alias("_cancelled"),
        F.count(F.when(F.col("arr_delay_minutes") > 0, 1)).alias("_delayed"),
        F.sum("arr_delay_minutes").alias("_delay_sum"),
        F.count("arr_delay_minutes").alias("_delay_n"),
        F.max("arr_delay_minutes").alias("_delay_max"),
    )
    per_category = _station_weather(weather).groupBy("_wx_airport", "arr_flight_category").agg(
        F.count(F.lit(1)).alias("_reports"),
        exact_sum("arr_temp_c").alias("_temp_sum"),
        F.count("arr_temp_c").alias("_temp_n"),
        F.sum("arr_wind_speed_knots").alias("_wind_sum"),
        F.count("arr_wind_speed_knots").alias("_wind_n"),
    )
    j = skew_safe_join(per_day, per_category, [("arr_iata", "_wx_airport")], how="left")
    mult = F.coalesce(F.col("_reports"), F.lit(1)).cast("long")
    total = F.col("_n") * mult
    cancelled = F.col("_cancelled") * mult
    delayed = F.col("_delayed") * mult
    return j.select(
        F.col("arr_iata").alias("airport_iata"),
        "flight_date",
        F.col("arr_flight_category").alias("weather_category"),
        total.alias("total_flights"),
        cancelled.alias("cancelled_flights"),
        delayed.alias("delayed_flights"),
        round_half_away(exact_mean("_delay_sum", "_delay_n"), 2).alias("avg_delay_minutes"),
        F.col("_delay_max").alias("max_delay_minutes"),
        safe_percent(cancelled, total, 2).alias("cancellation_rate_pct"),
        safe_percent(delayed, total, 2).alias("delay_rate_pct"),
        round_half_away(exact_mean(F.col("_temp_sum") * F.col("_n"), F.col("_temp_n") * F.col("_n")), 1).alias("avg_temp_c"),
        round_half_away(exact_mean("_wind_sum", "_wind_n"), 1).alias("avg_wind_speed_knots"),
    )


def airport_delays_order() -> list:
    return [F.col("flight_date").desc(), F.col("total_flights").desc()]


def geofence_positions(positions: DataFrame) -> DataFrame:
    """Staged positions paired with every monitored airport box containing them."""
    boxed = geofence(positions)
    return boxed.select(
        "airport_iata",
        "icao24",
        "position_timestamp",
        "latitude",
        "longitude",
        "on_ground",
        "baro_altitude",
        "vertical_rate",
        "fetched_at",
    )


CONGESTION_KEYS = ("airport_iata", "ingestion_date", "snapshot_date", "hour_window")


def congestion_input(positions: DataFrame) -> DataFrame:
    """Box-matched positions with the congestion group keys and the holding flag."""
    boxed = geofence(positions, boxes=AIRPORT_BOXES)
    return boxed.select(
        "airport_iata",
        "ingestion_date",
        to_date_of("fetched_at").alias("snapshot_date"),
        truncate_hour("position_timestamp").alias("hour_window"),
        "icao24",
        "on_ground",
        "baro_altitude",
        "velocity",
        holding_flag().alias("_holding"),
    )


def mart_airport_congestion(positions: DataFrame) -> DataFrame:
    """Hourly distinct aircraft, airborne means and possible holding per airport area.

    Groups are (airport, write date, fetch date, hour); the write date is a
    grouping key but not output.  The four distinct counts are computed in
    two map-side-combined aggregations: first one row per aircraft and group
    with flags and partial sums, then a sum per group, instead of one
    ``Expand`` per distinct count.
    """
    rows = congestion_input(positions)
    airborne = F.col("on_ground") == F.lit(False)
    per_aircraft = rows.groupBy(*CONGESTION_KEYS, "icao24").agg(
        F.max(F.when(F.col("on_ground") == F.lit(True), 1).otherwise(0)).alias("_ground"),
        F.max(F.when(airborne, 1).otherwise(0)).alias("_air"),
        F.max(F.when(F.col("_holding"), 1).otherwise(0)).alias("_hold"),
        exact_sum(F.when(airborne, F.col("baro_altitude"))).alias("_alt_sum"),
        F.count(F.when(airborne, F.col("baro_altitude"))).alias("_alt_n"),
        exact_sum(F.when(airborne, F.col("velocity"))).alias("_vel_sum"),
        F.count(F.when(airborne, F.col("velocity"))).alias("_vel_n"),
    )
    return congestion_from_aircraft(per_aircraft)


def congestion_from_aircraft(per_aircraft: DataFrame) -> DataFrame:
    """Second step of the congestion mart: sum per-aircraft flags and partial sums per group."""
    per_group = per_aircraft.groupBy(*CONGESTION_KEYS).agg(
        F.count(F.lit(1)).alias("aircraft_count"),
        F.sum("_ground").cast("long").alias("aircraft_on_ground"),
        F.sum("_air").cast("long").alias("aircraft_airborne"),
        F.sum("_hold").cast("long").alias("possible_holding"),
        F.sum("_alt_sum").alias("_alt_sum"),
        F.sum("_alt_n").alias("_alt_n"),
        F.sum("_vel_sum").alias("_vel_sum"),
        F.sum("_vel_n").alias("_vel_n"),
    )
    return per_group.select(
        "airport_iata",
        airport_name("airport_iata").alias("airport_name"),
        "hour_window",
        "snapshot_date",
        "aircraft_count",
        "aircraft_on_ground",
        "aircraft_airborne",
        "possible_holding",
        round_half_away(exact_mean("_alt_sum", "_alt_n"), 0).alias("avg_airborne_altitude_ft"),
        round_half_away(exact_mean("_vel_sum", "_vel_n"), 1).alias("avg_airborne_velocity_ms"),
        "ingestion_date",
    )


def congestion_order() -> list:
    return [F.col("hour_window").desc_nulls_last(), F.col("aircraft_count").desc()]
CONGESTION_COLUMNS = (
    "airport_iata",
    "airport_name",
    "hour_window",
    "snapshot_date",
    "aircraft_count",
    "aircraft_on_ground",
    "aircraft_airborne",
    "possible_holding",
    "avg_airborne_altitude_ft",
    "avg_airborne_velocity_ms",
)


def mart_airport_delays_asof(asof_flights: DataFrame) -> DataFrame:
    """Delay statistics per arrival airport, day and the category of the last report before arrival.

    The time-aware counterpart of :func:`mart_airport_delays`: each staged
    flight counts once, under the category of its as-of arrival report (NULL
    when no report falls in the look-back window).  Same columns and rounding.
    """
    agg = asof_flights.groupBy(
        F.col("arr_iata").alias("airport_iata"), "flight_date", F.col("flight_category").alias("weather_category")
    ).agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count(F.when(F.col("flight_status") == "cancelled", 1)).alias("cancelled_flights"),
        F.count(F.when(F.col("arr_delay_minutes") > 0, 1)).alias("delayed_flights"),
        F.sum("arr_delay_minutes").alias("_delay_sum"),
        F.count("arr_delay_minutes").alias("_delay_n"),
        F.max("arr_delay_minutes").alias("max_delay_minutes"),
        exact_sum("temp_c").alias("_temp_sum"),
        F.count("temp_c").alias("_temp_n"),
        F.sum("wind_speed_knots").alias("_wind_sum"),
        F.count("wind_speed_knots").alias("_wind_n"),
    )
    return agg.select(
        "airport_iata",
        "flight_date",
        "weather_category",
        "total_flights",
        "cancelled_flights",
        "delayed_flights",
        round_half_away(exact_mean("_delay_sum", "_delay_n"), 2).alias("avg_delay_minutes"),
        "max_delay_minutes",
        safe_percent("cancelled_flights", "total_flights", 2).alias("cancellation_rate_pct"),
        safe_percent("delayed_flights", "total_flights", 2).alias("delay_rate_pct"),
        round_half_away(exact_mean("_temp_sum", "_temp_n"), 1).alias("avg_temp_c"),
        round_half_away(exact_mean("_wind_sum", "_wind_n"), 1).alias("avg_wind_speed_knots"),
    )
