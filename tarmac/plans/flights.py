"""Flight analytics over raw snapshots and the staged flight model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import MONITORED_AIRPORTS, parse_timestamp, safe_percent, severity_rank
from tarmac.operators.asof import asof_latest
from tarmac.operators.graph import connected_components
from tarmac.operators.sequence import DAY, HOUR, epoch_seconds, with_previous, with_running
from tarmac.plans.staging import FLIGHT_KEY
from tarmac.session import stored

# ---------------------------------------------------------------- scoping and raw checks


def scope_flights_monitored(raw_flights: DataFrame, airports=MONITORED_AIRPORTS) -> DataFrame:
    """Raw snapshots departing from or arriving at a monitored airport (exact codes)."""
    codes = list(airports)
    return raw_flights.filter(F.col("dep_iata").isin(codes) | F.col("arr_iata").isin(codes)).select(
        "flight_iata", "dep_iata", "arr_iata", "dep_time_utc", "status", "arr_delayed", "_fetched_at", "date"
    )


def flight_snapshot_ties(raw_flights: DataFrame) -> DataFrame:
    """Flights whose newest snapshot is ambiguous: differing rows share the newest fetch stamp.

    Repeats are first folded into (row, count) by a map-side-combined
    ``groupBy`` over all columns; the newest stamp per flight is an
    aggregate joined back on (flight, stamp), so only tied candidates meet.
    """
    cols = raw_flights.columns
    rows = raw_flights.filter(F.col("flight_iata").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    newest = rows.groupBy(*FLIGHT_KEY).agg(F.max("_fetched_at").alias("_newest")).select(
        F.col("flight_iata").alias("_k_flight"), F.col("dep_time_utc").alias("_k_dep"), "_newest"
    )
    cond = (
        (F.col("flight_iata") == F.col("_k_flight"))
        & F.col("dep_time_utc").eqNullSafe(F.col("_k_dep"))
        & (F.col("_fetched_at") == F.col("_newest"))
    )
    tied = rows.join(newest, cond, "inner").select("flight_iata", "dep_time_utc", "_fetched_at", "_n")
    return (
        tied.groupBy("flight_iata", "dep_time_utc", F.col("_fetched_at").alias("fetched_at"))
        .agg(F.sum("_n").cast("long").alias("tied_rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def flight_status_history(raw_flights: DataFrame) -> DataFrame:
    """One row per status change of each flight across its snapshots, numbered in time order.

    Rows sharing a fetch stamp collapse to the smallest non-NULL status.  The
    previous stamp comes from a bucketed window (see
    :mod:`tarmac.operators.sequence`), so a flight key holding many
    snapshots is still spread over tasks.
    """
    stamps = (
        raw_flights.filter(F.col("flight_iata").isNotNull())
        .groupBy(*FLIGHT_KEY, "_fetched_at")
        .agg(F.min("status").alias("status"))
        .withColumn("changed_at", parse_timestamp("_fetched_at"))
    )
    p = with_previous(stamps, FLIGHT_KEY, "changed_at", ["status"], DAY, name="_p")
    changed = p.filter(F.col("_p").isNull() | ~F.col("status").eqNullSafe(F.col("_p")["status"]))
    numbered = with_running(changed, FLIGHT_KEY, "changed_at", F.lit(1), "sum", "seq", DAY)
    return numbered.select(
        "flight_iata", "dep_time_utc", F.col("seq").cast("int").alias("seq"), "status", "changed_at"
    )


# Names of the rules a raw flight snapshot is checked against, with their conditions.
QUARANTINE_RULES = (
    "no_id",
    "no_departure_time",
    "bad_time",
    "arrival_before_departure",
    "negative_duration",
    "no_status",
)


def _bad_time(col: str) -> F.Column:
    return F.col(col).isNotNull() & F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd HH:mm")).isNull()


def quarantine_reasons(raw_flights: DataFrame) -> DataFrame:
    """Raw snapshots with a sorted array ``reasons`` of the rules each breaks (empty when clean)."""
    checks = {
        "no_id": F.col("flight_iata").isNull(),
        "no_departure_time": F.col("dep_time_utc").isNull(),
        "bad_time": _bad_time("dep_time_utc") | _bad_time("arr_time_utc"),
        "arrival_before_departure": F.coalesce(F.col("arr_time_ts") < F.col("dep_time_ts"), F.lit(False)),
        "negative_duration": F.coalesce(F.col("duration") < 0, F.lit(False)),
        "no_status": F.col("status").isNull(),
    }
    slots = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    reasons = F.array_sort(F.array_except(slots, F.array(F.lit(None).cast("string"))))
    return raw_flights.withColumn("reasons", reasons)


def flight_quarantine(raw_flights: DataFrame) -> DataFrame:
    """Snapshots breaking at least one rule, with their reasons."""
    checked = quarantine_reasons(raw_flights)
    return checked.filter(F.size("reasons") > 0).select("flight_iata", "dep_time_utc", "_fetched_at", "reasons")


def flights_passing_validation(raw_flights: DataFrame) -> DataFrame:
    """Snapshots breaking no rule, in the raw layout, to pass onward."""
    return quarantine_reasons(raw_flights).filter(F.size("reasons") == 0).drop("reasons")


# ---------------------------------------------------------------- per-flight statistics


def airport_daily_flight_stats(flights: DataFrame) -> DataFrame:
    """Delay and cancellation statistics per arrival airport and day, each staged flight once."""
    agg = flights.groupBy("arr_iata", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("flight_status") == "cancelled", 1)).alias("cancelled"),
        F.count(F.when(F.col("arr_delay_minutes") > 0, 1)).alias("delayed"),
        F.avg("arr_delay_minutes").alias("avg_delay_minutes"),
        F.max("arr_delay_minutes").alias("max_delay_minutes"),
    )
    return agg.select(
        "arr_iata",
        "flight_date",
        "flights",
        "cancelled",
        "delayed",
        "avg_delay_minutes",
        "max_delay_minutes",
        safe_percent("cancelled", "flights").alias("cancellation_rate_pct"),
        safe_percent("delayed", "flights").alias("delay_rate_pct"),
    )


def airline_ontime_ranking(flights: DataFrame) -> DataFrame:
    """Airlines ranked by share of reported arrivals without delay.

    The ranking window runs over one row per airline code, a set bounded by
    the two-character code space.
    """
    agg = flights.groupBy("airline_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("arr_delay_minutes").alias("reported"),
        F.count(F.when(F.col("arr_delay_minutes") <= 0, 1)).alias("on_time"),
        F.avg("arr_delay_minutes").alias("avg_delay_minutes"),
        F.count(F.when(F.col("flight_status") == "cancelled", 1)).alias("cancelled"),
    ).withColumn("on_time_pct", safe_percent("on_time", "reported"))
    w = Window.orderBy(F.col("on_time_pct").desc_nulls_last())
    return agg.select(
        "airline_iata",
        "flights",
        "reported",
        "on_time",
        "on_time_pct",
        "avg_delay_minutes",
        "cancelled",
        F.when(F.col("on_time_pct").isNotNull(), F.dense_rank().over(w)).cast("int").alias("rank"),
    )


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Per directed route: flights, mean arrival delay, cancellation rate and mean duration."""
    agg = flights.groupBy("dep_iata", "arr_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("arr_delay_minutes").alias("avg_delay_minutes"),
        F.count(F.when(F.col("flight_status") == "cancelled", 1)).alias("_cancelled"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
    )
    return agg.select(
        "dep_iata",
        "arr_iata",
        "flights",
        "avg_delay_minutes",
        safe_percent("_cancelled", "flights").alias("cancellation_rate_pct"),
        "avg_duration_minutes",
    )


def with_codeshares(flights: DataFrame) -> DataFrame:
    """Operating flights (no codeshare partner), all columns, with the number of marketing copies of each."""
    copies = (
        flights.filter(F.col("cs_flight_iata").isNotNull())
        .groupBy(F.col("cs_flight_iata").alias("_op"), F.col("dep_scheduled_utc").alias("_dep"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    ops = flights.filter(F.col("cs_flight_iata").isNull())
    cond = (ops["flight_iata"] == copies["_op"]) & ops["dep_scheduled_utc"].eqNullSafe(copies["_dep"])
    return ops.join(copies, cond, "left").select(*flights.columns, F.coalesce("_copies", F.lit(0)).cast("long").alias("codeshares"))


def operating_flights(flights: DataFrame) -> DataFrame:
    """The main columns of operating flights with the number of their marketing copies."""
    return with_codeshares(flights).select(
        "flight_iata", "dep_scheduled_utc", "airline_iata", "arr_iata", "arr_delay_minutes", "flight_status", "codeshares"
    )


def rolling_delay_7d(flights: DataFrame, airports=MONITORED_AIRPORTS, days: int = 7) -> DataFrame:
    """Trailing ``days``-day flight count and mean arrival delay per monitored airport and day.

    Flights are summarised per (airport, day) first; the range window then
    runs over one row per airport-day.
    """
    daily = (
        flights.filter(F.col("arr_iata").isin(list(airports)) & F.col("flight_date").isNotNull())
        .groupBy("arr_iata", "flight_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("arr_delay_minutes").alias("_sum"),
            F.count("arr_delay_minutes").alias("_cnt"),
        )
        .withColumn("_day", F.unix_date("flight_date"))
    )
    w = Window.partitionBy("arr_iata").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "arr_iata",
        "flight_date",
        F.sum("_n").over(w).cast("long").alias("flights_7d"),
        (F.sum("_sum").over(w) / F.sum("_cnt").over(w)).alias("avg_delay_7d"),
    )


def approx_delay_percentiles(flights: DataFrame, airports=MONITORED_AIRPORTS, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per monitored airport.

    ``percentile_approx`` keeps a bounded-size summary per group that merges
    map-side, so its memory does not grow with the number of flights.
    """
    rows = flights.filter(F.col("arr_iata").isin(list(airports)) & F.col("arr_delay_minutes").isNotNull())
    agg = rows.groupBy("arr_iata").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("arr_delay_minutes", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "arr_iata",
        "flights",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"),
    )


# ---------------------------------------------------------------- weather before arrival


def flights_asof_weather(flights_keyed: DataFrame, observations: DataFrame, lookback_hours: int = 3) -> DataFrame:
    """Each staged flight with the latest deduplicated arrival-station report in the look-back window.

    ``flights_keyed`` is the staged flight model with ``dep_time_text``.
    """
    left = flights_keyed.select(
        "flight_iata",
        "dep_time_text",
        "dep_scheduled_utc",
        "arr_iata",
        "arr_scheduled_utc",
        "arr_delay_minutes",
        "flight_status",
        F.concat(F.lit("K"), F.col("arr_iata")).alias("_station"),
    )
    joined = asof_latest(
        left,
        observations,
        left_id=["flight_iata", "dep_time_text"],
        left_station="_station",
        left_time="arr_scheduled_utc",
        right_station="icao_id",
        right_time="obs_timestamp",
        right_columns=["obs_timestamp", "flight_category", "temp_c", "wind_speed_knots", "visibility"],
        lookback_seconds=lookback_hours * HOUR,
    )
    return joined.select(
        "flight_iata",
        "dep_scheduled_utc",
        "arr_iata",
        "arr_scheduled_utc",
        "arr_delay_minutes",
        "flight_status",
        "obs_timestamp",
        "flight_category",
        "temp_c",
        "wind_speed_knots",
        "visibility",
    )


def pearson(x: str, y: str) -> F.Column:
    """Pearson correlation, NULL when fewer than two pairs or either variance is zero."""
    n = F.count(F.lit(1))
    vx, vy = F.var_pop(x), F.var_pop(y)
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(vx * vy))
    return F.when((n >= 2) & (vx > 0) & (vy > 0), r)


def delay_weather_correlation(asof: DataFrame, airports=MONITORED_AIRPORTS) -> DataFrame:
    """Per monitored airport: correlation of arrival delay with the as-of weather severity rank."""
    rows = asof.withColumn("_rank", severity_rank("flight_category").cast("double")).filter(
        F.col("arr_iata").isin(list(airports))
        & F.col("arr_delay_minutes").isNotNull()
        & F.col("_rank").isNotNull()
    ).withColumn("_delay", F.col("arr_delay_minutes").cast("double"))
    return rows.groupBy("arr_iata").agg(
        F.count(F.lit(1)).alias("pairs"), pearson("_delay", "_rank").alias("correlation")
    )


# ---------------------------------------------------------------- flights and tracked aircraft


def match_tracks_to_flights(
    flights: DataFrame, positions: DataFrame, before_hours: int = 1, after_hours: int = 3
) -> DataFrame:
    """Aircraft seen flying each staged flight: callsign equals flight_icao inside the flight's time window.

    The window [departure - before, arrival + after] is cut into hour
    buckets; flights are replicated into their buckets and joined with
    positions on (callsign, hour), so a callsign reused every day never
    pairs a flight with other days' sightings.
    """
    lo = epoch_seconds("dep_scheduled_utc") - F.lit(before_hours * HOUR)
    hi = epoch_seconds("arr_scheduled_utc") + F.lit(after_hours * HOUR)
    f = flights.filter(
        F.col("flight_icao").isNotNull()
        & (F.col("flight_icao") != "")
        & F.col("dep_scheduled_utc").isNotNull()
        & F.col("arr_scheduled_utc").isNotNull()
    ).select(
        "flight_iata",
        "dep_scheduled_utc",
        F.col("flight_icao").alias("_cs"),
        lo.alias("_lo"),
        hi.alias("_hi"),
        F.explode(F.sequence(F.floor(lo / F.lit(HOUR)), F.floor(hi / F.lit(HOUR)))).alias("_b"),
    )
    p = positions.filter(
        F.col("callsign").isNotNull() & (F.col("callsign") != "") & F.col("position_timestamp").isNotNull()
    ).select(
        "icao24",
        F.col("callsign").alias("_pcs"),
        "position_timestamp",
        epoch_seconds("position_timestamp").alias("_t"),
    ).withColumn("_pb", F.floor(F.col("_t") / F.lit(HOUR)))
    pairs = f.join(p, (f["_cs"] == p["_pcs"]) & (f["_b"] == p["_pb"]), "inner").filter(
        (F.col("_t") >= F.col("_lo")) & (F.col("_t") <= F.col("_hi"))
    )
    return pairs.groupBy("flight_iata", "dep_scheduled_utc", "icao24").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("position_timestamp").alias("first_seen"),
        F.max("position_timestamp").alias("last_seen"),
    )



# ---------------------------------------------------------------- linked flights


def _flight_node(flight_iata: str, dep: str) -> F.Column:
    return F.struct(F.lit(0).alias("kind"), F.col(flight_iata).alias("id"), F.col(dep).alias("dep"))


def _aircraft_node(icao24: str) -> F.Column:
    return F.struct(F.lit(1).alias("kind"), F.col(icao24).alias("id"), F.lit(None).cast("timestamp_ntz").alias("dep"))


def flight_link_components(flights: DataFrame, matches: DataFrame) -> DataFrame:
    """Connected components of flights linked by codeshare or by a shared tracked aircraft.

    Aircraft become nodes of their own (flight - aircraft - flight), so a
    busy aircraft adds one edge per flight instead of one per pair of its
    flights.  Flight nodes order before aircraft nodes, so each component's
    smallest node is its smallest flight by (flight_iata, dep_scheduled_utc),
    NULL first.
    """
    nodes = flights.select("flight_iata", "dep_scheduled_utc").distinct()
    op = flights.select(F.col("flight_iata").alias("_op"), F.col("dep_scheduled_utc").alias("_op_dep"))
    cs = flights.filter(F.col("cs_flight_iata").isNotNull() & F.col("dep_scheduled_utc").isNotNull())
    codeshare = cs.join(
        op, (cs["cs_flight_iata"] == op["_op"]) & (cs["dep_scheduled_utc"] == op["_op_dep"]), "inner"
    ).select(_flight_node("flight_iata", "dep_scheduled_utc").alias("a"), _flight_node("_op", "_op_dep").alias("b"))
    shared = matches.select(
        _flight_node("flight_iata", "dep_scheduled_utc").alias("a"), _aircraft_node("icao24").alias("b")
    )
    comps = connected_components(codeshare.unionByName(shared))
    flight_comps = comps.filter(F.col("node.kind") == 0)
    keyed = nodes.withColumn("node", _flight_node("flight_iata", "dep_scheduled_utc"))
    labelled = keyed.join(flight_comps, "node", "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("node"))
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select(
        "flight_iata",
        "dep_scheduled_utc",
        F.col("component.id").alias("component_flight_iata"),
        F.col("component.dep").alias("component_dep_utc"),
        "component_size",
    )


# Sent by transponders without an address of their own, so it names no single aircraft.
SHARED_ADDRESS = "000000"


def delay_propagation(flights: DataFrame, matches: DataFrame) -> DataFrame:
    """Consecutive flights of one tracked aircraft, with the inbound delay and the next departure delay.

    Flights are ordered per aircraft address by scheduled departure.  A pair
    counts if the second flight leaves, within a day of the scheduled inbound
    arrival, from the airport where the first arrives.  The address that many
    transponders share is left out.  ``turnaround_minutes`` is the scheduled
    gap between the inbound arrival and the next departure.
    """
    legs = matches.select("icao24", "flight_iata", "dep_scheduled_utc").filter(
        F.col("dep_scheduled_utc").isNotNull() & (F.col("icao24") != SHARED_ADDRESS)
    ).distinct()
    info = flights.select(
        F.col("flight_iata").alias("_f"),
        F.col("dep_scheduled_utc").alias("_d"),
        "dep_iata",
        "arr_iata",
        "arr_scheduled_utc",
        "arr_delay_minutes",
        "dep_delay_minutes",
    )
    joined = legs.join(info, (legs.flight_iata == info._f) & (legs.dep_scheduled_utc == info._d), "inner").drop("_f", "_d")
    carried = ["flight_iata", "dep_iata", "arr_iata", "arr_scheduled_utc", "arr_delay_minutes", "dep_delay_minutes"]
    per_slot = joined.groupBy("icao24", "dep_scheduled_utc").agg(F.min(F.struct(*carried)).alias("_one"))
    p = with_previous(
        per_slot.select("icao24", "dep_scheduled_utc", "_one.*"),
        ["icao24"],
        "dep_scheduled_utc",
        ["flight_iata", "arr_iata", "arr_scheduled_utc", "arr_delay_minutes"],
        DAY,
        name="_in",
    )
    gap = epoch_seconds("dep_scheduled_utc") - epoch_seconds(F.col("_in")["arr_scheduled_utc"])
    return p.filter((F.col("_in")["arr_iata"] == F.col("dep_iata")) & gap.between(0, DAY)).select(
        "icao24",
        F.col("_in")["flight_iata"].alias("inbound_flight_iata"),
        F.col("_in")["dep_scheduled_utc"].alias("inbound_dep_utc"),
        F.col("_in")["arr_delay_minutes"].alias("inbound_arr_delay_minutes"),
        "flight_iata",
        "dep_scheduled_utc",
        "dep_delay_minutes",
        (gap / F.lit(60.0)).alias("turnaround_minutes"),
    )


def board_delay_accuracy(raw_flights: DataFrame) -> DataFrame:
    """Errors of the delays shown on flight boards, per arrival airport and whole hours before arrival.

    A flight's newest rows give the delay it finally had; only flights that
    landed count.  Every earlier fetch before the scheduled arrival that showed
    a delay is compared with it.
    """
    flight = ["flight_iata", "dep_time_utc"]
    polls = raw_flights.dropna(subset=flight).groupBy(*flight, "_fetched_at").agg(
        F.max("delayed").alias("shown"),
        F.max("arr_delayed").alias("final"),
        F.min("arr_iata").alias("arr_iata"),
        F.min("arr_time_utc").alias("arr_time_utc"),
        F.max(F.col("status") == "landed").alias("landed"),
    )
    polls = stored(polls, "board_polls")
    newest = F.max_by(F.struct(F.col("_fetched_at").alias("newest"), "final", "arr_iata", "arr_time_utc", "landed"), "_fetched_at")
    outcome = polls.groupBy(*flight).agg(newest.alias("o")).select(*flight, "o.*")
    outcome = outcome.filter("landed and final is not null and arr_time_utc is not null")
    fetched, arrival = parse_timestamp("_fetched_at"), parse_timestamp("arr_time_utc")
    shown = (
        polls.select(*flight, "_fetched_at", "shown")
        .filter(F.col("shown").isNotNull())
        .join(outcome, flight)
        .filter((F.col("_fetched_at") < F.col("newest")) & (fetched < arrival))
        .withColumns({"lead_hours": F.timestamp_diff("HOUR", fetched, arrival).cast("int"), "error": F.col("shown") - F.col("final")})
    )
    group = ["arr_iata", "lead_hours"]
    by_flight = shown.groupBy(*group, *flight).agg(
        F.count(F.lit(1)).alias("n"), F.sum("error").alias("error"), F.sum(F.abs("error")).alias("absolute")
    )
    total = F.sum("n")
    return by_flight.groupBy(*group).agg(
        total.alias("shown"),
        F.count(F.lit(1)).alias("flights"),
        (F.sum("error") / total).alias("mean_error_minutes"),
        (F.sum("absolute") / total).alias("mean_absolute_error_minutes"),
    )
