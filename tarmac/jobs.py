"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

Every job reads the raw tables it needs from ``root`` (see
:mod:`tarmac.sources.tables`), runs its models on Spark and returns the
result as a DataFrame.  Jobs that must write (landing, marts, publication,
streams) write below ``out`` when given, otherwise below a fresh folder of the
session's shared checkpoint directory.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import holding_flag
from tarmac.operators.asof import asof_latest
from tarmac.plans import addresses as AD
from tarmac.plans import connections as CN
from tarmac.plans import drivers as DR
from tarmac.plans import facts as FA
from tarmac.plans import flights as FL
from tarmac.plans import history as HI
from tarmac.plans import learning as LR
from tarmac.plans import marts as M
from tarmac.plans import pair_reports as PR
from tarmac.plans import positions as PO
from tarmac.operators import merge as MG
from tarmac.plans import quality as Q
from tarmac.plans import refresh as RF
from tarmac.plans import reports as R
from tarmac.plans import staging as S
from tarmac.plans import weather as W
from tarmac.session import accept_repeated_keys, checkpoint_root, pin_utc, work_dir
from tarmac.schemas import PAYLOADS as P_SCHEMA
from tarmac.sources import payloads as P
from tarmac.sources import raw as RAW
from tarmac.sources import sinks
from tarmac.sources import tables as T
from tarmac.sources.catalog import scan_published
from tarmac.streaming import alerts as AL
from tarmac.streaming import jobs as ST


def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    return out or work_dir(spark, purpose)


# ---------------------------------------------------------------- staging


def stage_flights(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot per flight and departure time, typed."""
    pin_utc(spark)
    return S.stage_flights(T.flight_snapshots(spark, root))


def stage_weather(spark: SparkSession, root: str) -> DataFrame:
    """Typed weather observations, every fetched copy kept."""
    pin_utc(spark)
    return S.stage_weather(T.weather_reports(spark, root))


def stage_positions(spark: SparkSession, root: str) -> DataFrame:
    """Typed aircraft states with trimmed callsigns and write dates."""
    pin_utc(spark)
    return S.stage_positions(T.position_states(spark, root))


def _staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return stage_flights(spark, root), stage_weather(spark, root)


def flights_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every staged flight paired with every report of its arrival station."""
    return M.flights_with_weather(*_staged(spark, root))


# ---------------------------------------------------------------- marts


def build_mart_airport_delays(spark: SparkSession, root: str) -> DataFrame:
    """Delay and cancellation statistics per arrival airport, day and weather category (lazy, not written)."""
    return M.mart_airport_delays(*_staged(spark, root))


def build_mart_flight_details(spark: SparkSession, root: str) -> DataFrame:
    """Flight-weather pair fact table (lazy, not written)."""
    return M.mart_flight_details(M.flights_with_weather(*_staged(spark, root)))


def build_mart_weather_impact(spark: SparkSession, root: str) -> DataFrame:
    """Flight-weather pairs with a known category, category pair counts and severity (lazy)."""
    return M.mart_weather_impact(*_staged(spark, root))


def build_mart_airport_congestion(spark: SparkSession, root: str) -> DataFrame:
    """The congestion mart including its hidden write-date key ``ingestion_date``."""
    return M.mart_airport_congestion(stage_positions(spark, root))


def mart_airport_delays(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the delay mart, overwrite its folder (date desc, total desc) and return what was written."""
    folder = _out(spark, out, "marts") + "/mart_airport_delays"
    sinks.write_mart(build_mart_airport_delays(spark, root), folder, M.airport_delays_order())
    return sinks.read_folder(spark, folder)


def mart_flight_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the flight-details mart, overwrite its folder (date desc, arrival asc) and return it."""
    folder = _out(spark, out, "marts") + "/mart_flight_details"
    pairs = M.flights_with_weather(*_staged(spark, root), order=M.flight_details_order())
    sinks.write_mart(M.mart_flight_details(pairs), folder)
    return sinks.read_folder(spark, folder)


def mart_weather_impact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the weather-impact mart, overwrite its folder (date desc, severity desc) and return it."""
    folder = _out(spark, out, "marts") + "/mart_weather_impact"
    sinks.write_mart(M.mart_weather_impact(*_staged(spark, root), order=M.weather_impact_order()), folder)
    return sinks.read_folder(spark, folder)


def mart_airport_congestion(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the congestion mart, stored partitioned by its hidden write date."""
    folder = _out(spark, out, "marts") + "/mart_airport_congestion"
    mart = build_mart_airport_congestion(spark, root)
    sinks.write_mart(mart, folder, M.congestion_order(), partition_by=["ingestion_date"])
    return RAW.read_or_empty(spark, folder, mart.schema).select(*M.CONGESTION_COLUMNS)


# ---------------------------------------------------------------- reports


def report_airport_delays(spark: SparkSession, root: str) -> DataFrame:
    """Delay statistics of the monitored airports, newest dates and busiest groups first."""
    return R.report_airport_delays(build_mart_airport_delays(spark, root))


def report_flight_details(spark: SparkSession, root: str) -> DataFrame:
    """Flight-weather rows arriving at monitored airports, newest dates and longest delays first."""
    flights, weather = _staged(spark, root)
    return M.mart_flight_details(M.flights_with_weather(R.monitored(flights, "arr_iata"), weather, order=R.longest_delays_order()))


def report_most_delayed(spark: SparkSession, root: str) -> DataFrame:
    """Computed from per-flight and per-station aggregates; equal to the report over the pair mart."""
    return PR.report_most_delayed(*_staged(spark, root))


def report_airline_delays(spark: SparkSession, root: str) -> DataFrame:
    """Computed from per-flight and per-station aggregates; equal to the report over the pair mart."""
    return PR.report_airline_delays(*_staged(spark, root))


def report_weather_impact(spark: SparkSession, root: str) -> DataFrame:
    """Weather-impact rows at monitored airports, newest dates and worst weather first."""
    flights, weather = _staged(spark, root)
    return M.mart_weather_impact(R.monitored(flights, "arr_iata"), weather, order=M.weather_impact_order())


def report_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Hourly congestion at monitored airports, newest hours first."""
    return R.report_congestion(build_mart_airport_congestion(spark, root))


def report_holding(spark: SparkSession, root: str) -> DataFrame:
    """Airport-hours with possible holding and the share of airborne aircraft holding."""
    return R.report_holding(build_mart_airport_congestion(spark, root))


def report_airport_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Computed from per-flight and per-station aggregates; equal to the report over the pair mart."""
    return PR.report_airport_ranking(*_staged(spark, root))


def report_headline(spark: SparkSession, root: str) -> DataFrame:
    """Computed from per-flight and per-station aggregates; equal to the report over the pair mart."""
    return PR.report_headline(*_staged(spark, root))


def report_delay_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Computed from per-flight and per-station aggregates; equal to the report over the pair mart."""
    return PR.report_delay_by_category(*_staged(spark, root))


def report_severity_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Computed from per-flight and per-station aggregates; equal to the report over the pair mart."""
    return PR.report_severity_by_airport(*_staged(spark, root))


def report_airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Tracked, airborne and holding aircraft-hours per monitored airport."""
    return R.report_airport_traffic(build_mart_airport_congestion(spark, root))


# ---------------------------------------------------------------- scoping and raw checks


def scope_flights_monitored(spark: SparkSession, root: str) -> DataFrame:
    """Raw flight snapshots touching a monitored airport."""
    return FL.scope_flights_monitored(T.flight_snapshots(spark, root))


def scope_weather_stations(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations of the seven monitored stations."""
    return W.scope_weather_stations(T.weather_reports(spark, root))


def scope_positions_conus(spark: SparkSession, root: str) -> DataFrame:
    """Raw aircraft states inside the continental US polling area."""
    return PO.scope_positions_conus(T.position_states(spark, root))


def flight_snapshot_ties(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose newest snapshot is ambiguous."""
    return FL.flight_snapshot_ties(T.flight_snapshots(spark, root))


def flight_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status changes of each flight across its snapshots."""
    pin_utc(spark)
    return FL.flight_status_history(T.flight_snapshots(spark, root))


def flight_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate raw snapshots: failing rows go to a quarantine folder with reasons, passing rows onward."""
    base = _out(spark, out, "flight_quarantine")
    raw = T.flight_snapshots(spark, root)
    checked = FL.quarantine_reasons(raw)
    checked.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{base}/quarantine")
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").partitionBy("date").parquet(
        f"{base}/passed"
    )
    return sinks.read_folder(spark, f"{base}/quarantine").select("flight_iata", "dep_time_utc", "_fetched_at", "reasons")


def raw_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows and batches per feed and write date."""
    return Q.raw_partition_inventory(
        {
            "flights": T.flight_snapshots(spark, root),
            "weather": T.weather_reports(spark, root),
            "positions": T.position_states(spark, root),
        }
    )


def data_freshness(spark: SparkSession, root: str, check_time: datetime | None = None) -> DataFrame:
    """Feed freshness at ``check_time``; by default at the newest flight-board fetch, when the hourly run starts."""
    pin_utc(spark)
    feeds = {
        "flights": T.flight_snapshots(spark, root),
        "weather": T.weather_reports(spark, root),
        "positions": T.position_states(spark, root),
    }
    if check_time is None:
        newest = feeds["flights"].agg(F.max(F.col("_fetched_at").cast("timestamp_ntz"))).first()[0]
        check_time = newest or datetime(1970, 1, 1)
    return Q.data_freshness(feeds, check_time)


# ---------------------------------------------------------------- weather


def weather_observations_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and observation time, the newest fetch."""
    return W.weather_observations_dedup(stage_weather(spark, root))


def station_category_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours each monitored station spent in each flight category."""
    return W.station_category_hours(weather_observations_dedup(spark, root))


def weather_spell_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each spell of weather did to an airport's arrivals, next to its delays in good weather."""
    return W.weather_spell_impact(stage_weather(spark, root), stage_flights(spark, root))


def scan_drifted_weather(spark: SparkSession, root: str) -> DataFrame:
    """Current and older weather files read as one table."""
    return W.scan_drifted_weather([T.weather_reports(spark, root), T.weather_backfill(spark, root)])


def bad_flight_categories(spark: SparkSession, root: str) -> DataFrame:
    """Weather-impact categories outside the accepted set."""
    return Q.bad_flight_categories(build_mart_weather_impact(spark, root))


# ---------------------------------------------------------------- flights


def _staged_keyed(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return S.stage_flights(T.flight_snapshots(spark, root), keep_key_text=True)


def board_delay_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well the delay shown on boards, by hours before arrival, foretold the delay that a flight finally had."""
    pin_utc(spark)
    return FL.board_delay_accuracy(T.flight_snapshots(spark, root))


def delay_figures_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep each write date's airport delay figures as a version below ``out``; returns what each version changed."""
    pin_utc(spark)
    log = HI.figures_log(spark, _out(spark, out, "delay_figures"))
    return HI.keep_delay_figures(log, T.flight_snapshots(spark, root))


def airport_daily_flight_stats(spark: SparkSession, root: str) -> DataFrame:
    """Delay and cancellation statistics per arrival airport and day, each flight once."""
    return FL.airport_daily_flight_stats(stage_flights(spark, root))


def airline_ontime_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Airlines ranked by share of reported arrivals without delay."""
    return FL.airline_ontime_ranking(stage_flights(spark, root))


def route_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Flights, mean delay, cancellation rate and mean duration per directed route."""
    return FL.route_delay_stats(stage_flights(spark, root))


def operating_flights(spark: SparkSession, root: str) -> DataFrame:
    """Operating flights with the number of their codeshare copies."""
    return FL.operating_flights(stage_flights(spark, root))


def rolling_delay_7d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day flights and mean arrival delay per monitored airport and day."""
    return FL.rolling_delay_7d(stage_flights(spark, root))


def approx_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per monitored airport."""
    return FL.approx_delay_percentiles(stage_flights(spark, root))


def flights_asof_weather(spark: SparkSession, root: str, lookback_hours: int = 3) -> DataFrame:
    """Each staged flight with the latest arrival-station report in the look-back window."""
    return FL.flights_asof_weather(_staged_keyed(spark, root), weather_observations_dedup(spark, root), lookback_hours)


def delay_weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of arrival delay with the as-of weather severity, per monitored airport."""
    return FL.delay_weather_correlation(flights_asof_weather(spark, root))


def match_tracks_to_flights(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft seen flying each staged flight, by callsign and time window."""
    return FL.match_tracks_to_flights(stage_flights(spark, root), stage_positions(spark, root))


# ---------------------------------------------------------------- positions


def geofence_positions(spark: SparkSession, root: str) -> DataFrame:
    """Staged positions paired with every monitored airport box containing them."""
    return M.geofence_positions(stage_positions(spark, root))


def holding_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Box-matched positions meeting the possible-holding rule."""
    return PO.holding_candidates(geofence_positions(spark, root))


def position_state_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per aircraft address and position time, with sightings and distinct positions."""
    return PO.position_state_dedup(T.position_states(spark, root))


def aircraft_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's sightings split into tracks at gaps over ten minutes."""
    return PO.aircraft_tracks(stage_positions(spark, root))


def detected_landings(spark: SparkSession, root: str) -> DataFrame:
    """Airborne-then-ground sightings within an airport area, at most ten minutes apart."""
    return PO.detected_landings(geofence_positions(spark, root))


def holding_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Continuous possible-holding runs per aircraft and airport area."""
    return PO.holding_episodes(geofence_positions(spark, root))


def position_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Stale and untimed positions per airport area and fetch day."""
    return PO.position_staleness(geofence_positions(spark, root))


def top_congested_hours(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest airport-hours by distinct aircraft."""
    return PO.top_congested_hours(geofence_positions(spark, root))


def daily_congestion_peak(spark: SparkSession, root: str) -> DataFrame:
    """Each airport area's busiest hour per day."""
    return PO.daily_congestion_peak(geofence_positions(spark, root))


def congestion_vs_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled movements against tracked aircraft per monitored airport and hour."""
    return PO.congestion_vs_schedule(stage_flights(spark, root), geofence_positions(spark, root))


def congestion_weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of hourly tracked aircraft with the prevailing weather severity."""
    return PO.congestion_weather_correlation(geofence_positions(spark, root), weather_observations_dedup(spark, root))


def approx_aircraft_per_airport_hour(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct and airborne aircraft per congestion group."""
    return PO.approx_aircraft_per_airport_hour(stage_positions(spark, root))


def approx_daily_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct aircraft per day."""
    return PO.approx_daily_aircraft(stage_positions(spark, root))


def heavy_hitter_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft addresses with at least 1% of an airport area's sightings."""
    return PO.heavy_hitter_aircraft(geofence_positions(spark, root))


# ---------------------------------------------------------------- quality


def build_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three staged models and the four marts, as lazy plans."""
    return {
        "stage_positions": stage_positions(spark, root),
        "stage_flights": stage_flights(spark, root),
        "stage_weather": stage_weather(spark, root),
        "mart_airport_delays": build_mart_airport_delays(spark, root),
        "mart_flight_details": build_mart_flight_details(spark, root),
        "mart_weather_impact": build_mart_weather_impact(spark, root),
        "mart_airport_congestion": build_mart_airport_congestion(spark, root),
    }


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """All 21 checks on the staged models and marts built from the current tables.

    The two pair marts are not materialised: their failure counts come from
    flights weighted by their pair multiplicity.
    """
    flights, weather, positions = stage_flights(spark, root), stage_weather(spark, root), stage_positions(spark, root)
    checked = {
        "stage_positions": positions,
        "stage_flights": flights,
        "stage_weather": weather,
        "mart_airport_delays": M.mart_airport_delays(flights, weather),
        "mart_airport_congestion": M.mart_airport_congestion(positions),
    }
    return Q.quality_gate(checked, PR.pair_mart_checks(flights, weather))


# ---------------------------------------------------------------- landing


def _land(spark: SparkSession, root: str, feed: str, out: str | None) -> DataFrame:
    pin_utc(spark)
    accept_repeated_keys(spark)
    base = _out(spark, out, f"land_{feed}")
    payloads = T.feed_payloads(spark, root)
    counts, varying = RAW.land_payloads(payloads, feed, f"{base}/raw")
    run = uuid.uuid4().hex
    counts.write.parquet(f"{base}/rejected_counts/{feed}/run={run}")
    varying.write.parquet(f"{base}/varying_fields/{feed}/run={run}")
    schema = P.DECODERS[feed](payloads.limit(0)).schema
    return RAW.read_or_empty(spark, RAW.feed_folder(f"{base}/raw", feed), schema).select(*schema.names)


def land_flight_boards(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode flight-board bodies and append them to the raw flights folder by write date."""
    return _land(spark, root, "flights", out)


def land_weather_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode weather bodies and append them to the raw weather folder by write date."""
    return _land(spark, root, "weather", out)


def land_position_states(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode position bodies and append them to the raw positions folder by write date."""
    return _land(spark, root, "positions", out)


def payload_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bodies that land no rows, with the reason; the bodies are copied to a quarantine folder."""
    accept_repeated_keys(spark)
    base = _out(spark, out, "payload_rejects")
    rejects = RAW.write_rejects(T.feed_payloads(spark, root), f"{base}/quarantine/run={uuid.uuid4().hex}")
    return rejects.select("payload_id", "feed", "fetched_at", "http_status", "reason")


def payload_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """JSON value types seen per feed and record field, flagging fields whose type varies."""
    accept_repeated_keys(spark)
    return P.payload_type_profile(T.feed_payloads(spark, root))


def _stream_land(spark: SparkSession, root: str, feed: str, out: str | None, processing_time: str | None) -> DataFrame:
    pin_utc(spark)
    accept_repeated_keys(spark)
    base = _out(spark, out, f"stream_land_{feed}")
    query = ST.stream_land(
        spark,
        T.table_path(root, "feed_payloads") + "*",
        feed,
        f"{base}/raw/{feed}",
        f"{base}/rejected_per_batch/{feed}",
        f"{base}/checkpoint_{feed}",
        processing_time=processing_time,
    )
    query.awaitTermination()
    schema = P.DECODERS[feed](spark.createDataFrame([], P_SCHEMA)).schema
    return RAW.read_or_empty(spark, f"{base}/raw/{feed}", schema).select(*schema.names)


def stream_land_flights(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land flight-board bodies from the payload stream, exactly once across restarts."""
    return _stream_land(spark, root, "flights", out, None)


def stream_land_weather(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land weather bodies from the payload stream, exactly once across restarts."""
    return _stream_land(spark, root, "weather", out, None)


def stream_land_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land position bodies from the payload stream, exactly once across restarts."""
    return _stream_land(spark, root, "positions", out, None)


# ---------------------------------------------------------------- publication and refresh


def publish_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build, check and (only if every check passes) publish the four marts; report published row counts."""
    pin_utc(spark)
    base = _out(spark, out, "warehouse")
    run_id = base.rsplit("/", 1)[-1]
    _, counts = RF.refresh(
        spark, T.flight_snapshots(spark, root), T.weather_reports(spark, root), T.position_states(spark, root), base, run_id
    )
    return counts


def refresh_from_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From response bodies to figures per airport: land, stage, build, check, publish, and read what was published.

    Below ``out`` lie the raw folders, the rejected bodies with their reasons,
    the fields whose JSON type varies, and the marts.  Without rows the run
    failed a check, and published tables are as they were.
    """
    pin_utc(spark)
    accept_repeated_keys(spark)
    base = _out(spark, out, "refresh_from_responses")
    run = uuid.uuid4().hex
    responses = T.feed_payloads(spark, root)
    RAW.write_rejects(responses, f"{base}/quarantine/run={run}")
    raw = []
    for feed, decode in P.DECODERS.items():
        _, varying = RAW.land_payloads(responses, feed, f"{base}/raw")
        varying.write.parquet(f"{base}/varying_fields/{feed}/run={run}")
        schema = decode(responses.limit(0), complete=True).schema
        raw.append(RAW.read_or_empty(spark, RAW.feed_folder(f"{base}/raw", feed), schema))
    gate, _ = RF.refresh(spark, *raw, f"{base}/warehouse", "responses", ties=["payload_id", "record_index"])
    marts = ("mart_flight_details", "mart_weather_impact", "mart_airport_congestion")
    if gate.first()["published"]:
        return R.airport_figures(*[scan_published(spark, name) for name in marts])
    empty = RF.build_models(*[stage(df.limit(0)) for stage, df in zip((S.stage_flights, S.stage_weather, S.stage_positions), raw)])
    return R.airport_figures(*[empty[name] for name in marts]).limit(0)


def hourly_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """After each landed flight batch: rebuild, check and publish; returns the last run's checks."""
    pin_utc(spark)
    base = _out(spark, out, "hourly_refresh")
    source = ST.raw_stream(spark, T.table_path(root, "flight_snapshots") + "*", T.flight_snapshots(spark, root).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        gate, _ = RF.refresh(
            spark,
            T.flight_snapshots(spark, root),
            T.weather_reports(spark, root),
            T.position_states(spark, root),
            f"{base}/warehouse",
            f"batch-{batch_id}",
        )
        ST._write_batch(gate, f"{base}/runs", batch_id)

    ST._start(source, handle, f"{base}/checkpoint").awaitTermination()
    runs = spark.read.parquet(f"{base}/runs")
    last = runs.agg(F.max(ST.BATCH)).first()[0]
    return runs.filter(F.col(ST.BATCH) == last).drop(ST.BATCH)


# ---------------------------------------------------------------- persistent state


def _write_dates(raw: DataFrame) -> list:
    return [r[0] for r in raw.select("date").distinct().orderBy("date").collect()]


def merge_flight_state(spark: SparkSession, root: str, out: str | None = None, batches: int = 4) -> DataFrame:
    """Upsert flight snapshots into a persistent flight-state table, write dates applied newest group first."""
    pin_utc(spark)
    table = _out(spark, out, "flight_state") + "/table"
    raw = T.flight_snapshots(spark, root)
    dates = _write_dates(raw)
    groups = [dates[i::batches] for i in range(batches)]
    for group in reversed(groups):
        if group:
            batch = S.latest_flight_snapshots(raw.filter(F.col("date").isin(group)))
            MG.merge_latest(spark, table, batch, list(S.FLIGHT_KEY), ["_fetched_at"], partition=ST.flight_state_partition())
    state = MG.read_merged(spark, table, S.latest_flight_snapshots(raw).schema)
    return S.type_flights(state)


def incremental_congestion_refresh(
    spark: SparkSession, root: str, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain the congestion mart by recomputing only the write dates that gained rows.

    The mart is stored partitioned by its hidden write date; each refresh
    replaces exactly the partitions of the dates it is given.  Here every
    write date of the table is applied once, in groups, latest group first.
    """
    pin_utc(spark)
    folder = _out(spark, out, "congestion_incremental") + "/mart_airport_congestion"
    raw = T.position_states(spark, root)
    dates = _write_dates(raw)
    for group in reversed([dates[i::batches] for i in range(batches)]):
        if group:
            refresh_congestion_dates(spark, raw, group, folder)
    schema = M.mart_airport_congestion(S.stage_positions(raw)).schema
    return RAW.read_or_empty(spark, folder, schema).select(*M.CONGESTION_COLUMNS)


def refresh_congestion_dates(spark: SparkSession, raw_positions: DataFrame, dates: list, folder: str) -> None:
    """Recompute the congestion mart rows of the given write dates and replace just those partitions."""
    fresh = M.mart_airport_congestion(S.stage_positions(raw_positions.filter(F.col("date").isin(dates))))
    (
        fresh.repartition("ingestion_date")
        .sortWithinPartitions("ingestion_date", *M.congestion_order())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(folder)
    )


def stream_flight_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain the newest snapshot per flight from the flight-snapshot stream."""
    pin_utc(spark)
    base = _out(spark, out, "stream_flight_state")
    raw_schema = T.flight_snapshots(spark, root).schema
    source = ST.raw_stream(spark, T.table_path(root, "flight_snapshots") + "*", raw_schema)
    ST.stream_latest(
        spark,
        source,
        ST.flight_state_rows,
        list(S.FLIGHT_KEY),
        ["_fetched_at"],
        f"{base}/table",
        f"{base}/checkpoint",
        partition=ST.flight_state_partition(),
    ).awaitTermination()
    empty = S.latest_flight_snapshots(spark.createDataFrame([], raw_schema))
    return S.type_flights(MG.read_merged(spark, f"{base}/table", empty.schema))


def stream_station_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain the latest observation per weather station from the weather stream."""
    pin_utc(spark)
    base = _out(spark, out, "stream_station_latest")
    raw_schema = T.weather_reports(spark, root).schema
    source = ST.raw_stream(spark, T.table_path(root, "weather_reports") + "*", raw_schema)
    ST.stream_latest(
        spark, source, ST.station_latest_rows, ["icaoId"], ["obsTime", "_fetched_at"], f"{base}/table", f"{base}/checkpoint"
    ).awaitTermination()
    empty = ST.station_latest_rows(spark.createDataFrame([], raw_schema))
    return ST.station_latest_view(MG.read_merged(spark, f"{base}/table", empty.schema))


def stream_airport_congestion(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly congestion maintained from the position stream, late rows included."""
    pin_utc(spark)
    base = _out(spark, out, "stream_congestion")
    raw_schema = T.position_states(spark, root).schema
    source = ST.raw_stream(spark, T.table_path(root, "position_states") + "*", raw_schema)
    ST.stream_airport_congestion(spark, source, f"{base}/partials", f"{base}/checkpoint").awaitTermination()
    empty = ST.congestion_partials(S.stage_positions(spark.createDataFrame([], raw_schema)))
    partials = RAW.read_or_empty(spark, f"{base}/partials", empty.schema)
    return ST.congestion_from_partials(partials).select(*M.CONGESTION_COLUMNS)


def stream_holding_alerts(spark: SparkSession, root: str, out: str | None = None, threshold: int = 2) -> DataFrame:
    """Airport-hours with at least ``threshold`` holding aircraft, raised from the position stream."""
    pin_utc(spark)
    base = _out(spark, out, "stream_holding_alerts")
    raw_schema = T.position_states(spark, root).schema
    source = ST.raw_stream(spark, T.table_path(root, "position_states") + "*", raw_schema)
    ST.stream_holding_alerts(
        spark, source, f"{base}/sightings", f"{base}/alerts", f"{base}/checkpoint", threshold
    ).awaitTermination()
    empty = ST.holding_sightings(spark.createDataFrame([], raw_schema))
    sightings = RAW.read_or_empty(spark, f"{base}/sightings", empty.schema)
    return ST.alerts_from_sightings(sightings.select(*empty.columns), threshold)


def stream_disruption_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One alert per flight first reported cancelled or late, with the weather then at its arrival airport."""
    pin_utc(spark)
    folder = _out(spark, out, "stream_disruption_alerts")
    streams = [
        ST.raw_stream(spark, T.table_path(root, name) + "*", T.read_table(spark, root, name).schema)
        for name in ("flight_snapshots", "weather_reports")
    ]
    AL.stream_disruption_alerts(spark, *streams, folder).awaitTermination()
    return AL.alerts(spark, folder)


def close_aircraft_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of airborne aircraft that came closer than usual separation, with the hour and the smallest distance."""
    return PO.close_aircraft_pairs(stage_positions(spark, root))


def untangle_shared_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The aircraft behind each transponder address, told apart by where they can have flown."""
    return AD.untangle_shared_addresses(stage_positions(spark, root))


def flight_link_components(spark: SparkSession, root: str) -> DataFrame:
    """Flights grouped into components linked by codeshare or by the aircraft seen flying them."""
    flights = stage_flights(spark, root)
    return FL.flight_link_components(flights, FL.match_tracks_to_flights(flights, stage_positions(spark, root)))


def flight_facts(spark: SparkSession, root: str) -> DataFrame:
    """One record per operating flight: schedule, delays, weather at both ends, the aircraft that flew it and its landing."""
    flights, positions = _staged_keyed(spark, root), stage_positions(spark, root)
    landings = PO.detected_landings(M.geofence_positions(positions))
    return FA.flight_facts(flights, stage_weather(spark, root), FL.match_tracks_to_flights(flights, positions), landings)


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """How often delays break connections at monitored airports, by layover."""
    return CN.missed_connections(stage_flights(spark, root))


# ---------------------------------------------------------------- learned models


def delay_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of arrival delay that go with the airline, each airport, the hour and the weather, the others being equal."""
    return DR.delay_drivers(FA.flights_with_conditions(_staged_keyed(spark, root), stage_weather(spark, root)))


def _asof_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged flights (with airline and departure airport) and their as-of arrival weather."""
    flights = _staged_keyed(spark, root).withColumn("_station", F.concat(F.lit("K"), F.col("arr_iata")))
    return asof_latest(
        flights,
        weather_observations_dedup(spark, root),
        left_id=["flight_iata", "dep_time_text"],
        left_station="_station",
        left_time="arr_scheduled_utc",
        right_station="icao_id",
        right_time="obs_timestamp",
        right_columns=["flight_category", "temp_c", "wind_speed_knots", "visibility"],
        lookback_seconds=3 * 3600,
    )


def delay_risk_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Chance of arriving more than 15 minutes late, trained before the cut-off, scored after it."""
    model_path = _out(spark, out, "delay_risk_model") + "/model"
    return LR.delay_risk_model(_asof_model_rows(spark, root), model_path)


def congestion_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-hour tracked aircraft per monitored airport, forecast from recent counts and weather."""
    return LR.congestion_forecast(
        PO.hourly_aircraft(geofence_positions(spark, root)), weather_observations_dedup(spark, root)
    )


def holding_hotspot_clusters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Spatial hotspots of possible-holding positions per monitored airport."""
    boxed = geofence_positions(spark, root).filter(holding_flag())
    return LR.holding_hotspot_clusters(boxed, k)


# ---------------------------------------------------------------- raw folder maintenance


def backfill_weather_history(spark: SparkSession, raw_weather_folder: str, older: DataFrame) -> DataFrame:
    """Insert older weather rows missing from the raw weather folder; returns the folder's rows after.

    A row is missing when no current row has its (icaoId, obsTime,
    _fetched_at); of older rows sharing a triple one is inserted, with all
    its columns.  The folder is appended to, so a rerun inserts nothing; the
    result is in the merged drifted layout.
    """
    current = spark.read.option("mergeSchema", "true").parquet(raw_weather_folder)
    checkpoint_root(spark)
    missing = W.backfill_rows(W.align_weather(current), W.in_stored_layout(older, current)).checkpoint()
    missing.write.mode("append").partitionBy("date").parquet(raw_weather_folder)
    return W.align_weather(spark.read.option("mergeSchema", "true").parquet(raw_weather_folder))


def compact_position_partitions(spark: SparkSession, raw_positions_folder: str, dates: list | None = None) -> DataFrame:
    """Rewrite the raw positions folder's date partitions into few large files, rows unchanged."""
    return RAW.compact_partitions(spark, raw_positions_folder, work_dir(spark, "compaction"), dates)


def mart_airport_delays_asof(spark: SparkSession, root: str) -> DataFrame:
    """Delay statistics per airport, day and the weather reported before arrival, each flight once."""
    return M.mart_airport_delays_asof(_asof_model_rows(spark, root))


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Inbound arrival delay against the next departure delay for consecutive flights of one tracked aircraft."""
    flights = stage_flights(spark, root)
    return FL.delay_propagation(flights, FL.match_tracks_to_flights(flights, stage_positions(spark, root)))
