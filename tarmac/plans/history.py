"""Airport delay figures as they were known day by day.

Polls correct what earlier polls said about a flight, so yesterday's figures
change after the fact.  Each day's figures are kept as a version, stored as the
groups that differ from the version before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import to_integer, utc_date_of_epoch
from tarmac.plans.staging import FLIGHT_KEY
from tarmac.sources.commits import CommitLog

GROUP = ["arr_iata", "flight_date"]
FIGURES = ["flights", "cancelled", "delayed", "delay_minutes"]
CHANGES = (
    "version date, arr_iata string, flight_date date, change string, "
    "flights bigint, cancelled bigint, delayed bigint, delay_minutes bigint"
)
# What one flight adds to the figures of its group; ``timed`` tells a sum of zero from no delays at all.
_COUNTED = ["flights", "cancelled", "delayed", "timed", "minutes"]


def flight_states(raw_flights: DataFrame) -> DataFrame:
    """How each flight's newest rows describe it, one row per write date that changed or confirmed it.

    Rows are reduced to one per flight and write date before any window, so
    a flight with very many polls is spread over the tasks that read it.
    """
    described = F.struct(
        F.col("_fetched_at").alias("fetched"),
        F.min("arr_iata").alias("arr_iata"),
        F.min("status").alias("status"),
        F.max("dep_time_ts").alias("dep_time_ts"),
        F.max("arr_delayed").alias("arr_delayed"),
    )
    polls = raw_flights.filter("flight_iata is not null and date is not null").groupBy(*FLIGHT_KEY, "date", "_fetched_at")
    daily = polls.agg(described.alias("state")).groupBy(*FLIGHT_KEY, "date").agg(F.max_by("state", F.struct("_fetched_at")).alias("s"))
    days = Window.partitionBy(*FLIGHT_KEY).orderBy("date")
    # A day written late may hold older polls only; those say nothing new.
    newest = F.max(F.struct("s.fetched")).over(days)
    newer = daily.withColumn("newest", newest).filter(F.struct("s.fetched").eqNullSafe(F.col("newest")))
    same_poll = Window.partitionBy(*FLIGHT_KEY, "s.fetched").orderBy("date")
    return newer.select(
        *FLIGHT_KEY,
        "date",
        F.min("s.arr_iata").over(same_poll).alias("arr_iata"),
        F.min("s.status").over(same_poll).alias("status"),
        utc_date_of_epoch(F.max("s.dep_time_ts").over(same_poll)).alias("flight_date"),
        to_integer(F.max("s.arr_delayed").over(same_poll)).alias("delay"),
    )


def _movements(states: DataFrame) -> DataFrame:
    """Per date and group, what flights entering and leaving it add to its counts."""
    delay = F.col("delay")
    counted = states.select(
        *FLIGHT_KEY,
        "date",
        F.struct(
            *GROUP,
            F.lit(1).alias("flights"),
            F.coalesce(F.col("status") == "cancelled", F.lit(False)).cast("int").alias("cancelled"),
            F.coalesce(delay > 0, F.lit(False)).cast("int").alias("delayed"),
            delay.isNotNull().cast("int").alias("timed"),
            F.coalesce(delay, F.lit(0)).alias("minutes"),
        ).alias("new"),
    )
    old = F.lag("new").over(Window.partitionBy(*FLIGHT_KEY).orderBy("date"))
    signed = lambda sign, state: F.struct(F.lit(sign).alias("sign"), state.alias("state"))
    moved = counted.withColumn("old", old).filter(~F.col("old").eqNullSafe(F.col("new")))
    moved = moved.select("date", F.explode(F.array(signed(1, F.col("new")), signed(-1, F.col("old")))).alias("m"))
    return moved.filter("m.state is not null").select(
        F.col("date").alias("version"),
        *[F.col(f"m.state.{c}").alias(c) for c in GROUP],
        *[(F.col("m.sign") * F.col(f"m.state.{c}")).cast("long").alias(c) for c in _COUNTED],
    )


def figure_changes(raw_flights: DataFrame, base: DataFrame, versions: Sequence) -> DataFrame:
    """Figures that differ from the version before, for each of ``versions``, which follow the figures ``base``.

    Windows run over a group's changes, at most one per version.
    """
    first = F.lit(min(versions))
    known = base.select(first.alias("version"), *GROUP, *[F.lit(0).cast("long").alias(c) for c in _COUNTED])
    moved = _movements(flight_states(raw_flights)).withColumn("version", F.greatest("version", first)).unionByName(known)
    summed = moved.groupBy("version", *GROUP).agg(*[F.sum(c).alias(c) for c in _COUNTED])
    so_far = Window.partitionBy(*GROUP).orderBy("version")
    total = summed.select("version", *GROUP, *[F.sum(c).over(so_far).alias(c) for c in _COUNTED])
    figures = total.select("version", *GROUP, *FIGURES[:3], F.when(F.col("timed") > 0, F.col("minutes")).alias("delay_minutes"))
    before = base.select(F.date_sub(first, 1).alias("version"), *GROUP, *FIGURES)
    now = F.struct(*FIGURES)
    compared = figures.unionByName(before).select(
        "version", *GROUP, now.alias("now"), F.lag(now).over(so_far).alias("was")
    )
    had, has = F.coalesce(F.col("was.flights") > 0, F.lit(False)), F.col("now.flights") > 0
    change = F.when(has & ~had, "added").when(had & ~has, "removed").when(has & ~F.col("was").eqNullSafe(F.col("now")), "changed")
    return (
        compared.filter(F.col("version") >= first)
        .withColumn("change", change)
        .filter("change is not null")
        .select("version", *GROUP, "change", *[F.when(has, F.col(f"now.{c}")).alias(c) for c in FIGURES])
    )


def figures_log(spark, folder: str) -> CommitLog:
    return CommitLog(spark, folder, part="_part")


def _stored_changes(log: CommitLog) -> DataFrame:
    return log.read(f"{CHANGES}, _part string").drop("_part")


def figures_at(log: CommitLog, version) -> DataFrame:
    """All figures of a stored version: each group's last change up to it."""
    last = F.max_by(F.struct("change", *FIGURES), "version").alias("last")
    groups = _stored_changes(log).filter(F.col("version") <= F.lit(version)).groupBy(*GROUP).agg(last)
    return groups.filter("last.change != 'removed'").select(*GROUP, *[f"last.{c}" for c in FIGURES])


def keep_delay_figures(log: CommitLog, raw_flights: DataFrame) -> DataFrame:
    """Store a version for every write date after the newest stored one, and return the changes of all versions.

    Stored versions stay as readers know them: what a late correction to an
    old date changes shows up in the next version.  All new versions become
    visible together; without new dates nothing is written.
    """
    stored = sorted(log.parts())
    dates = sorted(r[0] for r in raw_flights.select("date").distinct().collect() if r[0])
    new = [day for day in dates if not stored or day.isoformat() > stored[-1]]
    if new:
        base = figures_at(log, stored[-1] if stored else new[0])
        changes = figure_changes(raw_flights, base, new).withColumn("_part", F.col("version").cast("string"))
        log.replace(changes, [day.isoformat() for day in new])
    return _stored_changes(log)
