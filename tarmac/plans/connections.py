"""Connections between flights of one airline, and how often delays break them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import MONITORED_AIRPORTS
from tarmac.operators.intervals import within_intervals
from tarmac.operators.sequence import HOUR, epoch_seconds
from tarmac.session import stored

MINUTE = 60
# Layovers that passengers are offered, and the steps in which they are reported.
LEAST_LAYOVER, MOST_LAYOVER, LAYOVER_STEP = 30 * MINUTE, 4 * HOUR, 15 * MINUTE


def missed_connections(flights: DataFrame, airports=MONITORED_AIRPORTS, minutes_to_change: int = 30) -> DataFrame:
    """Per airport and layover: connections, those with a cancelled flight, and those that delays broke.

    A connection is missed if delays leave less than ``minutes_to_change``
    between arrival and departure.  Without both delays nobody knows, so it is
    left out unless a flight was cancelled.  Flights that are alike in
    airline, airport, time and delay are counted first and joined as one, so
    a busy bank of flights does not pair all its rows.
    """
    own = flights.filter("cs_flight_iata is null and airline_iata is not null")
    cancelled = F.coalesce(F.col("flight_status") == "cancelled", F.lit(False))

    def alike(end: str, prefix: str) -> DataFrame:
        there = own.filter(F.col(f"{end}_iata").isin(list(airports)) & F.col(f"{end}_scheduled_utc").isNotNull())
        # The delay of a cancelled flight plays no part.
        delay = F.when(~cancelled, F.col(f"{end}_delay_minutes"))
        columns = {
            "airline": F.col("airline_iata"),
            "airport": F.col(f"{end}_iata"),
            "at": F.col(f"{end}_scheduled_utc"),
            "cancelled": cancelled,
            "delay": delay,
        }
        return there.groupBy(*[c.alias(f"{prefix}_{name}") for name, c in columns.items()]).agg(F.count(F.lit(1)).alias(f"{prefix}_flights"))

    after = lambda seconds: F.col("in_at") + F.make_dt_interval(secs=F.lit(seconds))
    inbound = alike("arr", "in").withColumns({"_opens": after(LEAST_LAYOVER), "_closes": after(MOST_LAYOVER)})
    on = [("out_airline", "in_airline"), ("out_airport", "in_airport")]
    pairs = within_intervals(alike("dep", "out"), "out_at", stored(inbound, "inbound"), "_opens", "_closes", on, HOUR)
    layover = epoch_seconds("out_at") - epoch_seconds("in_at")
    left = layover + (F.col("out_delay") - F.col("in_delay")) * MINUTE
    off = F.col("in_cancelled") | F.col("out_cancelled")
    number = F.col("in_flights") * F.col("out_flights")
    total = lambda condition: F.sum(F.when(condition, number).otherwise(0))
    steps = (F.floor(layover / LAYOVER_STEP) * (LAYOVER_STEP // MINUTE)).cast("int")
    return (
        pairs.filter(off | left.isNotNull())
        .groupBy(F.col("in_airport").alias("airport_iata"), steps.alias("layover_minutes"))
        .agg(
            F.sum(number).alias("connections"),
            total(off).alias("cancelled"),
            total(~off & (left < minutes_to_change * MINUTE)).alias("missed"),
        )
    )
