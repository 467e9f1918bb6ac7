"""Scalar column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Timestamps are zone-less (``timestamp_ntz``) UTC wall clock
values, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven airports the pipeline monitors (IATA codes); weather stations are "K" + code.
MONITORED_AIRPORTS = ("EWR", "ORD", "SFO", "JFK", "LAX", "ATL", "DFW")

# Flight categories from best to worst weather, ranked 1 to 4.
SEVERITY_RANKS = (("VFR", 1), ("MVFR", 2), ("IFR", 3), ("LIFR", 4))

# Holding rule thresholds: airborne, below this barometric altitude, and with a
# vertical rate of smaller magnitude than this (both strict).
HOLDING_MAX_ALTITUDE = 3000.0
HOLDING_MAX_VERTICAL_RATE = 2.0



def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Text such as ``2025-01-06 13:00`` or ``2025-01-06T13:00:01.5514+00:00`` to a zone-less timestamp.

    Any offset is dropped, microseconds are kept.  The conversion is strict
    whatever the session's ANSI setting: text that is not a timestamp fails
    the job instead of turning into NULL.
    """
    c = _c(col)
    parsed = c.try_cast("timestamp_ntz")
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("unreadable timestamp: "), c))).otherwise(
        parsed
    )


def epoch_timestamp(col: Column | str) -> Column:
    """Epoch seconds to a zone-less UTC timestamp; NULL stays NULL."""
    return F.timestamp_add("SECOND", _c(col).cast("long"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date_of_epoch(col: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_c(col).cast("long") / F.lit(86400)).cast("int"))


def fetch_date(col: Column | str) -> Column:
    """UTC date of an ISO fetch stamp that carries an offset, such as ``...+00:00``."""
    micros = F.unix_micros(_c(col).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def truncate_hour(col: Column | str) -> Column:
    """Floor a zone-less timestamp to its hour, staying zone-less (built from its fields, so no time zone applies)."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def to_integer(col: Column | str) -> Column:
    """Numeric value to an integer, rounding halves to even (12.5 -> 12, 13.5 -> 14)."""
    return F.bround(_c(col).cast("double"), 0).cast("int")


def round_half_away(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals: scale, round halves away from zero, unscale.

    The double is scaled first, so the rounding sees ``v * 10**places`` as a
    double (``1.005`` scales to ``100.49999999999999`` and gives ``1.0``).
    """
    scale = float(10**places)
    return F.round(_c(col).cast("double") * F.lit(scale), 0) / F.lit(scale)


def safe_percent(numerator: Column | str, denominator: Column | str, places: int | None = None) -> Column:
    """``numerator * 100 / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    den = _c(denominator).cast("double")
    pct = F.when(den != 0, _c(numerator).cast("double") * F.lit(100.0) / den)
    return pct if places is None else round_half_away(pct, places)


def severity_rank(col: Column | str) -> Column:
    """1 for VFR, 2 MVFR, 3 IFR, 4 LIFR (exact, case-sensitive), NULL for anything else."""
    c = _c(col)
    expr = None
    for name, rank in SEVERITY_RANKS:
        expr = F.when(c == name, F.lit(rank)) if expr is None else expr.when(c == name, F.lit(rank))
    return expr.otherwise(F.lit(None).cast("int"))


def category_of(severity: Column) -> Column:
    """The flight category that has a severity rank."""
    names = [F.when(severity == rank, F.lit(name)) for name, rank in SEVERITY_RANKS]
    return F.coalesce(*names)


def holding_flag(
    on_ground: Column | str = "on_ground",
    baro_altitude: Column | str = "baro_altitude",
    vertical_rate: Column | str = "vertical_rate",
    max_altitude: float = HOLDING_MAX_ALTITUDE,
    max_vertical_rate: float = HOLDING_MAX_VERTICAL_RATE,
) -> Column:
    """True when airborne, below ``max_altitude`` and levelled off; any NULL gives false."""
    cond = (
        (_c(on_ground) == F.lit(False))
        & (_c(baro_altitude) < F.lit(max_altitude))
        & (F.abs(_c(vertical_rate)) < F.lit(max_vertical_rate))
    )
    return F.coalesce(cond, F.lit(False))


def station_to_airport(col: Column | str) -> Column:
    """Weather station to airport code by dropping the first character (``KEWR`` -> ``EWR``)."""
    return F.substring(_c(col), 2, 1 << 30)


def to_date_of(col: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _c(col).cast("date")


# Exact sums of measured doubles: values are summed as decimals so the total,
# and a mean rounded from it, do not depend on the order rows are combined in.
EXACT_SUM_TYPE = "decimal(30,9)"


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a double column (NULLs ignored), as a decimal."""
    return F.sum(_c(col).cast(EXACT_SUM_TYPE))


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact decimal sum and a count, as a double; NULL when the count is 0."""
    n = _c(count)
    return F.when(n > 0, _c(total).cast("double") / n.cast("double"))
