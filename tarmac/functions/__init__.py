"""Column expressions shared by every model: time parsing, rounding, ratios and flags."""

from tarmac.functions.columns import (
    MONITORED_AIRPORTS,
    SEVERITY_RANKS,
    category_of,
    epoch_timestamp,
    exact_mean,
    exact_sum,
    fetch_date,
    holding_flag,
    parse_timestamp,
    round_half_away,
    safe_percent,
    severity_rank,
    station_to_airport,
    to_date_of,
    to_integer,
    truncate_hour,
    utc_date_of_epoch,
)

__all__ = [
    "MONITORED_AIRPORTS",
    "SEVERITY_RANKS",
    "category_of",
    "epoch_timestamp",
    "exact_mean",
    "exact_sum",
    "fetch_date",
    "holding_flag",
    "parse_timestamp",
    "round_half_away",
    "safe_percent",
    "severity_rank",
    "station_to_airport",
    "to_date_of",
    "to_integer",
    "truncate_hour",
    "utc_date_of_epoch",
]
