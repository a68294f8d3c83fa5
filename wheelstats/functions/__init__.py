"""Column expressions shared by the operators; all are built-in Spark functions."""

from wheelstats.functions.dates import (
    ALL_TIME_FLOOR,
    LOOKBACK_MONTHS,
    TIME_RANGES,
    lookback_start,
    monday_of,
    parse_date,
    parse_instant,
    week_start,
    weeks_between,
)
from wheelstats.functions.text import like_prefix, normalize_name
from wheelstats.functions.urls import decode_state, encode_state
