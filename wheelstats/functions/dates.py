"""Week arithmetic, look-back windows and date argument parsing.

Weeks start on Monday 00:00 UTC.  ``trunc(date, "week")`` returns that Monday
as a DATE; ``date_trunc`` would return a timestamp instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine chart time ranges, in the order the chart offers them.
TIME_RANGES = [
    "1month",
    "3months",
    "6months",
    "1year",
    "2years",
    "5years",
    "allTime",
    "allTimeCumulative",
    "allTimeCumulativeAlignTimeline",
]

DEFAULT_TIME_RANGE = "3months"

# Calendar months looked back by each bounded range.
LOOKBACK_MONTHS = {
    "1month": 1,
    "3months": 3,
    "6months": 6,
    "1year": 12,
    "2years": 24,
    "5years": 60,
}

# Start date of the all-time ranges: the first day of the download history.
ALL_TIME_FLOOR = dt.date(2016, 1, 1)

CUMULATIVE_RANGES = ["allTimeCumulative", "allTimeCumulativeAlignTimeline"]
ALIGNED_RANGE = "allTimeCumulativeAlignTimeline"


def week_start(c: Column | str) -> Column:
    """Monday on or before the UTC date of a date or timestamp column."""
    return F.trunc(F.to_date(c), "week")


def weeks_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole weeks between two Mondays (calendar distance, gaps included)."""
    return F.floor(F.datediff(later, earlier) / F.lit(7)).cast("bigint")


def lookback_start(
    time_range: Column | str, clock: Column | str, floor: dt.date = ALL_TIME_FLOOR
) -> Column:
    """First date of a chart window: the clock's UTC date minus the range.

    Months are calendar months; a day that does not exist in the target
    month is clamped to its last day.  The all-time ranges start at
    ``floor``.  Unknown ranges give null.
    """
    tr = F.col(time_range) if isinstance(time_range, str) else time_range
    day = F.to_date(clock)
    expr = F.when(tr.isin(*[r for r in TIME_RANGES if r not in LOOKBACK_MONTHS]),
                  F.lit(floor))
    for name, months in LOOKBACK_MONTHS.items():
        expr = expr.when(tr == name, F.add_months(day, -months))
    return expr


def monday_of(day: dt.date) -> dt.date:
    """The Monday on or before a date."""
    return day - dt.timedelta(days=day.weekday())


def parse_date(text: str | dt.date, what: str = "date") -> dt.date:
    """Parse a ``YYYY-MM-DD`` argument; raise ``ValueError`` if malformed."""
    if isinstance(text, dt.datetime):
        return text.date()
    if isinstance(text, dt.date):
        return text
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except (TypeError, ValueError) as exc:
        raise ValueError(f"{what} must be in YYYY-MM-DD format: {text!r}") from exc


def parse_instant(value: str | dt.datetime | None) -> dt.datetime:
    """A UTC instant as a naive ``datetime``; ``None`` means now."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = value.strip().replace("T", " ").rstrip("Z")
    return dt.datetime.fromisoformat(text)


def timestamp_lit(instant: dt.datetime) -> Column:
    """A TIMESTAMP literal for a naive UTC instant (session time zone UTC)."""
    return F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
