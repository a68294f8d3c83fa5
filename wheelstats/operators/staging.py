"""Staging: rename raw columns and restrict events to a load's range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelstats import schemas
from wheelstats.functions.dates import monday_of, parse_date, parse_instant, timestamp_lit


def stage_downloads(raw: DataFrame) -> DataFrame:
    """Rename the 8 event columns; the project keeps its spelling and case."""
    return raw.select(
        [F.col(c).alias(n) for c, n in schemas.STAGED_DOWNLOAD_NAMES.items()]
    )


def stage_distributions(raw: DataFrame) -> DataFrame:
    """Rename the 39 metadata columns and lower-case the package name.

    Repeated rows are kept; the name is not trimmed.
    """
    cols = []
    for c, n in schemas.STAGED_DISTRIBUTION_NAMES.items():
        expr = F.lower(F.col(c)) if c == "name" else F.col(c)
        cols.append(expr.alias(n))
    return raw.select(cols)


def filter_allow_list(events: DataFrame, names: Iterable[str] | None = None,
                      column: str = "project") -> DataFrame:
    """Keep events of the listed packages (exact spelling); ``None`` keeps all.

    A null project never matches.  The list is an ``IN`` predicate, which the
    Parquet scan uses to skip row groups.
    """
    if names is None:
        return events
    return events.where(F.col(column).isin(sorted({n for n in names if n is not None})))


def load_weeks(
    start_date: str | dt.date | None,
    end_date: str | dt.date | None,
    as_of: str | dt.datetime | None,
) -> tuple[dt.date, dt.date]:
    """Monday-snapped, validated (start week, end week) of an incremental load.

    Each date defaults to the Monday one week before the Monday of ``as_of``.
    A start week after the end week, or an end week after the current week,
    is an error.
    """
    current_week = monday_of(parse_instant(as_of).date())
    default = current_week - dt.timedelta(weeks=1)
    start = monday_of(parse_date(start_date, "start_date")) if start_date else default
    end = monday_of(parse_date(end_date, "end_date")) if end_date else default
    if start > end:
        raise ValueError(f"start week {start} is after end week {end}")
    if end > current_week:
        raise ValueError(f"end week {end} is after the current week {current_week}")
    return start, end


def filter_week_range(events: DataFrame, start_week: dt.date, end_week: dt.date,
                      column: str = "timestamp") -> DataFrame:
    """Keep events with ``start_week <= ts < end_week + 7 days``.

    The bounds are literals on the raw timestamp, so they reach the Parquet
    scan as pushed filters.
    """
    lo = dt.datetime.combine(start_week, dt.time())
    hi = dt.datetime.combine(end_week + dt.timedelta(days=7), dt.time())
    ts = F.col(column)
    return events.where((ts >= timestamp_lit(lo)) & (ts < timestamp_lit(hi)))
