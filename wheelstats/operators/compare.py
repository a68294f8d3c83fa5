"""Comparison series: the data behind a downloads chart of a few packages.

A comparison picks packages from the served weekly metrics inside a look-back
window that ends before the current, still incomplete week, adds each
package's share of the week's downloads among the chosen packages, and picks
the chart's x and y columns from the time range and percentage flag.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelstats.functions.dates import (
    ALIGNED_RANGE,
    ALL_TIME_FLOOR,
    CUMULATIVE_RANGES,
    DEFAULT_TIME_RANGE,
    LOOKBACK_MONTHS,
    TIME_RANGES,
    monday_of,
    parse_instant,
)

SERIES_COLUMNS = [
    "package",
    "week",
    "downloads",
    "percentage_of_total_downloads",
    "cumulative_downloads",
    "weeks_since_first_distribution",
]


def _months_back(day: dt.date, months: int) -> dt.date:
    """Calendar months back, clamping the day to the target month's end."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def comparison_window(time_range: str | None, as_of, floor: dt.date = ALL_TIME_FLOOR
                      ) -> tuple[dt.date, dt.date]:
    """Half-open [start week, current week) of a chart under one clock."""
    tr = DEFAULT_TIME_RANGE if time_range is None else time_range
    if tr not in TIME_RANGES:
        raise ValueError(f"invalid time range {tr!r}")
    today = parse_instant(as_of).date()
    start = floor if tr not in LOOKBACK_MONTHS else _months_back(today, LOOKBACK_MONTHS[tr])
    return monday_of(start), monday_of(today)


def filter_comparison(metrics: DataFrame, packages: Iterable[str], time_range: str | None,
                      as_of, floor: dt.date = ALL_TIME_FLOOR) -> DataFrame:
    """The chosen packages' weekly metrics inside the chart window.

    Names match exactly; a name listed twice gives its rows once.  Values
    are copied as stored: running totals and ages are not recomputed.
    """
    start, end = comparison_window(time_range, as_of, floor)
    names = sorted(set(packages))
    week = F.col("package_downloaded_week")
    return metrics.where(
        F.col("package_name").isin(names) & (week >= F.lit(start)) & (week < F.lit(end))
    ).select(
        F.col("package_name").alias("package"),
        week.alias("week"),
        "downloads",
        "cumulative_downloads",
        "weeks_since_first_distribution",
    )


def share_expr(downloads: Column, total: Column) -> Column:
    """downloads / total as a double; null when the total is 0."""
    return F.try_divide(downloads.cast("double"), F.nullif(total, F.lit(0)).cast("double"))


def share_of_total(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Add each row's share of its week's downloads among the given rows.

    ``group`` adds keys that separate independent comparisons (a request
    id, a time range); the share is computed per group and week.
    """
    keys = (group or []) + ["week"]
    total = F.sum("downloads").over(Window.partitionBy(*keys))
    out = rows.withColumn("percentage_of_total_downloads", share_expr(F.col("downloads"), total))
    rest = [c for c in out.columns if c not in SERIES_COLUMNS]
    return out.select(*rest, *SERIES_COLUMNS)


def measure_expr(time_range: Column, show_percentage: Column) -> Column:
    """Name of the chart's y column."""
    return (
        F.when(time_range.isin(*CUMULATIVE_RANGES), F.lit("cumulative_downloads"))
        .when(show_percentage, F.lit("percentage_of_total_downloads"))
        .otherwise(F.lit("downloads"))
    )


def axis_expr(time_range: Column) -> Column:
    """Name of the chart's x column."""
    return F.when(time_range == F.lit(ALIGNED_RANGE), F.lit("weeks_since_first_distribution")) \
        .otherwise(F.lit("week"))


def select_series(rows: DataFrame, time_range: str, show_percentage: bool) -> DataFrame:
    """Chart x and y values: age for the aligned view, else the week; running
    totals for the cumulative views, else the share if asked, else downloads."""
    tr = F.lit(time_range)
    flag = F.lit(bool(show_percentage))
    measure = measure_expr(tr, flag)
    aligned = tr == F.lit(ALIGNED_RANGE)
    y = (
        F.when(measure == "cumulative_downloads", F.col("cumulative_downloads").cast("double"))
        .when(measure == "percentage_of_total_downloads", F.col("percentage_of_total_downloads"))
        .otherwise(F.col("downloads").cast("double"))
    )
    return rows.select(
        tr.alias("time_range"),
        flag.alias("show_percentage"),
        "package",
        F.when(~aligned, F.col("week")).alias("x_week"),
        F.when(aligned, F.col("weeks_since_first_distribution")).alias("x_age"),
        y.alias("y"),
        measure.alias("measure"),
    )


def compare_packages(metrics: DataFrame, packages: Iterable[str], time_range: str | None,
                     as_of, floor: dt.date = ALL_TIME_FLOOR) -> DataFrame:
    """One comparison: weekly downloads, share, running total and age."""
    rows = filter_comparison(metrics, packages, time_range, as_of, floor)
    return share_of_total(rows).select(*SERIES_COLUMNS)


def comparison_all_ranges(metrics: DataFrame, packages: Iterable[str], as_of,
                          floor: dt.date = ALL_TIME_FLOOR) -> DataFrame:
    """The comparison under all nine time ranges, as a chart cache holds it.

    The metrics are read once for the widest window; each row is then
    tagged with every range whose window contains its week.
    """
    names = sorted(set(packages))
    windows = {tr: comparison_window(tr, as_of, floor) for tr in TIME_RANGES}
    lo = min(s for s, _ in windows.values())
    hi = max(e for _, e in windows.values())
    week = F.col("package_downloaded_week")
    base = metrics.where(F.col("package_name").isin(names) & (week >= F.lit(lo)) & (week < F.lit(hi)))
    ranges = F.filter(
        F.array(*[
            F.when((week >= F.lit(s)) & (week < F.lit(e)), F.lit(tr))
            for tr, (s, e) in windows.items()
        ]),
        lambda x: x.isNotNull(),
    )
    tagged = base.select(
        F.explode(ranges).alias("time_range"),
        F.col("package_name").alias("package"),
        week.alias("week"),
        "downloads",
        "cumulative_downloads",
        "weeks_since_first_distribution",
    )
    return share_of_total(tagged, ["time_range"]).select("time_range", *SERIES_COLUMNS)
