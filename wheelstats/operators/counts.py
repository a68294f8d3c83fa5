"""Weekly download counts and week lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelstats.functions.dates import monday_of, parse_date, week_start


def weekly_downloads(events: DataFrame, project: str = "project",
                     timestamp: str = "timestamp") -> DataFrame:
    """Count events per package spelling and Monday week.

    Every event counts, repeats included; a null project is its own group.
    The aggregation is partial before the shuffle, so a package holding a
    large share of the events sends one row per task and week.
    """
    return events.groupBy(
        F.col(project).alias("package_name"),
        week_start(timestamp).alias("package_downloaded_week"),
    ).agg(F.count(F.lit(1)).alias("downloads"))


def week_list(start_date: str | dt.date, end_date: str | dt.date | None = None,
              include_end: bool = True) -> list[dt.date]:
    """The Mondays from the start week through the end week.

    ``end_date`` defaults to ``start_date``; a start week after the end week
    is an error.  Without ``include_end`` the end week is left out, so a
    one-week range gives no weeks.
    """
    start = monday_of(parse_date(start_date, "start_date"))
    end = monday_of(parse_date(end_date if end_date is not None else start_date, "end_date"))
    if start > end:
        raise ValueError(f"start week {start} is after end week {end}")
    n = (end - start).days // 7 + (1 if include_end else 0)
    return [start + dt.timedelta(weeks=i) for i in range(n)]


def week_spine(spark: SparkSession, start_date: str | dt.date,
               end_date: str | dt.date | None = None,
               include_end: bool = True) -> DataFrame:
    """The week list as a one-column DataFrame generated by Spark."""
    weeks = week_list(start_date, end_date, include_end)
    if not weeks:
        return spark.createDataFrame([], "week date")
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(weeks[0]), F.lit(weeks[-1]), F.expr("interval 7 days"))
        ).alias("week")
    )
