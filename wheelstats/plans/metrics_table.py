"""The stored weekly metrics, brought up to date from the stored weekly counts.

Running totals and origin weeks depend on all earlier weeks, but a refresh
doesn't compute these again. Each version of the metrics table keeps every
package's total, first week and origin week, and the version of the counts that
it was made from. A refresh compares that with the counts of today:

* weeks from the first changed one on are computed anew, going on from the totals
  before them (a new week needs no earlier count, a backfill one sum over them);
* packages whose origin week has moved, or that the catalogue has gained or lost,
  get their earlier weeks written anew, while other rows of these weeks are copied.

All of it becomes visible in one version, equal to a full build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wheelstats import schemas
from wheelstats.operators.metrics import package_totals, weekly_metrics, with_origin
from wheelstats.session import stored
from wheelstats.sources import week_tables
from wheelstats.sources.week_tables import WEEK

METRICS = T.StructType([field for field in schemas.SERVING_METRICS.fields if field.name != "synced_at"])


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored weekly metrics."""
    return week_tables.read(spark, path, METRICS).select(*schemas.METRIC_COLUMNS)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Replace the whole metrics table."""
    week_tables.replace(metrics.select(*schemas.METRIC_COLUMNS), path, lambda week: True)


def refresh_metrics(spark: SparkSession, counts_path: str, catalog: DataFrame, path: str) -> list[dt.date]:
    """Bring the metrics table up to date with the stored counts and the catalogue.

    Returns the weeks that were written; a table without its own totals is built whole.
    """
    weeks = week_tables.current(spark, counts_path).weeks
    before = week_tables.current(spark, path)
    known = before.source if "totals" in before.beside else {}
    changed = {week for week in {*weeks, *known} if weeks.get(week) != known.get(week)}
    start = dt.date.fromisoformat(min(changed)) if changed else dt.date.max
    counts = week_tables.read(spark, counts_path, schemas.WEEKLY_COUNTS)
    earlier = counts.where(F.col(WEEK) < F.lit(start))
    later = counts.where(F.col(WEEK) >= F.lit(start))
    first_week = F.lit(min(weeks, default=None)).cast("date")

    kept = spark.read.parquet(f"{path}/{before.beside['totals']}") if known else None
    is_new = bool(known) and start > dt.date.fromisoformat(max(known))
    totals = stored(kept if is_new else package_totals(earlier))
    rows = weekly_metrics(later, catalog, totals, first_week)
    new_totals = stored(with_origin(package_totals(later, totals), catalog, first_week))
    touched: set[dt.date] = set()
    if known:
        # Only packages with weeks before the first changed one have rows to mend.
        old = kept.select("package_name", F.struct("served", "origin").alias("_old"))
        now = new_totals.select("package_name", F.struct("served", "origin").alias("_new"))
        moved = totals.select("package_name").join(now, "package_name").join(old, "package_name", "left")
        moved = stored(moved.where(~F.col("_new").eqNullSafe(F.col("_old"))).select("package_name"))
        history = earlier.join(moved, "package_name", "left_semi")
        touched = {row[0] for row in history.select(WEEK).distinct().collect()}
        if touched:
            mended = weekly_metrics(history, catalog, first_week=first_week)
            others = read_metrics(spark, path).where(F.col(WEEK).isin(touched)).join(moved, "package_name", "left_anti")
            rows = rows.unionByName(mended).unionByName(others)
    if known and not changed and not touched:
        return []
    replaced = lambda week: week >= start or week in touched or not known
    version = week_tables.replace(rows, path, replaced, beside={"totals": new_totals}, source=weeks)
    written = version.weeks.items() - before.weeks.items()
    return sorted(dt.date.fromisoformat(week) for week, _ in written)

