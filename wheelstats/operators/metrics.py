"""Weekly metrics: running totals, origin week and age per package.

Inputs are the weekly counts (one row per package and week) and the
catalogue.  The counts are tiny next to the events, and every window here is
partitioned by package, so no task holds more than one package's weeks.
The earliest week over all packages is a scalar subquery: Spark evaluates it
once and inlines the value instead of moving every row to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelstats import schemas
from wheelstats.functions.dates import week_start, weeks_between


def _by_package():
    return Window.partitionBy("package_name")


def cumulative_downloads(counts: DataFrame) -> DataFrame:
    """Running total per package (null names together) over its weeks."""
    running = _by_package().orderBy("package_downloaded_week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("cumulative_downloads", F.sum("downloads").over(running))


def global_first_week_value(counts: DataFrame) -> Column:
    """The earliest week over all count rows, as a scalar subquery column."""
    return counts.select(F.min("package_downloaded_week")).scalar()


def global_first_week(counts: DataFrame) -> DataFrame:
    """One row: the earliest week over all packages, null names included."""
    return counts.agg(F.min("package_downloaded_week").alias("first_week"))


def package_first_week(counts: DataFrame) -> DataFrame:
    """Earliest download week of each package (null name as one row)."""
    return counts.groupBy("package_name").agg(
        F.min("package_downloaded_week").alias("first_package_downloaded_week")
    )


def attach_release_week(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the Monday of each package's first upload; uncatalogued rows drop."""
    releases = catalog.select(
        "package_name",
        week_start("first_package_uploaded_at").alias("release_week"),
    )
    return counts.join(releases, "package_name", "inner")


def origin_expr(release_week: Column, global_first: Column, package_first: Column) -> Column:
    """least(greatest(release, global first), package first); null release -> null."""
    return F.when(
        release_week.isNotNull(),
        F.least(F.greatest(release_week, global_first), package_first),
    )


def origin_week(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Origin week of each catalogued, downloaded package."""
    firsts = package_first_week(counts.where(F.col("package_name").isNotNull()))
    releases = catalog.select(
        "package_name", week_start("first_package_uploaded_at").alias("release_week")
    )
    return firsts.join(releases, "package_name", "inner").select(
        "package_name",
        origin_expr(
            F.col("release_week"),
            global_first_week_value(counts),
            F.col("first_package_downloaded_week"),
        ).alias("first_distribution_week"),
    )


def weekly_metrics(counts: DataFrame, catalog: DataFrame, before: DataFrame | None = None,
                   first_week: Column | None = None) -> DataFrame:
    """Weekly downloads with running total, origin week and age in weeks.

    The running total and the package's first week come from windows over
    the unjoined counts, so they cover the package's whole history; the
    global first week counts packages the catalogue join drops.  Age is the
    calendar distance in weeks from the origin, plus one.

    With ``before`` (see ``package_totals``), ``counts`` go on from an earlier
    week: each package's total and first week are carried forward, and
    ``first_week`` is the earliest week of the whole history.
    """
    running = _by_package().orderBy("package_downloaded_week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum("downloads").over(running)
    package_first = F.min("package_downloaded_week").over(_by_package())
    named = counts.where(F.col("package_name").isNotNull())
    if before is not None:
        named = named.join(before.select("package_name", "total", "first_week"), "package_name", "left")
        total = total + F.coalesce("total", F.lit(0))
        package_first = F.least(package_first, "first_week")
    windowed = named.select(
        "package_name",
        "package_downloaded_week",
        "downloads",
        total.alias("cumulative_downloads"),
        package_first.alias("_package_first"),
    )
    releases = catalog.select(
        "package_name", week_start("first_package_uploaded_at").alias("_release_week")
    )
    joined = windowed.join(releases, "package_name", "inner")
    if first_week is None:
        first_week = global_first_week_value(counts)
    origin = origin_expr(F.col("_release_week"), first_week, F.col("_package_first"))
    return joined.withColumn("first_distribution_week", origin).select(
        *schemas.METRIC_COLUMNS[:-1],
        (weeks_between("package_downloaded_week", "first_distribution_week") + F.lit(1))
        .alias("weeks_since_first_distribution"),
    )


def package_totals(counts: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Per named package its downloads so far (``total``) and its earliest week (``first_week``).

    ``before`` holds such totals of earlier weeks, which are added.
    """
    rows = counts.where(F.col("package_name").isNotNull()).select(
        "package_name", F.col("downloads").alias("total"), F.col("package_downloaded_week").alias("first_week")
    )
    if before is not None:
        rows = rows.unionByName(before.select(rows.columns))
    return rows.groupBy("package_name").agg(F.sum("total").alias("total"), F.min("first_week").alias("first_week"))


def with_origin(totals: DataFrame, catalog: DataFrame, first_week: Column) -> DataFrame:
    """Package totals with ``served`` (whether the catalogue has the package) and its ``origin`` week."""
    releases = catalog.select(
        "package_name", F.lit(True).alias("served"), week_start("first_package_uploaded_at").alias("_release_week")
    )
    return totals.join(releases, "package_name", "left").select(
        *totals.columns,
        F.coalesce("served", F.lit(False)).alias("served"),
        origin_expr(F.col("_release_week"), first_week, F.col("first_week")).alias("origin"),
    )
