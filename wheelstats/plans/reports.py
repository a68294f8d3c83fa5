"""Read-only jobs: derived tables and reports computed from the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelstats.functions.dates import parse_instant, timestamp_lit
from wheelstats.operators import catalog as cat
from wheelstats.operators import metrics as met
from wheelstats.operators import dependencies, growth, insights, levels, quality, releases, stats
from wheelstats.operators import counts as cnt
from wheelstats.operators.counts import week_spine as spine
from wheelstats.plans import base
from wheelstats.session import use_utc
from wheelstats.sources import tables


def scan_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw upload metadata read with its declared 39-column schema."""
    use_utc(spark)
    return tables.distributions(spark, data_dir)


def stage_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload metadata with staged column names and lower-cased names."""
    return base.staged_distributions(spark, data_dir)


def dedupe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently uploaded file of every (package, version)."""
    return cat.dedupe_versions(base.staged_distributions(spark, data_dir))


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's most recent upload by time: version, summary, links."""
    return cat.latest_release(cat.dedupe_versions(base.staged_distributions(spark, data_dir),
                                                  cat.CATALOG_INPUT))


def first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's earliest kept upload time."""
    return cat.first_release(cat.dedupe_versions(base.staged_distributions(spark, data_dir),
                                                 cat.CATALOG_INPUT))


def package_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per package name."""
    return base.catalog(spark, data_dir)


def weekly_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads per package spelling and Monday week over all events."""
    return base.counts(spark, data_dir)


def cumulative_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of weekly downloads per package spelling."""
    return met.cumulative_downloads(base.counts(spark, data_dir))


def global_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest download week over all events."""
    return met.global_first_week(base.counts(spark, data_dir))


def package_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest download week of each package spelling."""
    return met.package_first_week(base.counts(spark, data_dir))


def attach_release_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of catalogued packages with their release week."""
    return met.attach_release_week(base.counts(spark, data_dir), base.catalog(spark, data_dir))


def origin_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin week of each catalogued, downloaded package."""
    return met.origin_week(base.stored_counts(spark, data_dir), base.catalog(spark, data_dir))


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The central derived table: weekly metrics of catalogued packages."""
    return base.metrics(spark, data_dir)


def week_spine(spark: SparkSession, data_dir: str, start_date: str = "2024-02-28",
               end_date: str | None = "2024-03-17", include_end: bool = True) -> DataFrame:
    """The Monday weeks naming the event partitions a load of the range replaces."""
    use_utc(spark)
    return spine(spark, start_date, end_date, include_end)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly count rows with a null package name (empty passes)."""
    return quality.check_not_null(base.counts(spark, data_dir), ["package_name"])


def check_unique(spark: SparkSession, data_dir: str, column: str = "filename") -> DataFrame:
    """Repeated values of a raw upload metadata column (empty passes)."""
    return quality.check_unique(scan_distributions(spark, data_dir), column)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (package, version) pairs of the staged metadata."""
    return quality.check_unique_combination(
        base.staged_distributions(spark, data_dir), ["package_name", "package_version"]
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly metric rows whose age is not above 0 (empty passes)."""
    return quality.check_range(base.metrics(spark, data_dir), "weeks_since_first_distribution", 0)


def check_freshness(spark: SparkSession, data_dir: str,
                    as_of: str = "2024-12-29T12:00:00", hours: float = 3.0) -> DataFrame:
    """Whether the upload metadata's newest recent row is within the limit."""
    return quality.freshness(scan_distributions(spark, data_dir), "upload_time", as_of, hours)


def source_freshness_check(spark: SparkSession, data_dir: str,
                           as_of: str = "2024-12-30T01:00:00", hours: float = 3.0) -> DataFrame:
    """Freshness of both raw sources: 'pass' or 'error' per source."""
    parts = [
        ("file_downloads", base.events(spark, data_dir), "timestamp"),
        ("distribution_metadata", scan_distributions(spark, data_dir), "upload_time"),
    ]
    out = None
    for name, df, column in parts:
        row = quality.freshness(df, column, as_of, hours).select(
            F.lit(name).alias("source"),
            "max_loaded_at",
            F.when(F.col("stale"), F.lit("error")).otherwise(F.lit("pass")).alias("status"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def uncatalogued_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded names with no exact catalogue match, which metrics drop."""
    return stats.uncatalogued_downloads(base.events(spark, data_dir), base.catalog(spark, data_dir))


def early_download_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued packages downloaded before the week of their first upload."""
    return stats.early_download_packages(base.counts(spark, data_dir), base.catalog(spark, data_dir))


def weekly_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: raw events, counted downloads and downloads kept in metrics."""
    ev = base.events(spark, data_dir)
    counts = base.stored_counts(spark, data_dir)
    return stats.weekly_totals_reconcile(ev, counts, met.weekly_metrics(counts, base.catalog(spark, data_dir)))


def approx_distinct_packages_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct packages downloaded per week."""
    return stats.approx_distinct_packages_weekly(base.events(spark, data_dir))


def approx_weekly_download_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of package weekly downloads, per week."""
    return stats.approx_weekly_download_quantiles(base.counts(spark, data_dir))


def scan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw download events read with their declared schema."""
    return base.events(spark, data_dir)


def stage_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download events with staged column names; spellings kept as stored."""
    from wheelstats.operators.staging import stage_downloads as stage

    return stage(base.events(spark, data_dir))


def normalized_name_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads per normalised package name and the share exact matching keeps."""
    return stats.normalized_name_downloads(base.events(spark, data_dir), base.catalog(spark, data_dir))


def trending_packages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per week, the packages whose downloads grew most over the previous four weeks."""
    return stats.trending_packages(base.metrics(spark, data_dir), k)


def country_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package and week, downloads and share by country code."""
    return stats.country_share_weekly(base.events(spark, data_dir))


def python_version_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package and week, downloads by Python minor version."""
    return stats.python_version_downloads(base.events(spark, data_dir))


def growth_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical total downloads by week of life."""
    counts = base.stored_counts(spark, data_dir)
    return insights.growth_by_age(met.weekly_metrics(counts, base.catalog(spark, data_dir)), counts)


def similar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every package, the ten whose downloads grew most alike in their first year."""
    counts = base.stored_counts(spark, data_dir)
    totals = insights.totals_by_age(met.weekly_metrics(counts, base.catalog(spark, data_dir)), counts)
    return growth.similar_growth(growth.growth_curves(totals))


def release_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quickly users move to each new release."""
    return insights.release_adoption(base.events(spark, data_dir), base.table(spark, data_dir, "distributions"))


def download_forecast(spark: SparkSession, data_dir: str, first_week: str = "2024-12-02") -> DataFrame:
    """Weekly downloads of every package expected in the four weeks from ``first_week``."""
    first = dt.date.fromisoformat(first_week)
    events = base.events(spark, data_dir).where(F.col("timestamp") < timestamp_lit(parse_instant(first_week)))
    return insights.download_forecast(cnt.weekly_downloads(events), first)


def packages_compared_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which packages visitors compare with each other."""
    return insights.packages_compared_together(base.table(spark, data_dir, "page_requests"))


def unknown_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package names that visitors sought in vain, with the closest served names."""
    return insights.unknown_name_suggestions(
        *[base.table(spark, data_dir, name) for name in ("page_requests", "package_edits", "served_packages")]
    )


def stale_version_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package and week, the share of downloads that take an already replaced release."""
    return releases.stale_version_downloads(base.events(spark, data_dir), base.table(spark, data_dir, "distributions"))


def release_order_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases uploaded after a higher version."""
    return releases.release_order_mismatch(cat.dedupe_versions(base.staged_distributions(spark, data_dir), cat.CATALOG_INPUT))


def unsupported_python_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package and week, the share of downloads from Python versions that its latest release doesn't accept."""
    columns = ["package_name", "package_version", "package_uploaded_at", "package_filename", "package_requires_python"]
    versions = cat.dedupe_versions(base.staged_distributions(spark, data_dir), columns)
    return releases.unsupported_python_downloads(base.events(spark, data_dir), versions)


def dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages by how much others depend on them."""
    return dependencies.dependency_rank(base.table(spark, data_dir, "release_requirements"))


def download_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly downloads by country, Python version and installer, with all subtotals."""
    return insights.download_totals_cube(base.events(spark, data_dir))


def download_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a package's downloads shift to a lasting new level."""
    return levels.download_change_points(base.stored_counts(spark, data_dir))
