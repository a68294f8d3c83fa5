"""Public Parquet export of weekly metrics and its manifest.

The export root holds one ``week=YYYY-MM-DD`` folder per published week and
a ``manifest.parquet`` listing the public URL of every exported file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wheelstats.functions.dates import parse_date, parse_instant
from wheelstats.plans import base
from wheelstats.session import new_run_dir, stored, timed, use_utc
from wheelstats.sources import files, sinks

log = logging.getLogger("wheelstats")

EXPORT = T.StructType(
    [
        T.StructField("package_name", T.StringType()),
        T.StructField("package_downloaded_week", T.DateType()),
        T.StructField("downloads", T.LongType()),
        T.StructField("cumulative_downloads", T.LongType()),
        T.StructField("first_distribution_week", T.DateType()),
        T.StructField("weeks_since_first_distribution", T.IntegerType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("week", T.DateType()),
    ]
)

PUBLIC_BASE = "https://downloads.example.net/exports"


def export_rows(metrics: DataFrame, start_date, end_date, as_of) -> DataFrame:
    """Metrics rows of ``start_date <= week <= end_date`` in export form.

    The dates are used as given, not snapped to Mondays.  Age is narrowed to
    INT, ``published_at`` is the zone-less UTC publication time and ``week``
    copies the week, naming the partition folder.
    """
    start = parse_date(start_date, "start_date")
    end = parse_date(end_date, "end_date")
    if end < start:
        raise ValueError("end_date must not be before start_date")
    published = parse_instant(as_of)
    week = F.col("package_downloaded_week")
    return metrics.where(week.between(F.lit(start), F.lit(end))).select(
        "package_name",
        "package_downloaded_week",
        "downloads",
        "cumulative_downloads",
        "first_distribution_week",
        F.col("weeks_since_first_distribution").cast("int").alias("weeks_since_first_distribution"),
        # Built from text, so no machine time zone enters the zone-less value.
        F.lit(published.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("published_at"),
        week.alias("week"),
    )


def publish_weekly_rows(metrics: DataFrame, root: str, start_date, end_date, as_of) -> bool:
    """Export a date range into ``root``; returns whether rows were written."""
    rows = stored(export_rows(metrics, start_date, end_date, as_of))
    if rows.isEmpty():
        log.info("publish: no rows between %s and %s", start_date, end_date)
        return False
    sinks.write_export(rows, root)
    return True


def scan_published(spark: SparkSession, root: str) -> DataFrame:
    """Every exported row with the path of the file holding it."""
    return sinks.scan_published(spark, root, EXPORT)


def distinct_files(published: DataFrame) -> DataFrame:
    """One row per exported file holding rows, with its week."""
    return published.select(F.col("week").cast("string").alias("week"), "file_path").distinct()


def manifest_rows(spark: SparkSession, root: str, public_base: str) -> DataFrame:
    """(week, public URL) of every exported file."""
    prefix = files.qualified(spark, root)
    found = distinct_files(scan_published(spark, root))
    # Spark reports local files as file:///..., the qualified root as file:/...
    path = F.regexp_replace("file_path", r"^file:///", "file:/")
    url = F.replace(F.replace(path, F.lit(prefix), F.lit(public_base.rstrip("/"))), F.lit("="), F.lit("%3D"))
    return found.select("week", url.alias("url"))


def publish_manifest_rows(spark: SparkSession, root: str, public_base: str) -> None:
    """Rewrite the manifest of all exported files inside the export root."""
    sinks.write_manifest(manifest_rows(spark, root, public_base), root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest rows, in week order."""
    return spark.read.parquet(f"{root}/{sinks.MANIFEST}").orderBy("week")


def publish(spark: SparkSession, data_dir: str, root: str, start_date, end_date, as_of,
            public_base: str = PUBLIC_BASE, metrics_table: str | None = None) -> None:
    """The publish program: export the range, then rewrite the manifest.

    ``metrics_table`` names the stored weekly metrics; without it they are
    computed from the raw tables.
    """
    use_utc(spark)
    with timed(f"publish {start_date}..{end_date}", spark):
        publish_weekly_rows(base.metrics(spark, data_dir, metrics_table), root, start_date, end_date, as_of)
    with timed("publish manifest", spark):
        publish_manifest_rows(spark, root, public_base)


def publish_weekly(spark: SparkSession, data_dir: str, start_date: str = "2024-12-04",
                   end_date: str = "2024-12-22", as_of: str = "2025-01-02T06:00:00",
                   root: str | None = None) -> DataFrame:
    """Export a raw date range of weekly metrics; returns the root read back."""
    root = root or new_run_dir(spark, "export")
    use_utc(spark)
    publish_weekly_rows(base.metrics(spark, data_dir), root, start_date, end_date, as_of)
    return scan_published(spark, root).drop("file_path")


def _published_root(spark: SparkSession, data_dir: str, root: str | None, start_date: str,
                    end_date: str, as_of: str) -> str:
    root = root or new_run_dir(spark, "export")
    publish(spark, data_dir, root, start_date, end_date, as_of)
    return root


def publish_downloads(spark: SparkSession, data_dir: str, start_date: str = "2024-11-06",
                      end_date: str = "2024-12-22", as_of: str = "2025-01-02T06:00:00",
                      root: str | None = None) -> DataFrame:
    """Publish a range and rewrite the manifest; returns the export read back."""
    root = _published_root(spark, data_dir, root, start_date, end_date, as_of)
    return scan_published(spark, root).drop("file_path")


def scan_published_job(spark: SparkSession, data_dir: str, start_date: str = "2024-11-06",
                       end_date: str = "2024-12-22", as_of: str = "2025-01-02T06:00:00",
                       root: str | None = None) -> DataFrame:
    """Publish, then read every week folder with each row's file path."""
    root = _published_root(spark, data_dir, root, start_date, end_date, as_of)
    return scan_published(spark, root)


def distinct_files_job(spark: SparkSession, data_dir: str, start_date: str = "2024-11-06",
                       end_date: str = "2024-12-22", as_of: str = "2025-01-02T06:00:00",
                       root: str | None = None) -> DataFrame:
    """Publish, then list the exported files with their weeks."""
    root = _published_root(spark, data_dir, root, start_date, end_date, as_of)
    return distinct_files(scan_published(spark, root))


def publish_manifest(spark: SparkSession, data_dir: str, start_date: str = "2024-11-06",
                     end_date: str = "2024-12-22", as_of: str = "2025-01-02T06:00:00",
                     public_base: str = PUBLIC_BASE, root: str | None = None) -> DataFrame:
    """Publish with the given public base; returns the manifest read back."""
    root = root or new_run_dir(spark, "export")
    use_utc(spark)
    publish_weekly_rows(base.metrics(spark, data_dir), root, start_date, end_date, as_of)
    publish_manifest_rows(spark, root, public_base)
    return read_manifest(spark, root)


def order_export(spark: SparkSession, data_dir: str, start_date: str = "2024-11-06",
                 end_date: str = "2024-12-22", as_of: str = "2025-01-02T06:00:00",
                 root: str | None = None) -> DataFrame:
    """Position of each exported row when its week is read in stored order."""
    root = _published_root(spark, data_dir, root, start_date, end_date, as_of)
    rows = scan_published(spark, root).select(
        "package_name", "week", "file_path", F.col("_metadata.row_index").alias("_row_index")
    )
    # A row's place is its place in its file after the rows of the week's earlier files.
    earlier = Window.partitionBy("week").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("week", "file_path").count()
    before = sizes.select("file_path", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(before, "file_path").select(
        "package_name", "week", (F.col("_before") + F.col("_row_index") + 1).cast("int").alias("position")
    )


def publish_stored_metrics(spark: SparkSession, data_dir: str, as_of: str = "2025-01-02T06:00:00",
                           root: str | None = None) -> DataFrame:
    """Publish every week of the finished metrics table; returns the export read back."""
    root = root or new_run_dir(spark, "export")
    metrics = base.table(spark, data_dir, "served_downloads")
    publish_weekly_rows(metrics, root, "1900-01-01", "9999-12-31", as_of)
    publish_manifest_rows(spark, root, PUBLIC_BASE)
    return scan_published(spark, root).drop("file_path")
