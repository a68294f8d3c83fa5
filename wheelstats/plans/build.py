"""Model builds: weekly counts loads, the catalogue, weekly metrics and tests.

The weekly counts table is stored by week.  A load counts only the events of
its range (the timestamp bounds reach the Parquet scan) and replaces exactly
the weeks of that range, all at once.  The scheduled run then brings the
weekly metrics up to date (``metrics_table``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wheelstats import schemas
from wheelstats.functions.dates import monday_of, parse_instant, timestamp_lit
from wheelstats.operators import quality
from wheelstats.operators.catalog import catalog_month, package_catalog
from wheelstats.operators.counts import week_list, weekly_downloads
from wheelstats.operators.metrics import weekly_metrics
from wheelstats.operators.staging import filter_allow_list, filter_week_range, load_weeks
from wheelstats.plans import base
from wheelstats.session import new_run_dir, stored, timed, use_utc
from wheelstats.plans.metrics_table import read_metrics, refresh_metrics, write_metrics
from wheelstats.sources import sinks, week_tables

log = logging.getLogger("wheelstats")

WEEK = "package_downloaded_week"


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The stored weekly counts table (empty if nothing was loaded yet)."""
    return week_tables.read(spark, path, schemas.WEEKLY_COUNTS)


def load_counts(events: DataFrame, path: str, start_date=None, end_date=None,
                as_of=None, names=None) -> list[dt.date]:
    """Count the events of a week range and replace those weeks in ``path``.

    Dates snap to Mondays and default to last week; the range is validated
    before anything is read.  Returns the replaced weeks.
    """
    start, end = load_weeks(start_date, end_date, as_of)
    weeks = week_list(start, end)
    selected = filter_allow_list(filter_week_range(events, start, end), names)
    week_tables.overwrite_weeks(weekly_downloads(selected), path, weeks)
    return weeks


def weekly_downloads_build(spark: SparkSession, data_dir: str, start_date: str | None = "2024-06-05",
                           end_date: str | None = "2024-12-22", as_of: str = "2024-12-31T00:00:00",
                           table: str | None = None, names: list[str] | None = None) -> DataFrame:
    """Incremental load of the weekly counts table; returns the stored table.

    ``table`` defaults to a new folder under the shared root, i.e. a load
    into an empty table.  ``names`` restricts the load to an allow-list.
    """
    path = table or new_run_dir(spark, "weekly_counts")
    with timed("weekly downloads load", spark):
        load_counts(base.events(spark, data_dir), path, start_date, end_date, as_of, names)
    return read_counts(spark, path)


def backfill(spark: SparkSession, data_dir: str, table: str, start_date: str, end_date: str,
             as_of: str) -> DataFrame:
    """Reload a past week range into an existing counts table."""
    with timed("weekly downloads backfill", spark):
        load_counts(base.events(spark, data_dir), table, start_date, end_date, as_of)
    return read_counts(spark, table)


def weekly_build_replay(spark: SparkSession, data_dir: str, first_week: str = "2023-01-02",
                        last_week: str = "2024-12-23", as_of: str = "2024-12-31T00:00:00",
                        table: str | None = None) -> DataFrame:
    """Load the history one week per run, as a catching-up scheduler would."""
    path = table or new_run_dir(spark, "weekly_counts_replay")
    ev = base.events(spark, data_dir)
    for week in week_list(first_week, last_week):
        with timed(f"weekly load {week}", spark):
            load_counts(ev, path, week, week, as_of)
    return read_counts(spark, path)


def package_catalog_build(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rebuild the catalogue table from the raw upload metadata.

    Writes it partitioned by month of latest upload, checks that names are
    present and unique, and returns the written rows.
    """
    path = table or new_run_dir(spark, "catalog")
    with timed("catalogue build", spark):
        catalog = package_catalog(base.staged_distributions(spark, data_dir))
        sinks.write_catalog(catalog_month(catalog), path)
    written = read_catalog(spark, path)
    failures = quality.check_not_null(written, ["package_name"]).count() + \
        quality.check_unique(written, "package_name").count()
    if failures:
        log.warning("catalogue tests failed: %d rows", failures)
    return written.select(*schemas.CATALOG_COLUMNS)


CATALOG_TABLE = T.StructType(
    [f for f in schemas.SERVING_CATALOG.fields if f.name != "synced_at"]
    + [T.StructField("first_package_uploaded_at", T.TimestampType()),
       T.StructField("uploaded_month", T.DateType())]
)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue table with its month partition column."""
    return spark.read.schema(CATALOG_TABLE).parquet(path)


def write_catalog(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite the catalogue table whole; returns it with ``uploaded_month``."""
    path = table or new_run_dir(spark, "catalog")
    catalog = catalog_month(base.catalog(spark, data_dir))
    sinks.write_catalog(catalog, path)
    return read_catalog(spark, path).select(*schemas.CATALOG_COLUMNS, "uploaded_month")


def weekly_metrics_build(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Flagship build: weekly metrics from the raw events and the catalogue."""
    path = table or new_run_dir(spark, "weekly_metrics")
    with timed("weekly metrics build", spark):
        metrics = weekly_metrics(base.stored_counts(spark, data_dir), base.catalog(spark, data_dir))
        write_metrics(metrics, path)
    return read_metrics(spark, path)


def data_tests(catalog: DataFrame, counts: DataFrame, metrics: DataFrame) -> DataFrame:
    """The six declared data tests: one row per test with its failures."""
    tests = [
        ("not_null_catalog_package_name", quality.check_not_null(catalog, ["package_name"])),
        ("unique_catalog_package_name", quality.check_unique(catalog, "package_name")),
        ("not_null_counts_package_name", quality.check_not_null(counts, ["package_name"])),
        ("unique_counts_package_week",
         quality.check_unique_combination(counts, ["package_name", WEEK])),
        ("unique_metrics_package_week",
         quality.check_unique_combination(metrics, ["package_name", WEEK])),
        ("positive_metrics_age",
         quality.check_range(metrics, "weeks_since_first_distribution", 0)),
    ]
    out = None
    for name, failing in tests:
        row = failing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test_name"), "failures", (F.col("failures") == 0).alias("passed")
        )
        out = row if out is None else out.unionByName(row)
    return out


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on the catalogue, weekly counts and metrics."""
    catalog = stored(base.catalog(spark, data_dir))
    counts = base.stored_counts(spark, data_dir)
    return data_tests(catalog, counts, stored(weekly_metrics(counts, catalog)))


def weekly_refresh(spark: SparkSession, data_dir: str, counts_table: str, as_of: str,
                   catalog_table: str | None = None, metrics_table: str | None = None) -> DataFrame:
    """The scheduled run: load last week, rebuild the catalogue, refresh metrics, test.

    Test failures are logged and returned in the log, not raised.
    """
    use_utc(spark)
    with timed("load last complete week", spark):
        load_counts(base.events(spark, data_dir), counts_table, None, None, as_of)
    with timed("rebuild catalogue", spark):
        catalog = package_catalog_build(spark, data_dir, catalog_table)
    metrics_path = metrics_table or new_run_dir(spark, "weekly_metrics")
    with timed("refresh weekly metrics", spark):
        refresh_metrics(spark, counts_table, catalog, metrics_path)
    counts, metrics = read_counts(spark, counts_table), read_metrics(spark, metrics_path)
    with timed("data tests", spark):
        for row in data_tests(catalog, counts, metrics).collect():
            if not row["passed"]:
                log.warning("data test %s failed: %d rows", row["test_name"], row["failures"])
    return metrics


def evolve_schema(spark: SparkSession, data_dir: str, split_week: str = "2024-01-01",
                  table: str | None = None) -> DataFrame:
    """A later load adds ``distinct_countries``; earlier rows read it as null.

    The first load writes the three count columns for weeks before
    ``split_week``; the second writes weeks from it with the new column into
    the same week-partitioned table; the read merges the file schemas.
    """
    path = table or new_run_dir(spark, "weekly_counts_evolved")
    ev = base.events(spark, data_dir)
    # The split is a bound on the raw time, so that it reaches the scan.
    split = timestamp_lit(parse_instant(monday_of(dt.date.fromisoformat(split_week) + dt.timedelta(days=6)).isoformat()))
    first = weekly_downloads(ev.where(F.col("timestamp") < split))
    second = ev.where(F.col("timestamp") >= split).groupBy(
        F.col("project").alias("package_name"),
        F.trunc(F.to_date("timestamp"), "week").alias(WEEK),
    ).agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count_distinct("country_code").alias("distinct_countries"),
    )
    for rows in (first, second):
        sinks.write_partitions(rows, path, WEEK)
    merged = sinks.read_partitioned(spark, path, merge_schema=True)
    return merged.select("package_name", WEEK, "downloads",
                         F.col("distinct_countries").cast("bigint").alias("distinct_countries"))


def metrics_incremental_equivalence(spark: SparkSession, data_dir: str,
                                    first_week: str = "2023-01-02", last_week: str = "2024-12-23",
                                    as_of: str = "2024-12-31T00:00:00") -> DataFrame:
    """Compare metrics after week-by-week loads with metrics after one load."""
    catalog = base.catalog(spark, data_dir)
    replayed = weekly_build_replay(spark, data_dir, first_week, last_week, as_of)
    full_path = new_run_dir(spark, "weekly_counts_full")
    load_counts(base.events(spark, data_dir), full_path, first_week, last_week, as_of)
    a = weekly_metrics(replayed, catalog)
    b = weekly_metrics(read_counts(spark, full_path), catalog)
    key = ["package_name", WEEK]
    values = [c for c in schemas.METRIC_COLUMNS if c not in key]
    a = a.select(*key, F.struct(*values).alias("_a"))
    b = b.select(*key, F.struct(*values).alias("_b"))
    joined = a.join(b, key, "full_outer")
    return joined.select(
        *key,
        F.col("_a").isNotNull().alias("in_a"),
        F.col("_b").isNotNull().alias("in_b"),
        (F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("_a").eqNullSafe(F.col("_b")))
        .alias("equal"),
    )
