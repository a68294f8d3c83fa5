"""Serving-copy sync jobs: catalogue upserts and weekly-metric range swaps.

A sync validates the whole load first and then makes it visible at once, so a
rejected or failed load leaves the serving copy as it was.  The catalogue is
kept as snapshots (``sources.sinks``); of the weekly metrics only the loaded
weeks are written (``sources.week_tables``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelstats import schemas
from wheelstats.functions.dates import parse_instant, timestamp_lit
from wheelstats.operators import quality
from wheelstats.operators import sync as ops
from wheelstats.operators.catalog import package_catalog
from wheelstats.operators.metrics import weekly_metrics
from wheelstats.plans import base
from wheelstats.plans.build import package_catalog_build, read_catalog, read_counts
from wheelstats.session import new_run_dir, stored, timed, use_utc
from wheelstats.sources import sinks, week_tables

log = logging.getLogger("wheelstats")

CATALOG_KEYS = ["package_name"]
CATALOG_REQUIRED = ["package_name", "latest_package_version", "package_uploaded_at"]
METRIC_KEYS = ["package_name", "package_downloaded_week"]


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest upload time already present in the serving catalogue."""
    return ops.high_water_mark(base.table(spark, data_dir, "served_packages"))


def catalog_changes(spark: SparkSession, data_dir: str, as_of: str = "2025-01-02T06:00:00",
                    inclusive: bool = False) -> DataFrame:
    """Catalogue packages uploaded after the serving copy's mark."""
    return ops.catalog_changes(
        base.catalog(spark, data_dir), base.table(spark, data_dir, "served_packages"), as_of, inclusive
    )


def limit_extract(spark: SparkSession, data_dir: str, n: int = 10,
                  as_of: str = "2025-01-02T06:00:00") -> DataFrame:
    """The first ``n`` changes, by name, against an empty serving catalogue."""
    empty = spark.createDataFrame([], schemas.SERVING_CATALOG)
    return ops.limit_extract(ops.catalog_changes(base.catalog(spark, data_dir), empty, as_of), n)


def served_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The serving copy of the weekly metrics."""
    return week_tables.read(spark, root, schemas.SERVING_METRICS)


def seed_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """The serving metrics at ``root``, seeded from the data folder's serving table if they have no version yet."""
    root = root or new_run_dir(spark, "served_downloads")
    if not week_tables.current(spark, root).number:
        week_tables.replace(base.table(spark, data_dir, "served_downloads"), root, lambda week: True)
    return root


def seed_snapshot(spark: SparkSession, data_dir: str, name: str, root: str | None = None) -> str:
    """The snapshot store of a serving table, seeded from the data folder.

    A store that already holds a committed snapshot is used as it is; an
    empty or new one gets a copy of the data folder's serving table.
    """
    root = root or new_run_dir(spark, name)
    if not sinks.has_snapshot(spark, root):
        sinks.write_snapshot(base.table(spark, data_dir, name), root)
    return root


def apply_catalog_sync(spark: SparkSession, catalog: DataFrame, root: str, as_of,
                       inclusive: bool = False) -> bool:
    """One incremental catalogue sync into the snapshot store at ``root``.

    Returns whether a new snapshot was written: nothing changes when there
    are no changes or the load breaks its key or not-null rules.
    """
    target = sinks.read_snapshot(spark, root, schemas.SERVING_CATALOG)
    changes = stored(ops.catalog_changes(catalog, target, as_of, inclusive))
    if changes.isEmpty():
        log.info("catalogue sync: no changes")
        return False
    try:
        quality.enforce_contract(changes, CATALOG_KEYS, CATALOG_REQUIRED)
    except quality.ContractViolation as exc:
        log.error("catalogue sync rejected: %s", exc)
        return False
    sinks.write_snapshot(ops.upsert_catalog(target, changes), root, "package_name")
    return True


def upsert_catalog(spark: SparkSession, data_dir: str, as_of: str = "2025-01-02T06:00:00",
                   root: str | None = None) -> DataFrame:
    """Merge the catalogue changes into a new serving-catalogue snapshot."""
    root = seed_snapshot(spark, data_dir, "served_packages", root)
    target = sinks.read_snapshot(spark, root, schemas.SERVING_CATALOG)
    changes = stored(ops.catalog_changes(base.catalog(spark, data_dir), target, as_of))
    if not changes.isEmpty():
        sinks.write_snapshot(ops.upsert_catalog(target, changes), root, "package_name")
    return sinks.read_snapshot(spark, root, schemas.SERVING_CATALOG)


def sync_packages(spark: SparkSession, data_dir: str, as_of: str = "2025-01-02T06:00:00",
                  root: str | None = None, catalog_table: str | None = None) -> DataFrame:
    """Sync the serving catalogue from the stored catalogue table, or a fresh build without one."""
    root = seed_snapshot(spark, data_dir, "served_packages", root)
    with timed("sync packages", spark):
        if catalog_table:
            catalog = read_catalog(spark, catalog_table).select(*schemas.CATALOG_COLUMNS)
        else:
            catalog = package_catalog_build(spark, data_dir)
        apply_catalog_sync(spark, catalog, root, as_of)
    return sinks.read_snapshot(spark, root, schemas.SERVING_CATALOG)


def catalog_sync_replay(spark: SparkSession, data_dir: str,
                        runs: tuple[str, ...] = ("2024-10-01", "2024-11-01", "2024-12-01", "2025-01-01"),
                        root: str | None = None) -> DataFrame:
    """Monthly catalogue syncs over a quarter; returns the final serving table.

    Run k sees the uploads made before its clock (plus those without a
    time) and reads its mark from the snapshot run k-1 left.
    """
    root = seed_snapshot(spark, data_dir, "served_packages", root)
    staged = base.staged_distributions(spark, data_dir)
    for run in runs:
        clock = parse_instant(run)
        ts = F.col("package_uploaded_at")
        seen = staged.where(ts.isNull() | (ts < timestamp_lit(clock)))
        with timed(f"catalogue sync {run}", spark):
            apply_catalog_sync(spark, package_catalog(seen), root, clock)
    return sinks.read_snapshot(spark, root, schemas.SERVING_CATALOG)


def extract_metrics(spark: SparkSession, data_dir: str, start_date: str = "2024-08-21",
                    end_date: str = "2024-09-15", as_of: str = "2025-01-02T06:00:00") -> DataFrame:
    """Weekly metrics of a Monday-snapped range, computed over all history."""
    return ops.extract_metrics(base.metrics(spark, data_dir), start_date, end_date, as_of)


def enforce_contract(spark: SparkSession, data_dir: str, start_date: str = "2023-01-02",
                     end_date: str = "2024-12-23", as_of: str = "2025-01-02T06:00:00") -> DataFrame:
    """Key and not-null decision on a whole-history serving metrics load."""
    load = ops.extract_metrics(base.metrics(spark, data_dir), start_date, end_date, as_of)
    return quality.contract_violations(load, METRIC_KEYS, schemas.SERVING_METRIC_COLUMNS)


def apply_metrics_sync(spark: SparkSession, rows: DataFrame, root: str, start: dt.date,
                       end: dt.date) -> bool:
    """Swap an inclusive week range of the serving metrics for ``rows``."""
    rows = stored(rows)
    if rows.isEmpty():
        log.info("metrics sync: no rows, serving copy unchanged")
        return False
    try:
        quality.enforce_contract(rows, METRIC_KEYS, schemas.SERVING_METRIC_COLUMNS)
    except quality.ContractViolation as exc:
        log.error("metrics sync rejected: %s", exc)
        return False
    week_tables.replace(rows, root, lambda week: start <= week <= end)
    return True


def replace_week_range(spark: SparkSession, data_dir: str, start_date: str = "2024-08-21",
                       end_date: str = "2024-09-15", as_of: str = "2025-01-02T06:00:00",
                       root: str | None = None) -> DataFrame:
    """Swap a week range of the serving metrics for freshly extracted rows."""
    start, end = ops.snapped_range(start_date, end_date)
    root = seed_metrics(spark, data_dir, root)
    rows = stored(ops.extract_metrics(base.metrics(spark, data_dir), start_date, end_date, as_of))
    if not rows.isEmpty():
        week_tables.replace(rows, root, lambda week: start <= week <= end)
    return served_metrics(spark, root)


def sync_downloads(spark: SparkSession, data_dir: str, start_date: str = "2024-08-21",
                   end_date: str = "2024-09-15", as_of: str = "2025-01-02T06:00:00",
                   root: str | None = None, metrics_table: str | None = None) -> DataFrame:
    """Sync the serving metrics: validated range swap with the stored metrics
    table, or with freshly computed metrics without one."""
    start, end = ops.snapped_range(start_date, end_date)
    root = seed_metrics(spark, data_dir, root)
    with timed("sync downloads", spark):
        rows = ops.extract_metrics(base.metrics(spark, data_dir, metrics_table), start_date, end_date, as_of)
        apply_metrics_sync(spark, rows, root, start, end)
    return served_metrics(spark, root)


def resync_after_backfill(spark: SparkSession, counts_table: str, catalog: DataFrame, root: str,
                          first_week: dt.date, as_of) -> DataFrame:
    """Refresh the serving metrics after weeks from ``first_week`` on were loaded again.

    Running totals depend on every earlier week, so all served weeks from the
    first reloaded one are replaced, in one snapshot.  If no stored week is
    earlier, origin weeks may have moved, and every served week is replaced.
    Rows without an origin week can't be served and are left out.
    """
    counts = read_counts(spark, counts_table)
    first, last = counts.agg(F.min("package_downloaded_week"), F.max("package_downloaded_week")).first()
    if first_week <= first:
        first_week = dt.date(1900, 1, 1)
    rows = weekly_metrics(counts, catalog).where(F.col("first_distribution_week").isNotNull())
    rows = ops.extract_metrics(rows, first_week, dt.date(9999, 12, 27), as_of)
    apply_metrics_sync(spark, rows, root, first_week, dt.date(9999, 12, 27))
    return served_metrics(spark, root)


def sync(spark: SparkSession, data_dir: str, what: str = "both", *, start_date: str,
         end_date: str, as_of=None, catalog_root: str | None = None,
         metrics_root: str | None = None, catalog_table: str | None = None,
         metrics_table: str | None = None) -> dict[str, DataFrame]:
    """Entry point of the sync program: ``packages``, ``downloads`` or ``both``.

    The roots name the serving snapshot stores; each is seeded from the data
    folder's serving table the first time.  The tables name the stored
    catalogue and weekly metrics, so that no sync counts events again.
    """
    if what not in ("packages", "downloads", "both"):
        raise ValueError(f"unknown sync target {what!r}")
    use_utc(spark)
    clock = parse_instant(as_of)
    out = {}
    if what in ("packages", "both"):
        out["packages"] = sync_packages(spark, data_dir, clock, catalog_root, catalog_table)
    if what in ("downloads", "both"):
        out["downloads"] = sync_downloads(spark, data_dir, start_date, end_date, clock, metrics_root,
                                          metrics_table)
    return out
