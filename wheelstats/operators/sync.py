"""Serving-copy sync: extracts, high-water marks, upserts and range swaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelstats import schemas
from wheelstats.functions.dates import monday_of, parse_date, parse_instant, timestamp_lit

# Mark used when the serving catalogue is empty.
EMPTY_MARK = dt.datetime(1900, 1, 1)


def synced_at(as_of) -> F.Column:
    """The sync time: ``as_of`` cut to whole seconds."""
    return F.date_trunc("second", timestamp_lit(parse_instant(as_of)))


def high_water_mark(target: DataFrame) -> DataFrame:
    """One row: the latest upload time already in the serving catalogue."""
    return target.agg(F.max("package_uploaded_at").alias("last_uploaded_at"))


def catalog_changes(catalog: DataFrame, target: DataFrame, as_of,
                    inclusive: bool = False) -> DataFrame:
    """Catalogue rows uploaded after the serving copy's mark, with ``synced_at``.

    The mark is a scalar subquery over the target (1900-01-01 when it is
    empty).  Both sides are whole seconds, so by default a later upload in
    the mark's own second is not picked up; ``inclusive`` takes it, which is
    safe because the upsert is idempotent.
    """
    mark = F.coalesce(
        high_water_mark(target).scalar(), timestamp_lit(EMPTY_MARK)
    )
    ts = F.col("package_uploaded_at")
    newer = ts >= mark if inclusive else ts > mark
    return catalog.where(newer).select(
        *schemas.SERVING_CATALOG_COLUMNS[:-1], synced_at(as_of).alias("synced_at")
    )


def upsert_catalog(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace whole rows by package name, insert new names, delete nothing."""
    cols = schemas.SERVING_CATALOG_COLUMNS
    kept = target.join(changes.select("package_name"), "package_name", "left_anti")
    return kept.select(*cols).unionByName(changes.select(*cols))


def snapped_range(start_date, end_date) -> tuple[dt.date, dt.date]:
    """Validated Monday-snapped inclusive week range of a metrics sync."""
    start = monday_of(parse_date(start_date, "start_date"))
    end = monday_of(parse_date(end_date, "end_date"))
    if start > end:
        raise ValueError(f"start week {start} is after end week {end}")
    return start, end


def extract_metrics(metrics: DataFrame, start_date, end_date, as_of) -> DataFrame:
    """Finished weekly metrics of an inclusive week range, with ``synced_at``.

    The filter applies to metrics computed over the whole history, so
    running totals and origins are not limited to the range.
    """
    start, end = snapped_range(start_date, end_date)
    week = F.col("package_downloaded_week")
    return metrics.where(week.between(F.lit(start), F.lit(end))).select(
        *schemas.METRIC_COLUMNS, synced_at(as_of).alias("synced_at")
    )


def replace_week_range(target: DataFrame, rows: DataFrame, start_week: dt.date,
                       end_week: dt.date) -> DataFrame:
    """Target rows outside the inclusive week range plus all new rows.

    Every target row inside the range goes, including weeks the new rows do
    not cover.  Callers skip the swap when ``rows`` is empty.
    """
    week = F.col("package_downloaded_week")
    cols = schemas.SERVING_METRIC_COLUMNS
    kept = target.where(~week.between(F.lit(start_week), F.lit(end_week)))
    return kept.select(*cols).unionByName(rows.select(*cols))


def limit_extract(rows: DataFrame, n: int, order_by: str = "package_name") -> DataFrame:
    """The first ``n`` rows in a repeatable order (for samples and smoke tests)."""
    return rows.orderBy(order_by).limit(n)
