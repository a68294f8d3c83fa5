"""Plan shape: pushed filters, partitioned windows, no Python evaluation."""

from __future__ import annotations

import datetime as dt

import pytest

from wheelstats.operators.counts import weekly_downloads
from wheelstats.operators.staging import filter_week_range
from wheelstats.plans import base, publish, reports, requests, sync


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_range_reaches_the_scan(spark, sf001):
    df = weekly_downloads(filter_week_range(base.events(spark, sf001), dt.date(2024, 6, 3), dt.date(2024, 12, 16)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "ReadSchema: struct<timestamp:timestamp,project:string>" in plan


def test_metric_windows_are_partitioned_by_package(spark, sf001):
    plan = _plan(reports.weekly_metrics(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("[package_name" in line.split("windowspecdefinition(")[1] for line in windows)


def test_parts_of_names_are_not_broadcast(spark, sf001):
    joins = [line for line in _plan(reports.unknown_name_suggestions(spark, sf001)).splitlines() if "Join [part#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("job", [
    reports.weekly_metrics, reports.package_catalog, reports.uncatalogued_downloads,
    requests.compare_requests, requests.search_requests, requests.package_list_edits,
    requests.usage_events, sync.extract_metrics, publish.publish_weekly,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_catalog_scan_prunes_long_text_columns(spark, sf001):
    plan = _plan(reports.package_catalog(spark, sf001))
    assert "description" not in plan.split("ReadSchema: ")[1].split("\n")[0]


@pytest.mark.parametrize("job", [
    requests.decode_requests, requests.encode_requests, requests.usage_events,
    requests.package_requested_events, requests.compare_requests, requests.compare_batch,
    requests.validate_additions, requests.apply_selection_edits, requests.package_list_edits,
    requests.search_requests,
])
def test_url_decoding_is_not_copied_into_filters(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if line.lstrip(" :+-").startswith("Filter"):
            assert "transform(" not in line and "UrlCodec" not in line and "regexp_replace" not in line


def test_nested_field_pruned_to_python(spark, sf001):
    plan = _plan(reports.python_version_downloads(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "python:string" in schema and "installer" not in schema and "cpu" not in schema


def test_sync_and_publish_read_the_stored_tables(spark, sf001):
    """With stored metrics and catalogue tables no plan scans the raw events."""
    import os
    import tempfile

    from wheelstats.plans import build

    root = tempfile.mkdtemp(prefix="wheelstats-stored-")
    metrics, catalog = os.path.join(root, "metrics"), os.path.join(root, "catalog")
    want = build.weekly_metrics_build(spark, sf001, metrics)
    build.package_catalog_build(spark, sf001, catalog)
    assert "download_events" not in _plan(base.metrics(spark, sf001, metrics))
    assert base.metrics(spark, sf001, metrics).count() == want.count()
    # A folder without raw tables: only the serving copies to seed from.
    served = os.path.join(root, "served")
    for name in ("served_packages", "served_downloads"):
        base.table(spark, sf001, name).write.parquet(f"{served}/{name}.parquet")
    out = sync.sync(spark, served, start_date="2024-08-21", end_date="2024-09-15", as_of="2025-01-02T06:00:00",
                    catalog_table=catalog, metrics_table=metrics)
    assert out["packages"].count() == sync.sync_packages(spark, sf001).count()
    assert out["downloads"].count() == sync.sync_downloads(spark, sf001).count()
    publish.publish(spark, served, os.path.join(root, "export"), "2024-11-06", "2024-12-22", "2025-01-02T06:00:00",
                    metrics_table=metrics)
    assert publish.scan_published(spark, os.path.join(root, "export")).count() == publish.publish_downloads(spark, sf001).count()


def test_schema_change_filters_at_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from wheelstats.functions.dates import parse_instant, timestamp_lit

    plan = _plan(weekly_downloads(base.events(spark, sf001).where(F.col("timestamp") < timestamp_lit(parse_instant("2024-01-01")))))
    assert "LessThan(timestamp" in plan


def test_scan_downloads_reads_every_column(spark, sf001):
    import pyarrow.parquet as pq

    got = reports.scan_downloads(spark, sf001)
    stored = pq.read_table(f"{sf001}/download_events.parquet")
    assert got.columns == stored.column_names and got.count() == stored.num_rows
    countries = {row[0]: row[1] for row in got.groupBy("country_code").count().collect()}
    assert countries == {x["values"]: x["counts"] for x in stored["country_code"].value_counts().to_pylist()}


def test_weekly_loads_give_the_metrics_of_one_load(spark, sf001):
    """Three weeks loaded one by one, then all at once."""
    from wheelstats.plans import build

    rows = build.metrics_incremental_equivalence(spark, sf001, "2024-11-04", "2024-11-18").collect()
    assert rows and all(row["in_a"] and row["in_b"] and row["equal"] for row in rows)
