"""Each job with an SQL statement of its result equals that SQL in DuckDB."""

import pytest

from tests.helpers import assert_same, duck, duck_rows, spark_rows
from wheelstats.plans import build, publish, reports, requests, sync
from wheelstats.sql import oracle_queries

JOBS = {
    "weekly_downloads": reports.weekly_downloads,
    "cumulative_downloads": reports.cumulative_downloads,
    "global_first_week": reports.global_first_week,
    "package_first_week": reports.package_first_week,
    "check_not_null": reports.check_not_null,
    "package_catalog": reports.package_catalog,
    "latest_release": reports.latest_release,
    "first_release": reports.first_release,
    "attach_release_week": reports.attach_release_week,
    "weekly_metrics": reports.weekly_metrics,
    "weekly_metrics_build": build.weekly_metrics_build,
    "origin_week": reports.origin_week,
    "check_range": reports.check_range,
    "package_catalog_build": build.package_catalog_build,
    "check_unique": reports.check_unique,
    "check_unique_combination": reports.check_unique_combination,
    "uncatalogued_downloads": reports.uncatalogued_downloads,
    "early_download_packages": reports.early_download_packages,
    "weekly_totals_reconcile": reports.weekly_totals_reconcile,
    "model_data_tests": build.model_data_tests,
    "weekly_downloads_build": build.weekly_downloads_build,
    "weekly_build_replay": build.weekly_build_replay,
    "high_water_mark": sync.high_water_mark,
    "catalog_changes": sync.catalog_changes,
    "limit_extract": sync.limit_extract,
    "upsert_catalog": sync.upsert_catalog,
    "sync_packages": sync.sync_packages,
    "extract_metrics": sync.extract_metrics,
    "replace_week_range": sync.replace_week_range,
    "sync_downloads": sync.sync_downloads,
    "enforce_contract": sync.enforce_contract,
    "publish_weekly": publish.publish_weekly,
    "publish_downloads": publish.publish_downloads,
    "check_freshness": reports.check_freshness,
    "source_freshness_check": reports.source_freshness_check,
    "week_spine": reports.week_spine,
    "check_packages_exist": requests.check_packages_exist,
    "normalized_name_downloads": reports.normalized_name_downloads,
    "scan_distributions": reports.scan_distributions,
    "stage_distributions": reports.stage_distributions,
    "dedupe_versions": reports.dedupe_versions,
    "trending_packages": reports.trending_packages,
    "country_share_weekly": reports.country_share_weekly,
    "write_catalog": build.write_catalog,
    "evolve_schema": build.evolve_schema,
    "order_export": publish.order_export,
    "search_requests": requests.search_requests,
    "catalog_sync_replay": sync.catalog_sync_replay,
    "decode_requests": requests.decode_requests,
    "encode_requests": requests.encode_requests,
    "compare_batch": requests.compare_batch,
    "compare_requests": requests.compare_requests,
    "validate_additions": requests.validate_additions,
    "apply_selection_edits": requests.apply_selection_edits,
    "package_list_edits": requests.package_list_edits,
    "python_version_downloads": reports.python_version_downloads,
    "stale_version_downloads": reports.stale_version_downloads,
    "download_totals_cube": reports.download_totals_cube,
}

SLOW = {"weekly_build_replay"}


def _cases():
    sql = oracle_queries()
    for name in sorted(JOBS):
        if name in sql:
            marks = [pytest.mark.slow] if name in SLOW else []
            yield pytest.param(name, sql[name], id=name, marks=marks)


@pytest.mark.parametrize("name,sql", list(_cases()))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, name, sql):
    data_dir = request.getfixturevalue(scale)
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duck_rows(duck(data_dir), sql)
    assert_same(got, want)
