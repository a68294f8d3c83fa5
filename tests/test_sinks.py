"""Writers and serving syncs: idempotent loads, snapshots, export, JSON lines."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, spark_rows
from wheelstats import schemas
from wheelstats.operators import quality
from wheelstats.operators.counts import week_list
from wheelstats.plans import base, build, publish, reports, sync
from wheelstats.sources import sinks, week_tables


def _fresh(label: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"wheelstats-{label}-"), "t")


def test_load_then_backfill_equals_single_load(spark, sf001):
    events = base.events(spark, sf001)
    path = _fresh("backfill")
    build.load_counts(events, path, "2023-01-02", "2024-12-23", "2024-12-31")
    once = spark_rows(build.read_counts(spark, path))
    # A stopped backfill: only its first week was rewritten.
    build.load_counts(events, path, "2024-02-26", "2024-02-26", "2024-12-31")
    for _ in range(2):
        build.load_counts(events, path, "2024-02-28", "2024-03-17", "2024-12-31")
    assert_same(spark_rows(build.read_counts(spark, path)), once)
    total = events.where(F.col("timestamp") < F.lit(dt.datetime(2024, 12, 30))).count()
    assert build.read_counts(spark, path).agg(F.sum("downloads")).first()[0] == total


def test_overwrite_clears_range_weeks_without_rows(spark, sf001):
    counts = reports.weekly_downloads(spark, sf001)
    path = _fresh("clear")
    weeks = week_list("2024-03-04", "2024-03-18")
    week_tables.overwrite_weeks(counts.withColumn("downloads", F.col("downloads") + 1), path, weeks)
    only_first = counts.where(F.col("package_downloaded_week") == F.lit(weeks[0]))
    week_tables.overwrite_weeks(only_first, path, weeks)
    stored = build.read_counts(spark, path)
    assert_same(spark_rows(stored), spark_rows(only_first))


def test_invalid_load_ranges_write_nothing(spark, sf001):
    events = base.events(spark, sf001)
    path = _fresh("invalid")
    with pytest.raises(ValueError):
        build.load_counts(events, path, "2024-03-17", "2024-02-28", "2024-12-31")
    with pytest.raises(ValueError):
        build.load_counts(events, path, "2024-12-01", "2025-01-06", "2024-12-31")
    with pytest.raises(ValueError):
        build.load_counts(events, path, "2024-2-30", "2024-03-01", "2024-12-31")
    assert not os.path.exists(path)


def test_default_load_is_last_week(spark, sf001):
    path = _fresh("default")
    weeks = build.load_counts(base.events(spark, sf001), path, None, None, "2024-12-31T00:00:00")
    assert weeks == [dt.date(2024, 12, 23)]


def test_snapshots_ignore_uncommitted_versions(spark):
    root = _fresh("snap")
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    sinks.write_snapshot(a, root)
    os.makedirs(os.path.join(root, "version=2"))  # a write that never committed
    got = sinks.read_snapshot(spark, root, a.schema)
    assert [tuple(r) for r in got.collect()] == [("x", 1)]


def test_upsert_keeps_unchanged_rows_and_is_idempotent(spark, sf001):
    served = base.table(spark, sf001, "served_packages")
    from wheelstats.operators import sync as ops

    changes = ops.catalog_changes(base.catalog(spark, sf001), served, "2025-01-02T06:00:00")
    once = ops.upsert_catalog(served, changes)
    twice = ops.upsert_catalog(once, changes)
    assert_same(spark_rows(twice), spark_rows(once))
    assert once.count() == served.join(changes, "package_name", "left_anti").count() + changes.count()
    empty = changes.limit(0)
    assert_same(spark_rows(ops.upsert_catalog(served, empty)), spark_rows(served))


def test_inclusive_mark_takes_same_second(spark):
    from wheelstats.operators import sync as ops

    target = spark.createDataFrame(
        [("a", "1", None, None, None, dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2))],
        schemas.SERVING_CATALOG)
    catalog = spark.createDataFrame(
        [("b", "1", None, None, None, dt.datetime(2024, 1, 1, 12), dt.datetime(2023, 1, 1))],
        ", ".join(f"{c} {'timestamp' if 'uploaded' in c else 'string'}" for c in schemas.CATALOG_COLUMNS))
    assert ops.catalog_changes(catalog, target, "2024-02-01").count() == 0
    assert ops.catalog_changes(catalog, target, "2024-02-01", inclusive=True).count() == 1


def test_rejected_metrics_load_changes_nothing(spark, sf001):
    root = sync.seed_metrics(spark, sf001, _fresh("reject"))
    before = spark_rows(sync.served_metrics(spark, root))
    rows = base.table(spark, sf001, "served_downloads").limit(5)
    doubled = rows.unionByName(rows)
    assert not sync.apply_metrics_sync(spark, doubled, root, dt.date(2024, 8, 19), dt.date(2024, 9, 9))
    assert not sync.apply_metrics_sync(spark, rows.limit(0), root, dt.date(2024, 8, 19), dt.date(2024, 9, 9))
    assert_same(spark_rows(sync.served_metrics(spark, root)), before)


def test_contract_counts_violations(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "k string, v int")
    row = quality.contract_violations(df, ["k"], ["k", "v"]).first()
    assert (row["null_violations"], row["key_violations"], row["accepted"]) == (1, 1, False)
    with pytest.raises(quality.ContractViolation):
        quality.enforce_contract(df, ["k"], ["k", "v"])


def test_quality_checks_find_injected_rows(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), (None, None), ("b", -1)], "k string, v int")
    assert quality.check_not_null(df, ["k"]).count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    assert quality.check_range(df, "v", 0).count() == 2
    assert quality.check_unique_combination(df.select("k"), ["k"]).count() == 1


def test_publish_and_manifest(spark, sf001):
    root = _fresh("export")
    publish.publish(spark, sf001, root, "2024-11-06", "2024-12-22", "2025-01-02T06:00:00",
                    public_base="https://cdn.test/x")
    weeks = sorted(n for n in os.listdir(root) if n.startswith("week="))
    assert weeks == [f"week={w}" for w in ["2024-11-11", "2024-11-18", "2024-11-25", "2024-12-02",
                                           "2024-12-09", "2024-12-16"]]
    files = sorted(f"{w}/{f}" for w in weeks for f in os.listdir(os.path.join(root, w))
                   if f.endswith(".parquet"))
    manifest = [tuple(r) for r in publish.read_manifest(spark, root).collect()]
    assert sorted(u for _, u in manifest) == sorted(
        "https://cdn.test/x/" + f.replace("=", "%3D") for f in files)
    assert [w for w, _ in manifest] == sorted(w for w, _ in manifest)
    # Publishing an empty range writes nothing and still rewrites the manifest.
    publish.publish(spark, sf001, root, "2030-01-01", "2030-02-01", "2030-03-01T00:00:00",
                    public_base="https://cdn.test/x")
    assert sorted(n for n in os.listdir(root) if n.startswith("week=")) == weeks
    assert len(publish.read_manifest(spark, root).collect()) == len(manifest)
    order = publish.scan_published(spark, root).select("week", "package_name", "file_path",
                                                       F.col("_metadata.row_index").alias("i"))
    for w in order.select("week").distinct().collect():
        names = [r[0] for r in order.where(F.col("week") == w[0]).orderBy("file_path", "i")
                 .select("package_name").collect()]
        assert names == sorted(names)


def test_publish_keeps_other_weeks(spark, sf001):
    root = _fresh("export2")
    publish.publish_weekly(spark, sf001, "2024-11-06", "2024-11-20", "2025-01-02T06:00:00", root=root)
    got = publish.publish_weekly(spark, sf001, "2024-12-04", "2024-12-22", "2025-01-02T06:00:00", root=root)
    weeks = sorted({r[0] for r in got.select("week").collect()})
    assert weeks == [dt.date(2024, 11, 11), dt.date(2024, 11, 18), dt.date(2024, 12, 9), dt.date(2024, 12, 16)]
    with pytest.raises(ValueError):
        publish.export_rows(base.metrics(spark, sf001), "2024-12-22", "2024-12-04", "2025-01-02")


def test_json_lines_keep_nulls(spark, sf001):
    out = _fresh("json")
    from wheelstats.plans import requests

    requests.write_usage_events(spark, sf001, path=out)
    line = None
    for f in sorted(os.listdir(out)):
        if f.endswith(".json"):
            with open(os.path.join(out, f)) as fh:
                for raw in fh:
                    obj = json.loads(raw)
                    if obj["properties"]["hx_trigger"] is None:
                        line = obj
                        break
        if line:
            break
    assert line is not None and "hx_trigger" in line["properties"]


def test_evolved_schema_reads_old_rows_as_null(spark, sf001):
    got = build.evolve_schema(spark, sf001, table=_fresh("evolve"))
    old = got.where(F.col("package_downloaded_week") < F.lit(dt.date(2024, 1, 1)))
    new = got.where(F.col("package_downloaded_week") >= F.lit(dt.date(2024, 1, 1)))
    assert old.where(F.col("distinct_countries").isNotNull()).count() == 0
    assert new.where(F.col("distinct_countries").isNull()).count() == 0
    assert_same(spark_rows(got.drop("distinct_countries")), spark_rows(reports.weekly_downloads(spark, sf001)))


def test_catalog_table_is_partitioned_by_month(spark, sf001):
    path = _fresh("catalog")
    got = build.write_catalog(spark, sf001, table=path)
    parts = [n for n in os.listdir(path) if n.startswith("uploaded_month=")]
    assert parts and all(n[len("uploaded_month="):].endswith("-01") or "__HIVE_DEFAULT" in n for n in parts)
    first = spark_rows(got)
    again = build.write_catalog(spark, sf001, table=path)
    assert_same(spark_rows(again), first)


def test_overwrite_leaves_weeks_between_listed_ones(spark):
    """Weeks 1 and 3 are listed: week 2 keeps its rows, and an empty list changes nothing."""
    import datetime as dt

    path = os.path.join(tempfile.mkdtemp(prefix="wheelstats-gap-"), "t")
    weeks = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)]
    schema = "package_name string, package_downloaded_week date, downloads bigint"

    def table(n):
        return spark.createDataFrame([("a", week, n) for week in weeks], schema)

    week_tables.overwrite_weeks(table(1), path, weeks)
    week_tables.overwrite_weeks(table(2), path, [weeks[0], weeks[2]])
    week_tables.overwrite_weeks(table(3), path, [])
    got = dict(build.read_counts(spark, path).select("package_downloaded_week", "downloads").collect())
    assert got == {weeks[0]: 2, weeks[1]: 1, weeks[2]: 2}


def test_a_large_week_is_written_by_several_tasks(spark):
    """The files of one week follow one another by name."""
    import datetime as dt

    from pyspark.sql import functions as F

    path = os.path.join(tempfile.mkdtemp(prefix="wheelstats-large-"), "t")
    rows = spark.range(20_000).select(F.format_string("p%05d", "id").alias("package_name"),
                                      F.lit(dt.date(2024, 1, 1)).alias("package_downloaded_week"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_partitions(rows, path, "package_downloaded_week")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_name")).agg(F.min("id"), F.max("id")).orderBy("file_name")
    ranges = [(row[1], row[2]) for row in files.collect()]
    assert len(ranges) > 1 and ranges == sorted(ranges) and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
