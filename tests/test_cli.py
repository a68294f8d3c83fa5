"""The command line runs the scheduled jobs against persistent tables."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same, spark_rows
from wheelstats.__main__ import main
from wheelstats.plans import build, reports, sync


def test_load_metrics_sync_publish(spark, sf001):
    root = tempfile.mkdtemp(prefix="wheelstats-cli-")
    counts = os.path.join(root, "counts")
    metrics = os.path.join(root, "metrics")
    assert main(["load", "--data", sf001, "--counts", counts, "--start-date", "2023-01-02",
                 "--end-date", "2024-12-23", "--as-of", "2024-12-31T00:00:00"]) == 0
    assert main(["metrics", "--data", sf001, "--counts", counts, "--metrics", metrics]) == 0
    stored = build.read_metrics(spark, metrics)
    want = reports.weekly_metrics(spark, sf001).where(
        F.col("package_downloaded_week") <= F.lit("2024-12-23").cast("date"))
    # Totals and origins over the loaded weeks equal those over all events up to them.
    assert_same(spark_rows(stored), spark_rows(want))
    cat_root, met_root = os.path.join(root, "serving_catalog"), os.path.join(root, "serving_metrics")
    args = ["sync", "--data", sf001, "--start-date", "2024-08-21", "--end-date", "2024-09-15",
            "--as-of", "2025-01-02T06:00:00", "--catalog-root", cat_root, "--metrics-root", met_root]
    assert main(args) == 0
    first = spark_rows(sync.served_metrics(spark, met_root))
    assert main(args) == 0
    assert_same(spark_rows(sync.served_metrics(spark, met_root)), first)
    export = os.path.join(root, "export")
    assert main(["publish", "--data", sf001, "--root", export, "--start-date", "2024-11-06",
                 "--end-date", "2024-12-22", "--as-of", "2025-01-02T06:00:00",
                 "--public-base", "https://cdn.test/x"]) == 0
    assert os.path.isdir(os.path.join(export, "manifest.parquet"))
    assert build.read_counts(spark, counts).count() > 0


def test_catalog_and_refresh_commands(spark, sf001):
    root = tempfile.mkdtemp(prefix="wheelstats-cli-")
    catalog = os.path.join(root, "catalog")
    assert main(["catalog", "--data", sf001, "--catalog", catalog]) == 0
    assert any(n.startswith("uploaded_month=") for n in os.listdir(catalog))
    assert_same(spark_rows(build.read_catalog(spark, catalog).drop("uploaded_month")),
                spark_rows(reports.package_catalog(spark, sf001)))
    counts = os.path.join(root, "counts")
    assert main(["load", "--data", sf001, "--counts", counts, "--start-date", "2023-01-02",
                 "--end-date", "2024-12-16", "--as-of", "2024-12-31T00:00:00"]) == 0
    metrics = os.path.join(root, "metrics")
    assert main(["refresh", "--data", sf001, "--counts", counts, "--metrics", metrics,
                 "--as-of", "2024-12-31T00:00:00"]) == 0
    weeks = build.read_metrics(spark, metrics).agg(F.max("package_downloaded_week")).first()[0]
    assert str(weeks) == "2024-12-23"
