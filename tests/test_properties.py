"""Laws of the derived tables, and weekly metrics on random counts against pandas."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from wheelstats.plans import base, reports


def test_counts_sum_to_events(spark, odd):
    assert reports.weekly_downloads(spark, odd).agg(F.sum("downloads")).first()[0] == \
        base.events(spark, odd).count()


def test_last_running_total_is_package_total(spark, odd):
    cum = reports.cumulative_downloads(spark, odd)
    last = cum.withColumn("_r", F.row_number().over(
        Window.partitionBy("package_name").orderBy(F.desc("package_downloaded_week")))).where("_r = 1")
    totals = cum.groupBy("package_name").agg(F.sum("downloads").alias("t"))
    bad = last.join(totals, last["package_name"].eqNullSafe(totals["package_name"])).where(
        F.col("cumulative_downloads") != F.col("t"))
    assert bad.count() == 0


def test_ages_and_running_totals(spark, sf001):
    m = reports.weekly_metrics(spark, sf001)
    assert m.where(F.col("weeks_since_first_distribution") < 1).count() == 0
    prev = F.lag("cumulative_downloads").over(Window.partitionBy("package_name").orderBy("package_downloaded_week"))
    assert m.withColumn("_p", prev).where(F.col("_p") >= F.col("cumulative_downloads")).count() == 0
    assert m.where(F.col("first_distribution_week") > F.col("package_downloaded_week")).count() == 0


def test_shares_sum_to_one(spark, sf001):
    from wheelstats.plans import requests

    # Repeated request rows are identical, so a group of equal rows sums to its copy count.
    got = requests.compare_batch(spark, sf001).groupBy("request_id", "requested_at", "week").agg(
        F.sum("percentage_of_total_downloads").alias("s"), F.sum("downloads").alias("d"))
    off = (F.abs(F.col("s") - F.round("s")) > 1e-9) | (F.round("s") < 1)
    assert got.where((F.col("d") > 0) & off).count() == 0


def test_reconcile_law(spark, odd):
    r = reports.weekly_totals_reconcile(spark, odd)
    assert r.where(F.col("events") != F.col("counted")).count() == 0
    assert r.where(F.col("dropped") != F.col("counted") - F.col("in_metrics")).count() == 0


def test_random_weekly_metrics_match_pandas(spark):
    import datetime as dt
    import random

    import pandas as pd

    from tests.helpers import assert_same, spark_rows
    from wheelstats import schemas
    from wheelstats.operators.metrics import weekly_metrics

    # Made-up sparse weekly counts and a catalogue with some null first uploads.
    rng = random.Random(3)
    mondays = [dt.date(2023, 1, 2) + dt.timedelta(weeks=i) for i in range(30)]
    counts = []
    for name in ["p1", "p2", "p3", "p4", "gone", None]:
        for w in rng.sample(mondays, rng.randint(1, 8)):
            counts.append((name, w, rng.randint(1, 50)))
    catalog = []
    for name in ["p1", "p2", "p3", "p4", "idle"]:
        first = rng.choice([None, dt.datetime(2022, 6, 1, 5), dt.datetime(2023, 3, 8, 23, 59),
                            dt.datetime(2023, 5, 1)])
        catalog.append((name, "1", None, None, None, dt.datetime(2024, 1, 1), first))
    cdf = spark.createDataFrame(counts, schemas.WEEKLY_COUNTS)
    kdf = spark.createDataFrame(catalog, ", ".join(
        f"{c} {'timestamp' if 'uploaded' in c else 'string'}" for c in schemas.CATALOG_COLUMNS))

    pc = pd.DataFrame(counts, columns=["package_name", "week", "downloads"])
    global_first = pc["week"].min()
    first_upload = {n: f for n, *_rest, f in catalog}
    want = Counter()
    for name, g in pc.dropna(subset=["package_name"]).groupby("package_name"):
        if name not in first_upload:
            continue
        g = g.sort_values("week")
        pkg_first = g["week"].min()
        f = first_upload[name]
        origin = None
        if f is not None:
            release = f.date() - dt.timedelta(days=f.weekday())
            origin = min(max(release, global_first), pkg_first)
        total = 0
        for r in g.itertuples():
            total += r.downloads
            age = None if origin is None else (r.week - origin).days // 7 + 1
            want[(name, r.week, r.downloads, total, origin, age)] += 1
    assert_same(spark_rows(weekly_metrics(cdf, kdf)), want)
