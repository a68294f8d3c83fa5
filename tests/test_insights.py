"""Reports over downloads, releases and request logs against plain Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import pytest
from wheelstats.plans import reports

both = pytest.mark.parametrize("scale", ["sf001", "odd"])


@both
def test_growth_by_age(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    metrics = reports.weekly_metrics(spark, data_dir).where("first_distribution_week is not null").toPandas()
    last = reports.weekly_downloads(spark, data_dir).agg({"package_downloaded_week": "max"}).first()[0]
    totals = defaultdict(list)
    for _, rows in metrics.groupby("package_name"):
        by_age = dict(zip(rows["weeks_since_first_distribution"], rows["cumulative_downloads"]))
        total = 0
        for age in range(1, (last - rows["first_distribution_week"].iloc[0]).days // 7 + 2):
            total = by_age.get(age, total)
            totals[age].append(total)
    want = {
        (age, len(x), *(sorted(x)[math.ceil(p * len(x)) - 1] for p in (0.25, 0.5, 0.75, 0.9)))
        for age, x in totals.items()
    }
    assert {tuple(row) for row in reports.growth_by_age(spark, data_dir).collect()} == want


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@both
def test_download_forecast_beats_the_last_week(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    counts = reports.weekly_downloads(spark, data_dir).where("package_name is not null").toPandas()
    actual = {(n, w): d for n, w, d in counts.itertuples(index=False)}
    got = reports.download_forecast(spark, data_dir).collect()
    first = dt.date(2024, 12, 2)
    assert {(r[0], r[1]) for r in got} == {
        (name, first + dt.timedelta(weeks=k)) for name, week in actual for k in range(4) if week < first
    }
    assert all(r[2] >= 0 for r in got)
    last = first - dt.timedelta(weeks=1)
    errors = [(abs(r[2] - actual.get((r[0], r[1]), 0)), abs(actual.get((r[0], last), 0) - actual.get((r[0], r[1]), 0))) for r in got]
    assert sum(x for x, _ in errors) < sum(x for _, x in errors)
