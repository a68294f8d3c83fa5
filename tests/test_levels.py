"""Level changes of weekly downloads against every possible way to cut a series."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from wheelstats.operators.levels import best_cuts, download_change_points
from wheelstats.plans import reports

MONDAY = dt.date(2024, 1, 1)


def cost(values, cuts):
    ends = [0, *cuts, len(values)]
    parts = [values[a:b] for a, b in itertools.pairwise(ends)]
    return sum(sum((x - sum(part) / len(part)) ** 2 for x in part) for part in parts) + 3 * len(cuts)


def every_way(values):
    ways = [cuts for k in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), k)]
    costs = [cost(values, cuts) for cuts in ways]
    least = min(costs)
    return list(min((len(cuts), cuts) for cuts, own in zip(ways, costs, strict=True) if own <= least + 1e-9)[1])


def test_cuts_equal_exhaustive_search():
    chance = random.Random(3)
    series = [[0], [5, 5], [0, 9, 0], [0, 4, 0, 4, 0, 4], [0, 0, 6, 6, 0, 0], [0, math.sqrt(6)], [0, math.sqrt(6), 0, math.sqrt(6)]]
    series += [[chance.choice([0, 0, 2, 3, 5]) for _ in range(chance.randint(1, 11))] for _ in range(150)]
    series += [[chance.gauss(k // 4 * 2, 1) for k in range(11)] for _ in range(30)]
    for values in series:
        assert best_cuts(np.array(values, float)) == every_way(values), values
    assert best_cuts(np.empty(0)) == []


def test_missing_weeks_count_as_none(spark):
    week = lambda k: MONDAY + dt.timedelta(weeks=k)
    rows = [("a", week(k), 100) for k in (0, 1, 2, 3)] + [("b", week(k), 7) for k in range(2, 10)]
    rows += [(None, week(9), 1), ("a", None, 50), ("late", week(9), 3)]
    counts = spark.createDataFrame(rows, "package_name string, package_downloaded_week date, downloads long")
    assert [tuple(row) for row in download_change_points(counts).collect()] == [("a", week(4), 100.0, 0.0)]
    assert download_change_points(counts.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_changes_of_the_stored_events(spark, request, scale):
    """The cuts of every package cost no more than leaving one out, moving one by a week or adding one."""
    data_dir = request.getfixturevalue(scale)
    series, found = defaultdict(dict), defaultdict(list)
    rows = [row for row in reports.weekly_downloads(spark, data_dir).collect() if row[1]]
    for name, week, downloads in rows:
        series[name][week] = downloads
    last = max(row[1] for row in rows)
    for row in reports.download_change_points(spark, data_dir).collect():
        found[row["package_name"]].append(row)
    assert found and None not in found
    for name in [name for name in series if name is not None]:
        first = min(series[name])
        downloads = [series[name].get(first + dt.timedelta(weeks=k), 0) for k in range((last - first).days // 7 + 1)]
        values, changes = [math.log1p(x) for x in downloads], sorted(found[name], key=lambda row: row["week"])
        cuts = [(row["week"] - first).days // 7 for row in changes]
        ends = [0, *cuts, len(values)]
        means = [sum(downloads[a:b]) / (b - a) for a, b in itertools.pairwise(ends)]
        for row, pair in zip(changes, itertools.pairwise(means), strict=True):
            assert (row["mean_before"], row["mean_after"]) == pytest.approx(pair)
        others = [cuts[:k] + cuts[k + 1 :] for k in range(len(cuts))]
        others += [sorted({*cuts[:k], cut + step, *cuts[k + 1 :]} - {0, len(values)}) for k, cut in enumerate(cuts) for step in (-1, 1)]
        others += [sorted({*cuts, k}) for k in range(1, len(values), 7)]
        assert all(cost(values, cuts) <= cost(values, other) + 1e-9 for other in others)
