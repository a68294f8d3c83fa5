"""Packages with similar growth against the distances of all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from wheelstats.operators.growth import WEEKS, similar_growth
from wheelstats.plans import reports

CURVE = "package_name string, curve array<double>"


def share_of_hits(curves, rows, wanted=10):
    """Checks names and distances, and returns which share of the wanted rows lie within the true least distances."""
    names, values = list(curves), np.array(list(curves.values()))
    at, found, hits = {name: k for k, name in enumerate(names)}, defaultdict(list), 0
    for name, other, distance in rows:
        found[name].append((other, distance))
    due = min(wanted, len(names) - 1)
    for name in names:
        far = np.sqrt(((values - values[at[name]]) ** 2).sum(axis=1))
        limit = np.sort(np.delete(far, at[name]))[due - 1]
        others = [other for other, _ in found[name]]
        assert name not in others and len(set(others)) == len(others) == due
        assert all(abs(far[at[other]] - distance) < 1e-6 for other, distance in found[name])
        hits += sum(distance <= limit + 1e-6 for _, distance in found[name])
    return hits / (due * len(names))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_stored_packages(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    metrics, last = reports.weekly_metrics(spark, data_dir).collect(), reports.weekly_downloads(spark, data_dir)
    last = last.agg({"package_downloaded_week": "max"}).first()[0]
    totals, curves = defaultdict(dict), {}
    for row in metrics:
        origin = row["first_distribution_week"]
        if origin is not None and (last - origin).days // 7 + 1 >= WEEKS:
            totals[row["package_name"]][row["weeks_since_first_distribution"]] = row["cumulative_downloads"]
    for name, by_age in totals.items():
        series = [max((total for age, total in by_age.items() if age <= week), default=0) for week in range(1, WEEKS + 1)]
        if series[-1]:
            curves[name] = [total / series[-1] for total in series]
    assert len(curves) > 20 and share_of_hits(curves, reports.similar_growth(spark, data_dir).collect()) >= 0.9


def made_up_curves(number):
    """Totals of packages that start at various times, grow at various rates and have a few busy weeks."""
    chance = np.random.default_rng(5)
    weeks = np.arange(WEEKS)
    rates = np.exp(chance.normal(0, 0.05, (number, 1)) * weeks) * (weeks >= chance.integers(0, 40, (number, 1)))
    weekly = chance.poisson(rates * 20) + chance.poisson(0.05, (number, WEEKS)) * 100 + (weeks == WEEKS - 1)
    totals = weekly.cumsum(axis=1)
    return {f"p{k}": row.tolist() for k, row in enumerate(totals / totals[:, -1:])}


def test_recall_among_many_packages(spark):
    curves = made_up_curves(4000)
    rows = spark.createDataFrame(list(curves.items()), CURVE)
    assert share_of_hits(curves, similar_growth(rows).collect()) >= 0.9


def test_many_equal_curves_and_exact_search(spark):
    curves = made_up_curves(150)
    curves |= {f"same{k}": [1.0] * WEEKS for k in range(100)}
    rows = spark.createDataFrame(list(curves.items()), CURVE)
    assert share_of_hits(curves, similar_growth(rows, probes=None).collect()) == 1
    few = dict(list(curves.items())[:4])
    assert share_of_hits(few, similar_growth(spark.createDataFrame(list(few.items()), CURVE)).collect()) == 1
    assert similar_growth(rows.limit(1)).collect() == similar_growth(rows.limit(0)).collect() == []
