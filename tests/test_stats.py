"""Approximate reports against exact answers, and URL-only usage events."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from wheelstats.plans import reports


def _weekly(pdf):
    ts = pdf["timestamp"].dt.tz_convert("UTC") if pdf["timestamp"].dt.tz is not None else pdf["timestamp"]
    day = ts.dt.normalize()
    return (day - pd_offsets(day)).dt.date


def pd_offsets(day):
    import pandas as pd

    return pd.to_timedelta(day.dt.weekday, unit="D")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_quantiles_rank_tolerance(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    counts = reports.weekly_downloads(spark, data_dir).where("package_name is not null").toPandas()
    got = {r["week"]: r for r in reports.approx_weekly_download_quantiles(spark, data_dir).collect()}
    for w, g in counts.groupby("package_downloaded_week"):
        values = sorted(g["downloads"])
        n = len(values)
        row = got[w]
        assert row["n_packages"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
