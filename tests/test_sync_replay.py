"""Monthly catalogue syncs against a pandas statement of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.helpers import assert_same, spark_rows
from wheelstats.plans import sync

RUNS = ["2024-10-01", "2024-11-01", "2024-12-01", "2025-01-01"]


def _naive(s: pd.Series) -> pd.Series:
    return s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s


def py_catalog(dist: pd.DataFrame) -> pd.DataFrame:
    d = dist.assign(package_name=dist["name"].str.lower())
    d["_ts_null"] = d["upload_time"].isna()
    d["_file_null"] = d["filename"].isna()
    d = d.sort_values(["_ts_null", "upload_time", "_file_null", "filename"],
                      ascending=[True, False, True, False], kind="mergesort")
    kept = d.drop_duplicates(["package_name", "version"], keep="first")
    kept = kept[kept["package_name"].notna()]
    latest = kept.sort_values(["_ts_null", "upload_time", "version"], ascending=[True, False, False],
                              kind="mergesort").drop_duplicates("package_name", keep="first")
    first = kept.groupby("package_name")["upload_time"].agg(lambda s: pd.NaT if s.isna().any() else s.min())
    out = pd.DataFrame({
        "package_name": latest["package_name"],
        "latest_package_version": latest["version"],
        "package_summary": latest["summary"],
        "package_home_page": latest["home_page"],
        "package_download_url": latest["download_url"],
        "package_uploaded_at": latest["upload_time"].dt.floor("s"),
    })
    out["first_package_uploaded_at"] = out["package_name"].map(first).dt.floor("s")
    return out


def py_replay(dist: pd.DataFrame, served: pd.DataFrame) -> list[tuple]:
    table = {r.package_name: (r.package_name, r.latest_package_version, r.package_summary,
                              r.package_home_page, r.package_download_url,
                              r.package_uploaded_at, r.synced_at) for r in served.itertuples()}
    for run in RUNS:
        clock = pd.Timestamp(run)
        seen = dist[dist["upload_time"].isna() | (dist["upload_time"] < clock)]
        cat = py_catalog(seen)
        times = [v[5] for v in table.values()]
        mark = max(times) if times else pd.Timestamp("1900-01-01")
        changes = cat[cat["package_uploaded_at"] > mark]
        if changes.empty:
            continue
        if changes[["package_name", "latest_package_version", "package_uploaded_at"]].isna().any().any() \
                or changes["package_name"].duplicated().any():
            continue
        for r in changes.itertuples():
            table[r.package_name] = (r.package_name, r.latest_package_version, r.package_summary,
                                     r.package_home_page, r.package_download_url,
                                     r.package_uploaded_at, clock)
    return list(table.values())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_catalog_sync_replay(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    dist = spark.read.parquet(f"{data_dir}/distributions.parquet").toPandas()
    dist["upload_time"] = _naive(dist["upload_time"])
    served = spark.read.parquet(f"{data_dir}/served_packages.parquet").toPandas()
    for c in ("package_uploaded_at", "synced_at"):
        served[c] = _naive(served[c])
    from collections import Counter

    from tests.helpers import _norm

    want = Counter(tuple(_norm(None if (isinstance(x, float) and pd.isna(x)) or x is pd.NaT else x)
                         for x in row) for row in py_replay(dist, served))
    got = spark_rows(sync.catalog_sync_replay(spark, data_dir))
    assert_same(got, want)


def test_random_uploads_with_ties_match_pandas_catalog(spark):
    import datetime as dt
    import random

    from wheelstats import schemas
    from wheelstats.operators.catalog import package_catalog
    from wheelstats.operators.staging import stage_distributions

    # Made-up uploads: few names, versions and times, so ties are common.
    rng = random.Random(5)
    times = [None] + [dt.datetime(2024, 1, 1, 12, 0, s, us) for s in (0, 1) for us in (0, 500000)]
    files, data = {}, []
    for _ in range(400):
        name = rng.choice(["alpha", "Alpha", "beta", "BETA", None, "gamma"])
        version = rng.choice(["1.0", "1.1", "2.0"])
        filename = f"{(name or 'none').lower()}-{version}-{rng.randint(0, 3)}.whl"
        if filename not in files:
            rec = {c: None for c in schemas.DISTRIBUTION_COLUMNS}
            rec.update(name=name, version=version, upload_time=rng.choice(times), filename=filename,
                       summary=f"s{rng.randint(0, 9)}", home_page=rng.choice([None, "h"]))
            files[filename] = tuple(rec[c] for c in schemas.DISTRIBUTION_COLUMNS)
        data.extend([files[filename]] * rng.randint(1, 2))
    df = spark.createDataFrame(data, schemas.DISTRIBUTIONS)
    pdf = pd.DataFrame(data, columns=schemas.DISTRIBUTION_COLUMNS)
    pdf["upload_time"] = pd.to_datetime(pdf["upload_time"])
    from collections import Counter

    from tests.helpers import _norm

    want = Counter(tuple(_norm(None if (isinstance(x, float) and pd.isna(x)) or x is pd.NaT else x)
                         for x in row) for row in py_catalog(pdf).itertuples(index=False))
    assert_same(spark_rows(package_catalog(stage_distributions(df))), want)
