"""Hand-made edge cases for the catalogue, weekly metrics and comparisons."""

from __future__ import annotations

import datetime as dt

import pytest

from wheelstats import schemas
from wheelstats.operators import compare
from wheelstats.operators.catalog import dedupe_versions, package_catalog
from wheelstats.operators.counts import week_list, weekly_downloads
from wheelstats.operators.metrics import weekly_metrics
from wheelstats.operators.staging import stage_distributions

D = dt.datetime


def _distributions(spark, rows):
    full = []
    for name, version, ts, filename in rows:
        rec = {c: None for c in schemas.DISTRIBUTION_COLUMNS}
        rec.update(name=name, version=version, upload_time=ts,
                   filename=filename or f"{name}-{version}.tar.gz", summary=f"{name} {version}")
        full.append(tuple(rec[c] for c in schemas.DISTRIBUTION_COLUMNS))
    return spark.createDataFrame(full, schemas.DISTRIBUTIONS)


def _events(spark, rows):
    out = []
    for project, ts, copies in rows:
        out += [(ts, None, None, project, None, None, None, None)] * copies
    return spark.createDataFrame(out, schemas.DOWNLOAD_EVENTS)


@pytest.fixture(scope="module")
def fixture_tables(spark):
    dist = _distributions(spark, [
        ("Alpha", "1.0", D(2023, 6, 1, 10), "alpha-1.0-a.whl"),
        ("alpha", "1.0", D(2023, 6, 20, 10, 0, 0, 900000), "alpha-1.0-b.whl"),
        ("alpha", "2.0", D(2024, 1, 10, 9), None),
        ("alpha", "1.1", D(2024, 1, 12, 9, 0, 0, 500000), None),
        ("beta", "0.1", D(2024, 1, 9), None),
        ("gamma", "0.1", D(2024, 1, 17), None),
        ("idle", "0.1", D(2024, 1, 2), None),
    ])
    ev = _events(spark, [
        ("orphan", D(2023, 12, 27), 1),
        ("alpha", D(2024, 1, 1), 1),
        ("alpha", D(2024, 1, 7, 23, 59, 59, 999999), 1),
        ("alpha", D(2024, 1, 15), 1),
        ("beta", D(2024, 1, 16, 12), 3),
        ("gamma", D(2024, 1, 8), 1),
        ("gamma", D(2024, 1, 22, 8), 1),
    ])
    return dist, ev


def test_catalog(spark, fixture_tables):
    dist, _ = fixture_tables
    got = {r["package_name"]: r for r in package_catalog(stage_distributions(dist)).collect()}
    assert set(got) == {"alpha", "beta", "gamma", "idle"}
    assert got["alpha"]["latest_package_version"] == "1.1"
    assert got["alpha"]["package_uploaded_at"] == D(2024, 1, 12, 9)
    assert got["alpha"]["first_package_uploaded_at"] == D(2023, 6, 20, 10)
    assert got["beta"]["first_package_uploaded_at"] == D(2024, 1, 9)
    assert got["idle"]["latest_package_version"] == "0.1"


def test_weekly_metrics(spark, fixture_tables):
    dist, ev = fixture_tables
    metrics = weekly_metrics(weekly_downloads(ev), package_catalog(stage_distributions(dist)))
    got = sorted(tuple(r) for r in metrics.collect())
    assert got == [
        ("alpha", dt.date(2024, 1, 1), 2, 2, dt.date(2023, 12, 25), 2),
        ("alpha", dt.date(2024, 1, 15), 1, 3, dt.date(2023, 12, 25), 4),
        ("beta", dt.date(2024, 1, 15), 3, 3, dt.date(2024, 1, 8), 2),
        ("gamma", dt.date(2024, 1, 8), 1, 1, dt.date(2024, 1, 8), 1),
        ("gamma", dt.date(2024, 1, 22), 1, 2, dt.date(2024, 1, 8), 3),
    ]


def test_comparison_share(spark, fixture_tables):
    dist, ev = fixture_tables
    metrics = weekly_metrics(weekly_downloads(ev), package_catalog(stage_distributions(dist)))
    got = {(r["package"], r["week"]): r["percentage_of_total_downloads"]
           for r in compare.compare_packages(metrics, ["alpha", "beta", "gamma"], "1month",
                                             "2024-01-24T00:00:00").collect()}
    assert got == {
        ("alpha", dt.date(2024, 1, 1)): 1.0,
        ("alpha", dt.date(2024, 1, 15)): 0.25,
        ("beta", dt.date(2024, 1, 15)): 0.75,
        ("gamma", dt.date(2024, 1, 8)): 1.0,
    }
    two = {(r["package"], r["week"]): r["percentage_of_total_downloads"]
           for r in compare.compare_packages(metrics, ["alpha", "gamma"], "1month",
                                             "2024-01-24T00:00:00").collect()}
    assert two[("alpha", dt.date(2024, 1, 15))] == 1.0


def test_null_upload_time_makes_origin_null(spark):
    dist = _distributions(spark, [("delta", "0.1", None, None), ("delta", "0.2", D(2024, 1, 3), None)])
    ev = _events(spark, [("delta", D(2024, 1, 10), 2)])
    cat = package_catalog(stage_distributions(dist)).collect()
    assert cat[0]["first_package_uploaded_at"] is None
    assert cat[0]["latest_package_version"] == "0.2"
    m = weekly_metrics(weekly_downloads(ev), package_catalog(stage_distributions(dist))).collect()
    assert m[0]["first_distribution_week"] is None and m[0]["weeks_since_first_distribution"] is None


def test_tied_uploads_break_by_file_then_version(spark):
    t = D(2024, 2, 1, 12)
    dist = _distributions(spark, [
        ("eps", "1.0", t, "eps-1.0-a.whl"),
        ("eps", "1.0", t, "eps-1.0-b.whl"),
        ("eps", "1.1", t, "eps-1.1.whl"),
        ("eps", "0.9", t, "eps-0.9.whl"),
    ])
    kept = dedupe_versions(stage_distributions(dist)).where("package_version = '1.0'").collect()
    assert kept[0]["package_filename"] == "eps-1.0-b.whl"
    assert package_catalog(stage_distributions(dist)).first()["latest_package_version"] == "1.1"


def test_week_list_vectors():
    assert week_list("2024-02-28", "2024-03-17") == [
        dt.date(2024, 2, 26), dt.date(2024, 3, 4), dt.date(2024, 3, 11)]
    assert week_list("2024-02-28", "2024-03-17", include_end=False)[-1] == dt.date(2024, 3, 4)
    assert week_list("2024-02-28", "2024-02-29", include_end=False) == []
    with pytest.raises(ValueError):
        week_list("2024-03-17", "2024-02-28")
    with pytest.raises(ValueError):
        week_list("2024-13-01")


@pytest.mark.parametrize("time_range,start", [
    ("1month", dt.date(2023, 7, 31)), ("3months", dt.date(2023, 5, 31)), ("6months", dt.date(2023, 2, 28)),
    ("1year", dt.date(2022, 8, 31)), ("2years", dt.date(2021, 8, 31)), ("5years", dt.date(2018, 8, 31)),
    ("allTime", dt.date(2016, 1, 1)),
])
def test_lookback_from_a_month_end(spark, time_range, start):
    from pyspark.sql import functions as F

    from wheelstats.functions.dates import lookback_start

    got = spark.range(1).select(lookback_start(F.lit(time_range), F.lit(dt.date(2023, 8, 31)))).first()[0]
    assert got == start
    lo, _ = compare.comparison_window(time_range, "2023-08-31T23:59:59")
    assert lo == start - dt.timedelta(days=start.weekday())


def test_lookback_clamps_month_end(spark):
    from pyspark.sql import functions as F

    from wheelstats.functions.dates import lookback_start

    got = spark.range(1).select(lookback_start(F.lit("1month"), F.lit(dt.date(2024, 3, 31)))).first()[0]
    assert got == dt.date(2024, 2, 29)
    assert compare._months_back(dt.date(2024, 3, 31), 1) == dt.date(2024, 2, 29)


def test_url_state_with_repeated_keys_and_bad_escapes(spark):
    from pyspark.sql import functions as F

    from wheelstats.functions.urls import decode_state, encode_state

    # Made-up page URLs.
    urls = [
        "https://x.test/?packages=%zzab&packages=+A%20b%09&packages=&x",
        "https://x.test/?time_range=5years&time_range=1month&packages=Q&packages=q",
        "https://x.test/?time_range=forever",
        "https://x.test/?show_percentage=yes",
        "https://x.test/?",
    ]
    frame = spark.createDataFrame([(url,) for url in urls], "u string")
    got = [row[0] for row in frame.select(decode_state("u")).collect()]
    assert got[0]["packages"] == ["%zzab", "a b"] and got[0]["error"] is None
    assert got[1]["time_range"] == "5years" and got[1]["packages"] == ["q", "q"]
    assert got[2]["error"] == "invalid_time_range" and got[2]["packages"] == []
    assert got[3]["error"] == "invalid_show_percentage"
    assert got[4]["packages"] == [] and got[4]["time_range"] == "3months"
    states = [([], "3months", None), (["a b~*é"], "1year", "on")]
    frame = spark.createDataFrame(states, "p array<string>, t string, s string")
    out = [row[0] for row in frame.select(encode_state("p", "t", "s")).collect()]
    assert out == ["/", "?packages=a+b~%2A%C3%A9&time_range=1year&show_percentage=on"]


def test_allow_list(spark):
    from wheelstats.operators.staging import filter_allow_list

    ev = _events(spark, [("a", D(2024, 1, 1), 2), ("B", D(2024, 1, 1), 1), (None, D(2024, 1, 1), 1)])
    assert filter_allow_list(ev, ["a", "b", None]).count() == 2
    assert filter_allow_list(ev, ["a"] + [f"pkg-{i}" for i in range(3000)]).count() == 2
    assert filter_allow_list(ev, []).count() == 0
    assert filter_allow_list(ev).count() == 4


def test_stage_downloads_renames_and_keeps_spelling(spark):
    from wheelstats.operators.staging import stage_downloads

    ev = _events(spark, [("Mixed_Case", D(2024, 1, 1), 1)])
    got = stage_downloads(ev)
    assert got.columns == list(schemas.STAGED_DOWNLOAD_NAMES.values())
    assert got.first()["package_name"] == "Mixed_Case"


def test_week_spine_frame(spark):
    from wheelstats.operators.counts import week_spine

    got = [r[0] for r in week_spine(spark, "2024-02-28", "2024-03-17").orderBy("week").collect()]
    assert got == week_list("2024-02-28", "2024-03-17")
    assert week_spine(spark, "2024-02-28", "2024-02-29", include_end=False).count() == 0


def test_weekly_counts_group_null_and_spellings(spark):
    ev = _events(spark, [("a", D(2024, 1, 1), 2), ("A", D(2024, 1, 2), 1), (None, D(2024, 1, 3), 1),
                         (None, D(2024, 1, 8), 1)])
    got = sorted((r[0] or "", r[1], r[2]) for r in weekly_downloads(ev).collect())
    assert got == [("", dt.date(2024, 1, 1), 1), ("", dt.date(2024, 1, 8), 1),
                   ("A", dt.date(2024, 1, 1), 1), ("a", dt.date(2024, 1, 1), 2)]
