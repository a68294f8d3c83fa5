"""Version order, releases out of order, outdated downloads and dependency ranks against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import defaultdict

import pytest
from packaging.specifiers import InvalidSpecifier, SpecifierSet
from packaging.version import InvalidVersion, Version

from wheelstats import schemas
from wheelstats.functions.versions import accepts, reversed_key, version_clauses, version_key, version_parts
from wheelstats.operators import dependencies
from wheelstats.operators.releases import release_order_mismatch, stale_version_downloads
from wheelstats.plans import reports

both = pytest.mark.parametrize("scale", ["sf001", "odd"])


def parsed(text):
    try:
        return Version(text)
    except (InvalidVersion, TypeError):
        return None


def made_up_versions():
    starts = ["1.0", "1", "1.0.0", "v1.10", "0", "0.0", "2!0.1", "1.0.1", "20240101123456789012345.3", "01.2"]
    ends = ["", "a1", ".alpha-1", "b", "rc2", "c10", "_pre3", ".dev0", ".dev12", "a1.dev3", ".post1", "-1", "rev2", ".post2.dev1", "rc1.post3.dev4"]
    labels = ["", "+abc", "+ab.1", "+1", "+1.2", "+ABC.01-x", "+10"]
    wrong = ["", "x", "1.", "1..2", "1.0-", "1.0+", "1.0+a+b", "1.0 beta x", None, "1.0.post-", "é1"]
    return [*map("".join, itertools.product(starts, ends, labels)), *wrong, " 1.5\n", "1.0.POST4"]


def check_order(spark, texts):
    rows = spark.createDataFrame([(x,) for x in texts], "v string")
    keys = [tuple(row) for row in rows.select("v", version_key("v"), reversed_key(version_key("v"))).collect()]
    valid = [(parsed(text), key, back) for text, key, back in keys if parsed(text) is not None]
    assert all((key is None) == (parsed(text) is None) for text, key, _ in keys)
    valid.sort(key=lambda row: row[0])
    for (a, x, back_x), (b, y, back_y) in itertools.pairwise(valid):
        assert (x == y, back_x == back_y) == (a == b, a == b) and x <= y and back_x >= back_y, (a, b)


def test_version_order(spark):
    check_order(spark, made_up_versions())


@both
def test_order_of_stored_versions(spark, request, scale):
    rows = reports.scan_distributions(spark, request.getfixturevalue(scale)).select("version").distinct()
    check_order(spark, [row[0] for row in rows.collect()])


def plain_mismatches(rows, latest):
    out = set()
    by_package = defaultdict(list)
    for name, version, at in rows:
        if name is not None and at is not None and parsed(version):
            by_package[name].append((at, version))
    for name, releases in by_package.items():
        for at, version in releases:
            earlier = [other for time, other in releases if time < at]
            highest = max(map(parsed, earlier), default=None)
            if highest is not None and highest > parsed(version):
                out.add((name, version, at, min(x for x in earlier if parsed(x) == highest), latest[name] == version))
    return out


@both
def test_release_order_mismatch(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    rows = reports.dedupe_versions(spark, data_dir).select("package_name", "package_version", "package_uploaded_at").collect()
    latest = dict(reports.latest_release(spark, data_dir).select("package_name", "latest_package_version").collect())
    found = reports.release_order_mismatch(spark, data_dir).collect()
    want = plain_mismatches(map(tuple, rows), latest)
    assert want and len(found) == len(want) and {tuple(row) for row in found} == want


def test_mismatches_with_ties(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [("a", "1.10", at(1)), ("a", "1.10.0", at(1)), ("a", "1.9", at(2)), ("a", "2", at(2)), ("a", "2.0rc1", at(3)),
            ("a", "junk", at(9)), ("b", "1", at(1)), ("b", "1.0", at(2)), ("b", "0.9", None), (None, "1", at(1)), (None, "0", at(2))]
    frame = spark.createDataFrame(
        [(*row, None, None, None, "f") for row in rows],
        "package_name string, package_version string, package_uploaded_at timestamp, package_summary string,"
        "package_home_page string, package_download_url string, package_filename string")
    found = {tuple(row) for row in release_order_mismatch(frame).collect()}
    assert found == {("a", "1.9", at(2), "1.10", False), ("a", "2.0rc1", at(3), "2", False)}


def test_outdated_from_the_moment_of_a_later_release(spark):
    at = lambda hour: dt.datetime(2024, 1, 3, hour)
    files = [("A", "1", "a1", at(1)), ("A", "1", "a1b", None), ("a", "2", "a2", at(5)), ("a", "3", "a3", at(5)), ("a", "4", "a4", None), (None, "1", "n", at(1))]
    files = spark.createDataFrame(files + files[:2], "name string, version string, filename string, upload_time timestamp")
    loads = [("a1", 4), ("a1", 5), ("a1b", 6), ("a1b", 6), ("a2", 9), ("a3", 2), ("a4", 9), ("n", 9), (None, 9), ("other", 9)]
    events = spark.createDataFrame([(at(hour), (name,)) for name, hour in loads], "timestamp timestamp, file struct<filename:string>")
    assert [tuple(row) for row in stale_version_downloads(events, files).collect()] == [("a", dt.date(2024, 1, 1), 6, 3, 0.5)]


def plain_rank(rows):
    name = lambda text: re.sub(r"[-_.]+", "-", text).lower()
    latest = {}
    for release, package, _, at, needs in rows:
        if package is not None:
            latest[name(package)] = max(latest.get(name(package), ((dt.datetime.min, -1),)), ((at or dt.datetime.min, release), needs or []), key=lambda x: x[0])
    needs = {package: set() for package in latest}
    for package, (_, entries) in latest.items():
        for entry in entries:
            found = re.match(r"\s*([A-Za-z0-9._-]+)", entry or "", re.A)
            if found and "extra" not in entry.partition(";")[2] and name(found[1]) in latest and name(found[1]) != package:
                needs[package].add(name(found[1]))
    rank, n = dict.fromkeys(needs, 1 / max(1, len(needs))), len(needs)
    for _ in range(200):
        idle = sum(rank[package] for package, own in needs.items() if not own)
        new = dict.fromkeys(needs, (0.15 + 0.85 * idle) / n)
        for package, own in needs.items():
            for other in own:
                new[other] += 0.85 * rank[package] / len(own)
        rank = new
    return {package: (sum(package in own for own in needs.values()), rank[package]) for package in needs}


def check_ranks(found, want):
    found = {row[0]: (row[1], row[2]) for row in found.collect()}
    assert found.keys() == want.keys() and abs(sum(rank for _, rank in found.values()) - 1) < 1e-9
    assert all(found[x][0] == want[x][0] and abs(found[x][1] - want[x][1]) < 1e-10 for x in want)


@both
def test_dependency_rank(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    rows = [tuple(row) for row in spark.read.parquet(f"{data_dir}/release_requirements.parquet").collect()]
    check_ranks(reports.dependency_rank(spark, data_dir), plain_rank(rows))


def test_ranks_of_circles_and_odd_entries(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "A.b", "1", at, ["  c>=1", "a_b", "unknown", "d ; extra == 'x'", "e; python_version > '3'", None, "", "@x"]),
            (2, "c", "1", at, ["A--B", "a.b", "C"]), (3, "c", "2", None, ["d"]), (4, "d", "1", None, None), (5, "e", "1", at, []),
            (6, "e", "2", at, ["d (>1)", "c[extra]"]), (7, None, "1", at, ["c"])]
    chance = random.Random(2)
    for order in (rows, chance.sample(rows, len(rows))):
        check_ranks(dependencies.dependency_rank(spark.createDataFrame(order, schemas.RELEASE_REQUIREMENTS)), plain_rank(rows))
    assert dependencies.dependency_rank(spark.createDataFrame([], schemas.RELEASE_REQUIREMENTS)).count() == 0


def plain_accepts(requirement, version):
    try:
        return SpecifierSet(requirement or "").contains(version, prereleases=True)
    except InvalidSpecifier:
        return True


def test_accepted_versions(spark):
    versions = ["3.8", "3.8.0", "3.8.1", "3.9rc1", "3.9.0a2.dev3", "3.9.dev1", "3.9", "3.9.post1", "3.9-2", "3.9+here", "3.9.post1+here.2",
                "v3.10", "3", "4", "1!3.9", "03.09", "2.7.18", "3.0.1", "3.0rc1"]
    operands = ["3.8", "3.9", "3.9.0", "3", "3.9rc1", "3.9.post1", "3.9.dev1", "1!3", "3.9.1", "v3.9", "3.9.0.post1.dev2", "03.9"]
    clauses = [operator + gap + operand for operator in ("<", "<=", ">", ">=", "==", "!=", "~=") for operand in operands for gap in ("", " ")]
    clauses += [f"{operator}{x}.*" for operator in ("==", "!=", ">=", "~=") for x in ("3", "3.0", "3.9", "3.9.0", "1!3.9", "3.9rc1")]
    clauses += ["==3.9+here", "!=3.9+here", ">=3.9+here", "===3.9", "=== 3.9rc1", "===other"]
    clauses += [">=2.7, !=3.0.*", ">=3.8,<4", ",>=3.8,, ", " ", "", None, ">=3.8;<4", "3.8", ">3.8 <4", "=>3.8", ">=3.8,x", "~=3", "==*", "> = 3"]
    rows = spark.createDataFrame(list(itertools.product(clauses, versions)), "clause string, version string").repartition(8)
    found = rows.select("clause", "version", accepts(version_clauses("clause"), version_parts("version"))).collect()
    assert len(found) == len(clauses) * len(versions)
    wrong = [tuple(row) for row in found if row[2] != plain_accepts(row[0], row[1])]
    assert not wrong, wrong[:20]


@both
def test_unsupported_python_downloads(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    latest = {}
    for name, version, at, needs in spark.read.parquet(f"{data_dir}/distributions.parquet").select(
        "name", "version", "upload_time", "requires_python").collect():
        if name is not None:
            latest.setdefault(name.lower(), []).append((at or dt.datetime.min, version, needs))
    latest = {name: max(files, key=lambda row: row[:2])[2] for name, files in latest.items()}
    want = defaultdict(lambda: [0, 0, 0])
    for name, at, python in spark.read.parquet(f"{data_dir}/download_events.parquet").select("project", "timestamp", "details.python").collect():
        if name in latest:
            counts = want[name, at.date() - dt.timedelta(at.weekday())]
            known = parsed(python) is not None
            for k, add in enumerate((True, known, known and not plain_accepts(latest[name], python))):
                counts[k] += add
    found = {(row[0], row[1]): list(row[2:]) for row in reports.unsupported_python_downloads(spark, data_dir).collect()}
    assert any(counts[2] for counts in want.values())
    assert found == {key: [*counts, counts[2] / counts[1] if counts[1] else None] for key, counts in want.items()}
