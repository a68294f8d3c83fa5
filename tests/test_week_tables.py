"""Week tables switch all weeks of a load at once, and metrics refreshed from them equal a full build."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from tests.helpers import assert_same, spark_rows
from wheelstats import schemas
from wheelstats.operators.metrics import weekly_metrics
from wheelstats.plans import metrics_table
from wheelstats.sources import files, week_tables

WEEKS = [dt.date(2024, 1, 1) + dt.timedelta(weeks=k) for k in range(10)]


@pytest.fixture
def root():
    return os.path.join(tempfile.mkdtemp(prefix="wheelstats-weeks-"), "t")


def counts(spark, rows):
    return spark.createDataFrame(rows, schemas.WEEKLY_COUNTS)


def test_a_load_writes_only_its_weeks(spark, root):
    week_tables.overwrite_weeks(counts(spark, [("a", week, 1) for week in WEEKS]), root, WEEKS)
    first = week_tables.current(spark, root)
    week_tables.overwrite_weeks(counts(spark, [("a", WEEKS[3], 2), ("b", WEEKS[5], 9)]), root, [WEEKS[3], WEEKS[4]])
    second = week_tables.current(spark, root)
    load = second.weeks[WEEKS[3].isoformat()]
    assert files.list_dirs(spark, f"{root}/{load}") == [f"package_downloaded_week={WEEKS[3]}"]
    assert WEEKS[4].isoformat() not in second.weeks
    assert {k: v for k, v in second.weeks.items() if v != load}.items() <= first.weeks.items()
    got = {row[1]: row[2] for row in week_tables.read(spark, root, schemas.WEEKLY_COUNTS).collect()}
    assert got == {week: 2 if week == WEEKS[3] else 1 for week in WEEKS if week != WEEKS[4]}


def test_ranges_follow_the_number_of_rows(spark, root, monkeypatch):
    """A small load is one range, for which no sample is drawn; a large week still has several files, in name order."""
    small = counts(spark, [("a", WEEKS[0], 1), ("b", WEEKS[0], 1)])
    large = counts(spark, [(f"p{k:03}", WEEKS[1], 1) for k in range(900)])
    ranges, original = [], type(small).repartitionByRange
    monkeypatch.setattr(type(small), "repartitionByRange", lambda df, *args: ranges.append(args[0]) or original(df, *args))
    week_tables.overwrite_weeks(small, root, WEEKS[:1])
    assert ranges == [1]
    monkeypatch.setattr(week_tables, "TASK_ROWS", 300)
    week_tables.overwrite_weeks(large, root, WEEKS[1:2])
    folder = f"{root}/{week_tables.current(spark, root).weeks[WEEKS[1].isoformat()]}/package_downloaded_week={WEEKS[1]}"
    names = [spark.read.parquet(f"{folder}/{file}").toPandas()["package_name"].tolist()
             for file in files.list_files(spark, folder) if file.endswith(".parquet")]
    assert len(names) > 2 and sum(names, []) == [f"p{k:03}" for k in range(900)]


@pytest.mark.parametrize("stop", ["list_dirs", "create_text"])
def test_a_stopped_load_shows_the_old_table(spark, root, monkeypatch, stop):
    week_tables.overwrite_weeks(counts(spark, [("a", week, 1) for week in WEEKS]), root, WEEKS)

    def stopped(spark, path, *text):
        if text:  # half of the list was written
            with open(path, "w") as file:
                file.write(text[0][:40])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(files, stop, stopped)
        week_tables.overwrite_weeks(counts(spark, [("a", week, 5) for week in WEEKS]), root, WEEKS)
    read = lambda: {row[2] for row in week_tables.read(spark, root, schemas.WEEKLY_COUNTS).collect()}
    assert read() == {1}
    week_tables.overwrite_weeks(counts(spark, [("a", week, 6) for week in WEEKS]), root, WEEKS)
    assert read() == {6}


def test_the_slower_of_two_loads_fails(spark, root, monkeypatch):
    load = lambda n: week_tables.overwrite_weeks(counts(spark, [("a", WEEKS[0], n)]), root, [WEEKS[0]])
    load(1)
    number = week_tables._next_number(spark, root)
    load(2)
    monkeypatch.setattr(week_tables, "_next_number", lambda *_: number)
    with pytest.raises(Exception, match="already exists"):
        load(3)
    assert week_tables.read(spark, root, schemas.WEEKLY_COUNTS).first()[2] == 2


def test_rows_outside_the_replaced_weeks_are_refused(spark, root):
    with pytest.raises(ValueError, match="outside"):
        week_tables.replace(counts(spark, [("a", WEEKS[0], 1)]), root, lambda week: False)
    assert week_tables.read(spark, root, schemas.WEEKLY_COUNTS).count() == 0


def test_refreshed_metrics_equal_a_full_build(spark, root):
    """Ordinary weeks, gaps, backfills, a new first week, and a catalogue that gains, loses and redates packages."""
    chance = random.Random(8)
    names = [f"p{k}" for k in range(12)] + [None]
    stored, metrics = root + "-counts", root + "-metrics"
    releases = {name: dt.datetime(2023, 12, 1) for name in names[:6]} | {"p6": None}

    def load(*weeks):
        rows = [(name, week, chance.randint(1, 9)) for week in weeks for name in names if chance.random() < 0.6]
        week_tables.overwrite_weeks(counts(spark, rows), stored, weeks)

    def refresh():
        catalog = spark.createDataFrame(list(releases.items()), "package_name string, first_package_uploaded_at timestamp")
        written = metrics_table.refresh_metrics(spark, stored, catalog, metrics)
        full = weekly_metrics(week_tables.read(spark, stored, schemas.WEEKLY_COUNTS), catalog)
        assert_same(spark_rows(metrics_table.read_metrics(spark, metrics)), spark_rows(full))
        return written

    load(*WEEKS[2:5])
    assert refresh() == WEEKS[2:5]
    load(WEEKS[5])
    assert refresh() == [WEEKS[5]]  # nothing earlier is written again
    assert refresh() == []
    load(WEEKS[8])  # weeks without a load between
    assert refresh() == [WEEKS[8]]
    load(WEEKS[6], WEEKS[4])
    assert min(refresh()) == WEEKS[4]
    releases["p7"] = dt.datetime(2024, 1, 20)  # its earlier downloads appear
    releases["p1"] = dt.datetime(2024, 2, 20)  # its origin moves
    del releases["p2"]
    refresh()
    releases["p3"], releases["p6"] = None, dt.datetime(2024, 1, 16)
    load(WEEKS[9])
    refresh()
    load(WEEKS[0])  # a new first week of all
    refresh()
    week_tables.overwrite_weeks(counts(spark, []), stored, [WEEKS[0], WEEKS[5]])
    refresh()
