"""Streams over arriving files equal the batch jobs, across restarts and stopped writes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, spark_rows
from wheelstats.plans import base, reports, requests
from wheelstats.sources import tables
from wheelstats.streaming import catalog as catalog_stream
from wheelstats.streaming import events as events_stream
from wheelstats.streaming import milestones as milestone_stream
from wheelstats.streaming import weekly as weekly_stream


def _dirs(*names):
    root = tempfile.mkdtemp(prefix="wheelstats-stream-")
    return [os.path.join(root, n) for n in names]


def _arrive(table, source, start):
    """Two lots of three files each; the stream runs after each lot, two files a batch."""
    parts = table.withColumn("_lot", F.monotonically_increasing_id() % 2)
    for lot in (0, 1):
        parts.where(F.col("_lot") == lot).drop("_lot").repartition(3).write.mode("append").parquet(source)
        start().awaitTermination()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_weekly_counts_stream(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    source, table, ckpt, compacted = _dirs("src", "counts", "ckpt", "compacted")
    _arrive(base.events(spark, data_dir), source,
            lambda: weekly_stream.start_weekly_downloads(spark, source, table, ckpt, 2))
    want = spark_rows(reports.weekly_downloads(spark, data_dir))
    assert_same(spark_rows(weekly_stream.read_streamed_counts(spark, table)), want)
    weekly_stream.compact_counts(spark, table, compacted, 3)
    assert_same(spark_rows(weekly_stream.read_streamed_counts(spark, compacted)), want)


def test_stopped_count_write_loses_nothing(spark, sf001):
    """A batch whose write was stopped half-way is stored again whole; older batches stay."""
    (table,) = _dirs("counts")
    events = base.events(spark, sf001)
    early = F.col("timestamp") < F.lit("2024-01-01").cast("timestamp")
    weekly_stream.add_batch_counts(events.where(early), 0, table)
    weekly_stream.add_batch_counts(events.where(~early).limit(50), 1, table)  # only part of it was written
    for _ in range(2):
        weekly_stream.add_batch_counts(events.where(~early), 1, table)
    assert_same(spark_rows(weekly_stream.read_streamed_counts(spark, table)),
                spark_rows(reports.weekly_downloads(spark, sf001)))


def test_catalog_stream(spark, odd):
    source, state, cat, ckpt = _dirs("src", "state", "cat", "ckpt")
    _arrive(tables.distributions(spark, odd), source,
            lambda: catalog_stream.start_package_catalog(spark, source, state, cat, ckpt, 2))
    assert_same(spark_rows(catalog_stream.read_catalog(spark, cat)),
                spark_rows(reports.package_catalog(spark, odd)))


def test_stopped_catalog_write_loses_nothing(spark, sf001):
    """A batch stopped between its two tables, or within one, gives the same catalogue when run again."""
    state, cat = _dirs("state", "cat")
    uploads = tables.distributions(spark, sf001).withColumn("_lot", F.crc32("filename") % 2)
    first, second = (uploads.where(F.col("_lot") == lot).drop("_lot") for lot in (0, 1))
    catalog_stream.merge_uploads(first, 0, state, cat)
    catalog_stream.merge_uploads(second.limit(20), 1, state, cat)
    catalog_stream.merge_uploads(second, 1, state, cat)
    assert_same(spark_rows(catalog_stream.read_catalog(spark, cat)),
                spark_rows(reports.package_catalog(spark, sf001)))


def test_usage_event_stream(spark, sf001):
    source, sink, ckpt = _dirs("src", "sink", "ckpt")
    _arrive(base.table(spark, sf001, "page_requests"), source,
            lambda: events_stream.start_usage_events(spark, source, sink, ckpt, 2))
    got = events_stream.read_usage_events(spark, sink).drop("request_id")
    want = requests.package_requested_events(spark, sf001).drop("request_id")
    assert_same(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_every_mark_is_reported_once(spark, request, scale):
    source, sink, ckpt = _dirs("src", "sink", "ckpt")
    events, seen = base.events(spark, request.getfixturevalue(scale)), []

    def start():
        if seen:  # the first lot's reports are there before the second one is read
            seen[0] = milestone_stream.read_milestones(spark, sink).collect()
        seen.append(None)
        return milestone_stream.start_milestones(spark, source, sink, ckpt, 2)

    _arrive(events, source, start)
    start().awaitTermination()  # nothing new has arrived
    times = defaultdict(set)
    for project, at in events.select("project", "timestamp").collect():
        times[project].add(at)
    counts = Counter(row[0] for row in events.select("project").collect() if row[0] is not None)
    want = Counter((name, 10**k) for name, n in counts.items() for k in range(1, 9) if 10**k <= n)
    found = milestone_stream.read_milestones(spark, sink).collect()
    assert want and Counter(tuple(row)[:2] for row in found) == want
    assert seen[0] and set(seen[0]) <= set(found)
    assert all(row["reached_at"] in times[row["package_name"]] for row in found)


def test_totals_are_kept_without_a_python_call_for_each_package(spark, sf001):
    source, sink, ckpt = _dirs("src", "sink", "ckpt")
    base.events(spark, sf001).limit(50).write.parquet(source)
    query = milestone_stream.start_milestones(spark, source, sink, ckpt)
    query.awaitTermination()
    kinds = {state["operatorName"] for progress in query.recentProgress for state in progress["stateOperators"]}
    assert kinds == {"stateStoreSave"}


def test_a_stopped_batch_reports_its_marks_again(spark):
    (sink,) = _dirs("sink")
    totals = lambda *rows: spark.createDataFrame(
        [(*row, dt.datetime(2024, 1, 1)) for row in rows], "package_name string, total bigint, reached_at timestamp")
    milestone_stream.report(totals(("a", 12), ("b", 9)), 0, sink)
    milestone_stream.report(totals(("a", 1000)), 1, sink)
    milestone_stream.report(totals(("a", 1000), ("b", 10)), 1, sink)
    found = milestone_stream.read_milestones(spark, sink).collect()
    assert sorted(tuple(row)[:2] for row in found) == [("a", 10), ("a", 100), ("a", 1000), ("b", 10)]


def test_marks_between_two_totals():
    assert milestone_stream.passed_marks(0, 9) == milestone_stream.passed_marks(10, 99) == []
    assert milestone_stream.passed_marks(9, 1000) == [10, 100, 1000]
    assert milestone_stream.passed_marks(99, 100) == [100]
