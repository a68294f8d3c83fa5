"""Packages that reach 10, 100, 1,000 and more downloads, reported as events arrive.

The state of the stream is one total per package. Each task first counts its
events by package, so a popular package sends one row per task to the state.
Every batch has a folder of its own for the marks that no earlier batch has
reported, so one that was stopped while it wrote is written again whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wheelstats import schemas
from wheelstats.session import use_utc
from wheelstats.sources import files

MILESTONE = "package_name string, milestone bigint, reached_at timestamp"
BATCH = "batch"
#: Rows that a task gathers before it adds them up.
GATHERED = 1 << 17


def _added_up(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by("package_name").aggregate([("downloads", "sum"), ("latest", "max")])
    return sums.rename_columns(["package_name", "downloads", "latest"])


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Downloads of each package in a task's events, and the latest of them."""
    parts, rows, most = [], 0, GATHERED
    for batch in batches:
        columns = [batch["project"], pa.repeat(1, len(batch)), batch["timestamp"]]
        parts.append(pa.table(columns, ["package_name", "downloads", "latest"]))
        rows += len(batch)
        if rows > most:
            parts = [_added_up(parts)]
            rows = len(parts[0])
            most = 2 * rows + GATHERED
    if parts:
        yield from _added_up(parts).to_batches()


def passed_marks(before: int, after: int) -> list[int]:
    """The powers of ten from 10 on that lie above ``before`` and not above ``after``."""
    return [10**k for k in range(1, len(str(after))) if before < 10**k <= after]


def _reported(spark: SparkSession, sink: str, before: int) -> DataFrame:
    """The marks that batches earlier than ``before`` have reported."""
    if not files.exists(spark, sink):
        return spark.createDataFrame([], MILESTONE)
    rows = spark.read.schema(f"{MILESTONE}, {BATCH} bigint").parquet(sink)
    return rows.where(F.col(BATCH) < before).drop(BATCH)


def report(totals: DataFrame, batch_id: int, sink: str) -> None:
    """Store the marks that the packages of one batch have reached with it."""
    spark = totals.sparkSession
    marks = F.array(*[F.lit(mark).cast("bigint") for mark in passed_marks(0, 2**63 - 1)])
    reached = totals.select(
        "package_name", F.explode(F.filter(marks, lambda mark: mark <= F.col("total"))).alias("milestone"), "reached_at"
    )
    new = reached.join(_reported(spark, sink, batch_id), ["package_name", "milestone"], "left_anti")
    new = new.repartition(spark.sparkContext.defaultParallelism, "package_name")
    new.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")


def start_milestones(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start reporting the download marks that packages reach in the event files arriving in ``source``.

    Rows count however late they arrive; those without a package don't.
    """
    use_utc(spark)
    rows = files.stream(spark, source, schemas.DOWNLOAD_EVENTS, max_files_per_trigger)
    events = rows.where("project is not null").select("project", "timestamp")
    counted = events.mapInArrow(count_batches, "package_name string, downloads bigint, latest timestamp")
    # The time of the batch comes first, so that the latest event is one of the newest batch.
    newest = F.max(F.struct("read_at", "latest"))
    totals = counted.withColumn("read_at", F.current_timestamp()).groupBy("package_name").agg(
        F.sum("downloads").alias("total"), newest["latest"].alias("reached_at")
    )
    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: report(batch, batch_id, sink))
        .trigger(availableNow=True)
        .start()
    )


def read_milestones(spark: SparkSession, sink: str) -> DataFrame:
    """The marks reported so far."""
    return _reported(spark, sink, 2**62)
