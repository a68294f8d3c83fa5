"""Weekly download counts maintained from a stream of download events.

Rows may arrive any time after their event time, so no row is ever dropped
as late.  Each micro-batch is counted on its own and its counts go into
folders of their own below the weeks they belong to; the table's totals are
the sums over all batches.  No stored count is ever changed: a batch that was
stopped while it wrote is written again whole, and everything older stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wheelstats import schemas
from wheelstats.operators.counts import weekly_downloads
from wheelstats.session import use_utc
from wheelstats.sources import files

WEEK = "package_downloaded_week"
BATCH = "batch"

TABLE = T.StructType(list(schemas.WEEKLY_COUNTS.fields) + [T.StructField(BATCH, T.LongType())])


def add_batch_counts(batch: DataFrame, batch_id: int, table: str) -> None:
    """Store one batch's counts; storing it again replaces them."""
    counts = weekly_downloads(batch).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    (
        counts.repartitionByRange(WEEK, "package_name").sortWithinPartitions(WEEK, BATCH, "package_name")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(WEEK, BATCH).parquet(table)
    )


def read_streamed_counts(spark: SparkSession, table: str) -> DataFrame:
    """Downloads per package and week over all batches stored so far."""
    if not files.exists(spark, table):
        return spark.createDataFrame([], schemas.WEEKLY_COUNTS)
    return spark.read.schema(TABLE).parquet(table).groupBy("package_name", WEEK).agg(
        F.sum("downloads").alias("downloads")
    )


def compact_counts(spark: SparkSession, table: str, target: str, last_batch: int) -> None:
    """Write a stopped stream's totals to a new table, as one batch.

    A stream of many small batches leaves many small files; restart it on
    ``target`` with the same progress folder.
    """
    totals = read_streamed_counts(spark, table).withColumn(BATCH, F.lit(last_batch).cast("bigint"))
    totals.repartitionByRange(WEEK, "package_name").sortWithinPartitions(WEEK, BATCH, "package_name").write \
        .mode("errorifexists").partitionBy(WEEK, BATCH).parquet(target)


def start_weekly_downloads(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the counting stream over the Parquet files arriving in ``source``."""
    use_utc(spark)
    rows = files.stream(spark, source, schemas.DOWNLOAD_EVENTS, max_files_per_trigger)
    events = rows.select("timestamp", "project")
    writer = (
        events.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_batch_counts(batch, batch_id, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
