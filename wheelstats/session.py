"""Session settings and shared working folders.

Jobs need a UTC session, because weeks start on Monday 00:00 UTC.  Jobs that
write intermediate or output tables put them under the shared folder the
cluster names in ``spark.checkpoint.dir``, or in the warehouse if it names none.
"""

from __future__ import annotations

import logging
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("wheelstats")


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session evaluate dates and timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate data that driver and executors share.

    This is the session's checkpoint folder (``spark.checkpoint.dir``); where
    none is set, a folder inside the session's warehouse, which is shared too,
    becomes it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared folder.

    What later steps read there survives lost executors. Spark removes the
    files once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the shared root that no earlier run used."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def timed(step: str, spark: SparkSession | None = None):
    """Log the elapsed time of a job step and label its Spark jobs."""
    if spark is not None:
        spark.sparkContext.setJobDescription(step)
    started = time.perf_counter()
    try:
        yield
    finally:
        log.info("%s took %.2f s", step, time.perf_counter() - started)
        if spark is not None:
            spark.sparkContext.setJobDescription(None)


def keep_rows(df, condition):
    """Keep the rows of ``df`` meeting ``condition`` on expensive derived columns.

    An ordinary filter is pushed below the projections that compute its
    columns, with their expressions copied into the predicate, so costly
    array expressions (URL decoding) would run once for the filter and again
    for the projection.  Selecting each row through a zero-or-one element
    explode keeps the test above the projection that computes it.
    """
    from pyspark.sql import functions as F

    cols = df.columns
    kept = df.select(F.explode(F.when(condition, F.array(F.struct(*cols)))).alias("_kept"))
    return kept.select(*[F.col("_kept").getField(c).alias(c) for c in cols])
