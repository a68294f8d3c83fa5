"""The package catalogue kept current from a stream of upload metadata.

Two tables only ever grow: the kept file of every (package, version) of each
batch, and the catalogue rows of the packages each batch changed, worked out
over all uploads seen so far.  A package's current row is that of the latest
batch.  Every batch has folders of its own, so one that was stopped while it
wrote is written again whole and nothing older is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wheelstats import schemas
from wheelstats.operators.catalog import CATALOG_INPUT, dedupe_versions, package_releases
from wheelstats.operators.staging import stage_distributions
from wheelstats.session import use_utc
from wheelstats.sources import files

BATCH = "batch"


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows of all batches up to ``batch_id``."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    return rows.parquet(path).where(F.col(BATCH) <= batch_id)


def merge_uploads(batch: DataFrame, batch_id: int, state_path: str, catalog_path: str) -> None:
    """Store one batch's uploads, then the catalogue rows of its packages."""
    spark = batch.sparkSession
    fresh = dedupe_versions(stage_distributions(batch), CATALOG_INPUT)
    fresh.write.mode("overwrite").parquet(f"{state_path}/{BATCH}={batch_id}")
    seen = _earlier(spark, state_path, fresh.schema, batch_id)
    names = seen.where(F.col(BATCH) == batch_id).select(F.col("package_name").alias("_name")).distinct()
    touched = seen.join(names, F.col("package_name").eqNullSafe(F.col("_name")), "left_semi")
    catalog = package_releases(dedupe_versions(touched, CATALOG_INPUT)).select(*schemas.CATALOG_COLUMNS)
    catalog.write.mode("overwrite").parquet(f"{catalog_path}/{BATCH}={batch_id}")


def _catalog_schema() -> T.StructType:
    served = [f for f in schemas.SERVING_CATALOG.fields if f.name != "synced_at"]
    return T.StructType([*served, T.StructField("first_package_uploaded_at", T.TimestampType())])


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The streamed catalogue: each package's row of the latest batch that changed it."""
    if not files.exists(spark, catalog_path):
        return spark.createDataFrame([], _catalog_schema()).select(*schemas.CATALOG_COLUMNS)
    rows = _earlier(spark, catalog_path, _catalog_schema(), 2**62)
    latest = rows.groupBy("package_name").agg(F.max_by(F.struct(*schemas.CATALOG_COLUMNS), BATCH).alias("row"))
    return latest.select("row.*")


def start_package_catalog(spark: SparkSession, source: str, state_path: str, catalog_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the catalogue stream over the Parquet files arriving in ``source``."""
    use_utc(spark)
    rows = files.stream(spark, source, schemas.DISTRIBUTIONS, max_files_per_trigger)
    return (
        rows.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_uploads(batch, batch_id, state_path, catalog_path))
        .trigger(availableNow=True)
        .start()
    )
