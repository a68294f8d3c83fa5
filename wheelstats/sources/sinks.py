"""Table writers.

* The public export uses one folder per week and dynamic partition overwrite,
  so a run replaces exactly the weeks it writes and keeps all others.  Running
  it again after a failure rewrites the same partitions with the same rows.
* The serving catalogue is kept as immutable snapshots ``version=N``; a load
  writes the next version and readers take the newest version whose write
  committed, so a switch is all-or-nothing.
* Weekly counts and metrics are ``week_tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wheelstats.sources import files

def write_partitions(rows: DataFrame, path: str, partition: str, replace: str = "dynamic") -> None:
    """Write ``rows`` into one folder per value of ``partition``, in name order.

    Rows are dealt out by ranges of partition and package name, so a large
    partition is written by several tasks and its files still follow one
    another by name.  ``dynamic`` replaces the partitions that have rows,
    ``static`` the whole table.
    """
    (
        rows.repartitionByRange(partition, "package_name")
        .sortWithinPartitions(partition, "package_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", replace)
        .partitionBy(partition)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     merge_schema: bool = False) -> DataFrame:
    """Read a partitioned Parquet table; ``merge_schema`` unions file schemas."""
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Rewrite the catalogue, partitioned by month of latest upload and
    sorted by package name within each month's files."""
    write_partitions(catalog, path, "uploaded_month", "static")


# --- immutable snapshots -------------------------------------------------

def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in files.list_dirs(spark, root):
        if name.startswith("version=") and files.exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_snapshot(df: DataFrame, root: str, sort_by: str | None = None) -> int:
    """Write ``df`` as the next snapshot version of ``root``; return it."""
    spark = df.sparkSession
    existing = [int(n.split("=", 1)[1]) for n in files.list_dirs(spark, root)
                if n.startswith("version=")]
    version = (max(existing) + 1) if existing else 1
    out = df.sortWithinPartitions(sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(f"{root}/version={version}")
    return version


def has_snapshot(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds at least one committed snapshot."""
    return bool(_versions(spark, root))


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot of ``root`` (empty if there is none)."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/version={versions[-1]}")


# --- public export -------------------------------------------------------

EXPORT_PARTITION = "week"
MANIFEST = "manifest.parquet"


def write_export(rows: DataFrame, root: str) -> None:
    """Write export rows into ``week=YYYY-MM-DD`` folders, replacing only
    the weeks present; each week's files are ordered by package name."""
    write_partitions(rows, root, EXPORT_PARTITION)


def scan_published(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every exported week folder, with the path of the file holding each row.

    Only ``week=*`` folders are read, so the manifest kept in the same root
    is not mistaken for data.
    """
    if not any(n.startswith(f"{EXPORT_PARTITION}=") for n in files.list_dirs(spark, root)):
        return spark.createDataFrame([], schema).withColumn("file_path", F.lit(None).cast("string"))
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(f"{root}/{EXPORT_PARTITION}=*")
        .withColumn("file_path", F.col("_metadata.file_path"))
    )


def write_manifest(manifest: DataFrame, root: str) -> None:
    """Overwrite the manifest: one small file inside the export root."""
    manifest.orderBy("week").coalesce(1).write.mode("overwrite").parquet(f"{root}/{MANIFEST}")


def write_json_lines(events: DataFrame, path: str) -> None:
    """Write rows as JSON lines, writing null fields instead of omitting them."""
    events.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
