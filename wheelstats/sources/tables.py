"""Readers that apply the declared schemas.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Every reader passes an explicit schema, so no job depends on schema inference
and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wheelstats import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables of a data folder with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def scan_downloads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw download events, nested records included."""
    return spark.read.format(fmt).schema(schemas.DOWNLOAD_EVENTS).load(path)


def scan_distributions(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Raw upload metadata: the 39 declared columns in declared order."""
    return spark.read.format(fmt).schema(schemas.DISTRIBUTIONS).load(path)


def downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw download events of a data folder."""
    return scan_downloads(spark, table_path(data_dir, "download_events"))


def distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw upload metadata of a data folder."""
    return scan_distributions(spark, table_path(data_dir, "distributions"))
