"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wheelstats.operators.catalog import package_catalog
from wheelstats.operators.counts import weekly_downloads
from wheelstats.operators.metrics import weekly_metrics
from wheelstats.operators.staging import stage_distributions
from wheelstats.plans.metrics_table import read_metrics
from wheelstats.session import stored, use_utc
from wheelstats.sources import tables


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw download events of the data folder (session set to UTC)."""
    use_utc(spark)
    return tables.downloads(spark, data_dir)


def staged_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload metadata with staged names and lower-cased package names."""
    use_utc(spark)
    return stage_distributions(tables.distributions(spark, data_dir))


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts over all events."""
    return weekly_downloads(events(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The package catalogue computed from the raw upload metadata."""
    return package_catalog(staged_distributions(spark, data_dir))


def stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts over all events, materialised once in the shared folder.

    Weekly metrics read the counts twice (the per-package windows and the
    earliest week overall); materialising the small counts table means the
    large event table is scanned once.
    """
    return stored(counts(spark, data_dir))


def metrics(spark: SparkSession, data_dir: str, stored_table: str | None = None) -> DataFrame:
    """Weekly metrics over the whole history.

    With ``stored_table``, the finished metrics table there is read; otherwise
    they are computed from the raw tables.
    """
    if stored_table:
        use_utc(spark)
        return read_metrics(spark, stored_table)
    return weekly_metrics(stored_counts(spark, data_dir), catalog(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any known table of the data folder, with its declared schema."""
    use_utc(spark)
    return tables.read_table(spark, data_dir, name)
