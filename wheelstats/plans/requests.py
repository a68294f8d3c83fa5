"""Jobs over the request logs: page requests, package edits and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wheelstats import schemas
from wheelstats.operators import requests as req
from wheelstats.operators import search
from wheelstats.plans import base
from wheelstats.session import new_run_dir
from wheelstats.sources import sinks


def _log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A request log whose rows are numbered at the scan, so that repeated rows stay apart."""
    return req.with_row_id(base.table(spark, data_dir, name))


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages, range, flag and error decoded from each logged page URL."""
    return req.decode_requests(_log(spark, data_dir, "page_requests"))


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shareable URL of each decoded request state."""
    return req.encode_requests(decode_requests(spark, data_dir))


def usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usage event per package entry of each decoded request."""
    return req.usage_events(_log(spark, data_dir, "page_requests"))


def package_requested_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Usage events of the graph requests, written as JSON lines.

    Returns the flat events read back from the written files.
    """
    events = req.package_requested_events(_log(spark, data_dir, "page_requests"))
    out = path or new_run_dir(spark, "usage_events")
    sinks.write_json_lines(req.nest_properties(events), out)
    stored = spark.read.schema(schemas.USAGE_EVENT).json(out)
    return stored.select("event", "distinct_id", "properties.*")


def write_usage_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the graph requests' usage events as JSON lines and read them back."""
    events = req.package_requested_events(_log(spark, data_dir, "page_requests"))
    out = path or new_run_dir(spark, "usage_events")
    sinks.write_json_lines(req.nest_properties(events), out)
    return spark.read.schema(schemas.USAGE_EVENT).json(out)


def compare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged chart request's series under its own clock."""
    return req.compare_requests(
        _log(spark, data_dir, "page_requests"), base.table(spark, data_dir, "served_downloads")
    )


def compare_batch(spark: SparkSession, data_dir: str, as_of: str = "2024-09-04T00:00:00") -> DataFrame:
    """Every valid logged request's comparison at one shared clock."""
    return req.compare_batch(
        _log(spark, data_dir, "page_requests"),
        base.table(spark, data_dir, "served_downloads"),
        as_of,
    )


def check_packages_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each typed package name is in the serving catalogue."""
    return req.check_packages_exist(
        _log(spark, data_dir, "package_edits"), base.table(spark, data_dir, "served_packages")
    )


def validate_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each add or check edit: bad_request, duplicate, not_found or accepted."""
    return req.validate_additions(
        _log(spark, data_dir, "package_edits"), base.table(spark, data_dir, "served_packages")
    )


def apply_selection_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected-package lists after accepted adds and valid removes."""
    return req.apply_selection_edits(
        _log(spark, data_dir, "package_edits"), base.table(spark, data_dir, "served_packages")
    )


def package_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edit's outcome, the list state afterwards and its shareable URL."""
    return req.package_list_edits(
        _log(spark, data_dir, "package_edits"), base.table(spark, data_dir, "served_packages")
    )


def search_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` serving-catalogue names for each logged search."""
    return search.search_requests(
        _log(spark, data_dir, "search_terms"), base.table(spark, data_dir, "served_packages"), k
    )


def search_packages(spark: SparkSession, data_dir: str, prefix: str, k: int = 10,
                    literal: bool = False) -> DataFrame:
    """The first ``k`` serving-catalogue names starting with ``prefix``."""
    return search.search_packages(base.table(spark, data_dir, "served_packages"), prefix, k, literal)
