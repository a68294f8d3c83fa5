"""Tables stored by week, whose versions list where each week lies.

A load writes its weeks into a folder of its own and then adds one version: a
small list of the folder that holds each week's files. Readers use the newest
list, so all weeks of a load appear at once, a load stopped at any point changes
nothing, and the weeks that a load doesn't replace are not written again.

    <root>/load=<id>/<week column>=<date>/*.parquet
    <root>/_versions/<number>.json

Files that no list names any more stay, so that running readers of older
versions go on; delete whole ``load=`` folders that newer lists don't name.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wheelstats.session import stored
from wheelstats.sources import files

WEEK = "package_downloaded_week"
#: Rows that one task writes, about.
TASK_ROWS = 250_000


class Version(NamedTuple):
    """``weeks`` maps each week that has rows to its folder, ``beside`` names further
    tables written with this version, ``source`` the weeks of the table it was made from."""

    number: int = 0
    weeks: dict[str, str] = {}
    beside: dict[str, str] = {}
    source: dict[str, str] = {}


def current(spark: SparkSession, root: str) -> Version:
    """The newest complete version of a table; one without weeks if there is none."""
    names = [name for name in files.list_files(spark, f"{root}/_versions") if name.endswith(".json")]
    for name in sorted(names, key=lambda name: -int(name.split(".")[0])):
        try:
            return Version(**json.loads(files.read_text(spark, f"{root}/_versions/{name}")))
        except ValueError:  # its writer was stopped
            continue
    return Version()


def _next_number(spark: SparkSession, root: str) -> int:
    names = files.list_files(spark, f"{root}/_versions")
    return max([int(name.split(".")[0]) for name in names if name.endswith(".json")], default=0) + 1


def read(spark: SparkSession, root: str, schema: T.StructType, partition: str = WEEK) -> DataFrame:
    """The rows of the newest version, with the columns of ``schema``."""
    weeks = current(spark, root).weeks
    if not weeks:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{folder}/{partition}={week}" for week, folder in weeks.items()]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(schema.names)


def replace(
    rows: DataFrame,
    root: str,
    replaced: Callable[[dt.date], bool],
    partition: str = WEEK,
    beside: dict[str, DataFrame] | None = None,
    source: dict[str, str] | None = None,
) -> Version:
    """Makes ``rows`` the whole content of the weeks for which ``replaced`` holds, in one new version.

    All rows must lie in such weeks, and weeks without rows end up empty. Rows
    are dealt out by ranges of week and package name, so a large week is written
    by several tasks and its files follow one another by name. Spark draws a sample
    of the rows for each range, so there are only as many ranges as the rows need.
    If two loads finish at the same time, the second fails and changes nothing.
    """
    spark = rows.sparkSession
    before, number = current(spark, root), _next_number(spark, root)
    load = f"load={uuid.uuid4().hex}"
    rows = stored(rows)
    ranges = rows.count() // TASK_ROWS + 1
    ordered = rows.repartitionByRange(ranges, partition, "package_name").sortWithinPartitions(partition, "package_name")
    ordered.write.partitionBy(partition).parquet(f"{root}/{load}")
    written = [name.split("=", 1)[1] for name in files.list_dirs(spark, f"{root}/{load}")]
    strays = [week for week in written if not replaced(dt.date.fromisoformat(week))]
    if strays:
        raise ValueError(f"rows lie outside the weeks to replace: {strays[:3]}")
    weeks = {week: folder for week, folder in before.weeks.items() if not replaced(dt.date.fromisoformat(week))}
    for name, table in (beside or {}).items():
        table.write.parquet(f"{root}/{load}/_{name}")
    tables = {name: f"{load}/_{name}" for name in beside or {}}
    version = Version(number, weeks | dict.fromkeys(written, load), tables, source or {})
    files.create_text(spark, f"{root}/_versions/{number}.json", json.dumps(version._asdict()))
    return version


def overwrite_weeks(rows: DataFrame, root: str, weeks, partition: str = WEEK) -> None:
    """Replace the listed weeks with those of ``rows``; rows of other weeks don't count, and an empty list changes nothing."""
    weeks = set(weeks)
    if weeks:
        replace(rows.where(F.col(partition).isin(weeks)), root, weeks.__contains__, partition)
