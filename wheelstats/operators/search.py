"""Prefix search over the serving catalogue.

A typed prefix is normalised (stripped, lower case) and matched with
case-sensitive ``LIKE prefix%``: ``_`` matches one character and ``%`` any
run, unless ``literal``; a backslash is always literal.  A blank prefix
finds nothing.  Results are the first ``k`` names in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelstats.functions.text import like_prefix, literal_head, normalize_name
from wheelstats.session import keep_rows


def search_packages(catalog: DataFrame, prefix: str, k: int = 10,
                    literal: bool = False) -> DataFrame:
    """The first ``k`` catalogue names starting with a prefix, with summaries."""
    typed = normalize_name(F.lit(prefix))
    return (
        catalog.select("package_name", "package_summary")
        .where((typed != F.lit("")) & F.like(F.col("package_name"), like_prefix(typed, literal)))
        .orderBy("package_name")
        .limit(k)
    )


def search_requests(searches: DataFrame, catalog: DataFrame, k: int = 10,
                    literal: bool = False, parts: int = 16) -> DataFrame:
    """The first ``k`` matching names of every logged search.

    Searches are reduced to their distinct normalised prefixes first, so a
    prefix typed by many users is matched once.  Candidates come from an
    equi-join on the whole literal start of the prefix, and the exact pattern
    filters them.  The catalogue is dealt into ``parts`` by name: each part
    gives its first ``k`` names, the first ``k`` of these are the result.  So
    the names that a short or wildcard prefix meets are spread over tasks.
    """
    typed = keep_rows(
        searches.select("search_id", normalize_name("term").alias("prefix")),
        F.col("prefix") != F.lit(""),
    )
    head = F.col("prefix") if literal else literal_head("prefix")
    prefixes = typed.select("prefix").distinct().select(
        "prefix",
        like_prefix("prefix", literal).alias("pattern"),
        head.alias("start"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    names = catalog.select("package_name").where(F.col("package_name").isNotNull()).distinct()
    starts = names.select(
        "package_name",
        F.pmod(F.xxhash64("package_name"), F.lit(parts)).cast("int").alias("part"),
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.length("package_name")), lambda n: F.left(F.col("package_name"), n)
            )
        ).alias("start"),
    )
    found = prefixes.join(starts, ["start", "part"]).where(F.expr("package_name like pattern"))
    for group in (["prefix", "part"], ["prefix"]):
        first = F.row_number().over(Window.partitionBy(*group).orderBy("package_name"))
        found = found.withColumn("_rank", first).where(F.col("_rank") <= k)
    matches = found.select("prefix", "package_name").join(
        catalog.select("package_name", "package_summary"), "package_name"
    )
    return typed.join(matches, "prefix").select("search_id", "package_name", "package_summary")
