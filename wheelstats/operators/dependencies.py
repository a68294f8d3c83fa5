"""Which packages depend on which, and how important that makes each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelstats.session import stored

#: Share of a package's rank that it passes on to what it needs.
PASSED = 0.85


def compared_name(name: Column | str) -> Column:
    """A name as package indexes compare it: lower case, runs of ``-``, ``_`` and ``.`` as one ``-``."""
    return F.lower(F.regexp_replace(name, r"[-_.]+", "-"))


def needed_packages(requirements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All packages (``package_name``), and a row for each that another ``package_name`` ``needs``.

    The latest metadata of a package counts. Optional requirements, names
    without metadata, a package itself and entries without a name are left out.
    """
    latest = (
        requirements.where(F.col("package_name").isNotNull())
        .groupBy(compared_name("package_name").alias("package_name"))
        .agg(F.max(F.struct("released_at", "release_id", "requires_dist")).alias("latest"))
    )
    latest = stored(latest.select("package_name", "latest.requires_dist"))
    packages = latest.select("package_name")
    entries = latest.select("package_name", F.explode("requires_dist").alias("entry"))
    entries = entries.where(~F.col("entry").rlike(r"(?s)^[^;]*;.*extra"))
    name = F.regexp_extract("entry", r"^\s*([A-Za-z0-9._-]+)", 1)
    named = entries.where(name != "").select("package_name", compared_name(name).alias("needs")).distinct()
    known = packages.select(F.col("package_name").alias("needs"))
    return packages, named.where(F.col("needs") != F.col("package_name")).join(known, "needs", "left_semi")


def dependency_rank(requirements: DataFrame, error: float = 1e-12, steps: int = 5) -> DataFrame:
    """Each package's number of dependents, and its rank by who depends on it, directly and through others.

    A package passes 85 % of its rank in equal parts to the packages it needs;
    what is left, and the whole of packages that need none, is spread evenly. So
    ranks are in proportion to what arrives if every package sends out 1: amounts
    travel along the links until less than ``error`` of all is still under way.
    Only packages that something arrives at take part in the next step. The
    amounts are stored after every few ``steps``.
    """
    packages, links = needed_packages(requirements)
    parts = links.groupBy("package_name").agg(F.count("*").alias("_n"))
    links = stored(links.join(parts, "package_name").select("package_name", "needs", (PASSED / F.col("_n")).alias("part")))
    count = packages.count()
    moving = packages.select("package_name", F.lit(1.0).alias("amount"))
    arrived = [moving]
    while True:
        step = []
        for _ in range(steps):
            moving = moving.join(links, "package_name").groupBy(F.col("needs").alias("package_name"))
            moving = moving.agg(F.sum(F.col("amount") * F.col("part")).alias("amount"))
            step.append(moving.withColumn("step", F.lit(len(step))))
        every = step[0]
        for one in step[1:]:
            every = every.unionByName(one)
        every = stored(every)
        arrived.append(every.select("package_name", "amount"))
        moving = every.where(F.col("step") == steps - 1).select("package_name", "amount")
        if (moving.agg(F.sum("amount")).first()[0] or 0) <= error * count:
            break
    total = arrived[0]
    for one in arrived[1:]:
        total = total.unionByName(one)
    total = stored(total.groupBy("package_name").agg(F.sum("amount").alias("amount")))
    dependents = links.groupBy(F.col("needs").alias("package_name")).agg(F.count("*").alias("dependents"))
    return total.join(dependents, "package_name", "left").select(
        "package_name",
        F.coalesce("dependents", F.lit(0)).alias("dependents"),
        (F.col("amount") / total.agg(F.sum("amount")).scalar()).alias("rank"),
    )
