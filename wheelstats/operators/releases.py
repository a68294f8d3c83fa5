"""Reports on releases: outdated downloads, and releases out of version order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelstats.functions.dates import week_start
from wheelstats.functions.versions import accepts, reversed_key, version_clauses, version_key, version_parts
from wheelstats.operators.catalog import latest_release


def stale_version_downloads(events: DataFrame, distributions: DataFrame) -> DataFrame:
    """Per package and week, the share of downloads that take an already replaced release.

    A release is replaced at the moment when its package gets the next later one,
    so that moment is worked out once for each release, and each event compares
    its time with it. Events meet the releases by file name; the few popular
    files are split between tasks by Spark's handling of skewed joins, and
    counts are combined before they are shuffled.
    """
    files = distributions.where(F.col("name").isNotNull()).select(
        F.lower("name").alias("package_name"), "version", "filename", F.unix_micros("upload_time").alias("_at")
    )
    releases = files.groupBy("package_name", "version").agg(F.min("_at").alias("_at")).where(F.col("_at").isNotNull())
    later = Window.partitionBy("package_name").orderBy("_at").rangeBetween(1, Window.unboundedFollowing)
    releases = releases.select("package_name", "version", F.min("_at").over(later).alias("_replaced_at"))
    owners = files.select("filename", "package_name", "version").dropDuplicates(["filename"])
    owners = owners.join(releases, ["package_name", "version"]).select("filename", "package_name", "_replaced_at")
    loaded = events.select("timestamp", F.col("file.filename").alias("filename")).join(owners, "filename")
    outdated = F.count_if(F.col("_replaced_at") <= F.unix_micros("timestamp"))
    counted = loaded.groupBy("package_name", week_start("timestamp").alias("week")).agg(
        F.count("*").alias("downloads"), outdated.alias("outdated_downloads")
    )
    return counted.withColumn("outdated_share", F.col("outdated_downloads") / F.col("downloads"))


def release_order_mismatch(versions: DataFrame) -> DataFrame:
    """Releases uploaded after a higher version, and whether the catalogue shows them as the latest.

    ``versions`` holds the kept file of each (package, version). Releases without
    a name, a time or a valid version don't take part. Every package's releases
    are few, so they are compared in one window.
    """
    kept = versions.where(F.col("package_name").isNotNull() & F.col("package_uploaded_at").isNotNull())
    kept = kept.select(
        "package_name",
        F.col("package_version").alias("version"),
        F.col("package_uploaded_at").alias("released_at"),
        version_key("package_version").alias("_key"),
    ).where(F.col("_key").isNotNull())
    at = F.unix_micros("released_at")
    earlier = Window.partitionBy("package_name").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    # Highest version first, of equal ones the first spelling.
    highest = F.min(F.struct(reversed_key("_key").alias("key"), "version")).over(earlier)
    found = kept.withColumn("_highest", highest).where(F.col("_highest.key") < reversed_key("_key"))
    latest = latest_release(versions).select("package_name", F.col("latest_package_version").alias("_latest"))
    return found.join(latest, "package_name").select(
        "package_name",
        "version",
        "released_at",
        F.col("_highest.version").alias("highest_earlier_version"),
        F.col("version").eqNullSafe(F.col("_latest")).alias("shown_as_latest"),
    )


def unsupported_python_downloads(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Per package and week, the share of downloads from Python versions that its latest release doesn't accept.

    ``versions`` holds the kept file of each (package, version), with
    ``package_requires_python``. Downloads without a valid Python version don't
    count in the share. Events are counted per version before they meet the
    releases, so a popular package is as cheap as any other, and each
    requirement and each Python version is taken apart once.
    """
    latest = F.max(F.struct("package_uploaded_at", "package_version", "package_requires_python"))
    required = versions.where(F.col("package_name").isNotNull()).groupBy("package_name").agg(latest.alias("_latest"))
    required = required.select("package_name", version_clauses("_latest.package_requires_python").alias("_clauses"))
    loads = events.groupBy(
        F.col("project").alias("package_name"), week_start("timestamp").alias("week"), F.col("details.python").alias("_python")
    ).agg(F.count("*").alias("_downloads"))
    pythons = events.select(F.col("details.python").alias("_python")).distinct().withColumn("_version", version_parts("_python"))
    judged = loads.join(required, "package_name").join(pythons, "_python", "left").select(
        "package_name",
        "week",
        "_downloads",
        F.when(F.col("_version").isNotNull(), F.col("_downloads")).otherwise(0).alias("_known"),
        F.when(F.col("_version").isNotNull() & ~accepts("_clauses", "_version"), F.col("_downloads")).otherwise(0).alias("_refused"),
    )
    counted = judged.groupBy("package_name", "week").agg(
        F.sum("_downloads").alias("downloads"),
        F.sum("_known").alias("known_downloads"),
        F.sum("_refused").alias("unsupported_downloads"),
    )
    share = F.when(F.col("known_downloads") > 0, F.col("unsupported_downloads") / F.col("known_downloads"))
    return counted.withColumn("unsupported_share", share)
