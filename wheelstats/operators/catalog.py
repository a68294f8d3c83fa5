"""The package catalogue: one row per package from the upload metadata.

Each step is a grouped aggregation rather than a ranking window.  It
combines rows map-side before the shuffle, so a package with a huge
number of uploads costs no more than its number of versions, and no task ever
has to hold a whole package's rows.

Ordering rules:

* per (package, version) the kept file is the one with the greatest upload
  time, ties broken by the greatest file name; null times and null names rank
  last;
* per package the latest release is the kept row with the greatest upload
  time (null last), ties broken by the greatest version;
* the first upload is the smallest kept upload time, and null if any kept
  row has a null time.

Spark orders a null struct field below any value, so ``max`` over a struct
whose leading fields are the ordering keys implements "greatest, null last".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelstats import schemas

_STAGED = list(schemas.STAGED_DISTRIBUTION_NAMES.values())


def dedupe_versions(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep the most recently uploaded file of each (package, version).

    ``columns`` limits the carried columns (the catalogue needs only a few);
    by default all staged columns are kept, unchanged and in order.
    """
    keep = columns or _STAGED
    carried = [c for c in keep if c not in ("package_name", "package_version")]
    best = F.max(
        F.struct(
            F.col("package_uploaded_at").alias("_ts"),
            F.col("package_filename").alias("_file"),
            F.struct(*carried).alias("_row"),
        )
    ).alias("_best")
    out = staged.groupBy("package_name", "package_version").agg(best)
    return out.select(
        *[
            F.col(c) if c in ("package_name", "package_version") else F.col(f"_best._row.{c}").alias(c)
            for c in keep
        ]
    )


# Columns the catalogue needs from the staged upload metadata.
CATALOG_INPUT = [
    "package_name",
    "package_version",
    "package_summary",
    "package_home_page",
    "package_download_url",
    "package_uploaded_at",
    "package_filename",
]


def latest_release(versions: DataFrame) -> DataFrame:
    """Version, summary and links of each package's last upload by time."""
    return package_releases(versions).select(
        "package_name",
        "latest_package_version",
        "package_summary",
        "package_home_page",
        "package_download_url",
        "package_uploaded_at",
    )


def first_release(versions: DataFrame) -> DataFrame:
    """Upload time of each package's earliest kept version row."""
    return package_releases(versions).select("package_name", "first_package_uploaded_at")


def package_releases(versions: DataFrame) -> DataFrame:
    """Latest release and first upload of every named package, in one grouping.

    ``versions`` holds the kept file of each (package, version), with at
    least the ``CATALOG_INPUT`` columns.
    """
    ts = F.col("package_uploaded_at")
    latest = F.max(
        F.struct(
            ts.alias("_ts"),
            F.col("package_version").alias("latest_package_version"),
            F.col("package_summary"),
            F.col("package_home_page"),
            F.col("package_download_url"),
        )
    )
    first = F.when(F.bool_or(ts.isNull()), F.lit(None)).otherwise(F.min(ts))
    agg = (
        versions.where(F.col("package_name").isNotNull())
        .groupBy("package_name")
        .agg(latest.alias("_latest"), first.alias("_first"))
    )
    return agg.select(
        "package_name",
        F.col("_latest.latest_package_version").alias("latest_package_version"),
        F.col("_latest.package_summary").alias("package_summary"),
        F.col("_latest.package_home_page").alias("package_home_page"),
        F.col("_latest.package_download_url").alias("package_download_url"),
        F.date_trunc("second", F.col("_latest._ts")).alias("package_uploaded_at"),
        F.date_trunc("second", F.col("_first")).alias("first_package_uploaded_at"),
    )


def package_catalog(staged: DataFrame) -> DataFrame:
    """One row per package name: latest release joined to its first upload.

    Both sides come from the same per-package aggregation, so the join of
    latest and first release is a single grouped pass with no extra shuffle.
    Null names drop out.
    """
    versions = dedupe_versions(staged, CATALOG_INPUT)
    return package_releases(versions).select(*schemas.CATALOG_COLUMNS)


def catalog_month(catalog: DataFrame) -> DataFrame:
    """Add the partition column: first day of the month of the latest upload."""
    return catalog.withColumn(
        "uploaded_month", F.trunc(F.to_date("package_uploaded_at"), "month")
    )
