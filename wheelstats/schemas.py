"""Declared schemas of the raw sources and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

_NAME_VERSION = T.StructType([T.StructField("name", _S), T.StructField("version", _S)])

DOWNLOAD_EVENTS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("country_code", _S),
        T.StructField("url", _S),
        T.StructField("project", _S),
        T.StructField(
            "file",
            T.StructType(
                [
                    T.StructField("filename", _S),
                    T.StructField("project", _S),
                    T.StructField("version", _S),
                    T.StructField("type", _S),
                ]
            ),
        ),
        T.StructField(
            "details",
            T.StructType(
                [
                    T.StructField("installer", _NAME_VERSION),
                    T.StructField("python", _S),
                    T.StructField("implementation", _NAME_VERSION),
                    T.StructField("distro", _NAME_VERSION),
                    T.StructField(
                        "system",
                        T.StructType(
                            [T.StructField("name", _S), T.StructField("release", _S)]
                        ),
                    ),
                    T.StructField("cpu", _S),
                    T.StructField("openssl_version", _S),
                    T.StructField("setuptools_version", _S),
                    T.StructField("rustc_version", _S),
                    T.StructField("ci", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("tls_protocol", _S),
        T.StructField("tls_cipher", _S),
    ]
)

# The 39 upload metadata columns in their declared order; all are strings
# except the three typed ones listed in _DISTRIBUTION_TYPES.
DISTRIBUTION_COLUMNS = [
    "metadata_version", "name", "version", "summary", "description",
    "description_content_type", "author", "author_email", "maintainer",
    "maintainer_email", "license", "keywords", "classifiers", "platform",
    "home_page", "download_url", "requires_python", "requires", "provides",
    "obsoletes", "requires_dist", "provides_dist", "obsoletes_dist",
    "requires_external", "project_urls", "uploaded_via", "upload_time",
    "filename", "size", "path", "python_version", "packagetype",
    "comment_text", "has_signature", "md5_digest", "sha256_digest",
    "blake2_256_digest", "license_expression", "license_files",
]

_DISTRIBUTION_TYPES = {
    "upload_time": T.TimestampType(),
    "size": T.LongType(),
    "has_signature": T.BooleanType(),
}

DISTRIBUTIONS = T.StructType(
    [T.StructField(c, _DISTRIBUTION_TYPES.get(c, _S)) for c in DISTRIBUTION_COLUMNS]
)

# Staged column names: "package_" plus the raw name, except these four.
_STAGED_EXCEPTIONS = {
    "name": "package_name",
    "upload_time": "package_uploaded_at",
    "size": "package_size_bytes",
    "packagetype": "package_package_type",
}

STAGED_DISTRIBUTION_NAMES = {
    c: _STAGED_EXCEPTIONS.get(c, f"package_{c}") for c in DISTRIBUTION_COLUMNS
}

# Staged names of the download event columns.
STAGED_DOWNLOAD_NAMES = {
    "timestamp": "package_downloaded_at",
    "country_code": "package_download_country_code",
    "url": "package_download_url_path",
    "project": "package_name",
    "file": "package_download_file_details",
    "details": "package_download_details",
    "tls_protocol": "package_download_tls_protocol",
    "tls_cipher": "package_download_tls_cipher",
}

WEEKLY_COUNTS = T.StructType(
    [
        T.StructField("package_name", _S),
        T.StructField("package_downloaded_week", T.DateType()),
        T.StructField("downloads", T.LongType()),
    ]
)

CATALOG_COLUMNS = [
    "package_name",
    "latest_package_version",
    "package_summary",
    "package_home_page",
    "package_download_url",
    "package_uploaded_at",
    "first_package_uploaded_at",
]

SERVING_CATALOG_COLUMNS = CATALOG_COLUMNS[:-1] + ["synced_at"]

METRIC_COLUMNS = [
    "package_name",
    "package_downloaded_week",
    "downloads",
    "cumulative_downloads",
    "first_distribution_week",
    "weeks_since_first_distribution",
]

SERVING_METRIC_COLUMNS = METRIC_COLUMNS + ["synced_at"]

SERVING_CATALOG = T.StructType(
    [
        T.StructField("package_name", _S),
        T.StructField("latest_package_version", _S),
        T.StructField("package_summary", _S),
        T.StructField("package_home_page", _S),
        T.StructField("package_download_url", _S),
        T.StructField("package_uploaded_at", T.TimestampType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

SERVING_METRICS = T.StructType(
    [
        T.StructField("package_name", _S),
        T.StructField("package_downloaded_week", T.DateType()),
        T.StructField("downloads", T.LongType()),
        T.StructField("cumulative_downloads", T.LongType()),
        T.StructField("first_distribution_week", T.DateType()),
        T.StructField("weeks_since_first_distribution", T.LongType()),
        T.StructField("synced_at", T.TimestampType()),
    ]
)

PAGE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", _S),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("route", _S),
        T.StructField("current_url", _S),
        T.StructField("time_range", _S),
        T.StructField("show_percentage", _S),
        T.StructField("hx_trigger", _S),
    ]
)

SEARCH_TERMS = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("searched_at", T.TimestampType()),
        T.StructField("term", _S),
    ]
)

PACKAGE_EDITS = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("action", _S),
        T.StructField("package_name", _S),
        T.StructField("current_url", _S),
    ]
)

USAGE_PROPERTIES = T.StructType(
    [
        T.StructField("package", _S),
        T.StructField("packages", T.ArrayType(_S)),
        T.StructField("time_range", _S),
        T.StructField("show_percentage", T.BooleanType()),
        T.StructField("hx_trigger", _S),
        T.StructField("request_id", _S),
        T.StructField("source", _S),
    ]
)

USAGE_EVENT = T.StructType(
    [
        T.StructField("event", _S),
        T.StructField("distinct_id", _S),
        T.StructField("properties", USAGE_PROPERTIES),
    ]
)

RELEASE_REQUIREMENTS = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("package_name", _S),
        T.StructField("version", _S),
        T.StructField("released_at", T.TimestampType()),
        T.StructField("requires_dist", T.ArrayType(_S)),
    ]
)

TABLE_SCHEMAS = {
    "download_events": DOWNLOAD_EVENTS,
    "distributions": DISTRIBUTIONS,
    "page_requests": PAGE_REQUESTS,
    "search_terms": SEARCH_TERMS,
    "package_edits": PACKAGE_EDITS,
    "served_packages": SERVING_CATALOG,
    "served_downloads": SERVING_METRICS,
    "release_requirements": RELEASE_REQUIREMENTS,
}
