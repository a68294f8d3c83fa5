"""Chart state carried in a page URL's query string.

Decoding follows HTML form rules: the query is the text after the first
``?``, items are split on ``&`` and each at its first ``=``; items without
``=`` or with an empty raw value are dropped; ``+`` is a space and
percent-escapes decode as UTF-8, while a ``%`` that does not start a valid
escape stays literal.  Encoding is the inverse: letters, digits and ``_.-~``
are kept, a space becomes ``+`` and every other UTF-8 byte ``%XX``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelstats.functions.dates import DEFAULT_TIME_RANGE, TIME_RANGES
from wheelstats.functions.text import normalize_name

ERROR_TIME_RANGE = "invalid_time_range"
ERROR_SHOW_PERCENTAGE = "invalid_show_percentage"


def form_decode(c: Column) -> Column:
    """Decode one form-encoded key or value; bad escapes stay literal."""
    escaped = F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), F.replace(c, F.lit("+"), F.lit(" ")))


def form_encode(c: Column) -> Column:
    """Form-encode a value, keeping ``~`` and escaping ``*``."""
    enc = F.url_encode(c)
    return F.replace(F.replace(enc, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def query_items(url: Column | str) -> Column:
    """ARRAY<STRUCT<key, value>> of the decoded non-empty query items, in order."""
    u = F.col(url) if isinstance(url, str) else url
    query = F.when(
        F.instr(u, "?") > 0, F.substr(u, F.instr(u, "?") + F.lit(1))
    ).otherwise(F.lit(""))
    items = F.filter(F.split(query, "&"), lambda s: F.instr(s, "=") > 0)
    pairs = F.transform(
        items,
        lambda s: F.struct(
            F.substring_index(s, "=", 1).alias("k"),
            F.substr(s, F.instr(s, "=") + F.lit(1)).alias("v"),
        ),
    )
    pairs = F.filter(pairs, lambda p: p["v"] != F.lit(""))
    return F.transform(
        pairs,
        lambda p: F.struct(form_decode(p["k"]).alias("key"), form_decode(p["v"]).alias("value")),
    )


def _values(items: Column, key: str) -> Column:
    return F.transform(F.filter(items, lambda p: p["key"] == F.lit(key)), lambda p: p["value"])


def _state_parts(items: Column) -> tuple[Column, Column, Column]:
    packages = F.transform(_values(items, "packages"), normalize_name)
    time_range = F.coalesce(F.get(_values(items, "time_range"), 0), F.lit(DEFAULT_TIME_RANGE))
    show = F.get(_values(items, "show_percentage"), 0)
    return packages, time_range, show


def _state(packages: Column, time_range: Column, show: Column) -> Column:
    error = (
        F.when(~time_range.isin(*TIME_RANGES), F.lit(ERROR_TIME_RANGE))
        .when(show.isNotNull() & (show != F.lit("on")), F.lit(ERROR_SHOW_PERCENTAGE))
    )
    return F.struct(
        F.when(error.isNull(), packages)
        .otherwise(F.array().cast("array<string>"))
        .alias("packages"),
        F.when(error.isNull(), time_range).otherwise(F.lit(DEFAULT_TIME_RANGE)).alias("time_range"),
        F.when(error.isNull(), show).alias("show_percentage"),
        error.alias("error"),
    )


def decode_state(url: Column | str) -> Column:
    """STRUCT<packages, time_range, show_percentage, error> decoded from a URL.

    ``packages`` keeps order and repeats, each entry stripped and lower-cased.
    ``time_range`` is the first value (default ``3months``) and
    ``show_percentage`` the first value or null.  An invalid range or flag
    gives the default state with an error code, the range checked first.
    A single column expression; ``with_state`` computes the same struct on a
    DataFrame in stages, evaluating each part once per row.
    """
    return _state(*_state_parts(query_items(url)))


def with_state(df: DataFrame, url: str, name: str = "_s") -> DataFrame:
    """Add the decoded state of column ``url`` as struct column ``name``.

    The query items, the raw values and the final struct are separate
    projections, so each expensive array expression runs once per row.
    """
    staged = df.withColumn("_items", query_items(url))
    packages, time_range, show = _state_parts(F.col("_items"))
    staged = staged.withColumns({"_pk": packages, "_tr": time_range, "_sp": show}).drop("_items")
    return staged.withColumn(name, _state(F.col("_pk"), F.col("_tr"), F.col("_sp"))).drop("_pk", "_tr", "_sp")


def encode_state(packages: Column | str, time_range: Column | str, show: Column | str) -> Column:
    """Shareable URL of a chart state: ``/`` when no packages are selected."""
    pk = F.col(packages) if isinstance(packages, str) else packages
    tr = F.col(time_range) if isinstance(time_range, str) else time_range
    sp = F.col(show) if isinstance(show, str) else show
    items = F.concat(
        F.transform(pk, lambda p: F.concat(F.lit("packages="), form_encode(p))),
        F.array(F.concat(F.lit("time_range="), form_encode(tr))),
        F.when(sp.isNotNull(), F.array(F.concat(F.lit("show_percentage="), form_encode(sp))))
        .otherwise(F.array().cast("array<string>")),
    )
    return F.when(F.size(pk) == 0, F.lit("/")).otherwise(
        F.concat(F.lit("?"), F.array_join(items, "&"))
    )
