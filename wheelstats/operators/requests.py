"""Request logic run over tables of logged requests.

A page request carries the chart state in its URL; list edits carry a typed
package name and the page URL they were made on.  These operators decode the
state, apply explicit overrides and edits, answer comparisons for every
request, and derive usage events, all as column expressions and joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelstats.functions.dates import (
    ALL_TIME_FLOOR,
    TIME_RANGES,
    lookback_start,
    parse_instant,
    timestamp_lit,
    week_start,
)
from wheelstats.functions.text import normalize_name
from wheelstats.functions.urls import ERROR_SHOW_PERCENTAGE, ERROR_TIME_RANGE, encode_state, with_state
from wheelstats.operators.compare import axis_expr, measure_expr, share_expr
from wheelstats.session import keep_rows, stored

EVENT_NAME = "package_requested"
EVENT_DISTINCT_ID = "server"
EVENT_SOURCE = "server_htmx"


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode each logged page URL into packages, range, flag and error."""
    return with_state(requests, "current_url").select(
        "request_id",
        "requested_at",
        "current_url",
        "_s.packages",
        "_s.time_range",
        "_s.show_percentage",
        "_s.error",
    )


def encode_requests(decoded: DataFrame) -> DataFrame:
    """Shareable URL of every decoded state without an error."""
    return keep_rows(decoded, F.col("error").isNull()).select(
        "current_url",
        encode_state("packages", "time_range", "show_percentage").alias("push_url"),
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply a chart request's explicit parameters to its decoded URL state.

    A non-null ``time_range`` column overrides the URL's (an invalid value is
    an error).  On the ``graph`` route a non-null ``show_percentage`` column,
    or the ``show-percentage`` trigger, sets the flag to the column's value
    and a single selected package clears it; on ``embed`` only a non-null
    column overrides.  Adds ``_packages``, ``_range``, ``_flag`` and ``_error``
    (the state of an invalid request is an empty list and nulls).
    """
    decoded = with_state(requests, "current_url")
    state = F.col("_s")
    explicit_tr = F.col("time_range")
    explicit_sp = F.col("show_percentage")
    graph = F.col("route") == F.lit("graph")
    error = (
        F.when(explicit_tr.isNotNull() & ~explicit_tr.isin(*TIME_RANGES), F.lit(ERROR_TIME_RANGE))
        .when(explicit_sp.isNotNull() & (explicit_sp != F.lit("on")), F.lit(ERROR_SHOW_PERCENTAGE))
        .otherwise(state["error"])
    )
    time_range = F.coalesce(explicit_tr, state["time_range"])
    overridden = explicit_sp.isNotNull() | (
        graph & F.coalesce(F.col("hx_trigger") == F.lit("show-percentage"), F.lit(False))
    )
    flag = F.when(overridden, explicit_sp).otherwise(state["show_percentage"])
    flag = F.when(graph & (F.size(state["packages"]) == 1), F.lit(None)).otherwise(flag)
    with_error = decoded.withColumn("_error", error)
    return with_error.select(
        *requests.columns,
        F.when(F.col("_error").isNull(), state["packages"]).otherwise(F.array().cast("array<string>"))
        .alias("_packages"),
        F.when(F.col("_error").isNull(), time_range).alias("_range"),
        F.when(F.col("_error").isNull(), flag).alias("_flag"),
        "_error",
    )


ROW_ID = "_row"


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag each row so repeated rows stay separate after a fan-out.

    The id comes from the row's position in its input split, so it must be
    assigned straight after the scan, before any shuffle: a recomputed task
    then gives every row the same id again.
    """
    if ROW_ID in df.columns:
        return df
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def _series_for_requests(resolved: DataFrame, metrics: DataFrame, clock: Column,
                         floor: dt.date) -> DataFrame:
    """The series of every valid request: its packages' served weeks in its
    window, with each one's share of the week.

    Requests for the same packages and window share one series, which is
    worked out once and then joined to all of them.
    """
    series_key = ["_set", "_start", "_end"]
    wanted = stored(
        keep_rows(
            resolved.select(
                "request_id",
                "requested_at",
                "_range",
                "_flag",
                F.coalesce(week_start(lookback_start("_range", clock, floor)), F.lit(floor)).alias("_start"),
                week_start(clock).alias("_end"),
                F.array_sort(F.array_distinct("_packages")).alias("_set"),
                "_error",
            ),
            F.col("_error").isNull(),
        )
    )
    served = metrics.select(
        F.col("package_name").alias("package"),
        F.col("package_downloaded_week").alias("week"),
        "downloads",
        "cumulative_downloads",
        "weeks_since_first_distribution",
    )
    each = wanted.select(series_key).distinct().withColumn("package", F.explode("_set"))
    inside = (F.col("week") >= F.col("_start")) & (F.col("week") < F.col("_end"))
    series = each.join(served, "package").where(inside)
    total = F.sum("downloads").over(Window.partitionBy(*series_key, "week"))
    series = series.withColumn("percentage_of_total_downloads", share_expr(F.col("downloads"), total))
    return wanted.join(series, series_key)


def compare_requests(requests: DataFrame, metrics: DataFrame,
                     floor: dt.date = ALL_TIME_FLOOR) -> DataFrame:
    """Each logged chart request's weekly series, under its own clock.

    ``measure`` and ``axis`` name the chart's y and x columns.
    """
    resolved = resolve_requests(with_row_id(requests))
    rows = _series_for_requests(resolved, metrics, F.col("requested_at"), floor)
    return rows.select(
        "request_id",
        "requested_at",
        F.col("_range").alias("time_range"),
        "package",
        "week",
        "downloads",
        "percentage_of_total_downloads",
        "cumulative_downloads",
        "weeks_since_first_distribution",
        measure_expr(F.col("_range"), F.coalesce(F.col("_flag") == "on", F.lit(False))).alias("measure"),
        axis_expr(F.col("_range")).alias("axis"),
    )


def compare_batch(requests: DataFrame, metrics: DataFrame, as_of,
                  floor: dt.date = ALL_TIME_FLOOR) -> DataFrame:
    """The comparison of every valid logged request at one shared clock."""
    resolved = resolve_requests(with_row_id(requests))
    clock = timestamp_lit(parse_instant(as_of))
    rows = _series_for_requests(resolved, metrics, clock, floor)
    return rows.select(
        "request_id",
        "requested_at",
        "package",
        "week",
        "downloads",
        "percentage_of_total_downloads",
        "cumulative_downloads",
        "weeks_since_first_distribution",
    )


def _events(df: DataFrame, packages: Column, time_range: Column, flag: Column,
            hx_trigger: Column, request_id: Column) -> DataFrame:
    """One usage event per non-blank entry of a request's sorted list."""
    entries = F.array_sort(F.filter(packages, lambda p: p != F.lit("")))
    rid = F.when(request_id.isNotNull() & (request_id != F.lit("")), request_id) \
        .otherwise(F.expr("uuid()"))
    prepared = df.select(
        entries.alias("_entries"),
        time_range.alias("_range"),
        F.coalesce(flag == F.lit("on"), F.lit(False)).alias("_flag"),
        hx_trigger.alias("_trigger"),
        rid.alias("_rid"),
    )
    return prepared.select(
        F.lit(EVENT_NAME).alias("event"),
        F.lit(EVENT_DISTINCT_ID).alias("distinct_id"),
        F.explode("_entries").alias("package"),
        F.col("_entries").alias("packages"),
        F.col("_range").alias("time_range"),
        F.col("_flag").alias("show_percentage"),
        F.col("_trigger").alias("hx_trigger"),
        F.col("_rid").alias("request_id"),
        F.lit(EVENT_SOURCE).alias("source"),
    )


PROPERTY_COLUMNS = ["package", "packages", "time_range", "show_percentage",
                    "hx_trigger", "request_id", "source"]


def nest_properties(flat: DataFrame) -> DataFrame:
    """Envelope form of usage events: event, distinct_id, properties."""
    return flat.select("event", "distinct_id", F.struct(*PROPERTY_COLUMNS).alias("properties"))


def usage_events(requests: DataFrame) -> DataFrame:
    """Events of every decoded request without an error, URL state only."""
    decoded = keep_rows(
        with_state(requests, "current_url").select("_s", "hx_trigger", "request_id"),
        F.col("_s.error").isNull(),
    )
    flat = _events(
        decoded,
        F.col("_s.packages"),
        F.col("_s.time_range"),
        F.col("_s.show_percentage"),
        F.col("hx_trigger"),
        F.col("request_id"),
    )
    return nest_properties(flat)


def package_requested_events(requests: DataFrame) -> DataFrame:
    """Events of the graph route's requests after explicit overrides."""
    graph = requests.where(F.col("route") == F.lit("graph"))
    resolved = keep_rows(resolve_requests(graph), F.col("_error").isNull())
    return _events(
        resolved,
        F.col("_packages"),
        F.col("_range"),
        F.col("_flag"),
        F.col("hx_trigger"),
        F.col("request_id"),
    )


def _flag_known(df: DataFrame, name: Column, catalog: DataFrame) -> DataFrame:
    """Add ``_found``: the name equals a catalogue name exactly."""
    known = catalog.select(F.col("package_name").alias("_known")).where(
        F.col("_known").isNotNull()
    ).distinct().withColumn("_hit", F.lit(True))
    tagged = df.withColumn("_name", name)
    joined = tagged.join(known, tagged["_name"] == known["_known"], "left")
    return joined.withColumn("_found", F.coalesce(F.col("_hit"), F.lit(False))).drop("_known", "_hit")


def check_packages_exist(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whether each typed name, normalised, is a served package name."""
    flagged = _flag_known(edits, normalize_name("package_name"), catalog)
    return flagged.select(
        "edit_id",
        F.col("_name").alias("name"),
        (F.col("_found") & (F.col("_name") != F.lit(""))).alias("found"),
    )


def _edit_state(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode each edit's page state and evaluate the edit's outcome."""
    base = with_state(edits, "current_url")
    flagged = _flag_known(base, normalize_name("package_name"), catalog)
    name = F.col("_name")
    action = F.col("action")
    packages = F.col("_s.packages")
    listed = F.array_contains(packages, name)
    found = F.col("_found") & (name != F.lit(""))
    status = (
        F.when(F.col("_s.error").isNotNull(), F.lit("bad_request"))
        .when(action == "remove", F.when(listed, F.lit("removed")).otherwise(F.lit("absent")))
        .when((action == "check") & (name == F.lit("")), F.lit("accepted"))
        .when(listed, F.lit("duplicate"))
        .when(~found, F.lit("not_found"))
        .otherwise(F.lit("accepted"))
    )
    position = F.array_position(packages, name)
    after = (
        F.when((action == "add") & (status == "accepted"), F.concat(packages, F.array(name)))
        .when(action == "remove", F.filter(packages, lambda x, i: i != position - F.lit(1)))
        .otherwise(packages)
    )
    changed = ((action == "add") & (status == "accepted")) | (action == "remove")
    show = F.when(changed & (F.size(after) == 1), F.lit(None)).otherwise(F.col("_s.show_percentage"))
    return flagged.select(
        "*",
        status.alias("_status"),
        after.alias("_after"),
        show.alias("_show"),
        changed.alias("_changed"),
    )


def validate_additions(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each add or check: bad_request, duplicate, not_found or accepted."""
    rows = _edit_state(edits.where(F.col("action").isin("add", "check")), catalog)
    return rows.select("edit_id", "action", F.col("_name").alias("name"), F.col("_status").alias("status"))


def apply_selection_edits(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Selected-package lists after accepted adds and valid removes."""
    rows = _edit_state(edits.where(F.col("action").isin("add", "remove")), catalog)
    kept = keep_rows(
        rows,
        ((F.col("action") == "add") & (F.col("_status") == "accepted"))
        | ((F.col("action") == "remove") & (F.col("_status") != "bad_request")),
    )
    return kept.select(
        "edit_id",
        F.col("_after").alias("packages"),
        F.col("_s.time_range").alias("time_range"),
        F.col("_show").alias("show_percentage"),
    )


def package_list_edits(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every edit's outcome, the state afterwards and its shareable URL."""
    rows = _edit_state(edits, catalog)
    bad = F.col("_status") == "bad_request"
    push = F.when(
        ~bad & F.col("_changed"), encode_state(F.col("_after"), F.col("_s.time_range"), F.col("_show"))
    )
    return rows.select(
        "edit_id",
        F.col("_status").alias("status"),
        F.when(~bad, F.col("_after")).alias("packages"),
        F.when(~bad, F.col("_s.time_range")).alias("time_range"),
        F.when(~bad, F.col("_show")).alias("show_percentage"),
        push.alias("push_url"),
    )
