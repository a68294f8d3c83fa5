"""Data tests and load contracts.

The row-returning checks give the violating rows, so an empty result passes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelstats.functions.dates import parse_instant, timestamp_lit


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in any of the columns."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in more than one row, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column combinations (nulls grouped) occurring in more than one row."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_range(df: DataFrame, column: str, minimum, inclusive: bool = False) -> DataFrame:
    """Rows whose non-null value is not above ``minimum`` (or at least it)."""
    c = F.col(column)
    ok = c >= F.lit(minimum) if inclusive else c > F.lit(minimum)
    return df.where(c.isNotNull() & ~ok)


def freshness(df: DataFrame, column: str, as_of, hours: float = 3.0) -> DataFrame:
    """One row: the newest recent time and whether it is stale.

    Only times at or after 00:00 UTC of the day before ``as_of`` count.
    Stale means no such time, or one older than ``as_of`` minus ``hours``.
    """
    now = parse_instant(as_of)
    since = dt.datetime.combine(now.date() - dt.timedelta(days=1), dt.time())
    limit = now - dt.timedelta(hours=hours)
    ts = F.col(column)
    newest = df.where(ts >= timestamp_lit(since)).agg(F.max(ts).alias("max_loaded_at"))
    return newest.select(
        "max_loaded_at",
        (F.col("max_loaded_at").isNull() | (F.col("max_loaded_at") < timestamp_lit(limit)))
        .alias("stale"),
    )


def contract_violations(df: DataFrame, keys: Sequence[str], required: Sequence[str]) -> DataFrame:
    """One row: rows breaking a not-null rule, and repeated key values."""
    nulls = check_not_null(df, required).agg(F.count(F.lit(1)).alias("null_violations"))
    dup_keys = check_unique_combination(df, keys).agg(F.count(F.lit(1)).alias("key_violations"))
    return nulls.select(
        "null_violations", dup_keys.select("key_violations").scalar().alias("key_violations")
    ).withColumn(
        "accepted", (F.col("null_violations") == 0) & (F.col("key_violations") == 0)
    )


class ContractViolation(ValueError):
    """A load broke its primary-key or not-null rules and was rejected."""


def enforce_contract(df: DataFrame, keys: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Return ``df`` if it keeps its rules; raise ``ContractViolation`` if not."""
    decision = contract_violations(df, keys, required).first()
    if not decision["accepted"]:
        raise ContractViolation(
            f"{decision['null_violations']} rows with nulls, "
            f"{decision['key_violations']} repeated keys"
        )
    return df
