"""Packages whose downloads grew alike in their first year."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelstats.session import stored

#: Weeks of a growth curve.
WEEKS = 52


def growth_curves(totals: DataFrame) -> DataFrame:
    """Each package's totals at ages 1 to 52, as shares of the last one.

    ``totals`` has a row per package and week of life. Packages that are younger
    or had no downloads by then have no curve.
    """
    first = totals.where(F.col("age_weeks").between(1, WEEKS))
    series = F.transform(F.array_sort(F.collect_list(F.struct("age_weeks", "total"))), lambda one: one["total"])
    series = first.groupBy("package_name").agg(series.alias("_totals"))
    last = F.element_at("_totals", -1)
    whole = series.where((F.size("_totals") == WEEKS) & (last > 0))
    return whole.select("package_name", F.transform("_totals", lambda total: total / last).alias("curve"))


def similar_growth(curves: DataFrame, wanted: int = 10, probes: int | None = 16) -> DataFrame:
    """For every package the ``wanted`` others whose curves lie nearest, with their distance.

    About as many curves as the square root of their number are picked by hash as
    centres, and every curve belongs to its nearest centre. A package is compared
    with the curves of the ``probes`` centres nearest to it; with None, of all
    centres, which is exact. Centres lie as densely as curves do, so no centre has
    a large share of them. Packages with the same curve count as one, which stands
    for all of them with ``wanted + 1`` names: no package needs more.
    """
    curves = stored(curves)
    named = curves.withColumn("_k", F.row_number().over(Window.partitionBy("curve").orderBy("package_name")))
    named = named.where(F.col("_k") <= wanted + 1)
    distinct = stored(named.groupBy("curve").agg(F.sort_array(F.collect_list("package_name")).alias("names")))
    number = math.ceil(math.sqrt(distinct.count()))
    picked = distinct.orderBy(F.xxhash64("curve"), "curve").limit(number).select("curve").collect()
    centres = np.array([row["curve"] for row in picked]).reshape(-1, WEEKS)
    visited = number if probes is None else min(probes, number)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            order = np.argsort(distances(np.stack(batch["curve"]), centres), axis=1, kind="stable")
            yield batch.assign(cells=list(order[:, :visited].astype(np.int32)))

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The nearest names of one centre's curves for each curve compared with them."""
        found = []
        if len(points) and len(queries):
            known, names = np.stack(points["curve"]), points["names"].tolist()
            for start in range(0, len(queries), 1024):
                part = queries.iloc[start : start + 1024]
                asked = np.stack(part["curve"])
                order = np.argsort(distances(asked, known), axis=1, kind="stable")[:, : wanted + 1]
                exact = np.sqrt(((asked[:, None] - known[order]) ** 2).sum(axis=2))
                found += [(owner, names[at], far) for owner, *row in zip(part["owner"], order, exact) for at, far in zip(*row)]
        return pd.DataFrame(found, columns=["owner", "names", "distance"])

    placed = stored(distinct.mapInPandas(nearest, "curve array<double>, names array<string>, cells array<int>"))
    points = placed.select("curve", "names", F.col("cells")[0].alias("cell"))
    owner = F.col("names")[0].alias("owner")  # the first name stands for the curve, as a shorter key
    queries = placed.select(owner, "curve", F.explode("cells").alias("cell"))
    pairs = points.groupBy("cell").cogroup(queries.groupBy("cell")).applyInPandas(
        search, "owner string, names array<string>, distance double"
    )
    best = Window.partitionBy("owner").orderBy("distance", "similar_package")
    ranked = pairs.select("owner", F.explode("names").alias("similar_package"), "distance")
    ranked = ranked.withColumn("_k", F.row_number().over(best)).where(F.col("_k") <= wanted + 1)
    lists = ranked.groupBy("owner").agg(F.array_sort(F.collect_list(F.struct("distance", "similar_package"))).alias("_near"))
    own = curves.join(distinct.select("curve", owner).join(lists, "owner"), "curve")
    others = F.slice(F.filter("_near", lambda one: one["similar_package"] != F.col("package_name")), 1, wanted)
    return own.select("package_name", F.explode(others).alias("_one")).select("package_name", "_one.similar_package", "_one.distance")


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
