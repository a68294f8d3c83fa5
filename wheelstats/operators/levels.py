"""Weeks in which a package's downloads shift to a lasting new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = "package_downloaded_week"
#: What a further cut costs, in squared differences of logarithms.
CUT_COST = 3.0
#: Total costs this close are equal.
EQUAL = 1e-9


def best_cuts(values: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """Where to cut a series so that the squared differences from each stretch's mean, plus ``cut_cost`` a cut, are least.

    Of equally good ways the one with the fewest cuts counts, then the one whose
    first differing cut comes earlier. The best way to cut the rest of the series
    is worked out for every start, from the last one back.
    """
    n = len(values)
    centred = values - values.mean() if n else values
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n], cuts[n] = -cut_cost, -1  # the last stretch has no cut behind it
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + cut_cost + cost[ends]
        good = ends[total <= total.min() + EQUAL]
        end = good[np.argmin(cuts[good])]
        cost[start], cuts[start], following[start] = total[end - start - 1], cuts[end] + 1, end
    found, at = [], 0
    while n and (at := int(following[at])) < n:
        found.append(at)
    return found


def download_change_points(counts: DataFrame) -> DataFrame:
    """Per package and change, the first week on the new level and the mean weekly downloads before and after.

    ``counts`` are weekly downloads. A package's series runs from its first week
    to the latest week of all counts, with 0 for weeks without downloads; levels
    are compared by ln(1 + downloads). Rows without a name or week have no series.
    A series has one value a week, so it stays small however popular the package.
    """
    number = F.expr(f"cast(datediff({WEEK}, date'1970-01-05') / 7 as int)")
    last = counts.select(F.max(number)).scalar()
    named = counts.where(F.col("package_name").isNotNull() & F.col(WEEK).isNotNull())
    series = named.groupBy("package_name").agg(F.collect_list(F.struct(number.alias("week"), "downloads")).alias("weeks"))

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, weeks, last in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                first = min(one["week"] for one in weeks)
                downloads = np.zeros(last - first + 1)
                for one in weeks:
                    downloads[one["week"] - first] += one["downloads"]
                cuts = best_cuts(np.log1p(downloads))
                means = [float(part.mean()) for part in np.split(downloads, cuts)]
                rows += [(name, first + cut, *pair) for cut, pair in zip(cuts, zip(means, means[1:]), strict=True)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.string(), pa.int32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                ["package_name", "number", "mean_before", "mean_after"],
            )

    found = series.withColumn("last", last).mapInArrow(
        changes, "package_name string, number int, mean_before double, mean_after double"
    )
    week = F.expr("date_add(date'1970-01-05', number * 7)")
    return found.select("package_name", week.alias("week"), "mean_before", "mean_after")
