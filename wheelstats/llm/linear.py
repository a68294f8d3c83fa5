"""Linear classifiers over indicator features, fitted by dual coordinate descent."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, costs: np.ndarray, values: np.ndarray, epochs: int = 20
) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge-loss model.

    ``rows`` lists each example's distinct features, ``values`` what a present
    feature counts, ``labels`` are 1 or -1 and ``costs`` bound each example's
    dual variable. Each step solves one dual variable exactly; the bias is the
    weight of a feature that every example has. The order of the steps is fixed
    by a seed, so the same examples give the same model.
    """
    weights, bias = np.zeros(len(values)), 0.0
    dual = np.zeros(len(rows))
    parts = [values[row] for row in rows]
    squares = np.array([part @ part + 1 for part in parts])
    order, chance = np.arange(len(rows)), np.random.default_rng(0)
    for _ in range(epochs):
        chance.shuffle(order)
        moved = 0.0
        for i in order.tolist():
            row, part, label = rows[i], parts[i], labels[i]
            slope = label * (weights[row] @ part + bias) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), costs[i])
            if new != dual[i]:
                step = (new - dual[i]) * label
                weights[row] += step * part
                bias += step
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-4:
            break
    return weights, bias


def squash(margin: np.ndarray) -> np.ndarray:
    """Margins as scores between 0 and 1, 0 becoming 0.5."""
    return 1 / (1 + np.exp(-2 * np.clip(margin, -15, 15)))


def spread_sample(rows: DataFrame, order: Column, label: Column, size: int) -> DataFrame:
    """At most ``size`` rows, half of either class, the same ones on every run."""
    halves = [rows.filter(side).orderBy(order).limit(size // 2) for side in (label, ~label)]
    return halves[0].union(halves[1])


def text_hash(text: str) -> int:
    return zlib.crc32(text.encode())


def in_fold(id_column: Column | str, folds: int, fold: int) -> Column:
    """Whether an id falls in one of ``folds`` equal parts of all ids; null ids fall in part 0."""
    number = F.crc32(F.col(id_column).cast("string") if isinstance(id_column, str) else id_column.cast("string"))
    return F.coalesce(number % folds, F.lit(0)) == fold
