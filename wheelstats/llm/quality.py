"""A text quality classifier: Naive Bayes features in a support vector machine.

Features are n-grams of word forms: a word's letters shrink to their case and
its punctuation stays, so shouted, symbol-ridden or tabular text shows in a few
thousand forms whatever its vocabulary or language; a word repeated at once
has a form of its own. Each n-gram indicator is scaled by the log ratio of its
frequencies in both classes, counted over all training rows, before a linear
hinge-loss model is fitted to a bounded sample of them.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelstats.llm.batches import kept, slices, texts
from wheelstats.llm.linear import fit_hinge, spread_sample, squash, text_hash
from wheelstats.session import stored

#: N-grams are hashed to so many features.
FEATURES = 1 << 18
ORDERS = (1, 2, 3)
REPEATED = text_hash("repeated word")
#: Signs of a word's form that make one feature; longer forms have several.
SIGNS = 12
#: Words whose form a worker remembers, and their characters; beyond either the memory is emptied.
REMEMBERED, CHARACTERS = 150_000, 8 << 20
RUNS = regex.compile(r"(\p{Lu}+)|(\p{L}+)|(\p{N}+)|(.)\4{3,}")


def form(word: str) -> str:
    """A word with runs of capitals, small letters and digits as one sign each, and at most three of a mark."""
    return RUNS.sub(lambda run: "Aa0"[run.lastindex - 1] if run.lastindex < 4 else run[4] * 3, word)


class Forms(dict):
    """Numbers words, and keeps the hashes of the pieces of each word's form."""

    def __init__(self) -> None:
        self.hashes, self.ends, self.size = array("Q"), array("q", [0]), 0

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        own = form(word)
        self.hashes.extend(text_hash(own[start : start + SIGNS]) for start in range(0, len(own), SIGNS))
        self.ends.append(len(self.hashes))
        self.size += len(word)
        return number


def features(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, one text after the other, and how many each has."""
    forms = kept("word forms", Forms)
    if len(forms) > REMEMBERED or forms.size > CHARACTERS:
        forms.clear()
        forms.__init__()
    words: list[str] = []
    sizes = []
    for text in batch:
        own = text.split()
        words += own
        sizes.append(len(own))
    number = np.fromiter(map(forms.__getitem__, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(batch)), sizes)
    ends, repeated = np.array(forms.ends), np.zeros(len(words), bool)
    repeated[1:] = (number[1:] == number[:-1]) & (owner[1:] == owner[:-1])
    first, pieces = ends[number], ends[number + 1] - ends[number]
    before = np.cumsum(pieces) - pieces
    token = np.array(forms.hashes, np.uint64)[np.repeat(first - before, pieces) + np.arange(pieces.sum())]
    token[np.repeat(repeated, pieces)] = REPEATED
    owner = np.repeat(owner, pieces)
    keys, gram = [], np.zeros(len(token), np.uint64)
    for order in ORDERS:
        whole = max(0, len(token) - order + 1)
        gram = (gram[:whole] * np.uint64(0x9E3779B97F4A7C15)) ^ (token[order - 1 :] + np.uint64(order))
        inside = owner[:whole] == owner[order - 1 :]
        mixed = (gram * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 18)
        keys.append((owner[:whole] * FEATURES + mixed.astype(np.int64))[inside])
    distinct = np.unique(np.concatenate(keys))
    return distinct % FEATURES, np.bincount(distinct // FEATURES, minlength=len(batch))


@dataclass
class Model:
    """A fitted classifier; ``weights`` holds one number for each hashed feature."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """How likely each whole text is of the higher class, from 0 to 1; null counts as empty."""
        weights, bias = self.weights.astype(np.float32), self.bias

        @F.arrow_udf("double")
        def quality(text: pa.Array) -> pa.Array:
            out = [np.empty(0)]
            for part in slices(text):
                found, sizes = features(texts(part))
                sums = np.append(0, np.cumsum(weights[found], dtype=np.float64))
                ends = np.append(0, np.cumsum(sizes))
                out.append(squash(sums[ends[1:]] - sums[ends[:-1]] + bias))
            return pa.array(np.concatenate(out), pa.float64())

        return quality(text)


def fit(
    documents: DataFrame, labels: DataFrame, sample: int = 20_000, smoothing: float = 1.0, cost: float = 1.0
) -> Model:
    """Fits the classifier to the ``documents`` (doc_id, text) that ``labels`` (doc_id, label) marks 0 or 1.

    Other labels don't count; a document labelled twice counts twice.
    Class frequencies come from all rows. The linear model sees at most
    ``sample`` rows, half of either class. Without rows of both classes every
    text scores the one class that there is, or 0.5.
    """

    @F.arrow_udf("array<int>")
    def found(text: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for part in slices(text):
            keys, sizes = features(texts(part))
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            parts.append(pa.ListArray.from_arrays(ends, pa.array(keys, pa.int32())))
        return pa.concat_arrays(parts)

    # Features are far smaller than texts, so they are what the join with the labels moves.
    marks = labels.filter("label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    rows = stored(documents.select("doc_id", found("text").alias("found")).join(marks, "doc_id").drop("doc_id"))
    totals = dict(rows.groupBy("label").count().collect())
    if len(totals) < 2:
        return Model(np.zeros(FEATURES), (1.0 if 1 in totals else -1.0) if totals else 0.0)
    counts = rows.select("label", F.explode("found").alias("feature")).groupBy("feature")
    counts = counts.agg(F.sum("label").alias("high"), F.count("*").alias("all")).toPandas()
    high, low = np.full(FEATURES, smoothing), np.full(FEATURES, smoothing)
    high[counts["feature"]] += counts["high"]
    low[counts["feature"]] += counts["all"] - counts["high"]
    ratio = np.log(high / (totals[1] + 2 * smoothing)) - np.log(low / (totals[0] + 2 * smoothing))
    ratio[np.setdiff1d(np.arange(FEATURES), counts["feature"])] = 0
    picked = spread_sample(rows, F.xxhash64("found"), F.col("label") == 1, sample).toPandas()
    own = [np.asarray(x, np.int64) for x in picked["found"]]
    labels = picked["label"].to_numpy() * 2 - 1
    weights, bias = fit_hinge(own, labels, np.full(len(own), cost), ratio)
    return Model(weights * ratio, bias)
