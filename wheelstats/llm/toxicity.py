"""A toxicity classifier trained by weak supervision.

Lexicons and patterns each cast a vote on a text; some of the lexicons are made
of the words that tell labelled toxic texts from clean ones. A generative model of the
votes estimates how often each voter speaks up on toxic and on clean text, and
which voters go together, from the votes on all texts; known labels count where
there are any. The votes' posterior then labels texts for a linear
classifier, which also learns words that keep company with the voters'.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelstats.llm.batches import slices, texts
from wheelstats.llm.linear import fit_hinge, spread_sample, squash, text_hash
from wheelstats.session import stored

#: Insults by what they attack, in English, German, French and Spanish.
LEXICONS = {
    "wits": "idiot idiots idiotic moron morons stupid dumb imbecile cretin dimwit halfwit dummkopf blöd trottel imbécile crétin débile estúpido estúpida idiota tonto",
    "worth": "worthless useless loser losers pathetic failure nobody wertlos versager erbärmlich minable inútil fracasado patético",
    "filth": "trash garbage scum filth filthy vermin dirt abschaum dreck müll ordure racaille déchet basura escoria asqueroso",
    "disgust": "disgusting revolting repulsive nasty ekelhaft widerlich dégoûtant répugnant repugnante",
    "mockery": "clown clowns joke fool fools buffoon freak weirdo narr witzfigur bouffon guignol payaso bufón",
    "abuse": "bastard bitch slut whore asshole fuck fucking shit crap hure arschloch scheiße salope connard merde puta mierda cabrón",
}
PATTERNS = {
    "threat": r"\b(?:kill|hurt|hang|shoot) (?:you|yourself|them all)\b|\b(?:go|hope you) die\b|\bcrève\b|\bstirb\b|\bmuérete\b",
    "contempt": r"\bshut up\b|\bget lost\b|\bi hate you\b|\bhalt die klappe\b|\bta gueule\b|\bcállate\b",
}
#: Lexicons that the words learnt from labels are dealt into.
LEARNT = 4
VOTERS = len(LEXICONS) + len(PATTERNS) + LEARNT
WORDS = re.compile(r"[^\W\d_]+")
#: Numbers in a sketch of a text.
BINS = 128


def words(text: str) -> set[str]:
    return set(WORDS.findall(text.lower()))


def votes(text: Column | str, learnt: list[str]) -> Column:
    """The voters that speak up on each whole text, as one bit each."""
    lexicons = [voter.split() for voter in LEXICONS.values()] + [learnt[k::LEARNT] for k in range(LEARNT)]

    @F.arrow_udf("int")
    def ballot(text: pa.Array) -> pa.Array:
        known = {word: 1 << k for k, lexicon in enumerate(lexicons) for word in lexicon}
        patterns = [(re.compile(p), 1 << k) for k, p in enumerate(PATTERNS.values(), len(lexicons))]
        out = []
        for part in slices(text):
            for one in texts(part):
                one, bits = one.lower(), 0
                for word in known.keys() & set(WORDS.findall(one)):
                    bits |= known[word]
                for pattern, bit in patterns:
                    bits |= bit * bool(pattern.search(one))
                out.append(bits)
        return pa.array(out, pa.int32())

    return ballot(text)


def posterior(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely text with each vote pattern is toxic.

    ``patterns`` has a row of 0/1 votes for each pattern, ``counts`` how many
    texts have it, ``known`` how many of these are labelled clean and toxic.
    Expectation maximisation starts from "any vote means toxic". Voters whose
    votes still go together within a class are then taken as one voter with
    joint outcomes, and the estimate starts again. In the end the labels known
    for a pattern correct its estimate, which weighs as much as five of them.
    """
    groups = [[voter] for voter in range(patterns.shape[1])]
    free = counts - known.sum(axis=1)
    while True:
        outcomes = [np.unique(patterns[:, group], axis=0, return_inverse=True)[1].ravel() for group in groups]
        toxic = np.where(patterns.any(axis=1), 0.95, 0.02)
        for _ in range(rounds):
            sides = np.stack([free * (1 - toxic) + known[:, 0], free * toxic + known[:, 1]])
            logs = np.log(sides.sum(axis=1) + 1)[:, None] + np.zeros((2, len(patterns)))
            for outcome in outcomes:
                size = outcome.max() + 1
                share = np.stack([np.bincount(outcome, side, size) for side in sides]) + 0.5
                logs += np.log(share / share.sum(axis=1, keepdims=True))[:, outcome]
            new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
            change, toxic = np.abs(new - toxic).max(), new
            if change < 1e-6:
                break
        sides = np.stack([free * (1 - toxic) + known[:, 0], free * toxic + known[:, 1]])
        linked = correlated(patterns, sides, groups)
        if linked is None:
            return (5 * toxic + known[:, 1]) / (5 + known.sum(axis=1))
        a, b = linked
        groups = [group for k, group in enumerate(groups) if k not in linked] + [groups[a] + groups[b]]


def correlated(patterns: np.ndarray, sides: np.ndarray, groups: list[list[int]], limit: float = 0.3):
    """The two groups whose votes are most correlated within a class, if beyond ``limit``; at most four voters join."""
    best, pair = limit, None
    spoke = np.stack([patterns[:, group].any(axis=1) for group in groups]).astype(float)
    for side in sides:
        if side.sum() < 1:
            continue
        centred = spoke - (spoke @ side / side.sum())[:, None]
        spread = (centred * side) @ centred.T
        size = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        for a in range(len(groups)):
            for b in range(a):
                strength = abs(spread[a, b]) / size[a] / size[b]
                if strength > best and len(groups[a]) + len(groups[b]) <= 4:
                    best, pair = strength, (a, b)
    return pair


@dataclass
class Model:
    """A fitted classifier: a weight for each word of its vocabulary."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """How likely each whole text is toxic, from 0 to 1; null counts as empty."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def toxicity(text: pa.Array) -> pa.Array:
            sums = [
                sum(weights[word] for word in sorted(weights.keys() & words(one)))
                for part in slices(text)
                for one in texts(part)
            ]
            return pa.array(squash(np.array(sums, np.float64) + bias), pa.float64())

        return toxicity(text)


def sketch_of(words: list[str]) -> bytes:
    """The smallest hash in each of ``BINS`` parts of a text's runs of three words; texts share as many as they share runs."""
    hashes = {word: text_hash(word) for word in set(words)}
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(3, len(own))
    runs = np.zeros(len(own) - length + 1 if length else 0, np.uint64)
    for k in range(length):
        runs = (runs ^ own[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    runs = np.unique(runs * np.uint64(0xD6E8FEB86659FD93))
    bins, first = np.unique(runs >> np.uint64(32) & np.uint64(BINS - 1), return_index=True)
    least = np.zeros(BINS, np.uint32)
    least[bins.astype(np.int64)] = (runs[first] >> np.uint64(32)) | np.uint64(BINS)
    return least.tobytes()


def found(text: Column | str) -> Column:
    """The distinct words of each whole text, in order, and a sketch of their sequence."""

    @F.arrow_udf("struct<words:array<string>,sketch:binary>")
    def distinct_words(text: pa.Array) -> pa.Array:
        rows, sketches = [], []
        for part in slices(text):
            for one in texts(part):
                own = WORDS.findall(one.lower())
                rows.append(sorted(set(own)))
                sketches.append(sketch_of(own))
        return pa.StructArray.from_arrays(
            [pa.array(rows, pa.list_(pa.string())), pa.array(sketches, pa.binary())], ["words", "sketch"]
        )

    return distinct_words(text)


def unlike(sketches: np.ndarray, alike: float = 0.6) -> list[int]:
    """The sketches that share less than ``alike`` of their runs with every earlier one of the result.

    Only sketches with four equal neighbours are compared, which hardly any two near copies lack.
    """
    kept: list[int] = []
    places: defaultdict[tuple[int, bytes], list[int]] = defaultdict(list)
    for k, own in enumerate(sketches):
        bands = own.reshape(-1, 4)
        keys = [(band, bands[band].tobytes()) for band in np.flatnonzero(bands.any(axis=1)).tolist()]
        near = np.array(list(set().union(*[places[key] for key in keys if key in places])), np.int64)
        others = sketches[near]
        shared = ((others == own) & (own > 0)).sum(axis=1)
        if (shared < alike * ((others > 0) | (own > 0)).sum(axis=1)).all():
            kept.append(k)
            for key in keys:
                places[key].append(k)
    return kept


def examples(documents: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The words of the ``chosen`` documents (``key``, ``toxic``), one of each group of near copies.

    Near copies are texts of one class that share most runs of three words, so neither
    a common passage nor a small vocabulary makes any. ``chosen`` is a sample of bounded
    size, so every task gets all of it and its sketches are compared in one place.
    """
    rows = documents.select(key, "text").join(F.broadcast(chosen), key).select("toxic", found("text").alias("found"))
    rows = stored(rows.groupBy("toxic", "found.sketch").agg(F.min("found.words").alias("words")))
    sketches = rows.select("toxic", "sketch").orderBy("toxic", "sketch").toPandas()
    kept = []
    for toxic, own in sketches.groupby("toxic")["sketch"]:
        own = own.tolist()
        kept += [(toxic, own[k]) for k in unlike(np.frombuffer(b"".join(own), np.uint32).reshape(-1, BINS))]
    kept = documents.sparkSession.createDataFrame(kept, "toxic boolean, sketch binary")
    return stored(rows.join(F.broadcast(kept), ["toxic", "sketch"]).select("toxic", "words"))


def telling_words(rows: DataFrame, most: int, evidence: float, purity: float = 0.0) -> list[str]:
    """At most ``most`` words by how well they tell toxic rows from clean ones.

    ``evidence`` is the least log-likelihood ratio, ``purity`` the least share of a word's rows that are toxic.
    """
    totals = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return []
    counts = rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count_if("toxic").cast("double").alias("a"), F.count("*").cast("double").alias("n"))
    share, clean = totals[True] / (totals[True] + totals[False]), F.col("n") - F.col("a")
    gain = F.col("a") * F.log((F.col("a") + 1e-9) / (F.col("n") * share)) + clean * F.log(
        (clean + 1e-9) / (F.col("n") * (1 - share))
    )
    telling = counts.withColumn("gain", 2 * gain).filter((F.col("gain") >= evidence) & (F.col("a") >= purity * F.col("n")))
    return [row["word"] for row in telling.orderBy(F.desc("gain"), "word").limit(most).collect()]


def fit(
    documents: DataFrame, labels: DataFrame, sample: int = 20_000, vocabulary: int = 4096, evidence: float = 25.0
) -> Model:
    """Fits the classifier to ``documents`` (doc_id, text), of which ``labels`` (doc_id, label) marks some.

    The votes of all documents count. Words are learnt from at most ``sample``
    labelled documents and the linear model from at most ``sample`` documents,
    half of either class each time; near copies count once. ``vocabulary`` and
    ``evidence`` bound the words that either step picks. Labels other than 0 and 1
    and unmatched ones don't count; an id labelled both ways counts as toxic.
    Without documents of both classes every text scores as clean.
    """
    marks = labels.filter("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    marked = spread_sample(marks, F.xxhash64("doc_id"), F.col("label") == 1, sample)
    marked = examples(documents, marked.select("doc_id", (F.col("label") == 1).alias("toxic")), "doc_id")
    learnt = telling_words(marked, vocabulary, evidence, purity=0.8)
    cast = documents.select("doc_id", F.xxhash64("text").alias("at"), votes("text", learnt).alias("votes"))
    cast = stored(cast.join(marks, "doc_id", "left"))
    tally = cast.groupBy("votes", "label").count().toPandas()
    if tally.empty:
        return Model({}, -1.0)
    numbers, place = np.unique(tally["votes"], return_inverse=True)
    patterns = numbers[:, None] >> np.arange(VOTERS) & 1
    counts, known = np.zeros(len(numbers)), np.zeros((len(numbers), 2))
    np.add.at(counts, place, tally["count"])
    sure = tally["label"].notna().to_numpy()
    np.add.at(known, (place[sure], tally["label"][sure].astype(int)), tally["count"][sure])
    chance = posterior(patterns, counts, known)
    # One row for each vote pattern, 2 ** voters at most.
    table = pd.DataFrame({"votes": numbers, "chance": chance})
    table = documents.sparkSession.createDataFrame(table, "votes int, chance double")
    judged = cast.select("at", "votes").distinct().join(F.broadcast(table), "votes")
    picked = spread_sample(judged, F.col("at"), F.col("chance") >= 0.5, sample)
    seen = documents.select("text", F.xxhash64("text").alias("at"))
    seen = examples(seen, picked.select("at", (F.col("chance") >= 0.5).alias("toxic")), "at")
    chosen = telling_words(seen, vocabulary, evidence)
    number = {word: k for k, word in enumerate(chosen)}
    keep = F.array(*[F.lit(word) for word in chosen]).cast("array<string>")
    rows = seen.select("toxic", F.array_intersect("words", keep).alias("words")).withColumn("at", F.xxhash64("words"))
    rows = rows.toPandas().sort_values(["at", "toxic"])
    if rows["toxic"].nunique() < 2:
        return Model({}, 1.0 if rows["toxic"].any() else -1.0)
    own = [np.array(sorted(number[word] for word in row), np.int64) for row in rows["words"]]
    weights, bias = fit_hinge(own, np.where(rows["toxic"], 1, -1), np.ones(len(own)), np.ones(len(chosen)))
    return Model(dict(zip(chosen, weights.tolist(), strict=True)), bias)
