"""The best documents for each of many search texts, ranked by weighted common terms.

Search texts share terms, and common words share whole sets of them. So a
document's score for a set of terms that several texts contain is worked out
once: terms that the same texts hold in the same numbers form one node, pairs
of nodes that stand together in several texts form further nodes, and a text's
score is the sum of the few nodes left in it. All scores are whole numbers, so
the order of sums doesn't matter.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wheelstats.llm.batches import slices
from wheelstats.session import stored

#: Small letters and white space for every byte that is no part of a term.
FOLDED = bytes(x + 32 if 65 <= x <= 90 else x if chr(x).isalnum() or x > 127 else 32 for x in range(256))
#: Bytes of document scores held at once.
SCORES = 32 << 20


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, in order; A-Z become small."""
    return text.translate(FOLDED).split()


class Plan(NamedTuple):
    """How the scores of search texts follow from those of their terms.

    Term ``t`` adds to node ``node_of[t]``. Then each later node is the sum of
    two earlier ones (``sums``), and each text that of the nodes in ``texts``.
    """

    node_of: np.ndarray
    first_sum: int
    sums: list[tuple[int, int]]
    texts: list[list[tuple[int, int]]]


def share(texts: list[Counter]) -> Plan:
    """A plan for texts given as the number of times that each term occurs in them.

    Nodes come from shared sets: all terms with the same places are one node,
    and any two neighbours in several texts' lists of nodes, commonest first,
    are joined again and again.
    """
    places = defaultdict(list)
    for number, own in enumerate(texts):
        for term, times in own.items():
            places[term].append((number, times))
    node_of = np.zeros(max(places, default=-1) + 1, np.int64)
    alike: dict[tuple, int] = {}
    for term, where in places.items():
        node_of[term] = alike.setdefault(tuple(where), len(alike))
    lists: list[list[tuple[int, int]]] = [[] for _ in texts]
    for where, node in sorted(alike.items(), key=lambda x: (-len(x[0]), x[1])):
        for number, times in where:
            lists[number].append((node, times))
    sums: list[tuple[int, int]] = []
    while True:
        # Only nodes that a text takes once can be joined: others need their own factor.
        pairs = Counter((a[0], b[0]) for own in lists for a, b in pairwise(own) if a[1] == b[1] == 1)
        joined = {pair: len(alike) + len(sums) + k for k, pair in enumerate(x for x, times in pairs.items() if times > 1)}
        if not joined:
            return Plan(node_of, len(alike), sums, lists)
        sums += joined
        for number, own in enumerate(lists):
            left: list[tuple[int, int]] = []
            for node, times in own:
                pair = (left[-1][0], node) if left and left[-1][1] == times == 1 else None
                if pair in joined:
                    left[-1] = (joined[pair], 1)
                else:
                    left.append((node, times))
            lists[number] = left


def scores(plan: Plan, term: np.ndarray, owner: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """For each search text (rows) and each of ``count`` documents the sum of its terms' values."""
    nodes = np.zeros((plan.first_sum + len(plan.sums), count), np.int64)
    np.add.at(nodes.reshape(-1), plan.node_of[term] * count + owner, value)
    for at, (one, other) in enumerate(plan.sums, plan.first_sum):
        np.add(nodes[one], nodes[other], out=nodes[at])
    out = np.zeros((len(plan.texts), count), np.int64)
    for total, own in zip(out, plan.texts, strict=True):
        for node, times in own:
            total += nodes[node] * times if times > 1 else nodes[node]
    return out


def highest(text: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` rows of each text: highest score first, equal ones by document."""
    order = np.lexsort((doc, -score, text))
    text, score, doc = text[order], score[order], doc[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    return text[rank < top], score[rank < top], doc[rank < top]


def _postings(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its number of terms, and which known terms it holds how often."""
    shipped = documents.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            at = 0
            for run in slices(batch.column(1)):
                found = [terms(text or b"") for text in run.cast(pa.binary()).to_pylist()]
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                number = np.fromiter((x for own in found for x in map(known.get, own, repeat(-1))), np.int64, sizes.sum())
                keys = np.repeat(np.arange(len(found)), sizes) * len(known) + number
                keys, times = np.unique(keys[number >= 0], return_counts=True)
                owner, term = np.divmod(keys, max(1, len(known)))
                ends = pa.array(np.searchsorted(owner, np.arange(len(found) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, times)]
                ids = batch.column(0).slice(at, len(found))
                at += len(found)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), *lists], ["doc_id", "n", "terms", "times"])

    return documents.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0")


def _rank(documents: DataFrame, items: list, kind: DataType, top: int) -> DataFrame:
    """The best documents for the search texts in ``items``, rows of id and texts."""
    known: dict[bytes, int] = {}
    texts = []
    for item in items:
        own = Counter(term for text in item["texts"] for term in terms(text.encode()))
        texts.append(Counter({known.setdefault(term, len(known)): times for term, times in own.items()}))
    postings = stored(_postings(documents, known))
    docs, length = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(known), np.int64)
    for term, holding in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))
    ids = pa.array([item["item_id"] for item in items], to_arrow_type(kind))
    shipped = documents.sparkSession.sparkContext.broadcast((share(texts), weights, ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights, ids = shipped.value
        step = max(1, SCORES // 8 // (1 + plan.first_sum + len(plan.sums) + len(ids)))
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        for batch in batches:
            for start in range(0, len(batch), step):
                doc, n, found, times = batch.slice(start, step).columns
                doc, n = doc.to_numpy(), n.to_numpy()
                term, tf = found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(doc)), found.value_lengths().to_numpy())
                m = (75 + 25 * n * docs // length)[owner]
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                all_scores = scores(plan, term, owner, value, len(doc))
                least = np.ones(len(ids), np.int64)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
                text, at = np.nonzero(all_scores >= least[:, None])
                new = (text, all_scores[text, at], doc[at])
                best = highest(*(np.concatenate(pair) for pair in zip(best, new, strict=True)), top)
        text, score, doc = best
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    found = postings.where("doc_id is not null").mapInArrow(search, f"item_id {kind.simpleString()}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(documents: DataFrame, items: DataFrame, top: int = 20, block: int = 1000) -> DataFrame:
    """The ``top`` ``documents`` (doc_id, text) for each of the ``items`` (item_id, text).

    Returns ``item_id``, ``doc_id``, ``score`` and ``rank`` from 1, without
    documents that share no term. A null text has no terms. Texts of the same
    item id, which may be null, make one item, and repeated rows count once.
    Documents without an id count in the statistics but aren't ranked.

    Items are searched for in blocks of about ``block``, each in a pass over all
    documents, so neither the driver nor a task holds more of them at a time.
    Tasks keep the best documents of their share for each item.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    kind = items.schema["item_id"].dataType
    merged = stored(items.groupBy("item_id").agg(F.collect_set("text").alias("texts")))
    blocks = max(1, -(-merged.count() // block))
    own = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(
        DataFrame.union, [_rank(documents, merged.where(own == k).collect(), kind, top) for k in range(blocks)]
    )
