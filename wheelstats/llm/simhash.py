"""Near-duplicate documents by SimHash fingerprints, linked through a Gray-order index.

Fingerprints that differ in few bits agree in at least one of a few bit masks,
so each mask's shared patterns are the upper nodes of the index: they place
fingerprints in groups that Spark spreads over the cluster, and a group that is
too large is placed again by further masks over its free bits. Inside a group
the fingerprints are sorted by Gray rank, where neighbours share long patterns.
Runs of neighbours form the lower nodes, each holding only the bits that its
members share beyond the node above. A search adds up a fingerprint's
differences from node to node and leaves out every node whose sum is too high.

Only the links that hold a group together leave its task, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelstats.llm.batches import slices
from wheelstats.session import stored

BITS = 64
#: Fingerprints that one task searches together; larger groups are divided by further masks.
GROUP = 1 << 14
#: Children of a node in the index.
FAN = 8
#: Query-node pairs that a search holds at once.
PAIRS = 1 << 22


def fingerprint_of(text: str | None, length: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are separated by ASCII white space and ignore ASCII case. A text of
    fewer words than a shingle has one shingle. A bit is set if it is set in
    more than half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(length, len(words)) - 1 :].tolist()
    first = [0, *(ends + 1).tolist()][: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first, last, strict=True)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, length: int = 3) -> Column:
    """Each whole text's fingerprint as a signed long."""

    @F.arrow_udf("bigint")
    def simhash(text: pa.Array) -> pa.Array:
        values = [fingerprint_of(x, length) for part in slices(text) for x in part.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64), pa.int64())

    return simhash(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the order in which neighbours differ by one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def search(values: np.ndarray, sizes: np.ndarray, distance: int) -> np.ndarray:
    """The smallest position that links of at most ``distance`` bits lead to, for each fingerprint.

    ``values`` holds one group of fingerprints after the other, of the given
    sizes; links stay inside a group. All groups' indexes are searched at once.
    """
    count, owner = len(values), np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((gray_rank(values), owner))
    own = values[order]
    # From the leaves up, for each node: its first child, its last member, its shared bits and their values.
    below, last = np.arange(count), np.arange(count)
    shared, bits, nodes = np.full(count, ~np.uint64(0)), own, sizes
    levels = [(below, last, shared, bits)]
    while nodes.max() > 1:
        place = np.arange(len(shared)) - np.repeat(np.cumsum(nodes) - nodes, nodes)
        below = np.flatnonzero(place % FAN == 0)
        agree = np.bitwise_and.reduceat(bits | ~shared, below) | ~np.bitwise_or.reduceat(bits & shared, below)
        shared = np.bitwise_and.reduceat(shared, below) & agree
        bits, last = bits[below] & shared, last[np.append(below[1:], len(last)) - 1]
        levels.append((below, last, shared, bits))
        nodes = -(-nodes // FAN)
    group = np.arange(count)
    work = np.cumsum(sizes[owner])
    begin = 0
    while begin < count:
        end = max(begin + 1, int(np.searchsorted(work, work[begin] + PAIRS)))
        query = np.arange(begin, end)
        node, differ = owner[query], np.zeros(len(query), np.int64)
        known = np.zeros(len(query), np.uint64)  # bits that the nodes above have compared
        for depth in range(len(levels) - 1, -1, -1):
            below, last, shared, bits = levels[depth]
            differ = differ + np.bitwise_count((own[query] ^ bits[node]) & shared[node] & ~known)
            # a pair is looked for from its earlier member only
            close = np.flatnonzero((differ <= distance) & (last[node] > query))
            query, node, differ = query[close], node[close], differ[close]
            if depth:
                child = below[node]
                children = np.append(below[1:], len(levels[depth - 1][0]))[node] - child
                known = np.repeat(shared[node], children)
                first = np.repeat(child - np.cumsum(children) + children, children)
                query, differ = np.repeat(query, children), np.repeat(differ, children)
                node = first + np.arange(len(first))
        join(group, query, node)
        begin = end
    # name each group by its earliest member in the given order
    first = np.full(count, count)
    np.minimum.at(first, group, order)
    named = np.empty(count, np.int64)
    named[order] = first[group]
    return named


def join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of all pairs in place; a group's number is its smallest position."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group[:] = group[group]


def split_masks(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` equal shares of its free bits."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    shares = [free[len(free) * k // parts : len(free) * (k + 1) // parts] for k in range(parts)]
    return [mask | sum(1 << bit for bit in share) for share in shares]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Two values within the distance agree in one of ``distance + 1`` shares of
    any bits, so every link is found below some mask at every level.
    """

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def within(groups: pa.Array) -> pa.Array:
        values = groups.flatten().to_numpy()
        sizes = pc.list_value_length(groups).to_numpy().astype(np.int64)
        root = search(values.view(np.uint64), sizes, distance)
        at = np.flatnonzero(root != np.arange(len(values)))
        ends = np.searchsorted(at, np.append(0, np.cumsum(sizes)))
        pairs = pa.StructArray.from_arrays([pa.array(values[at]), pa.array(values[root[at]])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    parts, masks, found = distance + 1, [0], []
    placed = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while masks:
        below = {mask: split_masks(mask, parts) for mask in masks}
        masks = [mask for group in below.values() for mask in group]
        table = F.create_map(
            *[F.lit(x) for mask, group in below.items() for x in (signed(mask), [signed(m) for m in group])]
        )
        placed = placed.select("fingerprint", F.explode(table[F.col("mask")]).alias("mask")).withColumn(
            "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        node = ["mask", "pattern"]
        free = min(BITS - mask.bit_count() for mask in masks)
        if 1 << free > GROUP:
            large = stored(placed.groupBy(node).count().filter(F.col("count") > GROUP).select(node))
            more = not large.isEmpty()
        else:
            more = False
        small = placed.join(large, node, "left_anti") if more else placed
        groups = small.groupBy(node).agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)
        found.append(groups.select(F.explode(within("members")).alias("link")).select("link.*"))
        if not more:
            break
        placed = placed.join(large, node, "left_semi").select("fingerprint", "mask")
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    return every.distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest value (``root``) that the links (a, b) of each linked ``value`` lead to.

    Each round hangs every value's larger neighbours, then its smaller ones, on
    the smallest it knows, until nothing changes. A value with very many
    links is split over tasks: its minimum combines before the shuffle and the
    join back may be divided.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := state(edges)) != before:
        both = edges.union(edges.select("b", "a"))
        low = lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = lowest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        edges = stored(small.union(low.select("a", F.col("low").alias("b"))).distinct())
        before = now
    return edges.select(F.col("a").alias("value"), F.col("b").alias("root"))


def _rooted(distinct: DataFrame, distance: int) -> DataFrame:
    """Distinct fingerprints, each with its ``first_id`` and its group's ``root`` fingerprint."""
    linked = components(links(distinct.select("fingerprint"), distance))
    return distinct.join(linked, distinct["fingerprint"] == linked["value"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(
    documents: DataFrame, length: int = 3, distance: int = 3, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id of its near-duplicate group.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    groups are all that links connect. Texts without words, null ones too, share
    fingerprint 0. Rows without an id count as members, but name no group unless
    the whole group has no id (then null). Repeated rows get a row each.
    """
    marked = stored(documents.select(F.col(id_column), fingerprint(text, length).alias("fingerprint")))
    rooted = _rooted(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), distance)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(id_column, "fingerprint", "component_id")


def first_of_each(
    documents: DataFrame, length: int = 3, distance: int = 3, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Exactly one document of each near-duplicate group: that of the smallest id.

    Of rows that share this id the one whose text has the smallest hash stays, of
    repeated rows one. Rows without an id stay only if their group has no id.
    """
    # An id and a text's hash name a row; the empty name stands for no id.
    own_id, own_text = F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.xxhash64(text)
    name = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), own_text.alias("text"))
    marked = stored(documents.select(name.alias("name"), fingerprint(text, length).alias("fingerprint")))
    rooted = _rooted(marked.groupBy("fingerprint").agg(F.min("name").alias("first_id")), distance)
    first = rooted.groupBy("root").agg(F.min("first_id").alias("first")).select(
        F.coalesce(F.col("first.id").cast("string"), F.lit("")).alias("_own_id"), F.col("first.text").alias("_own_text")
    )
    named = documents.select(F.struct("*").alias("_row"), own_id.alias("_own_id"), own_text.alias("_own_text"))
    repeats = Window.partitionBy("_own_id", "_own_text").orderBy("_own_id")
    kept = named.join(first, ["_own_id", "_own_text"], "left_semi").withColumn("_repeat", F.row_number().over(repeats))
    return kept.where("_repeat = 1").select("_row.*")
