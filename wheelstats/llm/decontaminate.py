"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search.

The alphabet is words. Windows of one length are searched together: a table of
word pairs says how far the search may move on without missing a window, the
hash of a window's last pair selects the windows to test, and only an equal
word sequence counts as an occurrence.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelstats.llm.batches import kept, slices

#: Windows searched at once. More of them are searched in further passes over
#: the documents, so what is broadcast stays under about 100 MB.
WINDOWS = 200_000

#: ASCII bytes other than digits and letters separate words; capitals become small.
FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Patterns:
    """The search tables of a set of windows, each with the items it comes from."""

    def __init__(self, windows: dict[tuple[bytes, ...], list]) -> None:
        self.items = windows
        by_length = defaultdict(list)
        for window in windows:
            by_length[len(window)].append(window)
        self.tables = []
        for length, group in sorted(by_length.items()):
            block = min(2, length)
            shift: dict = {}
            bucket = defaultdict(set)
            for window in group:
                for end in range(block, length + 1):
                    key = window[end - 1] if block == 1 else (window[end - 2], window[end - 1])
                    shift[key] = min(shift.get(key, length), length - end)
                bucket[key].add(window)
            self.tables.append((length, block, shift, dict(bucket)))

    def occurrences(self, text: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and window of every occurrence in a text's words."""
        for length, block, shift, bucket in self.tables:
            at, far = length, length - block + 1
            while at <= len(text):
                key = text[at - 1] if block == 1 else (text[at - 2], text[at - 1])
                move = shift.get(key, far)
                if move == 0:
                    window = tuple(text[at - length : at])
                    if window in bucket[key]:
                        yield at - length, window
                    move = 1
                at += move

    def search(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges covered by occurrences, overlapping ones joined, and the items that occur."""
        found, items = [], set()
        for start, window in self.occurrences(text):
            found.append((start, start + len(window)))
            items.update(self.items[window])
        return join_ranges(found), items


def join_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def windows(benchmark: DataFrame, length: int, item: str, text: str) -> Iterator[dict[tuple[bytes, ...], list]]:
    """The windows of all items with the items that hold them, in blocks of bounded size.

    Items without words have none. The rows pass the driver one partition at a time.
    """
    block: dict[tuple[bytes, ...], list] = {}
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        own = words(row[1])
        for start in range(max(1, len(own) - length + 1) if own else 0):
            block.setdefault(tuple(own[start : start + length]), []).append(row[0])
        if len(block) >= WINDOWS:
            yield block
            block = {}
    yield block


def find_passages(
    spark: SparkSession,
    documents: Column | str,
    benchmark: DataFrame,
    length: int = 13,
    item: str = "item_id",
    text: str = "text",
) -> Column:
    """Where benchmark passages occur in each whole text.

    A struct of ``n_words``, ``spans`` (covered word ranges, first and end, in
    order) and ``items`` (item ids as strings, sorted). A passage is ``length``
    consecutive words of an item, or all words of a shorter one. Words ignore
    ASCII case and punctuation. A null text has no words. Items without an id
    are searched for, but not named in ``items``; several rows of one id are one item.
    """
    kind = "struct<n_words:bigint,spans:array<struct<first:bigint,end:bigint>>,items:array<string>>"
    found: Column | None = None
    for block in windows(benchmark, length, item, text):
        found = _search(spark, F.col(documents) if isinstance(documents, str) else documents, block, kind, found)
    return found


def _search(spark: SparkSession, documents: Column, block: dict, kind: str, earlier: Column | None) -> Column:
    """One pass over the texts for a block of windows, joined with what earlier passes found."""
    shared = spark.sparkContext.broadcast(block)
    name = uuid.uuid4().hex

    def search(texts: pa.Array, *before: pa.Array) -> pa.Array:
        patterns = kept(("windows", name), lambda: Patterns(shared.value))
        rows, past = [], iter(before[0].to_pylist()) if before else None
        for part in slices(texts):
            for text in part.to_pylist():
                own = words(text)
                spans, items = patterns.search(own)
                if past:
                    last = next(past)
                    spans = join_ranges(spans + [(span["first"], span["end"]) for span in last["spans"]])
                    items |= set(last["items"])
                rows.append(
                    {
                        "n_words": len(own),
                        "spans": [{"first": first, "end": end} for first, end in spans],
                        "items": sorted(items - {None}),
                    }
                )
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return pa.array(
            rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
        )

    if earlier is None:

        @F.arrow_udf(kind)
        def first_pass(texts: pa.Array) -> pa.Array:
            return search(texts)

        return first_pass(documents)

    @F.arrow_udf(kind)
    def next_pass(texts: pa.Array, before: pa.Array) -> pa.Array:
        return search(texts, before)

    return next_pass(documents, earlier)


def hit_words(found: Column) -> Column:
    """How many words of a document lie inside benchmark passages."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])


def contaminated(found: Column, percent: int = 5) -> Column:
    """Whether benchmark passages cover at least ``percent`` of a document's words."""
    hit = hit_words(found)
    return (hit > 0) & (hit * 100 >= found["n_words"] * percent)
