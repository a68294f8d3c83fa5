"""Tokens of two tokenizers aligned over the same bytes.

Both tokenizers cut a text's bytes into tokens. The ends of both, merged in
order, cut it into overlaps of one token of either kind, and where both end
together a group closes. The merge is divided by its path: a binary search
along each diagonal of the two lists finds where a piece of equal length
starts, so pieces of any text are independent and of bounded size. A piece that
starts between two equal ends looks one end back, which stitches it to the one
before.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelstats.llm.batches import Shipped, forget, shipped, slices, texts
from wheelstats.llm.bpe import byte_letters
from wheelstats.llm.training_order import WordEncoder
from wheelstats.session import new_run_dir

#: Text bytes, and token ends of both kinds, handled at once.
SLICE_BYTES = 1 << 20
PIECE = 1 << 18
#: Characters of words that a worker remembers; beyond it the memory is emptied.
REMEMBERED = 2 << 20
#: Distinct token pairs whose counts tasks hold at a time.
PAIRS = 2_000_000
BLANK = "▁"


class ByteTokens(WordEncoder):
    """A byte-level BPE vocabulary; special tokens inside texts are plain text."""

    def __init__(self, spec: bytes) -> None:
        super().__init__(spec)
        self.special = {}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        own = json.loads(spec)["model"]["vocab"]
        self.raw = pa.array([bytes(byte_of[x] for x in name) if name in own else b"" for name in self.names], pa.binary())


class PieceTokens:
    """A sentencepiece BPE vocabulary, which puts a space before each text.

    No piece holds a space after another character, so words are encoded on
    their own, with the spaces before them, and remembered.
    """

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        raw = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(k) else name.replace(BLANK, " ").encode()
            for k, name in enumerate(names)
        ]
        self.raw = pa.array(raw, pa.binary())
        self.by_word = not any(re.search(f"[^{BLANK}]{BLANK}", name) for name in names)
        self._forget()

    def _forget(self) -> None:
        """Keeps only the lone space, which the library would drop."""
        self.known, self.size = defaultdict(count(1).__next__, {" ": 0}), 0
        self.ids, self.ends = array("i", [self.model.piece_to_id(BLANK)]), array("q", [0, 1])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts (each with its space before it) in one array, and where each text's ids end."""
        if self.size > REMEMBERED:
            self._forget()
        found = [re.findall(" +[^ ]*", text) if self.by_word else [text] * bool(text) for text in texts]
        words = list(chain.from_iterable(found))
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        new = list(islice(self.known, len(self.ends) - 1, None)) if len(self.known) >= len(self.ends) else []
        self.size += sum(map(len, new))
        for own in self.model.encode([word[1:] for word in new], num_threads=1):
            self.ids.extend(own)
            self.ends.append(len(self.ids))
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.int32)
        start, size = ends[number], ends[number + 1] - ends[number]
        total = np.append(0, np.cumsum(size))
        out = ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return out, total[np.cumsum([len(own) for own in found], dtype=np.int64)]


def _joined(names: pa.Array, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The names of all ids one after the other, and where each one starts, with the end."""
    taken = names.take(pa.array(ids))
    places = np.frombuffer(taken.buffers()[1], np.int32)[: len(taken) + 1]
    return (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), places


def _sizes(tokenizer: ByteTokens | PieceTokens) -> np.ndarray:
    return pc.binary_length(tokenizer.raw).to_numpy().astype(np.int64)


def tokens(batch: list[str], a: ByteTokens, b: PieceTokens) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and text ends of both kinds; texts that either kind doesn't give back byte for byte have none."""
    spaced = [" " + text if text else "" for text in batch]
    raw = [text.encode() for text in spaced]
    both = [kind.encode(spaced) for kind in (a, b)]
    same = np.ones(len(batch), bool)
    for kind, (ids, ends) in zip((a, b), both, strict=True):
        found, places = _joined(kind.raw, ids)
        stops = places[ends]
        same &= [found[start:stop] == text for start, stop, text in zip(np.append(0, stops), stops, raw, strict=False)]
    out = []
    for ids, ends in both:
        sizes = np.diff(ends, prepend=0)
        out.append((ids[np.repeat(same, sizes)], np.cumsum(np.where(same, sizes, 0))))
    return out


def cuts(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Where pieces of ``size`` start in two ascending lists whose merge takes equal values from ``a`` first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        taken = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_] = np.where(taken, middle + 1, low[open_])
        high[open_] = np.where(taken, high[open_], middle)
    return np.stack([low, diagonal - low], 1)


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece the overlapping tokens (number in ``a``, in ``b``), and the last tokens of each group.

    ``a`` and ``b`` are the byte ends of both kinds of tokens over the same bytes.
    """
    starts = cuts(a, b, size)
    for (from_a, from_b), (to_a, to_b) in zip(starts[:-1], starts[1:], strict=True):
        own_a, own_b = a[from_a:to_a], b[from_b:to_b]
        in_b = from_b + np.searchsorted(own_b, own_a)
        in_a = from_a + np.searchsorted(own_a, own_b, side="right")
        closes = a[in_a - 1] == own_b if len(a) else np.zeros(0, bool)
        closes &= in_a > 0
        numbers = np.arange(from_b, to_b)
        yield (
            np.concatenate([np.arange(from_a, to_a), in_a[~closes]]),
            np.concatenate([in_b, numbers[~closes]]),
            in_a[closes] - 1,
            numbers[closes],
        )


def _digests(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray, names: pa.Array) -> list[str]:
    """The digest of each text's groups, written ``a1,a2|b1;a3|b2,b3``.

    ``names`` holds each number with a comma, a bar and a semicolon behind it;
    ``ends`` says where each text's ids of both kinds end.
    """
    marks = [np.zeros(len(x), np.int64) for x in (a, b)]
    marks[0][last_a], marks[1][last_b] = 1, 2
    group = [np.cumsum(mark > 0) - (mark > 0) for mark in marks]
    line = np.empty(len(a) + len(b), np.int64)
    line[np.arange(len(a)) + np.append(0, last_b + 1)[group[0]]] = 3 * a.astype(np.int64) + marks[0]
    line[np.arange(len(b)) + (last_a + 1)[group[1]]] = 3 * b.astype(np.int64) + marks[1]
    written, places = _joined(names, line)
    stops = places[ends]
    return [
        hashlib.sha256(written[start : stop - 1]).hexdigest() if stop > start else ""
        for start, stop in zip(np.append(0, stops), stops, strict=False)
    ]


def _packed(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each text's ids as two bytes each."""
    places = np.append(0, 2 * ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(places), pa.py_buffer(ids.astype("<u2"))])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column, and where those of each row start, with the end."""
    places = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 2
    data = column.buffers()[2]
    ids = np.frombuffer(data, "<u2", places[-1]) if data else np.empty(0, "<u2")
    return ids[places[0] :], places - places[0]


def _aligned(documents: DataFrame, files: tuple[Shipped, Shipped]) -> DataFrame:
    """Per document its token ids of both kinds, and the number and digest of its groups."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = files[0].load(ByteTokens), files[1].load(PieceTokens)
        names = pa.array([f"{k}{mark}" for k in range(max(len(a.raw), len(b.raw))) for mark in ",|;"])
        sizes = [_sizes(a), _sizes(b)]
        for batch in batches:
            at = 0
            for run in slices(batch.column(1), SLICE_BYTES):
                (a_ids, a_ends), (b_ids, b_ends) = tokens(texts(run), a, b)
                found = list(overlaps(np.cumsum(sizes[0][a_ids]), np.cumsum(sizes[1][b_ids])))
                last_a, last_b = (np.concatenate([piece[k] for piece in found] or [np.empty(0, np.int64)]) for k in (2, 3))
                groups = np.diff(np.searchsorted(last_a, a_ends), prepend=0)
                columns = [
                    batch.column(0).slice(at, len(run)),
                    pa.array(np.diff(a_ends, prepend=0)),
                    pa.array(np.diff(b_ends, prepend=0)),
                    pa.array(groups),
                    pa.array(_digests(a_ids, b_ids, last_a, last_b, a_ends + b_ends, names)),
                    _packed(a_ids, a_ends),
                    _packed(b_ids, b_ends),
                ]
                at += len(run)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b"])

    columns = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a binary, b binary"
    return documents.mapInArrow(align, columns)


def _links(
    a: pa.Array, b: pa.Array, sizes: tuple[np.ndarray, np.ndarray], step: int = 1 << 19
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Piece by piece, the row and the pair of ids of each two overlapping tokens."""
    if not len(a):
        return
    (a_ids, a_places), (b_ids, b_places) = _unpacked(a), _unpacked(b)
    start = 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(a_places, a_places[start] + step, side="right")) - 1)
        own_a, own_b = a_ids[a_places[start] : a_places[stop]], b_ids[b_places[start] : b_places[stop]]
        row = np.repeat(np.arange(start, stop), np.diff(a_places[start : stop + 1]))
        for in_a, in_b, _, _ in overlaps(np.cumsum(sizes[0][own_a]), np.cumsum(sizes[1][own_b])):
            yield row[in_a], own_a[in_a].astype(np.int64) << 32 | own_b[in_b]
        start = stop


def _summed(rows: DataFrame, pairs: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """For each row its number of links, and what those of the given ``pairs`` add up to."""
    table = pairs.select("pair", "times", "best").toArrow().sort_by("pair")
    shipped = rows.sparkSession.sparkContext.broadcast([x.to_numpy() for x in table.columns])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        pairs, times, best = shipped.value
        for batch in batches:
            totals = np.zeros((3, len(batch)), np.int64)
            for row, keys in _links(batch.column(1), batch.column(2), sizes):
                totals[0] += np.bincount(row, minlength=len(batch))
                at = np.searchsorted(pairs, keys)
                known = np.append(pairs, -1)[at] == keys
                row, at = row[known], at[known]
                totals[1] += np.bincount(row[best[at]], minlength=len(batch))
                np.add.at(totals[2], row, times[at])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, totals)], ["row", "n_links", "n_best", "count_sum"])

    return rows.select("row", "a", "b").mapInArrow(add, "row long, n_links long, n_best long, count_sum long")


def align(documents: DataFrame, byte_file: str, piece_file: str, pairs: int = PAIRS) -> DataFrame:
    """Aligns the tokens of ``documents`` (doc_id, text) under two vocabularies.

    ``byte_file`` is a byte-level BPE tokenizer (A), ``piece_file`` a
    sentencepiece BPE model (B), both of at most 65,536 ids; both see a space before the text. Returns for
    each document ``a`` and ``b`` (token ids, two bytes each, little-endian), ``n_a`` and ``n_b`` (how many), ``n_groups`` and
    ``groups_sha256`` (runs of tokens between common ends), ``n_links``
    (overlapping tokens), ``count_sum`` (over links, how often the corpus links
    their two ids) and ``n_best`` (links of the id pair that is the commonest
    for its B id). Null and empty texts, and those that either vocabulary
    doesn't give back byte for byte, have no tokens, zeros and an empty digest.

    Counts of id pairs are held in blocks of at most about ``pairs``; each block
    is a pass over the stored ids, and documents add up what the passes find.
    """
    spark = documents.sparkSession
    files = shipped(spark, byte_file), shipped(spark, piece_file)
    path = new_run_dir(spark, "aligned")
    rows = _aligned(documents.select(F.col("doc_id").cast("long"), "text"), files)
    rows.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)

    sizes = files[0].load(_byte_sizes), files[1].load(_piece_sizes)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for *_, keys in _links(*batch.columns, sizes):
                keys, times = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], ["pair", "times"])

    counted = rows.select("a", "b").mapInArrow(linked, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    # An id of B has at most as many partners as A has ids.
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    best = F.col("times") == F.max("times").over(Window.partitionBy(b_id))
    table = new_run_dir(spark, "pairs")
    counted.withColumn("best", best).write.parquet(table)
    counted = spark.read.parquet(table)
    blocks = max(1, -(-counted.count() // pairs))
    own_block = F.pmod(F.xxhash64("pair"), F.lit(blocks))
    found = reduce(DataFrame.union, [_summed(rows, counted.where(own_block == k), sizes) for k in range(blocks)])
    kept = ["doc_id", "a", "b", "n_a", "n_b", "n_groups", "groups_sha256"]
    totals = found.groupBy("row").agg(F.max("n_links").alias("n_links"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(totals, "row").select(*kept, "n_links", "n_best", "count_sum")


def _byte_sizes(spec: bytes) -> np.ndarray:
    return _sizes(ByteTokens(spec))


def _piece_sizes(model: bytes) -> np.ndarray:
    return _sizes(PieceTokens(model))
