"""Token sequences written in training order, as shards of fixed-size records.

Training reads sequences in random order. Here that order is laid out once: a
keyed permutation gives every sequence its own slot, and shards hold the slots
in order, so a reader goes through files from front to back and resumes at any
step by seeking. The permutation is a Feistel network on the smallest even
number of bits that holds all slots; results beyond the last slot are permuted
again until they fall inside.

A record is ``length`` token ids of two bytes (little-endian, unused places
filled with the end token) and a line feed; record ``k`` of a shard starts at
byte ``k * (2 * length + 1)``.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelstats.llm.batches import Shipped, shipped, slices, texts
from wheelstats.llm.bpe import Bpe
from wheelstats.llm.token_counts import character_classes, word_starts
from wheelstats.session import stored

ROUNDS = 6
#: Text bytes handled at once; a worker's arrays take about 60 times as much.
SLICE_BYTES = 1 << 20


def _feistel(values: np.ndarray, half: int, key: int, rounds: range) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = values >> np.uint64(half), values & mask
    backwards = rounds.step < 0
    for turn in rounds:
        known = left if backwards else right
        salt = int.from_bytes(hashlib.blake2b(f"{key} {turn}".encode(), digest_size=8).digest(), "little")
        mixed = (known ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed >> np.uint64(32)) & mask
        left, right = (right ^ mixed, left) if backwards else (right, left ^ mixed)
    return left << np.uint64(half) | right


def permute(values: np.ndarray, count: int, key: int, inverse: bool = False) -> np.ndarray:
    """The slot of each sequence number below ``count``, or with ``inverse`` the number in each slot."""
    half = max(1, -(-(count - 1).bit_length() // 2))
    rounds = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)
    out = _feistel(values.astype(np.uint64), half, key, rounds)
    while len(beyond := np.flatnonzero(out >= count)):
        out[beyond] = _feistel(out[beyond], half, key, rounds)
    return out.astype(np.int64)


class WordEncoder(Bpe):
    """Byte-level BPE of texts whose words stay bytes in one array.

    A word is known by a 64-bit hash, which prefix sums give for all words at
    once; only words not met before are encoded.
    """

    KNOWN = 1 << 18
    BASE = 0x9E3779B97F4A7C15

    def __init__(self, spec: bytes) -> None:
        super().__init__(spec)
        self.classes, self.powers = character_classes(), [np.empty(0, np.uint64)] * 2
        self._start()

    def _start(self) -> None:
        self.hashes, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.known_ids, self.known_ends = array("H"), array("q", [0])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As in ``Bpe``; texts that hold special tokens take its way."""
        whole = "".join(texts)
        if not whole or any(name in whole for name in self.special):
            return super().encode(texts)
        if len(self.hashes) > self.KNOWN:
            self._start()
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32).astype(np.int32)
        raw = np.frombuffer(whole.encode(), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        first = np.zeros(len(codes) + 1, bool)
        first[np.append(0, ends)] = True
        places = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        begins = places[:-1][word_starts(codes, first[:-1], self.classes)]
        lengths = np.diff(np.append(begins, len(raw)))
        hashes, one, number = np.unique(self._hashes(raw, begins, lengths), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes)
        if len(new):
            size = lengths[one[new]]
            offsets = np.repeat(begins[one[new]] - np.cumsum(size) + size, size)
            ids, sizes = self.encode_words(raw[offsets + np.arange(len(offsets))], size)
            slots = len(self.known_ends) - 1 + np.arange(len(new))
            self.known_ends.frombytes((np.cumsum(sizes) + len(self.known_ids)).astype(np.int64).tobytes())
            self.known_ids.frombytes(ids.astype(np.uint16).tobytes())
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.slots = np.insert(self.slots, at[new], slots)
            at = np.searchsorted(self.hashes, hashes)
        slot = self.slots[at][number]
        known_ends, known_ids = np.frombuffer(self.known_ends, np.int64), np.frombuffer(self.known_ids, np.uint16)
        start, size = known_ends[slot], known_ends[slot + 1] - known_ends[slot]
        total = np.append(0, np.cumsum(size))
        ids = known_ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begins, places[ends])]

    def _hashes(self, raw: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A polynomial of each word's bytes, from sums over the whole array."""
        if len(self.powers[0]) < len(raw):
            factors = (self.BASE, pow(self.BASE, -1, 1 << 64))
            self.powers = [np.multiply.accumulate(np.full(len(raw), x, np.uint64)) for x in factors]
        power, back = self.powers
        sums = np.append(np.uint64(0), np.cumsum((raw + np.uint64(1)) * power[: len(raw)]))
        return (sums[begins + lengths] - sums[begins]) * back[begins]


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Spark cuts files by the number of cores that it has just then; inside, it goes on as at the start."""
    names = ("spark.sql.files.minPartitionNum", "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name, None) for name in names}
    fixed = before | {names[0]: before[names[0]] or str(spark.sparkContext.defaultParallelism)}

    def put(values: dict[str, str | None]) -> None:
        for name, value in values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    put(fixed)
    try:
        yield
    finally:
        put(before)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Runs of rows from one part of an input file (column ``block``); other input goes by its partition."""
    names = batch.column(2).to_pylist()
    starts = [k for k, name in enumerate(names) if not k or name != names[k - 1]]
    for start, stop in zip(starts, [*starts[1:], len(names)], strict=True):
        name = names[start] if not names[start].startswith(":") else f"partition {TaskContext.get().partitionId()}"
        yield name, batch.slice(start, stop - start)


def _counted(documents: DataFrame, file: Shipped) -> DataFrame:
    """Per document its place in the token stream of its input block; an end token follows each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, last = 0, None
        tokenizer = file.load(WordEncoder, alone=True)
        for batch in batches:
            for block, rows in _blocks(batch):
                at = at if block == last else 0
                last = block
                runs = [tokenizer.encode(texts(run))[1] for run in slices(rows.column(1), SLICE_BYTES)]
                sizes = np.concatenate([np.diff(run, prepend=0) + 1 for run in runs])
                ends = at + np.cumsum(sizes)
                at = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(rows)), rows.column(0), pa.array(ends - sizes), pa.array(ends)],
                    ["block", "doc_id", "first", "end"],
                )

    return documents.mapInArrow(count, "block string, doc_id long, first long, end long")


def write_shards(
    documents: DataFrame, tokenizer: str, path: str, key: int = 0, length: int = 2048, per_shard: int = 2048
) -> DataFrame:
    """Writes all ``documents`` (doc_id, text) as token records in training order below ``path``.

    Documents follow one another in the sequences, each with an end token; the
    last sequence of an input block (a part of a file) is filled up. Null texts
    are empty and give their end token only; documents without an id are written
    but not listed. ``tokenizer`` is a byte-level BPE file of fewer than 65,536 ids
    whose first special token ends texts. The documents are read twice, from the
    same blocks; a block that the first reading didn't have is an error. Input
    that isn't read from files must come out alike when it is computed again.

    Returns a row per sequence: ``slot``, ``shard``, ``byte_offset`` in the shard's
    file, ``n_tokens`` in use, and ``doc_ids`` of the documents it holds parts of.
    """
    spark, file = documents.sparkSession, shipped(documents.sparkSession, tokenizer)
    block = F.concat_ws(":", F.input_file_name(), F.input_file_block_start())
    documents = documents.select(F.col("doc_id").cast("long"), "text", block.alias("block"))
    with _same_splits(spark):
        return _write(documents, file, path, key, length, per_shard)


def _write(documents: DataFrame, file: Shipped, path: str, key: int, length: int, per_shard: int) -> DataFrame:
    spark = documents.sparkSession
    placed = stored(_counted(documents, file))
    # One number for each input block.
    totals = placed.groupBy("block").agg(F.max("end")).orderBy("block").collect()
    starts, count = {}, 0
    for block, tokens in totals:
        starts[block] = count
        count += -(-tokens // length)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = file.load(WordEncoder, alone=True)
        end = next(iter(tokenizer.special.values()))
        number, rest, last = 0, np.empty(0, np.uint16), None

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            lines = tokens.reshape(-1, length).astype("<u2")
            slots = permute(np.arange(number, number + len(lines)), count, key)
            number += len(lines)
            ends = np.arange(len(lines) + 1, dtype=np.int32) * 2 * length
            data = pa.Array.from_buffers(pa.binary(), len(lines), [None, pa.py_buffer(ends), pa.py_buffer(lines.tobytes())])
            return pa.RecordBatch.from_arrays([pa.array(slots), data], ["slot", "tokens"])

        for batch in batches:
            for block, own in _blocks(batch):
                if block != last:
                    if len(rest):
                        yield rows(np.pad(rest, (0, length - len(rest)), constant_values=end))
                    number, rest, last = starts[block], np.empty(0, np.uint16), block
                for run in slices(own.column(1), SLICE_BYTES):
                    ids, ends = tokenizer.encode(texts(run))
                    stream = np.concatenate([rest, np.insert(ids, ends, end).astype(np.uint16)])
                    whole = len(stream) // length * length
                    rest = stream[whole:]
                    if whole:
                        yield rows(stream[:whole])
        if len(rest):
            yield rows(np.pad(rest, (0, length - len(rest)), constant_values=end))

    shards = max(1, -(-count // per_shard))
    # A task writes many neighbouring shards in turn.
    writers = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    (
        documents.mapInArrow(records, "slot long, tokens binary")
        .withColumn("shard", shard)
        .repartitionById(writers, F.floor(F.col("shard") * writers / shards).cast("int"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("tokens").cast("string"))
        .write.partitionBy("shard")
        .option("lineSep", "\n")
        .text(path)
    )

    @F.arrow_udf("bigint")
    def slot(number: pa.Array) -> pa.Array:
        return pa.array(permute(number.to_numpy(), count, key))

    parts = placed.select(
        "block",
        "doc_id",
        "first",
        "end",
        F.explode(F.sequence(F.floor(F.col("first") / length), F.floor((F.col("end") - 1) / length))).alias("k"),
    )
    used = F.least("end", (F.col("k") + 1) * length) - F.greatest("first", F.col("k") * length)
    sequences = parts.groupBy("block", "k").agg(
        F.sum(used).alias("n_tokens"), F.sort_array(F.collect_set("doc_id")).alias("doc_ids")
    )
    numbers = spark.createDataFrame(list(starts.items()), "block string, start long")
    sequences = sequences.join(numbers, "block").select(slot(F.col("start") + F.col("k")).alias("slot"), "n_tokens", "doc_ids")
    return sequences.select(
        "slot", shard.alias("shard"), (F.col("slot") % per_shard * (2 * length + 1)).alias("byte_offset"), "n_tokens", "doc_ids"
    )


def read_shards(spark: SparkSession, path: str, length: int = 2048, per_shard: int = 2048) -> DataFrame:
    """The records below ``path``: ``slot`` and ``tokens`` (two bytes each)."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, 2 * length + 1)
                for start in range(0, len(lines), 1024):
                    part = lines[start : start + 1024, :-1]
                    slots = shard * per_shard + start + np.arange(len(part))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(slots), pa.array([line.tobytes() for line in part], pa.binary())], ["slot", "tokens"]
                    )

    files = spark.read.format("binaryFile").load(path)
    return files.select(F.col("shard").cast("long"), "content").mapInArrow(records, "slot long, tokens binary")
