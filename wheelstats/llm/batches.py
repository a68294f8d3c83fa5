"""Helpers shared by the text operators that run in Arrow batches."""

from __future__ import annotations

import gc
import hashlib
import os
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Text bytes handled at once, which bounds a Python worker's memory whatever
#: the number and length of the texts in an Arrow batch.
SLICE_BYTES = 4 << 20

_kept: dict[Any, Any] = {}


def kept(key: Any, build: Callable[[], Any]) -> Any:
    """What ``build`` makes, made once per Python worker for each of the last eight keys."""
    if key not in _kept:
        while len(_kept) >= 8:
            del _kept[next(iter(_kept))]
        _kept[key] = build()
    return _kept[key]


def forget() -> None:
    """Frees what earlier steps left in this worker, and gives the memory back."""
    _kept.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of rows of about ``limit`` text bytes; a longer text is a run of its own."""
    if not len(column):
        return
    lengths = pc.fill_null(pc.binary_length(column), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def texts(column: pa.Array) -> list[str]:
    """The column's strings, a null one as the empty text."""
    return [text or "" for text in column.to_pylist()]


def by_slices(column: pa.Array, work: Callable[[list[str]], pa.Array], kind: pa.DataType) -> pa.Array:
    """``work`` applied to each run of texts, its results joined in order."""
    parts = [work(texts(part)) for part in slices(column)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Shipped(NamedTuple):
    """A file's bytes for every Python worker, and a digest that tells files apart."""

    digest: str
    data: Broadcast

    def load(self, build: Callable[[bytes], Any], alone: bool = False) -> Any:
        """What ``build`` makes of the bytes, made once per worker; ``alone`` frees what earlier steps left before."""
        if alone and (build, self.digest) not in _kept:
            forget()
        return kept((build, self.digest), lambda: build(self.data.value))


def shipped(spark: SparkSession, path: str) -> Shipped:
    """A vocabulary file as a broadcast; its size is the file's, whatever the corpus."""
    with open(path, "rb") as file:
        data = file.read()
    return Shipped(hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data))
