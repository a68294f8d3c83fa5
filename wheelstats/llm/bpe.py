"""BPE encoding and decoding in batched numpy merge rounds.

A text falls into pieces at white space, and pieces repeat a lot. The pieces a
worker has not met yet are encoded together: the symbols of all their words lie
in one flat array, and each round finds every word's lowest-ranked pair by
binary search over the sorted pair keys and merges it wherever it occurs. Only
words that still have a pair take part in the next round.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wheelstats.llm.batches import by_slices, shipped

#: Pieces a worker remembers; beyond it the memory is emptied and filled anew.
REMEMBERED = 250_000
#: Unicode white space; Python's \s also holds four control characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern that byte-level vocabularies use unless they state one.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, the others from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters, spare = [], 0x100
    for byte in range(256):
        letters.append(chr(byte if byte in printable else spare))
        spare += byte not in printable
    return letters


class _Pieces(dict):
    """Numbers pieces in the order they are first met."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class Bpe:
    """Byte-level BPE as a tokenizer file (JSON) states it.

    Supported are the forms of the public vocabularies: an optional
    normalisation to composed lower-case text, splitting by the byte-level
    pattern or by a stated one that leaves white space out, and an optional
    word-end suffix. Special tokens inside texts become their own ids.
    """

    def __init__(self, spec: bytes) -> None:
        spec = json.loads(spec)
        model, before = spec["model"], spec["pre_tokenizer"]
        self.suffix = model["end_of_word_suffix"] or ""
        steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        self.compose, self.lower = "NFC" in steps, "Lowercase" in steps
        stated = [s["pattern"]["Regex"] for s in before.get("pretokenizers", []) if s["type"] == "Split"]
        self.words = regex.compile(stated[0] if stated else BYTE_LEVEL).findall
        self.pieces_of = re.compile(
            f"[^{SPACE}]+" if stated else f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
        ).findall

        vocab: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        names = {number: name for name, number in {**vocab, **self.special}.items()}
        self.names = [names.get(number, "") for number in range(max(names) + 1)]
        self.width = len(self.names)
        letters = byte_letters()
        self.first = np.array([vocab[x] for x in letters], np.int64)
        self.last = np.array([vocab[x + self.suffix] for x in letters], np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids, self.ends = _Pieces(), array("i"), array("q", [0])
        for name, number in self.special.items():
            self.pieces[name, number]  # a tuple, so that no piece of text equals it
        self.pieces.new.clear()
        self.ids.extend(self.special.values())
        self.ends.extend(range(1, len(self.special) + 1))

    def encode_words(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many each word has.

        ``raw`` holds the words' bytes one after the other.
        """
        symbols, ends = self.first[raw], np.cumsum(lengths)
        symbols[ends - 1] = self.last[raw[ends - 1]]
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank, done = np.full(len(raw), NO_RANK), []
        stale = np.ones(len(raw), bool)
        while len(symbols):
            at = np.flatnonzero(stale[:-1] | stale[1:])  # pairs that the last round has changed
            key = symbols[at] * self.width + symbols[at + 1]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[found] == key) & (word[at] == word[at + 1])
            rank[at] = np.where(known, self.ranks[found], NO_RANK)
            rank[-1] = NO_RANK
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, begins)
            best = np.repeat(lowest, np.diff(np.append(begins, len(word))))
            stays = best != NO_RANK
            done.append((word[~stays], symbols[~stays]))
            at = np.flatnonzero((rank == best) & stays)
            if len(at):  # of overlapping pairs (aaa) every second one merges, from the left
                run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stale = np.zeros(len(word), bool)
            stale[at], stays[at + 1] = True, False
            word, symbols, rank, stale = (x[stays] for x in (word, symbols, rank, stale))
        if not done:
            return np.empty(0, np.int64), np.zeros(len(lengths), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _learn(self, pieces: list[str]) -> None:
        """Encodes pieces met for the first time and remembers their ids."""
        words = [[word.encode() for word in self.words(piece)] for piece in pieces]
        every = [word for piece in words for word in piece]
        lengths = np.fromiter(map(len, every), np.int64, len(every))
        ids, sizes = self.encode_words(np.frombuffer(b"".join(every), np.uint8), lengths)
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([len(piece) for piece in words], dtype=np.int64)]
        self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.int32).tobytes())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids end."""
        if len(self.pieces) > REMEMBERED:
            self._forget()
        pieces, counts = [], []
        for text in texts:
            before = len(pieces)
            for part in self.at_special(text) if self.special else [text]:
                if part in self.special:
                    pieces.append((part, self.special[part]))
                    continue
                part = unicodedata.normalize("NFC", part) if self.compose else part
                # a capital sigma becomes the same letter wherever it stands
                part = part.replace("Σ", "σ").lower() if self.lower else part
                pieces += self.pieces_of(part)
            counts.append(len(pieces) - before)
        number = np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces))
        if self.pieces.new:
            self._learn(self.pieces.new)
            self.pieces.new = []
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.int32)
        start, size = ends[number], ends[number + 1] - ends[number]
        total = np.append(0, np.cumsum(size))
        out = ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        return out, total[np.cumsum(counts, dtype=np.int64)]


def _names(spec: bytes) -> tuple[pa.Array, str | bytes]:
    """What each token id decodes to, and what stands between two tokens."""
    tokenizer = Bpe(spec)
    if not json.loads(spec)["decoder"]:
        return pa.array(tokenizer.names, pa.string()), " "
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    plain = tokenizer.special
    raw = [name.encode() if name in plain else bytes(byte_of[x] for x in name) for name in tokenizer.names]
    return pa.array(raw, pa.binary()), b""


def encode(spark: SparkSession, text: Column | str, path: str) -> Column:
    """Token ids (array of int) of each whole text, special tokens only where the text has them.

    A null or empty text has no tokens. ``path`` names the tokenizer file,
    which only the driver reads.
    """
    file = shipped(spark, path)

    @F.arrow_udf("array<int>")
    def token_ids(text: pa.Array) -> pa.Array:
        def work(texts: list[str]) -> pa.Array:
            ids, ends = file.load(Bpe).encode(texts)
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))

        return by_slices(text, work, pa.list_(pa.int32()))

    return token_ids(text)


def decode(spark: SparkSession, ids: Column | str, path: str) -> Column:
    """The text of each array of token ids, special tokens kept.

    With a byte-level decoder in the tokenizer file the bytes are put together
    again (exactly the encoded text if it was not normalised); without a
    decoder the token names are joined by spaces. Null or no ids give the empty text.
    """
    file = shipped(spark, path)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        names, between = file.load(_names)
        out = []
        for ends, run in _runs(ids):
            joined = pc.binary_join(pa.ListArray.from_arrays(ends, names.take(run)), between)
            out += [x.decode("utf-8", "replace") for x in joined.to_pylist()] if between == b"" else joined.to_pylist()
        return pa.array(out, pa.string())

    return decoded(ids)


def _runs(ids: pa.Array, limit: int = 1 << 20):
    """Offsets and values of runs of rows with about ``limit`` ids in all."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    values, ends, start = ids.flatten(), np.append(0, np.cumsum(sizes, dtype=np.int64)), 0
    while start < len(ids):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        own = ends[start : stop + 1]
        yield pa.array(own - own[0], pa.int32()), values.slice(own[0], own[-1] - own[0])
        start = stop
