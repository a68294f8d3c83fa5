"""Token counts from a tokenizer compiled to finite-state transducers.

Counting tokens needs no token ids. A merge vocabulary behaves as a
deterministic transducer: what a byte changes depends only on the open
token prefixes before it, so each transition can carry the change of the token
count. States are compiled when a text first reaches them and then kept.

Texts are cut into chunks that advance together, one byte of every chunk a
step. A chunk's state map is constant from its first word start on; a prefix
scan over the chunks hands each its true entry state, from which the bytes
before that word start run once more.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wheelstats.llm.batches import by_slices, shipped
from wheelstats.llm.bpe import byte_letters

CHUNK = 256
#: Compiled states a worker keeps; beyond it the table is emptied and filled anew.
STATES = 1 << 17
#: Nodes with at most so many tokens below them have their states merged.
FEW = 128
NEVER = 1 << 40
START, WAITING = 0, 1
OTHER, LETTER, NUMBER, SPACE = range(4)


def character_classes() -> np.ndarray:
    """The splitting pattern's class of every code point."""
    classes = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            classes[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    classes[0xD800:0xE000] = OTHER
    return classes


def word_starts(codes: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the byte-level splitting pattern starts a word; ``first`` marks where texts start.

    A word is a run of one class with the space before it; of white space
    before a word the last character stands alone unless it is that space; an
    apostrophe that starts a word takes s, t, re, ve, m, ll or d with it.
    """
    kind = classes[codes]
    blank, space = kind == SPACE, codes == 32
    before_blank, before_space = np.roll(blank, 1), np.roll(space, 1)
    follows = np.roll(~blank & ~first, -1)
    follows[-1] = False
    start = np.where(blank, ~before_blank | follows, np.where(before_blank, ~before_space, kind != np.roll(kind, 1)))
    start |= first
    at = np.flatnonzero((codes == 39) & start)
    if len(at):
        room = np.concatenate([codes, [0, 0, 0]])
        ends = np.concatenate([first, [True, True, True]])
        one, two = np.where(ends[at + 1], 0, room[at + 1]), np.where(ends[at + 1] | ends[at + 2], 0, room[at + 2])
        short = np.isin(one, [ord(x) for x in "stmd"])
        long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        at, size = at[short | long], np.where(long, 3, 2)[short | long]
        start[at + 1] = False
        after = at + size
        start[after[after < len(start)]] = True
    return start


class Transducer:
    """Counts the tokens of byte-level BPE without producing them."""

    def __init__(self, spec: bytes) -> None:
        spec = json.loads(spec)
        vocab, byte_of = spec["model"]["vocab"], {x: byte for byte, x in enumerate(byte_letters())}
        self.special = re.compile("|".join(re.escape(token["content"]) for token in spec["added_tokens"]) or "(?!)")
        self.classes = character_classes()
        self.ranks: dict[tuple[int, int], int] = {}
        #: Per token, the symbols that stand at its left and right edge while it is merged, with their ranks.
        self.left = {vocab[x]: [(vocab[x], -1)] for x in byte_of}
        self.right = dict(self.left)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            token, a, b = vocab[a + b], vocab[a], vocab[b]
            self.ranks[a, b] = rank
            self.left[token] = [*self.left[a], (token, rank)]
            self.right[token] = [*self.right[b], (token, rank)]
        #: Prefixes of tokens as a tree: (node, byte) leads to a node; tokens by node; nodes that go on.
        self.tree: dict[tuple[int, int], int] = {}
        self.token: dict[int, int] = {}
        self.inner = {0}
        for name, number in vocab.items():
            node = 0
            for letter in name:
                self.inner.add(node)
                node = self.tree.setdefault((node, byte_of[letter]), len(self.tree) + 1)
            self.token[node] = number
        #: The tokens below each node that has few of them.
        self.below: dict[int, list[int]] = {}
        parents = {child: node for (node, _), child in self.tree.items()}
        for end, token in self.token.items():
            node = parents[end]
            while node and len(self.below.setdefault(node, [])) <= FEW:
                self.below[node].append(token)
                node = parents[node]
        self.alike: dict[tuple[int, int], int | None] = {}
        self.likeness: dict[tuple[int, tuple[bool, ...]], int] = {}
        self._empty()

    def _empty(self) -> None:
        self.states = [((0, -1, 0),), ()]
        self.numbers = {state: number for number, state in enumerate(self.states)}
        self.next = np.full(1024 * 256, -1, np.int32)
        self.change = np.zeros(1024 * 256, np.int8)
        self.next[WAITING * 256 : (WAITING + 1) * 256] = WAITING

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the bytes of two tokens gives these two tokens again:
        no pair across their border may come before the merges on either side of it."""
        if a < 0:
            return True
        xs, ys, i, j = self.right[a], self.left[b], 0, 0
        while True:
            x = xs[i + 1][1] if i + 1 < len(xs) else NEVER
            y = ys[j + 1][1] if j + 1 < len(ys) else NEVER
            rank = self.ranks.get((xs[i][0], ys[j][0]), NEVER)
            if rank < x and rank <= y and rank != NEVER:
                return False
            if x == y == NEVER:
                return True
            i, j = (i + 1, j) if x <= y else (i, j + 1)

    def _kind(self, node: int, before: int) -> int | None:
        """One token for all those that allow the same tokens to grow from ``node``; None if none can."""
        if (node, before) not in self.alike:
            kind = before
            if before >= 0 and len(grown := self.below[node]) <= FEW:
                apart = tuple(self._stay_apart(before, token) for token in grown)
                kind = -1 if all(apart) else self.likeness.setdefault((node, apart), before) if any(apart) else None
            self.alike[node, before] = kind
        return self.alike[node, before]

    def _compile(self, state: int, byte: int) -> None:
        """Adds one transition. A state lists the open token prefixes: their node,
        the token before them, and the tokens counted since they began."""
        grown, found = [], None
        for node, before, since in self.states[state]:
            child = self.tree.get((node, byte))
            if child is None:
                continue
            token = self.token.get(child)
            if found is None and token is not None and self._stay_apart(before, token):
                found = token, 1 - since
            if child in self.inner and (kind := self._kind(child, before)) is not None:
                grown.append((child, kind, since))
        token, change = found
        after = (*((node, before, since + change) for node, before, since in grown), (0, token, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            if len(self.states) * 256 > len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.change = np.concatenate([self.change, np.zeros_like(self.change)])
        self.next[state * 256 + byte], self.change[state * 256 + byte] = number, change

    def _advance(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = state * 256 + byte
        after = self.next[key]
        if len(after) and after.min() < 0:
            for missing in np.unique(key[after < 0]).tolist():
                self._compile(*divmod(missing, 256))
            after = self.next[key]
        return after, self.change[key]

    def changes(self, raw: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The change of the token count at each byte, given where words start."""
        chunks = -(-len(raw) // CHUNK)
        spare = chunks * CHUNK - len(raw)
        byte = np.ascontiguousarray(np.pad(raw, (0, spare)).reshape(chunks, CHUNK).T).astype(np.int32)
        begins = np.ascontiguousarray(np.pad(start, (0, spare)).reshape(chunks, CHUNK).T)
        out, state = np.zeros((CHUNK, chunks), np.int8), np.full(chunks, WAITING, np.int32)
        for step in range(CHUNK):
            state[begins[step]] = START
            state, out[step] = self._advance(state, byte[step])
        # Each chunk before its first word start takes the state that the scan hands on.
        heads = np.where(begins.any(axis=0), begins.argmax(axis=0), CHUNK)
        known = heads < CHUNK
        lanes = np.flatnonzero(heads > 0)
        lanes = lanes[lanes > 0]
        while len(lanes):
            ready = known[lanes - 1]
            now, lanes = lanes[ready], lanes[~ready]
            entry, step, chunk = state[now - 1], 0, now
            while len(chunk):
                entry, out[step, chunk] = self._advance(entry, byte[step, chunk])
                step += 1
                ended = heads[chunk] == step
                whole = chunk[ended & (heads[chunk] == CHUNK)]
                state[whole], known[whole] = entry[ended & (heads[chunk] == CHUNK)], True
                chunk, entry = chunk[~ended], entry[~ended]
        return out.T.reshape(-1)[: len(raw)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special token inside a text is one token."""
        if len(self.states) > STATES:
            self._empty()
        counts = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for number, text in enumerate(texts):
            found = self.special.split(text)
            counts[number] = len(found) - 1
            found = [part for part in found if part]
            parts += found
            owner += [number] * len(found)
        if not parts:
            return counts
        whole = "".join(parts)
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32).astype(np.int32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        begins = np.cumsum(sizes) - sizes
        first = np.zeros(len(codes), bool)
        first[begins] = True
        raw = np.frombuffer(whole.encode(), np.uint8)
        at = np.flatnonzero((raw & 0xC0) != 0x80)  # the first byte of each character
        start = np.zeros(len(raw), bool)
        start[at[word_starts(codes, first, self.classes)]] = True
        np.add.at(counts, owner, np.add.reduceat(self.changes(raw, start), at[begins], dtype=np.int64))
        return counts


def count_tokens(spark: SparkSession, text: Column | str, path: str) -> Column:
    """The number of tokens of each whole text under a byte-level BPE tokenizer file.

    A null or empty text has none. ``path`` names the file, which only the driver reads.
    """
    file = shipped(spark, path)

    @F.arrow_udf("bigint")
    def n_tokens(text: pa.Array) -> pa.Array:
        transducer = file.load(Transducer)
        return by_slices(text, lambda texts: pa.array(transducer.count(texts), pa.int64()), pa.int64())

    return n_tokens(text)
