"""URL filters, ranked search and token alignment against plain versions, on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wheelstats.llm import align, ranked_search, url_filters
from wheelstats.llm.bpe import byte_letters


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = re.sub("[A-Z]+", lambda x: x[0].lower(), host)
    fits = [
        (len(name + start), len(name), name + start, kind)
        for name, start, kind in rules
        if (host == name or host.endswith("." + name)) and path.startswith(start)
    ]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


@pytest.mark.parametrize("part", [1_000_000, 40])
def test_urls_by_many_rules(spark, part, monkeypatch):
    monkeypatch.setattr(url_filters, "BITS", 3)  # small filters err often, so that the cascade gets several levels
    chance = random.Random(3)
    host = lambda: ".".join(chance.choice("abcd") for _ in range(chance.randint(1, 4)))
    path = lambda: "/" + "".join(chance.choice("xy/") for _ in range(chance.randint(0, 3)))
    kinds = {(host(), path()): chance.choice(["block", "allow"]) for _ in range(120)}
    rules = [(*place, kind) for place, kind in kinds.items()]
    urls = [f"http://{host()}{path()}" for _ in range(900)]
    urls += [None, "", "a.b/x", "http://", "HTTP://A.B.C/X?q", "http://b#/x", "http://ä.B/x\ny", "http://a" + ".b" * 5000, *urls[:50]]
    rows = spark.createDataFrame(list(enumerate(urls)), "judged int, url string")
    found = url_filters.judge(rows, spark.createDataFrame(rules, "host string, path string, verdict string"), into="v", part=part)
    for row in found.collect():
        assert tuple(row.v) == plain_verdict(row.url, rules), row.url


def test_urls_without_rules(spark):
    rules = spark.createDataFrame([("net", "/", "allow"), ("NET", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    rows = spark.createDataFrame([("http://x.net/",), ("http://x.net",)], "url string")
    assert [x.judged.verdict for x in url_filters.judge(rows, rules).collect()] == ["block", "allow"]
    assert {x.judged.verdict for x in url_filters.judge(rows, rules.limit(0)).collect()} == {"allow"}
    assert url_filters.judge(rows.limit(0), rules).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(documents, items, top):
    split = lambda text: TERM.findall(re.sub("[A-Z]+", lambda x: x[0].lower(), text or ""))
    docs = [(number, Counter(split(text))) for number, text in documents]
    docs = [(number, own, sum(own.values())) for number, own in docs if own]
    total, holding = sum(n for *_, n in docs), Counter(term for _, own, _ in docs for term in own)
    out = set()
    for item, text in items:
        scored = []
        for number, own, n in docs:
            m = 75 + 25 * n * len(docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 12 * m))
                for term in split(text)
                if term in own
            )
            if score > 0 and number is not None:
                scored.append((-score, number))
        out |= {(item, rank, number, -score) for rank, (score, number) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("block", [1000, 4])
def test_ranked_search(spark, block, monkeypatch):
    monkeypatch.setattr(ranked_search, "SCORES", 4000)
    chance = random.Random(4)
    words = ["the", "of", "Éa", "x1", "日本", *(f"w{k}" for k in range(40))]
    text = lambda n: chance.choice([" ", ", ", "-"]).join(chance.choices(words, range(len(words), 0, -1), k=n))
    documents = [(k, text(chance.randint(1, 40))) for k in range(300)]
    documents += [(900, None), (901, ""), (902, "..."), (None, "the w1"), (903, "the " * 20_000), *((1000 + k, "The w3") for k in range(30))]
    items = [(f"i{k}", text(chance.randint(1, 25))) for k in range(14)] + [("none", "absent"), ("empty", None), (None, "w3")]
    frame = spark.createDataFrame([(k, t, 1) for k, t in documents], "doc_id long, text string, score int").repartition(5)
    found = ranked_search.search(frame, spark.createDataFrame([*items, items[0]], "item_id string, text string"), top=7, block=block)
    assert {(x.item_id, x["rank"], x.doc_id, x.score) for x in found.collect()} == plain_ranking(documents, items, 7)


def test_ranked_search_of_nothing(spark, frame):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(frame(["a", None]).limit(0), items).count() == 0
    assert ranked_search.search(frame(["a", None]), items.limit(0)).count() == 0


def test_shared_sets_are_summed_once():
    texts = [Counter([0, 1, 2, 3, k]) for k in range(4, 10)] + [Counter([0, 1, 2, 2])]
    plan = ranked_search.share(texts)
    assert plan.sums and max(map(len, plan.texts)) <= 3
    value = np.arange(1, 11) ** 3
    sums = ranked_search.scores(plan, np.arange(10), np.zeros(10, int), value, 1)[:, 0]
    assert sums.tolist() == [sum(value[term] * times for term, times in own.items()) for own in texts]


def test_merge_pieces_of_any_size():
    chance = np.random.default_rng(5)
    for _ in range(60):
        end = chance.integers(1, 60)
        a, b = (np.append(np.flatnonzero(chance.random(end) < 0.5), end) for _ in range(2))
        want = {(int((a < x).sum()), int((b < x).sum())) for x in {*a, *b}}
        closed = {(a.tolist().index(x), b.tolist().index(x)) for x in {*a.tolist()} & {*b.tolist()}}
        for size in (1, 2, 3, 7, 1000):
            pieces = list(align.overlaps(a, b, size))
            links = [pair for piece in pieces for pair in zip(piece[0].tolist(), piece[1].tolist(), strict=True)]
            assert len(links) == len(want) and set(links) == want
            assert {pair for piece in pieces for pair in zip(piece[2].tolist(), piece[3].tolist(), strict=True)} == closed


@pytest.mark.parametrize("pairs", [1_000_000, 20])
def test_alignment_against_both_libraries(spark, frame, tokenizers_dir, pairs):
    paths = [os.path.join(tokenizers_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    name = {number: bytes(byte_of.get(x, 0) for x in letters) for letters, number in a.get_vocab().items()}
    piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    # Made up: spaces, control strings and letters that the vocabularies cut differently.
    texts = [None, "", " ", "  ", " x", "x ", "a  b   ", "<|endoftext|> </s><s> <unk> <0x41>", "▁ x", "\0\n\n\t z", "naïve 日本語 😀👍🏽 ﬁ", "word " * 300, "=" * 5000]
    texts += ["unbelievable internationalisation of tokenizers"] * 3
    want, links = [], Counter()
    for number, text in enumerate(texts, 1):
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        ends = [np.cumsum([len(x) for x in map(kind, own)]).tolist() for kind, own in zip((name.__getitem__, piece), ids, strict=True)]
        if text and any(b"".join(map(kind, own)) != (" " + text).encode() for kind, own in zip((name.__getitem__, piece), ids, strict=True)):
            ids, ends = ([], []), [[], []]
        own = [(ids[0][sum(y < x for y in ends[0])], ids[1][sum(y < x for y in ends[1])]) for x in {*ends[0], *ends[1]}]
        links.update(own)
        want.append((number, *map(list, ids), len({*ends[0]} & {*ends[1]}), own))
    best = defaultdict(int)
    for (_, other), times in links.items():
        best[other] = max(best[other], times)
    found = align.align(frame(texts), *paths, pairs=pairs).drop("groups_sha256", "n_a", "n_b").orderBy("doc_id").collect()
    found = [(row[0], *(np.frombuffer(ids, "<u2").tolist() for ids in row[1:3]), *row[3:]) for row in found]
    assert found == [
        (*row, len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own)) for *row, own in want
    ]
    assert want[8][1] == [] and want[10][1] != []
    assert align.align(frame(texts).where(F.lit(False)), *paths).count() == 0


def test_digest_of_groups():
    import hashlib

    import pyarrow as pa

    names = pa.array([f"{k}{mark}" for k in range(10) for mark in ",|;"])
    a, b = np.array([1, 2, 3, 9]), np.array([1, 2, 3, 8])
    found = align._digests(a, b, np.array([1, 2, 3]), np.array([0, 2, 3]), np.array([6, 6, 8]), names)
    assert found == [hashlib.sha256(b"1,2|1;3|2,3").hexdigest(), "", hashlib.sha256(b"9|8").hexdigest()]
