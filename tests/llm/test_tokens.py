"""Token ids, decoding, counts and training-order shards against the tokenizers library."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from wheelstats.llm import bpe, token_counts, training_order

LETTERS = [*"abcXYZ'’ \n\t .,!é\x1c\x85\xa0​Σςσİıß²3٣七字😀́_-<|>#", "'s", "'re", "'ll", "aaaa", "    ", "<|endoftext|>", "<|startoftext|>"]


def odd_texts(count: int) -> list[str]:
    """Made-up texts of awkward characters, runs, marks and special tokens, and a very long one."""
    chance = random.Random(3)
    texts = ["".join(chance.choices(LETTERS, k=chance.randrange(50))) for _ in range(count)]
    return [*texts, "", "a" * 3000, "é" * 700, "the cat's hat " * 3000, "'", "x'", "'r"]


def library(folder, name):
    return Tokenizer.from_file(os.path.join(folder, name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_text_equal_the_library(spark, frame, tokenizers_dir, name):
    path, known = os.path.join(tokenizers_dir, name), library(tokenizers_dir, name)
    texts = [*odd_texts(600), None, None]
    rows = frame(texts).withColumn("found", bpe.encode(spark, "text", path))
    rows = rows.withColumn("words", bpe.decode(spark, "found", path)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert row["found"] == ids and row["words"] == known.decode(ids, skip_special_tokens=False)


def test_byte_level_decoding_is_exact(spark, frame, tokenizers_dir):
    path, texts = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), odd_texts(200)
    ids = frame(texts).withColumn("found", bpe.encode(spark, "text", path))
    back = ids.select(bpe.decode(spark, "found", path).alias("back"), "text").collect()
    assert all(row["back"] == row["text"] for row in back)


def test_counts_equal_the_library(spark, frame, tokenizers_dir):
    path, known = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), library(tokenizers_dir, "byte_bpe_50k.json")
    texts = [*odd_texts(1500), None]
    rows = frame(texts).select("doc_id", token_counts.count_tokens(spark, "text", path).alias("n")).orderBy("doc_id")
    want = [len(known.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert [row["n"] for row in rows.collect()] == want
    assert frame([]).select(token_counts.count_tokens(spark, "text", path)).count() == 0


def test_counts_do_not_depend_on_chunks(tokenizers_dir, monkeypatch):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), "rb") as file:
        transducer = token_counts.Transducer(file.read())
    texts = odd_texts(300)
    whole = transducer.count(texts).tolist()
    for size in (3, 50):
        monkeypatch.setattr(token_counts, "CHUNK", size)
        assert transducer.count(texts).tolist() == whole


@pytest.mark.parametrize("count", [1, 2, 3, 64, 1000, 4097])
def test_every_sequence_has_one_slot(count):
    numbers = np.arange(count)
    slots = training_order.permute(numbers, count, key=5)
    assert sorted(slots) == list(numbers)
    assert (training_order.permute(slots, count, key=5, inverse=True) == numbers).all()
    if count > 100:
        assert (slots != training_order.permute(numbers, count, key=6)).mean() > 0.9


def test_shards_hold_all_tokens_in_slot_order(spark, frame, tokenizers_dir):
    path, known = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), library(tokenizers_dir, "byte_bpe_50k.json")
    texts, out = [*odd_texts(120), None], os.path.join(tempfile.mkdtemp(prefix="shards-"), "out")
    length, per_shard = 64, 50
    placed = training_order.write_shards(frame(texts), path, out, key=1, length=length, per_shard=per_shard)
    placed = {row["slot"]: row for row in placed.collect()}
    back = {row["slot"]: np.frombuffer(row["tokens"], "<u2") for row in
            training_order.read_shards(spark, out, length, per_shard).collect()}
    assert sorted(placed) == sorted(back) == list(range(len(placed)))
    used = Counter()
    for slot, row in placed.items():
        tokens = back[slot][: row["n_tokens"]]
        used.update(tokens.tolist())
        assert (back[slot][row["n_tokens"] :] == 50256).all()
        # a reader finds the record by seeking
        folder = os.path.join(out, f"shard={row['shard']}")
        (name,) = [x for x in os.listdir(folder) if x.startswith("part-")]
        with open(os.path.join(folder, name), "rb") as file:
            file.seek(row["byte_offset"])
            assert file.read(2 * length) == back[slot].tobytes()
    want = Counter(x for text in texts for x in [*known.encode(text or "", add_special_tokens=False).ids, 50256])
    assert used == want
    assert set().union(*(row["doc_ids"] for row in placed.values())) == set(range(1, len(texts) + 1))


def test_other_splits_between_both_readings(spark, frame, tokenizers_dir, monkeypatch):
    """Cores come and go between the count and the encoding; every sequence is written once all the same."""
    path, folder = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), tempfile.mkdtemp(prefix="splits-")
    texts = odd_texts(400)
    frame(texts).repartition(6).write.parquet(f"{folder}/in")

    def stored(df):
        out = plain_stored(df)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
        return out

    plain_stored = training_order.stored
    monkeypatch.setattr(training_order, "stored", stored)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "16")
    try:
        placed = training_order.write_shards(spark.read.parquet(f"{folder}/in"), path, f"{folder}/out", length=64, per_shard=50)
        slots = sorted(row["slot"] for row in placed.collect())
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    back = {row["slot"]: row["tokens"] for row in training_order.read_shards(spark, f"{folder}/out", 64, 50).collect()}
    assert slots == sorted(back) == list(range(len(slots)))
    known = library(tokenizers_dir, "byte_bpe_50k.json")
    holding = {row["slot"]: row["doc_ids"] for row in placed.collect()}
    for slot, ids in holding.items():
        if len(ids) > 2:  # a document in the middle stands whole in its record
            tokens = " ".join(map(str, np.frombuffer(back[slot], "<u2").tolist()))
            whole = [k for k in ids if " ".join(map(str, known.encode(texts[k - 1], add_special_tokens=False).ids)) in tokens]
            assert len(whole) >= len(ids) - 2
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_no_documents_give_no_shards(frame, tokenizers_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="shards-"), "out")
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    assert training_order.write_shards(frame([]), path, out).count() == 0
