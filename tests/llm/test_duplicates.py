"""Near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from wheelstats.llm import decontaminate, simhash


def plain_fingerprint(text: str | None, length: int) -> int:
    words = "".join(x.lower() if "A" <= x <= "Z" else x for x in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [word for word in words.split(" ") if word]
    shingles = [" ".join(words[k : k + length]) for k in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(values: list[int], distance: int) -> list[int]:
    """For each value the smallest position that links lead to."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a in range(len(values)):
            for b in range(a):
                if (values[a] ^ values[b]).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprints(frame):
    texts = [None, "", " \n\t", "One", "one two", "A b c D e f g", "É é\x0bx y\xa0z w", "a b c " * 50]
    rows = frame(texts).select("doc_id", simhash.fingerprint("text", 3).alias("f")).orderBy("doc_id").collect()
    assert [row["f"] % 2**64 for row in rows] == [plain_fingerprint(text, 3) for text in texts]


def clustered(chance: random.Random, count: int) -> list[int]:
    """Random fingerprints, chains of near ones and one dense cluster."""
    values = [chance.getrandbits(64) for _ in range(count)]
    for _ in range(count):
        value = chance.choice(values[-20:])
        for _ in range(chance.randrange(1, 5)):
            value ^= 1 << chance.randrange(64)
        values.append(value)
    values += [values[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    values = list(dict.fromkeys(values))
    chance.shuffle(values)
    return values


def test_index_search_equals_brute_force():
    values = clustered(random.Random(1), 150)
    for sizes in ([len(values)], [1, 2, 30, len(values) - 33]):
        found = simhash.search(np.array(values, np.uint64), np.array(sizes), 3)
        start, want = 0, []
        for size in sizes:
            want += [start + k for k in reachable(values[start : start + size], 3)]
            start += size
        assert found.tolist() == want


@pytest.mark.parametrize("largest", [1 << 14, 20])
def test_groups_equal_brute_force(spark, monkeypatch, largest):
    """The same groups, however often large parts of the index are divided."""
    monkeypatch.setattr(simhash, "GROUP", largest)
    values = clustered(random.Random(2), 80)
    rows = spark.createDataFrame([(simhash.signed(value),) for value in values], "fingerprint long")
    roots = {row["value"]: row["root"] for row in simhash.components(simhash.links(rows, 3)).collect()}
    named = [roots.get(simhash.signed(value), simhash.signed(value)) for value in values]
    want = reachable(values, 3)
    assert len(set(zip(named, want))) == len(set(named)) == len(set(want))


def test_documents_and_their_groups(spark, frame):
    prose = "the quick brown fox jumps over the lazy dog and runs far away from here " * 4
    texts = [prose, None, prose + "today", "Something else entirely is written in this one", "", prose.upper(), prose]
    rows = frame(texts)
    got = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(rows).collect()}
    assert (got[1], got[6], got[7]) == (1, 1, 1) and got[2] == got[5] == 2 and got[4] == 4
    kept = simhash.first_of_each(rows)
    assert kept.columns == rows.columns
    assert {row["doc_id"] for row in kept.collect()} == {k for k, group in got.items() if k == group}
    unnamed = rows.limit(2).selectExpr("cast(null as long) doc_id", "text")
    assert simhash.first_of_each(unnamed).count() == 2
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def plain_passages(text, items, length):
    """Hit words and items by trying every window at every place."""
    words, hit, found = decontaminate.words(text), set(), set()
    for item, passage in items:
        own = decontaminate.words(passage)
        for k in range(max(1, len(own) - length + 1) if own else 0):
            window = own[k : k + length]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("at_once", [200_000, 7])
def test_passages_equal_brute_force(spark, frame, monkeypatch, at_once):
    """Few words, so that windows overlap and repeat; also in many passes over the texts."""
    monkeypatch.setattr(decontaminate, "WINDOWS", at_once)
    chance = random.Random(4)

    def text(count):
        return "".join(chance.choice(["a", "B", "c's", "é"]) + chance.choice([" ", ", ", "\n"]) for _ in range(count))

    items = [(k % 9, text(chance.choice([0, 1, 2, 4, 5, 9, 12]))) for k in range(12)] + [(None, text(6)), (3, None)]
    texts = [text(chance.randrange(60)) for _ in range(60)] + [None, "", "a"]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_passages(spark, "text", benchmark, length=5)
    rows = frame(texts).withColumn("found", found).orderBy("doc_id")
    got = rows.select("found.n_words", decontaminate.hit_words(rows["found"]), "found.items").collect()
    assert [tuple(row) for row in got] == [plain_passages(text, items, 5) for text in texts]


def test_no_benchmark_finds_nothing(spark, frame):
    empty = spark.createDataFrame([], "item_id int, text string")
    row = frame(["a b c"]).select(decontaminate.find_passages(spark, "text", empty).alias("f")).select("f.*").first()
    assert tuple(row) == (3, [], [])


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, ids of two different texts, and copies without an id."""
    a, b, c = ("one two three four five", "six seven eight nine ten", "red green blue white black")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (None, c), (None, c), (None, a), (4, None), (5, "")]
    kept = simhash.first_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (2, b), (None, c), (4, None)], key=str)
