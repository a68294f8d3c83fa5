"""Quality rules as a short-circuit cascade, in Spark expressions only.

A document passes if no rule rejects it, so the rules may run in any order. On
a sample each rule is timed and its rejections are counted; rules then run by
rejections per cost, and a rejected document skips all later rules.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelstats.session import stored

#: White space between words, as a character class.
BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Words of a repeated passage.
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the text."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at + 1, F.lit(WINDOW))))

    def covered(places: Column) -> Column:
        """Words in the windows at these places: each adds those before the next one starts."""
        steps = F.transform(
            places, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def places(sorted_hashes: Column) -> Column:
        """Where the windows start whose hash equals a neighbour's in sorted order."""
        own = F.transform(
            sorted_hashes,
            lambda one, k: F.when(
                (one["hash"] == F.get(sorted_hashes, k - 1)["hash"])
                | (one["hash"] == F.get(sorted_hashes, k + 1)["hash"]),
                one["at"],
            ),
        )
        return F.array_sort(F.array_compact(own))

    def repeats(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda hash, at: F.struct(hash.alias("hash"), at.alias("at")))
        found = let(F.sort_array(numbered), lambda ordered: let(places(ordered), covered))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found)

    return F.coalesce(let(hashes, repeats), F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return let(lines, lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def without(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), characters, "")).cast("long")


def measures(text: Column | str) -> dict[str, Column]:
    """What the rules look at. A null text has no words.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters
    of ``#*$%&|<>``); ``n_dup_lines`` and ``n_repeat_words`` (see above).
    """
    text = F.col(text) if isinstance(text, str) else text
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": without(text, BLANK + "+"),
        "n_symbols": F.coalesce(F.length(text), F.lit(0)) - without(text, SYMBOLS + "+"),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": let(words(text), repeated_words),
    }


class Rule(NamedTuple):
    """``rejects`` gives the condition on the measures under which a document fails."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


BASE = [
    Rule("too few words", lambda m: m["n_words"] < 20),
    Rule("repeated passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
]
RULES = [
    *BASE,
    Rule("symbols", lambda m: 2 * m["n_symbols"] > m["n_words"]),
    Rule("repeated lines", lambda m: 3 * m["n_dup_lines"] > m["n_words"]),
    Rule("word length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
]


def ordered(documents: DataFrame, rules: list[Rule] = RULES, text: str = "text", sample: int = 500) -> list[Rule]:
    """The rules by rejections per second on at most ``sample`` documents.

    Only the order depends on the sample and the clock, never the verdict.
    """
    rows = stored(documents.select(text).limit(sample))
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = rows.agg(F.count_if(rule.rejects(measures(text)))).first()[0]
        worth[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def verdict(rules: list[Rule], measured: dict[str, Column]) -> Column:
    """Whether a document passes; a rule is only worked out if no earlier one rejects."""
    passes = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        passes = passes.when(rule.rejects(measured), F.lit(False))
    return passes.otherwise(F.lit(True))


def any_of(rules: list[Rule], measured: dict[str, Column]) -> Column:
    return ~verdict(rules, measured)
