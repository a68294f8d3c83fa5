"""URLs judged by lists of blocked and allowed places, without a join.

A place is a host with the start of a path, such as ``example.net/en/``, and
covers the host's subdomains too. Membership in the lists is asked of a cascade
of Bloom filters: the first holds the listed places, the second those places of
the whole corpus that the first takes for listed by mistake, the third the
listed ones that the second mistakes, and so on until no mistake is left. The
filters are small constants in the query, and their answer is exact for every
place that the corpus holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelstats.session import stored

#: Filter bits for each key.
BITS = 16
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small letters and the path, both empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _bits(key: Column, depth: int, words: int) -> tuple[Column, Column]:
    """The 64-bit word of the filter at ``depth`` that belongs to a key, and the four bits that the key sets in it."""
    hashed = F.xxhash64(key, F.lit(depth))
    places = [F.shiftrightunsigned(hashed, start).cast("int").bitwiseAND(63) for start in (40, 46, 52, 58)]
    one = F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, place) for place in places]
    return F.pmod(hashed, F.lit(words)), masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2]).bitwiseOR(masks[3])


def _filter(keys: DataFrame, depth: int) -> Callable[[Column], Column] | None:
    """A test that every one of the ``keys`` (column ``key``) passes and few others do; none without keys."""
    count = keys.count()
    if not count:
        return None
    words = -(-count * BITS // 64)
    at, mask = _bits(F.col("key"), depth, words)
    blank = keys.sparkSession.range(words).select("id", F.lit(0).cast("long").alias("bits"))
    filled = keys.select(at.alias("id"), mask.alias("bits")).union(blank).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    ordered = F.array_sort(F.collect_list(F.struct("id", "bits")))
    # Spark folds the split and the cast into one constant before the query runs.
    content = filled.agg(F.array_join(F.transform(ordered, lambda word: word["bits"].cast("string")), " ")).first()[0]
    constant = F.split(F.lit(content), " ").cast("array<bigint>")

    def passes(key: Column) -> Column:
        at, mask = _bits(key, depth, words)
        return F.get(constant, at.cast("int")).bitwiseAND(mask) == mask

    return passes


def cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """A condition that tells for each key of ``universe`` whether it is ``listed`` (both: column ``key``, not null)."""
    levels = [_filter(listed.distinct(), 0)]
    if not levels[0]:
        return lambda key: F.lit(False)
    passing = universe.where(levels[0](F.col("key"))).select("key", F.lit(False).alias("listed"))
    known = listed.select("key", F.lit(True).alias("listed"))
    left = stored(passing.union(known).groupBy("key").agg(F.max("listed").alias("listed")))
    while True:
        depth = len(levels)
        own = F.col("listed") == F.lit(depth % 2 == 0)
        level = _filter(left.where(own), depth)
        if not level:
            break
        levels.append(level)
        left = left.where(own | level(F.col("key")))

    def holds(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for depth in reversed(range(len(levels))):
            answer = F.when(levels[depth](key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer

    return holds


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", into: str = "judged", part: int = 1_000_000) -> DataFrame:
    """``pages`` with a column ``into``: ``host``, ``path``, ``rule`` and ``verdict`` of each row's URL.

    ``rules`` has ``host``, ``path`` (empty if null) and ``verdict`` (``block``
    or ``allow``). A rule fits its host and all subdomains where the URL's path
    starts with the rule's. The longest fitting rule decides, of equally long
    ones that with the longer host; a place that is both blocked and allowed is
    blocked, and a URL without a rule is allowed. Null and malformed URLs have
    an empty host and path. A column named ``into`` is replaced.

    Filters hold at most about ``part`` rules at a time; longer lists are split
    by hash, and each part is a pass over the stored result of the last.
    """
    place = F.concat(F.translate("host", CAPITALS, SMALL), F.coalesce("path", F.lit("")))
    blocked = F.max(F.col("verdict") == "block").alias("blocked")
    places = stored(
        rules.where("host is not null")
        .select(
            place.alias("key"),
            (F.length("host") - F.length(F.translate("host", ".", "")) + 1).alias("labels"),
            F.length(F.coalesce("path", F.lit(""))).alias("length"),
            "verdict",
        )
        .groupBy("key", "labels", "length")
        .agg(blocked)
    )
    # Rules have few shapes: host names of some depth with paths of some length.
    shapes = F.array(*[F.struct(F.lit(x).alias("labels"), F.lit(y).alias("length")) for x, y in places.select("labels", "length").distinct().collect()])

    def candidates(host: Column, path: Column) -> Column:
        """The places of these shapes that a URL lies in."""
        suffix = lambda shape: F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        return F.array_distinct(F.transform(shapes, lambda shape: F.concat(suffix(shape), F.left(path, shape["length"]))))

    rule = F.lit(None).cast("struct<length:int,host:int,rule:string,verdict:string>")
    host, path = host_and_path(F.col(url))
    found = pages.withColumn(into, F.struct(host.alias("host"), path.alias("path"), rule.alias("best")))
    own = F.col(into)
    count = places.count()
    parts = -(-count // part)
    for number in range(parts):
        in_part = lambda key: F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)) == number
        listed = places.where(in_part(F.col("key")))
        universe = found.select(F.explode(candidates(own["host"], own["path"])).alias("key")).where(in_part(F.col("key")))
        is_listed = cascade(listed.select("key"), universe)
        is_blocked = cascade(listed.where("blocked").select("key"), listed.select("key"))
        fitting = F.filter(candidates(own["host"], own["path"]), lambda key: in_part(key) & is_listed(key))
        ranked = F.transform(
            fitting,
            lambda key: F.struct(
                F.length(key).alias("length"),
                F.length(F.substring_index(key, "/", 1)).alias("host"),
                key.alias("rule"),
                F.when(is_blocked(key), "block").otherwise("allow").alias("verdict"),
            ),
        )
        best = F.array_max(F.array_compact(F.array_append(ranked, own["best"])))
        found = found.withColumn(into, F.struct(own["host"].alias("host"), own["path"].alias("path"), best.alias("best")))
        if parts > 1:
            found = stored(found)
    verdict = F.coalesce(own["best"]["verdict"], F.lit("allow"))
    judged = F.struct(own["host"].alias("host"), own["path"].alias("path"), own["best"]["rule"].alias("rule"), verdict.alias("verdict"))
    return found.withColumn(into, judged)
