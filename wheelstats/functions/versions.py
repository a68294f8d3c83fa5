"""Version numbers of Python packages as sortable text.

The public rules order versions by epoch, release numbers, pre-release,
post-release, development release and local label. ``version_key`` writes these
parts one after the other so that plain text order is version order, and equal
versions (``1.0`` and ``1.0.0``) have equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The version syntax of PEP 440, with the spellings that it normalises.
_START = r"v?(?:(?<epoch>[0-9]+)!)?(?<release>[0-9]+(?:\.[0-9]+)*)"
_STAGES = (
    r"(?:[-_.]?(?<pre>alpha|beta|preview|pre|a|b|c|rc)[-_.]?(?<pren>[0-9]*))?"
    r"(?<post>-(?<postn>[0-9]+)|[-_.]?(?:post|rev|r)[-_.]?(?<postm>[0-9]*))?"
    r"(?<dev>[-_.]?dev[-_.]?(?<devn>[0-9]*))?"
)
_LOCAL = r"(?:\+(?<local>[a-z0-9]+(?:[-_.][a-z0-9]+)*))?"
_VERSION = rf"(?i)^\s*{_START}{_STAGES}{_LOCAL}\s*$"
_GROUPS = ["epoch", "release", "pre", "pren", "post", "postn", "postm", "dev", "devn", "local"]
# Below and above everything else that can stand in the same place.
_LOWEST, _HIGHEST = "0", "z"
_SIGNS = "0123456789abcdefghijklmnopqrstuvwxyz"


def _number(digits: Column) -> Column:
    """A whole number of any length, as text that sorts by value; none counts as 0."""
    value = F.regexp_replace(digits, "^0+", "")
    return F.concat(F.lpad(F.length(value).cast("string"), 4, "0"), value)


def _list(parts: Column, one) -> Column:
    """A list that sorts part by part, shorter ones first."""
    return F.concat(F.array_join(F.transform(parts, lambda part: F.concat(F.lit("1"), one(part))), ""), F.lit(_LOWEST))


def version_key(version: Column | str) -> Column:
    """Text whose order is that of versions; null if the version isn't valid."""
    text = F.col(version) if isinstance(version, str) else version
    part = {name: F.regexp_extract(text, _VERSION, k) for name, k in zip(_GROUPS, range(1, 11), strict=True)}
    has = lambda name: part[name] != ""
    release = F.split(F.regexp_replace(part["release"], r"(\.0+)+$", ""), r"\.")
    letter = F.lower(part["pre"])
    stage = F.when(letter.isin("a", "alpha"), "a").when(letter.isin("b", "beta"), "b").otherwise("c")
    pre = (
        F.when(has("pre"), F.concat(stage, _number(part["pren"])))
        .when(~has("post") & has("dev"), _LOWEST)
        .otherwise(_HIGHEST)
    )
    post = F.when(has("post"), F.concat(F.lit("1"), _number(F.concat(part["postn"], part["postm"])))).otherwise(_LOWEST)
    dev = F.when(has("dev"), F.concat(F.lit("1"), _number(part["devn"]))).otherwise(_HIGHEST)
    # In local labels words come before numbers, and words end with a sign below all others.
    word = lambda label: F.concat(F.lit("1"), F.regexp_replace(label, "(.)", "1$1"), F.lit(_LOWEST))
    label = lambda label: F.when(label.rlike("^[0-9]+$"), F.concat(F.lit("2"), _number(label))).otherwise(word(label))
    local = F.when(has("local"), F.concat(F.lit("1"), _list(F.split(F.lower(part["local"]), "[-_.]"), label)))
    key = F.concat(_number(part["epoch"]), _list(release, _number), pre, post, dev, F.coalesce(local, F.lit(_LOWEST)))
    return F.when(text.rlike(_VERSION), key)


def reversed_key(key: Column | str) -> Column:
    """A key of ``version_key`` turned so that higher versions come first."""
    return F.translate(key, _SIGNS, _SIGNS[::-1])


# Clauses of a requirement: only == and != take a local label or a prefix, and ~= needs two release numbers.
_CLAUSES = {
    "===": r"(?i)^===\s*[^\s;)]*$",
    "~=": rf"(?i)^~=\s*(?=v?(?:[0-9]+!)?[0-9]+\.[0-9]){_START}{_STAGES}$",
    "==": rf"(?i)^[=!]=\s*{_START}(?:\.\*|{_STAGES}{_LOCAL})$",
    "<": rf"(?i)^[<>]=?\s*{_START}{_STAGES}$",
}


def version_parts(version: Column | str) -> Column:
    """What ``accepts`` compares of a version; null if it isn't valid."""
    text = F.col(version) if isinstance(version, str) else version
    part = lambda name: F.regexp_extract(text, _VERSION, _GROUPS.index(name) + 1)
    early = (part("pre") != "") | (part("dev") != "")
    base, key = F.regexp_extract(text, rf"(?i)^\s*({_START})", 1), version_key(text)
    numbers = F.split(F.regexp_replace(F.when(base.contains("!"), base).otherwise(F.concat(F.lit("0!"), base)), "(?i)v", ""), "[.!]")
    parts = F.struct(
        F.lower(F.trim(text)).alias("text"),
        key.alias("key"),
        version_key(F.regexp_replace(text, r"\+.*", "")).alias("public"),
        # Where the version's own pre-releases start, and the version that its post-releases follow.
        F.when(early, key).otherwise(version_key(F.concat(F.trim(text), F.lit(".dev0")))).alias("floor"),
        version_key(F.concat(base, part("pre"), part("pren"))).alias("origin"),
        F.transform(numbers, lambda part: F.regexp_replace(part, "^0+(?=.)", "")).alias("numbers"),
        (part("post") != "").alias("post"),
        (part("local") != "").alias("local"),
    )
    return F.when(key.isNotNull(), parts)


def version_clauses(requirement: Column | str) -> Column:
    """The clauses of a requirement such as ``>=3.8, !=3.9.*``; null if any of them is malformed."""
    text = F.col(requirement) if isinstance(requirement, str) else requirement
    clauses = F.filter(F.transform(F.split(text, ","), lambda one: F.btrim(one, F.lit(" \t\n\r\f\x0b"))), lambda one: one != "")

    def parsed(clause: Column) -> Column:
        operator = F.regexp_extract(clause, "^(===|[~=!<>]=|[<>])", 1)
        operand = F.regexp_replace(clause, r"^[~=!<>]+\s*", "")
        return F.struct(
            operator.alias("operator"),
            F.lower(operand).alias("text"),
            operand.endswith(".*").alias("prefix"),
            version_parts(F.regexp_replace(operand, r"\.\*$", "")).alias("version"),
        )

    valid = lambda clause: F.greatest(*(clause.rlike(pattern) for pattern in _CLAUSES.values()))
    return F.when(F.forall(clauses, valid), F.transform(clauses, parsed))


def accepts(clauses: Column | str, version: Column | str) -> Column:
    """Whether a version meets all clauses, by the rules of PEP 440; pre-releases count like other versions.

    Takes the results of ``version_clauses`` and ``version_parts``. No clauses,
    or null ones, accept every version.
    """
    clauses = F.coalesce(clauses, F.array())
    version = F.col(version) if isinstance(version, str) else version

    def begins(own: Column, prefix: Column) -> Column:
        """Whether the release starts with these numbers; missing ones count as 0."""
        return F.slice(F.concat(own["numbers"], F.array_repeat(F.lit("0"), F.size(prefix))), F.lit(1), F.size(prefix)) == prefix

    def meets(own: Column, clause: Column) -> Column:
        operator, other = clause["operator"], clause["version"]
        follows = own["post"] & (own["origin"] == other["key"])
        equal = F.when(clause["prefix"], begins(own, other["numbers"])).otherwise(
            F.when(other["local"], own["key"]).otherwise(own["public"]) == other["key"]
        )
        return (
            F.when(operator == "===", own["text"] == clause["text"])
            .when(operator == "==", equal)
            .when(operator == "!=", ~equal)
            .when(operator == "<=", own["public"] <= other["key"])
            .when(operator == ">=", own["public"] >= other["key"])
            # A version's own pre-releases don't count as below it, nor its post-releases and local builds as above it.
            .when(operator == "<", own["key"] < other["floor"])
            .when(operator == ">", (own["public"] > other["key"]) & ~follows)
            .otherwise(
                (own["public"] >= other["key"]) & begins(own, F.slice(other["numbers"], F.lit(1), F.size(other["numbers"]) - 1))
            )
        )

    # As a list of one the version is taken apart once, not for each comparison.
    return F.exists(F.array(version), lambda own: F.forall(clauses, lambda clause: meets(own, clause)))
