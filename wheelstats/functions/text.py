"""Package name normalisation and prefix patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII information separators, which are
# also stripped from typed names.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(c: Column | str) -> Column:
    """Remove white space and control separators at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_name(c: Column | str) -> Column:
    """A typed package name as the catalogue spells it: stripped, lower case."""
    return F.lower(strip_space(c))


def like_prefix(prefix: Column | str, literal: bool = False) -> Column:
    """LIKE pattern matching names that start with ``prefix``.

    ``_`` and ``%`` in the prefix stay wildcards unless ``literal``.  A
    backslash is always a literal character, so it is doubled for Spark's
    default escape character.
    """
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    p = F.replace(p, F.lit("\\"), F.lit("\\\\"))
    if literal:
        p = F.replace(F.replace(p, F.lit("_"), F.lit("\\_")), F.lit("%"), F.lit("\\%"))
    return F.concat(p, F.lit("%"))


def literal_head(pattern: Column | str) -> Column:
    """The part of a prefix before its first wildcard character."""
    return F.regexp_extract(pattern, r"^([^_%]*)", 1)
