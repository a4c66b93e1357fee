"""String parsing that follows the conventions of line-oriented batch jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
FINITE_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(c, sep: str = " ") -> Column:
    """Split at every ``sep`` the way ``String.split`` does in line jobs.

    Empty tokens between separators and a leading empty token are kept,
    trailing empty tokens are dropped, and an empty string gives one empty
    token. A string made only of separators gives no token.
    """
    c = col_(c)
    pattern = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{pattern})+$", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True for an empty or white-space-only string."""
    return ~col_(c).rlike(r"\S")


def strip_punctuation(c) -> Column:
    """Delete every Unicode punctuation character (category P)."""
    return F.regexp_replace(col_(c), r"\p{P}", "")


def parse_whole(c, type_: str = "bigint") -> Column:
    """A whole number with an optional sign, else NULL."""
    c = col_(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(type_))


def parse_decimal(c, type_: str = "decimal(38,6)") -> Column:
    c = col_(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast(type_))


def parse_finite(c) -> Column:
    """A finite decimal or scientific number as double, else NULL."""
    c = col_(c)
    return F.when(c.rlike(FINITE_NUMBER), c.try_cast("double"))


def field(arr: Column, i: int) -> Column:
    """The ``i``-th (0-based) element of an array, NULL when out of range."""
    return F.get(arr, i)
