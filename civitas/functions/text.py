"""Text helpers: Unicode-aware trimming, blank handling and ordered rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls, the Unicode
# separators (no-break space, ideographic space, ...) and NEL.
_SPACE_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def utrim(c: Column) -> Column:
    """Trim white space, Unicode spaces included, from both ends."""
    return F.regexp_replace(c, rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")


def one_spaced(c: Column) -> Column:
    """Trimmed, and each run of white space inside is one space."""
    return F.trim(F.regexp_replace(c, rf"{_SPACE_CLASS}+", " "))


def blank_to_null(c: Column) -> Column:
    """NULL when the trimmed text is empty, else the text unchanged."""
    return F.when(utrim(c) != "", c)


def first_match(rules: Sequence[tuple[Column, Column | str]], otherwise: Column | str | None = None) -> Column:
    """Ordered rules, the first true predicate wins; ``otherwise`` is the fallback."""
    expr = None
    for predicate, value in rules:
        value = F.lit(value) if isinstance(value, str) else value
        expr = F.when(predicate, value) if expr is None else expr.when(predicate, value)
    if otherwise is not None:
        otherwise = F.lit(otherwise) if isinstance(otherwise, str) else otherwise
        expr = expr.otherwise(otherwise)
    return expr


def contains_ci(c: Column, needle: str) -> Column:
    """Case-blind substring test."""
    return F.lower(c).contains(needle.lower())


def starts_ci(c: Column, prefix: str) -> Column:
    """Case-blind prefix test."""
    return F.lower(c).startswith(prefix.lower())
