"""Numeric column helpers: rounding, shares and text-to-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` places.

    The value is scaled to an integer position first, so a double such as
    0.285 (really 0.28499999...) rounds to 0.28 as exact arithmetic does.
    """
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    if digits == 0:
        return F.round(c, 0)
    scale = float(10 ** digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def percent(part: Column, total: Column, digits: int = 0) -> Column:
    """100 * part / total rounded, NULL unless total is positive."""
    return F.when(total > 0, round_half_away(F.lit(100.0) * part.cast("double") / total.cast("double"), digits))


# An integer numeral: optional sign, digits only.
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"
# A plain decimal numeral: digits with an optional fraction, no grouping.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_int_text(c: Column, strip: bool = True) -> Column:
    """Integer text to int; anything that is not an integer numeral is NULL."""
    text = F.trim(c) if strip else c
    return F.when(text.rlike(INTEGER_NUMERAL), text.try_cast("int"))


def parse_decimal_to_int(c: Column) -> Column:
    """A plain decimal numeral rounded half away from zero to int, else NULL."""
    return F.when(
        c.rlike(DECIMAL_NUMERAL),
        F.round(c.try_cast("decimal(38,10)"), 0).try_cast("int"),
    )
