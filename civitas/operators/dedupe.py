"""One row per key: first seen, latest, or largest.

All three are aggregates (``min_by`` / ``max_by`` over a struct of the row),
not windows: each map task combines its own rows first, so a key holding a
third of the table still sends only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def _pick(df: DataFrame, keys: Sequence[str], order: Column, largest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    pick = F.max_by(row, order) if largest else F.min_by(row, order)
    picked = df.groupBy(*keys).agg(pick.alias(_ROW))
    return picked.select(*keys, *[F.col(f"{_ROW}.`{c}`").alias(c) for c in others]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """The row first in ``arrival`` order (e.g. page, then row) per key."""
    return _pick(df, keys, F.struct(*arrival), largest=False)


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str, tie_break: str) -> DataFrame:
    """The row with the largest ``newest`` date per key, NULL dates ranking lowest;
    ties go to the smallest ``tie_break``."""
    order = F.struct(
        F.col(newest).isNull().alias("undated"),
        (-F.unix_date(F.col(newest))).alias("age"),
        F.col(tie_break).alias("tie"),
    )
    return _pick(df, keys, order, largest=False)


def max_per_key(df: DataFrame, keys: Sequence[str], value: str, null_highest: bool = True) -> DataFrame:
    """The row with the largest ``value`` per key; a NULL value can rank highest."""
    flag = F.col(value).isNull() if null_highest else F.col(value).isNotNull()
    return _pick(df, keys, F.struct(flag.alias("flag"), F.col(value).alias("v")), largest=True)
