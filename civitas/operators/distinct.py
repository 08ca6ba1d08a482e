"""Exact distinct counts that can be added up.

A distinct count per month says nothing about the year: values come back.  Here every
value gets a number, and a group keeps a bitmap of the numbers it has, in buckets of
32,768.  Bitmaps of groups unite to that of all of them, so any coarser count follows
from the finer ones, without the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.ordered import OrderedTable


def numbered_values(df: DataFrame, column: str) -> DataFrame:
    """``value, number``: every value of ``column`` but NULL, numbered from 1 in ascending order."""
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return OrderedTable.write(values, ["value"]).running_total(F.lit(1), "number")


def distinct_bitmaps(df: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """Which values of ``column`` each group has: ``groups, bucket, bitmap``, a row per bucket that occurs."""
    numbers = numbered_values(df, column)
    pairs = df.select(*groups, F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return (pairs.join(numbers, "value").groupBy(*groups, F.bitmap_bucket_number("number").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")))


def distinct_counts(bitmaps: DataFrame, groups: Sequence[str], out: str) -> DataFrame:
    """The exact number of distinct values per ``groups``, which may be fewer than those the bitmaps were made for."""
    united = bitmaps.groupBy(*groups, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    return united.groupBy(*groups).agg(F.sum(F.bitmap_count("bitmap")).alias(out))
