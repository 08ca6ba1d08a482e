"""Aggregation helpers: top-k per group and one-row summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    ``order`` must end in a tie-break that makes it total, so the cut is
    fixed.  With no group the rows are cut by a global top-k (each task
    keeps its own k before the merge); per group, the rank filter lets Spark
    limit each group before the shuffle.
    """
    if not partition:
        limited = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))
