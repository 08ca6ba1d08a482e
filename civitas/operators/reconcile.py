"""Comparing two copies of a table, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of the expected table that one task compares, with their partners.
TASK_ROWS = 250_000
_PLACE = "__place"


def _plain(df: DataFrame, name: str) -> Column:
    kind, c = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.nullif(c, F.lit(""))
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def row_differences(expected: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name, row_count`` of ``found``, and the ``lost_rows`` and ``extra_rows`` without an equal partner.

    Each row pairs once; order doesn't matter, and empty text and NaN equal NULL.
    ``found`` may have its columns as text or in another order.  The rows of ``expected`` are counted
    first, so that a large table is compared by more tasks and not by longer ones.
    """
    kinds, names = expected.schema, [f"`{f.name}`" for f in expected.schema]
    typed = found.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in kinds])
    signed = [df.select(*[_plain(df, f.name).alias(f.name) for f in kinds], F.lit(sign).alias("sign")) for df, sign in ((expected, 1), (typed, -1))]
    rows, tasks = signed[0].unionAll(signed[1]), expected.count() // TASK_ROWS
    if tasks > int(expected.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        # Equal rows share a place.  As the place is a key too, rows are grouped where they were dealt
        rows = rows.withColumn(_PLACE, F.hash(*names)).repartition(tasks, _PLACE)
        names = [_PLACE, *names]
    over = F.col("balance")
    return (rows.groupBy(*names).agg(F.sum("sign").alias("balance"), F.count_if(F.col("sign") < 0).alias("n"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.coalesce(F.sum(F.greatest(over, F.lit(0))), F.lit(0)).alias("lost_rows"),
                 F.coalesce(F.sum(F.greatest(-over, F.lit(0))), F.lit(0)).alias("extra_rows"))
            .select(F.lit(name).alias("table_name"), "row_count", "lost_rows", "extra_rows"))
