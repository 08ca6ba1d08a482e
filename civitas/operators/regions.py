"""Counts per neighborhood polygon, zero-filled.

Rows are counted per name first (a partial aggregate, so only one row per
name and map task crosses the network), and the small count table is then
joined back to the polygons by name.  A name carried by several polygons
gives each of them the full count for that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def region_counts(tagged: DataFrame, polys: DataFrame, hood_col: str = "hood_name") -> DataFrame:
    """One row per polygon: ordinal, neighborhood, ring, n."""
    counts = (tagged.filter(F.col(hood_col).isNotNull())
              .groupBy(F.col(hood_col).alias("__name")).agg(F.count(F.lit(1)).alias("__n")))
    return (
        polys.join(counts, polys["name"] == counts["__name"], "left")
        .select("ordinal", F.col("name").alias("neighborhood"), "ring",
                F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("n"))
    )


def dense_region_counts(tagged: DataFrame, polys: DataFrame, category: str,
                        hood_col: str = "hood_name") -> DataFrame:
    """One row per (category value that occurs, polygon), zero-filled.

    The category values are gathered into one array, which every polygon row
    spreads into its own rows; counts are then looked up by name and value.  So
    no value passes through the driver, and the plan doesn't grow with them.
    """
    known = tagged.filter(F.col(category).isNotNull())
    counts = (known.filter(F.col(hood_col).isNotNull())
              .groupBy(F.col(hood_col).alias("__name"), F.col(category).alias("__value")).agg(F.count(F.lit(1)).alias("__n")))
    values = known.agg(F.collect_set(category)).scalar()
    grid = polys.select("ordinal", "name", "ring", F.explode(values).alias(category))
    return (grid.join(counts, (grid["name"] == counts["__name"]) & (grid[category] == counts["__value"]), "left")
            .select(category, "ordinal", F.col("name").alias("neighborhood"), "ring", F.coalesce("__n", F.lit(0)).cast("long").alias("n")))
