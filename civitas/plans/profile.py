"""Cross-feed neighborhood views: point tags, profiles and map centers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.operators.spatial import tag_points
from civitas.plans.crime import crime_frame
from civitas.plans.neighborhoods import polygons
from civitas.plans.permits import permits_frame
from civitas.plans.rentals import rentals_frame
from civitas.plans.requests import requests_frame
from civitas.plans.trees import trees_frame
from civitas.sources.raw import read_raw

# The raw feeds that carry a point per row.
POINT_FEEDS = ("crime_reports", "graffiti_reports", "pothole_reports", "building_permits", "street_trees")


def tag_feeds(spark: SparkSession, source_dir: str, feeds=POINT_FEEDS,
              config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row of every point feed, repeats included, with its neighborhood."""
    stacked = reduce(DataFrame.unionByName, [
        read_raw(spark, source_dir, f).select(
            F.lit(f).alias("source"), F.col("OBJECTID").cast("long").alias("objectid"),
            F.col("longitude"), F.col("latitude"))
        for f in feeds
    ])
    tagged = tag_points(stacked, polygons(spark, source_dir), config=config)
    return tagged.select("source", "objectid", "hood_name")


def tag_points_to_neighborhoods(spark: SparkSession, source_dir: str,
                                config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return tag_feeds(spark, source_dir, config=config)


def profile(polys: DataFrame, layers: dict[str, DataFrame]) -> DataFrame:
    """One row per polygon name: polygon count and rows of each tagged layer.

    Each layer is counted per name first, so the joins are between tables
    of at most one row per name.
    """
    names = polys.groupBy(F.col("name").alias("neighborhood")).agg(F.count(F.lit(1)).alias("polygons"))
    out = names
    for label, df in layers.items():
        counts = (df.filter(F.col("hood_name").isNotNull()).groupBy(F.col("hood_name").alias("neighborhood"))
                  .agg(F.count(F.lit(1)).alias(label)))
        out = out.join(counts, "neighborhood", "left")
    return out.select("neighborhood", F.col("polygons").cast("long"),
                      *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in layers])


def profile_untagged(polys: DataFrame, layers: dict[str, DataFrame], config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """``profile`` from untagged layers: their points are stacked and tagged in one pass.

    One broadcast of the polygon cells and one aggregate serve every layer,
    instead of one spatial join per layer.
    """
    stacked = reduce(DataFrame.unionByName, [
        df.select(F.lit(label).alias("layer"), "longitude", "latitude") for label, df in layers.items()])
    tagged = tag_points(stacked, polys, config=config).filter(F.col("hood_name").isNotNull())
    counts = tagged.groupBy(F.col("hood_name").alias("neighborhood")).agg(
        *[F.count_if(F.col("layer") == label).alias(label) for label in layers])
    names = polys.groupBy(F.col("name").alias("neighborhood")).agg(F.count(F.lit(1)).alias("polygons"))
    return (names.join(counts, "neighborhood", "left")
            .select("neighborhood", F.col("polygons").cast("long"),
                    *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in layers]))


def neighborhood_profile(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    requests = requests_frame(spark, source_dir, config, tagged=False)
    return profile_untagged(polygons(spark, source_dir), {
        "offenses": crime_frame(spark, source_dir, config, tagged=False),
        "permits": permits_frame(spark, source_dir, config, tagged=False),
        "trees": trees_frame(spark, source_dir, config, tagged=False),
        "graffiti": requests.filter(F.col("request_type") == "Graffiti"),
        "potholes": requests.filter(F.col("request_type") == "Pothole"),
    }, config)


def _point_center(layer: str, df: DataFrame) -> DataFrame:
    ok = (F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
          & ~F.isnan("longitude") & ~F.isnan("latitude"))
    return df.filter(ok).agg(
        F.avg("longitude").alias("center_lon"), F.avg("latitude").alias("center_lat"),
        F.count(F.lit(1)).alias("n"),
    ).select(F.lit(layer).alias("layer"), "center_lon", "center_lat", "n")


def map_centers(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean position of each map layer: every polygon vertex, or every located row."""
    vertices = polygons(spark, source_dir).select(F.explode("ring").alias("v"))
    poly_center = vertices.agg(
        F.avg(F.col("v")[0]).alias("center_lon"), F.avg(F.col("v")[1]).alias("center_lat"),
        F.count(F.lit(1)).alias("n"),
    ).select(F.lit("neighborhoods").alias("layer"), "center_lon", "center_lat", "n")
    layers = [
        poly_center,
        _point_center("crime", crime_frame(spark, source_dir, config, tagged=False)),
        _point_center("permits", permits_frame(spark, source_dir, config, tagged=False)),
        _point_center("trees", trees_frame(spark, source_dir, config, tagged=False)),
        _point_center("rentals", rentals_frame(spark, source_dir, config)),
    ]
    return reduce(DataFrame.unionByName, layers)
