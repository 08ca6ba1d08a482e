"""Neighborhood polygons: the build side of every point-to-neighborhood join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.geometry import distinct_vertices, ring_bbox, vertex_mean
from civitas.functions.text import utrim
from civitas.session import run_dir
from civitas.sources.features import main_ring, parse_rings
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read


def stage_polygons(features: DataFrame) -> DataFrame:
    """Named polygons with their main ring and bounding box.

    Features with a blank name (Unicode spaces included) or without a
    non-empty ring are dropped.  A name may stand on several polygons; each
    is its own row, and ``ordinal`` is the order every match tries them in.
    """
    ring = main_ring(parse_rings(F.col("geometry_json")))
    staged = features.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        utrim(F.col("name")).alias("name"),
        ring.alias("ring"),
    ).filter((F.col("name") != "") & F.col("ring").isNotNull())
    box = ring_bbox(F.col("ring"))
    return staged.select(
        "ordinal", "name", "ring",
        F.size("ring").cast("int").alias("n_vertices"),
        box["min_lon"].alias("min_lon"), box["max_lon"].alias("max_lon"),
        box["min_lat"].alias("min_lat"), box["max_lat"].alias("max_lat"),
    )


def polygons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy polygon table of a source folder."""
    return stage_polygons(read_raw(spark, source_dir, "neighborhoods"))


def neighborhood_polygons(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                          write: bool = True) -> DataFrame:
    """Stage and write the polygon table."""
    df = polygons(spark, source_dir)
    if write:
        df = write_and_read(df, run_dir(spark, "neighborhood_polygons"))
    return df


def centroids(polys: DataFrame) -> DataFrame:
    """Label position per polygon: the vertex mean of its ring, closing vertex left out."""
    mean = vertex_mean(distinct_vertices(F.col("ring")))
    return polys.select(
        "ordinal", "name",
        mean["lon"].alias("centroid_lon"), mean["lat"].alias("centroid_lat"),
        mean["n"].cast("int").alias("n_points"),
    )


def neighborhood_centroids(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return centroids(polygons(spark, source_dir))
