"""Feature-service data: landed JSON pages, geometry rings and the main ring.

A page is ``{"features": [{"attributes": {...}, "geometry": {...}}], "fields":
[...]}``; a polygon geometry carries ``{"rings": [[[lon, lat], ...], ...]}``.
The main ring is the one with the most vertices, the earliest listed on
ties; holes and islets are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.geometry import distinct_vertices, vertex_mean
from civitas.functions.timefn import epoch_ms_to_local
from civitas.operators.joins import join_lookup

RINGS_SCHEMA = "struct<rings: array<array<array<double>>>>"


def parse_rings(geometry_json: Column) -> Column:
    """JSON geometry text to ``array<array<array<double>>>`` (NULL if unreadable)."""
    return F.from_json(geometry_json, RINGS_SCHEMA).getField("rings")


def main_ring(rings: Column) -> Column:
    """Ring with the most vertices, the first on ties; NULL when none has any."""
    first = F.element_at(rings, 1)
    best = F.aggregate(
        rings, first,
        lambda acc, r: F.when(F.coalesce(F.size(r), F.lit(-1)) > F.coalesce(F.size(acc), F.lit(-1)), r).otherwise(acc),
    )
    return F.when(F.size(rings) > 0, F.when(F.size(best) > 0, best))


def ring_to_json(ring: Column) -> Column:
    """Ring as JSON coordinate text."""
    return F.to_json(ring)


# ---- feature-service pages ---------------------------------------------------

def _page_schema(attributes: T.StructType) -> T.StructType:
    geometry = T.StructType([
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
    ])
    feature = T.StructType([T.StructField("attributes", attributes), T.StructField("geometry", geometry)])
    field = T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])
    return T.StructType([T.StructField("features", T.ArrayType(feature)),
                         T.StructField("fields", T.ArrayType(field))])


def _pages(spark: SparkSession, paths, attributes: T.StructType) -> DataFrame:
    return spark.read.schema(_page_schema(attributes)).option("multiLine", True).json(paths)


def date_fields(spark: SparkSession, paths, attributes: T.StructType) -> list[str]:
    """Attribute names a feature service types as dates (a small distinct over the pages)."""
    fields = _pages(spark, paths, attributes).select(F.explode("fields").alias("f"))
    return sorted(r[0] for r in fields.filter(F.col("f.type") == "esriFieldTypeDate")
                  .select("f.name").distinct().collect())


def read_feature_pages(spark: SparkSession, paths, attributes: T.StructType, point: str = "geometry",
                       zone: str = "America/Los_Angeles", dates: list[str] | None = None) -> DataFrame:
    """One row per feature of landed JSON pages: its attributes plus ``longitude``, ``latitude``.

    The position is the point geometry (``point="geometry"``) or the vertex
    mean of the first ring (``point="centroid"``); NULL without geometry.
    Date-typed attributes (epoch milliseconds) are put on the city clock.
    """
    dates = date_fields(spark, paths, attributes) if dates is None else dates
    feats = _pages(spark, paths, attributes).select(F.explode("features").alias("f"))
    if point == "centroid":
        ring = distinct_vertices(F.element_at(F.col("f.geometry.rings"), 1))
        mean = vertex_mean(ring)
        lon, lat = mean["lon"], mean["lat"]
    else:
        lon, lat = F.col("f.geometry.x"), F.col("f.geometry.y")
    cols = []
    for field in attributes.fields:
        c = F.col(f"f.attributes.`{field.name}`")
        cols.append((epoch_ms_to_local(c.cast("long"), zone) if field.name in dates else c).alias(field.name))
    return feats.select(*cols, lon.cast("double").alias("longitude"), lat.cast("double").alias("latitude"))


def read_feature_geometries(spark: SparkSession, paths, attributes: T.StructType) -> DataFrame:
    """Features with their raw geometry kept as JSON text and a feature ``ordinal``.

    The ordinal is the feature's position in page order (file name order,
    then position within the page), the order every later match tries them in.
    Only the pages' names and feature counts are sorted in one task; the
    features themselves stay where they were read.
    """
    pages = _pages(spark, paths, attributes).select(F.col("_metadata.file_path").alias("path"), "features")
    counts = pages.groupBy("path").agg(F.sum(F.greatest(F.size("features"), F.lit(0))).alias("n"))
    starts = counts.select("path", (F.sum("n").over(Window.orderBy("path")) - F.col("n")).alias("start"))
    features = join_lookup(pages.select("path", F.posexplode("features").alias("pos", "f")), starts, "path")
    return features.select(
        (F.col("start") + F.col("pos")).cast("int").alias("ordinal"),
        *[F.col(f"f.attributes.`{a.name}`").alias(a.name) for a in attributes.fields],
        F.to_json(F.col("f.geometry")).alias("geometry_json"))
