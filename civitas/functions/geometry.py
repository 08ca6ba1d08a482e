"""Geometry as column expressions over whole tables.

A ring is ``array<array<double>>`` of ``[longitude, latitude]`` vertices.
The containment test itself lives with the point tagger, which evaluates it
as a SQL higher-order function inside the JVM next to the join that feeds it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web Mercator half circumference in metres.
MERCATOR_R = 20037508.34


def mercator_to_lon(x: Column) -> Column:
    return x / F.lit(MERCATOR_R) * F.lit(180.0)


def mercator_to_lat(y: Column) -> Column:
    return F.lit(180.0 / math.pi) * (
        F.lit(2.0) * F.atan(F.exp(y / F.lit(MERCATOR_R) * F.lit(math.pi))) - F.lit(math.pi / 2.0))


def ring_bbox(ring: Column) -> dict[str, Column]:
    """Bounding box columns of a ring."""
    lons = F.transform(ring, lambda v: v[0])
    lats = F.transform(ring, lambda v: v[1])
    return {
        "min_lon": F.array_min(lons), "max_lon": F.array_max(lons),
        "min_lat": F.array_min(lats), "max_lat": F.array_max(lats),
    }


def distinct_vertices(ring: Column) -> Column:
    """The ring less its last vertex when that repeats the first."""
    n = F.size(ring)
    closed = (n > 1) & (F.element_at(ring, 1) == F.element_at(ring, -1))
    return F.when(closed, F.slice(ring, 1, n - 1)).otherwise(ring)


def vertex_mean(ring: Column) -> dict[str, Column]:
    """Plain mean of a ring's vertices (not the area centroid)."""
    n = F.size(ring)
    sum_lon = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + v[0])
    sum_lat = F.aggregate(ring, F.lit(0.0), lambda acc, v: acc + v[1])
    return {
        "lon": F.when(n > 0, sum_lon / n),
        "lat": F.when(n > 0, sum_lat / n),
        "n": n,
    }


def within_box(lon: Column, lat: Column, lon_bounds: tuple[float, float],
               lat_bounds: tuple[float, float]) -> Column:
    """Inclusive box test with SQL three-valued logic on NULL."""
    return lon.between(*lon_bounds) & lat.between(*lat_bounds)
