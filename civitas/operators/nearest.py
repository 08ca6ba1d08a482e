"""The nearest of many places for every point, however far it lies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

EARTH_RADIUS_M = 6_371_000.0
# Cells are cubes that cut the unit sphere: 800 km wide at the first level, a quarter as wide at each next, 12 m at the last.
_FIRST, _LAST = 2, 10
# The fullest cell of the level where places are compared one by one holds no more than this, if the last level allows it.
_CROWD = 4
# The search starts at the finest level with no more pairs of occupied cells than this.
_PAIRS = 500_000
# Rounding of distances on the unit sphere, 6 mm on the ground.
_ROUNDING = 1e-9


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance in metres on a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)), F.lit(1.0)))


def _cell(level: int, axes: tuple[str, ...] = ("x", "y", "z")) -> Column:
    """Number of the cell that holds a position of the unit sphere."""
    side = 4 ** level
    x, y, z = (F.greatest(F.least(F.floor((F.col(a) + 1) / 2 * side), F.lit(side - 1)), F.lit(0)) for a in axes)
    return (x * side + y) * side + z


def _levels(points: DataFrame, places: DataFrame) -> range:
    """The levels to search: from few enough pairs of cells to few enough places in a cell."""
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), _cell(k).alias("cell")) for k in range(_FIRST, _LAST + 1)])).alias("at")
    sides = points.select(F.lit("points").alias("side"), cells).unionAll(places.select(F.lit("places").alias("side"), cells))
    sizes = {(r["side"], r["level"]): r for r in sides.groupBy("side", "at").count().groupBy("side", "at.level").agg(
        F.count(F.lit(1)).alias("cells"), F.max("count").alias("most")).collect()}
    if len(sizes) < 2 * (_LAST + 1 - _FIRST):  # a side without rows
        return range(_FIRST, _FIRST + 1)
    last = next((k for k in range(_FIRST, _LAST) if sizes["places", k]["most"] <= _CROWD), _LAST)
    few = [k for k in range(_FIRST, last + 1) if sizes["points", k]["cells"] * sizes["places", k]["cells"] <= _PAIRS]
    return range(max(few, default=_FIRST), last + 1)


def _boxes(positions: DataFrame, level: int, name: str, top: bool) -> DataFrame:
    """The occupied cells of a level, each with the cell around it (none at the top) and the bounds of its positions."""
    bounds = [f(a).alias(f"{name}_{end}_{a}") for a in "xyz" for end, f in (("lo", F.min), ("hi", F.max))]
    around = F.lit(0).cast("long") if top else _cell(level - 1, tuple(f"{name}_lo_{a}" for a in "xyz"))
    return positions.groupBy(_cell(level).alias(name)).agg(*bounds).withColumn(f"{name}_around", around)


def _closest(pairs: DataFrame, of: list[str], near: Column, far: Column) -> DataFrame:
    """Drops the pairs that are farther apart than another pair of the same ``of`` can be."""
    measured = pairs.withColumns({"near": near, "far": far})
    kept = [c for c in pairs.columns if "_lo_" not in c and "_hi_" not in c]
    return (measured.select(*kept, "near", "far").withColumn("reach", F.min("far").over(Window.partitionBy(*of)))
            .filter(F.col("near") <= F.col("reach") + _ROUNDING).select(*kept))


def _length(sides: list[Column]) -> Column:
    return F.sqrt(sum((s * s for s in sides[1:]), sides[0] * sides[0]))


def near_pairs(points: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of a point and a place, among them each point's nearest ones; few per point however crowded the places are.

    Both sides have ``x, y, z`` on the unit sphere, and keep their other columns.
    Cells of points are paired with cells of places, level by level: a pair of cells
    goes on only if its places can be nearest to one of its points.
    """
    levels = _levels(points, places)
    pairs = None
    for level in levels:
        p, q = (_boxes(side, level, name, top=pairs is None) for side, name in ((points, "p"), (places, "q")))
        if pairs is None:
            both = p.join(q, F.col("p_around") == F.col("q_around"))
        else:
            both = pairs.withColumnsRenamed({"p": "p_around", "q": "q_around"}).join(p, "p_around").join(q, "q_around")
        ends = lambda a: [F.col(f"{side}_{end}_{a}") for side in "pq" for end in ("lo", "hi")]
        gap = lambda p_lo, p_hi, q_lo, q_hi: F.greatest(F.lit(0.0), p_lo - q_hi, q_lo - p_hi)
        span = lambda p_lo, p_hi, q_lo, q_hi: F.greatest(p_hi - q_lo, q_hi - p_lo)
        both = both.drop("p_around", "q_around")
        pairs = write_and_read(_closest(both, ["p"], _length([gap(*ends(a)) for a in "xyz"]), _length([span(*ends(a)) for a in "xyz"])), run_dir(points.sparkSession, "nearest"))
    there = places.withColumn("q", _cell(levels[-1])).withColumnsRenamed({a: f"to_{a}" for a in "xyz"})
    return points.withColumn("p", _cell(levels[-1])).join(pairs, "p").join(there, "q").drop("p", "q")


def nearest_places(points: DataFrame, places: DataFrame, key: list[str]) -> DataFrame:
    """For each distinct ``longitude, latitude`` of ``points``: ``nearest``, a struct of ``distance_m``, ``key`` and other columns.

    ``places`` has ``longitude, latitude``, ``key`` and further columns; the smallest
    key wins among equally near places.
    """
    spark = points.sparkSession
    located = lambda df: df.filter("abs(longitude) < double('infinity') and abs(latitude) < double('infinity')")
    others = [c for c in places.columns if c not in ("longitude", "latitude", *key)]

    def on_sphere(df: DataFrame) -> DataFrame:
        lon, lat = F.radians("longitude"), F.radians("latitude")
        return write_and_read(df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}), run_dir(spark, "nearest"))

    here = on_sphere(located(points.select("longitude", "latitude")).distinct())
    # Of the places at one position only the smallest key can win
    there = on_sphere(located(places).groupBy("longitude", "latitude").agg(F.min(F.struct(*key, *others)).alias("place")))
    pairs = near_pairs(here, there.select(F.col("longitude").alias("to_lon"), F.col("latitude").alias("to_lat"), "x", "y", "z"))
    apart = _length([F.col(a) - F.col(f"to_{a}") for a in "xyz"])
    closest = _closest(pairs, ["longitude", "latitude"], apart, apart).select("longitude", "latitude", "to_lon", "to_lat")
    distance = great_circle_m(F.col("longitude"), F.col("latitude"), F.col("to_lon"), F.col("to_lat"))
    named = there.select(F.col("longitude").alias("to_lon"), F.col("latitude").alias("to_lat"), "place")
    return (closest.join(named, ["to_lon", "to_lat"]).groupBy("longitude", "latitude")
            .agg(F.min(F.struct(distance.alias("distance_m"), *[F.col(f"place.`{c}`").alias(c) for c in (*key, *others)])).alias("nearest")))
