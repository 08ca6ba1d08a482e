"""Point-in-polygon tagging as a grid-cell equi-join.

Each polygon is filed in grid cells of a size that suits it, so a whole county
and a parcel each take a few cells.  The polygons of one grid are grouped per cell
into one candidate array, sorted by ordinal.  With each candidate the cell
keeps only the ring edges that can matter to a point in that cell: an edge
whose y-span misses the cell's row never straddles the point's y, and an edge
wholly left of the cell never lies to the right of the point, so dropping
them leaves every parity unchanged.  A point looks up its own cell of each
grid with an equi-join, keeps the first candidate whose box contains it and
whose kept edges give an odd crossing count, and of these the one with the
smallest ordinal.  Points are never shuffled when the candidate tables are
small enough to broadcast, need no row id, and every input row comes out
exactly once (left joins on a unique cell key).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig

# Bytes per kept edge and per candidate entry in the broadcast table.
_EDGE_BYTES = 48
_CANDIDATE_BYTES = 160
# Cells of level k measure 4**k degrees; a polygon's own level is the finest that gives it up to 6 cells along its longer side.
_STEP, _MOST_CELLS = 4, 6
_FINEST = -9
# Polygons of the next larger level share a grid as long as they take no more cells than this, and 16 each.
_FEW_CELLS = 4096

_X, _Y, _GX, _GY = "__tag_x", "__tag_y", "__tag_gx", "__tag_gy"
_CX, _CY, _CANDS, _HIT = "__cell_gx", "__cell_gy", "__cell_cands", "__tag_hit"


@dataclass
class Grid:
    """One cell size, the polygon levels filed in it and an upper bound on its table."""
    cell: float
    first: int
    last: int
    cells: float
    table_bytes: float


def polygon_level() -> Column:
    """The level whose cells suit a polygon's extent."""
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    level = F.when(extent > 0, F.ceil(F.log(extent / _MOST_CELLS) / F.log(F.lit(float(_STEP)))))
    return F.greatest(F.lit(_FINEST), level).cast("int")


def _level_stats(polygons: DataFrame) -> list[Row]:
    """One small job, a row per level: the count, the box, and the sums that bound the candidate table for any cell size."""
    w = F.col("max_lon") - F.col("min_lon")
    h = F.col("max_lat") - F.col("min_lat")
    v = F.col("n_vertices").cast("double")
    return polygons.groupBy(polygon_level().alias("level")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.sum(w * h).alias("area"), F.sum(w + h).alias("sides"),
        F.sum(v * w * h).alias("edge_area"), F.sum(v * (w + h)).alias("edge_sides"), F.sum(v).alias("edges"),
    ).orderBy("level").collect()  # a handful of levels


def choose_grids(levels: list[Row]) -> list[Grid]:
    """The grids for polygons of these levels, finest first.

    A polygon of extent w x h touches at most (w/c + 2)(h/c + 2) cells of size c.  Levels
    whose polygons take few cells of the grid before them go there, as each grid costs a lookup.
    """
    grids: list[Grid] = []
    for s in levels:
        def filed(c: float) -> tuple[float, float]:
            cells = s["area"] / c**2 + 2 * s["sides"] / c + 4 * s["n"]
            edges = s["edge_area"] / c**2 + 2 * s["edge_sides"] / c + 4 * s["edges"]
            return cells, edges * _EDGE_BYTES + cells * _CANDIDATE_BYTES
        if grids and filed(grids[-1].cell)[0] <= _FEW_CELLS + 16 * s["n"]:
            cells, size = filed(grids[-1].cell)
            grids[-1] = Grid(grids[-1].cell, grids[-1].first, s["level"], grids[-1].cells + cells, grids[-1].table_bytes + size)
        else:
            cell = float(_STEP) ** s["level"]
            grids.append(Grid(cell, s["level"], s["level"], *filed(cell)))
    return grids


def ring_edges(ring: str = "ring"):
    """The ring as edges (xi, yi, xj, yj) from each vertex to the next."""
    return F.expr(
        f"transform(sequence(0, size({ring}) - 1), i -> named_struct("
        f"'xi', {ring}[i][0], 'yi', {ring}[i][1], "
        f"'xj', {ring}[(i + 1) % size({ring})][0], 'yj', {ring}[(i + 1) % size({ring})][1]))")


def _cell_range(lo: str, hi: str, size: float):
    return F.sequence(F.floor(F.col(lo) / F.lit(size)), F.floor(F.col(hi) / F.lit(size)))


def candidate_cells(polygons: DataFrame, size: float) -> DataFrame:
    """One row per grid cell: the polygons whose box touches it, by ordinal, each
    with the ring edges that can reach a point of the cell."""
    eps = size * 1e-6
    exploded = (
        polygons.select("ordinal", "name", "min_lon", "max_lon", "min_lat", "max_lat",
                        ring_edges().alias("edges"))
        .select("*", F.explode(_cell_range("min_lon", "max_lon", size)).alias(_CX))
        .select("*", F.explode(_cell_range("min_lat", "max_lat", size)).alias(_CY))
    )
    x0 = F.col(_CX) * F.lit(size) - F.lit(eps)
    y0 = F.col(_CY) * F.lit(size) - F.lit(eps)
    y1 = (F.col(_CY) + 1) * F.lit(size) + F.lit(eps)
    kept = F.filter("edges", lambda e: (F.least(e["yi"], e["yj"]) <= y1) & (F.greatest(e["yi"], e["yj"]) > y0)
                    & (F.greatest(e["xi"], e["xj"]) >= x0))
    cand = F.struct("ordinal", "name", "min_lon", "max_lon", "min_lat", "max_lat", kept.alias("edges"))
    return exploded.groupBy(_CX, _CY).agg(F.array_sort(F.collect_list(cand)).alias(_CANDS))


def crossings_odd_sql(x: str, y: str, edges: str) -> str:
    """SQL: true when an odd number of ``edges`` satisfy the even-odd crossing rule.

    An edge from (xi, yi) to (xj, yj) counts when (yi > y) != (yj > y) and
    x < (xj - xi)(y - yi)/(yj - yi) + xi; the division sits behind the
    straddle test, so horizontal edges never divide by zero.
    """
    return (f"aggregate({edges}, false, (inside, e) -> inside != coalesce("
            f"CASE WHEN (e.yi > {y}) != (e.yj > {y}) "
            f"THEN {x} < (e.xj - e.xi) * ({y} - e.yi) / (e.yj - e.yi) + e.xi ELSE false END, false))")


def _first_hit(points: DataFrame, cells: DataFrame, size: float, valid: Column, broadcast: bool, out: str) -> DataFrame:
    """Adds ``out``: ordinal and name of the first polygon of one grid that contains the point."""
    keyed = points.select("*", F.when(valid, F.floor(F.col(_X) / F.lit(size))).alias(_GX), F.when(valid, F.floor(F.col(_Y) / F.lit(size))).alias(_GY))
    on = (F.col(_GX) == F.col(_CX)) & (F.col(_GY) == F.col(_CY))
    if broadcast:
        joined = keyed.join(F.broadcast(cells), on, "left")
    else:
        # Shuffle join: rows without a cell skip it, so they never pile up
        # in the reducer that NULL keys hash to; AQE splits a hot cell.
        located = keyed.filter(F.col(_GX).isNotNull()).join(cells, on, "left")
        joined = located.unionByName(keyed.filter(F.col(_GX).isNull()), allowMissingColumns=True)
    inside = (f"c.min_lon <= {_X} AND {_X} <= c.max_lon AND c.min_lat <= {_Y} AND {_Y} <= c.max_lat "
              f"AND {crossings_odd_sql(_X, _Y, 'c.edges')}")
    hit = F.expr(f"try_element_at(filter({_CANDS}, c -> {inside}), 1)")
    return joined.withColumn(out, F.when(hit.isNotNull(), F.struct(hit["ordinal"].alias("ordinal"), hit["name"].alias("name")))).drop(_GX, _GY, _CX, _CY, _CANDS)


def tag_points(points: DataFrame, polygons: DataFrame, lon: str = "longitude", lat: str = "latitude",
               out: str = "hood_name", config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``out``: the name of the first polygon (by ordinal) containing the point.

    ``polygons`` has ``ordinal, name, ring, min_lon, max_lon, min_lat,
    max_lat, n_vertices``.  NULL, NaN or non-numeric coordinates give NULL.
    """
    levels = _level_stats(polygons)
    if not levels:
        return points.withColumn(out, F.lit(None).cast("string"))

    tagged = points.select("*", F.expr(f"try_cast(`{lon}` as double)").alias(_X), F.expr(f"try_cast(`{lat}` as double)").alias(_Y))
    x, y = F.col(_X), F.col(_Y)
    hits = []
    for grid in choose_grids(levels):
        mine = [s for s in levels if grid.first <= s["level"] <= grid.last]
        valid = (~F.isnan(x) & ~F.isnan(y) & x.between(min(s["min_lon"] for s in mine), max(s["max_lon"] for s in mine))
                 & y.between(min(s["min_lat"] for s in mine), max(s["max_lat"] for s in mine)))
        own = polygons.filter(polygon_level().between(grid.first, grid.last))
        hits.append(f"{_HIT}{len(hits)}")
        tagged = _first_hit(tagged, candidate_cells(own, grid.cell), grid.cell, valid, grid.table_bytes <= config.broadcast_limit_bytes, hits[-1])
    first = F.col(hits[0]) if len(hits) == 1 else F.least(*hits)  # by ordinal; NULLs are skipped
    return tagged.withColumn(out, first["name"]).drop(_X, _Y, *hits)
