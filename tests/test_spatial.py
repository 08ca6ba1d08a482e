"""Point tagging against a brute-force ray cast, on built polygons and points."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from civitas.operators.spatial import _level_stats, candidate_cells, choose_grids, polygon_level, tag_points
from civitas.plans.neighborhoods import stage_polygons


def brute_force(polys, x, y):
    """First polygon (by ordinal) whose box and ring contain (x, y), by the even-odd rule."""
    if x is None or y is None or (isinstance(x, float) and math.isnan(x)) or (isinstance(y, float) and math.isnan(y)):
        return None
    for ordinal, name, ring in sorted(polys):
        xs, ys = [v[0] for v in ring], [v[1] for v in ring]
        if not (min(xs) <= x <= max(xs) and min(ys) <= y <= max(ys)):
            continue
        inside = False
        for i in range(len(ring)):
            (xi, yi), (xj, yj) = ring[i], ring[(i + 1) % len(ring)]
            if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
                inside = not inside
        if inside:
            return name
    return None


def features(spark, polys, extra=()):
    rows = [(o, n, json.dumps({"rings": [ring]})) for o, n, ring in polys] + list(extra)
    return spark.createDataFrame(rows, "ordinal int, name string, geometry_json string")


WEST = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
EAST = [[2.0, 0.0], [4.0, 0.0], [4.0, 2.0], [2.0, 2.0], [2.0, 0.0]]
# Concave: a unit square with a notch cut from the top edge.
NOTCH = [[10.0, 0.0], [11.0, 0.0], [11.0, 1.0], [10.5, 0.6], [10.0, 1.0], [10.0, 0.0]]
# Large polygon overlapping West, listed after it.
BIG = [[-1.0, -1.0], [5.0, -1.0], [5.0, 3.0], [-1.0, 3.0], [-1.0, -1.0]]
POLYS = [(0, "West", WEST), (1, "East", EAST), (2, "Notch", NOTCH), (3, "Big", BIG)]


def tag(spark, points, polys=POLYS):
    pts = spark.createDataFrame(points, "pid int, longitude double, latitude double")
    out = tag_points(pts, stage_polygons(features(spark, polys)))
    return {r["pid"]: r["hood_name"] for r in out.collect()}, out.count()


def test_squares_edges_notch_and_overlap(spark):
    points = [(1, 1.0, 1.0), (2, 3.0, 1.0), (3, 9.0, 9.0), (4, None, 1.0), (5, float("nan"), 1.0),
              (6, 10.5, 0.8),  # in the notch: inside the box, outside the ring
              (7, 10.5, 0.3), (8, -0.5, -0.5),  # only the big polygon
              (9, 0.0, 1.0),   # left edge of West
              (10, 2.0, 1.0),  # shared edge: inside East, not West
              (11, 2.0, 2.0),  # shared top vertex
              (12, 1.0, 0.0)]  # bottom edge
    got, n = tag(spark, points)
    assert n == len(points)
    for pid, x, y in points:
        assert got[pid] == brute_force(POLYS, x, y), pid
    assert got[1] == "West" and got[2] == "East" and got[6] is None and got[7] == "Notch" and got[8] == "Big"


def test_rows_never_added_or_lost(spark):
    points = [(i, 1.0, 1.0) for i in range(5)] + [(5, 1.0, 1.0)]
    pts = spark.createDataFrame(points, "pid int, longitude double, latitude double")
    out = tag_points(pts.unionByName(pts), stage_polygons(features(spark, POLYS)))
    assert out.count() == 2 * len(points)
    assert out.filter(F.col("hood_name") == "West").count() == 2 * len(points)


def test_text_coordinates_are_coerced(spark):
    pts = spark.createDataFrame([(1, "1.0", "1.0"), (2, "junk", "1"), (3, "", "1")],
                                "pid int, longitude string, latitude string")
    out = {r["pid"]: r["hood_name"] for r in tag_points(pts, stage_polygons(features(spark, POLYS))).collect()}
    assert out == {1: "West", 2: None, 3: None}


def test_polygon_staging_rules(spark):
    islet = [[0.0, 0.0], [0.1, 0.0], [0.1, 0.1], [0.0, 0.0]]
    extra = [
        (10, "  Padded ", json.dumps({"rings": [islet, WEST]})),   # main ring is the larger one
        (11, "　", json.dumps({"rings": [WEST]})),              # blank in Unicode spaces
        (12, None, json.dumps({"rings": [WEST]})),
        (13, "No rings", json.dumps({"rings": []})),
        (14, "Tie", json.dumps({"rings": [EAST, WEST]})),           # tie: the earlier ring
    ]
    staged = {r["ordinal"]: r for r in stage_polygons(features(spark, [], extra)).collect()}
    assert set(staged) == {10, 14}
    assert staged[10]["name"] == "Padded" and staged[10]["n_vertices"] == 5
    assert staged[10]["min_lon"] == 0.0 and staged[10]["max_lat"] == 2.0
    assert staged[14]["ring"][0] == [2.0, 0.0]


def test_result_does_not_depend_on_partitioning(spark):
    points = [(i, (i % 50) / 10.0 - 0.5, (i // 50) / 10.0 - 0.5) for i in range(2000)]
    pts = spark.createDataFrame(points, "pid int, longitude double, latitude double")
    polys = stage_polygons(features(spark, POLYS))
    a = {r["pid"]: r["hood_name"] for r in tag_points(pts.repartition(1), polys).collect()}
    b = {r["pid"]: r["hood_name"] for r in tag_points(pts.repartition(7, "latitude"), polys).collect()}
    assert a == b
    assert all(a[p] == brute_force(POLYS, x, y) for p, x, y in points)


coords = st.floats(min_value=-1.5, max_value=11.5, allow_nan=False, allow_infinity=False)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(coords, st.floats(min_value=-1.5, max_value=3.5, allow_nan=False)), min_size=1,
                max_size=60))
def test_matches_brute_force_on_random_points(spark, pts):
    points = [(i, x, y) for i, (x, y) in enumerate(pts)]
    got, _ = tag(spark, points)
    assert all(got[p] == brute_force(POLYS, x, y) for p, x, y in points)


def square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def test_parcels_districts_and_a_county_in_one_layer(spark):
    """Sides from 0.0002 to 30 degrees: every polygon takes few cells, and the smallest ordinal wins across grids."""
    polys = [(0, "Lake", square(5.0, 5.0, 1.0)), (1, "Point", [[0.5, 0.5]] * 4)]
    polys += [(10 + i, f"parcel {i}", square(5.9 + i % 40 * 0.0002, 5.9995 + i // 40 * 0.0002, 0.0002)) for i in range(400)]
    polys += [(1000 + i, f"district {i}", square(4.0 + i, 4.0, 0.9)) for i in range(3)] + [(2000, "County", square(-10.0, -10.0, 30.0))]
    staged = stage_polygons(features(spark, polys))
    grids = choose_grids(_level_stats(staged))
    assert 1 < len(grids) <= 5
    cells = [candidate_cells(staged.filter(polygon_level().between(g.first, g.last)), g.cell).selectExpr("sum(size(__cell_cands)) n").first()["n"] for g in grids]
    assert all(n <= g.cells for n, g in zip(cells, grids)) and sum(cells) < 50 * len(polys)
    points = [(i, 5.9 + i % 50 * 0.00019, 5.9993 + i // 50 * 0.0003) for i in range(600)] + [(900, 0.0, 0.0), (901, 4.5, 4.5), (902, 25.0, 0.0)]
    got, n = tag(spark, points, polys)
    assert n == len(points)
    assert {p: got[p] for p, _, _ in points} == {p: brute_force(polys, x, y) for p, x, y in points}
    assert len({name for name in got.values() if name}) > 100


def test_one_huge_polygon_among_very_many_small_ones():
    """The bound on cells grows with the number of polygons, not with the largest one's area."""
    def level(number, n, side):
        return Row(level=number, n=n, area=n * side**2, sides=2 * n * side, edge_area=4 * n * side**2, edge_sides=8 * n * side, edges=4 * n)
    grids = choose_grids([level(-7, 500_000, 0.0002), level(-1, 1, 1.0)])
    assert [(g.first, g.last) for g in grids] == [(-7, -7), (-1, -1)]
    assert sum(g.cells for g in grids) < 50 * 500_000


def test_no_polygons_gives_null_tags(spark):
    pts = spark.createDataFrame([(1, 1.0, 1.0)], "pid int, longitude double, latitude double")
    empty = stage_polygons(features(spark, [])).limit(0)
    assert tag_points(pts, empty).collect()[0]["hood_name"] is None


def test_shuffle_path_matches_broadcast_path(spark):
    import dataclasses
    from civitas.config import DEFAULT_CONFIG
    points = [(i, (i % 60) / 10.0 - 1.0, (i // 60) / 10.0 - 1.0) for i in range(3000)] + [(9000, None, 1.0),
                                                                                       (9001, float("nan"), 0.5)]
    pts = spark.createDataFrame(points, "pid int, longitude double, latitude double")
    polys = stage_polygons(features(spark, POLYS))
    shuffled = tag_points(pts, polys, config=dataclasses.replace(DEFAULT_CONFIG, broadcast_limit_bytes=0))
    assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    got = {r["pid"]: r["hood_name"] for r in shuffled.collect()}
    assert len(got) == len(points) and shuffled.count() == len(points)
    assert all(got[p] == brute_force(POLYS, x, y) for p, x, y in points)
