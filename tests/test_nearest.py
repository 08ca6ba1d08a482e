"""Nearest places against a scan of all pairs."""

from __future__ import annotations

import math
import random

from civitas.operators import nearest
from civitas.operators.nearest import nearest_places


def metres(a, b):
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_nearest_places_near_and_far(spark):
    rng = random.Random(7)
    places = [(str(i), rng.uniform(-123, -122), rng.uniform(45, 46)) for i in range(80)] + [("a", 179.99, 10.0), ("tie b", -122.5, 45.5), ("tie a", -122.5, 45.5)]
    points = [(rng.uniform(-123.2, -121.8), rng.uniform(44.8, 46.2)) for _ in range(60)] + [(0.0, 0.0), (-179.99, 10.0), (-122.5, 45.5), (90.0, -89.0), (None, 1.0)]
    found = {(r["longitude"], r["latitude"]): r["nearest"] for r in nearest_places(
        spark.createDataFrame(points + points[:9], "longitude double, latitude double"), spark.createDataFrame(places, "id string, longitude double, latitude double"), ["id"]).collect()}
    assert set(found) == set(points[:-1])
    for point, r in found.items():
        best = min(metres(point, p[1:]) for p in places)
        assert abs(r["distance_m"] - best) < 0.01 and abs(metres(point, next(p[1:] for p in places if p[0] == r["id"])) - best) < 0.01
    assert found[-122.5, 45.5]["id"] == "tie a"


def test_crowded_places_are_not_compared_with_every_point(spark, monkeypatch):
    rng = random.Random(3)
    some = lambda n: [(rng.uniform(-122.615, -122.605), rng.uniform(45.505, 45.515)) for _ in range(n)]
    points, places = some(600) + [(rng.uniform(0, 90), rng.uniform(-60, 0)) for _ in range(200)], some(1500)
    compared = []
    whole = nearest.near_pairs
    monkeypatch.setattr(nearest, "near_pairs", lambda *sides: compared.append(whole(*sides)) or compared[-1])
    found = nearest_places(spark.createDataFrame(points, "longitude double, latitude double"),
                           spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, longitude double, latitude double"), ["id"]).collect()
    assert len(found) == len(points)
    assert all(abs(r["nearest"]["distance_m"] - min(metres(r[:2], p) for p in places)) < 0.01 for r in found)
    assert compared[0].count() < 100 * len(points)
