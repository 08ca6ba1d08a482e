"""Reports that repeat earlier ones nearby, against a scan of all pairs."""

from __future__ import annotations

import random

from civitas.operators.repeats import earlier_nearby
from tests.test_nearest import metres


def test_counts_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    corners = [(-122.6, 45.5), (179.9999, 10.0), (-179.9999, 10.0), (20.0, 89.9999)]
    rows = [(rng.choice("ab"), f"{i:03d}", rng.randrange(0, 400), x + rng.uniform(-4, 4) * 2e-4, y + rng.uniform(-4, 0) * 2e-4)
            for i, (x, y) in enumerate(rng.choices(corners, k=300))]
    rows += [("a", f"same {i}", 100 * (i % 5), -122.6, 45.5) for i in range(20)]  # ties, and reports exactly one span apart
    found = {(r["kind"], r["id"]): (r["earlier"], r["first_id"]) for r in
             earlier_nearby(spark.createDataFrame(rows, "kind string, id string, second long, longitude double, latitude double"), 50.0, 100).collect()}
    assert len(found) == len(rows)
    for kind, key, second, x, y in rows:
        before = sorted((s, i) for k, i, s, a, b in rows if k == kind and second - 100 <= s < second and metres((x, y), (a, b)) <= 50)
        assert found[kind, key] == (len(before), before[0][1] if before else None), key


def test_no_reports(spark):
    assert earlier_nearby(spark.createDataFrame([], "kind string, id string, second long, longitude double, latitude double"), 50.0, 100).count() == 0
