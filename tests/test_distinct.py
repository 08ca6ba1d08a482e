"""Distinct counts from bitmaps against sets."""

from __future__ import annotations

import random

from civitas.operators.distinct import distinct_bitmaps, distinct_counts
from civitas.plans.trees import species_rollup, trees_frame


def test_counts_of_coarser_groups_follow_from_finer_ones(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(3), f"v{rng.randrange(90_000)}") for _ in range(60_000)] + [("a", 1, None), ("c", 1, None)]
    bitmaps = distinct_bitmaps(spark.createDataFrame(rows, "g string, h int, value string"), ["g", "h"], "value").cache()
    assert bitmaps.select("bucket").distinct().count() > 1
    for groups in (["g", "h"], ["g"], ["h"], []):
        expected = {}
        for g, h, v in rows:
            if v:
                expected.setdefault(tuple({"g": g, "h": h}[c] for c in groups), set()).add(v)
        found = {tuple(r)[:-1]: r["n"] for r in distinct_counts(bitmaps, groups, "n").collect()}
        assert found == {k: len(v) for k, v in expected.items()}
    assert distinct_counts(bitmaps.limit(0), ["g"], "n").collect() == []
    bitmaps.unpersist()


def test_species_roll_up_to_the_city(spark, sf0001):
    trees = [(r["hood_name"], r["common_name"]) for r in trees_frame(spark, sf0001).select("hood_name", "common_name").collect()]
    found = {r["hood_name"]: r["species"] for r in species_rollup(spark, sf0001).collect()}
    assert found.pop(None) == len({s for _, s in trees if s is not None})
    assert found == {h: len({s for g, s in trees if g == h and s is not None}) for h in {h for h, s in trees if h and s is not None}}
