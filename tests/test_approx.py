"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from civitas.plans.inspections import approx_percentiles, inspections_frame
from civitas.plans.trees import approx_species, trees_frame


def test_species_estimate_within_five_percent(spark, sf001):
    trees = trees_frame(spark, sf001)
    approx = {r["hood_name"]: (r["trees"], r["approx_species"]) for r in approx_species(trees).collect()}
    exact = {r["hood_name"]: (r["trees"], r["species"]) for r in trees.filter(F.col("hood_name").isNotNull())
             .groupBy("hood_name").agg(F.count(F.lit(1)).alias("trees"),
                                       F.count_distinct("common_name").alias("species")).collect()}
    assert set(approx) == set(exact)
    for hood, (n, species) in exact.items():
        assert approx[hood][0] == n
        assert abs(approx[hood][1] - species) <= 0.05 * species


def test_species_estimate_on_many_names(spark):
    # Made-up inventory: 20,000 distinct names in one neighborhood, each twice.
    df = spark.range(40_000).select(F.lit("Hood").alias("hood_name"),
                                    F.concat(F.lit("name-"), (F.col("id") % 20_000).cast("string")).alias("common_name"))
    row = approx_species(df).first()
    assert row["trees"] == 40_000 and abs(row["approx_species"] - 20_000) <= 1_000


def test_percentile_ranks_within_one_percent(spark, sf001):
    rows = inspections_frame(spark, sf001)
    scored = rows.filter(F.col("inspection_date").isNotNull() & F.col("sanitation_score").isNotNull())
    by_month = {}
    for r in scored.select(F.trunc("inspection_date", "month").alias("m"), "sanitation_score").collect():
        by_month.setdefault(r["m"], []).append(r["sanitation_score"])
    for r in approx_percentiles(rows).collect():
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["scored"] == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks), (r["month"], q, got)
