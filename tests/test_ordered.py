"""Pages and running totals of tables in key order, category grids and comparisons of copies."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civitas.operators import paging
from civitas.operators.ordered import OrderedTable
from civitas.operators.reconcile import row_differences
from civitas.operators.regions import dense_region_counts
from civitas.plans.permits import permit_valuation_ledger
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def numbers(spark):
    """A thousand rows in no order; the first key column is null in some and ties in all."""
    return spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.col("id") % 7).alias("a"), ((F.col("id") * 389) % 1000).alias("b")).repartition(5)


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0], r[1]) if r[0] is not None else (True, 0, r[1]))


def test_a_page_reads_only_its_own_parts(spark, numbers):
    table, expected = OrderedTable.write(numbers, ["a", "b"], parts=6), in_order(numbers.collect())
    assert len(table.starts(F.lit(1))) == 6
    for limit, offset in ((10, 0), (300, 350), (5, 998), (5, 1000), (1, 999)):
        page, total = table.page(limit, offset)
        assert total == 1000
        assert list(map(tuple, page.collect())) == expected[offset:offset + limit]
    last, _ = table.page(1, 999)
    assert "(__part#" in (plan := last._jdf.queryExecution().executedPlan().toString()).split("PartitionFilters: ")[1] and " = 5)" in plan


def test_deep_pages_equal_shallow_ones(numbers, monkeypatch):
    shallow = paging.page_rows(numbers, ["a", "b"], 20, 700).collect()
    monkeypatch.setattr(paging, "DEEP", 10)
    assert paging.page_rows(numbers, ["a", "b"], 20, 700).collect() == shallow


def test_running_total_across_parts(spark, numbers):
    found = OrderedTable.write(numbers, ["a", "b"], parts=6).running_total(F.col("a"), "total")
    total, expected = 0, []
    for a, b in in_order(numbers.collect()):
        total += a or 0
        expected.append((a, b, total))
    assert in_order(found.collect()) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert OrderedTable.write(numbers.limit(0), ["a", "b"]).running_total(F.col("a"), "total").collect() == []


def test_permit_ledger_ends_at_the_sum(spark, sf0001):
    rows = sorted(permit_valuation_ledger(spark, sf0001).collect(), key=lambda r: (r["issue_date"], r["objectid"]))
    total = Decimal(0)
    for r in rows:
        total += r["valuation"] or 0
        assert r["total_valuation"] == total
    assert len(rows) > 100


def test_very_many_categories_per_region(spark):
    polys = spark.createDataFrame([(0, "A", [[0.0]]), (1, "B", [[1.0]]), (2, "A", [[2.0]])], "ordinal int, name string, ring array<array<double>>")
    tagged = spark.range(20_000).select(F.concat(F.lit("c"), F.col("id")).alias("kind"), F.when(F.col("id") < 5, "A").alias("hood_name"))
    tagged = tagged.unionByName(spark.createDataFrame([("c0", "A"), (None, "A"), ("c9", "B")], "kind string, hood_name string"))
    grid = dense_region_counts(tagged, polys, "kind")
    assert grid.columns == ["kind", "ordinal", "neighborhood", "ring", "n"]
    assert grid.count() == 60_000
    found = {(r["kind"], r["ordinal"]): r["n"] for r in grid.filter("n > 0").collect()}
    assert found == {("c0", 0): 2, ("c0", 2): 2, ("c9", 1): 1} | {(f"c{i}", o): 1 for i in range(1, 5) for o in (0, 2)}
    assert dense_region_counts(tagged.limit(0), polys, "kind").count() == 0


def test_rows_pair_once(spark):
    schema = "a int, b double, c string"
    one = spark.createDataFrame([(1, 1.0, "x"), (1, 1.0, "x"), (2, float("nan"), ""), (3, 1.5, "y")], schema)
    other = spark.createDataFrame([("x", "1", "1.0"), (None, "2", None), ("z", "3", "1.5"), ("", "2", "NaN")], "c string, a string, b string")
    assert tuple(row_differences(one, other, "t").first()) == ("t", 4, 2, 2)
    assert tuple(row_differences(one.limit(0), other.limit(0), "t").first()) == ("t", 0, 0, 0)


def test_a_large_table_is_compared_by_more_tasks(spark):
    number = F.col("id").cast("double")
    one = spark.range(2_500_000).select(F.when(F.col("id") % 2 == 0, number).otherwise(-1.0).alias("a"), F.when(F.col("id") % 5 > 0, "x").alias("b"))
    other = one.select("b", F.when(F.col("a") != 0, F.col("a")).otherwise(-0.0).cast("string").alias("a")).filter("a != '8.0'").unionAll(spark.sql("SELECT 'x', '-1'"))
    differences = row_differences(one, other, "t")
    assert tuple(differences.first()) == ("t", 2_500_000, 1, 1)
    assert max(int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_text(differences))) == 10
