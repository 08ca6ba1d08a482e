"""Checks, check summaries, paging, catalog and one-row-per-key helpers on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from civitas.operators.dedupe import first_per_key, latest_per_key, max_per_key
from civitas.operators.paging import PageError, page_rows, rows_of_mart
from civitas.plans.build import CatalogError, blocking_failures, catalog_with_counts, checks_for, summarize_checks


def test_check_summary_counts_fail_and_error(spark):
    results = spark.createDataFrame([("q", "not_null:a", 0, "pass"), ("q", "unique", 2, "fail"),
                                     ("q", "accepted_values:b", None, "error")],
                                    "query string, check_name string, failures long, status string")
    got = {r["check_type"]: (r["total"], r["passed"], r["failed"]) for r in summarize_checks(results).collect()}
    assert got["all"] == (3, 1, 2)
    assert got["not_null"] == (1, 1, 0) and got["unique"] == (1, 0, 1)


def test_checks_count_nulls_repeats_and_values(spark):
    df = spark.createDataFrame([("Graffiti", "1", "Open"), ("Graffiti", "1", "Closed"), ("Pothole", None, "Shut"),
                                ("Pothole", "2", None)], "request_type string, request_id string, status string")
    got = {r["check_name"]: (r["failures"], r["status"])
           for r in checks_for("service_requests_harmonize", df).collect()}
    assert got["not_null:request_id"] == (1, "fail")
    assert got["not_null:request_type"] == (0, "pass")
    assert got["unique"] == (1, "fail")
    assert got["accepted_values:status"] == (1, "fail")


def test_null_group_keys_do_not_block_a_build(spark):
    results = spark.createDataFrame([("crime_by_type", "not_null:crime_against", 3, "fail"),
                                     ("crime_ingest", "unique", 1, "fail")],
                                    "query string, check_name string, failures long, status string")
    assert [(r["query"], r["check_name"]) for r in blocking_failures(results)] == [("crime_ingest", "unique")]


def test_page_rows(spark):
    df = spark.createDataFrame([(30, "c"), (10, "a"), (20, None), (40, "d")], "shelf int, label string")
    page = page_rows(df, ["shelf"], limit=2, offset=1).collect()
    assert [(r["shelf"], r["total_rows"]) for r in page] == [(20, 4), (30, 4)]
    assert page_rows(df, ["shelf"], limit=10, offset=4).count() == 0
    rows = rows_of_mart(df, ["label"], limit=2, offset=2).collect()
    assert [tuple(r) for r in rows] == [(3, 4, ["shelf", "label"], ["40", "d"]), (4, 4, ["shelf", "label"], ["20", None])]
    for limit, offset in ((0, 0), (10001, 0), (5, -1)):
        with pytest.raises(PageError):
            page_rows(df, ["shelf"], limit=limit, offset=offset)


def test_catalog_join_fails_on_unlisted_table(spark):
    catalog = spark.createDataFrame([(0, "parks", "Parks", "parks", "park", "current"),
                                     (1, "trees", "Trees", "trees", "tree", "current")],
                                    "position int, table_name string, title string, topic string, grain string, "
                                    "coverage string")
    counts = spark.createDataFrame([("trees", 8)], "table_name string, row_count long")
    rows = catalog_with_counts(catalog, counts).collect()
    assert [(r["table_name"], r["row_count"]) for r in rows] == [("parks", None), ("trees", 8)]
    with pytest.raises(CatalogError):
        catalog_with_counts(catalog, spark.createDataFrame([("ugb", 1)], "table_name string, row_count long"))


def test_first_latest_and_max_per_key(spark):
    # The same 25 ids on every page: the first page's copy wins.
    rows = [(f"id{i}", page, i, f"p{page}") for page in (1, 2, 3) for i in range(25)]
    df = spark.createDataFrame(rows, "inspectionID string, page_no int, row_no int, tag string")
    first = first_per_key(df, ["inspectionID"], ["page_no", "row_no"]).collect()
    assert len(first) == 25 and {r["tag"] for r in first} == {"p1"}

    d = dt.date
    insp = spark.createDataFrame([("P1", "3", d(2026, 5, 1)), ("P1", "2", d(2026, 5, 1)), ("P1", "1", None),
                                  ("P2", "9", None), ("P2", "8", None)],
                                 "permit_id string, inspection_id string, inspection_date date")
    latest = {r["permit_id"]: r["inspection_id"]
              for r in latest_per_key(insp, ["permit_id"], "inspection_date", "inspection_id").collect()}
    assert latest == {"P1": "2", "P2": "8"}

    aqi = spark.createDataFrame([("s", 40, "a"), ("s", None, "b"), ("s", 90, "c"), ("t", 10, "d"), ("t", 30, "e")],
                                "site string, aqi int, tag string")
    best = {r["site"]: r["tag"] for r in max_per_key(aqi, ["site"], "aqi").collect()}
    assert best == {"s": "b", "t": "e"}


def test_empty_input_to_aggregates(spark):
    from civitas.plans import permits, trees
    empty = spark.createDataFrame([], "objectid long, work_class string, valuation double, new_units double, "
                                      "issue_date date")
    assert permits.headline(permits.monthly(empty)).collect()[0]["permits"] == 0
    empty_trees = spark.createDataFrame([], "common_name string, carbon_storage_lb double, "
                                            "annual_benefits_usd double, dbh_in double")
    row = trees.summary(empty_trees).collect()[0]
    assert row["total_trees"] == 0 and row["avg_dbh_in"] is None
    assert permits.by_type(empty).count() == 0


def test_provenance_banner_and_stale_topics(spark):
    import datetime as dt
    from civitas.plans.build import PROVENANCE_SCHEMA, provenance_banner, stale_topics_of
    built = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)
    prov = spark.createDataFrame([("wells", 12, built, False, None), ("kiosks", 30, built, False, None)], PROVENANCE_SCHEMA)
    banner = provenance_banner(prov).first()
    assert (banner["sources"], banner["total_rows"]) == (2, 42)
    assert banner["built_at"] == built.replace(tzinfo=None)

    stale = spark.createDataFrame([
        ("piers", 5, built, True, dt.datetime(2026, 5, 9)), ("berths", 6, built, True, dt.datetime(2026, 5, 2)),
        ("buoys", 7, built, False, None), ("wells", 8, built, True, None), ("kiosks", 9, built, False, None)], PROVENANCE_SCHEMA)
    topics = {"harbor": ("piers", "berths", "buoys"), "water": ("wells",), "streets": ("kiosks",)}
    got = {r["topic"]: r["oldest_snapshot_as_of"] for r in stale_topics_of(stale, topics).collect()}
    assert got == {"harbor": dt.datetime(2026, 5, 2), "water": None}


def test_trailing_tiles_are_contiguous_and_cut_at_the_end(spark):
    import datetime as dt
    from civitas.plans.crime import weekly_tiles
    rows = spark.createDataFrame([(dt.date(2026, 2, 12),), (dt.date(2026, 8, 12),), (dt.date(2026, 8, 13),),
                                  (dt.date(2026, 2, 11),)], "reported_date date")
    tiles = sorted(weekly_tiles(rows, dt.date(2026, 8, 12), 6, 7).collect())
    assert tiles[0]["tile_start"] == dt.date(2026, 2, 12)
    assert tiles[-1]["tile_end"] == dt.date(2026, 8, 12)
    assert all(b["tile_start"] == a["tile_end"] + dt.timedelta(days=1) for a, b in zip(tiles, tiles[1:]))
    assert sum(t["offense_count"] for t in tiles) == 2
    assert weekly_tiles(rows, dt.date(2026, 8, 31), 6, 7).orderBy("tile_start").first()["tile_start"] == \
        dt.date(2026, 2, 28)


def test_complete_years_need_more_than_350_days(spark):
    import datetime as dt
    from civitas.plans.weather import annual
    rows = [("S", dt.date(2001, 1, 1) + dt.timedelta(days=i), 50.0, 40.0, 0.1 if i % 2 else 0.0, None, None)
            for i in range(350)]
    rows += [("S", dt.date(2002, 1, 1) + dt.timedelta(days=i), 50.0, 40.0, None, None, None) for i in range(351)]
    df = spark.createDataFrame(rows, "station string, obs_date date, tmax_f double, tmin_f double, "
                                     "precip_in double, snow_in double, snow_depth_in double")
    got = {r["year"]: r for r in annual(df).collect()}
    assert set(got) == {2002}
    assert got[2002]["total_precip_in"] is None and got[2002]["rainy_days"] == 0


def test_score_bands_put_scores_above_100_in_95_99(spark):
    from civitas.plans.inspections import score_bands
    df = spark.createDataFrame([(105,), (100,), (95,), (69,), (None,)], "sanitation_score int")
    got = {r["score_band"]: (r["band_order"], r["inspections"]) for r in score_bands(df).collect()}
    assert got == {"95-99": (5, 2), "100": (6, 1), "< 70": (1, 1)}


def test_top_k_ties_at_the_cut_are_fixed_by_the_tie_break(spark):
    from pyspark.sql import functions as F
    from civitas.operators.aggregate import top_k
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 5), ("d", 9)], "label string, n long")
    got = [(r["rank"], r["label"]) for r in top_k(df, [], [F.desc("n"), F.asc("label")], 3).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]
