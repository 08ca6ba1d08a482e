"""Asset inventories and yearly reports on built rows, with odd values."""

from __future__ import annotations

from civitas.plans import assets


def test_whole_numbers_follow_landing_casts(spark):
    df = spark.createDataFrame([("12.7", 12.7), ("12.0", 12.5), ("12.5", 13.5), ("n/a", None), (" 7 ", 2.5)],
                               "t string, d double")
    got = df.select(assets.whole_number(df, "t"), assets.whole_number(df, "d")).collect()
    assert [tuple(r) for r in got] == [(13, 13), (12, 12), (13, 14), (None, None), (7, 2)]


def test_extract_year(spark):
    df = spark.createDataFrame([("ca. 1907",), ("1945-1951",), ("built 1650",), ("unknown",), (None,), ("2030",)],
                               "y string")
    got = [r[0] for r in df.select(assets.extract_year(df["y"], 1800, 2026)).collect()]
    assert got == [1907, 1945, None, None, None, None]


def test_parks_bands_and_report(spark):
    raw = spark.createDataFrame([(1, "Pocket", 0.5, -122.6, 45.5), (2, "Small", 1.0, -122.6, 45.5),
                                 (3, "Mid", 49.9, -130.0, 45.5), (4, "Unknown size", None, None, 45.5),
                                 (5, None, 80.0, -122.6, 45.5), (6, "Huge", 300.0, -122.6, 45.5)],
                                "PROPERTYID long, NAME string, ACRES double, longitude double, latitude double")
    parks = {r["name"]: r for r in assets.parks_mart(assets.stage_parks(raw)).collect()}
    assert set(parks) == {"Pocket", "Small", "Mid", "Unknown size", "Huge"}
    assert parks["Pocket"]["size_class"].startswith("1") and parks["Small"]["size_class"].startswith("2")
    assert parks["Mid"]["size_class"].startswith("3") and parks["Unknown size"]["size_class"].startswith("4")
    assert parks["Mid"]["has_valid_point"] is False and parks["Unknown size"]["has_valid_point"] is None


def test_heritage_trees(spark):
    raw = spark.createDataFrame([
        ("1", "  ", "Quercus", 80.0, 40.5, 120.0, "1975", "A", "Yes", None, -122.6, 45.5),
        ("2", "Oak", "Quercus", 60.0, 30.0, 90.0, "1899", "B", "No", None, None, None),
        ("3", "Oak", "Quercus", 60.0, 50.0, 90.0, "1990", "B", "Unknown", None, -122.6, 45.5),
        ("4", "Elm", "Ulmus", 60.0, 99.0, 90.0, "1990", "B", "Yes", "2020-01-01", -122.6, 45.5)],
        "treeid string, common string, scientific string, height double, diameter double, circumf double, "
        "year_designated string, neighborhood string, native string, delist_date string, longitude double, "
        "latitude double")
    trees = assets.stage_heritage_trees(raw)
    assert trees.count() == 3
    summary = assets.heritage_summary(trees).first()
    assert (summary["total_trees"], summary["species_count"], summary["first_year"]) == (3, 2, 1899)
    assert summary["max_diameter_in"] == 50 and summary["native_pct"] == 50.0
    assert {r["year"] for r in assets.heritage_by_year(trees).collect()} == {1975, 1990}


def test_bike_network_excludes_retired_segments(spark):
    raw = spark.createDataFrame([("A", "Active", "Lane", "1980", None, 1.04), ("B", "Active", None, "1980", None, 2.0),
                                 ("C", "Retired", "Lane", "1985", "2000", 5.0), ("D", "Active", "Path", "1960", None, 1.0),
                                 ("E", "Active", "Path", "2030", None, 1.0), ("F", "Active", "Path", "1990", None, None)],
                                "SegmentName string, Status string, Facility string, YearBuilt string, "
                                "YearRetired string, LengthMiles double")
    bike = assets.stage_bike_network(raw)
    facility = {r["facility"]: (r["miles"], r["segments"]) for r in assets.bike_by_facility(bike).collect()}
    assert facility == {"Lane": (1.0, 1), "Unknown": (2.0, 1), "Path": (2.0, 2)}
    years = {r["year_built"]: (r["miles_built"], r["cumulative_miles"]) for r in assets.bike_by_year(bike).collect()}
    assert years == {1980: (3.0, 3.0)}
