"""Asset inventories, growth boundary and yearly reports on made-up rows with worked-out answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from civitas.operators.paging import PageError
from civitas.plans import inventories
from civitas.plans.inventories import SheetError
from civitas.plans.pages import mart_rows
from civitas.session import SharedFolderError, shared_dir

ASSETS = ("OBJECTID long, layer string, NAME string, ACRES double, PROPERTYID long, longitude double, latitude double, treeid long, common string, "
          "scientific string, height int, diameter int, circumf double, year_designated int, neighborhood string, native string, delist_date long, "
          "resource_id long, orig_name string, style string, rank string, resource_type string, architect string, demolished string, year_built string, "
          "project_name string, building_type string, total_unit int, regulated_units int, year_complet int, "
          "SegmentName string, Status string, Facility string, YearBuilt int, YearRetired int, LengthMiles double")
SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A folder with landed tables; columns that a row doesn't name are NULL."""
    folder = str(tmp_path_factory.mktemp("landed"))
    names = [c.split()[0] for c in ASSETS.split(", ")]
    rows = [dict(layer="parks", NAME=n, ACRES=a) for n, a in [("", 0.5), ("A", 1.0), ("A", 9.5), ("B", 50.0), ("C", None), (None, 3.0)]]
    rows += [dict(layer="heritage_trees", common=c, native=n, diameter=d, year_designated=y, delist_date=x) for c, n, d, y, x in [
        ("Oak", "Yes", 30, 1990, None), (" Oak ", "No", 41, None, None), ("oak", "yes", None, 1985, None), (None, "No", 9, 2000, None), (" ", "", 8, 2001, None), ("Elm", "Yes", 99, 1900, 5)]]
    rows += [dict(layer="historic_resources", year_built=y, style=s, longitude=x, latitude=1.0) for y, s, x in [
        ("ca. 1907", " Craftsman", 1.0), ("1900-1950", None, 9.0), ("0999, later 1901", "", 1.0), (None, "craftsman", None), ("1799", "Craftsman", 3.0)]]
    rows += [dict(layer="housing_projects", year_complet=y, regulated_units=u, building_type=t) for y, u, t in [(1990, 5, "Flats"), (1990, None, " "), (0, 7, None), (2001, None, "Flats")]]
    rows += [dict(layer="bike_network", YearBuilt=y, YearRetired=r, LengthMiles=m, Facility=f) for y, r, m, f in [
        (1970, None, 0.26, "Lane"), (1970, None, 0.5, None), (1980, 1990, 5.0, "Lane"), (1980, None, 1.11, "Lane"), (2090, None, 2.0, "Lane"), (1969, None, 1.0, "Lane"), (1980, None, None, "Lane")]]
    spark.createDataFrame([tuple({"OBJECTID": i, **r}.get(c) for c in names) for i, r in enumerate(rows)], ASSETS).write.parquet(f"{folder}/city_assets.parquet")
    hoods = [(i, n, json.dumps({"rings": [[[x + dx, y] for x, y in SQUARE]]})) for i, (n, dx) in enumerate([("West", 0), ("East", 100), ("West", 200)])]
    spark.createDataFrame(hoods, "ordinal int, name string, geometry_json string").write.parquet(f"{folder}/neighborhoods.parquet")
    travel = [("P", 2001, m, 10) for m in range(1, 13)] + [("P", 2002, m, 20) for m in range(1, 13)] + [("P", 2003, 1, 60), ("P", 2003, 2, None), ("Q", 2003, 1, 5)]
    spark.createDataFrame(travel, "airport string, year int, month int, passengers long").write.parquet(f"{folder}/air_travel.parquet")
    return folder


def keyed(df, n=1):
    return {tuple(r)[:n] if n > 1 else r[0]: tuple(r)[n:] for r in df.collect()}


def test_asset_jobs(spark, landed):
    assert keyed(inventories.parks_by_size_class(spark, landed)) == {
        "1 · Pocket (<1 ac)": (1, 0.5), "2 · Small (1–10 ac)": (2, 10.5), "4 · Large (50+ ac)": (2, 50.0)}
    assert [tuple(r) for r in inventories.heritage_trees_summary(spark, landed).collect()] == [(5, 3, 1985, 41, 33.0)]
    assert keyed(inventories.historic_by_decade(spark, landed)) == {1900: (2,)}
    assert keyed(inventories.housing_by_year(spark, landed)) == {1990: (2, 5), 2001: (1, None)}
    assert keyed(inventories.bike_miles_by_year(spark, landed)) == {1970: (0.8, 2, 0.8), 1980: (1.1, 1, 1.9)}
    labels = keyed(inventories.asset_breakdowns(spark, landed), 2)
    assert labels["housing_type", "Unspecified"] == (2, 7.0) and labels["heritage_species", "Oak"] == (2, 35.5)
    assert labels["historic_style", "Craftsman"] == (2, None) and labels["bike_facility", "Unknown"] == (1, 0.5)


def test_asset_headlines(spark, landed):
    assert keyed(inventories.asset_headlines(spark, landed), 2) == {
        ("parks", "parks"): (5.0, None), ("parks", "acres"): (61.0, None), ("parks", "largest"): (50.0, "B"),
        ("bike", "miles"): (4.9, None), ("bike", "segments"): (5.0, None), ("bike", "newest_year"): (1980.0, None), ("bike", "recent_miles"): (None, None),
        ("historic", "resources"): (5.0, None), ("historic", "styles"): (3.0, None), ("historic", "oldest_year"): (1900.0, None), ("historic", "significant"): (0.0, None),
        ("housing", "projects"): (4.0, None), ("housing", "total_units"): (None, None), ("housing", "regulated_units"): (12.0, None)}


def test_headlines_over_nothing(spark, landed, tmp_path):
    for table in ("city_assets", "neighborhoods"):
        spark.read.parquet(f"{landed}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = keyed(inventories.asset_headlines(spark, str(tmp_path)), 2)
    assert len(rows) == 14
    assert {k[1] for k, v in rows.items() if v == (0.0, None)} == {"parks", "segments", "resources", "styles", "significant", "projects"}


def test_heritage_designations_per_year(spark, landed):
    assert keyed(inventories.heritage_trees_by_year(spark, landed)) == {1990: (1,), 1985: (1,), 2000: (1,), 2001: (1,)}


def test_asset_markers(spark, tmp_path):
    here = dict(longitude=-122.5, latitude=45.5)
    rows = [dict(layer="parks", NAME="A", ACRES=4.0, **here), dict(layer="parks", NAME="B", ACRES=-1.0, longitude=-122.0, latitude=46.0), dict(layer="parks", ACRES=9.0, **here),
            dict(layer="parks", NAME="C", longitude=-121.9, latitude=45.5), dict(layer="heritage_trees", common=" Oak", neighborhood="N", diameter=10, longitude=5.0, latitude=5.0),
            dict(layer="heritage_trees", delist_date=1, **here), dict(layer="heritage_trees", longitude=float("nan"), latitude=1.0), dict(layer="heritage_trees", common=" ", **here),
            dict(layer="housing_projects", project_name="P", total_unit=7, regulated_units=5, **here), dict(layer="bike_network", **here)]
    names = [c.split()[0] for c in ASSETS.split(", ")]
    spark.createDataFrame([tuple({"OBJECTID": i, **r}.get(c) for c in names) for i, r in enumerate(rows)], ASSETS).write.parquet(f"{tmp_path}/city_assets.parquet")
    found = {r["objectid"]: (r["label"], r["neighborhood"], r["size"], r["total_units"], r["radius"]) for r in inventories.asset_map(spark, str(tmp_path)).collect()}
    assert found == {0: ("A", None, 4.0, None, 140.0), 1: ("B", None, -1.0, None, None), 4: ("Oak", "N", 10.0, None, 60.0), 7: ("Unknown", None, None, None, None),
                     8: ("P", None, 5.0, 7, 15.0)}


def test_growth_boundary_outline(spark, tmp_path):
    islet = [[9.0, 9.0], [9.1, 9.0], [9.0, 9.0]]
    rows = [(1, 1.0, None), (0, 27878400.0 * 12.25, json.dumps({"rings": [islet, SQUARE]}))]
    spark.createDataFrame(rows, "ordinal int, AREA double, geometry_json string").write.parquet(f"{tmp_path}/growth_boundary.parquet")
    assert [tuple(r) for r in inventories.growth_boundary_outline(spark, str(tmp_path)).collect()] == [(12.3, SQUARE)]


def test_marriage_headlines(spark, tmp_path):
    # Made-up sheets of one report
    sheet = lambda name, rows: [("r", name, 1, ["County", "Total", "Same sex"]), *(("r", name, i + 2, r) for i, r in enumerate(rows))]
    rows = sheet("2024p", [["Elm", "90", "9"], ["Fir", "5", "1"]]) + sheet("2023", [["Elm", "50", "5"]]) + sheet(" 2023", [["Elm", "40", "2"]]) + sheet("2020", [["Elm", "90", "1"]])
    spark.createDataFrame(rows, "report string, sheet string, row_no int, cells array<string>").write.parquet(f"{tmp_path}/marriage_records.parquet")
    assert keyed(inventories.marriage_report(spark, str(tmp_path)), 2) == {("r", "elm"): (2023, 40, 5.0, 2020, 90), ("r", "fir"): (None, None, None, 2024, 5)}


def test_historic_sites_per_polygon(spark, landed):
    counts = [(r["ordinal"], r["n"]) for r in inventories.historic_choropleth(spark, landed).orderBy("ordinal").collect()]
    assert counts == [(0, 3), (1, 0), (2, 3)]  # both polygons called West show its full count


def test_air_travel_below_its_peak(spark, landed):
    years = {k: v for k, v in keyed(inventories.air_travel_drop_from_peak(spark, landed), 3).items() if k[1] == "year"}
    assert years == {("P", "year", dt.date(2001, 1, 1)): (120, 12, 50.0), ("P", "year", dt.date(2002, 1, 1)): (240, 12, 0.0),
                     ("P", "year", dt.date(2003, 1, 1)): (60, 1, 75.0), ("Q", "year", dt.date(2003, 1, 1)): (5, 1, None)}


def test_marriages_from_report_sheets(spark, tmp_path):
    # Made-up sheets: columns in another order, a county listed twice, footnotes and a preliminary year
    rows = [("r", " 2020 p", 0, ["Title"]), ("r", " 2020 p", 1, ["County", "Same Sex ", "TOTAL"]), ("r", " 2020 p", 2, [" Elm", "3", "40"]),
            ("r", " 2020 p", 3, ["ELM ", "1", "1"]), ("r", " 2020 p", 4, ["Fir", "*", "7"]), ("r", " 2020 p", 5, ["Ash", "2"]), ("r", " 2020 p", 6, [None, "1", "2"]),
            ("r", "2019", 1, ["County", "Total"]), ("r", "2019", 2, ["Elm", "0"]), ("r", "Notes", 1, ["County", "Total"]), ("r", "Notes", 2, ["Elm", "5"])]
    df = spark.createDataFrame(rows, "report string, sheet string, row_no int, cells array<string>")
    assert keyed(inventories.marriages_by_county(df), 3) == {
        ("r", " 2020 p", "elm"): (2020, 40, 3, 7.5, True), ("r", " 2020 p", "fir"): (2020, 7, None, None, True), ("r", "2019", "elm"): (2019, 0, None, None, False)}
    df.filter("sheet = 'Notes'").write.parquet(f"{tmp_path}/marriage_records.parquet")
    with pytest.raises(SheetError):
        inventories.marriage_annual(spark, str(tmp_path))


def test_mart_pages_reject_what_they_cannot_serve(spark, landed):
    rows = mart_rows(spark, landed, "historic_choropleth", limit=1, offset=1).collect()
    assert [(r["position"], r["total_rows"], r["values"][:2]) for r in rows] == [(2, 3, ["1", "East"])]
    for bad in (dict(name="nothing"), dict(name="crime_ingest"), dict(limit=0), dict(limit=10_001), dict(offset=-1)):
        with pytest.raises(PageError):
            mart_rows(spark, landed, **bad)


def test_a_cluster_without_a_shared_folder_fails():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(SharedFolderError):
        shared_dir(Session())
