"""Air, river, rental and region reports on rows made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from civitas.operators.regions import dense_region_counts, region_counts
from civitas.plans import air, build, rentals, river
from civitas.sources.gauge import parse_gauge_payloads, validate_series
from civitas.sources.sinks import EmptyTableError

AIR = ("state_code string, county_code string, site_num string, date_local string, parameter_code string, parameter_name string, "
       "sample_duration string, county_name string, local_site_name string, arithmetic_mean double, units_of_measure string, "
       "aqi int, latitude double, longitude double")


def samples(spark, rows):
    """PM2.5 day means: (county, site, day, aqi, latitude)."""
    return spark.createDataFrame([("41", county, site, day, "88101", "PM2.5 - Local Conditions", "24 HOUR", "Shire", f"Mill {site}", 9.5, "ug/m3", aqi, lat, -120.0)
                                  for county, site, day, aqi, lat in rows], AIR)


def test_air_reports(spark):
    staged = air.stage_air(samples(spark, [
        ("051", "1", "2024-03-01", 40, 45.0), ("051", "1", "2024-03-01", 130, 45.0),  # the higher one counts
        ("051", "1", "2024-03-02", 101, 45.5), ("051", "2", "2024-03-02", 100, 46.0),
        ("051", "2", "2024-04-01", 20, 46.0), ("051", "2", "2024-04-01", None, 46.0),  # no AQI ranks highest
        ("999", "3", "2024-03-03", 300, 47.0)]))  # another county
    assert staged.count() == 4
    sites = {r["site_name"]: r for r in air.by_site(staged).collect()}
    assert set(sites) == {"Mill 1", "Mill 2"}
    assert tuple(sites["Mill 1"])[2:] == ("PM2.5", 115.5, 130, 2, -120.0, 45.25)
    assert tuple(sites["Mill 2"])[2:] == ("PM2.5", 100.0, 100, 1, -120.0, 46.0)
    assert [tuple(r) for r in air.bad_days(staged).collect()] == [(2024, "PM2.5", 2)]
    assert {r["site_name"]: r["dot_radius"] for r in air.site_markers(air.by_site(staged)).collect()} == {"Mill 1": 3615.0, "Mill 2": 3150.0}
    assert [tuple(r) for r in air.headline(air.monthly(staged), air.bad_days(staged)).collect()] == [("PM2.5", 110.0, 2024, 2)]


def test_air_filters_that_leave_nothing_fail(spark, tmp_path):
    samples(spark, [("999", "3", "2024-03-03", 30, 47.0)]).write.parquet(f"{tmp_path}/air_samples.parquet")
    with pytest.raises(EmptyTableError):
        air.air_quality_ingest(spark, str(tmp_path))


def payloads(spark, *series):
    return spark.createDataFrame([(f"g{i}", dt.datetime(2024, 5, 1), json.dumps({"value": {"timeSeries": s}})) for i, s in enumerate(series)],
                                 "site_no string, fetched_at timestamp, payload string")


def flows(*days):
    return [{"values": [{"value": [{"dateTime": f"{day}T00:00:00.000", "value": str(v), "qualifiers": q} for day, v, q in days]}]}]


def test_river_report(spark):
    raw = payloads(spark, flows(("2024-02-01", 500, ["A"]), ("2024-02-02", -999999, ["P"]), ("2024-02-03", 701, ["P"]), ("2024-03-01", 300, ["P"])))
    validate_series(raw)
    days = river.daily(parse_gauge_payloads(raw))
    day = lambda m, d: dt.date(2024, m, d)
    assert [tuple(r) for r in river.headline(days).collect()] == [("g0", day(3, 1), 300.0, True, 701.0, 300.0, day(2, 1), day(3, 1))]
    assert sorted(tuple(r)[2:] for r in river.monthly(days).collect()) == [(300.0, 300.0, 300.0), (601.0, 500.0, 701.0)]


@pytest.mark.parametrize("series", [[], flows(), flows(("2024-02-02", -999999, ["P"]))], ids=["none", "no entries", "missing values only"])
def test_gauge_payload_without_a_usable_series_fails(spark, series):
    with pytest.raises(EmptyTableError, match="g1"):
        validate_series(payloads(spark, flows(("2024-02-01", 500, ["A"])), series))


def test_rental_report(spark):
    rows = spark.createDataFrame([("Type A", "Active"), ("Type A", "Expired"), ("Type B", "Active")], "permit_type string, permit_status string")
    assert {tuple(r) for r in rentals.headline(rows).collect()} == {
        ("total", None, 3, 100.0), ("active", "Active", 2, 67.0), ("type", "Type A", 2, 67.0), ("type", "Type B", 1, 33.0),
        ("status", "Active", 2, 67.0), ("status", "Expired", 1, 33.0)}


def test_polygons_that_share_a_name_get_its_full_count(spark):
    polys = spark.createDataFrame([(0, "Hill", "r0"), (1, "Dale", "r1"), (2, "Hill", "r2"), (3, "Moor", "r3")], "ordinal int, name string, ring string")
    tagged = spark.createDataFrame([("Hill", "a"), ("Hill", "b"), ("Dale", "a"), (None, "b")], "hood_name string, kind string")
    assert {r["ordinal"]: r["n"] for r in region_counts(tagged, polys).collect()} == {0: 2, 1: 1, 2: 2, 3: 0}
    assert {(r["kind"], r["ordinal"]): r["n"] for r in dense_region_counts(tagged, polys, "kind").collect()} == {
        ("a", 0): 1, ("a", 1): 1, ("a", 2): 1, ("a", 3): 0, ("b", 0): 1, ("b", 1): 0, ("b", 2): 1, ("b", 3): 0}


def test_a_repeated_key_fails_the_data_checks(spark, monkeypatch, tmp_path):
    repeated = spark.createDataFrame([(1,), (1,), (2,)], "objectid long")
    monkeypatch.setattr(build, "run_checks", lambda w: build.checks_for("permits_ingest", repeated))
    with pytest.raises(build.CheckFailedError, match="permits_ingest"):
        build.data_checks(spark, str(tmp_path))
    assert {r["status"] for r in build.data_checks(spark, str(tmp_path), fail_build=False).collect()} == {"pass", "fail"}
