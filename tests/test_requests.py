"""Harmonizing the request feeds: status and outcome mapping, ids, loud failures."""

from __future__ import annotations

import datetime as dt

import pytest

from civitas.config import DEFAULT_CONFIG
from civitas.plans.neighborhoods import polygons
from civitas.plans.requests import (DataQualityError, checked_while_written, dated_requests, harmonize_feeds, undated_counts,
                                    validate_feeds, validate_unique)
from civitas.sources.sinks import write_and_read

GRAFFITI = ("OBJECTID long, Id double, Status string, CreatedAt long, UpdatedAt long, Graffiti_Status string, "
            "Square_footage double, longitude double, latitude double")
POTHOLES = ("OBJECTID long, ITEM_ID long, ITEM_STATUS string, ITEM_DATE_CREATED long, ITEM_CATEGORY_NAME string, "
            "LOCATION_NEIGHBORHOOD string, longitude double, latitude double")

T0 = int(dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)


def graffiti(spark, rows):
    return spark.createDataFrame([(i, float(rid), s, t, None, d, 10.0, -122.6, 45.5)
                                  for i, (rid, s, t, d) in enumerate(rows)], GRAFFITI)


def potholes(spark, rows):
    return spark.createDataFrame([(i, rid, s, t, "Pothole", "X", -122.6, 45.5)
                                  for i, (rid, s, t) in enumerate(rows)], POTHOLES)


def test_statuses_ids_and_outcomes(spark):
    outcomes = {"Referred to the port authority": "Referred to another agency", "CLEANED BY PBOT on Monday": "Cleaned by PBOT",
                "cleaned by property owner": "Cleaned by property owner", "Crew 4: cleaned by contractor": "Cleaned by contractor",
                "Pending": "Open / pending", "solved itself": "Solved (other)", "\t ": "Not recorded", None: "Not recorded"}
    statuses = {" CLOSED": "Closed", "Solved ": "Closed", "new": "Open", "In Progress": "Open", "pending": "Open", "OPEN": "Open"}
    g = graffiti(spark, [(800 + i, "open", T0, text) for i, text in enumerate(outcomes)] + [(900, "open", None, None)])
    p = potholes(spark, [(70 + i, s, T0) for i, s in enumerate(statuses)])
    both = harmonize_feeds(g, p)
    rows = {(r["request_type"], r["request_id"]): r for r in both.collect()}
    assert [rows["Graffiti", str(800 + i)]["resolution"] for i in range(len(outcomes))] == list(outcomes.values())
    assert [rows["Pothole", str(70 + i)]["status"] for i in range(len(statuses))] == list(statuses.values())
    assert rows["Pothole", "70"]["resolution"] is None
    validate_feeds(both)
    assert "900" not in {r["request_id"] for r in dated_requests(both, DEFAULT_CONFIG).collect()}


def test_every_unmapped_value_of_both_feeds_is_listed(spark):
    g = graffiti(spark, [(i, f"odd{i:02d}", T0, "solved") for i in range(25)])
    p = potholes(spark, [(i, f"strange{i:02d}", T0) for i in range(25)])
    with pytest.raises(DataQualityError) as err:
        validate_feeds(harmonize_feeds(g, p))
    assert all(f"odd{i:02d}" in str(err.value) and f"strange{i:02d}" in str(err.value) for i in range(25))


def test_fractional_id_keeps_its_fraction(spark):
    g = graffiti(spark, [(101.5, "closed", T0, "x solved")])
    p = potholes(spark, [(1, "Closed", T0)])
    assert harmonize_feeds(g, p).filter("request_type = 'Graffiti'").first()["request_id"] == "101.5"


def test_future_rows_are_dropped_whatever_the_session_zone(spark):
    as_of = DEFAULT_CONFIG.as_of_utc
    before = int((as_of - dt.timedelta(minutes=5)).timestamp() * 1000)
    after = int((as_of + dt.timedelta(hours=2)).timestamp() * 1000)
    g = graffiti(spark, [(1, "closed", before, "solved"), (2, "closed", after, "solved")])
    p = potholes(spark, [(1, "Closed", before)])
    old = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        ids = sorted(r["request_id"] for r in dated_requests(harmonize_feeds(g, p)).collect()
                     if r["request_type"] == "Graffiti")
        assert ids == ["1"], zone
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("bad", [
    ("status", lambda s: (graffiti(s, [(1, "Deferred", T0, "solved")]), potholes(s, [(1, "Closed", T0)]))),
    ("status", lambda s: (graffiti(s, [(1, None, T0, "solved")]), potholes(s, [(1, "Closed", T0)]))),
    ("outcome", lambda s: (graffiti(s, [(1, "closed", T0, "Painted over")]), potholes(s, [(1, "Closed", T0)]))),
    ("empty", lambda s: (graffiti(s, [(1, "closed", T0, "solved")]), potholes(s, []))),
])
def test_loud_failures(spark, bad):
    kind, make = bad
    g, p = make(spark)
    with pytest.raises(DataQualityError) as err:
        validate_feeds(harmonize_feeds(g, p))
    assert {"status": "unmapped statuses", "outcome": "unmapped outcomes", "empty": "empty"}[kind] in str(err.value)


def test_null_id_fails(spark):
    g = spark.createDataFrame([(1, None, "closed", T0, None, "solved", 1.0, None, None)], GRAFFITI)
    p = potholes(spark, [(1, "Closed", T0)])
    with pytest.raises(DataQualityError, match="NULL id"):
        validate_feeds(harmonize_feeds(g, p))


def test_repeated_key_fails(spark):
    g = graffiti(spark, [(1, "closed", T0, "solved"), (1, "open", T0, "solved")])
    p = potholes(spark, [(1, "Closed", T0)])
    with pytest.raises(DataQualityError, match="repeated keys"):
        validate_unique(harmonize_feeds(g, p), ["request_type", "request_id"])


def test_undated_counts(spark):
    g = graffiti(spark, [(i, "closed", T0 if i % 3 else None, "solved") for i in range(7)])
    p = potholes(spark, [(i, "Closed", T0) for i in range(4)])
    got = {r["request_type"]: (r["undated_rows"], r["total_rows"]) for r in undated_counts(g, p).collect()}
    assert got == {"Graffiti": (3, 7), "Pothole": (0, 4)}


@pytest.mark.parametrize("rows, message", [
    ([(1, "closed", T0, "solved")], None),
    ([(1, "Deferred", T0, "solved")], r"unmapped statuses: \['Deferred'\]"),
    ([(1, "closed", None, "Painted over")], "unmapped outcomes"),  # undated rows are checked too, though never written
    ([(1, "closed", T0, "solved"), (1, "open", T0, "solved")], "repeated keys"),
])
def test_checks_gathered_while_writing(spark, sf0001, tmp_path, rows, message):
    graffiti(spark, rows).write.parquet(f"{tmp_path}/graffiti")
    potholes(spark, [(1, "Closed", T0)]).write.parquet(f"{tmp_path}/potholes")
    feeds = harmonize_feeds(spark.read.parquet(f"{tmp_path}/graffiti"), spark.read.parquet(f"{tmp_path}/potholes"))
    staged, check = checked_while_written(feeds, polygons(spark, sf0001))
    written = write_and_read(staged, f"{tmp_path}/staged")
    if message:
        with pytest.raises(DataQualityError, match=message):
            check(written)
    else:
        check(written)
        assert written.count() == 2
