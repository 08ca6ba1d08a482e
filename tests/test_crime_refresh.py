"""Refreshing crime counts from late, repeated and formerly future reports."""

from __future__ import annotations

import datetime as dt

from civitas.config import DEFAULT_CONFIG
from civitas.plans.crime_refresh import count_landed, refresh_counts
from civitas.plans.neighborhoods import polygons


def at(day, hour=0):
    return dt.datetime(2026, 8, day, hour, tzinfo=dt.timezone.utc)


def test_late_repeated_and_future_reports(spark, sf0001):
    report = lambda key, reported, fetched: (key, int(reported.timestamp() * 1000), "Person", "Assault", "x", None, None, fetched)
    first = [report(1, at(2), at(3)), report(2, at(4), at(5)), report(3, at(20), at(5))]  # the third is dated after the build
    later = [report(1, at(2), at(12)), report(4, at(1, 12), at(12)), report(5, at(28), at(12))]  # a repeat, a late one, one dated after the refresh
    raw = spark.createDataFrame(first + later, "OBJECTID long, REPORTED_DATETIME long, CategoryName string, OffenseGroupDescription string, CrimeType string, "
                                               "longitude double, latitude double, fetched_at timestamp")
    polys = polygons(spark, sf0001)
    build = count_landed(raw, polys, at(10), DEFAULT_CONFIG.with_(as_of=at(10)))
    assert [r["offense_count"] for r in build.counts.collect()] == [2]
    for as_of, before, after in ((at(21), 2, 4), (at(21), 4, 4), (at(30), 4, 5)):
        build = refresh_counts(build, raw, polys, DEFAULT_CONFIG.with_(as_of=as_of))
        assert [(r["previous_count"], r["offense_count"]) for r in build.counts.collect()] == [(before, after)]
