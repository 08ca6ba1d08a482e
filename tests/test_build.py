"""Whole-warehouse builds: manifest switch, failed builds, zone independence."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from civitas.plans import build, crime, permits, requests
from civitas.plans.requests import DataQualityError
from civitas.sources.raw import read_raw


def test_rebuild_switches_the_manifest_and_a_failed_build_keeps_it(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = build.warehouse_rebuild(spark, sf0001, root=root)
    names = {r["table_name"] for r in first.collect()}
    assert set(build.BUILDERS) <= names and {"data_checks", "check_summary", "build_metadata"} <= names
    first_id = first.first()["build_id"]
    assert build.current_table(spark, root, "crime_ingest").count() == \
        crime.crime_ingest(spark, sf0001, write=False).count()

    # A pothole feed whose ids repeat (made up for the test) must fail the build.
    def repeated_ids():
        raw = read_raw(spark, sf0001, "pothole_reports")
        return raw.unionByName(raw)
    with pytest.raises(DataQualityError):
        build.warehouse_rebuild(spark, sf0001, root=root, loaders={"pothole_reports": repeated_ids})
    assert {r["build_id"] for r in build.current_build(spark, root).collect()} == {first_id}


def test_build_checks_have_no_blocking_failure(spark, sf0001):
    w = build.Warehouse(spark, sf0001, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    results = build.run_checks(w)
    assert not build.blocking_failures(results)
    assert results.filter(F.col("check_name") == "unique").count() >= 60


@pytest.mark.parametrize("job", [lambda s, d: crime.crime_frame(s, d),
                                 lambda s, d: requests.requests_frame(s, d),
                                 lambda s, d: permits.permits_frame(s, d)], ids=["crime", "requests", "permits"])
def test_staged_tables_do_not_depend_on_the_session_zone(spark, sf0001, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, job(spark, sf0001).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
