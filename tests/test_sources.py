"""Landed-file readers: exact round trips from the test tables and built payloads."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.operators.dedupe import first_per_key
from civitas.plans.neighborhoods import stage_polygons
from civitas.plans.transit import stage_routes
from civitas.sources.features import read_feature_geometries, read_feature_pages
from civitas.sources.files import (read_archive_members, read_csv_columns, read_paged_csv, read_record_pages,
                                   read_zipped_csv)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows_of(source_dir, table):
    return pq.read_table(os.path.join(source_dir, f"{table}.parquet")).to_pylist()


def test_archive_lines_round_trip(spark, sf0001):
    lines = rows_of(sf0001, "transit_feed_lines")
    out = scratch()
    feeds = {}
    for r in lines:
        feeds.setdefault(r["feed_id"], {}).setdefault(r["member"], []).append((r["line_no"], r["line"]))
    for feed, members in feeds.items():
        with zipfile.ZipFile(f"{out}/{feed}.zip", "w") as zf:
            for member, numbered in members.items():
                zf.writestr(member, "\r\n".join(line for _, line in sorted(numbered)) + "\r\n")
    got = read_archive_members(spark, out).collect()
    assert sorted(tuple(r) for r in got) == sorted((r["feed_id"], r["member"], r["line_no"], r["line"])
                                                   for r in lines)


def test_record_pages_round_trip(spark, sf0001):
    raw = rows_of(sf0001, "food_inspections")
    fields = [f for f in raw[0] if f not in ("page_no", "row_no")]
    out = scratch()
    pages = {}
    for r in sorted(raw, key=lambda r: (r["page_no"], r["row_no"])):
        pages.setdefault(r["page_no"], []).append({k: r[k] for k in fields})
    for page, recs in pages.items():
        with open(f"{out}/page-{page:06d}.json", "w") as f:
            json.dump(recs, f)
    with open(f"{out}/page-999999.json", "w") as f:
        json.dump({"error": {"code": 500, "message": "made-up failure for the test"}}, f)
    schema = T.StructType([T.StructField(k, T.StringType()) for k in fields])
    got = read_record_pages(spark, out, schema, "inspectionID").drop("page_no", "row_no")
    table = spark.read.parquet(os.path.join(sf0001, "food_inspections.parquet"))
    named = table.filter(F.col("inspectionID").isNotNull() & (F.trim("inspectionID") != ""))
    expected = first_per_key(named, ["inspectionID"], ["page_no", "row_no"]).select(*fields)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_paged_csv_round_trip(spark, sf0001):
    raw = rows_of(sf0001, "rental_permits")
    fields = ["application_number", "ivr_number", "address", "permit_type", "permit_status", "issued_date"]
    out = scratch()
    pages = {}
    for r in raw:
        pages.setdefault(r["page_no"], []).append(r)
    for page, recs in pages.items():
        with open(f"{out}/report-{page:06d}.csv", "w", newline="") as f:
            w = csv.writer(f)
            w.writerow([c.upper() for c in fields])
            for r in sorted(recs, key=lambda r: r["row_no"]):
                w.writerow(["" if r[c] is None else r[c] for c in fields])
    got = read_paged_csv(spark, out).select(*fields).collect()
    expected = [tuple(None if (r[c] is None or r[c] == "") else r[c] for c in fields) for r in raw]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_csv_columns_with_null_tokens(spark):
    out = scratch()
    with open(f"{out}/weather.csv", "w") as f:
        f.write("STATION,NAME,DATE,PRCP,TMAX\nS1,Airport,2024-01-01,5,NA\nS1,Airport,2024-01-02,,100\n")
    got = read_csv_columns(spark, out, ["STATION", "DATE", "PRCP", "TMAX"], null_tokens=["NA"]).collect()
    assert [tuple(r) for r in got] == [("S1", "2024-01-01", "5", None), ("S1", "2024-01-02", None, "100")]


def test_zipped_csv_filters_while_decoding(spark):
    out = scratch()
    body = io.StringIO()
    w = csv.writer(body)
    w.writerow(["State Code", "County Code", "Site Num", "Sample Duration", "AQI"])
    w.writerows([["41", "051", "0080", "24 HOUR", "40"], ["41", "051", "0080", "1 HOUR", ""],
                 ["06", "001", "0001", "24 HOUR", "99"], ["41", "067", "0005", "24 HOUR", ""]])
    with zipfile.ZipFile(f"{out}/daily_88101_2024.zip", "w") as zf:
        zf.writestr("daily_88101_2024.csv", body.getvalue())
    got = read_zipped_csv(spark, out, ["State Code", "County Code", "Site Num", "AQI"],
                          {"State Code": ["41"], "County Code": ["051", "067", "005"],
                           "Sample Duration": ["24 HOUR"]}).collect()
    assert sorted(tuple(r) for r in got) == [("41", "051", "0080", "40"), ("41", "067", "0005", None)]


def _page(features, fields):
    return {"features": features, "fields": fields}


def test_feature_pages_points_dates_and_centroids(spark):
    out = scratch()
    winter, summer = (int(dt.datetime(2021, month, 5, 6, tzinfo=dt.timezone.utc).timestamp() * 1000) for month in (12, 6))
    fields = [{"name": "OBJECTID", "type": "esriFieldTypeOID"}, {"name": "Seen", "type": "esriFieldTypeDate"}]
    kite = [[10, 0], [13, 4], [10, 8], [7, 4], [10, 0]]
    features = [{"attributes": {"OBJECTID": 70, "Seen": winter}, "geometry": {"x": -122.5, "y": 45.25}},
                {"attributes": {"OBJECTID": 71, "Seen": summer}, "geometry": {"rings": [kite]}},
                {"attributes": {"OBJECTID": 72, "Seen": None}}]
    with open(f"{out}/p1.json", "w") as f:
        json.dump(_page(features, fields), f)
    schema = T.StructType([T.StructField("OBJECTID", T.LongType()), T.StructField("Seen", T.LongType())])
    got = {r["OBJECTID"]: (r["Seen"], r["longitude"], r["latitude"]) for r in read_feature_pages(spark, out, schema).collect()}
    assert got[70] == (dt.datetime(2021, 12, 4, 22), -122.5, 45.25)  # eight hours behind UTC, in summer seven
    assert got[71][0] == dt.datetime(2021, 6, 4, 23) and got[72] == (None, None, None)
    centers = {r["OBJECTID"]: (r["longitude"], r["latitude"]) for r in read_feature_pages(spark, out, schema, point="centroid").collect()}
    assert centers[71] == (10.0, 4.0)


def test_line_breaks_within_quoted_fields(spark):
    out = scratch()
    with open(f"{out}/page-1.csv", "w", newline="") as f:
        f.write('Name,Note\r\n"a ""b""","two\r\nlines"\r\nplain,5" pipe\r\n')
    assert [(r["name"], r["note"], r["row_no"]) for r in read_paged_csv(spark, out).orderBy("row_no").collect()] == [
        ('a "b"', "two\r\nlines", 1), ("plain", '5" pipe', 2)]
    with zipfile.ZipFile(f"{out}/f.zip", "w") as zf:
        zf.writestr("stops.txt", "stop_id,stop_name\n1,a\u2028b\x0cc\r\n")
    assert [r["line"] for r in read_archive_members(spark, f"{out}/f.zip").orderBy("line_no").collect()] == ["stop_id,stop_name", "1,a\u2028b\x0cc"]


def test_feature_geometries_feed_polygon_staging(spark):
    out = scratch()
    fields = [{"name": "NAME", "type": "esriFieldTypeString"}]
    sq = [[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]
    with open(f"{out}/p1.json", "w") as f:
        json.dump(_page([{"attributes": {"NAME": "West"}, "geometry": {"rings": [sq]}},
                         {"attributes": {"NAME": " "}, "geometry": {"rings": [sq]}}], fields), f)
    with open(f"{out}/p2.json", "w") as f:
        json.dump(_page([{"attributes": {"NAME": "East"}, "geometry": {"rings": []}}], fields), f)
    schema = T.StructType([T.StructField("NAME", T.StringType())])
    feats = read_feature_geometries(spark, out, schema).withColumnRenamed("NAME", "name")
    assert [(r["ordinal"], r["name"]) for r in feats.orderBy("ordinal").collect()] == [
        (0, "West"), (1, " "), (2, "East")]
    polys = stage_polygons(feats).collect()
    assert [(p["ordinal"], p["name"], p["n_vertices"]) for p in polys] == [(0, "West", 5)]


def test_archive_members_feed_route_staging(spark):
    out = scratch()
    with zipfile.ZipFile(f"{out}/feed-a.zip", "w") as zf:
        zf.writestr("gtfs/routes.txt", "﻿route_id,agency_id,route_short_name,route_long_name,route_type\n"
                                        "0001,A,1,One,3\n")
        zf.writestr("gtfs/shapes.txt", "shape_id\nskipped\n")
    routes = stage_routes(read_archive_members(spark, out)).collect()
    assert [(r["feed_id"], r["route_id"], r["mode"]) for r in routes] == [("feed-a", "0001", "Bus")]


def test_feature_pages_round_trip_from_crime_rows(spark, sf0001):
    raw = rows_of(sf0001, "crime_reports")
    out = scratch()
    fields = [{"name": "OBJECTID", "type": "esriFieldTypeOID"},
              {"name": "REPORTED_DATETIME", "type": "esriFieldTypeDate"},
              {"name": "CategoryName", "type": "esriFieldTypeString"}]
    for start in range(0, len(raw), 250):
        feats = []
        for r in raw[start:start + 250]:
            f = {"attributes": {"OBJECTID": r["OBJECTID"], "REPORTED_DATETIME": r["REPORTED_DATETIME"],
                                "CategoryName": r["CategoryName"]}}
            if r["longitude"] is not None and r["latitude"] is not None:
                f["geometry"] = {"x": r["longitude"], "y": r["latitude"]}
            feats.append(f)
        with open(f"{out}/page-{start:06d}.json", "w") as fh:
            json.dump(_page(feats, fields), fh)
    schema = T.StructType([T.StructField("OBJECTID", T.LongType()), T.StructField("REPORTED_DATETIME", T.LongType()),
                           T.StructField("CategoryName", T.StringType())])
    got = read_feature_pages(spark, out, schema)
    from civitas.functions.timefn import epoch_ms_to_local
    table = spark.read.parquet(os.path.join(sf0001, "crime_reports.parquet"))
    both_located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    expected = table.select(
        "OBJECTID", epoch_ms_to_local(F.col("REPORTED_DATETIME"), "America/Los_Angeles").alias("REPORTED_DATETIME"),
        "CategoryName", F.when(both_located, F.col("longitude")).alias("longitude"),
        F.when(both_located, F.col("latitude")).alias("latitude"))
    norm = lambda rows: sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows),
                               key=repr)
    assert norm(got.collect()) == norm(expected.collect())


def test_zipped_csv_round_trip_from_air_samples(spark, sf0001):
    raw = rows_of(sf0001, "air_samples")
    cols = ["state_code", "county_code", "site_num", "parameter_code", "date_local", "sample_duration", "aqi"]
    body = io.StringIO()
    w = csv.writer(body)
    w.writerow(cols)
    for r in raw:
        w.writerow(["" if r[c] is None else r[c] for c in cols])
    out = scratch()
    with zipfile.ZipFile(f"{out}/daily_2024.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("daily_2024.csv", body.getvalue())
    keep = {"state_code": ["41"], "county_code": ["051", "067", "005"]}
    got = read_zipped_csv(spark, out, cols, keep).collect()
    expected = [tuple(None if r[c] is None else str(r[c]) for c in cols) for r in raw
                if r["state_code"] == "41" and r["county_code"] in keep["county_code"]]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_members_of_one_archive_are_read_by_several_tasks(spark):
    out = scratch()
    with zipfile.ZipFile(f"{out}/feed x.zip", "w", zipfile.ZIP_DEFLATED) as zf:
        for member in ("a.txt", "deep/b.txt", "c.txt"):
            zf.writestr(member, "".join(f"{member} {i}\n" for i in range(250_000)))
    lines = read_archive_members(spark, out, ["a.txt", "b.txt", "missing.txt"])
    by_task = lines.groupBy(F.spark_partition_id().alias("task"), "feed_id", "member").agg(F.count("*").alias("n"), F.max("line_no").alias("last"), F.max("line").alias("line"))
    rows = [tuple(r)[1:] for r in by_task.orderBy("member").collect()]
    assert rows == [("feed x", "a.txt", 250_000, 249_999, "a.txt 99999"), ("feed x", "b.txt", 250_000, 249_999, "deep/b.txt 99999")]
    assert by_task.select("task").distinct().count() == 2
