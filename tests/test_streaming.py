"""Streaming jobs end equal to their batch counterparts, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from civitas.plans.crime import stage_crime
from civitas.plans.inspections import latest, stage_inspections
from civitas.plans.neighborhoods import stage_polygons
from civitas.streaming.crime_stream import RAW_CRIME_SCHEMA, run_crime_ingest, run_hourly_counts
from civitas.streaming.inspections_stream import RAW_INSPECTION_SCHEMA, run_latest_stream

SQUARE = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]


def _ms(*a):
    return int(dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _fetched(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def _polys(spark):
    return stage_polygons(spark.createDataFrame([(0, "Square", json.dumps({"rings": [SQUARE]}))],
                                                "ordinal int, name string, geometry_json string"))


def _crime_pages(spark):
    """Three pages of made-up reports: a repeat of id 1 and a report landing 40 days late."""
    p1 = [(1, _ms(2026, 8, 1, 10), "Property", "Larceny Offenses", "Theft", 1.0, 1.0, _fetched(2026, 8, 2)),
          (2, _ms(2026, 8, 1, 10, 30), "Person", None, "Assault", 5.0, 5.0, _fetched(2026, 8, 2))]
    p2 = [(1, _ms(2026, 8, 1, 10), "Property", "Larceny Offenses", "Theft", 1.0, 1.0, _fetched(2026, 8, 3)),
          (3, None, "Society", "Drug", "Drug", 1.0, 1.0, _fetched(2026, 8, 3)),
          (4, _ms(2026, 12, 1), "Society", "Drug", "Drug", 1.0, 1.0, _fetched(2026, 8, 3))]
    p3 = [(5, _ms(2026, 8, 1, 10, 45), "Property", "Vandalism", "Vandalism", 1.5, 1.5, _fetched(2026, 9, 12))]
    return [spark.createDataFrame(p, RAW_CRIME_SCHEMA) for p in (p1, p2, p3)]


def test_crime_stream_equals_batch_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    pages = _crime_pages(spark)
    polys = _polys(spark)
    pages[0].coalesce(1).write.mode("append").parquet(landing)
    run_crime_ingest(spark, landing, polys, table, ckpt)
    for page in pages[1:]:
        page.coalesce(1).write.mode("append").parquet(landing)
    streamed = run_crime_ingest(spark, landing, polys, table, ckpt)
    # A restart with nothing new adds nothing.
    streamed = run_crime_ingest(spark, landing, polys, table, ckpt)
    batch = stage_crime(pages[0].unionByName(pages[1]).unionByName(pages[2]), polys)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(r["objectid"] for r in streamed.collect()) == [1, 2, 5]

    counts = {(r["hood_name"], r["window_start"]): r["offense_count"]
              for r in run_hourly_counts(spark, table, f"{base}/hourly", f"{base}/ckpt_hourly").collect()}
    assert counts == {("Square", dt.datetime(2026, 8, 1, 3)): 2, (None, dt.datetime(2026, 8, 1, 3)): 1}


def test_hourly_counts_update_past_windows_for_late_rows(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table = f"{base}/landing", f"{base}/table"
    polys = _polys(spark)
    pages = _crime_pages(spark)
    pages[0].coalesce(1).write.mode("append").parquet(landing)
    run_crime_ingest(spark, landing, polys, table, f"{base}/c1")
    first = run_hourly_counts(spark, table, f"{base}/hourly", f"{base}/c2")
    assert {(r["hood_name"], r["offense_count"]) for r in first.collect()} == {("Square", 1), (None, 1)}
    pages[2].coalesce(1).write.mode("append").parquet(landing)
    run_crime_ingest(spark, landing, polys, table, f"{base}/c1")
    second = run_hourly_counts(spark, table, f"{base}/hourly", f"{base}/c2")
    assert {(r["hood_name"], r["offense_count"]) for r in second.collect()} == {("Square", 2), (None, 1)}


def _inspection_pages(spark):
    """Made-up inspection pages; id 10 reappears later with another score."""
    def row(iid, permit, day, score, page, r, program="Food"):
        return (iid, permit, "Cafe", "1 Main St", None, "Town", "97201", "Routine", "Semi-Annual", "Restaurant",
                day, score, program, page, r)
    p1 = [row("10", "P1", "2026-05-01", "90", 1, 1), row("11", "P2", "2026-05-02", "80", 1, 2)]
    p2 = [row("10", "P1", "2026-05-01", "10", 2, 1), row("12", "P1", "2026-06-01T00:00:00", " 95 ", 2, 2),
          row("13", "P2", None, "70", 2, 3), row("14", "P3", "2026-06-03", "99", 2, 4, program="Pool")]
    p3 = [row("15", "P2", "2026-05-02", "100", 3, 1), row("", "P9", "2026-07-01", "90", 3, 2)]
    return [spark.createDataFrame(p, RAW_INSPECTION_SCHEMA) for p in (p1, p2, p3)]


def test_inspection_stream_equals_batch_latest(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{base}/landing"
    pages = _inspection_pages(spark)
    result = None
    for page in pages:
        page.coalesce(1).write.mode("append").parquet(landing)
        result = run_latest_stream(spark, landing, f"{base}/state", f"{base}/ckpt")
    batch = latest(stage_inspections(pages[0].unionByName(pages[1]).unionByName(pages[2])))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))
    by_permit = {r["permit_id"]: (r["inspection_id"], r["sanitation_score"]) for r in result.collect()}
    assert by_permit == {"P1": ("12", 95), "P2": ("11", 80)}


def test_an_earlier_page_that_lands_late_replaces_the_later_copy(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = _inspection_pages(spark)
    moved = pages[1].filter("inspectionID = '10'").replace("P1", "P7", ["permitID"])  # the later copy names another permit
    for page in (moved, pages[2], pages[0]):
        page.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        result = run_latest_stream(spark, f"{base}/landing", f"{base}/state", f"{base}/ckpt", compact_every=2)
    by_permit = {r["permit_id"]: (r["inspection_id"], r["sanitation_score"]) for r in result.collect()}
    assert by_permit == {"P1": ("10", 90), "P2": ("11", 80)}


def test_compacted_logs_give_the_same_tables(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    polys = _polys(spark)
    for page in _crime_pages(spark):
        page.coalesce(1).write.mode("append").parquet(f"{base}/landing")
    run_crime_ingest(spark, f"{base}/landing", polys, f"{base}/table", f"{base}/c1", files_per_batch=1)
    plain = run_hourly_counts(spark, f"{base}/table", f"{base}/h1", f"{base}/c2", files_per_batch=1, compact_every=0)
    compacted = run_hourly_counts(spark, f"{base}/table", f"{base}/h2", f"{base}/c3", files_per_batch=1,
                                  compact_every=1)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, compacted.collect()), key=repr)

    pages = _inspection_pages(spark)
    for page in pages:
        page.coalesce(1).write.mode("append").parquet(f"{base}/ilanding")
    a = run_latest_stream(spark, f"{base}/ilanding", f"{base}/s1", f"{base}/k1", files_per_batch=1, compact_every=0)
    b = run_latest_stream(spark, f"{base}/ilanding", f"{base}/s2", f"{base}/k2", files_per_batch=1, compact_every=2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_replayed_compaction_reads_one_base(spark):
    from civitas.streaming.versioned import VersionedTable
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "k string, n long")
    table.write(spark.createDataFrame([("a", 1)], "k string, n long"), 0)
    table.write(spark.createDataFrame([("b", 2)], "k string, n long"), 1)
    table.compact(table.read(before=2), 1)
    table.compact(table.read(before=2), 1)  # the same batch compacting again after a restart
    table.write(spark.createDataFrame([("c", 3)], "k string, n long"), 2)
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 2), ("c", 3)]
    assert sorted(map(tuple, table.read(before=2).collect())) == [("a", 1), ("b", 2)]
