"""Serving a feed set live or from its snapshots, as a whole set."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from civitas.sources.snapshots import (FallbackNotAllowedError, SnapshotMissingError, SnapshotStore,
                                       last_good_loads, live_or_snapshot)

T1 = dt.datetime(2026, 9, 30, 12, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)


def frame(spark, tag, n=3):
    return spark.createDataFrame([(i, tag) for i in range(n)], "id int, tag string")


def fail():
    raise ConnectionError("feed down")


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_live_success_refreshes_the_set(spark, store):
    served = live_or_snapshot(store, "s", {"a": lambda: frame(spark, "a1"), "b": lambda: frame(spark, "b1")}, T1)
    assert all(not s.from_snapshot for s in served.values())
    assert served["a"].row_count == 3
    served = live_or_snapshot(store, "s", {"a": lambda: frame(spark, "a2", 5), "b": lambda: frame(spark, "b2")}, T2)
    frame_a, count_a, as_of = store.latest("a")
    assert count_a == 5 and {r["tag"] for r in frame_a.collect()} == {"a2"} and as_of == T2.replace(tzinfo=None)


@pytest.mark.parametrize("broken", ["raises", "empty"])
def test_one_bad_member_serves_the_whole_set_from_snapshots(spark, store, broken):
    live_or_snapshot(store, "s", {"a": lambda: frame(spark, "a1"), "b": lambda: frame(spark, "b1")}, T1)
    bad = fail if broken == "raises" else (lambda: frame(spark, "b2", 0))
    served = live_or_snapshot(store, "s", {"a": lambda: frame(spark, "a2"), "b": bad}, T2)
    assert all(s.from_snapshot for s in served.values())
    assert {r["tag"] for r in served["a"].frame.collect()} == {"a1"}
    assert served["b"].snapshot_as_of == T1.replace(tzinfo=None)
    # The failed attempt left the snapshots as they were.
    assert {r["tag"] for r in store.latest("a")[0].collect()} == {"a1"}


def test_ten_builds_of_the_same_feed_leave_one_copy(spark, store):
    for day in range(10):
        served = live_or_snapshot(store, "s", {"a": lambda: frame(spark, "a").repartition(1 + day % 3)}, T1 + dt.timedelta(days=day))
    assert served["a"].row_count == 3 and not served["a"].from_snapshot
    assert len(os.listdir(f"{store.root}/a")) == 1
    assert store.latest("a")[2] == (T1 + dt.timedelta(days=9)).replace(tzinfo=None)
    live_or_snapshot(store, "s", {"a": lambda: frame(spark, "b")}, T2)
    live_or_snapshot(store, "s", {"a": lambda: frame(spark, "b").withColumnRenamed("tag", "name")}, T2)
    assert len(os.listdir(f"{store.root}/a")) == 3


def test_age_of_the_last_good_snapshot(spark):
    at = lambda day, hour=12: dt.datetime(2026, 9, day, hour, tzinfo=dt.timezone.utc)
    # A made-up log: load 2 has a failure, load 3 an empty feed, load 5 comes later
    log = [(1, "a", at(1), 5.0, None), (1, "b", at(1), 5.0, False), (2, "a", at(5), 5.0, False), (2, "b", at(5), 5.0, True), (3, "b", at(6), 0.0, None),
           (4, "b", at(7, 13), 1.0, None), (5, "a", at(20), 9.0, None), (6, "c", at(2), float("nan"), None), (None, "a", at(3), 1.0, None), (7, None, at(4), 1.0, None)]
    attempts = spark.createDataFrame(log, "load_id int, feed string, ended_at timestamp, rows_received double, failed boolean")
    found = {r["feed"]: (r["last_good_at"] and r["last_good_at"].day, r["age_days"]) for r in last_good_loads(attempts, at(10)).collect()}
    assert found == {"a": (3, 7), "b": (7, 2), "c": (None, None)}


def test_missing_snapshot_fails(spark, store):
    with pytest.raises(SnapshotMissingError):
        live_or_snapshot(store, "s", {"a": fail}, T1)


def test_table_that_may_not_fall_back(spark, store):
    live_or_snapshot(store, "regions", {"r": lambda: frame(spark, "r1")}, T1, allowed=[])
    with pytest.raises(FallbackNotAllowedError):
        live_or_snapshot(store, "regions", {"r": fail}, T2, allowed=[])
