"""Scalar helpers on small built rows: time, rounding, text, numbers, geometry."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civitas.functions.geometry import mercator_to_lat, mercator_to_lon
from civitas.functions.numeric import parse_decimal_to_int, parse_int_text, percent, round_half_away
from civitas.functions.text import blank_to_null, utrim
from civitas.functions.timefn import (add_months_clamped, epoch_ms_to_local, epoch_ms_to_utc_date,
                                      parse_compact_date, parse_iso_date)


def _ms(y, mo, d, h=0, mi=0, s=0):
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_epoch_to_city_clock_ignores_session_zone(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = [(_ms(2024, 2, 1, 3, 30) + 999,), (_ms(2024, 7, 1, 12),), (None,)]
        df = spark.createDataFrame(rows, "ms long")
        got = [r[0] for r in df.select(epoch_ms_to_local(F.col("ms"), "America/Los_Angeles")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 1, 31, 19, 30), dt.datetime(2024, 7, 1, 5, 0), None]


def test_repeated_dst_hour_keeps_both_instants(spark):
    # 2026-11-01 01:30 happens twice in Los Angeles: 08:30Z (PDT) and 09:30Z (PST).
    df = spark.createDataFrame([(_ms(2026, 11, 1, 8, 30),), (_ms(2026, 11, 1, 9, 30),)], "ms long")
    got = [r[0] for r in df.select(epoch_ms_to_local(F.col("ms"), "America/Los_Angeles")).collect()]
    assert got == [dt.datetime(2026, 11, 1, 1, 30), dt.datetime(2026, 11, 1, 1, 30)]


def test_epoch_to_utc_date_with_sentinel_years(spark):
    df = spark.createDataFrame([(1_000_000_000_000,), (0,), (None,), (-1,)], "ms long")
    got = [r[0] for r in df.select(epoch_ms_to_utc_date(F.col("ms"), 1990)).collect()]
    assert got == [dt.date(2001, 9, 9), None, None, None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.285,), (1.25,), (None,)], "x double")
    got = [r for r in df.select(round_half_away(F.col("x"), 0), round_half_away(F.col("x"), 2),
                                round_half_away(F.col("x"), 1)).collect()]
    assert [g[0] for g in got] == [3.0, -3.0, 0.0, 1.0, None]
    assert got[2][1] == 0.28  # 0.285 is really 0.28499999...
    assert got[3][2] == 1.3


def test_percent_needs_positive_total(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (5, None)], "p long, t long")
    got = [r[0] for r in df.select(percent(F.col("p"), F.col("t"), 1)).collect()]
    assert got == [33.3, None, None]


def test_unicode_trim_and_blank(spark):
    df = spark.createDataFrame([("  Dogwood Heights ",), ("　 ",), ("Café ",), (None,), ("",)], "s string")
    got = df.select(utrim(F.col("s")), blank_to_null(F.col("s"))).collect()
    assert [g[0] for g in got] == ["Dogwood Heights", "", "Café", None, ""]
    assert [g[1] for g in got] == ["  Dogwood Heights ", None, "Café ", None, None]


def test_integer_and_decimal_numerals(spark):
    df = spark.createDataFrame([(" 98 ",), ("N/A",), ("",), ("12.0",), ("12.5",), ("1,234",), ("-3",), (None,)],
                               "s string")
    got = df.select(parse_int_text(F.col("s")), parse_decimal_to_int(F.col("s"))).collect()
    assert [g[0] for g in got] == [98, None, None, None, None, None, -3, None]
    assert [g[1] for g in got] == [None, None, None, 12, 13, None, -3, None]


def test_date_text_forms(spark):
    df = spark.createDataFrame([("2024-01-05", "20240105"), ("2024", "2024"), ("2024/01/05", "20241341"),
                                (None, None)], "iso string, compact string")
    got = df.select(parse_iso_date(F.col("iso")), parse_compact_date(F.col("compact"))).collect()
    assert got[0] == (dt.date(2024, 1, 5), dt.date(2024, 1, 5))
    assert got[1] == (None, None)
    assert got[2] == (None, None)
    assert got[3] == (None, None)


def test_mercator_to_degrees(spark):
    df = spark.createDataFrame([(0.0, 0.0), (-10018754.17, 8399737.89)], "x double, y double")
    got = df.select(mercator_to_lon(F.col("x")), mercator_to_lat(F.col("y"))).collect()
    assert got[0][0] == 0.0 and abs(got[0][1]) < 1e-12
    assert math.isclose(got[1][0], -90, abs_tol=1e-6)  # half of the half circumference
    assert math.isclose(got[1][1], 60, abs_tol=1e-6)  # y is R * ln(tan(75 degrees))


def test_month_shift_clamps_to_month_end():
    assert add_months_clamped(dt.date(2026, 8, 31), -6) == dt.date(2026, 2, 28)
    assert add_months_clamped(dt.date(2026, 8, 12), -6) == dt.date(2026, 2, 12)
    assert add_months_clamped(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
    assert add_months_clamped(dt.date(2026, 1, 15), -13) == dt.date(2024, 12, 15)


def test_ring_json_round_trip(spark):
    from civitas.sources.features import main_ring, parse_rings, ring_to_json
    df = spark.createDataFrame([('{"rings": [[[0.5, 0.0], [1.0, 0.0], [1.0, 1.0], [0.5, 0.0]]]}',)], "g string")
    text = df.select(ring_to_json(main_ring(parse_rings(F.col("g")))).alias("t")).first()["t"]
    back = spark.createDataFrame([(text,)], "t string").select(
        F.from_json("t", "array<array<double>>").alias("ring")).first()["ring"]
    assert back == [[0.5, 0.0], [1.0, 0.0], [1.0, 1.0], [0.5, 0.0]]
