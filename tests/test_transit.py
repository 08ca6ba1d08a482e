"""Transit archive lines: header lookup, quoting, and route frequency on a built calendar."""

from __future__ import annotations

import dataclasses
import datetime as dt

from civitas.config import DEFAULT_CONFIG
from civitas.plans.transit import busiest, route_frequency, stage_calendar, stage_routes, stage_stops, stage_trips

LINES = "feed_id string, member string, line_no int, line string"


def lines(spark, members: dict[str, list[str]], feed="f1"):
    rows = [(feed, m, i, line) for m, ls in members.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, LINES)


def test_header_lookup_bom_quotes_and_padding(spark):
    df = lines(spark, {
        "routes.txt": ["\ufeffroute_type,route_id,agency_id,route_short_name,route_long_name,route_color",
                       '3,010,A,"7","Main ""Express"", Line",FF0000',
                       "0,011,A,,Light Rail,\r",
                       "9,012,A,X,Odd,00FF00",
                       "junk,013,A,Y,,0000FF"],
        "stops.txt": ["stop_id,stop_name,stop_lat,stop_lon,location_type",
                      "0001,First,45.5,-122.6,", "0002,Station,45.5,-122.6,1", "0003,Second,45.5,-122.6,0",
                      "0004,No position,,-122.6,0", "0005,Junk type,45.5,-122.6,x"],
    })
    routes = {r["route_id"]: r for r in stage_routes(df).collect()}
    assert set(routes) == {"010", "011", "012", "013"}
    assert routes["010"]["route_long_name"] == 'Main "Express", Line'
    assert routes["010"]["route_short_name"] == "7" and routes["010"]["mode"] == "Bus"
    assert routes["011"]["route_short_name"] is None and routes["011"]["mode"] == "MAX Light Rail"
    assert routes["011"]["route_color"] is None
    assert routes["012"]["mode"] == "Other" and routes["013"]["route_type"] is None
    stops = sorted(r["stop_id"] for r in stage_stops(df).collect())
    assert stops == ["0001", "0003", "0005"]


def _harbor_feed(spark):
    """A made-up ferry and tram timetable that runs from 2 March to 30 April 2026 (both inclusive)."""
    calendar = ["end_date,start_date,service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday",
                "20260331,20260302,march,1,1,1,1,1,1,0", "20260430,20260401,april,1,1,1,1,1,0,0",
                "20260430,20260302,market,0,0,1,0,0,1,0", "20260430,20260405,holiday,0,0,0,0,0,0,1"]
    routes = ["route_id,route_type,route_short_name,route_long_name",
              "ferry,4,,Harbor Ferry", "tram,0,T,Tram", "idle,3,9,Never runs"]
    trips = ["trip_id,service_id,route_id"]
    for service, route, n in (("march", "ferry", 4), ("april", "ferry", 7), ("market", "tram", 6), ("holiday", "ferry", 1),
                              ("march", "unlisted", 2)):
        trips += [f"{len(trips) + i:06d},{service},{route}" for i in range(n)]
    return lines(spark, {"calendar.txt": calendar, "routes.txt": routes, "trips.txt": trips}, feed="harbor")


def _frequency(spark, day: dt.date):
    feed = _harbor_feed(spark)
    config = dataclasses.replace(DEFAULT_CONFIG, as_of=dt.datetime.combine(day, dt.time(9), dt.timezone.utc))
    return route_frequency(stage_routes(feed), stage_trips(feed), stage_calendar(feed), config)


def _trips_and_days(df):
    rows = df.collect()
    days = {tuple(r[f"{d}_date"] for d in ("weekday", "saturday", "sunday")) for r in rows}
    return {r["route_id"]: tuple(r[f"{d}_trips"] for d in ("weekday", "saturday", "sunday")) for r in rows}, days


def test_route_frequency_within_the_timetable(spark):
    # Friday 13 March: the next Wednesday is the 18th, Saturday the 14th, Sunday the 15th, before any Sunday service
    trips, days = _trips_and_days(_frequency(spark, dt.date(2026, 3, 13)))
    assert days == {(dt.date(2026, 3, 18), dt.date(2026, 3, 14), dt.date(2026, 3, 15))}
    assert trips == {"ferry": (4, 4, 0), "tram": (6, 6, 0), "idle": (0, 0, 0)}


def test_route_frequency_before_and_after_the_timetable(spark):
    trips, days = _trips_and_days(_frequency(spark, dt.date(2025, 1, 1)))  # from Monday 2 March on
    assert days == {(dt.date(2026, 3, 4), dt.date(2026, 3, 7), dt.date(2026, 3, 8))} and trips["ferry"] == (4, 4, 0)
    trips, days = _trips_and_days(_frequency(spark, dt.date(2030, 1, 1)))  # the last seven days begin on Friday 24 April
    assert days == {(dt.date(2026, 4, 29), dt.date(2026, 4, 25), dt.date(2026, 4, 26))}
    assert trips == {"ferry": (7, 0, 1), "tram": (6, 6, 0), "idle": (0, 0, 0)}


def test_busiest_routes_rank_and_running_count(spark):
    rows = {(r["day_type"], r["rank"]): r for r in busiest(_frequency(spark, dt.date(2026, 3, 13))).collect()}
    assert {k: (r["route"], r["trips"], r["routes_running"]) for k, r in rows.items()} == {
        ("weekday", 1): ("T", 6, 2), ("weekday", 2): ("Harbor Ferry", 4, 2),
        ("saturday", 1): ("T", 6, 2), ("saturday", 2): ("Harbor Ferry", 4, 2)}


def test_trip_ids_keep_zero_padding(spark):
    assert {r["trip_id"] for r in stage_trips(_harbor_feed(spark)).collect()} == {f"{i:06d}" for i in range(1, 21)}


def test_line_separators_within_a_field_and_quoted_commas(spark):
    feed = lines(spark, {"stops.txt": ["stop_id,stop_name,stop_lat,stop_lon", '7,"Pier 3, ""East""\u2028gate",45.5,-122.6', '8,5" gauge,45.5,-122.6']})
    assert {r["stop_id"]: r["stop_name"] for r in stage_stops(feed).collect()} == {"7": 'Pier 3, "East"\u2028gate', "8": '5" gauge'}


def test_calendar_flags_and_dates(spark):
    feed = lines(spark, {"calendar.txt": [
        "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date",
        "A,1,0,,2,1,1,1,20261301,20261031"]})
    row = stage_calendar(feed).first()
    assert (row["monday"], row["tuesday"], row["wednesday"], row["thursday"]) == (True, False, None, False)
    assert row["start_date"] is None and row["end_date"] == dt.date(2026, 10, 31)
