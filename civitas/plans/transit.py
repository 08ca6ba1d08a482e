"""Transit: routes, stops, trips and calendars from archive lines, and service frequency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.numeric import parse_int_text
from civitas.functions.timefn import parse_compact_date
from civitas.operators.aggregate import top_k
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read
from civitas.sources.transit import read_member

# Route type code -> mode label, as the agency names its services.
MODES = {0: "MAX Light Rail", 1: "Subway", 2: "WES Commuter Rail", 3: "Bus", 4: "Ferry",
         5: "Streetcar", 6: "Aerial Tram", 7: "Funicular"}
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
# Reference day of each day type, and the calendar flag that serves it.
DAY_TYPES = (("weekday", "WED", "wednesday"), ("saturday", "SAT", "saturday"), ("sunday", "SUN", "sunday"))


def stage_routes(lines: DataFrame) -> DataFrame:
    r = read_member(lines, "routes.txt",
                    ["route_id", "route_short_name", "route_long_name", "route_type", "route_color"])
    route_type = parse_int_text(F.col("route_type"), strip=False)
    mode = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in MODES.items() for x in kv]), route_type),
                      F.lit("Other"))
    return r.select("feed_id", "route_id", "route_short_name", "route_long_name",
                    route_type.alias("route_type"), mode.alias("mode"), "route_color")


def stage_stops(lines: DataFrame) -> DataFrame:
    s = read_member(lines, "stops.txt", ["stop_id", "stop_name", "stop_lat", "stop_lon", "location_type"])
    location_type = F.coalesce(parse_int_text(F.col("location_type"), strip=False), F.lit(0))
    lat, lon = F.col("stop_lat").try_cast("double"), F.col("stop_lon").try_cast("double")
    return (s.select("feed_id", "stop_id", "stop_name", lat.alias("latitude"), lon.alias("longitude"),
                     location_type.alias("location_type"))
            .filter((F.col("location_type") == 0) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def stage_trips(lines: DataFrame) -> DataFrame:
    return read_member(lines, "trips.txt", ["trip_id", "route_id", "service_id", "direction_id"])


def stage_calendar(lines: DataFrame) -> DataFrame:
    c = read_member(lines, "calendar.txt", ["service_id", *WEEKDAYS, "start_date", "end_date"])
    return c.select("feed_id", "service_id",
                    *[F.when(F.col(d).isNotNull(), F.col(d) == "1").alias(d) for d in WEEKDAYS],
                    parse_compact_date(F.col("start_date")).alias("start_date"),
                    parse_compact_date(F.col("end_date")).alias("end_date"))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "transit_feed_lines")


def routes_frame(spark, source_dir, config=DEFAULT_CONFIG):
    return stage_routes(_lines(spark, source_dir))


def stops_frame(spark, source_dir, config=DEFAULT_CONFIG):
    return stage_stops(_lines(spark, source_dir))


def trips_frame(spark, source_dir, config=DEFAULT_CONFIG):
    return stage_trips(_lines(spark, source_dir))


def calendar_frame(spark, source_dir, config=DEFAULT_CONFIG):
    return stage_calendar(_lines(spark, source_dir))


def _write(spark: SparkSession, df: DataFrame, name: str, write: bool) -> DataFrame:
    return write_and_read(df, run_dir(spark, name)) if write else df


def transit_routes_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                          write: bool = True) -> DataFrame:
    """Stage and write the route table of every feed."""
    return _write(spark, routes_frame(spark, source_dir, config), "stg_transit_routes", write)


def transit_stops_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                         write: bool = True) -> DataFrame:
    """Stage and write the boardable stops of every feed."""
    return _write(spark, stops_frame(spark, source_dir, config), "stg_transit_stops", write)


def transit_trips_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                         write: bool = True) -> DataFrame:
    """Stage and write the trip table of every feed."""
    return _write(spark, trips_frame(spark, source_dir, config), "stg_transit_trips", write)


def transit_calendar_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                            write: bool = True) -> DataFrame:
    """Stage and write the service calendars of every feed."""
    return _write(spark, calendar_frame(spark, source_dir, config), "stg_transit_calendar", write)


# ---- marts -----------------------------------------------------------------

def reference_dates(calendar: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per feed: the build date clamped into the calendar, then the next Wed, Sat and Sun."""
    built = F.lit(config.as_of_utc_date)
    bounds = calendar.groupBy("feed_id").agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi"))
    d = F.least(F.greatest(built, F.col("lo")), F.date_sub(F.col("hi"), 6))
    return bounds.select("feed_id", *[F.next_day(F.date_sub(d, 1), dow).alias(f"{label}_date")
                                      for label, dow, _ in DAY_TYPES])


def route_frequency(routes: DataFrame, trips: DataFrame, calendar: DataFrame,
                    config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scheduled trips per route on each reference day; exception dates are not applied.

    Trips are counted per (feed, route, service) before joining the calendar,
    so only one row per route and service crosses the join.
    """
    dates = reference_dates(calendar, config)
    running = calendar.join(dates, "feed_id").select(
        "feed_id", "service_id",
        *[F.coalesce(F.col(flag) & (F.col("start_date") <= F.col(f"{label}_date"))
                     & (F.col(f"{label}_date") <= F.col("end_date")), F.lit(False)).alias(f"runs_{label}")
          for label, _, flag in DAY_TYPES])
    per_service = trips.groupBy("feed_id", "route_id", "service_id").agg(F.count(F.lit(1)).alias("trips"))
    scheduled = (per_service.join(running, ["feed_id", "service_id"])
                 .groupBy("feed_id", "route_id")
                 .agg(*[F.sum(F.when(F.col(f"runs_{label}"), F.col("trips")).otherwise(0)).alias(f"{label}_trips")
                        for label, _, _ in DAY_TYPES]))
    return (routes.join(scheduled, ["feed_id", "route_id"], "left").join(dates, "feed_id", "left")
            .select("feed_id", "route_id", "route_short_name", "route_long_name", "mode", "route_color",
                    *[F.coalesce(F.col(f"{label}_trips"), F.lit(0)).cast("int").alias(f"{label}_trips")
                      for label, _, _ in DAY_TYPES],
                    *[F.col(f"{label}_date") for label, _, _ in DAY_TYPES]))


def busiest(frequency: DataFrame, k: int = 20) -> DataFrame:
    """Per feed and day type: the k busiest running routes, and how many routes run."""
    route = F.when(F.coalesce(F.col("route_short_name"), F.lit("")) != "", F.col("route_short_name")) \
        .otherwise(F.col("route_long_name"))
    days = reduce(DataFrame.unionByName, [
        frequency.select("feed_id", F.lit(label).alias("day_type"), "route_id", route.alias("route"), "mode",
                         F.col(f"{label}_trips").alias("trips"), F.col(f"{label}_date").alias("ref_date"))
        for label, _, _ in DAY_TYPES
    ]).filter(F.col("trips") > 0)
    running = days.withColumn("routes_running",
                              F.count(F.lit(1)).over(Window.partitionBy("feed_id", "day_type")).cast("long"))
    ranked = top_k(running, ["feed_id", "day_type"],
                   [F.desc("trips"), F.asc_nulls_last("route"), F.asc("route_id")], k)
    return ranked.select("feed_id", "day_type", "rank", "route_id", "route", "mode", "trips", "routes_running",
                         "ref_date")


def by_mode(routes: DataFrame) -> DataFrame:
    return routes.groupBy("feed_id", "mode").agg(F.count(F.lit(1)).alias("route_count"))


def summary(routes: DataFrame, stops: DataFrame) -> DataFrame:
    r = routes.groupBy("feed_id").agg(F.count(F.lit(1)).alias("total_routes"),
                                      F.count_distinct("mode").alias("total_modes"))
    s = stops.groupBy("feed_id").agg(F.count(F.lit(1)).alias("total_stops"))
    return r.join(s, "feed_id", "full").select(
        "feed_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                     for c in ("total_routes", "total_stops", "total_modes")])


# ---- jobs over a source folder ---------------------------------------------

def transit_route_frequency(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                            write: bool = True) -> DataFrame:
    lines = _lines(spark, source_dir)
    df = route_frequency(stage_routes(lines), stage_trips(lines), stage_calendar(lines), config)
    if write:
        df = write_and_read(df, run_dir(spark, "mart_transit_route_frequency"))
    return df


def busiest_routes(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return busiest(transit_route_frequency(spark, source_dir, config, write=False))


def transit_by_mode(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_mode(routes_frame(spark, source_dir, config))


def transit_summary(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    lines = _lines(spark, source_dir)
    return summary(stage_routes(lines), stage_stops(lines))
