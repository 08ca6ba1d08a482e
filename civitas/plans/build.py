"""The warehouse build: land, stage, tag, mart, check, stamp.

A build lands every raw feed through the snapshot layer (a feed set that
fails to load is served whole from its last good snapshot), writes each
staged table once, computes every mart from the written staged tables,
runs the declared checks, stamps provenance, and finally switches one
manifest so readers move from the previous set to the new one at once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.timefn import epoch_ms_to_utc_date
from civitas.operators.paging import page_rows, rows_of_mart
from civitas.operators.regions import dense_region_counts, region_counts
from civitas.operators.spatial import tag_points
from civitas.plans import (air, crime, inspections, neighborhoods, permits, profile, rentals, requests, river,
                           transit, trees, weather)
from civitas.session import run_dir, shared_dir
from civitas.sources.raw import RAW_TABLES, raw_path, read_raw
from civitas.streaming.crime_stream import run_crime_ingest, run_hourly_counts
from civitas.streaming.inspections_stream import run_latest_stream
from civitas.sources.sinks import EmptyTableError, append_rows, read_appended, write_table
from civitas.sources.snapshots import SnapshotStore, live_or_snapshot
from civitas.sources.gauge import parse_gauge_payloads, validate_series

log = logging.getLogger(__name__)

# Feed sets: members load together and fall back together.  The topic a
# set feeds is the set's name.  Regions must always load live.
FEED_SETS = {
    "neighborhoods": ("neighborhoods",),
    "crime": ("crime_reports",),
    "service_requests": ("graffiti_reports", "pothole_reports"),
    "permits": ("building_permits",),
    "inspections": ("food_inspections",),
    "air_quality": ("air_samples",),
    "weather": ("weather_daily",),
    "trees": ("street_trees",),
    "rentals": ("rental_permits",),
    "transit": ("transit_feed_lines",),
    "river": ("gauge_payloads",),
}
NO_FALLBACK = {"neighborhoods"}

PROVENANCE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("built_at", T.TimestampType(), False),
    T.StructField("from_snapshot", T.BooleanType(), False),
    T.StructField("snapshot_as_of", T.TimestampType(), True),
])


@dataclass
class Landed:
    frame: DataFrame
    row_count: int
    from_snapshot: bool
    snapshot_as_of: dt.datetime | None


@dataclass
class Warehouse:
    """One build over a source folder; every table is written once and read back."""
    spark: SparkSession
    source_dir: str
    config: CityConfig = DEFAULT_CONFIG
    root: str | None = None
    snapshot_root: str | None = None
    loaders: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)
    snapshots: bool = True  # without them feeds are read where they landed, and none may be missing
    build_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def __post_init__(self):
        # Default roots are per source folder, so two cities (or two copies of
        # the feeds) never serve each other's snapshots.
        base = shared_dir(self.spark)
        source_key = hashlib.sha1(self.source_dir.rstrip("/").encode()).hexdigest()[:12]
        self.root = (self.root or f"{base}/civitas/warehouse/{source_key}").rstrip("/")
        self.snapshot_root = (self.snapshot_root or f"{base}/civitas/snapshots/{source_key}").rstrip("/")
        self.store = SnapshotStore(self.spark, self.snapshot_root)
        self._landed: dict[str, Landed] = {}
        #: Checks of written tables, by name; a table that fails its check is not used.
        self.after_write: dict[str, Callable[[DataFrame], None]] = {}
        self._tables: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}
        self._kinds: dict[str, str] = {}
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}

    def _lock(self, name: str) -> threading.Lock:
        with self._guard:
            return self._locks.setdefault(name, threading.Lock())

    # -- raw ------------------------------------------------------------------
    def _loader(self, name: str) -> Callable[[], DataFrame]:
        return self.loaders.get(name) or (lambda: read_raw(self.spark, self.source_dir, name))

    def _land_set(self, set_id: str, members: tuple[str, ...]) -> None:
        with self._lock(f"set:{set_id}"):
            if all(m in self._landed for m in members):
                return
            allowed = [] if set_id in NO_FALLBACK else None
            served = live_or_snapshot(self.store, set_id, {m: self._loader(m) for m in members},
                                      self.config.as_of_utc, allowed=allowed)
            for m, s in served.items():
                self._landed[m] = Landed(s.frame, s.row_count, s.from_snapshot, s.snapshot_as_of)

    def land(self, sets: dict[str, tuple[str, ...]] | None = None, workers: int = 4) -> dict[str, Landed]:
        """Land the feed sets (all by default), live or from snapshots, a few sets at a time."""
        sets = sets or FEED_SETS
        with ThreadPoolExecutor(max_workers=workers) as pool:
            list(pool.map(lambda kv: self._land_set(*kv), sets.items()))
        return {m: self._landed[m] for members in sets.values() for m in members}

    def raw(self, name: str) -> DataFrame:
        if not self.snapshots:
            return self._loader(name)()
        if name not in self._landed:
            set_id = next(k for k, v in FEED_SETS.items() if name in v)
            self.land({set_id: FEED_SETS[set_id]})
        return self._landed[name].frame

    # -- staged and mart tables -------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The written table ``name``, building (and writing) it on first use."""
        with self._lock(name):
            if name not in self._tables:
                kind, builder = BUILDERS[name]
                path = f"{self.root}/{self.build_id}/{name}"
                write_table(builder(self), path)
                written = self.spark.read.parquet(path)
                if name in self.after_write:
                    self.after_write.pop(name)(written)
                self._paths[name] = path
                self._kinds[name] = kind
                self._tables[name] = written
            return self._tables[name]

    def build(self, names=None, workers: int = 8) -> dict[str, DataFrame]:
        """Write the given tables (all by default).

        Independent tables are submitted from a few driver threads, so small
        jobs overlap instead of queueing; each table is still built once.
        """
        names = list(names or BUILDERS)
        with ThreadPoolExecutor(max_workers=workers) as pool:
            list(pool.map(self.table, names))
        return {n: self._tables[n] for n in names}

    def polygons(self) -> DataFrame:
        return self.table("neighborhood_polygons")

    def provenance(self) -> DataFrame:
        """One row per landed raw table with its count, the build time and any snapshot date."""
        order = {name: i for i, name in enumerate(RAW_TABLES)}
        landed = sorted(self._landed.items(), key=lambda kv: order.get(kv[0], len(order)))
        rows = [(name, int(l.row_count), self.config.as_of_utc, bool(l.from_snapshot), l.snapshot_as_of)
                for name, l in landed]
        return self.spark.createDataFrame(rows, PROVENANCE_SCHEMA)


def _stage_requests(w: Warehouse) -> DataFrame:
    harmonized = requests.harmonize_feeds(w.raw("graffiti_reports"), w.raw("pothole_reports"))
    staged, w.after_write["service_requests_harmonize"] = requests.checked_while_written(harmonized, w.polygons(), w.config)
    return staged


def _stage_air(w: Warehouse) -> DataFrame:
    df = air.stage_air(w.raw("air_samples"), w.config)
    if df.isEmpty():
        raise EmptyTableError("no air samples left after the state, county and duration filters")
    return df


def _stage_river(w: Warehouse) -> DataFrame:
    validate_series(w.raw("gauge_payloads"))
    return parse_gauge_payloads(w.raw("gauge_payloads"))


def _tag_feeds(w: Warehouse) -> DataFrame:
    stacked = reduce(DataFrame.unionByName, [
        w.raw(f).select(F.lit(f).alias("source"), F.col("OBJECTID").cast("long").alias("objectid"),
                        "longitude", "latitude")
        for f in profile.POINT_FEEDS])
    return tag_points(stacked, w.polygons(), config=w.config).select("source", "objectid", "hood_name")


def _centers(w: Warehouse) -> DataFrame:
    vertices = w.polygons().select(F.explode("ring").alias("v"))
    poly = vertices.agg(F.avg(F.col("v")[0]).alias("center_lon"), F.avg(F.col("v")[1]).alias("center_lat"),
                        F.count(F.lit(1)).alias("n")).select(F.lit("neighborhoods").alias("layer"), "center_lon",
                                                             "center_lat", "n")
    layers = [poly] + [profile._point_center(label, w.table(t)) for label, t in
                       (("crime", "crime_ingest"), ("permits", "permits_ingest"),
                        ("trees", "street_trees_ingest"), ("rentals", "rentals_ingest"))]
    return reduce(DataFrame.unionByName, layers)


def _profile(w: Warehouse) -> DataFrame:
    reqs = w.table("service_requests_harmonize")
    return profile.profile(w.polygons(), {
        "offenses": w.table("crime_ingest"), "permits": w.table("permits_ingest"),
        "trees": w.table("street_trees_ingest"),
        "graffiti": reqs.filter(F.col("request_type") == "Graffiti"),
        "potholes": reqs.filter(F.col("request_type") == "Pothole"),
    })


def _lines(w: Warehouse) -> DataFrame:
    return w.raw("transit_feed_lines")


# name -> (kind, builder).  Staged tables read landed raw tables; marts read
# written staged tables (or other marts), never the raw feeds.
BUILDERS: dict[str, tuple[str, Callable[[Warehouse], DataFrame]]] = {
    "neighborhood_polygons": ("staged", lambda w: neighborhoods.stage_polygons(w.raw("neighborhoods"))),
    "crime_ingest": ("staged", lambda w: crime.stage_crime(w.raw("crime_reports"), w.polygons(), w.config)),
    "service_requests_harmonize": ("staged", _stage_requests),
    "permits_ingest": ("staged", lambda w: tag_points(permits.clean_permits(w.raw("building_permits"), w.config),
                                                      w.polygons(), config=w.config)),
    "inspections_ingest": ("staged", lambda w: inspections.stage_inspections(w.raw("food_inspections"))),
    "air_quality_ingest": ("staged", _stage_air),
    "weather_ingest": ("staged", lambda w: weather.stage_weather(w.raw("weather_daily"), w.config)),
    "street_trees_ingest": ("staged", lambda w: tag_points(trees.clean_trees(w.raw("street_trees")), w.polygons(),
                                                           config=w.config)),
    "rentals_ingest": ("staged", lambda w: rentals.stage_rentals(w.raw("rental_permits"))),
    "river_gauge_ingest": ("staged", _stage_river),
    "transit_routes_ingest": ("staged", lambda w: transit.stage_routes(_lines(w))),
    "transit_stops_ingest": ("staged", lambda w: transit.stage_stops(_lines(w))),
    "transit_trips_ingest": ("staged", lambda w: transit.stage_trips(_lines(w))),
    "transit_calendar_ingest": ("staged", lambda w: transit.stage_calendar(_lines(w))),
    "tag_points_to_neighborhoods": ("staged", _tag_feeds),
    "crime_by_hour_weekday": ("mart", lambda w: crime.count_by_hour_weekday(w.table("crime_ingest"))),
    "crime_by_type": ("mart", lambda w: crime.count_by_type(w.table("crime_ingest"))),
    "crime_choropleth": ("mart", lambda w: region_counts(w.table("crime_ingest"), w.polygons())),
    "crime_monthly": ("mart", lambda w: crime.count_monthly(w.table("crime_ingest"))),
    "crime_report": ("mart", lambda w: crime.crime_headlines(w.table("crime_by_type"))),
    "crime_by_neighborhood_month": ("mart", lambda w: crime.count_by_neighborhood_month(w.table("crime_ingest"))),
    "top_offenses_by_neighborhood": ("mart", lambda w: crime.top_offenses(w.table("crime_ingest"))),
    "crime_weekly_tiles": ("mart", lambda w: crime.weekly_tiles(w.table("crime_ingest"), w.config.tile_end,
                                                                w.config.tile_months, w.config.tile_days)),
    "choropleth_shades": ("mart", lambda w: crime.shades(w.table("crime_choropleth"))),
    "graffiti_resolution": ("mart", lambda w: requests.count_resolutions(w.table("service_requests_harmonize"))),
    "service_requests_choropleth": ("mart", lambda w: dense_region_counts(w.table("service_requests_harmonize"),
                                                                          w.polygons(), "request_type")),
    "service_requests_monthly": ("mart", lambda w: requests.count_monthly(w.table("service_requests_harmonize"))),
    "service_requests_summary": ("mart", lambda w: requests.summarize(w.table("service_requests_harmonize"))),
    "unmapped_request_counts": ("mart", lambda w: requests.unmapped(w.table("service_requests_harmonize"))),
    "undated_request_counts": ("mart", lambda w: requests.undated_counts(w.raw("graffiti_reports"),
                                                                         w.raw("pothole_reports"))),
    "pothole_created_utc_dates": ("mart", lambda w: w.raw("pothole_reports").select(
        F.col("OBJECTID").cast("long").alias("objectid"),
        epoch_ms_to_utc_date(F.col("ITEM_DATE_CREATED").cast("long"), w.config.min_epoch_year)
        .alias("created_utc_date"))),
    "permits_by_type": ("mart", lambda w: permits.by_type(w.table("permits_ingest"))),
    "permits_choropleth": ("mart", lambda w: region_counts(w.table("permits_ingest"), w.polygons())),
    "permits_monthly": ("mart", lambda w: permits.monthly(w.table("permits_ingest"))),
    "permits_report": ("mart", lambda w: permits.headline(w.table("permits_monthly"))),
    "top_work_classes": ("mart", lambda w: permits.top_classes(w.table("permits_by_type"))),
    "permit_valuation_running_total": ("mart", lambda w: permits.valuation_running_total(w.table("permits_ingest"))),
    "inspections_monthly": ("mart", lambda w: inspections.monthly(w.table("inspections_ingest"))),
    "inspections_latest_per_permit": ("mart", lambda w: inspections.latest(w.table("inspections_ingest"))),
    "inspections_score_bands": ("mart", lambda w: inspections.score_bands(w.table("inspections_ingest"))),
    "inspections_report": ("mart", lambda w: inspections.headline(w.table("inspections_latest_per_permit"),
                                                                  w.table("inspections_ingest"))),
    "approx_score_percentiles": ("mart", lambda w: inspections.approx_percentiles(w.table("inspections_ingest"))),
    "air_quality_bad_days": ("mart", lambda w: air.bad_days(w.table("air_quality_ingest"), w.config.unhealthy_aqi)),
    "air_quality_by_site": ("mart", lambda w: air.by_site(w.table("air_quality_ingest"))),
    "air_quality_monthly": ("mart", lambda w: air.monthly(w.table("air_quality_ingest"))),
    "air_quality_report": ("mart", lambda w: air.headline(w.table("air_quality_monthly"),
                                                          w.table("air_quality_bad_days"))),
    "weather_annual": ("mart", lambda w: weather.annual(w.table("weather_ingest"), w.config)),
    "weather_monthly_climatology": ("mart", lambda w: weather.climatology(w.table("weather_ingest"), w.config)),
    "weather_wettest_days": ("mart", lambda w: weather.wettest_days(w.table("weather_ingest"))),
    "weather_report": ("mart", lambda w: weather.headline(w.table("weather_ingest").select("station").distinct(),
                                                          w.table("weather_annual"),
                                                          w.table("weather_wettest_days"))),
    "river_daily": ("mart", lambda w: river.daily(w.table("river_gauge_ingest"))),
    "river_monthly": ("mart", lambda w: river.monthly(w.table("river_daily"))),
    "river_seasonal": ("mart", lambda w: river.seasonal(w.table("river_daily"))),
    "river_report": ("mart", lambda w: river.headline(w.table("river_daily"))),
    "transit_route_frequency": ("mart", lambda w: transit.route_frequency(
        w.table("transit_routes_ingest"), w.table("transit_trips_ingest"), w.table("transit_calendar_ingest"),
        w.config)),
    "busiest_routes": ("mart", lambda w: transit.busiest(w.table("transit_route_frequency"))),
    "transit_by_mode": ("mart", lambda w: transit.by_mode(w.table("transit_routes_ingest"))),
    "transit_summary": ("mart", lambda w: transit.summary(w.table("transit_routes_ingest"),
                                                          w.table("transit_stops_ingest"))),
    "trees_by_species": ("mart", lambda w: trees.by_species(w.table("street_trees_ingest"))),
    "trees_choropleth": ("mart", lambda w: region_counts(w.table("street_trees_ingest"), w.polygons())),
    "trees_summary": ("mart", lambda w: trees.summary(w.table("street_trees_ingest"))),
    "approx_species_per_neighborhood": ("mart", lambda w: trees.approx_species(w.table("street_trees_ingest"))),
    "rentals_map": ("mart", lambda w: rentals.map_ready(w.table("rentals_ingest"), w.config)),
    "rentals_report": ("mart", lambda w: rentals.headline(w.table("rentals_map"))),
    "neighborhood_centroids": ("mart", lambda w: neighborhoods.centroids(w.polygons())),
    "map_centers": ("mart", _centers),
    "neighborhood_profile": ("mart", _profile),
    "mart_page": ("mart", lambda w: page_rows(w.table("permits_monthly"), ["issue_month"])),
    "air_quality_site_markers": ("mart", lambda w: air.site_markers(w.table("air_quality_by_site"))),
    "service_requests_by_neighborhood_month": ("mart", lambda w: requests.count_by_neighborhood_month(
        w.table("service_requests_harmonize"))),
    "permits_by_neighborhood_year": ("mart", lambda w: permits.by_neighborhood_year(w.table("permits_ingest"))),
}

def _streamed(run: Callable[[Warehouse, str], DataFrame]) -> Callable[[Warehouse], DataFrame]:
    """A table that a stream brings up to date with everything landed so far."""
    return lambda w: run(w, run_dir(w.spark, "streams"))


def _hourly(w: Warehouse, out: str) -> DataFrame:
    run_crime_ingest(w.spark, _raw_dir(w, "crime_reports"), w.polygons(), f"{out}/crime", f"{out}/_checkpoint_crime", w.config)
    return run_hourly_counts(w.spark, f"{out}/crime", f"{out}/hourly", f"{out}/_checkpoint")


def _raw_dir(w: Warehouse, name: str) -> str:
    """A pattern that only the feed's dataset fits: streams take no plain path to a single file."""
    return f"{raw_path(w.source_dir, name)[:-1]}[t]"


# Tables kept by streams; builds don't write them, checks do.
STREAMS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "crime_stream_ingest": _streamed(lambda w, out: run_crime_ingest(
        w.spark, _raw_dir(w, "crime_reports"), w.polygons(), f"{out}/crime", f"{out}/_checkpoint", w.config)),
    "crime_stream_hourly_counts": _streamed(_hourly),
    "inspections_latest_stream": _streamed(lambda w, out: run_latest_stream(
        w.spark, _raw_dir(w, "food_inspections"), f"{out}/latest", f"{out}/_checkpoint")),
}

# Key columns of every keyed table; each gets one not-null check per column
# and one uniqueness check of the whole key.
KEYS: dict[str, tuple[str, ...]] = {
    "neighborhood_polygons": ("ordinal",),
    "crime_ingest": ("objectid",),
    "service_requests_harmonize": ("request_type", "request_id"),
    "permits_ingest": ("objectid",),
    "inspections_ingest": ("inspection_id",),
    "air_quality_ingest": ("state_code", "county_code", "site_num", "obs_date", "parameter_name"),
    "weather_ingest": ("station", "obs_date"),
    "street_trees_ingest": ("objectid",),
    "rentals_ingest": ("application_number", "ivr_number"),
    "transit_routes_ingest": ("feed_id", "route_id"),
    "transit_stops_ingest": ("feed_id", "stop_id"),
    "transit_trips_ingest": ("feed_id", "trip_id"),
    "transit_calendar_ingest": ("feed_id", "service_id"),
    "crime_by_hour_weekday": ("reported_weekday", "reported_hour"),
    "crime_by_type": ("crime_against", "offense_group"),
    "crime_choropleth": ("ordinal",),
    "crime_monthly": ("month", "crime_against"),
    "crime_report": ("section", "label"),
    "crime_by_neighborhood_month": ("hood_name", "month", "crime_against"),
    "top_offenses_by_neighborhood": ("hood_name", "rank"),
    "crime_weekly_tiles": ("tile_start",),
    "choropleth_shades": ("ordinal",),
    "graffiti_resolution": ("resolution",),
    "service_requests_choropleth": ("request_type", "ordinal"),
    "service_requests_monthly": ("month", "request_type"),
    "service_requests_summary": ("request_type",),
    "unmapped_request_counts": ("request_type",),
    "undated_request_counts": ("request_type",),
    "pothole_created_utc_dates": ("objectid",),
    "permits_by_type": ("work_class",),
    "permits_choropleth": ("ordinal",),
    "permits_monthly": ("issue_month",),
    "top_work_classes": ("rank",),
    "permit_valuation_running_total": ("year",),
    "inspections_monthly": ("month",),
    "inspections_latest_per_permit": ("permit_id",),
    "inspections_score_bands": ("score_band",),
    "approx_score_percentiles": ("month",),
    "air_quality_bad_days": ("year", "pollutant"),
    "air_quality_by_site": ("county", "site_name", "pollutant"),
    "air_quality_monthly": ("month", "pollutant"),
    "air_quality_report": ("pollutant",),
    "weather_annual": ("station", "year"),
    "weather_monthly_climatology": ("station", "month_num"),
    "weather_wettest_days": ("station", "rank"),
    "weather_report": ("station",),
    "river_monthly": ("site_no", "month"),
    "river_seasonal": ("site_no", "month_num"),
    "river_report": ("site_no",),
    "transit_route_frequency": ("feed_id", "route_id"),
    "busiest_routes": ("feed_id", "day_type", "rank"),
    "transit_by_mode": ("feed_id", "mode"),
    "transit_summary": ("feed_id",),
    "trees_by_species": ("common_name", "genus"),
    "trees_choropleth": ("ordinal",),
    "approx_species_per_neighborhood": ("hood_name",),
    "rentals_map": ("application_number", "ivr_number"),
    "rentals_report": ("section", "label"),
    "neighborhood_centroids": ("ordinal",),
    "map_centers": ("layer",),
    "neighborhood_profile": ("neighborhood",),
    "mart_page": ("issue_month",),
    "build_provenance": ("table_name",),
    "crime_stream_ingest": ("objectid",),
    "crime_stream_hourly_counts": ("hood_name", "window_start"),
    "inspections_latest_stream": ("permit_id",),
    "mart_rows": ("position",),
    "data_checks": ("query", "check_name"),
    "check_summary": ("check_type",),
}

# Key columns where NULL is a documented group of its own (an unknown
# category, a row outside every polygon, the unlabelled total row).  Their
# not-null checks are reported but do not fail the build.
NULL_GROUP_KEYS = {
    ("crime_by_type", "crime_against"), ("crime_monthly", "crime_against"), ("crime_report", "label"),
    ("crime_by_neighborhood_month", "hood_name"), ("crime_by_neighborhood_month", "crime_against"),
    ("trees_by_species", "genus"), ("rentals_report", "label"),
    ("crime_stream_hourly_counts", "hood_name"),
}

ACCEPTED_VALUES = {
    ("service_requests_harmonize", "status"): ("Open", "Closed"),
    ("air_quality_bad_days", "pollutant"): ("Ozone", "PM2.5"),
    ("service_requests_summary", "request_type"): ("Graffiti", "Pothole"),
}

CHECK_SCHEMA = "query string, check_name string, failures long, status string"


class CheckFailedError(RuntimeError):
    """At least one declared data check failed."""


def checks_for(name: str, df: DataFrame) -> DataFrame:
    """Check rows of one table: not-null per key column, key uniqueness, accepted values."""
    keys = KEYS.get(name, ())
    parts = []
    if keys:
        nulls = df.agg(*[F.count_if(F.col(k).isNull()).cast("long").alias(k) for k in keys])
        parts.append(nulls.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null:{k}").alias("check_name"), F.col(k).alias("failures")) for k in keys
        ])).alias("c")).select(F.lit(name).alias("query"), "c.check_name", "c.failures"))
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        repeated = (df.filter(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > 1).agg(F.count(F.lit(1)).cast("long").alias("failures")))
        parts.append(repeated.select(F.lit(name).alias("query"), F.lit("unique").alias("check_name"), "failures"))
    for (table, column), values in ACCEPTED_VALUES.items():
        if table == name:
            bad = df.agg(F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(*values))
                         .cast("long").alias("failures"))
            parts.append(bad.select(F.lit(name).alias("query"), F.lit(f"accepted_values:{column}").alias("check_name"),
                                    "failures"))
    if not parts:
        return df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    out = reduce(DataFrame.unionByName, parts)
    return out.select("query", "check_name", "failures",
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def run_checks(w: Warehouse, names=None, workers: int = 8) -> DataFrame:
    """Check results over the tables of a build, the streamed ones and the results themselves.

    Each table's checks are one small job over its written files; the jobs
    run a few at a time and return a handful of rows each.
    """
    names = [n for n in (names or [*BUILDERS, *STREAMS, "mart_rows", "build_provenance"])
             if n in KEYS or any(t == n for t, _ in ACCEPTED_VALUES)]
    others = {"build_provenance": lambda: w.provenance() if w.snapshots else count_feeds(w),
              "mart_rows": lambda: rows_of_mart(w.table("crime_by_neighborhood_month"), KEYS["crime_by_neighborhood_month"])}
    if w.snapshots:
        w.land()

    def check(name: str):
        df = w.table(name) if name in BUILDERS else STREAMS[name](w) if name in STREAMS else others[name]()
        return [tuple(r) for r in checks_for(name, df).collect()]

    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows = [r for part in pool.map(check, names) for r in part]
    # The results have keys as well: these checks are part of what they check
    own = [tuple(r) for r in checks_for("data_checks", w.spark.createDataFrame(rows, CHECK_SCHEMA)).collect()]
    results = w.spark.createDataFrame(rows + own, CHECK_SCHEMA)
    return results.unionByName(checks_for("check_summary", summarize_checks(results)))


def summarize_checks(results: DataFrame) -> DataFrame:
    kind = F.split(F.col("check_name"), ":").getItem(0)
    typed = results.select(kind.alias("check_type"), "status")
    both = typed.unionByName(typed.select(F.lit("all").alias("check_type"), "status"))
    return both.groupBy("check_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "pass").cast("long").alias("passed"),
        F.count_if(F.col("status").isin("fail", "error")).cast("long").alias("failed"),
    )


def blocking_failures(results: DataFrame) -> list:
    """Failed checks that stop a build (NULL-group keys are reported only)."""
    failed = results.filter(F.col("status") != "pass").collect()
    return [r for r in failed
            if not (r["check_name"].startswith("not_null:")
                    and (r["query"], r["check_name"].split(":", 1)[1]) in NULL_GROUP_KEYS)]


# ---- jobs over a source folder ---------------------------------------------

def count_feeds(w: Warehouse) -> DataFrame:
    """Provenance of feeds read where they landed: a count each, and an empty one fails."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = dict(zip(RAW_TABLES, pool.map(lambda name: w.raw(name).count(), RAW_TABLES)))
    if empty := [name for name, n in counts.items() if not n]:
        raise EmptyTableError(f"empty raw tables: {', '.join(empty)}")
    return w.spark.createDataFrame([(name, n, w.config.as_of_utc, False, None) for name, n in counts.items()], PROVENANCE_SCHEMA)


def build_provenance(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count every landed raw table (an empty one fails) and write the provenance table."""
    path = run_dir(spark, "build_metadata")
    write_table(count_feeds(Warehouse(spark, source_dir, config, snapshots=False)), path)
    return spark.read.parquet(path)


def data_checks(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                fail_build: bool = True) -> DataFrame:
    """Run every declared check on a fresh build's tables and write the results.

    Raises when a blocking check fails (after the results are written).
    """
    w = Warehouse(spark, source_dir, config, snapshots=False)
    path = run_dir(spark, "check_results")
    write_table(run_checks(w), path)
    results = spark.read.parquet(path)
    if fail_build:
        blocking = blocking_failures(results)
        if blocking:
            raise CheckFailedError(f"{len(blocking)} data checks failed: "
                                   f"{[(r['query'], r['check_name'], r['failures']) for r in blocking[:20]]}")
    return results


def check_summary(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return summarize_checks(data_checks(spark, source_dir, config, fail_build=False))


def snapshot_fallback(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                      loaders: dict[str, Callable[[], DataFrame]] | None = None,
                      snapshot_root: str | None = None) -> DataFrame:
    """Load the crime, request and transit sets live or from snapshots; report how each was served."""
    w = Warehouse(spark, source_dir, config, loaders=loaders or {}, snapshot_root=snapshot_root)
    landed = w.land({k: FEED_SETS[k] for k in ("crime", "service_requests", "transit")})
    rows = [(n, int(l.row_count), config.as_of_utc, bool(l.from_snapshot), l.snapshot_as_of)
            for n, l in landed.items()]
    return spark.createDataFrame(rows, PROVENANCE_SCHEMA)


def provenance_banner(provenance: DataFrame) -> DataFrame:
    """One row for the page footer: the latest build time, the number of sources and their rows."""
    return provenance.agg(F.max("built_at").alias("built_at"), F.count(F.lit(1)).alias("sources"),
                          F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("total_rows"))


def stale_topics_of(provenance: DataFrame, topic_tables: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Topics served from a snapshot, with the oldest known snapshot date of their tables.

    The date is NULL when no snapshot date of the topic's tables is known.
    """
    topics = provenance.sparkSession.createDataFrame(
        [(t, m) for t, members in (topic_tables or FEED_SETS).items() for m in members],
        "topic string, table_name string")
    stale = provenance.filter(F.col("from_snapshot")).join(F.broadcast(topics), "table_name")
    return stale.groupBy("topic").agg(F.min("snapshot_as_of").alias("oldest_snapshot_as_of"),
                                      F.count(F.lit(1)).alias("stale_tables"))


def stale_topics(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                 loaders: dict[str, Callable[[], DataFrame]] | None = None,
                 snapshot_root: str | None = None) -> DataFrame:
    return stale_topics_of(snapshot_fallback(spark, source_dir, config, loaders, snapshot_root))


# Source catalog in display order: table, title, topic, grain, coverage.
SOURCE_CATALOG = [
    ("neighborhoods", "Neighborhood boundaries", "neighborhoods", "one polygon feature", "current"),
    ("crime_reports", "Reported offenses", "crime", "one report", "trailing 12 months"),
    ("graffiti_reports", "Graffiti service requests", "service_requests", "one request", "trailing 12 months"),
    ("pothole_reports", "Pothole service requests", "service_requests", "one request", "trailing 12 months"),
    ("building_permits", "Building permits", "permits", "one permit", "2015 onward"),
    ("food_inspections", "Food and facility inspections", "inspections", "one inspection", "trailing 6 months"),
    ("air_samples", "Daily air monitor summaries", "air_quality", "site, day, parameter, instrument",
     "2019 onward"),
    ("weather_daily", "Daily station weather", "weather", "station and day", "full record"),
    ("street_trees", "Street tree inventory", "trees", "one tree", "current"),
    ("rental_permits", "Short-term rental permits", "rentals", "one permit", "current"),
    ("transit_feed_lines", "Transit schedule archives", "transit", "one archive line", "current service"),
    ("gauge_payloads", "River gauge daily values", "river", "site and year", "1972 onward"),
]
CATALOG_SCHEMA = "position int, table_name string, title string, topic string, grain string, coverage string"


class CatalogError(RuntimeError):
    """A loaded table has no catalog entry."""


def catalog_with_counts(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Catalog rows in order with loaded row counts; a loaded table missing from it fails."""
    missing = counts.join(catalog, "table_name", "left_anti").select("table_name").collect()
    if missing:
        raise CatalogError(f"loaded tables missing from the source catalog: {[r[0] for r in missing]}")
    return (catalog.join(counts, "table_name", "left").orderBy("position")
            .select("position", "table_name", "title", "topic", "grain", "coverage", "row_count"))


def source_catalog(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                   loaded=("neighborhoods", "crime_reports", "air_samples")) -> DataFrame:
    catalog = spark.createDataFrame([(i, *row) for i, row in enumerate(SOURCE_CATALOG)], CATALOG_SCHEMA)
    counts = reduce(DataFrame.unionByName, [
        read_raw(spark, source_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count") for t in loaded])
    return catalog_with_counts(catalog, counts)


def warehouse_rebuild(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                      root: str | None = None, loaders: dict[str, Callable[[], DataFrame]] | None = None) -> DataFrame:
    """Rebuild every table of the warehouse and switch the current set to it.

    Returns the new manifest: one row per written table with its kind,
    row count and path.  The previous set stays on disk until the switch,
    so readers of the manifest never see a half-built set.
    """
    w = Warehouse(spark, source_dir, config, root=root, loaders=loaders or {})
    w.land()
    w.build()
    checks_path = f"{w.root}/{w.build_id}/data_checks"
    write_table(run_checks(w), checks_path)
    results = spark.read.parquet(checks_path)
    blocking = blocking_failures(results)
    if blocking:
        raise CheckFailedError(f"{len(blocking)} data checks failed; the previous set stays current")
    write_table(summarize_checks(results), f"{w.root}/{w.build_id}/check_summary")
    write_table(w.provenance(), f"{w.root}/{w.build_id}/build_metadata")
    extra = {"data_checks": "checks", "check_summary": "checks", "build_metadata": "provenance"}
    entries = [(n, w._kinds[n], w._paths[n]) for n in w._tables] + \
              [(n, k, f"{w.root}/{w.build_id}/{n}") for n, k in extra.items()]
    counted = reduce(DataFrame.unionByName, [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"),
                                                                                "row_count")
        for n, _, p in entries])
    counts = {r["table_name"]: r["row_count"] for r in counted.collect()}
    committed = time.time_ns()
    manifest = spark.createDataFrame(
        [(w.build_id, n, k, int(counts[n]), p, config.as_of_utc, committed) for n, k, p in entries],
        MANIFEST_SCHEMA)
    append_rows(manifest, f"{w.root}/_builds")
    return current_build(spark, w.root)


MANIFEST_SCHEMA = ("build_id string, table_name string, kind string, row_count long, path string, "
                   "built_at timestamp, committed_ns long")


def current_build(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of the newest committed build under ``root``.

    Builds are appended to one manifest log, one file per build, so the
    switch to a new set is a single file commit and older sets stay readable.
    """
    log_df = read_appended(spark, f"{root.rstrip('/')}/_builds", MANIFEST_SCHEMA)
    newest = log_df.agg(F.max("committed_ns").alias("committed_ns"))
    return log_df.join(newest, "committed_ns").select(
        "build_id", "table_name", "kind", "row_count", "path", "built_at")


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current build, by name."""
    row = current_build(spark, root).filter(F.col("table_name") == name).first()
    if row is None:
        raise KeyError(f"{name} is not in the current build under {root}")
    return spark.read.parquet(row["path"])
