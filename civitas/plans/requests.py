"""Service requests: graffiti and pothole feeds harmonized into one table.

Both feeds are mapped to one schema, stacked by name, put on the city
clock and tagged with a neighborhood.  Unknown statuses or graffiti
outcomes, NULL ids, empty feeds and repeated keys fail the job loudly,
listing a sample of the offending values.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.text import contains_ci, first_match, starts_ci, utrim
from civitas.functions.timefn import epoch_ms_to_local, epoch_ms_to_utc_date, month_start, ntz_literal
from civitas.operators.regions import dense_region_counts
from civitas.operators.repeats import earlier_nearby
from civitas.operators.spatial import tag_points
from civitas.plans.neighborhoods import polygons
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read

log = logging.getLogger(__name__)

# Lower-cased, trimmed feed statuses and the status each maps to.
STATUS_MAP = {
    "closed": "Closed", "solved": "Closed",
    "open": "Open", "new": "Open", "pending": "Open", "in progress": "Open",
}

FEED_TYPES = ("Graffiti", "Pothole")


class DataQualityError(RuntimeError):
    """Landed data that the pipeline refuses to publish."""


def canonical_id(c: Column) -> Column:
    """Id as text; a whole float loses its '.0' (101.0 gives '101')."""
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e15))
    return F.when(whole, c.cast("long").cast("string")).otherwise(c.cast("string"))


def map_status(raw_status: Column) -> Column:
    key = F.lower(utrim(raw_status))
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in STATUS_MAP.items() for x in kv]), key)


def graffiti_resolution(detail: Column) -> Column:
    """Outcome label of a graffiti request's free text; NULL when no rule matches."""
    return first_match([
        (F.coalesce(utrim(detail), F.lit("")) == "", "Not recorded"),
        (contains_ci(detail, "cleaned by contractor"), "Cleaned by contractor"),
        (contains_ci(detail, "cleaned by pbot"), "Cleaned by PBOT"),
        (contains_ci(detail, "cleaned by property owner"), "Cleaned by property owner"),
        (contains_ci(detail, "referred"), "Referred to another agency"),
        (starts_ci(detail, "open") | starts_ci(detail, "pending"), "Open / pending"),
        (contains_ci(detail, "solved"), "Solved (other)"),
    ])


def harmonize_feeds(graffiti: DataFrame, potholes: DataFrame) -> DataFrame:
    """Both feeds in one schema, before any filter; ``created_ms`` is the raw time."""
    g = graffiti.select(
        F.lit("Graffiti").alias("request_type"),
        canonical_id(F.col("Id").cast("double")).alias("request_id"),
        F.col("Status").alias("raw_status"),
        F.col("CreatedAt").cast("long").alias("created_ms"),
        F.col("Graffiti_Status").alias("resolution_detail"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )
    p = potholes.select(
        F.lit("Pothole").alias("request_type"),
        F.col("ITEM_ID").cast("long").cast("string").alias("request_id"),
        F.col("ITEM_STATUS").alias("raw_status"),
        F.col("ITEM_DATE_CREATED").cast("long").alias("created_ms"),
        F.lit(None).cast("string").alias("resolution_detail"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )
    stacked = g.unionByName(p)
    return stacked.select(
        "request_type", "request_id", map_status(F.col("raw_status")).alias("status"), "raw_status",
        F.when(F.col("request_type") == "Graffiti", graffiti_resolution(F.col("resolution_detail")))
        .alias("resolution"),
        "resolution_detail", "created_ms", "longitude", "latitude",
    )


def undated_counts(graffiti: DataFrame, potholes: DataFrame) -> DataFrame:
    """Per feed: rows with no creation time, and all rows, as landed."""
    g = graffiti.select(F.lit("Graffiti").alias("request_type"), F.col("CreatedAt").alias("t"))
    p = potholes.select(F.lit("Pothole").alias("request_type"), F.col("ITEM_DATE_CREATED").alias("t"))
    return (g.unionByName(p).groupBy("request_type")
            .agg(F.count_if(F.col("t").isNull()).cast("long").alias("undated_rows"),
                 F.count(F.lit(1)).cast("long").alias("total_rows")))


def feed_counts(types: tuple[str, ...] = FEED_TYPES) -> list[Column]:
    """Aggregates over harmonized rows that tell what is wrong with each feed."""
    kinds = {
        "rows": F.lit(True),
        "null_ids": F.col("request_id").isNull(),
        "bad_status": F.col("status").isNull(),
        "bad_outcome": (F.col("request_type") == "Graffiti") & F.col("resolution").isNull(),
        "undated": F.col("created_ms").isNull(),
    }
    return [F.count_if((F.col("request_type") == t) & wrong).alias(f"{t} {kind}") for t in types for kind, wrong in kinds.items()]


def validate_feeds(harmonized: DataFrame, types: tuple[str, ...] = FEED_TYPES, counts: dict[str, int] | None = None) -> None:
    """Fail on an empty feed, a NULL id, an unmapped status or outcome, listing every such value; log undated rows.

    With ``counts``, the values of ``feed_counts`` from an earlier pass, clean feeds aren't read again.
    """
    counts = counts or harmonized.agg(*feed_counts(types)).first().asDict()
    stats = {t: {name[len(t) + 1:]: n for name, n in counts.items() if name.startswith(f"{t} ")} for t in types}
    for t in types:
        if not stats[t]["rows"]:
            raise DataQualityError(f"{t} feed is empty")
    problems = []
    for t, r in stats.items():
        log.info("%s of %s %s rows have no date and will be dropped", r["undated"], r["rows"], t)
        if r["null_ids"]:
            problems.append(f"{t} feed has {r['null_ids']} rows with a NULL id")
        for count, unmapped, raw, what in (("bad_status", "status", "raw_status", "statuses"),
                                           ("bad_outcome", "resolution", "resolution_detail", "outcomes")):
            if r[count]:
                values = (harmonized.filter((F.col("request_type") == t) & F.col(unmapped).isNull())
                          .select(raw).distinct().orderBy(raw).collect())
                problems.append(f"{t} feed has unmapped {what}: {[v[0] for v in values]!r}")
    if problems:
        raise DataQualityError("; ".join(problems))


def validate_unique(df: DataFrame, keys: list[str]) -> None:
    dupes = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
             .limit(10).collect())
    if dupes:
        raise DataQualityError(f"repeated keys {keys}: {[tuple(r[k] for k in keys) for r in dupes]!r}")


def dated_requests(harmonized: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dated, non-future requests on the city clock (not yet tagged)."""
    created_at = epoch_ms_to_local(F.col("created_ms"), config.zone)
    dated = (harmonized.withColumn("created_at", created_at)
             .filter(F.col("created_at").isNotNull() & (F.col("created_at") <= ntz_literal(config.as_of_local))))
    return dated.select(
        "request_type", "request_id", "status", "raw_status", "resolution", "resolution_detail",
        "created_at", F.to_date("created_at").alias("created_date"), "longitude", "latitude")


def stage_requests(harmonized: DataFrame, polys: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dated, non-future requests on the city clock, tagged with a neighborhood."""
    return tag_points(dated_requests(harmonized, config), polys, config=config)


def checked_while_written(harmonized: DataFrame, polys: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> tuple[DataFrame, Callable[[DataFrame], None]]:
    """The staged requests, and a check to call with the table once they are written.

    The counts for the check are gathered by the pass that writes the table, so
    the feeds are read once.  Publish the table only if the check raises nothing.
    """
    seen = Observation()
    staged = stage_requests(harmonized.observe(seen, *feed_counts()), polys, config)

    def check(written: DataFrame) -> None:
        validate_feeds(harmonized, counts=seen.get)
        validate_unique(written, ["request_type", "request_id"])

    return staged, check


def requests_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                   validate: bool = True, tagged: bool = True) -> DataFrame:
    """Staged request table of a source folder; checks the feeds first when ``validate``.

    Untagged rows skip the spatial join for marts that never read ``hood_name``.
    """
    harmonized = harmonize_feeds(read_raw(spark, source_dir, "graffiti_reports"),
                                 read_raw(spark, source_dir, "pothole_reports"))
    if validate:
        validate_feeds(harmonized)
    dated = dated_requests(harmonized, config)
    if validate:
        validate_unique(dated, ["request_type", "request_id"])
    return tag_points(dated, polygons(spark, source_dir), config=config) if tagged else dated


def service_requests_harmonize(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                               write: bool = True) -> DataFrame:
    if not write:
        return requests_frame(spark, source_dir, config)
    harmonized = harmonize_feeds(read_raw(spark, source_dir, "graffiti_reports"), read_raw(spark, source_dir, "pothole_reports"))
    staged, check = checked_while_written(harmonized, polygons(spark, source_dir), config)
    written = write_and_read(staged, run_dir(spark, "stg_service_requests"))
    check(written)
    return written


# ---- marts -----------------------------------------------------------------

def count_resolutions(requests: DataFrame) -> DataFrame:
    return (requests.filter(F.col("request_type") == "Graffiti").groupBy("resolution")
            .agg(F.count(F.lit(1)).alias("request_count")))


def count_monthly(requests: DataFrame) -> DataFrame:
    return (requests.groupBy(month_start(F.col("created_date")).alias("month"), "request_type")
            .agg(F.count(F.lit(1)).alias("request_count")))


def count_by_neighborhood_month(requests: DataFrame) -> DataFrame:
    """Requests per neighborhood name, month and type; outside every polygon is its own group."""
    return (requests.groupBy("hood_name", month_start(F.col("created_date")).alias("month"), "request_type")
            .agg(F.count(F.lit(1)).alias("request_count")))


def summarize(requests: DataFrame) -> DataFrame:
    return requests.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") == "Open").cast("long").alias("open_requests"),
        F.count_if(F.col("status") == "Closed").cast("long").alias("closed_requests"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
    )


def unmapped(requests: DataFrame) -> DataFrame:
    """Requests inside some polygon versus outside all, per type."""
    return requests.groupBy("request_type").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count("hood_name").alias("mapped_requests"),
        F.count_if(F.col("hood_name").isNull()).cast("long").alias("unmapped_requests"),
    )


# ---- jobs over a source folder ---------------------------------------------

def graffiti_resolution_counts(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return count_resolutions(requests_frame(spark, source_dir, config, tagged=False))


def service_requests_monthly(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return count_monthly(requests_frame(spark, source_dir, config, tagged=False))


def service_requests_summary(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return summarize(requests_frame(spark, source_dir, config, tagged=False))


def service_requests_choropleth(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                                write: bool = True) -> DataFrame:
    df = dense_region_counts(requests_frame(spark, source_dir, config), polygons(spark, source_dir),
                             "request_type")
    if write:
        df = write_and_read(df, run_dir(spark, "mart_service_requests_choropleth"))
    return df


def unmapped_request_counts(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return unmapped(requests_frame(spark, source_dir, config))


def undated_request_counts(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return undated_counts(read_raw(spark, source_dir, "graffiti_reports"),
                          read_raw(spark, source_dir, "pothole_reports"))


def pothole_created_utc_dates(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """UTC calendar date of each pothole's creation time; years before the sentinel limit are no date."""
    raw = read_raw(spark, source_dir, "pothole_reports")
    return raw.select(
        F.col("OBJECTID").cast("long").alias("objectid"),
        epoch_ms_to_utc_date(F.col("ITEM_DATE_CREATED").cast("long"), config.min_epoch_year).alias("created_utc_date"),
    )


def service_requests_by_neighborhood_month(spark: SparkSession, source_dir: str,
                                           config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return count_by_neighborhood_month(requests_frame(spark, source_dir, config))


def repeat_service_requests(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                            metres: float = 50.0, days: int = 30) -> DataFrame:
    """For every request, how many of its type were reported nearby shortly before, and the first of them.

    A request without a position, or at (0, 0), has NULL in both and is repeated by none.
    """
    requests = requests_frame(spark, source_dir, config, tagged=False)
    at = F.col("created_at")
    second = F.unix_date(F.to_date(at)).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at).cast("long")  # on the city clock
    lon, lat = F.col("longitude"), F.col("latitude")
    located = F.coalesce(~F.isnan(lon) & ~F.isnan(lat) & ((lon != 0) | (lat != 0)), F.lit(False)) & lon.isNotNull() & lat.isNotNull()
    reports = requests.filter(located).select(F.col("request_type").alias("kind"), F.col("request_id").alias("id"), second.alias("second"), "longitude", "latitude")
    found = earlier_nearby(reports, metres, days * 86400).toDF("request_type", "request_id", "earlier_requests", "first_request_id")
    unplaced = requests.filter(~located).select("request_type", "request_id", F.lit(None).cast("long").alias("earlier_requests"),
                                                F.lit(None).cast("string").alias("first_request_id"))
    return found.unionByName(unplaced)
