"""Crime reports: staging, tagging and the crime page marts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.timefn import (add_months_clamped, epoch_ms_to_local, full_weekday, month_start,
                                      ntz_literal)
from civitas.operators.aggregate import top_k
from civitas.operators.regions import region_counts
from civitas.operators.spatial import tag_points
from civitas.plans.neighborhoods import polygons
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read


def clean_crime(raw: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed offense rows on the city clock, without undated or future reports.

    Copies of one OBJECTID are identical, so one survives per id.  They are
    combined before the shuffle: a hot id sends one row per map task, not all
    of its copies.
    """
    reported_at = epoch_ms_to_local(F.col("REPORTED_DATETIME"), config.zone)
    return (
        raw.select(
            F.col("OBJECTID").cast("long").alias("objectid"),
            reported_at.alias("reported_at"),
            F.col("CategoryName").alias("crime_against"),
            F.col("OffenseGroupDescription").alias("offense_group"),
            F.col("CrimeType").alias("crime_type"),
            F.col("longitude").cast("double").alias("longitude"),
            F.col("latitude").cast("double").alias("latitude"),
        )
        .filter(F.col("reported_at").isNotNull() & (F.col("reported_at") <= ntz_literal(config.as_of_local)))
        .dropDuplicates(["objectid"])
    )


def finish_crime(rows: DataFrame) -> DataFrame:
    """Add the calendar parts of ``reported_at`` and fix the column order."""
    hood = ["hood_name"] if "hood_name" in rows.columns else []
    return rows.select(
        "objectid", "reported_at",
        F.to_date("reported_at").alias("reported_date"),
        F.hour("reported_at").cast("int").alias("reported_hour"),
        full_weekday(F.col("reported_at")).alias("reported_weekday"),
        "crime_against", "offense_group", "crime_type", "longitude", "latitude", *hood,
    )


def stage_crime(raw: DataFrame, polys: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return finish_crime(tag_points(clean_crime(raw, config), polys, config=config))


def crime_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                tagged: bool = True) -> DataFrame:
    """Lazy staged crime table of a source folder.

    Marts that never read ``hood_name`` take the untagged rows and skip the
    spatial join altogether.
    """
    raw = read_raw(spark, source_dir, "crime_reports")
    if not tagged:
        return finish_crime(clean_crime(raw, config))
    return stage_crime(raw, polygons(spark, source_dir), config)


def crime_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                 write: bool = True) -> DataFrame:
    """Stage crime reports and write the staged table."""
    df = crime_frame(spark, source_dir, config)
    if write:
        df = write_and_read(df, run_dir(spark, "stg_crime"))
    return df


# ---- marts -----------------------------------------------------------------

def count_by_hour_weekday(crime: DataFrame) -> DataFrame:
    return (crime.groupBy("reported_weekday", "reported_hour")
            .agg(F.count(F.lit(1)).alias("offense_count")))


def count_by_type(crime: DataFrame) -> DataFrame:
    return (crime.groupBy("crime_against", F.coalesce("offense_group", F.lit("Unknown")).alias("offense_group"))
            .agg(F.count(F.lit(1)).alias("offense_count")))


def count_monthly(crime: DataFrame) -> DataFrame:
    return (crime.groupBy(month_start(F.col("reported_date")).alias("month"), "crime_against")
            .agg(F.count(F.lit(1)).alias("offense_count")))


def count_by_neighborhood_month(crime: DataFrame) -> DataFrame:
    return (crime.groupBy("hood_name", month_start(F.col("reported_date")).alias("month"), "crime_against")
            .agg(F.count(F.lit(1)).alias("offense_count")))


def top_offenses(crime: DataFrame, k: int = 5) -> DataFrame:
    """The k most common offense groups per neighborhood."""
    counts = (crime.filter(F.col("hood_name").isNotNull())
              .groupBy("hood_name", F.coalesce("offense_group", F.lit("Unknown")).alias("offense_group"))
              .agg(F.count(F.lit(1)).alias("offense_count")))
    ranked = top_k(counts, ["hood_name"], [F.desc("offense_count"), F.asc("offense_group")], k)
    return ranked.select("hood_name", "rank", "offense_group", "offense_count")


def crime_headlines(by_type: DataFrame, k: int = 15) -> DataFrame:
    """Total, totals per category and the k largest offense groups."""
    total = by_type.agg(F.sum("offense_count").alias("n")).select(
        F.lit("total").alias("section"), F.lit(None).cast("string").alias("label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.lit(None).cast("int").alias("rank"))
    category = by_type.groupBy(F.col("crime_against").alias("label")).agg(F.sum("offense_count").alias("n")).select(
        F.lit("category").alias("section"), "label", F.col("n").cast("long"), F.lit(None).cast("int").alias("rank"))
    groups = by_type.groupBy(F.col("offense_group").alias("label")).agg(F.sum("offense_count").cast("long").alias("n"))
    top = top_k(groups, [], [F.desc("n"), F.asc("label")], k).select(
        F.lit("top_group").alias("section"), "label", "n", "rank")
    return total.unionByName(category).unionByName(top)


def weekly_tiles(crime: DataFrame, end: dt.date, months: int, days: int) -> DataFrame:
    """Offense counts over contiguous ``days``-long tiles of the trailing months."""
    start = add_months_clamped(end, -months)
    n_tiles = math.ceil(((end - start).days + 1) / days)
    spark = crime.sparkSession
    start_lit, end_lit = F.lit(start), F.lit(end)
    tiles = spark.range(n_tiles).select(
        F.col("id").cast("int").alias("k"),
        F.date_add(start_lit, (F.col("id") * days).cast("int")).alias("tile_start"))
    tiles = tiles.withColumn("tile_end", F.least(F.date_add("tile_start", days - 1), end_lit))
    counts = (crime.filter(F.col("reported_date").between(start_lit, end_lit))
              .groupBy(F.floor(F.datediff("reported_date", start_lit) / days).cast("int").alias("k"))
              .agg(F.count(F.lit(1)).alias("offense_count")))
    return (tiles.join(counts, "k", "left")
            .select("tile_start", "tile_end", F.coalesce("offense_count", F.lit(0)).cast("long").alias("offense_count")))


def shades(choropleth: DataFrame) -> DataFrame:
    """Shade sqrt(max(n, 0) / max(peak, 1)) per polygon; the peak is over all polygons."""
    peak = F.max("n").over(Window.partitionBy())
    return choropleth.select(
        "ordinal", "neighborhood", "n",
        F.sqrt(F.greatest(F.col("n"), F.lit(0)).cast("double") / F.greatest(peak, F.lit(1)).cast("double")).alias("shade"))


# ---- jobs over a source folder ---------------------------------------------

def crime_by_hour_weekday(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return count_by_hour_weekday(crime_frame(spark, source_dir, config, tagged=False))


def crime_by_type(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return count_by_type(crime_frame(spark, source_dir, config, tagged=False))


def crime_monthly(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return count_monthly(crime_frame(spark, source_dir, config, tagged=False))


def crime_by_neighborhood_month(spark: SparkSession, source_dir: str,
                                config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return count_by_neighborhood_month(crime_frame(spark, source_dir, config))


def top_offenses_by_neighborhood(spark: SparkSession, source_dir: str,
                                 config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return top_offenses(crime_frame(spark, source_dir, config))


def crime_report(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return crime_headlines(count_by_type(crime_frame(spark, source_dir, config, tagged=False)))


def crime_choropleth(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                     write: bool = True) -> DataFrame:
    df = region_counts(crime_frame(spark, source_dir, config), polygons(spark, source_dir))
    if write:
        df = write_and_read(df, run_dir(spark, "mart_crime_choropleth"))
    return df


def choropleth_shades(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return shades(crime_choropleth(spark, source_dir, config, write=False))


def crime_weekly_tiles(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return weekly_tiles(crime_frame(spark, source_dir, config, tagged=False), config.tile_end, config.tile_months,
                        config.tile_days)
