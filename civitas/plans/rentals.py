"""Short-term rental permits: paged report de-duplicated, positions in longitude/latitude."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.geometry import mercator_to_lat, mercator_to_lon, within_box
from civitas.functions.numeric import percent
from civitas.functions.text import first_match, starts_ci
from civitas.operators.dedupe import first_per_key
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read


def permit_type_label(c):
    return first_match([(starts_ci(c, "type a"), "Type A"), (starts_ci(c, "type b"), "Type B"),
                        (c.isNull(), "Other")], c)


def issued_date(text):
    """Year, month and day joined by '-' or by '/' as a date, else NULL."""
    dashed = text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    slashed = text.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$")
    return (F.when(dashed, F.try_to_date(text, "yyyy-M-d"))
            .when(slashed, F.try_to_date(text, "yyyy/M/d")))


def stage_rentals(raw: DataFrame) -> DataFrame:
    first = first_per_key(raw, ["application_number", "ivr_number"], ["page_no", "row_no"])
    x, y = F.col("web_merc_x").cast("double"), F.col("web_merc_y").cast("double")
    located = x.isNotNull() & y.isNotNull()
    return first.select(
        "application_number", "ivr_number", "address",
        permit_type_label(F.col("permit_type")).alias("permit_type"),
        "permit_status",
        issued_date(F.col("issued_date")).alias("issued_date"),
        F.when(located, mercator_to_lon(x)).alias("longitude"),
        F.when(located, mercator_to_lat(y)).alias("latitude"),
    )


def rentals_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return stage_rentals(read_raw(spark, source_dir, "rental_permits"))


def rentals_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                   write: bool = True) -> DataFrame:
    df = rentals_frame(spark, source_dir, config)
    if write:
        df = write_and_read(df, run_dir(spark, "stg_short_term_rentals"))
    return df


def map_ready(rentals: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return rentals.select(
        "application_number", "ivr_number", "address",
        F.coalesce("permit_type", F.lit("Unknown")).alias("permit_type"),
        F.coalesce("permit_status", F.lit("Unknown")).alias("permit_status"),
        "issued_date", "longitude", "latitude",
        within_box(F.col("longitude"), F.col("latitude"), config.lon_bounds, config.lat_bounds)
        .alias("has_valid_point"),
    )


def headline(rows: DataFrame) -> DataFrame:
    """Total, active, and counts by type and status, each with its share of the total."""
    sections = [
        rows.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("total").alias("section"), F.lit(None).cast("string").alias("label"), "n"),
        rows.agg(F.count_if(F.col("permit_status") == "Active").cast("long").alias("n")).select(
            F.lit("active").alias("section"), F.lit("Active").alias("label"), "n"),
        rows.groupBy(F.col("permit_type").alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("type").alias("section"), "label", "n"),
        rows.groupBy(F.col("permit_status").alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("status").alias("section"), "label", "n"),
    ]
    stacked = reduce(DataFrame.unionByName, sections)
    total = F.sum(F.when(F.col("section") == "total", F.col("n"))).over(Window.partitionBy())
    return stacked.select("section", "label", F.col("n").cast("long"), percent(F.col("n"), total, 0).alias("share_pct"))


def rentals_map(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return map_ready(rentals_frame(spark, source_dir, config), config)


def rentals_report(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return headline(map_ready(rentals_frame(spark, source_dir, config), config))
