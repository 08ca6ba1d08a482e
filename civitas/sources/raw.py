"""Reading landed raw tables.

Every raw feed lands as one Parquet dataset named after the feed inside a
source folder.  Reads are lazy: Catalyst prunes the columns and pushes the
filters of whatever plan is built on top down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw feeds of a city build, in load order.
RAW_TABLES = (
    "neighborhoods", "crime_reports", "graffiti_reports", "pothole_reports",
    "building_permits", "food_inspections", "air_samples", "weather_daily",
    "street_trees", "rental_permits", "transit_feed_lines", "gauge_payloads",
)


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed raw table."""
    return spark.read.parquet(raw_path(source_dir, name))
