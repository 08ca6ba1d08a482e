"""River gauges: JSON responses parsed into daily discharge, and flow marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.numeric import round_half_away
from civitas.functions.timefn import full_month, month_start
from civitas.sources.gauge import parse_gauge_payloads, validate_series
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read


def river_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                validate: bool = True) -> DataFrame:
    raw = read_raw(spark, source_dir, "gauge_payloads")
    if validate:
        validate_series(raw)
    return parse_gauge_payloads(raw)


def river_gauge_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                       write: bool = True) -> DataFrame:
    df = river_frame(spark, source_dir, config)
    if write:
        df = write_and_read(df, run_dir(spark, "stg_willamette"))
    return df


def daily(river: DataFrame) -> DataFrame:
    return river.filter(F.col("discharge_cfs").isNotNull()).select("site_no", "obs_date", "discharge_cfs",
                                                                   "provisional")


def monthly(days: DataFrame) -> DataFrame:
    return (days.groupBy("site_no", month_start(F.col("obs_date")).alias("month"))
            .agg(round_half_away(F.avg("discharge_cfs"), 0).alias("avg_cfs"),
                 F.min("discharge_cfs").alias("min_cfs"), F.max("discharge_cfs").alias("max_cfs")))


def seasonal(days: DataFrame) -> DataFrame:
    return (days.groupBy("site_no", F.month("obs_date").cast("int").alias("month_num"))
            .agg(F.min("obs_date").alias("__day"), F.avg("discharge_cfs").alias("avg_cfs"))
            .select("site_no", "month_num", full_month(F.col("__day")).alias("month_name"), "avg_cfs"))


def headline(days: DataFrame) -> DataFrame:
    """Latest flow (largest on the latest date, provisional if any such entry is), extremes, span."""
    latest_key = F.struct(F.col("obs_date"), F.col("discharge_cfs"), F.col("provisional").cast("int").alias("provisional"))
    return (days.groupBy("site_no")
            .agg(F.max(latest_key).alias("__latest"),
                 F.max("discharge_cfs").alias("max_cfs"), F.min("discharge_cfs").alias("min_cfs"),
                 F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))
            .select("site_no",
                    F.col("__latest.obs_date").alias("latest_date"),
                    F.col("__latest.discharge_cfs").alias("latest_cfs"),
                    (F.col("__latest.provisional") == 1).alias("latest_provisional"),
                    "max_cfs", "min_cfs", "first_date", "last_date"))


def river_daily(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return daily(river_frame(spark, source_dir, config))


def river_monthly(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return monthly(daily(river_frame(spark, source_dir, config)))


def river_seasonal(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return seasonal(daily(river_frame(spark, source_dir, config)))


def river_report(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return headline(daily(river_frame(spark, source_dir, config)))
