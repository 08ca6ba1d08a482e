"""Weather: daily station observations in imperial units, and climate marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.numeric import round_half_away
from civitas.functions.timefn import full_month, parse_iso_date
from civitas.operators.aggregate import top_k
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read


def stage_weather(raw: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Converted observations from the start of the reliable record (no rounding)."""
    day = parse_iso_date(F.col("DATE"))
    return raw.select(
        F.col("STATION").alias("station"),
        day.alias("obs_date"),
        (F.col("TMAX").cast("double") / 10 * 9 / 5 + 32).alias("tmax_f"),
        (F.col("TMIN").cast("double") / 10 * 9 / 5 + 32).alias("tmin_f"),
        (F.col("PRCP").cast("double") / 10 / 25.4).alias("precip_in"),
        (F.col("SNOW").cast("double") / 25.4).alias("snow_in"),
        (F.col("SNWD").cast("double") / 25.4).alias("snow_depth_in"),
    ).filter(F.col("obs_date") >= F.lit(config.weather_start))


def weather_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return stage_weather(read_raw(spark, source_dir, "weather_daily"), config)


def weather_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                   write: bool = True) -> DataFrame:
    df = weather_frame(spark, source_dir, config)
    if write:
        df = write_and_read(df, run_dir(spark, "stg_weather"))
    return df


# ---- marts -----------------------------------------------------------------

def annual(weather: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Well-covered years per station (more than ``weather_min_days`` rows)."""
    return (weather.groupBy("station", F.year("obs_date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("days"),
                 round_half_away(F.sum("precip_in"), 2).alias("total_precip_in"),
                 F.count_if(F.col("precip_in") > config.rainy_day_in).cast("long").alias("rainy_days"),
                 round_half_away(F.max("tmax_f"), 1).alias("record_high_f"),
                 round_half_away(F.min("tmin_f"), 1).alias("record_low_f"))
            .filter(F.col("days") > config.weather_min_days).drop("days"))


def climatology(weather: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Means by calendar month over all years; a NULL reading counts as not rainy."""
    rainy = F.when(F.col("precip_in") > config.rainy_day_in, 1.0).otherwise(0.0)
    return (weather.groupBy("station", F.month("obs_date").cast("int").alias("month_num"))
            .agg(F.min("obs_date").alias("__day"),
                 round_half_away(F.avg("precip_in"), 3).alias("avg_precip_in"),
                 round_half_away(F.avg(rainy), 3).alias("rainy_day_frac"),
                 round_half_away(F.avg("tmax_f"), 1).alias("avg_tmax_f"),
                 round_half_away(F.avg("tmin_f"), 1).alias("avg_tmin_f"))
            .select("station", "month_num", full_month(F.col("__day")).alias("month_name"),
                    "avg_precip_in", "rainy_day_frac", "avg_tmax_f", "avg_tmin_f"))


def wettest_days(weather: DataFrame, k: int = 25) -> DataFrame:
    """The k wettest days per station, ranked on the unrounded value, earlier day first on ties."""
    ranked = top_k(weather.filter(F.col("precip_in").isNotNull()), ["station"],
                   [F.desc("precip_in"), F.asc("obs_date")], k)
    return ranked.select("station", "rank", "obs_date", round_half_away(F.col("precip_in"), 2).alias("precip_in"))


def headline(stations: DataFrame, years: DataFrame, wettest: DataFrame) -> DataFrame:
    climate = years.groupBy("station").agg(
        F.avg("total_precip_in").alias("avg_rain_in"),
        F.max("record_high_f").alias("record_high_f"),
        F.min("record_low_f").alias("record_low_f"))
    top1 = wettest.filter(F.col("rank") == 1).select(
        "station", F.col("obs_date").alias("wettest_date"), F.col("precip_in").alias("wettest_in"))
    return (stations.join(climate, "station", "left").join(top1, "station", "left")
            .select("station", "avg_rain_in", "record_high_f", "record_low_f", "wettest_date", "wettest_in"))


# ---- jobs over a source folder ---------------------------------------------

def weather_annual(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return annual(weather_frame(spark, source_dir, config), config)


def weather_monthly_climatology(spark: SparkSession, source_dir: str,
                                config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return climatology(weather_frame(spark, source_dir, config), config)


def weather_wettest_days(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return wettest_days(weather_frame(spark, source_dir, config))


def weather_report(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    weather = weather_frame(spark, source_dir, config)
    stations = weather.select("station").distinct()
    return headline(stations, annual(weather, config), wettest_days(weather))
