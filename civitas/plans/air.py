"""Air quality: state-wide monitor summaries filtered to the metro's daily values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.numeric import round_half_away
from civitas.functions.text import contains_ci, first_match
from civitas.functions.timefn import month_start, parse_iso_date
from civitas.operators.aggregate import top_k
from civitas.operators.dedupe import max_per_key
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import EmptyTableError, write_and_read

AIR_KEY = ["state_code", "county_code", "site_num", "obs_date", "parameter_name"]


def metro_daily_filter(config: CityConfig):
    """State, county and per-pollutant daily sample-duration filter (pushed to the scan)."""
    durations = reduce(lambda a, b: a | b, [
        (F.col("parameter_code") == code) & F.col("sample_duration").isin(*allowed)
        for code, allowed in config.air_durations.items()
    ])
    return ((F.col("state_code") == config.air_state) & F.col("county_code").isin(*config.air_counties)
            & durations)


def stage_air(raw: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per site, day and parameter name: the highest AQI, a NULL AQI ranking highest."""
    kept = raw.filter(metro_daily_filter(config)).select(
        "state_code", "county_code", "site_num",
        F.to_date(parse_iso_date(F.col("date_local"))).alias("obs_date"),
        "parameter_name", "county_name", "local_site_name", "arithmetic_mean", "units_of_measure",
        F.col("aqi").cast("int").alias("aqi"), "latitude", "longitude",
    )
    best = max_per_key(kept, AIR_KEY, "aqi", null_highest=True)
    pollutant = first_match([(contains_ci(F.col("parameter_name"), "PM2.5"), "PM2.5"),
                             (contains_ci(F.col("parameter_name"), "ozone"), "Ozone")], F.col("parameter_name"))
    return best.select(
        *AIR_KEY, pollutant.alias("pollutant"),
        F.col("county_name").alias("county"), F.col("local_site_name").alias("site_name"),
        F.col("arithmetic_mean").cast("double").alias("concentration"),
        F.col("units_of_measure").alias("units"), "aqi",
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
    )


def air_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return stage_air(read_raw(spark, source_dir, "air_samples"), config)


def air_quality_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                       write: bool = True) -> DataFrame:
    """Stage the metro's daily values; no row left after the filters fails the job."""
    df = air_frame(spark, source_dir, config)
    if df.isEmpty():
        raise EmptyTableError("no air samples left after the state, county and duration filters")
    if write:
        df = write_and_read(df, run_dir(spark, "stg_air_quality"))
    return df


# ---- marts -----------------------------------------------------------------

def bad_days(air: DataFrame, limit: int = 100) -> DataFrame:
    """Days per year and pollutant whose worst reading across all sites is above ``limit``."""
    daily = (air.filter(F.col("aqi").isNotNull()).groupBy("obs_date", "pollutant")
             .agg(F.max("aqi").alias("worst")))
    return (daily.groupBy(F.year("obs_date").cast("int").alias("year"), "pollutant")
            .agg(F.count_if(F.col("worst") > limit).cast("long").alias("unhealthy_days")))


def by_site(air: DataFrame) -> DataFrame:
    located = air.filter(F.col("aqi").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return located.groupBy("county", "site_name", "pollutant").agg(
        round_half_away(F.avg("aqi"), 1).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
    )


def site_markers(sites: DataFrame) -> DataFrame:
    """Map markers per monitoring site: position and a radius growing with mean AQI."""
    return sites.select("county", "site_name", "pollutant", "avg_aqi",
                        (F.col("avg_aqi") * F.lit(30.0) + F.lit(150.0)).alias("dot_radius"),
                        "longitude", "latitude")


def monthly(air: DataFrame) -> DataFrame:
    return (air.filter(F.col("aqi").isNotNull())
            .groupBy(month_start(F.col("obs_date")).alias("month"), "pollutant")
            .agg(round_half_away(F.avg("aqi"), 1).alias("avg_aqi"), F.max("aqi").alias("max_aqi")))


def headline(months: DataFrame, days: DataFrame) -> DataFrame:
    """Mean of monthly means per pollutant, and the worst year by pollutant-days on every row.

    The worst year is stacked under the per-pollutant rows and spread to them
    with a window over that small result, so no product join is needed.
    """
    typical = months.groupBy("pollutant").agg(round_half_away(F.avg("avg_aqi"), 0).alias("mean_aqi"))
    per_year = days.groupBy("year").agg(F.sum("unhealthy_days").cast("long").alias("worst_year_days"))
    worst = top_k(per_year, [], [F.desc("worst_year_days"), F.asc("year")], 1)
    stacked = typical.select("pollutant", "mean_aqi", F.lit(None).cast("int").alias("year"),
                             F.lit(None).cast("long").alias("worst_year_days")).unionByName(
        worst.select(F.lit(None).cast("string").alias("pollutant"), F.lit(None).cast("double").alias("mean_aqi"),
                     F.col("year").cast("int"), "worst_year_days"))
    everything = Window.partitionBy()
    return (stacked.select("pollutant", "mean_aqi",
                           F.max("year").over(everything).alias("worst_year"),
                           F.max("worst_year_days").over(everything).alias("worst_year_days"))
            .filter(F.col("pollutant").isNotNull()))


# ---- jobs over a source folder ---------------------------------------------

def air_quality_bad_days(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return bad_days(air_frame(spark, source_dir, config), config.unhealthy_aqi)


def air_quality_by_site(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_site(air_frame(spark, source_dir, config))


def air_quality_monthly(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return monthly(air_frame(spark, source_dir, config))


def air_quality_report(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    air = air_frame(spark, source_dir, config)
    return headline(monthly(air), bad_days(air, config.unhealthy_aqi))


def air_quality_site_markers(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return site_markers(by_site(air_frame(spark, source_dir, config)))
