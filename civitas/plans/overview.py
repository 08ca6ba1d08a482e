"""Overview page: one headline number per topic, drawn from each topic's marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.plans import air, crime, permits, transit, trees, weather


def _headline(topic: str, metric: str, df: DataFrame, value) -> DataFrame:
    return df.agg(value.cast("double").alias("value")).select(
        F.lit(topic).alias("topic"), F.lit(metric).alias("metric"), "value")


def headlines(crime_by_type: DataFrame, permits_monthly: DataFrame, air_monthly: DataFrame,
              weather_annual: DataFrame, trees_summary: DataFrame, routes: DataFrame) -> DataFrame:
    """Offenses, permits issued, typical PM2.5 AQI, mean yearly rain, trees and routes.

    Each headline re-aggregates a mart (sums of counts, means of means),
    so the overview never rescans a raw feed.
    """
    rows = [
        _headline("crime", "offenses reported", crime_by_type, F.coalesce(F.sum("offense_count"), F.lit(0))),
        _headline("permits", "permits issued", permits_monthly, F.coalesce(F.sum("permit_count"), F.lit(0))),
        _headline("air_quality", "mean monthly PM2.5 AQI", air_monthly.filter(F.col("pollutant") == "PM2.5"),
                  F.avg("avg_aqi")),
        _headline("weather", "mean yearly rain (in)", weather_annual, F.avg("total_precip_in")),
        _headline("trees", "street trees", trees_summary, F.sum("total_trees")),
        _headline("transit", "routes", routes, F.count(F.lit(1))),
    ]
    return reduce(DataFrame.unionByName, rows)


def overview_headlines(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return headlines(
        crime.count_by_type(crime.crime_frame(spark, source_dir, config, tagged=False)),
        permits.monthly(permits.permits_frame(spark, source_dir, config, tagged=False)),
        air.monthly(air.air_frame(spark, source_dir, config)),
        weather.annual(weather.weather_frame(spark, source_dir, config), config),
        trees.summary(trees.trees_frame(spark, source_dir, config, tagged=False)),
        transit.routes_frame(spark, source_dir, config),
    )
