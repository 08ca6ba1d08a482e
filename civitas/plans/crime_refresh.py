"""Neighborhood crime counts that are brought up to date from what landed since.

A build writes its counts, the ids it counted and the reports that were dated
after it.  A refresh reads only the reports that landed since, and
those waiting for their date; it tags and counts these alone and adds them to the
counts.  Its own result is written in the same form for the next one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.timefn import epoch_ms_to_local, ntz_literal
from civitas.plans.crime import clean_crime, count_by_neighborhood_month, finish_crime
from civitas.operators.spatial import tag_points
from civitas.plans.neighborhoods import polygons
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read

GROUP = ["hood_name", "month", "crime_against"]


@dataclass(frozen=True)
class CountedCrime:
    """Written tables of one build: ``counts`` per group, the ``objectid`` of all ``counted`` reports, raw rows ``waiting`` for their date.

    ``landed`` is the latest landing time that the build has seen.
    """

    counts: DataFrame
    counted: DataFrame
    waiting: DataFrame
    landed: dt.datetime


def _waiting(raw: DataFrame, config: CityConfig) -> DataFrame:
    return raw.filter(epoch_ms_to_local(F.col("REPORTED_DATETIME"), config.zone) > ntz_literal(config.as_of_local))


def count_landed(raw: DataFrame, polys: DataFrame, landed: dt.datetime, config: CityConfig) -> CountedCrime:
    """Counts the reports that had landed by ``landed``, as of the build instant of ``config``."""
    spark = raw.sparkSession
    seen = raw.filter(F.col("fetched_at") <= F.lit(landed))
    staged = write_and_read(tag_points(clean_crime(seen, config), polys, config=config), run_dir(spark, "crime_counted"))
    return CountedCrime(write_and_read(count_by_neighborhood_month(finish_crime(staged)), run_dir(spark, "crime_counts")), staged.select("objectid"),
                        write_and_read(_waiting(seen, config), run_dir(spark, "crime_waiting")), landed)


def refresh_counts(last: CountedCrime, raw: DataFrame, polys: DataFrame, config: CityConfig) -> CountedCrime:
    """Adds what landed or came due since the ``last`` build; ``counts`` also has each group's ``previous_count``.

    A report that landed again counts once.  Repeating a refresh adds nothing.
    """
    spark = raw.sparkSession
    # Reports that land at the same instant may have missed the last build, so that instant is read again
    landed = raw.filter(F.col("fetched_at") >= F.lit(last.landed))
    rows = write_and_read(landed.unionByName(last.waiting), run_dir(spark, "crime_landed"))
    due = write_and_read(clean_crime(rows, config), run_dir(spark, "crime_due"))
    # Written first, so Spark knows how few ids there are to look for among all counted ones
    again = last.counted.join(due.select("objectid"), "objectid", "left_semi")
    fresh = write_and_read(tag_points(due.join(again, "objectid", "left_anti"), polys, config=config), run_dir(spark, "crime_counted"))
    added = count_by_neighborhood_month(finish_crime(fresh)).withColumn("previous_count", F.lit(0).cast("long"))
    before = last.counts.select(*GROUP, "offense_count", F.col("offense_count").alias("previous_count"))
    counts = before.unionByName(added).groupBy(*GROUP).agg(F.sum("offense_count").alias("offense_count"), F.sum("previous_count").alias("previous_count"))
    latest = rows.agg(F.max("fetched_at")).first()[0]
    return CountedCrime(write_and_read(counts, run_dir(spark, "crime_counts")), last.counted.unionByName(fresh.select("objectid")),
                        write_and_read(_waiting(rows, config), run_dir(spark, "crime_waiting")), max(filter(None, [latest and latest.astimezone(dt.timezone.utc), last.landed])))


def crime_incremental_refresh(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                              last_build: dt.datetime = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Offenses per neighborhood, month and category after a refresh, with those of the last build and whether they differ."""
    raw, polys = read_raw(spark, source_dir, "crime_reports"), polygons(spark, source_dir)
    last = count_landed(raw, polys, last_build, config.with_(as_of=last_build))
    return refresh_counts(last, raw, polys, config).counts.withColumn("changed", F.col("offense_count") != F.col("previous_count"))
