"""Building permits: staging, tagging and the permits page marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.numeric import parse_decimal_to_int, round_half_away
from civitas.functions.timefn import epoch_ms_to_local_date, month_start
from civitas.operators.aggregate import top_k
from civitas.operators.ordered import OrderedTable
from civitas.operators.paging import page_rows
from civitas.operators.regions import region_counts
from civitas.operators.spatial import tag_points
from civitas.plans.neighborhoods import polygons
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read


def clean_permits(raw: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed permit rows, one per OBJECTID (its copies are identical)."""
    return raw.dropDuplicates(["OBJECTID"]).select(
        F.col("OBJECTID").cast("long").alias("objectid"),
        F.col("FOLDERNUMB").alias("permit_number"),
        F.col("STATUS").alias("status"),
        F.col("NEWCLASS").alias("work_class"),
        F.col("NEWTYPE").alias("structure_type"),
        F.col("WORKDESC").alias("work_description"),
        F.col("FOLDER_DES").alias("folder_description"),
        F.col("NBRHOOD").alias("neighborhood"),
        F.col("IS_ADU").alias("is_adu"),
        F.col("VALUATION").cast("double").alias("valuation"),
        F.col("NEW_UNITS").cast("double").alias("new_units"),
        parse_decimal_to_int(F.col("SQFT")).alias("sqft"),
        F.col("YEAR_").cast("int").alias("permit_year"),
        epoch_ms_to_local_date(F.col("ISSUEDATE").cast("long"), config.zone).alias("issue_date"),
        epoch_ms_to_local_date(F.col("INDATE").cast("long"), config.zone).alias("intake_date"),
        F.col("PROP_ADDRE").alias("address"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )


def permits_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                  tagged: bool = True) -> DataFrame:
    """Lazy staged permit table; untagged rows skip the spatial join."""
    cleaned = clean_permits(read_raw(spark, source_dir, "building_permits"), config)
    return tag_points(cleaned, polygons(spark, source_dir), config=config) if tagged else cleaned


def permits_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                   write: bool = True) -> DataFrame:
    df = permits_frame(spark, source_dir, config)
    if write:
        df = write_and_read(df, run_dir(spark, "stg_building_permits"))
    return df


# ---- marts -----------------------------------------------------------------

def valuation_aggs():
    return [
        F.count(F.lit(1)).alias("permit_count"),
        F.sum("valuation").alias("total_valuation"),
        round_half_away(F.avg("valuation"), 0).alias("avg_valuation"),
    ]


def by_type(permits: DataFrame) -> DataFrame:
    return permits.groupBy(F.coalesce("work_class", F.lit("Unknown")).alias("work_class")).agg(*valuation_aggs())


def monthly(permits: DataFrame) -> DataFrame:
    return (permits.filter(F.col("issue_date").isNotNull())
            .groupBy(month_start(F.col("issue_date")).alias("issue_month"))
            .agg(*valuation_aggs(), F.sum("new_units").alias("total_new_units")))


def by_neighborhood_year(permits: DataFrame) -> DataFrame:
    """Issued permits, valuation and new units per neighborhood name and issue year."""
    return (permits.filter(F.col("issue_date").isNotNull())
            .groupBy("hood_name", F.year("issue_date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("permit_count"), F.sum("valuation").alias("total_valuation"),
                 F.sum("new_units").alias("total_new_units")))


def headline(months: DataFrame) -> DataFrame:
    return months.agg(
        F.coalesce(F.sum("permit_count"), F.lit(0)).cast("long").alias("permits"),
        F.sum("total_valuation").alias("valuation"),
        F.sum("total_new_units").alias("new_units"),
        F.min("issue_month").alias("first_month"),
        F.max("issue_month").alias("last_month"),
    )


def top_classes(types: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_k(types, [], [F.desc("permit_count"), F.asc("work_class")], k)
    return ranked.select("rank", "work_class", "permit_count", "total_valuation")


def valuation_running_total(permits: DataFrame) -> DataFrame:
    """Yearly valuation in millions and its running total over already rounded years."""
    yearly = (permits.filter(F.col("issue_date").isNotNull())
              .groupBy(F.year("issue_date").cast("int").alias("year"))
              .agg(F.count(F.lit(1)).alias("permits"),
                   round_half_away(F.coalesce(F.sum("valuation"), F.lit(0.0)) / F.lit(1_000_000.0), 1)
                   .alias("valuation_musd")))
    running = Window.orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("cumulative_musd", round_half_away(F.sum("valuation_musd").over(running), 1))


# ---- jobs over a source folder ---------------------------------------------

def permits_by_type(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_type(permits_frame(spark, source_dir, config, tagged=False))


def permits_monthly(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return monthly(permits_frame(spark, source_dir, config, tagged=False))


def permits_report(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return headline(monthly(permits_frame(spark, source_dir, config, tagged=False)))


def top_work_classes(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return top_classes(by_type(permits_frame(spark, source_dir, config, tagged=False)))


def permit_valuation_running_total(spark: SparkSession, source_dir: str,
                                   config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return valuation_running_total(permits_frame(spark, source_dir, config, tagged=False))


def permits_choropleth(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                       write: bool = True) -> DataFrame:
    df = region_counts(permits_frame(spark, source_dir, config), polygons(spark, source_dir))
    if write:
        df = write_and_read(df, run_dir(spark, "mart_permits_choropleth"))
    return df


def mart_page(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
              limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of the monthly permits mart, in issue_month order, with its full row count."""
    return page_rows(monthly(permits_frame(spark, source_dir, config, tagged=False)), ["issue_month"], limit, offset)


def permits_by_neighborhood_year(spark: SparkSession, source_dir: str,
                                 config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_neighborhood_year(permits_frame(spark, source_dir, config))


def permit_processing_times(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar days from intake to issue per issue year and work class: exact median, 90th percentile and maximum.

    Permits without one of the dates, or issued before their intake, are left out.
    """
    timed = permits_frame(spark, source_dir, config, tagged=False).filter("issue_date >= intake_date")
    days = F.datediff("issue_date", "intake_date")
    return (timed.groupBy(F.year("issue_date").alias("issue_year"), F.coalesce("work_class", F.lit("Unknown")).alias("work_class"))
            .agg(F.count(F.lit(1)).alias("permits"), F.percentile(days, F.lit(0.5)).alias("median_days"),  # one counter per distinct number of days
                 F.percentile(days, F.lit(0.9)).alias("p90_days"), F.max(days).alias("max_days")))


def permit_valuation_ledger(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every issued permit in order of issue, with the valuation of all permits up to it.

    Repeated rows of a permit count once; a permit without a valuation adds nothing.
    """
    issued = (permits_frame(spark, source_dir, config, tagged=False).filter(F.col("issue_date").isNotNull())
              .select("objectid", "issue_date", F.col("valuation").cast("decimal(18,2)").alias("valuation")).dropDuplicates(["objectid"]))
    return OrderedTable.write(issued, ["issue_date", "objectid"]).running_total(F.col("valuation"), "total_valuation")
