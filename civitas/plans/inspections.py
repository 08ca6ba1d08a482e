"""Food inspections: paged records merged first-copy-wins, and the inspection marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.numeric import parse_int_text, percent, round_half_away
from civitas.functions.text import first_match, utrim
from civitas.functions.timefn import month_start
from civitas.operators.dedupe import first_per_key, latest_per_key
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read

LATEST_COLUMNS = ["permit_id", "inspection_id", "establishment_name", "address", "city", "zip",
                  "inspection_type", "permit_type", "purpose", "inspection_date", "sanitation_score"]


def first_copies(raw: DataFrame) -> DataFrame:
    """The first row in arrival order (page, then row) of each inspection id."""
    named = raw.filter(F.col("inspectionID").isNotNull() & (utrim(F.col("inspectionID")) != ""))
    return first_per_key(named, ["inspectionID"], ["page_no", "row_no"])


def clean_inspections(records: DataFrame) -> DataFrame:
    """Typed rows of the food program from de-duplicated records."""
    score = parse_int_text(F.col("score"))
    address = F.concat(F.col("addressLine1"), F.lit(" "), F.coalesce("addressLine2", F.lit("")))
    return records.filter(F.col("programName") == "Food").select(
        F.col("inspectionID").alias("inspection_id"),
        F.col("permitID").alias("permit_id"),
        F.col("establishmentName").alias("establishment_name"),
        utrim(address).alias("address"),
        "city", "zip",
        F.col("inspectionType").alias("inspection_type"),
        "purpose",
        F.col("permitType").alias("permit_type"),
        F.try_to_date(F.substring("inspectionDate", 1, 10), "yyyy-MM-dd").alias("inspection_date"),
        score.alias("score"),
        F.when(score > 0, score).alias("sanitation_score"),
    )


def stage_inspections(raw: DataFrame) -> DataFrame:
    return clean_inspections(first_copies(raw))


def inspections_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return stage_inspections(read_raw(spark, source_dir, "food_inspections"))


def inspections_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                       write: bool = True) -> DataFrame:
    df = inspections_frame(spark, source_dir, config)
    if write:
        df = write_and_read(df, run_dir(spark, "stg_restaurant_inspections"))
    return df


# ---- marts -----------------------------------------------------------------

def latest(inspections: DataFrame) -> DataFrame:
    """Newest inspection per permit; NULL dates rank lowest, ties go to the smallest id."""
    return latest_per_key(inspections, ["permit_id"], "inspection_date", "inspection_id").select(*LATEST_COLUMNS)


def monthly(inspections: DataFrame) -> DataFrame:
    return (inspections.filter(F.col("inspection_date").isNotNull())
            .groupBy(month_start(F.col("inspection_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("inspections"),
                 F.count("sanitation_score").alias("scored"),
                 round_half_away(F.avg("sanitation_score"), 1).alias("avg_score")))


def score_bands(inspections: DataFrame) -> DataFrame:
    s = F.col("sanitation_score")
    band = first_match([(s == 100, "100"), (s >= 95, "95-99"), (s >= 90, "90-94"),
                        (s >= 80, "80-89"), (s >= 70, "70-79")], "< 70")
    order = first_match([(s == 100, F.lit(6)), (s >= 95, F.lit(5)), (s >= 90, F.lit(4)),
                         (s >= 80, F.lit(3)), (s >= 70, F.lit(2))], F.lit(1))
    return (inspections.filter(s.isNotNull())
            .groupBy(band.alias("score_band"), order.cast("int").alias("band_order"))
            .agg(F.count(F.lit(1)).alias("inspections")))


def headline(latest_rows: DataFrame, inspections: DataFrame) -> DataFrame:
    """Establishments, scored, median score and share of perfect scores, plus all inspections.

    Both inputs are stacked and summarized in one aggregate.
    """
    stacked = latest_rows.select(F.lit(True).alias("is_latest"), "sanitation_score").unionByName(
        inspections.select(F.lit(False).alias("is_latest"), F.lit(None).cast("int").alias("sanitation_score")))
    s = F.when(F.col("is_latest"), F.col("sanitation_score"))
    return stacked.agg(
        F.count_if(F.col("is_latest")).cast("long").alias("establishments"),
        F.count(s).alias("scored"),
        round_half_away(F.median(s), 0).alias("median_score"),
        F.count_if(s == 100).alias("perfect"),
        F.count_if(~F.col("is_latest")).cast("long").alias("total_inspections"),
    ).select("establishments", "scored", "median_score",
             percent(F.col("perfect"), F.col("scored"), 0).alias("pct_perfect"), "total_inspections")


def approx_percentiles(inspections: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of scores per month (mergeable sketches)."""
    s = F.col("sanitation_score")
    q = F.percentile_approx(s, [0.5, 0.9], accuracy)
    return (inspections.filter(F.col("inspection_date").isNotNull() & s.isNotNull())
            .groupBy(month_start(F.col("inspection_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("scored"), q.alias("q"))
            .select("month", "scored", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


# ---- jobs over a source folder ---------------------------------------------

def inspections_latest_per_permit(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                                  write: bool = True) -> DataFrame:
    df = latest(inspections_frame(spark, source_dir, config))
    if write:
        df = write_and_read(df, run_dir(spark, "mart_inspections_recent"))
    return df


def inspections_monthly(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return monthly(inspections_frame(spark, source_dir, config))


def inspections_score_bands(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return score_bands(inspections_frame(spark, source_dir, config))


def inspections_report(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = inspections_frame(spark, source_dir, config)
    return headline(latest(rows), rows)


def approx_score_percentiles(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return approx_percentiles(inspections_frame(spark, source_dir, config))
