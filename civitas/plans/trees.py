"""Street trees: staging, tagging and the tree page marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.numeric import round_half_away
from civitas.operators.distinct import distinct_bitmaps, distinct_counts
from civitas.operators.regions import region_counts
from civitas.operators.spatial import tag_points
from civitas.plans.neighborhoods import polygons
from civitas.session import run_dir
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read


def clean_trees(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("OBJECTID").cast("long").alias("objectid"),
        F.col("Common_name").alias("common_name"),
        F.col("Genus").alias("genus"),
        F.col("Genus_species").alias("species"),
        F.col("Family").alias("family"),
        F.col("Native").alias("native"),
        F.col("Condition").alias("condition"),
        F.col("DBH").cast("double").alias("dbh_in"),
        F.col("TreeHeight").cast("double").alias("height_ft"),
        F.col("Carbon_Storage_lb").cast("double").alias("carbon_storage_lb"),
        F.col("Stormwater_ft").cast("double").alias("stormwater_cf"),
        F.col("Total_Annual_Benefits").cast("double").alias("annual_benefits_usd"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )


def trees_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                tagged: bool = True) -> DataFrame:
    """Lazy staged tree table; untagged rows skip the spatial join."""
    cleaned = clean_trees(read_raw(spark, source_dir, "street_trees"))
    return tag_points(cleaned, polygons(spark, source_dir), config=config) if tagged else cleaned


def street_trees_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                        write: bool = True) -> DataFrame:
    df = trees_frame(spark, source_dir, config)
    if write:
        df = write_and_read(df, run_dir(spark, "stg_trees"))
    return df


def by_species(trees: DataFrame) -> DataFrame:
    return trees.groupBy(F.coalesce("common_name", F.lit("Unknown")).alias("common_name"), "genus").agg(
        F.max("native").alias("native"),
        F.count(F.lit(1)).alias("tree_count"),
        round_half_away(F.avg("dbh_in"), 1).alias("avg_dbh_in"),
    )


def summary(trees: DataFrame) -> DataFrame:
    return trees.agg(
        F.count(F.lit(1)).alias("total_trees"),
        F.count_distinct("common_name").alias("species_count"),
        round_half_away(F.sum("carbon_storage_lb") / F.lit(2000.0), 0).alias("carbon_storage_tons"),
        round_half_away(F.sum("annual_benefits_usd"), 0).alias("annual_benefits_usd"),
        round_half_away(F.avg("dbh_in"), 1).alias("avg_dbh_in"),
    )


def approx_species(trees: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trees and an HyperLogLog++ estimate of distinct common names per neighborhood.

    The estimate is a mergeable sketch per task, so its cost does not grow
    with the number of distinct names the way an exact count's shuffle does.
    """
    return (trees.filter(F.col("hood_name").isNotNull()).groupBy("hood_name")
            .agg(F.count(F.lit(1)).alias("trees"),
                 F.approx_count_distinct("common_name", rsd).cast("long").alias("approx_species")))


def trees_by_species(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_species(trees_frame(spark, source_dir, config, tagged=False))


def trees_summary(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return summary(trees_frame(spark, source_dir, config, tagged=False))


def trees_choropleth(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG,
                     write: bool = True) -> DataFrame:
    df = region_counts(trees_frame(spark, source_dir, config), polygons(spark, source_dir))
    if write:
        df = write_and_read(df, run_dir(spark, "mart_trees_choropleth"))
    return df


def approx_species_per_neighborhood(spark: SparkSession, source_dir: str,
                                    config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    return approx_species(trees_frame(spark, source_dir, config))


def species_rollup(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact number of distinct common names in each neighborhood and, from the same bitmaps, in the whole city.

    The city's row has a NULL ``hood_name`` and counts trees outside every neighborhood as well.
    """
    tagged = trees_frame(spark, source_dir, config)
    species = write_and_read(distinct_bitmaps(tagged, ["hood_name"], "common_name"), run_dir(spark, "species-bitmaps"))
    hoods = distinct_counts(species.filter(F.col("hood_name").isNotNull()), ["hood_name"], "species")
    city = distinct_counts(species, [], "species").select(F.lit(None).cast("string").alias("hood_name"), F.coalesce("species", F.lit(0)).alias("species"))
    return hoods.unionByName(city)
