"""City asset inventories: parks, heritage trees, historic resources, housing, bike network, boundary.

Each feed lands with inferred types, so staging casts every field and an
unreadable value becomes NULL.  Whole-number fields follow the casting rules
of the landing database: text with a fraction rounds half away from zero
(``'12.5'`` is 13), a double rounds half to even (12.5 is 12).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.geometry import within_box
from civitas.functions.numeric import percent, round_half_away
from civitas.functions.text import first_match, utrim


def whole_number(df: DataFrame, name: str) -> Column:
    """A field as int: text through decimal with half-away rounding, doubles with half-even rounding."""
    kind = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return F.round(utrim(c).try_cast("decimal(38,10)"), 0).try_cast("int")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), F.rint(c)).try_cast("int")
    return c.try_cast("int")


def extract_year(text: Column, lo: int = 1800, hi: int = 2026) -> Column:
    """First four-digit run of a text ('ca. 1907' is 1907, '1945-1951' is 1945), NULL outside lo..hi."""
    year = F.regexp_extract(text.cast("string"), r"[0-9]{4}", 0).try_cast("int")
    return F.when(year.between(lo, hi), year)


def label_or(c: Column, default: str) -> Column:
    """The trimmed text, or ``default`` when it is blank or NULL."""
    trimmed = utrim(c)
    return F.when(trimmed != "", trimmed).otherwise(F.lit(default))


# ---- parks -------------------------------------------------------------------

# Park size bands: upper bound (acres, exclusive) and label, smallest first.
PARK_BANDS = ((1, "1 · Pocket (<1 ac)"), (10, "2 · Small (1–10 ac)"), (50, "3 · Medium (10–50 ac)"))
LARGE_PARK = "4 · Large (50+ ac)"


def stage_parks(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("PROPERTYID").try_cast("long").alias("property_id"), F.col("NAME").alias("name"),
        F.col("ACRES").try_cast("double").alias("acres"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("latitude").try_cast("double").alias("latitude"))


def parks_mart(parks: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Named parks with a size band (a NULL acreage falls in the last band) and a plausibility flag."""
    acres = F.col("acres")
    band = first_match([(acres < upper, label) for upper, label in PARK_BANDS], LARGE_PARK)
    return parks.filter(F.col("name").isNotNull()).select(
        "name", "acres", band.alias("size_class"), "longitude", "latitude",
        within_box(F.col("longitude"), F.col("latitude"), config.lon_bounds, config.lat_bounds)
        .alias("has_valid_point"))


# ---- heritage trees ------------------------------------------------------------

def stage_heritage_trees(raw: DataFrame) -> DataFrame:
    """Active designations only (no delisting date)."""
    native = F.when(F.col("native") == "Yes", True).when(F.col("native") == "No", False)
    return raw.filter(F.col("delist_date").isNull()).select(
        whole_number(raw, "treeid").alias("tree_id"),
        label_or(F.col("common"), "Unknown").alias("common_name"),
        F.col("scientific").alias("scientific_name"),
        whole_number(raw, "height").alias("height_ft"),
        whole_number(raw, "diameter").alias("diameter_in"),
        F.col("circumf").try_cast("double").alias("circumference_in"),
        whole_number(raw, "year_designated").alias("year_designated"),
        "neighborhood", native.alias("native"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("latitude").try_cast("double").alias("latitude"))


def heritage_by_year(trees: DataFrame) -> DataFrame:
    return (trees.filter(F.col("year_designated") > 1900).groupBy(F.col("year_designated").alias("year"))
            .agg(F.count(F.lit(1)).alias("designated")))


def heritage_summary(trees: DataFrame) -> DataFrame:
    """Totals, species, first designation year (unbounded), largest diameter, native share of known flags."""
    return trees.agg(
        F.count(F.lit(1)).alias("total_trees"), F.count_distinct("common_name").alias("species_count"),
        F.min("year_designated").alias("first_year"), F.max("diameter_in").alias("max_diameter_in"),
        percent(F.count_if(F.col("native")), F.count("native"), 0).alias("native_pct"))


# ---- historic resources ------------------------------------------------------

# Ranks that count as significant.
SIGNIFICANT_RANKS = ("I", "II", "designated")


def historic_by_decade(historic: DataFrame) -> DataFrame:
    return (historic.filter(F.col("year_built").isNotNull())
            .groupBy((F.floor(F.col("year_built") / 10) * 10).cast("int").alias("decade"))
            .agg(F.count(F.lit(1)).alias("resources")))


def historic_summary(historic: DataFrame) -> DataFrame:
    return historic.agg(
        F.count(F.lit(1)).alias("resources"), F.count_distinct("style").alias("styles"),
        F.min("year_built").alias("oldest_year"),
        F.count_if(F.col("significance_rank").isin(*SIGNIFICANT_RANKS)).cast("long").alias("significant"))


# ---- regulated housing ---------------------------------------------------------


def housing_by_year(housing: DataFrame) -> DataFrame:
    return (housing.filter(F.col("year_completed") > 1900).groupBy(F.col("year_completed").alias("year"))
            .agg(F.count(F.lit(1)).alias("projects"), F.sum("regulated_units").alias("regulated_units")))


# ---- bike network ----------------------------------------------------------------

def stage_bike_network(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("SegmentName").alias("segment_name"), F.col("Status").alias("status"),
        F.col("Facility").alias("facility"), whole_number(raw, "YearBuilt").alias("year_built"),
        whole_number(raw, "YearRetired").alias("year_retired"),
        F.col("LengthMiles").try_cast("double").alias("length_miles"))


def _in_service(bike: DataFrame) -> DataFrame:
    return bike.filter(F.col("year_retired").isNull() & F.col("length_miles").isNotNull())


def bike_by_facility(bike: DataFrame) -> DataFrame:
    return (_in_service(bike).groupBy(F.coalesce("facility", F.lit("Unknown")).alias("facility"))
            .agg(round_half_away(F.sum("length_miles"), 1).alias("miles"), F.count(F.lit(1)).alias("segments")))


def bike_by_year(bike: DataFrame, config: CityConfig = DEFAULT_CONFIG, first_year: int = 1970) -> DataFrame:
    """Miles built per year of the segments still in service, and the running total of rounded years.

    Retired segments are left out of the years they were built in, as the
    network inventory does.
    """
    built = _in_service(bike).filter(F.col("year_built").between(first_year, config.as_of_local.year))
    yearly = built.groupBy("year_built").agg(round_half_away(F.sum("length_miles"), 1).alias("miles_built"),
                                             F.count(F.lit(1)).alias("segments"))
    running = Window.orderBy("year_built").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("cumulative_miles", round_half_away(F.sum("miles_built").over(running), 1))


# ---- growth boundary -------------------------------------------------------------

SQFT_PER_SQMI = 27878400.0
