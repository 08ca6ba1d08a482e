"""Jobs over the city's asset inventories, the growth boundary and the yearly reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.geometry import ring_bbox, within_box
from civitas.functions.numeric import round_half_away
from civitas.functions.text import utrim
from civitas.operators.nearest import nearest_places
from civitas.operators.regions import region_counts
from civitas.operators.spatial import tag_points
from civitas.plans import assets
from civitas.plans.neighborhoods import polygons
from civitas.plans.permits import permits_frame
from civitas.plans.transit import stops_frame
from civitas.session import run_dir
from civitas.sources.features import main_ring, parse_rings
from civitas.sources.raw import read_raw
from civitas.sources.sinks import write_and_read


class SheetError(ValueError):
    """No sheet holds a usable row."""


def asset_layer(spark: SparkSession, source_dir: str, layer: str) -> DataFrame:
    """The features of one inventory layer."""
    return read_raw(spark, source_dir, "city_assets").filter(F.col("layer") == layer)


def parks_by_size_class(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Named parks and their acreage per size class."""
    parks = assets.parks_mart(assets.stage_parks(asset_layer(spark, source_dir, "parks")), config)
    return parks.groupBy("size_class").agg(F.count(F.lit(1)).alias("park_count"), F.sum("acres").alias("total_acres"))


def heritage_trees_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Designations per year of the trees that are still designated."""
    return assets.heritage_by_year(assets.stage_heritage_trees(asset_layer(spark, source_dir, "heritage_trees")))


def heritage_trees_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of totals over the trees that are still designated."""
    return assets.heritage_summary(assets.stage_heritage_trees(asset_layer(spark, source_dir, "heritage_trees")))


def historic_frame(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG, tagged: bool = True) -> DataFrame:
    """Historic resources with filled labels, the year read from free text and their neighborhood."""
    sites = asset_layer(spark, source_dir, "historic_resources").select(
        F.col("OBJECTID").cast("long").alias("objectid"), F.col("resource_id").cast("long").alias("resource_id"), "orig_name",
        assets.label_or(F.col("style"), "Unspecified").alias("style"), assets.label_or(F.col("rank"), "unranked").alias("significance_rank"),
        "resource_type", "neighborhood", "architect", "demolished",
        assets.extract_year(F.col("year_built"), hi=config.as_of_local.year).alias("year_built"), "longitude", "latitude")
    if not tagged:
        return sites
    return tag_points(sites, polygons(spark, source_dir), config=config).select(
        "objectid", "resource_id", "orig_name", "style", "significance_rank", "resource_type", "neighborhood", "hood_name",
        "architect", "demolished", "year_built", "longitude", "latitude")


def historic_resources_ingest(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG, write: bool = True) -> DataFrame:
    """Stage and write the historic resources."""
    staged = historic_frame(spark, source_dir, config)
    return write_and_read(staged, run_dir(spark, "historic_resources")) if write else staged


def historic_choropleth(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG, write: bool = True) -> DataFrame:
    """Historic resources per neighborhood polygon, zero-filled."""
    counts = region_counts(historic_frame(spark, source_dir, config), polygons(spark, source_dir))
    return write_and_read(counts, run_dir(spark, "mart_historic_choropleth")) if write else counts


def historic_by_decade(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Historic resources per decade built."""
    return assets.historic_by_decade(historic_frame(spark, source_dir, config, tagged=False))


def housing_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regulated housing projects and their regulated units per completion year."""
    projects = asset_layer(spark, source_dir, "housing_projects").withColumn("year_completed", F.col("year_complet"))
    return assets.housing_by_year(projects)


def bike_miles_by_year(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Miles of still-used bikeway built per year, and the network's length up to that year."""
    return assets.bike_by_year(assets.stage_bike_network(asset_layer(spark, source_dir, "bike_network")), config)


def asset_breakdowns(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counts, and amounts where there is one, per label of each inventory page."""
    def part(name: str, rows: DataFrame, label: Column, amount: Column) -> DataFrame:
        return rows.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n"), amount.cast("double").alias("amount")).select(
            F.lit(name).alias("breakdown"), "label", "n", "amount")

    historic = historic_frame(spark, source_dir, config, tagged=False)
    bikeways = asset_layer(spark, source_dir, "bike_network").filter("YearRetired is null and LengthMiles is not null")
    return reduce(DataFrame.unionByName, [
        part("housing_type", asset_layer(spark, source_dir, "housing_projects"), assets.label_or(F.col("building_type"), "Unspecified"), F.sum("regulated_units")),
        part("historic_style", historic, F.col("style"), F.max(F.lit(None))),
        part("historic_rank", historic, F.col("significance_rank"), F.max(F.lit(None))),
        part("heritage_species", asset_layer(spark, source_dir, "heritage_trees").filter("delist_date is null"), assets.label_or(F.col("common"), "Unknown"),
             round_half_away(F.avg("diameter"), 1)),
        part("bike_facility", bikeways, F.coalesce("Facility", F.lit("Unknown")), round_half_away(F.sum("LengthMiles"), 1)),
    ])


def asset_headlines(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG, recent_years: int = 10) -> DataFrame:
    """The headline numbers of the parks, bike, historic and housing pages, one row each.

    Over nothing, counts are 0 and other values NULL.  The largest park brings its name.
    """
    def page(name: str, numbers: DataFrame, label: Column | None = None) -> DataFrame:
        each = [F.struct(F.lit(c).alias("headline"), F.col(c).cast("double").alias("value"), (label if label is not None and c == "largest" else F.lit(None).cast("string")).alias("label"))
                for c in numbers.columns if c != "named"]
        return numbers.select(F.lit(name).alias("page"), F.inline(F.array(*each)))

    parks = assets.parks_mart(assets.stage_parks(asset_layer(spark, source_dir, "parks")), config)
    sized = F.when(F.col("acres").isNotNull(), F.struct((-F.col("acres")).alias("order"), "name"))
    bike = assets.stage_bike_network(asset_layer(spark, source_dir, "bike_network"))
    network = assets.bike_by_facility(bike).agg(F.sum("miles").alias("miles"), F.coalesce(F.sum("segments"), F.lit(0)).alias("segments"))
    recent = F.when(F.col("year_built") >= config.as_of_local.year - recent_years, F.col("miles_built"))
    return reduce(DataFrame.unionByName, [
        page("parks", parks.agg(F.count(F.lit(1)).alias("parks"), F.sum("acres").alias("acres"), F.max("acres").alias("largest"), F.min(sized)["name"].alias("named")), F.col("named")),
        page("bike", network),
        page("bike", assets.bike_by_year(bike, config).agg(F.max("year_built").alias("newest_year"), F.sum(recent).alias("recent_miles"))),
        page("historic", assets.historic_summary(historic_frame(spark, source_dir, config, tagged=False))),
        page("housing", asset_layer(spark, source_dir, "housing_projects").agg(
            F.count(F.lit(1)).alias("projects"), F.sum("total_unit").alias("total_units"), F.sum("regulated_units").alias("regulated_units"))),
    ])


def asset_map(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parks, heritage trees and housing projects as map markers, sized by acreage, trunk diameter or regulated units."""
    rows = read_raw(spark, source_dir, "city_assets")
    layer, size = F.col("layer"), F.col("size")
    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & ~F.isnan("longitude") & ~F.isnan("latitude")
    shown = (((layer == "parks") & F.col("NAME").isNotNull() & within_box(F.col("longitude"), F.col("latitude"), config.lon_bounds, config.lat_bounds))
             | ((layer == "heritage_trees") & F.col("delist_date").isNull() & located) | ((layer == "housing_projects") & located))
    by_layer = lambda park, tree, project: F.when(layer == "parks", park).when(layer == "heritage_trees", tree).otherwise(project)
    nothing = F.lit(None)
    markers = rows.filter(shown).select(
        "layer", F.col("OBJECTID").cast("long").alias("objectid"), by_layer(F.col("NAME"), assets.label_or(F.col("common"), "Unknown"), F.col("project_name")).alias("label"),
        by_layer(nothing, F.col("neighborhood"), nothing).cast("string").alias("neighborhood"),
        by_layer(F.col("ACRES"), F.col("diameter"), F.col("regulated_units")).cast("double").alias("size"),
        by_layer(nothing, nothing, F.col("total_unit")).cast("int").alias("total_units"), "longitude", "latitude")
    radius = by_layer(F.when(size >= 0, F.sqrt(size) * 40 + 60), size * 6, size * 3)
    return markers.select("layer", "objectid", "label", "neighborhood", "size", "total_units", radius.alias("radius"), "longitude", "latitude")


def growth_boundary_outline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The growth boundary's area in square miles and its main ring."""
    return read_raw(spark, source_dir, "growth_boundary").orderBy("ordinal").limit(1).select(
        round_half_away(F.col("AREA") / assets.SQFT_PER_SQMI, 1).alias("area_sqmi"), main_ring(parse_rings(F.col("geometry_json"))).alias("boundary"))


def permits_by_growth_boundary(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Permits and new homes per year inside and outside the main ring of the growth boundary."""
    boundary = read_raw(spark, source_dir, "growth_boundary").orderBy("ordinal").limit(1).select(
        F.col("ordinal").cast("int").alias("ordinal"), F.lit("inside").alias("name"), main_ring(parse_rings(F.col("geometry_json"))).alias("ring"))
    box = ring_bbox(F.col("ring"))
    boundary = boundary.filter(F.col("ring").isNotNull()).select("*", F.size("ring").alias("n_vertices"), *(box[c].alias(c) for c in ("min_lon", "max_lon", "min_lat", "max_lat")))
    dated = permits_frame(spark, source_dir, config, tagged=False).filter(F.col("issue_date").isNotNull()).select("issue_date", "new_units", "longitude", "latitude")
    unlocated = F.col("longitude").isNull() | F.col("latitude").isNull() | F.isnan("longitude") | F.isnan("latitude")
    side = F.when(unlocated, "unlocated").otherwise(F.coalesce("side", F.lit("outside")))
    return (tag_points(dated, boundary, out="side", config=config).groupBy(F.year("issue_date").alias("year"), side.alias("side"))
            .agg(F.count(F.lit(1)).alias("permits"), F.sum("new_units").cast("double").alias("new_units")))


def air_travel_drop_from_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers per airport, month and year, and how far each year lies below the best complete one."""
    months = read_raw(spark, source_dir, "air_travel").filter(F.col("passengers").isNotNull())
    monthly = months.select("airport", F.lit("month").alias("grain"), F.make_date("year", "month", F.lit(1)).alias("period"), "passengers",
                            F.lit(1).cast("long").alias("months_reported"), F.lit(None).cast("double").alias("drop_pct"))
    years = months.groupBy("airport", "year").agg(F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("months_reported"))
    peaks = years.filter(F.col("months_reported") == 12).groupBy("airport").agg(F.max("passengers").alias("peak"))
    drop = F.when(F.col("peak") != 0, (1 - F.try_divide("passengers", "peak")) * 100)
    yearly = years.join(peaks, "airport", "left").select("airport", F.lit("year").alias("grain"), F.make_date("year", F.lit(1), F.lit(1)).alias("period"),
                                                         "passengers", "months_reported", drop.alias("drop_pct"))
    return monthly.unionByName(yearly)


def marriages_by_county(sheet_rows: DataFrame) -> DataFrame:
    """One row per year sheet and county, from ``report, sheet, row_no, cells``.

    A sheet's name is its year, with a p for preliminary counts; other sheets are
    skipped.  Row 1 names the columns.  The first row of a county counts.
    """
    name = F.regexp_replace("sheet", r"(?U)\s+", "")
    rows = sheet_rows.withColumn("name", name).filter(F.col("name").rlike(r"^[0-9]+[pP]?$"))
    headers = rows.filter(F.col("row_no") == 1).groupBy("report", "sheet").agg(
        F.first(F.transform("cells", lambda c: F.lower(utrim(c)))).alias("header"))
    county = F.lower(utrim(F.try_element_at("cells", F.lit(1))))
    first = (rows.filter(F.col("row_no") > 1).withColumn("county", county).filter(F.col("county") != "")
             .groupBy("report", "sheet", "name", "county").agg(F.min_by("cells", "row_no").alias("cells")))

    def count(column: str) -> Column:
        place = F.array_position("header", column).cast("int")
        cell = utrim(F.try_element_at("cells", F.when(place > 0, place)))
        return F.when(cell.rlike(r"^[+-]?[0-9]+$"), cell.try_cast("long"))

    share = F.when(F.col("total") > 0, round_half_away(F.lit(100.0) * F.col("same_sex") / F.nullif("total", F.lit(0)), 1))
    return (first.join(headers, ["report", "sheet"], "left").withColumn("total", count("total")).withColumn("same_sex", count("same sex"))
            .filter(F.col("total").isNotNull())
            .select("report", "sheet", "county", F.regexp_extract("name", "^[0-9]+", 0).try_cast("int").alias("year"), "total", "same_sex",
                    share.alias("same_sex_pct"), F.lower("name").endswith("p").alias("preliminary")))


def marriage_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marriages per county and year; fails when no sheet has a usable row."""
    counted = marriages_by_county(read_raw(spark, source_dir, "marriage_records"))
    if counted.isEmpty():
        raise SheetError("no sheet has a usable county row")
    return counted


def marriage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county the latest final year with its same-sex share, and the year with the most marriages, preliminary ones included."""
    known = F.col("year").isNotNull()
    latest = F.min(F.when(~F.col("preliminary") & known, F.struct((-F.col("year")).alias("order"), "sheet", "year", "total", "same_sex_pct")))
    peak = F.min(F.struct((-F.col("total")).alias("order"), (~known).alias("undated"), "year", "total"))
    return marriage_annual(spark, source_dir).groupBy("report", "county").agg(latest.alias("latest"), peak.alias("peak")).select(
        "report", "county", F.col("latest.year").alias("latest_year"), F.col("latest.total").alias("latest_total"),
        F.col("latest.same_sex_pct").alias("latest_same_sex_pct"), F.col("peak.year").alias("peak_year"), F.col("peak.total").alias("peak_total"))


def housing_transit_access(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """The nearest boardable transit stop of every housing project; unlocated projects keep their row."""
    projects = asset_layer(spark, source_dir, "housing_projects").select(
        F.col("OBJECTID").cast("long").alias("objectid"), "project_name", "regulated_units", "longitude", "latitude")
    stops = stops_frame(spark, source_dir, config).select("feed_id", "stop_id", "stop_name", "longitude", "latitude")
    found = nearest_places(projects, stops, ["feed_id", "stop_id"])
    return projects.join(found, ["longitude", "latitude"], "left").select(
        "objectid", "project_name", "regulated_units", "nearest.feed_id", "nearest.stop_id", "nearest.stop_name", "nearest.distance_m")
