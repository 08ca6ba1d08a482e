"""What the dashboard's pages read: any mart by name, and the overview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.numeric import round_half_away
from civitas.operators.paging import PageError, rows_of_mart
from civitas.plans import assets, inventories
from civitas.plans.build import BUILDERS, KEYS, STREAMS, Warehouse, build_provenance, check_summary, data_checks
from civitas.sources.raw import read_raw

# Marts that a build doesn't write: their key and the job that returns them.
JOBS = {
    "parks_by_size_class": (("size_class",), inventories.parks_by_size_class),
    "historic_choropleth": (("ordinal",), inventories.historic_choropleth),
    "historic_by_decade": (("decade",), inventories.historic_by_decade),
    "housing_by_year": (("year",), inventories.housing_by_year),
    "bike_miles_by_year": (("year_built",), inventories.bike_miles_by_year),
    "asset_breakdowns": (("breakdown", "label"), inventories.asset_breakdowns),
    "permits_by_growth_boundary": (("year", "side"), inventories.permits_by_growth_boundary),
    "air_travel_drop_from_peak": (("airport", "grain", "period"), inventories.air_travel_drop_from_peak),
    "marriage_annual": (("report", "sheet", "county"), inventories.marriage_annual),
    "housing_transit_access": (("objectid",), inventories.housing_transit_access),
    "build_provenance": (KEYS["build_provenance"], build_provenance),
    "data_checks": (KEYS["data_checks"], data_checks),
    "check_summary": (KEYS["check_summary"], check_summary),
}


def mart_rows(spark: SparkSession, source_dir: str, name: str = "crime_by_neighborhood_month", limit: int = 100, offset: int = 0,
              config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """One page of the mart called ``name``, in the order of its key, with its full row count."""
    if not 1 <= limit <= 10_000 or offset < 0:
        raise PageError(f"no page of {limit} rows from {offset}")
    w = Warehouse(spark, source_dir, config, snapshots=False)
    if name in KEYS and name in BUILDERS and not name.endswith("_ingest"):
        return rows_of_mart(w.table(name), KEYS[name], limit, offset)
    if name in STREAMS and not name.endswith("_ingest"):
        return rows_of_mart(STREAMS[name](w), KEYS[name], limit, offset)
    if name in JOBS:
        return rows_of_mart(JOBS[name][1](spark, source_dir), JOBS[name][0], limit, offset)
    if name == "overview_page":
        return rows_of_mart(overview_page(spark, source_dir, config), ["topic"], limit, offset)
    raise PageError(f"there is no mart called {name!r}")


def overview_page(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """One headline number per topic, each from the topic's mart."""
    w = Warehouse(spark, source_dir, config, snapshots=False)
    count = F.count(F.lit(1))

    def of_latest(df: DataFrame, year: str, value: str) -> tuple[DataFrame, Column]:
        """``value`` summed over the latest year: the largest pair of a year and its sum."""
        return df.groupBy(year).agg(F.sum(value).alias("value")), F.max_by("value", year)

    travel = inventories.air_travel_drop_from_peak(spark, source_dir).filter("grain = 'year' and months_reported = 12")
    network = inventories.bike_miles_by_year(spark, source_dir, config)
    boundary = read_raw(spark, source_dir, "growth_boundary")
    topics: dict[str, tuple[DataFrame, Column]] = {
        "permits": (w.table("permits_monthly"), F.sum("permit_count")),
        "parks": (inventories.parks_by_size_class(spark, source_dir, config), F.sum("park_count")),
        "crime": (w.table("crime_by_type"), F.sum("offense_count")),
        "service_requests": (w.table("service_requests_summary"), F.sum("total_requests")),
        "transit": (w.table("transit_summary"), F.sum("total_stops")),
        "rentals": (w.table("rentals_map"), count),
        "historic": (inventories.historic_frame(spark, source_dir, config, tagged=False), count),
        "river": (w.table("river_monthly"), F.avg("avg_cfs")),
        "weather": (w.table("weather_annual"), F.avg("total_precip_in")),
        # A mean of monthly means, each weighing as much as it has scores
        "inspections": (w.table("inspections_monthly").filter("avg_score is not null"),
                        F.try_divide(F.sum(F.col("avg_score") * F.col("scored")), F.sum("scored"))),
        "air_quality": of_latest(w.table("air_quality_bad_days"), "year", "unhealthy_days"),
        "trees": (w.table("trees_summary"), F.sum("total_trees")),
        "heritage_trees": (inventories.heritage_trees_summary(spark, source_dir), F.sum("total_trees")),
        "bike": (network, F.max_by("cumulative_miles", "year_built")),
        "housing": (inventories.asset_layer(spark, source_dir, "housing_projects"), F.sum("regulated_units")),
        "air_travel": of_latest(travel, "period", "passengers"),
        "marriages": of_latest(inventories.marriage_annual(spark, source_dir).filter("not preliminary"), "year", "total"),
        "growth_boundary": (boundary, round_half_away(F.max_by("AREA", -F.col("ordinal")) / assets.SQFT_PER_SQMI, 1)),
    }
    page = None
    for topic, (mart, value) in topics.items():
        row = mart.agg(value.cast("double").alias("value")).select(F.lit(topic).alias("topic"), "value")
        page = row if page is None else page.unionByName(row)
    return page
