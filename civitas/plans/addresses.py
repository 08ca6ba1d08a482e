"""What the city knows about each street address, over several feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.functions.text import one_spaced
from civitas.plans.inventories import asset_layer
from civitas.plans.permits import permits_frame
from civitas.plans.rentals import rentals_frame
from civitas.sources.raw import read_raw

#: What each source tells about an address; a source leaves out what it doesn't know.
FACTS = {"permits": "long", "last_issue_date": "date", "rentals": "long", "establishments": "long", "housing_projects": "long", "regulated_units": "long"}


def _facts(rows: DataFrame, address: str, **known: Column) -> DataFrame:
    """One row of ``FACTS`` per row that has an address."""
    facts = rows.select(F.lower(one_spaced(F.col(address))).alias("address"),
                        *(known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FACTS.items()))
    return facts.filter("address != ''")


def profile_addresses(permits: DataFrame, rentals: DataFrame, inspections: DataFrame, housing: DataFrame) -> DataFrame:
    """One row per address of any source, with the number of rows that each has there.

    Addresses are the same if they differ only in case and spacing; rows without
    one are left out.  ``inspections`` are raw rows: an establishment counts once at each of its addresses.
    ``last_issue_date`` and ``regulated_units`` are NULL where no row has a value.
    """
    one = F.lit(1)
    places = inspections.filter("programName = 'Food'").select(F.lower(one_spaced(F.col("addressLine1"))).alias("place"), "permitID").distinct()
    stacked = reduce(DataFrame.unionByName, [
        _facts(permits, "address", permits=one, last_issue_date=F.col("issue_date")),
        _facts(rentals, "address", rentals=one),
        _facts(places, "place", establishments=F.col("permitID").isNotNull().cast("int")),
        _facts(housing, "property_address", housing_projects=one, regulated_units=F.col("regulated_units")),
    ])
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    # Sums are combined before the shuffle, so a hot address sends one row per map task
    return stacked.groupBy("address").agg(count("permits"), F.max("last_issue_date").alias("last_issue_date"), count("rentals"), count("establishments"),
                                          count("housing_projects"), F.sum("regulated_units").alias("regulated_units"))


def address_profile(spark: SparkSession, source_dir: str, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Permits, short-term rentals, food establishments and affordable housing at each address."""
    return profile_addresses(permits_frame(spark, source_dir, config, tagged=False), rentals_frame(spark, source_dir, config),
                             read_raw(spark, source_dir, "food_inspections"), asset_layer(spark, source_dir, "housing_projects"))
