"""River gauge JSON responses to daily discharge rows.

Only the first series of a response and the first value block of that
series are read; the value ``-999999`` marks a missing reading and is
dropped.  A qualifier ``P`` marks a provisional value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.sources.sinks import EmptyTableError

# Missing-value sentinel of the gauge service.
MISSING_VALUE = -999999.0

GAUGE_SCHEMA = (
    "struct<value: struct<timeSeries: array<struct<values: array<struct<"
    "value: array<struct<value: string, qualifiers: array<string>, dateTime: string>>>>>>>>"
)


def _entries(payloads: DataFrame) -> DataFrame:
    doc = F.from_json(F.col("payload"), GAUGE_SCHEMA)
    first_series = F.try_element_at(doc.getField("value").getField("timeSeries"), F.lit(1))
    first_block = F.try_element_at(first_series.getField("values"), F.lit(1))
    return payloads.select("site_no", "fetched_at", first_series.isNotNull().alias("has_series"),
                           first_block.getField("value").alias("entries"))


def parse_gauge_payloads(payloads: DataFrame) -> DataFrame:
    """One row per entry of each payload's first series, sentinels dropped, repeats kept."""
    exploded = _entries(payloads).select("site_no", F.explode("entries").alias("e"))
    value = F.col("e.value").try_cast("double")
    return exploded.filter(value.isNull() | (value != MISSING_VALUE)).select(
        "site_no",
        F.try_to_date(F.substring("e.dateTime", 1, 10), "yyyy-MM-dd").alias("obs_date"),
        value.alias("discharge_cfs"),
        F.coalesce(F.array_contains("e.qualifiers", "P"), F.lit(False)).alias("provisional"),
    )


def validate_series(payloads: DataFrame) -> None:
    """Fail when a payload has no series, or only missing-value entries."""
    usable = F.exists(F.coalesce(F.col("entries"), F.array()),
                      lambda e: F.coalesce(e.getField("value").try_cast("double") != MISSING_VALUE, F.lit(False)))
    bad = (_entries(payloads).filter(~F.col("has_series") | ~usable)
           .select("site_no", "fetched_at").limit(10).collect())
    if bad:
        raise EmptyTableError(f"gauge payloads without a usable series: {[tuple(r) for r in bad]!r}")
