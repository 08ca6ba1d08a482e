"""Which reports repeat earlier ones made close by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.operators.nearest import EARTH_RADIUS_M, great_circle_m


def _cells(longitude: Column, latitude: Column, size: float, reach: float) -> Column:
    """The cubes of ``size`` metres, on a grid through the globe, that lie within ``reach`` of a position.

    Cubes are as wide at the poles and the date line as anywhere else.
    """
    lon, lat = F.radians(longitude), F.radians(latitude)
    along = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    x, y, z = (F.sequence(F.floor((c * EARTH_RADIUS_M - reach) / size), F.floor((c * EARTH_RADIUS_M + reach) / size)) for c in along)
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(z, lambda k: F.struct(i.alias("x"), j.alias("y"), k.alias("z")))))))


def earlier_nearby(reports: DataFrame, metres: float, seconds: int) -> DataFrame:
    """``kind, id, earlier, first_id`` for each of the ``reports``: ``kind, id, second, longitude, latitude``.

    ``earlier`` counts the reports of the same kind at most ``metres`` away and at
    most ``seconds`` before, but not at the same time.  ``first_id`` is the first of them, the smallest id on
    ties, or NULL.  Every report needs a position and an id of its own within its kind.

    Time is cut into periods of that length, so a report's predecessors lie in its own
    period and the one before.  Each place with a report in a period gets the reports near
    it from both, in order of time; running counts over them answer for
    all reports at the place.  So the work grows with reports times places near them, not with pairs of
    reports, and a place with very many reports is dealt out by period.
    """
    place = ["kind", "period", "longitude", "latitude"]
    period = F.floor(F.col("second") / seconds)
    asked = reports.withColumn("period", period)
    places = asked.select(*place).distinct().withColumn("cell", F.explode(_cells(F.col("longitude"), F.col("latitude"), 2 * metres, metres + 0.01)))
    heard = reports.select("kind", F.explode(F.array(period, period + 1)).alias("period"), F.col("longitude").alias("from_lon"), F.col("latitude").alias("from_lat"),
                           "second", F.col("id").alias("heard"), _cells(F.col("longitude"), F.col("latitude"), 2 * metres, 0.0)[0].alias("cell"))
    near = (places.join(heard, ["kind", "period", "cell"])
            .filter(great_circle_m(F.col("longitude"), F.col("latitude"), F.col("from_lon"), F.col("from_lat")) <= metres)
            .select(*place, "second", "heard", F.lit(None).cast("string").alias("id"), F.lit(False).alias("opens")))
    # Each report asks twice: how many were heard since its time span opened, and how many since its own time
    asks = asked.select(*place, F.explode(F.array(*(F.struct((F.col("second") - back).alias("second"), F.lit(opens).alias("opens"))
                                                    for back, opens in ((seconds, True), (0, False))))).alias("ask"), "id")
    rows = near.unionByName(asks.select(*place, "ask.second", F.lit(None).cast("string").alias("heard"), "id", "ask.opens"))
    # From the latest back; at equal times the reports stand before the questions, with the smallest id last
    since = Window.partitionBy(*place).orderBy(F.desc("second"), F.desc_nulls_last("heard")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = rows.select("kind", "id", "opens", F.count("heard").over(since).alias("n"), F.last("heard", ignorenulls=True).over(since).alias("first_id")).filter("id is not null")
    counted = answers.groupBy("kind", "id").agg((F.max("n") - F.min("n")).alias("earlier"), F.max(F.when(F.col("opens"), F.col("first_id"))).alias("first_id"))
    return counted.withColumn("first_id", F.when(F.col("earlier") > 0, F.col("first_id")))
