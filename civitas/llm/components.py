"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.session import run_dir
from civitas.sources.sinks import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """Links each node to the smallest node of its component.

    ``links`` has two long columns, ``a`` and ``b``.  The result, ``node,
    component``, leaves out nodes that are the smallest themselves.  Every round
    hangs the neighbours of each node on their smallest one, first the larger
    neighbours, then the smaller ones; the number of rounds grows with the
    logarithm of the component's size.  Rounds are written to the shared folder.
    """
    spark = links.sparkSession
    stars = write_and_read(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), run_dir(spark, "components"))
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        hung = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        stars = write_and_read(hung.select("link.*").where("a != b").distinct(), run_dir(spark, "components"))
