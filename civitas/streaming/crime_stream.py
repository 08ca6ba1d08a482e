"""Crime reports as a stream: staged continuously, counted per hour.

Pages of raw reports land as Parquet files in a landing folder.  The ingest
stream cleans them with the batch staging expressions, drops undated and
future reports, keeps one row per OBJECTID with streaming de-duplication
(no watermark: a copy that lands weeks later is still recognised) and tags
each row with a stream-static join to the polygon candidates.  The Parquet
sink and the checkpoint together make the staged table exactly-once: after
a stop, a restart resumes from the last committed batch.

The hourly stream reads the staged table as a stream and keeps counts per
neighborhood and report hour in update mode, so a late report bumps its own
past hour.  Update mode emits the full new count of every changed group, so
each batch only appends its changed rows, tagged with the batch id, and the
current count of a group is its row from the newest batch.  A batch costs
what it changed, not the size of the table, and a replayed batch rewrites
its own file with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.config import DEFAULT_CONFIG, CityConfig
from civitas.operators.spatial import tag_points
from civitas.plans.crime import clean_crime, finish_crime
from civitas.streaming.versioned import VersionedTable

RAW_CRIME_SCHEMA = T.StructType([
    T.StructField("OBJECTID", T.LongType()),
    T.StructField("REPORTED_DATETIME", T.LongType()),
    T.StructField("CategoryName", T.StringType()),
    T.StructField("OffenseGroupDescription", T.StringType()),
    T.StructField("CrimeType", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STAGED_CRIME_SCHEMA = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("reported_date", T.DateType()),
    T.StructField("reported_hour", T.IntegerType()),
    T.StructField("reported_weekday", T.StringType()),
    T.StructField("crime_against", T.StringType()),
    T.StructField("offense_group", T.StringType()),
    T.StructField("crime_type", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("hood_name", T.StringType()),
])

HOURLY_SCHEMA = "hood_name string, window_start timestamp_ntz, offense_count long"
HOURLY_LOG_SCHEMA = HOURLY_SCHEMA + ", batch_id long"


def staged_crime_stream(raw_stream: DataFrame, polys: DataFrame, config: CityConfig = DEFAULT_CONFIG) -> DataFrame:
    """The staged crime rows of a raw report stream (same columns as the batch table)."""
    return finish_crime(tag_points(clean_crime(raw_stream, config), polys, config=config))


def run_crime_ingest(spark: SparkSession, landing_dir: str, polys: DataFrame, table_dir: str,
                     checkpoint_dir: str, config: CityConfig = DEFAULT_CONFIG,
                     files_per_batch: int | None = None) -> DataFrame:
    """Process every landed page not yet committed, then return the staged table.

    ``files_per_batch`` caps the files per micro-batch (all available when None).
    """
    reader = spark.readStream.schema(RAW_CRIME_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(landing_dir)
    query = (staged_crime_stream(raw, polys, config).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start(table_dir))
    query.awaitTermination()
    return spark.read.schema(STAGED_CRIME_SCHEMA).parquet(table_dir)


def hourly_counts(staged_stream: DataFrame) -> DataFrame:
    """Running offense counts per neighborhood and report hour (city wall clock)."""
    return (staged_stream.groupBy("hood_name", F.date_trunc("hour", "reported_at").cast("timestamp_ntz")
                                  .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("offense_count")))


def append_changed_counts(table: VersionedTable, compact_every: int = 20):
    """foreachBatch handler: log the batch's changed groups with their new counts,
    and fold the log into a base every ``compact_every`` batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("hood_name", "window_start", "offense_count",
                                 F.lit(batch_id).cast("long").alias("batch_id")), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            state = table.read(before=batch_id + 1).groupBy("hood_name", "window_start").agg(
                F.max_by("offense_count", "batch_id").alias("offense_count"), F.max("batch_id").alias("batch_id"))
            table.compact(state, batch_id)
    return handle


def current_counts(table: VersionedTable) -> DataFrame:
    """The newest logged count of every (neighborhood, hour) group."""
    return (table.read().groupBy("hood_name", "window_start")
            .agg(F.max_by("offense_count", "batch_id").alias("offense_count")))


def run_hourly_counts(spark: SparkSession, table_dir: str, counts_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None, compact_every: int = 20) -> DataFrame:
    """Fold every new staged row into the hourly counts, then return the current counts."""
    reader = spark.readStream.schema(STAGED_CRIME_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    staged = reader.parquet(table_dir)
    table = VersionedTable(spark, counts_dir, HOURLY_LOG_SCHEMA, mode="append")
    query = (hourly_counts(staged).writeStream.outputMode("update").foreachBatch(append_changed_counts(table, compact_every))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_counts(table)
