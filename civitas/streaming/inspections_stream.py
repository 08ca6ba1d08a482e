"""Inspection pages as a stream, upserted into the latest-inspection table.

The first copy of every inspection id, in arrival order (page, then row),
is kept by a streaming aggregation: ``min_by`` over the arrival position,
with its running value in the state store and the checkpoint.  In update
mode each micro-batch emits the first copy of every id it touched, and the
batch handler logs it with its arrival position.  An earlier page that lands
late thus replaces the copy that a later page brought, whatever permit or
program that one named.  The latest-per-permit table merges the log by id and
then by permit, with the expressions of the batch staging.  A batch costs what
it touched, and a replayed batch rewrites its own log file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civitas.plans.inspections import first_copies, latest, stage_inspections
from civitas.streaming.versioned import VersionedTable

RAW_INSPECTION_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in (
        "inspectionID", "permitID", "establishmentName", "addressLine1", "addressLine2", "city", "zip",
        "inspectionType", "purpose", "permitType", "inspectionDate", "score", "programName")],
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
])


def first_copy_stream(raw_stream: DataFrame) -> DataFrame:
    """The first copy of each named inspection id so far (stateful, update mode)."""
    return first_copies(raw_stream)


def log_first_copies(copies: VersionedTable, compact_every: int = 20):
    """foreachBatch handler: log the first copy of every inspection id the batch touched,
    and fold the log into a base every ``compact_every`` batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        copies.write(batch.select(*RAW_INSPECTION_SCHEMA.names), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            copies.compact(first_copies(copies.read(before=batch_id + 1)), batch_id)
    return handle


def current_latest(copies: VersionedTable) -> DataFrame:
    """The latest-per-permit table: the newest inspection of each permit by the first copies logged."""
    return latest(stage_inspections(copies.read()))


def run_latest_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None, compact_every: int = 20) -> DataFrame:
    """Merge every landed page not yet processed, then return the latest table.

    ``files_per_batch`` caps the files per micro-batch (all available when None).
    """
    copies = VersionedTable(spark, f"{state_dir}/first_copies", RAW_INSPECTION_SCHEMA)
    reader = spark.readStream.schema(RAW_INSPECTION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(landing_dir)
    query = (first_copy_stream(raw).writeStream.outputMode("update").foreachBatch(log_first_copies(copies, compact_every))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_latest(copies)
