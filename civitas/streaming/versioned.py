"""Append logs that micro-batches write to, safely across restarts.

Structured Streaming replays a micro-batch with the same batch id after a
failure.  Each batch therefore writes its rows under its own version folder
(overwriting any half-written attempt) and then records the version in a
small commit log; readers see the logged versions only.  A replayed batch
reads the log as of the versions before it, so it computes and writes the
same rows again: no row is lost or counted twice.

Compaction writes the current state as a base for a version; readers start
at the newest base and add only the versions after it, so the log a reader
scans stays short however long the stream runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitas.sources.sinks import append_rows, read_appended

_LOG_SCHEMA = "version long, path string, is_base boolean"


class VersionedTable:
    """A table grown by one folder of rows per batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, mode: str = "append"):
        if mode != "append":
            raise ValueError(f"unknown mode {mode!r}")
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def read(self, before: int | None = None) -> DataFrame:
        """Every row as of the versions logged before ``before`` (all when None):
        the newest base, then the versions after it."""
        log = read_appended(self.spark, self._log_path, _LOG_SCHEMA)
        if before is not None:
            log = log.filter(F.col("version") < before)
        entries = {(r["version"], r["path"], bool(r["is_base"])) for r in log.collect()}
        bases = [(v, p) for v, p, is_base in entries if is_base]
        if bases:
            # Replayed compactions leave equal bases under several paths; read one.
            start, base_path = max(bases)
            paths = [base_path] + sorted({p for v, p, is_base in entries if not is_base and v > start})
        else:
            paths = sorted({p for _, p, _ in entries})
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``version`` (idempotent for a replayed version) and log it."""
        path = f"{self.root}/v={version:020d}"
        df.write.mode("overwrite").parquet(path)
        append_rows(self.spark.createDataFrame([(version, path, False)], _LOG_SCHEMA), self._log_path)

    def compact(self, state: DataFrame, version: int) -> None:
        """Write ``state`` (the table as of ``version``, included) as the new base.

        Each attempt writes a fresh folder, so a replayed compaction can read
        the base of its first attempt while writing its own.
        """
        path = f"{self.root}/base={version:020d}-{uuid.uuid4().hex[:8]}"
        state.write.mode("overwrite").parquet(path)
        append_rows(self.spark.createDataFrame([(version, path, True)], _LOG_SCHEMA), self._log_path)
