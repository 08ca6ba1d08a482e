"""Writing tables.

Tables are replaced whole.  A raw table is never written empty: an empty
feed means the fetch went wrong, and an empty table would silently hide it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class EmptyTableError(RuntimeError):
    """A table that must have rows has none."""


def write_table(df: DataFrame, path: str, allow_empty: bool = True,
                compression: str = "zstd", partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table at ``path`` with ``df`` and return the path."""
    if not allow_empty and df.isEmpty():
        raise EmptyTableError(f"refusing to write an empty table to {path}")
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, allow_empty: bool = True) -> DataFrame:
    """Write ``df`` and return a DataFrame over the written files.

    Reading back cuts the lineage: later plans start at the written table,
    not at the raw feeds.
    """
    write_table(df, path, allow_empty=allow_empty)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, folder: str) -> str:
    """Add ``df`` to a log folder as one file in a subfolder of its own.

    Each append commits in its own subfolder, so appends from concurrent
    jobs never share the committer's working folder, and a reader sees an
    append whole or not at all.
    """
    path = f"{folder.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_appended(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Every row appended to a log folder by ``append_rows``; none if the folder doesn't exist.

    Any other failure to read it is raised: a log that can't be read isn't empty.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
