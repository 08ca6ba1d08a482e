"""Landed report files: CSV extracts, paged CSV reports, zipped archives, JSON record pages.

CSV and JSON are read by Spark's own readers (schema given, columns pruned,
filters pushed to the scan).  Zip archives are read member by member (see
``archives``).  Filters on zipped CSV run inside the decoder, since nothing
can be pushed through it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.operators.dedupe import first_per_key
from civitas.operators.joins import join_lookup
from civitas.sources.archives import ArchiveCsv, ArchiveLines, load_members
from civitas.sources.transit import split_fields


def read_csv_columns(spark: SparkSession, paths, columns: Sequence[str], null_tokens: Sequence[str] = ()) -> DataFrame:
    """Chosen columns of headed CSV files, all as text; empty fields (and ``null_tokens``) are NULL."""
    df = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(paths)
    out = df.select(*[F.col(f"`{c}`").alias(c) for c in columns])
    for token in null_tokens:
        out = out.select(*[F.when(F.col(f"`{c}`") != token, F.col(f"`{c}`")).alias(c) for c in columns])
    return out


# One CSV record and the line end before it; quoted fields may hold line breaks.
_RECORD = r'\r?\n((?:[^"\r\n]++|"(?:[^"]++|"")*+"|\r(?!\n)|")*+)'


def _with_page_numbers(files: DataFrame) -> DataFrame:
    """Add ``page_no``: the file's position in file name order.

    Only the file names are numbered (one small row per page), then joined
    back, so page contents never gather in one task.
    """
    pages = files.select("path").distinct().select(
        "path", F.dense_rank().over(Window.orderBy("path")).cast("int").alias("page_no"))
    return join_lookup(files, pages, "path")


def read_paged_csv(spark: SparkSession, paths) -> DataFrame:
    """Rows of a paged CSV report with lower-cased headers, ``page_no`` and ``row_no``.

    Pages are small files read whole (one task each), so row order within a
    page is exact; ``page_no`` follows file name order.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value"))
    lines = _with_page_numbers(files).select(
        "path", "page_no", F.posexplode(F.regexp_extract_all(F.concat(F.lit("\n"), "value"), F.lit(_RECORD), F.lit(1))).alias("line_no", "line"))
    header = (lines.filter(F.col("line_no") == 0)
              .select("path", F.transform(split_fields(F.col("line")), lambda h: F.lower(F.trim(h)))
                      .alias("header")))
    data = lines.filter((F.col("line_no") > 0) & (F.col("line") != "")).select(
        "path", "page_no", F.col("line_no").cast("int").alias("row_no"), split_fields(F.col("line")).alias("fields"))
    joined = join_lookup(data, header, "path")
    names = [r[0] for r in header.select(F.explode("header")).distinct().collect()]
    def field(name):
        pos = F.array_position(F.col("header"), name).cast("int")
        value = F.try_element_at(F.col("fields"), F.when(pos > 0, pos))
        return F.when(value != "", value)
    return joined.select(*[field(n).alias(n) for n in sorted(names)], "page_no", "row_no")


def read_records(spark: SparkSession, paths, record: T.StructType) -> DataFrame:
    """Every record of JSON-array pages with ``page_no``/``row_no``; a page that is not an array (an error object) gives none."""
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.from_json("value", T.ArrayType(record)).alias("records"))
    rows = _with_page_numbers(files).select(
        "page_no", F.posexplode(F.coalesce("records", F.array().cast(T.ArrayType(record)))).alias("pos", "r"))
    return rows.select(*[F.col(f"r.`{f.name}`").alias(f.name) for f in record.fields], "page_no",
                       F.col("pos").cast("int").alias("row_no"))


def read_record_pages(spark: SparkSession, paths, record: T.StructType, id_field: str) -> DataFrame:
    """Records of JSON-array pages, first copy of each id kept; records with a missing or blank id are dropped."""
    flat = read_records(spark, paths, record)
    named = flat.filter(F.col(id_field).isNotNull() & (F.trim(F.col(id_field)) != ""))
    return first_per_key(named, [id_field], ["page_no", "row_no"])


def read_archive_members(spark: SparkSession, paths, members: Sequence[str] = (
        "routes.txt", "stops.txt", "trips.txt", "calendar.txt")) -> DataFrame:
    """Text lines of chosen members of zip archives: one row per (feed, member, line).

    The feed id is the archive's file name.  Lines keep their text (BOM and
    quoting included) for ``read_member`` to parse by header name.
    """
    return load_members(spark, ArchiveLines, paths, members=list(members))


def read_zipped_csv(spark: SparkSession, paths, columns: Sequence[str], keep: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Rows of the first member of each zipped CSV, chosen columns as text, filtered while decoding.

    ``keep`` maps a column to its allowed values (state code, counties,
    sample durations...); rows outside are dropped inside the task, block by
    block, so a large archive never sits whole in memory.  Empty fields are NULL.
    """
    return load_members(spark, ArchiveCsv, paths, columns=list(columns), keep={c: list(v) for c, v in (keep or {}).items()})
