"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, source_dir)``.  Its result is written
as Parquet and read again as the documents of the next one, so a lost executor
never reaches back beyond the stage that runs.  All stages but the last return the
columns of the documents they got.  Rows that share a doc_id but not the text are
judged each by its own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.decontaminate import contamination
from civitas.llm.exact import exact_duplicates, text_digest
from civitas.llm.inputs import text_key
from civitas.llm.language import with_known_language
from civitas.llm.packing import pack_documents
from civitas.llm.simhash import near_duplicates
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read


def _having(docs: DataFrame, kept: DataFrame, key: Callable[[Column], Column], once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose doc_id and ``key`` of the text are in ``kept``, its first two columns.

    With ``once``, only the longest of the rows stays that share an id and a text but for
    white space.  Rows travel as one value, so none of their columns can clash with those added here.
    """
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), key(F.col("text")).alias("key"))
    left = marked.join(kept.toDF("id", "key"), ["id", "key"], "left_semi")
    if once:
        same = F.col("key") if key is text_digest else text_digest(F.col("row.text"))  # the join's own key needs no further shuffle
        copies = Window.partitionBy("id", same).orderBy(F.length("row.text").desc_nulls_last())
        left = left.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    return left.select("row.*")


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found; documents without a recognisable language go."""
    return with_known_language(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the longest of the documents whose texts are equal but for white space."""
    return _having(docs, exact_duplicates(docs).where("kept").select("doc_id", "text_sha256"), text_digest, once=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group whose SimHash fingerprints are linked."""
    return _having(docs, near_duplicates(docs).where("doc_id = component_id").select("doc_id", "text_key"), text_key, once=True)


def without_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without a passage of any of the ``items`` (``item_id, text``)."""
    found = contamination(docs, items)
    return _having(docs, found.where("size(hits) = 0").select("doc_id", "text_key"), text_key)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that contain a passage of the benchmark."""
    return without_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the landed documents and returns the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_and_read(stage(spark, docs, source_dir), run_dir(spark, "corpus-pipeline"))
    return docs
