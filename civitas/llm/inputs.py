"""The columns that operators on documents read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def given_texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id long, text string`` and ``more`` string columns of ``docs``; rows without a doc_id are left out."""
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("text", *more)))


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share a doc_id."""
    return F.xxhash64(text)
