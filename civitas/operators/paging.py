"""Serving a page of a table in a stable order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.operators.ordered import OrderedTable

MAX_PAGE = 10_000
#: Pages that start further down are read from a table in key order.
DEEP = 100_000


class PageError(ValueError):
    """A page request outside the allowed bounds."""


def page_rows(df: DataFrame, order: Sequence[str], limit: int = 100, offset: int = 0,
              total_col: str = "total_rows") -> DataFrame:
    """Rows ``offset`` .. ``offset + limit`` in ``order``, each with the table's row count.

    ``order`` must be a key of the table so the page is the same on every
    call.  The row count is one distributed count; the page itself is a
    top (offset + limit) rows per task, merged before the page is cut.  Beyond
    ``DEEP`` rows the table is written in key order first, and only the parts
    with the page are read; to serve many pages, keep the ``OrderedTable``.
    """
    if not 1 <= limit <= MAX_PAGE:
        raise PageError(f"limit must be within 1..{MAX_PAGE}, got {limit}")
    if offset < 0:
        raise PageError(f"offset must not be negative, got {offset}")
    if offset > DEEP:
        page, total = OrderedTable.write(df, order).page(limit, offset)
        return page.withColumn(total_col, F.lit(total).cast("long"))
    total = df.count()
    page = df.orderBy(*[F.asc_nulls_last(c) for c in order]).offset(offset).limit(limit)
    return page.withColumn(total_col, F.lit(total).cast("long"))


def rows_of_mart(df: DataFrame, key: Sequence[str], limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of any table in one shape: ``position, total_rows, columns, values``, with values as text."""
    page = page_rows(df, key, limit, offset, total_col="total rows")
    place = F.row_number().over(Window.orderBy(*[F.asc_nulls_last(c) for c in key]))  # over one page
    return page.select((place + offset).cast("long").alias("position"), F.col("total rows").alias("total_rows"),
                       F.array(*map(F.lit, df.columns)).alias("columns"), F.array(*(F.col(f"`{c}`").cast("string") for c in df.columns)).alias("values"))
