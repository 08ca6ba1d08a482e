"""Transit schedule archives landed as text lines.

Each row is one line of one member file of one feed.  Line 0 is the
header; its names (byte order mark removed) locate the columns of every
other line of that member, so extra columns and any column order are fine.
Fields are comma-separated, double quotes enclose a field and a doubled
quote inside stands for one.  Values stay text exactly as written; an
empty field is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.joins import join_lookup

# One field and the comma before it; a quoted field may hold commas and doubled quotes.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'


def _unquote(field):
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line):
    """A CSV line as an array of unquoted fields."""
    clean = F.regexp_replace(line, r"\r$", "")
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(_FIELD), F.lit(1)), _unquote)


def read_member(lines: DataFrame, member: str, columns: Sequence[str]) -> DataFrame:
    """Records of one member file: ``feed_id`` plus ``columns`` in that order.

    The header table (one row per feed) is joined to the data lines behind
    a size check, so lines are not shuffled while headers stay small.
    """
    own = lines.filter(F.col("member") == member)
    headers = own.filter(F.col("line_no") == 0).select(
        "feed_id",
        F.transform(split_fields(F.regexp_replace(F.col("line"), "^\ufeff", "")),
                    lambda name: F.regexp_replace(name, "^\ufeff", "")).alias("__header"))
    data = own.filter((F.col("line_no") > 0) & (F.regexp_replace(F.col("line"), r"\r$", "") != "")).select(
        "feed_id", "line_no", split_fields(F.col("line")).alias("__fields"))
    joined = join_lookup(data, headers, "feed_id", "inner")

    def field(name: str):
        pos = F.array_position(F.col("__header"), name).cast("int")
        value = F.try_element_at(F.col("__fields"), F.when(pos > 0, pos))
        return F.when(value != "", value)

    return joined.select("feed_id", *[field(c).alias(c) for c in columns])
