"""Tables in key order, cut into parts of which any can be read alone.

A table is dealt into ranges of its key and written with one folder per range.
A directory has the rows (or any sum) of each part, a few numbers in all.  So a page
at any depth reads only the parts it lies in, and a running total needs no task that
sees the whole table: each part adds up its own rows and starts from what the parts
before it hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.session import run_dir
from civitas.sources.sinks import write_table

_PART = "__part"


def _ordering(key: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in key]


@dataclass
class OrderedTable:
    """``frame`` has the rows with the number of their part; ``key`` orders them without ties."""
    frame: DataFrame
    key: Sequence[str]

    @classmethod
    def write(cls, df: DataFrame, key: Sequence[str], parts: int | None = None) -> OrderedTable:
        """Writes ``df`` to the shared folder in ranges of ``key``; Spark chooses how many when ``parts`` is not given."""
        path = run_dir(df.sparkSession, "ordered")
        write_table(df.repartitionByRange(*([parts] if parts else []), *_ordering(key)).withColumn(_PART, F.spark_partition_id()), path, partition_by=[_PART])
        part = f"{_PART} int"
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), part])
        return cls(df.sparkSession.read.schema(schema).parquet(path), key)

    def starts(self, value: Column) -> list[tuple[int, object, object]]:
        """Per part, in order: its number, the sum of ``value`` over the parts before it, and that with its own."""
        total, out = 0, []
        for number, part in self.frame.groupBy(_PART).agg(F.sum(value).alias("total")).orderBy(_PART).collect():
            out.append((number, total, total + (part or 0)))
            total = out[-1][2]
        return out

    def page(self, limit: int, offset: int) -> tuple[DataFrame, int]:
        """Rows ``offset`` .. ``offset + limit`` from the parts that have them, and the number of all rows."""
        parts = self.starts(F.lit(1))
        mine = [(number, start) for number, start, end in parts if start < offset + limit and end > offset]
        rows = self.frame.filter(F.col(_PART).isin([number for number, _ in mine])).drop(_PART)
        skipped = offset - mine[0][1] if mine else 0
        return rows.orderBy(*_ordering(self.key)).offset(skipped).limit(limit), parts[-1][2] if parts else 0

    def running_total(self, value: Column, out: str) -> DataFrame:
        """Adds ``out``: the sum of ``value``, a whole number or a decimal, over the rows up to this one."""
        starts = self.starts(value)
        if not starts:
            return self.frame.drop(_PART).withColumn(out, value)
        kind = self.frame.select(F.sum(value).alias("total")).schema["total"].dataType.simpleString()
        before = self.frame.sparkSession.createDataFrame([(n, str(start)) for n, start, _ in starts], f"{_PART} int, before string")
        own = F.coalesce(F.sum(value).over(Window.partitionBy(_PART).orderBy(*_ordering(self.key)).rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
        return (self.frame.withColumn(out, own).join(F.broadcast(before), _PART)
                .withColumn(out, (F.col(out) + F.col("before").cast(kind)).cast(kind)).drop(_PART, "before"))
