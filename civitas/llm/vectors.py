"""Integer vectors in chunks, for operators that pass over the same vectors many times.

A chunk is one row that holds a few thousand vectors, so a task works on whole
matrices and no vector leaves the partition it was read in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are at most this large, so that a squared distance fits a long.
MOST = 1 << 27
SCALE = 1024


def integer_vectors(vectors: DataFrame, dimensions: int, *more: str) -> DataFrame:
    """``vec_id long``, the columns ``more`` as longs and ``vector array<long>``: each component times 1024, rounded down.

    Rows whose ``embedding`` is null, has another number of components, or holds
    a null, NaN or infinite one are left out.  A component beyond ``MOST`` fails the job.
    """
    usable = F.expr(f"size(embedding) = {dimensions} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    too_large = F.raise_error(F.lit(f"a vector component is larger than {MOST // SCALE}"))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) <= MOST // SCALE, F.floor(x.cast("double") * SCALE)).otherwise(too_large.cast("long")))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), *(F.col(c).cast("long") for c in more), whole.alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def exact_type(*values: np.ndarray) -> type:
    """The fastest type in which squared distances between these vectors are exact."""
    most = max((int(np.abs(v).max(initial=0)) for v in values), default=0)
    return np.float64 if 4 * most * most * values[0].shape[-1] < 1 << 53 else np.int64


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From each row of ``points`` to each row of ``centres``; both have a type from ``exact_type``."""
    return (points * points).sum(1)[:, None] - 2 * (points @ centres.T) + (centres * centres).sum(1)


def added_up(rows: DataFrame, column: Column | str, size: int) -> np.ndarray:
    """The sum of a column of equally long arrays, place by place: ``size`` numbers reach the driver."""
    out = np.zeros(size, np.int64)
    for place, total in rows.select(F.posexplode(column).alias("place", "value")).groupBy("place").agg(F.sum("value")).collect():
        out[place] = total
    return out
