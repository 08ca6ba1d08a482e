"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Within a chunk, the sub-vectors of each part lie in Hilbert order, which keeps near
ones together, and are cut into flat blocks.  A block knows its sub-vectors' least
and greatest components (its box) and their sum.  In each round the distances between
box and entries leave a shortlist: entries that could be nearest to something in the
box.  Only these are compared with the block's sub-vectors, in exact integers; where
one entry is left, the block goes to it as a whole, by its sum.

Chunks are laid out once and never shuffled; a round sends one sum per entry and
component to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.vectors import added_up, exact_type, integer_vectors, matrix, squared_distances
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

BLOCK = 64

#: For each part: which vectors its sub-vectors belong to, in Hilbert order; the sub-vectors; the boxes and sums of their blocks.
_CHUNK = "vec_ids array<long>, labels array<long>, places binary, values binary, low binary, high binary, sums binary"
_CODED = "vec_id long, label long, codes binary, error long"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point on a Hilbert curve through the points' box; at most 64 components count."""
    points = points[:, :64]
    width = points.shape[1]
    bits = min(16, 64 // width)
    low = points.min(0)
    cells = (points - low).astype(np.float64) * ((1 << bits) - 1) / np.maximum(points.max(0) - low, 1)
    axes = np.ascontiguousarray(cells.T).astype(np.uint64)
    bit = [np.uint64(1 << b) for b in range(bits)]
    one = np.uint64(1)
    for top in reversed(bit[1:]):  # undo the turns and reflections of each finer level of the curve
        for axis in axes:
            flipped = (axis & top) != 0
            swapped = np.where(flipped, 0, (axes[0] ^ axis) & (top - one)).astype(np.uint64)
            axes[0] ^= np.where(flipped, top - one, swapped)
            axis ^= swapped
    for i in range(1, width):
        axes[i] ^= axes[i - 1]
    turns = np.zeros(len(points), np.uint64)
    for top in reversed(bit[1:]):
        turns ^= np.where((axes[-1] & top) != 0, top - one, np.uint64(0))
    axes ^= turns
    keys = np.zeros(len(points), np.uint64)
    for top in reversed(bit):
        for axis in axes:
            keys = keys << one | ((axis & top) != 0)
    return keys


def _blocks(parts: int):
    """Lays out each batch of vectors as one chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"))
            starts = np.arange(0, len(vectors), BLOCK)
            laid: tuple[list, ...] = ([], [], [], [], [])
            for part in np.split(vectors, parts, axis=1):
                order = np.argsort(hilbert_keys(part), kind="stable")
                part = part[order]
                for column, x in zip(laid, (order.astype(np.int32), part.astype(np.int32), np.minimum.reduceat(part, starts).astype(np.int32),
                                            np.maximum.reduceat(part, starts).astype(np.int32), np.add.reduceat(part, starts)), strict=True):
                    column.append(x)
            lists = [pa.array([batch.column(c)], pa.list_(pa.int64())) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, *(pa.array([np.stack(x).tobytes()], pa.binary()) for x in laid)], names=["vec_ids", "labels", "places", "values", "low", "high", "sums"])
    return run


class _Part:
    """The sub-vectors of one part in a chunk."""

    def __init__(self, values: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.values, self.low, self.high, self.sums = values, low, high, sums

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, the entries not farther from its box than the farthest corner is from some entry."""
        least, most = np.zeros((2, len(self.low), len(entries)), entries.dtype)
        for low, high, entry in zip(self.low.T, self.high.T, entries.T, strict=True):  # one component at a time
            below, above = low[:, None] - entry, entry - high[:, None]
            outside = np.maximum(np.maximum(below, above), 0)
            least += outside * outside
            corner = np.maximum(-below, -above)
            most += corner * corner
        return least <= most.min(1)[:, None]

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each sub-vector's nearest entry, the lowest where distances tie, and the blocks that went to one entry as a whole."""
        out = np.empty(len(self.values), np.int64)
        listed = self.shortlists(entries)
        whole = listed.sum(1) == 1
        for block, names in enumerate(listed):
            at = slice(block * BLOCK, (block + 1) * BLOCK)
            short = np.flatnonzero(names)
            out[at] = short[0] if whole[block] else short[squared_distances(self.values[at], entries[short]).argmin(1)]
        return out, whole


def _opened(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[_Part], np.ndarray]]:
    """The row number of each chunk, its ``places``, its parts and the codebooks, in a type that keeps distances exact."""
    parts, _, width = codebooks.shape
    for i in range(batch.num_rows):
        places, values, low, high, sums = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int64 if c == "sums" else np.int32) for c in ("places", "values", "low", "high", "sums"))
        exact = exact_type(values.reshape(-1, width), codebooks)
        values, low, high = (x.reshape(parts, -1, width).astype(exact) for x in (values, low, high))
        yield i, places.reshape(parts, -1), [_Part(*x) for x in zip(values, low, high, sums.reshape(parts, -1, width), strict=True)], codebooks.astype(exact)


def _entry_sums(codebooks: np.ndarray):
    """The number and the sum of the sub-vectors that go to each entry; one row per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = codebooks.shape
        totals = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for _, _, chunk, books in _opened(batch, codebooks):
                for total, part, entries in zip(totals, chunk, books, strict=True):
                    codes, whole = part.nearest(entries)
                    total[:, 0] += np.bincount(codes, minlength=size)
                    np.add.at(total[:, 1:], codes[::BLOCK][whole], part.sums[whole])
                    single = ~np.repeat(whole, BLOCK)[:len(codes)]
                    np.add.at(total[:, 1:], codes[single], part.values[single].astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([totals.ravel()], pa.list_(pa.int64()))], names=["totals"])
    return run


def _coded(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, places, chunk, books in _opened(batch, codebooks):
                codes, error = np.zeros((places.shape[1], len(places)), np.uint8), np.zeros(places.shape[1], np.int64)
                for number, (at, part, entries) in enumerate(zip(places, chunk, books, strict=True)):
                    found, _ = part.nearest(entries)
                    codes[at, number] = found
                    apart = part.values - entries[found]
                    error[at] += (apart * apart).sum(1).astype(np.int64)
                codes = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("vec_ids")[i].values, batch.column("labels")[i].values, codes, pa.array(error)], names=["vec_id", "label", "codes", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``vec_id long, embedding array, label``; other columns are ignored), and the codebooks.

    Returns ``vec_id, label, codes, error``: ``codes`` has one byte per part, the
    number of the nearest entry (the lowest where distances tie), and ``error`` sums the
    squared distances, counted in whole 1/1024.  The codebooks have the shape parts,
    entries, components.  They start with the vectors of the smallest ids; a round replaces
    each entry by the mean of its sub-vectors, rounded down, and leaves unused ones.

    Vectors that are null, of another length or hold a null, NaN or infinite component
    are left out.  Rows that repeat a vec_id count as further vectors.  With fewer
    vectors than ``entries`` the codebooks are shorter; without any, they are empty.
    """
    if entries > 256 or dimensions % parts:
        raise ValueError("a code is one byte per part, and all parts are equally long")
    spark, width = vectors.sparkSession, dimensions // parts
    usable = integer_vectors(vectors, dimensions, "label")
    first = np.array([r[0] for r in usable.orderBy("vec_id", "vector").limit(entries).select("vector").collect()], np.int64)
    codebooks = first.reshape(-1, parts, width).transpose(1, 0, 2)
    chunks = write_and_read(usable.mapInArrow(_blocks(parts), _CHUNK), run_dir(spark, "vector-blocks"))
    for _ in range(rounds):
        totals = added_up(chunks.mapInArrow(_entry_sums(codebooks), "totals array<long>"), "totals", codebooks.size + codebooks.size // width).reshape(parts, -1, width + 1)
        counts = totals[:, :, :1]
        codebooks = np.where(counts > 0, totals[:, :, 1:] // np.maximum(counts, 1), codebooks)
    return chunks.mapInArrow(_coded(codebooks), _CODED), codebooks


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable vector with its code, its error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    coded = write_and_read(coded, run_dir(spark, "vector-codes"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
