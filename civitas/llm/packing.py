"""Packing documents into training sequences of one length.

Texts longer than a sequence are cut: full pieces fill sequences of their own,
and what is left is packed like a short text.  Texts are taken from long to
short, and each goes into the fullest sequence (bin) that has room for it and
holds neither its source nor its duplicate cluster yet.  Bins are kept by the
room left in them; the search starts at the smallest sufficient room and goes on
to the next larger one until a compatible bin turns up, and opens a bin if none does.

Texts are dealt at random into lots of some thousand, and each lot is packed on
its own, so a source with a third of all texts is spread over all lots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.inputs import given_texts
from civitas.llm.tokens import SPACED_LOWER, RollingHash, Words, text_slices
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

_PLACED = "bin_id string, slot int, doc_id long, first_word long, n_words long"


class Bins:
    """Open bins by the room left, with bitmaps of the sources and clusters they hold."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_room: dict[int, list[int]] = {}
        self._rooms = 0  # bit r is set if some bin has room r
        self._held: list[tuple[int, int, int]] = []  # by bin: sources, clusters, texts

    def put(self, size: int, source: int = 0, cluster: int = 0) -> tuple[int, int]:
        """The bin and slot for a text; ``source`` and ``cluster`` are single bits, 0 if unknown."""
        rooms = self._rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            bins = self._by_room[room]
            for at, b in enumerate(bins):
                if not (self._held[b][0] & source or self._held[b][1] & cluster):
                    bins.pop(at)
                    if not bins:
                        self._rooms ^= 1 << room
                    return self._add(b, room - size, source, cluster)
            rooms &= rooms - 1
        self._held.append((0, 0, 0))
        return self._add(len(self._held) - 1, self._capacity - size, source, cluster)

    def _add(self, b: int, room: int, source: int, cluster: int) -> tuple[int, int]:
        sources, clusters, texts = self._held[b]
        self._held[b] = sources | source, clusters | cluster, texts + 1
        self._by_room.setdefault(room, []).append(b)
        self._rooms |= 1 << room
        return b, texts


def _bits(column: pa.ChunkedArray) -> list[int]:
    """A bit for each value that stands in the lot more than once; others can't conflict and get 0."""
    codes, n = np.unique(column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(), return_inverse=True, return_counts=True)[1:]
    shared = (n > 1) & (np.arange(len(n)) >= (1 if column.null_count else 0))
    bit = np.cumsum(shared) - 1
    return [1 << int(bit[c]) if shared[c] else 0 for c in codes]


def _pack(capacity: int):
    def run(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("first_word", "ascending")])
        bins = Bins(capacity)
        placed = [bins.put(*text) for text in zip(lot["n_words"].to_pylist(), _bits(lot["source"]), _bits(lot["cluster"]), strict=True)]
        number = lot["lot"][0].as_py()
        return pa.table({"bin_id": [f"{number}-{b}" for b, _ in placed], "slot": pa.array([s for _, s in placed], pa.int32()),
                         **{c: lot[c] for c in ("doc_id", "first_word", "n_words")}})
    return run


def pack(texts: DataFrame, capacity: int = 2048, lot_size: int = 4096) -> DataFrame:
    """Places each text: ``bin_id, slot, doc_id, first_word, n_words``, a row per piece.

    ``texts`` has ``doc_id long, n_words long, source, cluster``.  A null source or
    cluster conflicts with nothing; a null length counts as 0, and empty texts get
    a slot as well.  Rows that repeat a doc_id are placed each.
    """
    texts = texts.select("doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), F.col("source").cast("string"), F.col("cluster").cast("string"))
    full = F.floor(F.col("n_words") / capacity)
    whole = (texts.where(full > 0).select("doc_id", F.explode(F.sequence(F.lit(0), full - 1)).alias("piece"))
             .select(F.format_string("%d/%d", "doc_id", "piece").alias("bin_id"), F.lit(0).alias("slot"), "doc_id",
                     (F.col("piece") * capacity).alias("first_word"), F.lit(capacity).cast("long").alias("n_words")))
    rest = texts.where((F.col("n_words") % capacity > 0) | (F.col("n_words") == 0))
    lots = rest.count() // lot_size + 1
    rest = rest.select(F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(lots)).alias("lot"), "doc_id", (full * capacity).alias("first_word"),
                       (F.col("n_words") % capacity).alias("n_words"), "source", "cluster")
    return whole.union(rest.groupBy("lot").applyInArrow(_pack(capacity), _PLACED))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words = Words(part.column("text"), SPACED_LOWER)
            content = RollingHash(words.hashes()).of(words.rows[:-1], words.rows[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.rows)), part.column("source"), pa.array(content)],
                                             names=["doc_id", "n_words", "source", "cluster"])


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Packs ``doc_id, text, source``, measured in words; texts with the same words, case aside, are a cluster."""
    texts = given_texts(docs, "source").mapInArrow(_measured, "doc_id long, n_words long, source string, cluster long")
    return pack(write_and_read(texts, run_dir(docs.sparkSession, "packing")), capacity)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
