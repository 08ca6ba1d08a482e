"""Exact duplicates by an extendible-hash index on shared files.

Texts are equal if they are the same after white space is deleted.  The index
holds one entry per distinct text of a task: its hash, its bytes and the
documents that have it, so a text with very many copies stays small.  A
directory splits the range of hashes: it doubles until no bucket holds more
than its share of entries.  Each bucket goes to an owner task, which reads its
entries in hash order, chains texts whose hashes collide, and tells them apart
by comparing bytes.

A null text counts as empty; all empty texts are copies of one another.  A row
that repeats another row's doc_id counts as a further copy, and only one of them
can stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.inputs import given_texts
from civitas.llm.tokens import text_slices
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

_SPACE = b" \t\n\x0b\x0c\r"
_ENTRY = pa.schema([("key", pa.int64()), ("text", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
_MEMBER = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("key", pa.int64()), ("chain", pa.int32()), ("text_sha256", pa.string())])
#: Bytes of distinct texts and of their copies' numbers a task gathers before it passes its entries on.
_HELD_BYTES = 1 << 24
_COPY_BYTES = 80


def _entries(hash_bits: int):
    """Folds the copies that a task reads into one entry each."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[list[int], list[int]]] = {}
        size = 0

        def passed_on() -> pa.RecordBatch:
            keys = [(xxhash.xxh64_intdigest(t) >> (64 - hash_bits) << (64 - hash_bits)) - (1 << 63) for t in held]
            members = list(held.values())
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(list(held), pa.binary()),
                                               pa.array([m[0] for m in members], pa.list_(pa.int64())),
                                               pa.array([m[1] for m in members], pa.list_(pa.int64()))], schema=_ENTRY)

        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").fill_null("")
                for text, doc_id, length in zip(texts.cast(pa.binary()).to_pylist(), part.column("doc_id").to_pylist(), pc.utf8_length(texts).to_pylist(), strict=True):
                    text = text.translate(None, _SPACE)
                    if text not in held:
                        held[text] = ([], [])
                        size += len(text)
                    held[text][0].append(doc_id)
                    held[text][1].append(length)
                    size += _COPY_BYTES
                if size > _HELD_BYTES:
                    yield passed_on()
                    held.clear()
                    size = 0
        if held:
            yield passed_on()
    return fold


def grow_directory(counts: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """Splits the hash range into buckets of at most ``capacity`` entries where ``depth`` bits allow it.

    ``counts`` has the entries under each prefix of ``depth`` bits.  The result
    has a (prefix, bucket) pair for every prefix; a bucket whose local depth is
    lower than ``depth`` is named by several.
    """
    levels = [counts]
    for _ in range(depth):
        upper: dict[int, int] = {}
        for prefix, n in levels[-1].items():
            upper[prefix >> 1] = upper.get(prefix >> 1, 0) + n
        levels.append(upper)
    levels.reverse()  # levels[d] counts by prefixes of d bits
    buckets, split = [], [(0, 0)]
    while split:
        local, prefix = split.pop()
        if local < depth and levels[local].get(prefix, 0) > capacity:
            split += [(local + 1, 2 * prefix + 1), (local + 1, 2 * prefix)]
        else:
            buckets.append((local, prefix))
    return [(p, number) for number, (local, prefix) in enumerate(buckets)
            for p in range(prefix << (depth - local), (prefix + 1) << (depth - local))]


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names the distinct texts under each hash; entries come in hash order."""
    current, chain = None, []
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [], [])
        for key, text, doc_ids, lengths in zip(*(batch.column(c).to_pylist() for c in _ENTRY.names), strict=True):
            if key != current:
                current, chain = key, []
            place = next((i for i, (other, _) in enumerate(chain) if other == text), len(chain))
            if place == len(chain):
                chain.append((text, hashlib.sha256(text).hexdigest()))
            for column, values in zip(out, (doc_ids, lengths, [key] * len(doc_ids), [place] * len(doc_ids), [chain[place][1]] * len(doc_ids)), strict=True):
                column += values
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, _MEMBER, strict=True)], schema=_MEMBER)


def text_digest(text: Column) -> Column:
    """The ``text_sha256`` of a text."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", ""), 256)


def exact_duplicates(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """One row per row of ``docs`` (``doc_id long, text string``, other columns are ignored).

    ``keep_id`` names the copy with the most characters, then the smallest id;
    ``group_size`` counts the copies, ``kept`` marks the one row that stays, and
    ``text_sha256`` digests the text without white space.  Fewer ``hash_bits``
    only make more collisions, which the chains resolve.
    """
    spark = docs.sparkSession
    index = write_and_read(given_texts(docs).mapInArrow(_entries(hash_bits), "key long, text binary, doc_ids array<long>, lengths array<long>"),
                           run_dir(spark, "exact-index"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    depth = max(1, (8 * tasks - 1).bit_length())
    prefix = F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(-(1 << 63)).cast("long")), 64 - depth)
    counts = {r[0]: r[1] for r in index.groupBy(prefix).count().collect()}  # at most 2**depth numbers
    directory = spark.createDataFrame(grow_directory(counts, depth, max(1, sum(counts.values()) // (2 * tasks))), "prefix long, bucket int")
    owned = (index.withColumn("prefix", prefix).join(F.broadcast(directory), "prefix")
             .repartition(tasks, "bucket").sortWithinPartitions("key").select(*_ENTRY.names)
             .mapInArrow(_owned, "doc_id long, length long, key long, chain int, text_sha256 string"))
    # Once written, the numbers are fixed; they tell rows with the same doc_id apart
    members = write_and_read(owned.withColumn("row", F.monotonically_increasing_id()), run_dir(spark, "exact-members"))
    best = (members.groupBy("key", "chain").agg(F.max(F.struct("length", (-F.col("doc_id")).alias("order"), "row")).alias("best"), F.count("*").alias("group_size"))
            .select("key", "chain", (-F.col("best.order")).alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size"))
    best = write_and_read(best, run_dir(spark, "exact-groups"))  # on its own, the join can split a group with very many copies
    return members.join(best, ["key", "chain"]).select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
