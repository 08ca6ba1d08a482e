"""Near duplicates by SimHash fingerprints and BK-trees.

Two fingerprints that differ in at most ``radius`` bits agree on all but
``radius`` of the blocks they are cut into.  Fingerprints that agree on such a
choice of blocks form a shard, and each shard has a BK-tree: a fingerprint hangs
below its parent by their Hamming distance, so a search follows only the edges
within ``radius`` of its own distance.  The trees of a task are built and
searched together, level by level, as arrays.

Trees stay in the tasks that own their shards: a tree of all fingerprints would
grow with the corpus, so it is never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.components import connected_components
from civitas.llm.inputs import given_texts, text_key
from civitas.llm.tokens import text_slices
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

_PAIRS = 1 << 19
_SHARD_ROWS = 1 << 17


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The majority, bit by bit, of the XXH64 hashes of all word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts[:len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _PAIRS):
        part = np.array(hashes[at:at + _PAIRS], np.uint64)
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").fill_null("").cast(pa.binary()).to_pylist()
                prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(prints)], names=["doc_id", "text_key", "bits"])
    return run


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKForest:
    """One BK-tree per shard over fingerprints that are sorted by shard and distinct within it."""

    def __init__(self, prints: np.ndarray, shards: np.ndarray):
        self.prints = prints
        first = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1])))
        self.roots = np.repeat(first, np.diff(np.append(first, len(prints))))
        left = np.flatnonzero(self.roots != np.arange(len(prints)))
        at, edges, children = self.roots[left], [], []
        while len(left):  # each turn hangs one child on every edge that is in demand and sends the others on to it
            edge = at * 65 + _distance(prints[left], prints[at])
            new, where, of = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(left[where])
            at = left[where][of]
            rest = at != left
            left, at = left[rest], at[rest]
        edge, child = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(edge)
        self.edges, self.children = edge[order], child[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of index pairs, the larger index first, that lie within ``radius``."""
        todo = [(q := np.arange(len(self.prints)), self.roots[q])]
        while todo:
            query, node = todo.pop()
            if len(query) > _PAIRS:
                todo += [(query[i:i + _PAIRS], node[i:i + _PAIRS]) for i in range(0, len(query), _PAIRS)]
                continue
            far = _distance(self.prints[query], self.prints[node])
            hit = (far <= radius) & (node < query)
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(far - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(far + radius, 64), side="right")
            n = high - low
            total = int(n.sum())
            if total:
                steps = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
                todo.append((np.repeat(query, n), self.children[np.repeat(low, n) + steps]))


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of each pair; every entry of ``parent`` names the smallest member of its set."""
    while True:
        one, other = parent[a], parent[b]
        apart = one != other
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def _links(radius: int):
    """Links every fingerprint to the first one of its group within the shard: never more links than rows."""
    def of(shards: np.ndarray, nodes: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        parent = np.arange(len(nodes))
        for a, b in BKForest(prints, shards).near(radius):
            _unite(parent, a, b)
        linked = parent != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[parent[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)]
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("shard", "node", "bits")]
            held = [np.concatenate((old, x.view(old.dtype))) for old, x in zip(held, new, strict=True)]
            cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) >= _SHARD_ROWS else 0  # the last shard may go on
            if cut:
                yield of(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if len(held[0]):
            yield of(*held)
    return run


def shard_keys(bits: str, radius: int, blocks: int) -> list[str]:
    """SQL for the keys under which a fingerprint is filed: one per choice of blocks that may agree."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    return [f"xxhash64({i}, {bits} & {mask - (1 << 64) if mask >> 63 else mask}L)" for i, mask in enumerate(masks)]


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id long, text string``): ``fingerprint``, ``component_id`` and ``text_key``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to.  Texts without
    words, null ones included, have fingerprint zero and are linked like others.
    ``text_key`` tells apart the texts of rows that share a doc_id.
    """
    spark = docs.sparkSession
    prints = write_and_read(given_texts(docs).withColumn("text_key", text_key(F.col("text")))
                            .mapInArrow(_fingerprints(shingle), "doc_id long, text_key long, bits long"), run_dir(spark, "simhash"))
    nodes = write_and_read(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), run_dir(spark, "simhash-nodes"))
    many, blocks = nodes.count(), radius + 1
    while many >> (64 * (blocks - radius) // blocks) > 256 and blocks < radius + 5:  # smaller shards once they would hold hundreds
        blocks += 1
    shard = F.explode(F.expr(f"array({', '.join(shard_keys('bits', radius, blocks))})"))
    links = (nodes.select(shard.alias("shard"), "node", "bits").repartition("shard").sortWithinPartitions("shard", "node")
             .mapInArrow(_links(radius), "a long, b long"))
    found = connected_components(links)
    named = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_key")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("text_key")
