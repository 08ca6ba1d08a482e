"""Clusters of vectors by exact k-means with heap-ordered bounds.

The gap of a vector is the distance to its second nearest centroid less that to
its nearest.  Until its centroid and the others have moved by more than the gap,
the vector can't change its cluster.  So each cluster keeps a heap of gaps, offset
by the drift that the cluster had accumulated when the gap was measured: a round
pops the entries whose gap has expired and measures only these vectors again.

The heaps belong to chunks of vectors and stay in their partitions; a round sends
one sum per centroid and component to the driver.  A lost partition is worked out
again from its own vectors, without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.vectors import added_up, exact_type, integer_vectors, matrix, squared_distances
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

#: ``members`` and ``gaps`` are the heaps, cluster after cluster; ``sizes`` tells where each ends.
_CHUNK = "vec_ids array<long>, vectors binary, members binary, gaps binary, sizes array<long>, sums array<long>"


class GapHeaps:
    """One heap of gaps per cluster, each an array in ascending order, so what has expired is at its front."""

    def __init__(self, members: np.ndarray, gaps: np.ndarray, sizes: np.ndarray):
        self.members, self.gaps, self.sizes = members, gaps, sizes

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Takes out the members whose gap is not above their cluster's drift; returns them with their clusters."""
        ends = np.cumsum(self.sizes)
        starts = ends - self.sizes
        expired = np.array([np.searchsorted(self.gaps[a:b], d, side="right") for a, b, d in zip(starts, ends, drift, strict=True)])
        out = np.concatenate([np.arange(a, a + n) for a, n in zip(starts, expired, strict=True)])
        popped = self.members[out]
        self.members, self.gaps, self.sizes = np.delete(self.members, out), np.delete(self.gaps, out), self.sizes - expired
        return popped, np.repeat(np.arange(len(drift)), expired)

    def push(self, members: np.ndarray, clusters: np.ndarray, gaps: np.ndarray) -> None:
        of = np.concatenate((np.repeat(np.arange(len(self.sizes)), self.sizes), clusters))
        members, gaps = np.concatenate((self.members, members)), np.concatenate((self.gaps, gaps))
        order = np.lexsort((gaps, of))
        self.members, self.gaps, self.sizes = members[order], gaps[order], np.bincount(of, minlength=len(self.sizes))


def _chunks(clusters: int):
    """Chunks whose vectors all start in the first cluster, with gaps that have expired."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                vectors = matrix(batch.column("vector"))
                first = (np.arange(clusters) == 0).astype(np.int64)
                heaps = GapHeaps(np.arange(n), np.full(n, -np.inf), first * n)
                yield _row(batch.column("vec_id").to_numpy(), vectors.astype(np.int32), heaps, np.outer(first, vectors.sum(0)))
    return run


def _row(vec_ids: np.ndarray, vectors: np.ndarray, heaps: GapHeaps, sums: np.ndarray) -> pa.RecordBatch:
    values = [vec_ids, vectors.tobytes(), heaps.members.astype(np.int32).tobytes(), heaps.gaps.tobytes(), heaps.sizes, sums.ravel()]
    names = ["vec_ids", "vectors", "members", "gaps", "sizes", "sums"]
    return pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if isinstance(v, bytes) else pa.list_(pa.int64())) for v in values], names=names)


def _opened(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray, GapHeaps, np.ndarray]]:
    for i in range(batch.num_rows):
        lists = {c: batch.column(c)[i].values.to_numpy() for c in ("vec_ids", "sizes", "sums")}
        vectors, members, gaps = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (("vectors", np.int32), ("members", np.int32), ("gaps", np.float64)))
        yield lists["vec_ids"], vectors.reshape(-1, dimensions), GapHeaps(members, gaps, lists["sizes"]), lists["sums"].reshape(-1, dimensions)


def _reassigned(centroids: np.ndarray, drift: np.ndarray):
    """One round: only vectors with an expired gap are measured."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_ids, vectors, heaps, sums in _opened(batch, centroids.shape[1]):
                popped, before = heaps.pop_expired(drift)
                if len(popped):
                    exact = exact_type(vectors, centroids)
                    far = squared_distances(vectors[popped].astype(exact), centroids.astype(exact))
                    now = far.argmin(1)  # the smaller number where distances tie
                    near = np.sqrt(np.partition(far, 1, axis=1)[:, :2]) if len(centroids) > 1 else np.tile([0, np.inf], (len(far), 1))
                    gaps = near[:, 1] - near[:, 0] - 1e-9 * (near[:, 0] + 1)  # roots are rounded: better measure too often than miss a tie
                    heaps.push(popped, now, gaps + drift[now])
                    sums, moved = sums.copy(), now != before
                    np.add.at(sums, now[moved], vectors[popped[moved]])
                    np.subtract.at(sums, before[moved], vectors[popped[moved]])
                yield _row(vec_ids, vectors, heaps, sums)
    return run


def _distances(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_ids, vectors, heaps, _ in _opened(batch, centroids.shape[1]):
                cluster = np.repeat(np.arange(len(centroids), dtype=np.int32), heaps.sizes)
                apart = vectors[heaps.members].astype(np.int64) - centroids[cluster]
                yield pa.RecordBatch.from_arrays([pa.array(vec_ids[heaps.members]), pa.array(cluster), pa.array((apart * apart).sum(1))], names=["vec_id", "cluster", "distance"])
    return run


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests, so the choice depends on no order of rows."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r[0] for r in vectors.orderBy(digest, "vector").limit(clusters).select("vector").collect()], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Exact k-means over ``vectors`` (``vec_id long, embedding array``; other columns are ignored).

    Returns ``vec_id, cluster, distance`` per vector and ``cluster, inertia,
    centroid`` per cluster that has any.  Components count in whole 1/1024, distances
    are squared, and a tie goes to the smaller cluster.  After each round a centroid
    becomes the mean of its vectors, rounded down; one without vectors stays.

    Vectors that are null, of another length or hold a null, NaN or infinite
    component are left out.  Rows that repeat a vec_id count as further vectors.  With
    fewer vectors than ``clusters`` each starts a cluster; without any, both tables are empty.
    """
    spark = vectors.sparkSession
    usable = integer_vectors(vectors, dimensions)
    centroids = first_centroids(usable, clusters, seed).reshape(-1, dimensions)
    drift = np.zeros(len(centroids))
    state = write_and_read(usable.mapInArrow(_chunks(len(centroids)), _CHUNK), run_dir(spark, "vector-chunks"))
    for left in range(rounds, -1, -1):
        before, state = state, state.mapInArrow(_reassigned(centroids, drift), _CHUNK).persist(StorageLevel.MEMORY_AND_DISK)
        if not left:
            break
        totals = added_up(state, F.concat("sizes", "sums"), centroids.size + len(centroids))
        before.unpersist()
        counts, sums = totals[:len(centroids)], totals[len(centroids):].reshape(centroids.shape)
        moved = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        way = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1))
        others = [max(np.delete(way, j), default=0.0) for j in range(len(way))]
        centroids, drift = moved, drift + (way + others) * (1 + 1e-9)
    assigned = write_and_read(state.mapInArrow(_distances(centroids), "vec_id long, cluster int, distance long"), run_dir(spark, "clusters"))
    for held in (before, state):
        held.unpersist()
    named = spark.createDataFrame([(j, c.tolist()) for j, c in enumerate(centroids)], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    return assigned, inertia.join(named, "cluster")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable vector with its cluster, its distance, both inertias and a digest of its centroid."""
    assigned, found = cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    total = found.agg(F.sum("inertia").alias("inertia"))
    digests = found.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(digests.join(total)), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
