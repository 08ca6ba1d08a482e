"""Clusters and codes of vectors against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from civitas.llm.clusters import GapHeaps, cluster_vectors, vector_clusters
from civitas.llm.codes import compress_vectors, hilbert_keys, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, error string"


def table(spark, vectors, labels=None):
    """Vectors with ids from 0 and with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, labels[i] if labels else i % 3, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def made_up(n, width, seed=3):
    """Vectors around a few centres, many of them repeated, and some on a coarse grid, so that distances tie."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    out = centres[rng.integers(0, 5, n)] + rng.normal(scale=0.2, size=(n, width))
    out[::4] = np.round(out[::4])
    out[::5] = out[0]
    return out.astype(np.float32).astype(float).tolist()


def whole(vectors):
    return [[int(np.floor(x * 1024)) for x in v] for v in vectors]


def far(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def means(vectors, names, old):
    out = []
    for j, c in enumerate(old):
        mine = [v for v, k in zip(vectors, names) if k == j]
        out.append([sum(x) // len(mine) for x in zip(*mine)] if mine else c)
    return out


def plain_clusters(vectors, ids, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), vectors[i]))[:clusters]
    centroids = [vectors[i] for i in first]
    nearest = lambda: [min(range(len(centroids)), key=lambda j: (far(v, centroids[j]), j)) for v in vectors]
    for _ in range(rounds):
        centroids = means(vectors, nearest(), centroids)
    names = nearest()
    return names, [far(v, centroids[k]) for v, k in zip(vectors, names)], centroids


@pytest.mark.parametrize("clusters, rounds", [(8, 10), (1, 2), (40, 3)])
def test_clusters_equal_plain_version(spark, clusters, rounds):
    vectors = made_up(300, 6)
    found, centroids = cluster_vectors(table(spark, vectors).repartition(5), clusters, rounds, dimensions=6)
    names, apart, expected = plain_clusters(whole(vectors), range(300), clusters, rounds)
    assert sorted(map(tuple, found.collect())) == [(i, names[i], apart[i]) for i in range(300)]
    for row in centroids.collect():
        assert row["centroid"] == expected[row["cluster"]]
        assert row["inertia"] == sum(a for a, k in zip(apart, names) if k == row["cluster"])


def test_only_expired_gaps_are_popped():
    heaps = GapHeaps(np.array([4, 2, 0, 1, 3]), np.array([0.5, 2.0, 9.0, 1.0, 3.0]), np.array([3, 2]))
    popped, clusters = heaps.pop_expired(np.array([2.0, 0.5]))
    assert (popped.tolist(), clusters.tolist()) == ([4, 2], [0, 0])
    heaps.push(popped, np.array([1, 1]), np.array([2.5, 0.6]))
    assert (heaps.members.tolist(), heaps.gaps.tolist(), heaps.sizes.tolist()) == ([0, 2, 1, 4, 3], [9.0, 0.6, 1.0, 2.5, 3.0], [1, 4])


def test_hilbert_order_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    path = cells[np.argsort(hilbert_keys(cells * 9362))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def plain_codes(vectors, parts, entries, rounds):
    width = len(vectors[0]) // parts
    out, books = [], []
    for p in range(parts):
        mine = [v[p * width:(p + 1) * width] for v in vectors]
        book = mine[:entries]
        nearest = lambda: [min(range(len(book)), key=lambda j: (far(v, book[j]), j)) for v in mine]
        for _ in range(rounds):
            book = means(mine, nearest(), book)
        codes = nearest()
        out.append((codes, [far(v, book[k]) for v, k in zip(mine, codes)]))
        books.append(book)
    codes = [bytes(c) for c in zip(*(c for c, _ in out))]
    return codes, [sum(e) for e in zip(*(e for _, e in out))], books


@pytest.mark.parametrize("entries, rounds", [(16, 4), (256, 2), (1, 1)])
def test_codes_equal_plain_version(spark, entries, rounds):
    vectors = made_up(400, 8, seed=entries)
    found, codebooks = compress_vectors(table(spark, vectors).repartition(3), 4, entries, rounds, dimensions=8)
    codes, error, books = plain_codes(whole(vectors), 4, entries, rounds)
    assert codebooks.tolist() == books
    assert sorted((r["vec_id"], bytes(r["codes"]), r["error"]) for r in found.collect()) == [(i, codes[i], error[i]) for i in range(400)]


def odd_vectors(spark):
    """Nulls in every column, bad components, other lengths, repeated rows and large components."""
    good = [random.Random(i).uniform(-1, 1) for i in range(64)]
    rows = [(1, good, None), (2, None, 1), (3, [None, *good[1:]], 1), (4, [float("nan"), *good[1:]], 1), (5, [float("-inf"), *good[1:]], 1),
            (6, good[:63], 1), (7, [], 1), (8, good[::-1], 4), (8, good[::-1], 4), (9, [131072.0, -131072.0] * 32, None)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_odd_vectors(spark, tmp_path):
    odd_vectors(spark).write.parquet(f"{tmp_path}/embeddings.parquet")
    clusters = vector_clusters(spark, str(tmp_path))
    assert clusters.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = clusters.collect()
    assert sorted(r["vec_id"] for r in rows) == [1, 8, 8, 9]
    assert {r["inertia"] for r in rows} == {sum(r["distance"] for r in rows)}
    coded = vector_codes(spark, str(tmp_path)).collect()
    assert sorted(r["vec_id"] for r in coded) == [1, 8, 8, 9]
    for r in coded:
        assert len(r["code"]) == 8
        assert r["label_error"] == sum(x["error"] for x in coded if (x["vec_id"] == 8) == (r["vec_id"] == 8))


def test_no_vectors(spark, tmp_path):
    odd_vectors(spark).where("vec_id = 2").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_clusters(spark, str(tmp_path)).collect() == []
    assert vector_codes(spark, str(tmp_path)).collect() == []


def test_components_beyond_the_exact_range_fail(spark):
    with pytest.raises(Exception, match="component is larger"):
        cluster_vectors(table(spark, [[1e9, 0.0]]), dimensions=2)
