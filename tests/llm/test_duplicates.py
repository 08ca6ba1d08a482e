"""Exact duplicates, SimHash near duplicates and connected components."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from civitas.llm.components import connected_components
from civitas.llm.exact import exact_duplicates, grow_directory
from civitas.llm.simhash import BKForest, fingerprint, near_duplicates, shard_keys

from .rows import documents, odd_documents, prose


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_exact_duplicates_match_grouping_by_text(spark, hash_bits):
    rng = random.Random(1)
    base = [prose(rng, 12) for _ in range(40)]
    texts = base + [t.replace(" ", rng.choice(["\n", "  ", ""])) for t in base[:25]] + [base[0]] * 30 + [None, ""]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    found = by_id(exact_duplicates(documents(spark, texts), hash_bits=hash_bits))
    assert len(found) == len(texts)
    for text, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())


def test_directory_splits_only_overfull_buckets():
    directory = dict(grow_directory({0: 50, 1: 50, 2: 1, 3: 1, 7: 2}, depth=3, capacity=60))
    assert sorted(directory) == list(range(8))
    assert directory[0] != directory[1]  # 100 entries share the first two bits
    assert directory[2] == directory[3]
    assert len({directory[p] for p in (4, 5, 6, 7)}) == 1
    assert set(dict(grow_directory({}, depth=2, capacity=1)).values()) == {0}


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def test_fingerprints_match_the_definition():
    rng = random.Random(2)
    for text in ["", "  ", "One", "One TWO", "ÀB c d", "a b c d e", prose(rng, 300)]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "a"] + [prose(rng, 60) for _ in range(30)]
    for t in list(texts[3:20]):
        for _ in range(4):  # chains of small changes
            words = t.split()
            words[rng.randrange(len(words))] = "changed"
            t = " ".join(words)
            texts.append(t)
    prints = [plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, b in ((a, b) for a in range(len(texts)) for b in range(a)):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_duplicates(documents(spark, texts)))
    assert [(found[i]["fingerprint"], found[i]["component_id"]) for i in range(len(texts))] == [(f"{p:016x}", c) for p, c in zip(prints, component)]
    assert len(set(component)) < len(texts) - 10


def test_trees_find_all_neighbours():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 60, (40, 2))]))
    found = {(int(a), int(b)) for x, y in BKForest(prints, np.zeros(len(prints), np.int64)).near(3) for a, b in zip(x, y)}
    assert found == {(a, b) for a in range(len(prints)) for b in range(a) if int(prints[a] ^ prints[b]).bit_count() <= 3}


@pytest.mark.parametrize("blocks", [4, 5, 6])
def test_close_fingerprints_share_a_shard(spark, blocks):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        value = rng.getrandbits(64)
        other = value ^ sum(1 << b for b in rng.sample(range(64), 3))
        rows.append(tuple(x - (1 << 64) if x >> 63 else x for x in (value, other)))
    keys = [f"arrays_overlap(array({', '.join(shard_keys('a', 3, blocks))}), array({', '.join(shard_keys('b', 3, blocks))})) shared"]
    assert all(r["shared"] for r in spark.createDataFrame(rows, "a long, b long").selectExpr(*keys).collect())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(9, i) for i in range(10, 60)] + [(5, 5), (9, 3), (9, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 3 for i in range(9, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_rows(spark):
    found = exact_duplicates(odd_documents(spark)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == [(1, 3, 3), (2, 3, 3), (3, 3, 3), (4, 4, 1), (5, 5, 3), (6, 5, 3), (6, 5, 3)]
    near = near_duplicates(odd_documents(spark)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in near) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (6, 5)]
    assert exact_duplicates(documents(spark, [])).count() == near_duplicates(documents(spark, [])).count() == 0
