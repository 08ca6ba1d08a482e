"""The corpus pipeline on a small corpus with known defects."""

from __future__ import annotations

import random

import corpus_pipeline

from .rows import prose


def test_each_stage_takes_out_its_own_rows(spark, tmp_path):
    rng = random.Random(31)
    clean = [prose(rng, 200) for _ in range(30)]
    item = prose(rng, 25)
    near = clean[1].split()
    near[50] = "changed"
    texts = [*clean, clean[0], " ".join(near), f"{prose(rng, 60)} {item}", "123 456", None]
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        left.append({r["doc_id"] for r in docs.collect()})
    everything = set(range(len(texts)))
    assert left == [everything - {33, 34}, everything - {30, 33, 34}, everything - {30, 31, 33, 34}, set(range(30))]
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in placed} == set(range(30))
