"""Rows that landed more than once."""

from __future__ import annotations

import random

import corpus_pipeline
from civitas.llm.exact import exact_duplicates

from .rows import prose

SCHEMA = "doc_id long, text string, lang string, source string"


def test_one_row_of_a_group_is_kept(spark):
    rows = [(1, "one two"), (1, "one two"), (2, "one two"), (3, "other"), (3, "other"), (3, "third")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert sorted((r["doc_id"], r["group_size"]) for r in found if r["kept"]) == [(1, 3), (3, 1), (3, 2)]


def test_stages_keep_one_copy_and_every_text(spark):
    rng = random.Random(42)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (1, a.replace(" ", "  ")), (2, a), (2, b), (3, c), (3, c)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], SCHEMA)
    left = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, a.replace(" ", "  ")), (2, b), (3, c)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id != 2"), "")
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, a.replace(" ", "  ")), (3, c)]


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rng = random.Random(43)
    a, b, c, item = (prose(rng, n) for n in (600, 60, 60, 20))
    rows = [(1, a), (5, b), (5, f"{a} "), (6, c), (6, f"{c} {item}")]
    docs = spark.createDataFrame([(i, t, "en", "s", "digest", 7) for i, t in rows], SCHEMA + ", text_sha256 string, text_key int")
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id < 6"), "")
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"], r["text_sha256"], r["text_key"]) for r in left.collect()) == [(1, a, "digest", 7), (5, b, "digest", 7)]
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted((r["doc_id"], r["text_sha256"]) for r in exact.collect()) == [(i, "digest") for i in (5, 5, 6, 6)]
    clean = corpus_pipeline.without_passages(docs, items)
    assert sorted((r["doc_id"], r["text"]) for r in clean.collect()) == sorted(rows[:4])
