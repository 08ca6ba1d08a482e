"""Small document tables that the tests of this folder build."""

from __future__ import annotations

import random

WORDS = ["river", "stone", "Quiet", "lamp", "über", "noon", "café", "gate", "paper", "wind", "seven", "glass", "Moss", "the", "of"]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, bits long, language string"


def prose(rng: random.Random, n: int) -> str:
    """Made-up text of ``n`` words from a large vocabulary."""
    return " ".join(rng.choice(WORDS) + str(rng.randrange(400)) for _ in range(n))


def documents(spark, texts):
    """Documents with ids from 0 and with further columns whose names operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "k", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, one very long text, ties and a repeated row."""
    long = prose(random.Random(5), 60_000)
    rows = [(1, None, None, None, None, None, None, None), (2, "", "en", "s", 0, "k", 1, "x"), (3, " \n\t ", "en", "s", 4, "k", 1, "x"),
            (4, long, "en", "s", len(long), "k", 1, "x"), (5, "one two three", "en", "s", 13, "k", 1, "x"),
            (6, "one two three", "en", "s", 13, "k", 1, "x"), (6, "one two three", "en", "s", 13, "k", 1, "x"),
            (None, "no id", "en", "s", 5, "k", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)
