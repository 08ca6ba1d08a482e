"""Texts that are in none of the labelled languages."""

from __future__ import annotations

import base64
import random

from civitas.llm.language import with_known_language

from .test_text_operators import labelled


def test_texts_that_fit_no_language_go(spark):
    rng = random.Random(43)
    rows, make = labelled(spark)
    # Made up for the test: random letters, encoded bytes and a language without labels
    odd = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400)), base64.b64encode(rng.randbytes(300)).decode(),
           "Это простой текст о погоде и о городе, в котором живут люди"]
    clean = [make("de"), make("fr"), " ".join(make("en").split()[:2])]
    texts = [(1000 + i, t, "en" if i % 2 else None, "s", 0) for i, t in enumerate(odd)] + [(2000 + i, t, None, "s", 0) for i, t in enumerate(clean)]
    docs = spark.createDataFrame(rows + texts, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"]: r["lang"] for r in with_known_language(docs).collect()}
    assert set(kept) == {r[0] for r in rows} | {2000, 2001, 2002}
    assert (kept[2000], kept[2001], kept[2002]) == ("de", "fr", "en")
