"""Words that hold a NUL."""

from __future__ import annotations

import random

import pyarrow as pa

from civitas.llm.automata import remove_repeated_passages
from civitas.llm.tokens import SPACED, SPACED_LOWER, WORDS_LOWER, Words

from .rows import documents, prose


def test_a_repeated_passage_after_a_nul(spark):
    rng = random.Random(44)
    passage, before, after = prose(rng, 60), prose(rng, 9), prose(rng, 9)
    # The NULs are put in for the test
    texts = [passage, f"a\0b \0 {before} {passage} {after}"]
    found = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert (found[1]["n_tokens"], found[1]["n_removed"]) == (80, 60)
    assert bytes(found[1]["text"]).decode() == f"a\0b \0 {before} {after}"


def test_only_letters_and_digits_end_at_a_nul():
    column = pa.array(["a\0b \0 c"])
    assert [len(Words(column, table).starts) for table in (SPACED, SPACED_LOWER, WORDS_LOWER)] == [3, 3, 3]
    assert Words(column, SPACED).ends.tolist() == [3, 5, 7]
    assert Words(column, WORDS_LOWER).ends.tolist() == [1, 3, 7]
