"""Repeated passages and bytes against a scan of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from civitas.llm import repeats
from civitas.llm.automata import SuffixAutomaton, remove_repeated_passages
from civitas.llm.bwt import common_prefix_intervals, remove_repeated_bytes, sorted_suffixes
from civitas.llm.tokens import byte_values

from .rows import documents, odd_documents, prose


def repeated(sequences, window, within):
    """For each sequence, which of its items lie in a window that stands earlier."""
    first, out = {}, []
    for i, s in enumerate(sequences):
        hit = np.zeros(len(s), bool)
        for k in range(len(s) - window + 1):
            w = tuple(s[k:k + window])
            if first.setdefault(w, (i, k)) < (i, k if within else 0):
                hit[k:k + window] = True
        out.append(hit)
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    shared = [prose(rng, n) for n in (49, 50, 51, 75, 140)]
    texts = [None, "", "short"]
    for i in range(60):
        parts = [prose(rng, rng.randrange(80)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(shared))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    near = texts[-1].split()
    near[len(near) // 2] = "changed"
    return [*texts, texts[5], texts[5], " ".join(near), "loop loop " * 100, "x loop loop " + "loop " * 90, "é" * 130, "aé" + "é" * 130]


def thue_morse(n):
    """Two made-up words of ``n`` letters that polynomial hashes modulo a power of two can't tell apart."""
    bits = [bin(i).count("1") % 2 for i in range(n)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_unequal_long_words_are_not_repeats(spark):
    one, other = thue_morse(1024)
    shared = prose(random.Random(1), 49)
    found = remove_repeated_passages(documents(spark, [f"{shared} {one}", f"{shared} {other}", f"{shared} {one}"])).orderBy("doc_id").collect()
    assert [r["n_removed"] for r in found] == [0, 0, 50]
    far = remove_repeated_bytes(documents(spark, [one * 2, "x" + other * 2])).collect()
    expected = repeated([(one * 2).encode(), ("x" + other * 2).encode()], 100, True)
    assert [r["n_removed"] for r in sorted(far)] == [h.sum() for h in expected]


@pytest.mark.parametrize("bits", [8, 26])
def test_places_beyond_their_bits_find_the_same_anchors(monkeypatch, bits):
    monkeypatch.setattr(repeats, "_PLACE_BITS", bits)
    rng = np.random.default_rng(6)
    text = rng.integers(0, 256, 3000)
    text[2000:2200] = text[100:300]
    text[2500:2900] = 7
    tokens = byte_values()[text]
    _, first, end, anchor = repeats.anchored_runs(tokens, np.array([0, len(text)]), 50, 10)
    filed = {w: a for f, e, a in zip(first, end, anchor) for w in range(f, e - 49)}
    assert len(filed) == 2951
    assert all(filed[i] == filed[i + 1900] for i in range(100, 251))
    for f, e in zip(first, end):  # no window stands twice in one run
        windows = [text[w:w + 50].tobytes() for w in range(f, e - 49)]
        assert len(set(windows)) == len(windows)


def test_repeated_passages(spark, texts):
    found = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    words = [(t or "").encode().split() for t in texts]
    assert len(found) == len(texts)
    for i, (w, hit) in enumerate(zip(words, repeated(words, 50, False))):
        assert (found[i]["n_tokens"], found[i]["n_removed"]) == (len(w), hit.sum()), i
        assert bytes(found[i]["text"]) == b" ".join(x for x, h in zip(w, hit) if not h)
    assert sum(r["n_removed"] for r in found.values()) > 1000


def test_repeated_bytes(spark, texts):
    found = {r["doc_id"]: r for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    assert len(found) == len(texts)
    for i, (b, hit) in enumerate(zip(raw, repeated(raw, 100, True))):
        spans = int((hit & ~np.concatenate(([False], hit[:-1]))).sum())
        assert (found[i]["n_tokens"], found[i]["n_removed"], found[i]["n_spans"]) == (len(b), hit.sum(), spans), i
        assert bytes(found[i]["text"]) == bytes(x for x, h in zip(b, hit) if not h)


def test_automaton_knows_the_first_document_of_each_window():
    rng = random.Random(12)
    automaton, seen = SuffixAutomaton(), []
    for doc in range(60):
        words = [rng.choice("abc") for _ in range(rng.randrange(30))]
        expected = [k for k in range(len(words) - 3) if any(words[k:k + 4] == o[j:j + 4] for o in seen for j in range(len(o) - 3))]
        assert automaton.known_windows(doc, words, 4) == expected
        automaton.add(doc, words)
        seen.append(words)


def test_intervals_hold_suffixes_with_a_common_prefix():
    text = np.array([random.Random(13).choice(b"ab") for _ in range(500)], np.uint8)
    order = sorted_suffixes(text, 12)
    interval = common_prefix_intervals(text, order, 12)
    heads = [bytes(text[i:i + 12]) for i in order]
    assert heads == sorted(heads)
    inside = [(a, b, int(x == y)) for a, b, x, y in zip(heads, heads[1:], interval, interval[1:]) if len(a) == len(b) == 12]
    assert all((a == b) == same for a, b, same in inside)


def test_odd_rows(spark):
    for operator in (remove_repeated_passages, remove_repeated_bytes):
        found = operator(odd_documents(spark)).collect()
        assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 4, 5, 6, 6]
        assert all(r["n_removed"] == 0 for r in found)
        assert operator(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="multiple"):
        remove_repeated_bytes(documents(spark, []), window=99)
