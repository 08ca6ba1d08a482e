"""Decontamination, packing, language identification, URL filters, toxicity and licences."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from civitas.llm.decontaminate import contamination
from civitas.llm.language import identify_languages, train_profiles, with_known_language
from civitas.llm.licenses import find_licenses
from civitas.llm.packing import Bins, pack, pack_documents
from civitas.llm.toxicity import score_toxicity, swap_identities, text_features, train_toxicity
from civitas.llm.urls import filter_urls

from .rows import documents, odd_documents, prose



def words_of(text):
    """Words with only A-Z lower-cased, so É and é differ."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_contamination_matches_a_scan(spark, block_bytes):
    rng = random.Random(21)
    items = [(str(i), prose(rng, n)) for i, n in enumerate([3, 9, 10, 11, 30, 1])] + [("7", None), ("8", "..."), ("9", "")]
    texts = [prose(rng, 40) + " " + ", ".join(rng.choice(items[:6])[1].upper().split()[rng.randrange(2):]) + " " + prose(rng, 5) for _ in range(40)] + [None, "", items[0][1]]
    windows = {}
    for item, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    found = {r["doc_id"]: r for r in contamination(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes).collect()}
    dirty = 0
    for i, text in enumerate(texts):
        w, hits, named = words_of(text), set(), set()
        for phrase, of in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k:k + len(phrase)]) == phrase:
                    hits.update(range(k, k + len(phrase)))
                    named |= of
        assert (found[i]["n_words"], sorted(found[i]["hits"]), set(found[i]["items"])) == (len(w), sorted(hits), named)
        dirty += bool(hits)
    assert 10 < dirty < len(texts)


def test_unequal_long_words_are_not_passages(spark):
    bits = [bin(i).count("1") % 2 for i in range(1024)]  # made-up words that polynomial hashes modulo a power of two can't tell apart
    one, other = ("".join(letters[b] for b in bits) for letters in ("ab", "ba"))
    items = spark.createDataFrame([("i", one)], "item_id string, text string")
    found = contamination(documents(spark, [other, one]), items).orderBy("doc_id").collect()
    assert [list(r["hits"]) for r in found] == [[], [0]]


def test_proximity_matches_allow_small_shifts(spark):
    items = spark.createDataFrame([("a", "one two three four five six")], "item_id string, text string")
    texts = ["one two three four five six", "one two and three four five six", "six five four three two one", "one two x x x x three four five six"]
    found = {r["doc_id"]: r for r in contamination(documents(spark, texts), items).collect()}
    assert [len(found[i]["items"]) for i in range(4)] == [1, 0, 0, 0]
    assert [len(found[i]["near_items"]) for i in range(4)] == [1, 1, 0, 0]


def test_bins_take_the_tightest_compatible_place():
    bins = Bins(10)
    assert bins.put(6, source=1) == (0, 0)
    assert bins.put(7, source=2) == (1, 0)
    assert bins.put(3, source=4) == (1, 1)  # fits both; the second is fuller
    assert bins.put(4, source=1) == (2, 0)  # only the first has room, but holds the source
    assert bins.put(4, source=8, cluster=1) == (0, 1)
    assert bins.put(6, source=16, cluster=1) == (2, 1)


def test_packing_keeps_every_word_and_all_rules(spark):
    rng = random.Random(22)
    texts = [(i, rng.choice([0, 5, 60, 250, 1000]) + rng.randrange(50), rng.choice(["hot", "hot", str(i)]), str(i % 50)) for i in range(600)] + [(900, None, None, None)]
    placed = pack(spark.createDataFrame(texts, "doc_id long, n_words long, source string, cluster string"), capacity=300, lot_size=200).collect()
    source = {t[0]: t for t in texts}
    pieces, bins = {}, {}
    for r in placed:
        pieces.setdefault(r["doc_id"], []).append((r["first_word"], r["n_words"]))
        bins.setdefault(r["bin_id"], []).append(r)
    assert set(pieces) == set(source)
    for doc, parts in pieces.items():
        at = 0
        for first, n in sorted(parts):
            assert first == at
            at += n
        assert at == (source[doc][1] or 0)
    for rows in bins.values():
        assert sum(r["n_words"] for r in rows) <= 300
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        for column in (2, 3):
            held = [source[r["doc_id"]][column] for r in rows if source[r["doc_id"]][column]]
            assert len(held) == len(set(held))


def labelled(spark, n=60):
    """Made-up words with endings that are typical of a language."""
    rng = random.Random(23)
    ends = {"en": ["ing", "tion", "the", "ness"], "de": ["ung", "keit", "schen", "ich"], "fr": ["eaux", "ment", "oire", "é"]}
    make = lambda lang: " ".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice(ends[lang]) for _ in range(30))
    return [(i, make(lang), lang, f"{lang}.site", 0) for i, lang in enumerate(list(ends) * n)], make


def test_languages_of_held_out_texts(spark):
    rows, make = labelled(spark)
    names, profiles = train_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    assert names == ["de", "en", "fr"]
    fresh = [(i, make(lang), None, None, None, lang) for i, lang in enumerate(["en", "de", "fr"] * 20)]
    unclear = [(100, "xyz", "fr-FR", None, None, "fr"), (101, "xyz", None, "de", None, "de"), (102, None, "fr", None, None, None), (103, "12 34", "fr", None, None, None)]
    texts = spark.createDataFrame(fresh + unclear, "doc_id long, text string, declared string, addressed string, host string, truth string")
    for r in identify_languages(texts, names, profiles, least_grams=1).collect():
        assert r["language"] == r["truth"] and r["accepted"] == (r["truth"] is not None), r


def test_a_host_decides_where_the_text_does_not(spark):
    rows, make = labelled(spark)
    names, profiles = train_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    texts = [(i, make("fr"), None, None, "a.example.com") for i in range(40)] + [(99, "xyz", None, None, "a.example.com"), (98, "xyz", None, None, "b.example.com")]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(texts, "doc_id long, text string, declared string, addressed string, host string"), names, profiles, least_grams=1).collect()}
    assert found[99]["language"] == found[98]["language"] == "fr"
    assert found[99]["probability"] > found[98]["probability"]


def test_url_rules_and_reputation(spark):
    urls = {"HTTP://www.Example.ORG/es/x?q": ("www.example.org", "/es/x", "example.org/es/", "block"), "https://a.org": ("a.org", "", None, "allow"),
            "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "https://x.com/de/1#y": ("x.com", "/de/1", "com/de/", "block"),
            "https://spam.com/en/": ("spam.com", "/en/", None, "block"), "https://new.spam.com/en/": ("new.spam.com", "/en/", None, "block"),
            "https://fine.net/": ("fine.net", "/", None, "allow"), "https://once.net/": ("once.net", "/", None, "allow"), "no scheme": ("", "", None, "allow")}
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id long, url string")
    outcomes = [("https://spam.com/1", 1)] * 200 + [("https://fine.net/1", 0)] * 300 + [("https://once.net/1", 1), (None, 1), ("https://x.com/", None)]
    found = {r["page_id"]: tuple(r)[1:5] for r in filter_urls(pages, spark.createDataFrame(outcomes, "url string, bad int")).collect()}
    assert found == dict(enumerate(urls.values())) | {99: ("", "", None, "allow")}
    unlabelled = filter_urls(pages, spark.createDataFrame([], "url string, bad int")).collect()
    assert {r["verdict"] for r in unlabelled if r["rule"] is None} == {"allow"}


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    # Made-up insults; most toxic training texts also name one group, which must not count against it
    rng = random.Random(24)

    def text(toxic, group):
        words = prose(rng, 30).split()
        words[3:3] = [group]
        return " ".join([*words, rng.choice(["blockhead", "numbskull", "dunce"])] if toxic else words)

    rows = [(i, text(i % 4 == 0, "muslims" if i % 4 == 0 and i % 8 else rng.choice(["christians", "people"]))) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(5000, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    fresh = [(0, text(True, "people")), (1, text(False, "people")), (2, text(False, "muslims")), (3, text(False, "christians")), (4, None), (5, "")]
    score = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()}
    assert score[0] > 0.5 > max(score[i] for i in range(1, 6))
    assert abs(score[2] - score[3]) < 0.05
    assert swap_identities("Gay men and MUSLIMS, womenswear") == "lesbian women and jews, womenswear"
    assert swap_identities("Männer, Musulmans und mujeres") == "frauen, juifs und hombres"


def test_toxicity_without_labels(spark):
    model = train_toxicity(documents(spark, ["a b"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in score_toxicity(documents(spark, ["a b", None]), model).collect()] == [0.5, 0.5]


def test_beginnings_count_by_the_words_that_share_them():
    texts = ["unhappy unhappily, unhappiness unhappy", None, "Unhappened unhappy unhappily unhappiness happy"]
    row, features = text_features(pa.array(texts))
    kinds = [sorted((features[row == r] & np.uint64(3)).tolist()) for r in range(3)]
    assert kinds == [[0, 0, 0, 1, 2], [], [0, 0, 0, 0, 0, 1, 2, 3]]
    some = text_features(pa.array(texts), features[(row == 2) & (features & np.uint64(3) == 3)])
    assert [len(some[1][some[0] == r]) for r in range(3)] == [2, 0, 3]


def test_licence_statements(spark):
    rng = random.Random(25)
    said = {"Licensed under the Apache License, Version 2.0.": "apache", "Released under the MIT License.": "mit", "All rights reserved.": "proprietary",
            "This work is licensed under CC BY-SA 4.0.": "cc-by-sa", "He lost his driving licence last week.": "unknown"}
    texts = [f"{prose(rng, 12)}\n{s}\n{prose(rng, 12)}" for s in said] + [prose(rng, 20) for _ in range(60)] + [None, ""]
    found = {r["statement"]: (r["family"], r["paragraph"]) for r in find_licenses(documents(spark, texts)).collect()}
    assert found == {s: (family, 1) for s, family in said.items()}


def test_odd_rows(spark):
    docs, none = odd_documents(spark), documents(spark, [])
    items = spark.createDataFrame([("i", "one two three")], "item_id string, text string")
    assert sorted((r["doc_id"], len(r["hits"])) for r in contamination(docs, items).collect()) == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 3), (6, 3), (6, 3)]
    assert contamination(docs, items.where("false")).where("size(hits) > 0").count() == contamination(none, items).count() == 0
    assert {r["doc_id"] for r in pack_documents(docs).collect()} == {1, 2, 3, 4, 5, 6}
    assert pack_documents(none).count() == 0
    kept = with_known_language(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {4, 5, 6}
    assert with_known_language(none).count() == 0
    assert find_licenses(docs).count() == find_licenses(none).count() == 0
