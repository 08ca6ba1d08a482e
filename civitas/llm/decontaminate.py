"""Finding benchmark passages in training text with a positional inverted index.

The corpus is cut into segments of whole documents.  Each segment has, for every
term, the ascending list of word positions where it stands; the segments form a
table in the shared folder.  A phrase is searched from its rarest term: that
term's list gives the places where the phrase could begin, and the lists of the
other terms, shifted by their place in the phrase, narrow them down in order of
rarity.  Terms are 64-bit hashes of words.

Phrases are searched against all segments in blocks of bounded size, so the
benchmark may grow as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.inputs import given_texts, text_key
from civitas.llm.tokens import WORDS_LOWER, Words, text_slices
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

_SEGMENT = "segment long, doc_ids binary, text_keys binary, ends binary, terms binary, term_ends binary, positions binary"
_CANDIDATES = 1 << 19


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch):
            words = Words(part.column("text"), WORDS_LOWER)
            terms = words.hashes()
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else np.zeros(0, np.int64)
            columns = [part.column("doc_id").to_numpy(), part.column("text_key").to_numpy(), words.rows[1:], terms[last], last + 1, order.astype(np.uint32)]
            yield pa.RecordBatch.from_pydict({"segment": [number]} | {
                name: [np.ascontiguousarray(c).tobytes()] for name, c in zip(("doc_ids", "text_keys", "ends", "terms", "term_ends", "positions"), columns, strict=True)})
            number += 1


def build_index(docs: DataFrame) -> DataFrame:
    """Writes the index of ``docs`` (``doc_id long, text string``) to the shared folder and returns it, a row per segment."""
    found = given_texts(docs).withColumn("text_key", text_key(F.col("text"))).mapInArrow(_segments, _SEGMENT)
    return write_and_read(found, run_dir(docs.sparkSession, "positional-index"))


class Phrases:
    """Phrases of up to ``longest`` terms, each with the item it is from."""

    def __init__(self, items: list[tuple[str, str]], longest: int):
        words = Words(pa.array([text for _, text in items], pa.string()), WORDS_LOWER)
        hashes = words.hashes()
        count = np.diff(words.rows)
        self.items = [item for item, _ in items]
        n = np.where(count > 0, np.maximum(count - longest + 1, 1), 0)
        self.item = np.repeat(np.arange(len(items)), n)
        start = words.rows[:-1][self.item] + np.arange(len(self.item)) - np.repeat(np.cumsum(n) - n, n)
        self.length = np.minimum(count[self.item], longest)
        at = start[:, None] + np.arange(longest)
        self.used = np.arange(longest) < self.length[:, None]
        self.terms = np.where(self.used, hashes[np.minimum(at, max(len(hashes) - 1, 0))], 0) if len(hashes) else np.zeros((0, longest), np.uint64)


def find_phrases(phrases: Phrases, terms: np.ndarray, term_ends: np.ndarray, positions: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (phrase, start, exact): where every term stands within ``slop`` words of its place in the phrase."""
    if not len(terms) or not len(phrases.terms):
        return
    place = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    wanted = np.flatnonzero(((terms[place] == phrases.terms) | ~phrases.used).all(1))
    place, used = place[wanted], phrases.used[wanted]
    begins = np.concatenate(([0], term_ends[:-1]))
    frequency = np.where(used, (term_ends - begins)[place], np.iinfo(np.int64).max)
    rarity = np.argsort(frequency, axis=1, kind="stable")
    lists = np.repeat(np.arange(len(terms), dtype=np.int64), term_ends - begins) << 32 | positions  # all lists as one sorted array
    todo = np.take_along_axis(frequency, rarity[:, :1], 1)[:, 0]
    blocks = np.append(np.flatnonzero(np.diff(np.cumsum(todo) // _CANDIDATES, prepend=-1)), len(todo))
    for begin, end in zip(blocks[:-1], blocks[1:], strict=True):
        phrase = np.repeat(np.arange(begin, end), todo[begin:end])
        step = np.arange(len(phrase)) - np.repeat(np.cumsum(todo[begin:end]) - todo[begin:end], todo[begin:end])
        rarest = rarity[phrase, 0]
        start = positions[begins[place[phrase, rarest]] + step].astype(np.int64) - rarest
        keep = start >= 0
        phrase, start = phrase[keep], start[keep]
        exact = np.ones(len(phrase), bool)
        for k in range(1, rarity.shape[1]):
            term = rarity[phrase, k]
            expected = place[phrase, term] << 32 | (start + term)
            next_at = np.minimum(np.searchsorted(lists, expected - np.minimum(slop, start + term)), len(lists) - 1)
            near = (lists[next_at] <= expected + slop) & (lists[next_at] >> 32 == expected >> 32)
            right = lists[np.minimum(np.searchsorted(lists, expected), len(lists) - 1)] == expected if slop else near
            unused = ~used[phrase, term]
            exact = (exact & (right | unused))[near | unused]
            phrase, start = phrase[near | unused], start[near | unused]
        yield wanted[phrase], start, exact


def _search(phrases: Phrases, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_py(), kind)
                doc_ids, ends, positions = read("doc_ids", np.int64), read("ends", np.int64), read("positions", np.uint32)
                begins = np.concatenate(([0], ends[:-1]))
                places: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
                exact_items: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
                near_items: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
                for phrase, start, exact in find_phrases(phrases, read("terms", np.uint64), read("term_ends", np.int64), positions, slop):
                    doc = np.searchsorted(ends, start, side="right")
                    inside = start + phrases.length[phrase] <= ends[np.minimum(doc, len(ends) - 1)]
                    phrase, start, exact, doc = phrase[inside], start[inside], exact[inside], doc[inside]
                    places.append(np.unique(np.stack((start[exact], phrases.length[phrase[exact]])), axis=1))
                    exact_items.append(np.unique(np.stack((doc[exact], phrases.item[phrase[exact]])), axis=1))
                    near_items.append(np.unique(np.stack((doc, phrases.item[phrase])), axis=1))
                edges = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
                spans = np.concatenate(places, axis=1)
                np.add.at(edges, spans[0], 1)
                np.add.at(edges, spans[0] + spans[1], -1)
                hit = np.flatnonzero(np.cumsum(edges)[:-1])
                hit_doc = np.searchsorted(ends, hit, side="right")
                cuts = np.searchsorted(hit_doc, np.arange(len(doc_ids) + 1))
                names: list[list[list[str]]] = []
                for pairs in (exact_items, near_items):
                    of: list[list[str]] = [[] for _ in doc_ids]
                    for doc, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
                        of[doc].append(phrases.items[item])
                    names.append(of)
                offsets = hit - begins[hit_doc] if len(hit) else hit
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(doc_ids), batch.column("segment")[row].as_py())), pa.array(np.arange(len(doc_ids))), pa.array(doc_ids), pa.array(read("text_keys", np.int64)), pa.array(ends - begins),
                    pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(offsets.astype(np.int64))),
                    pa.array(names[0], pa.list_(pa.string())), pa.array(names[1], pa.list_(pa.string()))],
                    names=["segment", "row", "doc_id", "text_key", "n_words", "hits", "items", "near_items"])
    return run


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2, block_bytes: int = 1 << 20) -> DataFrame:
    """One row per row of ``docs``: which words lie in passages of the benchmark, and from which items.

    ``items`` has ``item_id, text``.  A passage is ``window`` consecutive words of
    an item, or a whole shorter item.  ``hits`` has the positions of the words
    that an exact match covers, ``items`` the items matched so, and ``near_items``
    those whose words all stand within ``slop`` words of their place.  Null texts
    have no words and match nothing; ``text_key`` tells apart the texts of rows that
    share a doc_id.  ``block_bytes`` bounds the benchmark text
    that is sent to the tasks at once.
    """
    index = build_index(docs)
    items = items.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull())
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about block_bytes
        one = index.mapInArrow(_search(Phrases([(r[0], r[1]) for r in some], window), slop),
                               "segment long, row long, doc_id long, text_key long, n_words long, hits array<long>, items array<string>, near_items array<string>")
        found = one if found is None else found.union(one)
    if blocks == 1:
        return found.drop("segment", "row")
    together = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")]
    return found.groupBy("segment", "row", "doc_id", "text_key", "n_words").agg(*together).drop("segment", "row")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text, and a digest of the items it holds."""
    found = contamination(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct("items"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
                        F.size(F.array_distinct("near_items")).cast("long").alias("n_near_items"))
