"""Removing repeated passages with suffix automata.

The corpus is cut into reference shards: the passages that share an anchor.  Each
shard has a suffix automaton, which knows for every stretch of words the first
document that has it.  Documents stream through it; their matching statistics say
how long a stretch that ends at each word is known, and where a window's worth of
words is known from a smaller doc_id, those words go.

Automata stay with the tasks that own their shards.  Together they are as large as
the repeated part of the corpus, so they are never broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.repeats import cut_repeats


class SuffixAutomaton:
    """All stretches of the passages added so far, each with the document that had it first."""

    def __init__(self):
        self._next: list[dict] = [{}]
        self._link = [-1]
        self._length = [0]
        self._doc = [-1]
        self._last = 0

    def _state(self, following: dict, length: int, link: int, doc: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        self._doc.append(doc)
        return len(self._next) - 1

    def add(self, doc: int, words: list) -> None:
        """Adds a passage; documents must come in ascending order."""
        following, link, length = self._next, self._link, self._length
        for word in (*words, None):  # None ends the passage
            if word is None:
                self._last = 0
                return
            at, known = self._last, following[self._last].get(word)
            if known is not None and length[known] == length[at] + 1:
                self._last = known
                continue
            if known is None:
                new = self._state({}, length[at] + 1, 0, doc)
                while at >= 0 and word not in following[at]:
                    following[at][word] = new
                    at = link[at]
                if at >= 0:
                    target = following[at][word]
                    link[new] = target if length[target] == length[at] + 1 else self._split(at, word, target)
                self._last = new
            else:
                self._last = self._split(at, word, known)

    def _split(self, at: int, word, target: int) -> int:
        """Gives the shorter stretches of a state one of their own."""
        short = self._state(dict(self._next[target]), self._length[at] + 1, self._link[target], self._doc[target])
        self._link[target] = short
        while at >= 0 and self._next[at].get(word) == target:
            self._next[at][word] = short
            at = self._link[at]
        return short

    def known_windows(self, doc: int, words: list, window: int) -> list[int]:
        """Where a window of ``words`` starts that a smaller document has."""
        following, link, length, first = self._next, self._link, self._length, self._doc
        found, at, matched = [], 0, 0
        for i, word in enumerate(words):
            while at and word not in following[at]:
                at = link[at]
                matched = length[at]
            at = following[at].get(word, 0)
            matched = matched + 1 if at else 0
            if matched >= window:
                while length[link[at]] >= window:  # the first document of just this window, not of a longer match
                    at = link[at]
                matched = min(matched, length[at])
                if first[at] < doc:
                    found.append(i - window + 1)
        return found


def _match_passages(window: int):
    def run(docs: list[int], passages: list[bytes]) -> list[np.ndarray]:
        automaton, found = SuffixAutomaton(), []
        for doc, passage in zip(docs, passages, strict=True):
            words = passage.split()
            known = automaton.known_windows(doc, words, window)
            if len(known) <= len(words) - window:  # a passage that is known in full adds nothing
                automaton.add(doc, words)
            found.append(np.array(known, np.int64))
        return found
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Removes from ``docs`` every word in ``window`` consecutive words that also stand in a document with a smaller doc_id.

    Words are what white space separates.  Returns ``doc_id, n_tokens, n_removed,
    n_spans, text``; what is left is joined by single spaces.  Null texts have no
    words.  Rows that repeat a doc_id are parts of one document and lose the same places.
    """
    return cut_repeats(docs, _match_passages(window), words=True, window=window, gram=10, within_document=False, shard_bytes=1 << 16)


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words go and a digest of those that stay."""
    left = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", F.col("n_tokens").alias("n_words"), "n_removed", F.sha2("text", 256).alias("kept_sha256"))
