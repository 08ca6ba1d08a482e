"""Removing repeated bytes with a Burrows-Wheeler transform.

Suffixes of a shard in sorted order form intervals that share a prefix.  Starting
from one interval of everything, each step goes backwards through the transform
and derives the intervals of a longer common prefix from those of the shorter one,
all at once, so common prefixes come by increasing length.  The steps stop at the
least length that matters; suffixes still in one interval then repeat one another.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.repeats import cut_repeats

#: Bytes by which a step lengthens the common prefix.
STEP = 4


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts, sorted by their first ``depth`` bytes at least; the end of the text sorts first."""
    padded = np.concatenate((text.astype(np.uint64), np.zeros(8, np.uint64)))
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:len(text) + i]
    length = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1]))).astype(np.uint64)
        if length >= depth or rank.max(initial=0) == len(text):
            return order
        key = rank << np.uint64(32)
        key[:-length] |= rank[length:]
        length *= 2


def common_prefix_intervals(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """The number of the interval of each sorted suffix, where suffixes share an interval if they share ``least`` bytes."""
    place = np.empty(len(order) + STEP, np.int64)
    place[order] = np.arange(len(order))
    place[len(order):] = 0
    backwards = place[order + STEP]  # the row of the suffix that is a step shorter
    padded = np.concatenate((text, np.zeros(STEP, np.uint8)))
    head = np.zeros(len(text), np.uint32)
    for i in range(STEP):
        head = head << np.uint32(8) | padded[i:len(text) + i]
    head = head[order]
    starts = np.concatenate(([True], head[1:] != head[:-1]))
    interval = np.zeros(len(order), np.int32)
    for _ in range(0, least, STEP):
        before = interval[backwards]
        interval = np.cumsum(starts | np.concatenate(([True], before[1:] != before[:-1])), dtype=np.int32)
    return interval


def _match_bytes(window: int):
    def run(docs: list[int], passages: list[bytes]) -> list[np.ndarray]:
        text = np.frombuffer(b"\0".join(passages), np.uint8)
        lengths = np.fromiter(map(len, passages), np.int64, len(passages))
        begins = np.cumsum(lengths + 1) - lengths - 1
        order = sorted_suffixes(text, window)
        interval = common_prefix_intervals(text, order, window)
        inside = np.ones(len(text), bool)
        n = np.minimum(lengths, window - 1) + 1  # windows that would run over a passage's end
        tails = np.repeat(begins + lengths - n + 1, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        inside[tails[tails < len(text)]] = False
        start = np.where(inside[order], order, len(text))
        earliest = np.minimum.reduceat(start, np.flatnonzero(np.diff(interval, prepend=0)))
        again = np.zeros(len(text), bool)
        again[order] = inside[order] & (order > earliest[interval - 1])
        places = np.flatnonzero(again)
        cuts = np.searchsorted(places, begins)
        return [places[a:b] - at for a, b, at in zip(cuts, [*cuts[1:], len(places)], begins, strict=True)]
    return run


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Removes from ``docs`` every byte in a stretch of ``window`` bytes that starts earlier as well.

    Earlier is in a document with a smaller doc_id, or before in the same one;
    ``window`` is a multiple of ``STEP``.  Returns ``doc_id, n_tokens, n_removed, n_spans, text``, counted in UTF-8 bytes;
    a cut may fall within a character.  Null texts are empty.  Rows that repeat a
    doc_id are parts of one document and lose the same places.
    """
    if window % STEP:
        raise ValueError(f"window must be a multiple of {STEP}")
    return cut_repeats(docs, _match_bytes(window), words=False, window=window, gram=32, within_document=True, shard_bytes=1 << 20)


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many bytes go, in how many stretches, and a digest of those that stay."""
    left = remove_repeated_bytes(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
