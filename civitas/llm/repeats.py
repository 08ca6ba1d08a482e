"""Finding stretches of a corpus that stand in it earlier, and cutting them out.

A stretch is a window of a given number of tokens (words or bytes).  Comparing all
windows would move the corpus many times over, so each window is filed under its
anchor: the short token gram within it whose hash is smallest.  Equal windows have
equal anchors, and neighbouring windows mostly share one, so a document turns into
a few runs of windows per hundred tokens.

Runs meet by anchor.  Copies of a whole run, told by a 128-bit digest of its text, are
settled there: only the first of them goes on.  Where an anchor has several different runs, their texts are fetched
and a matcher compares them in full; the matcher is what the operators differ in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.inputs import given_texts
from civitas.llm.tokens import SPACED, RollingHash, Words, byte_values, text_buffer, text_slices
from civitas.session import run_dir
from civitas.sources.sinks import write_and_read

#: Bits for the place of a gram beside its hash, counted anew beyond.
_PLACE_BITS = 26

#: A matcher gets runs in corpus order: the number of each one's document and its text.  It
#: returns, run by run, the places of the windows that stand in an earlier run.
Matcher = Callable[[list[int], list[bytes]], list[np.ndarray]]


def word_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray] | None]:
    """A value for each word, each row's range of words, the text, and where each word starts and ends in it."""
    words = Words(column, SPACED)
    return words.hashes(), words.rows, words.data, (words.starts, words.ends)


def byte_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, None]:
    data, rows = text_buffer(column)
    return byte_values()[data], rows, data, None


def anchored_runs(tokens: np.ndarray, rows: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that share an anchor: row, first token and end of the last window within all tokens, anchor."""
    none = np.zeros(0, np.int64)
    if len(tokens) < window:
        return none, none, none, none
    grams = RollingHash(tokens).grams(gram)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64) & low  # the minimum also tells its place
    reach, span = window - gram + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if reach > span:
        least = np.minimum(least[:span - reach], least[reach - span:])
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    first = np.flatnonzero(row[:len(least)] == row[window - 1:])  # windows within one row
    if not len(first):
        return none, none, none, none
    place = first + ((least[first] & low).astype(np.int64) - first) % (1 << _PLACE_BITS)
    # Where places start anew within a window, the leftmost of equal grams isn't sure to win, so such windows stay single
    anew = first >> _PLACE_BITS != (first + window) >> _PLACE_BITS
    new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (first[1:] != first[:-1] + 1) | anew[:-1])) | anew)
    return row[first[new]], first[new], first[np.append(new[1:], len(first)) - 1] + window, grams[place[new]].view(np.int64)


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """128-bit digests of stretches of a text, as two columns."""
    raw, digest = data.tobytes(), xxhash.xxh3_128_digest
    return np.frombuffer(b"".join([digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]), np.int64).reshape(-1, 2).T


_RUN = ["anchor", "content", "check", "doc_id", "first", "end", "copy"]


def _filed(tokenize, window: int, gram: int, within_document: bool):
    """The runs of each document; copies that a task sees itself are marked, and leave their anchor's group.

    So a passage that very many documents have sends one row per slice of text to its group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                tokens, rows, data, spans = tokenize(part.column("text"))
                row, first, end, anchor = anchored_runs(tokens, rows, window, gram)
                content, check = _digests(data, *((spans[0][first], spans[1][end - 1]) if spans else (first, end)))
                doc, first, end = part.column("doc_id").to_numpy()[row], first - rows[row], end - rows[row]
                order = np.lexsort((first, doc, check, content, anchor))
                new = np.ones(len(order), bool)
                new[1:] = np.any([np.diff(x[order]) != 0 for x in (anchor, content, check)], axis=0)
                leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
                copy = np.zeros(len(order), bool)
                copy[order] = ~new if within_document else doc[order] != doc[leader]
                anchor = np.where(copy, anchor + doc * 0x9E3779B1 + first, anchor)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor, content, check, doc, first, end, copy))], names=_RUN)
    return run


def _settled(within_document: bool):
    """Reads runs sorted by anchor, content and place; returns copies to cut and the open runs, which need comparing.

    The first copy of a run is open if its anchor has other contents as well.
    Between batches only the runs of one content and one document are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = held = np.zeros((len(_RUN), 0), np.int64)  # first copy of the last content; first copies whose anchor had no other content so far
        several = False  # whether the last anchor had
        for batch in batches:
            rows = np.concatenate((lead, np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in _RUN])), axis=1)
            if rows.shape[1] == lead.shape[1]:
                continue
            anchor, doc, copy = rows[0], rows[3], rows[6] != 0
            new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
            new = new_anchor | np.concatenate(([True], (rows[1:3, 1:] != rows[1:3, :-1]).any(0)))
            leader = np.flatnonzero(new)[np.cumsum(new) - 1]
            original = (new if within_document else doc == doc[leader]) & ~copy
            group = np.cumsum(new_anchor) - 1
            varied = np.bincount(group, new & ~copy) > 1
            varied[0] |= several
            seen = np.arange(len(group)) < lead.shape[1]
            waiting = original & ~varied[group] & (group == group[-1]) & ~seen
            released = held if varied[0] else held[:, :0]
            cut, opened = rows[:, ~original & ~seen], np.concatenate((released, rows[:, original & varied[group] & ~seen]), axis=1)
            held = np.concatenate((held[:, :0] if varied[0] or group[-1] else held, rows[:, waiting]), axis=1)
            several, lead = bool(varied[-1]), rows[:, leader[-1]:leader[-1] + 1]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate((cut, opened), axis=1)[[0, 3, 4, 5]]]
                                             + [pa.array(np.arange(cut.shape[1] + opened.shape[1]) >= cut.shape[1])],
                                             names=["anchor", "doc_id", "first", "end", "open"])
    return run


def _fetched(words: bool):
    """The text of each open run of a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, rows = text_buffer(part.column("text"))
                runs = part.column("runs")
                of = np.repeat(np.arange(part.num_rows), pc.list_value_length(runs).to_numpy())
                flat = runs.flatten()
                first, end = (flat.field(c).to_numpy() for c in ("first", "end"))
                if words:
                    found = Words(part.column("text"), SPACED)
                    begins, ends = found.starts[found.rows[of] + first], found.ends[found.rows[of] + end - 1]
                else:
                    begins, ends = rows[of] + first, rows[of] + end
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([flat.field("anchor"), part.column("doc_id").take(pa.array(of)), flat.field("first"), pa.array(texts, pa.binary())],
                                                 names=["anchor", "doc_id", "first", "text"])
    return run


def _compared(matcher: Matcher, window: int, shard_bytes: int):
    """Gives the matcher whole anchor groups, some ``shard_bytes`` at a time, and returns the stretches to cut."""
    def of(rows: pa.Table) -> pa.RecordBatch:
        doc, first = rows["doc_id"].to_numpy(), rows["first"].to_numpy()
        found = matcher(doc.tolist(), rows["text"].to_pylist())
        out = []
        for d, at, places in zip(doc, first, found, strict=True):
            if len(places):  # neighbouring windows become one stretch
                gaps = np.flatnonzero(np.diff(places) > 1)
                begins, ends = places[np.append(0, gaps + 1)], places[np.append(gaps, len(places) - 1)]
                out.append(np.stack((np.full(len(begins), d), at + begins, at + ends + window)))
        cut = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in cut], names=["doc_id", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                anchors = batch.column("anchor").to_numpy()
                if size >= shard_bytes:  # close the shard where the anchor changes
                    last = held[-1].column("anchor")[-1].as_py()
                    stop = at + int(np.argmax(np.append(anchors[at:] != last, True)))
                    held.append(batch.slice(at, stop - at))
                    if stop < batch.num_rows:
                        yield of(pa.Table.from_batches(held))
                        held, size = [], 0
                    at = stop
                    continue
                _, ends = text_buffer(batch.column("text").slice(at))
                stop = min(batch.num_rows, at + max(1, int(np.searchsorted(ends, shard_bytes - size))))
                held.append(batch.slice(at, stop - at))
                size += int(ends[stop - at])
                at = stop
        if held:
            yield of(pa.Table.from_batches(held))
    return run


def _cut(words: bool):
    """What is left of each text; words are joined by single spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                out: tuple[list, ...] = ([], [], [], [])
                for text, cuts in zip(part.column("text").fill_null("").cast(pa.binary()).to_pylist(), part.column("cuts").to_pylist(), strict=True):
                    tokens = text.split() if words else text
                    kept, at, removed, spans, open_end = [], 0, 0, 0, -1
                    for first, end in sorted((c["first"], c["end"]) for c in cuts or ()):
                        if first > open_end:
                            spans += 1
                        if first > at:
                            kept.append(tokens[at:first])
                            at = first
                        if end > at:
                            removed += end - at
                            at = end
                        open_end = max(open_end, end)
                    kept.append(tokens[at:])
                    left = b" ".join(w for k in kept for w in k) if words else b"".join(kept)
                    for column, x in zip(out, (len(tokens), removed, spans, left), strict=True):
                        column.append(x)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                                                 names=["doc_id", "n_tokens", "n_removed", "n_spans", "text"])
    return run


def cut_repeats(docs: DataFrame, matcher: Matcher, words: bool, window: int, gram: int, within_document: bool, shard_bytes: int) -> DataFrame:
    """Cuts every token that lies in a window which stands earlier in ``docs`` (``doc_id long, text string``).

    Earlier means a smaller doc_id, or with ``within_document`` also an earlier
    place in the same document.  Windows are judged on the text as given, not on
    what is left of it.  Returns ``doc_id, n_tokens, n_removed, n_spans, text`` with
    ``text`` in UTF-8 bytes.
    """
    spark = docs.sparkSession
    texts = given_texts(docs)
    runs = texts.mapInArrow(_filed(word_tokens if words else byte_tokens, window, gram, within_document),
                            "anchor long, content long, check long, doc_id long, first long, end long, copy boolean")
    settled = write_and_read(runs.repartition("anchor").sortWithinPartitions("anchor", "content", "check", "doc_id", "first")
                             .mapInArrow(_settled(within_document), "anchor long, doc_id long, first long, end long, open boolean"), run_dir(spark, "repeats"))
    open_runs = settled.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "end")).alias("runs"))
    fetched = texts.join(open_runs, "doc_id").mapInArrow(_fetched(words), "anchor long, doc_id long, first long, text binary")
    compared = (fetched.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first")
                .mapInArrow(_compared(matcher, window, shard_bytes), "doc_id long, first long, end long"))
    cuts = settled.where("not open").select("doc_id", "first", "end").union(compared).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("cuts"))
    return texts.join(cuts, "doc_id", "left").mapInArrow(_cut(words), "doc_id long, n_tokens long, n_removed long, n_spans long, text binary")
