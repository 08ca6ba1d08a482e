"""Token ids of documents, where passages that documents share are encoded once.

A rolling hash over eight bytes cuts texts where their content says so, hence equal
passages give equal chunks wherever they stand.  A Python worker keeps the ids of
the chunks it met lately, over all documents and tasks it works on, so it encodes a
shared chunk once; nothing is shuffled.

White space always ends a token, so a chunk's inner words are sure.  The word across
a join of two chunks isn't: it is encoded again from both sides, through as many
chunks as it takes to reach white space.  From there on the ids equal those of the
whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.inputs import given_texts
from civitas.llm.tokens import text_buffer, text_slices

#: A chunk has 2**CHUNK_BITS bytes on average.
CHUNK_BITS = 8


class Recent:
    """What was asked for lately, in two generations; ``turn`` forgets the older one once there are ``limit`` bytes of new keys."""

    def __init__(self, limit: int):
        self.limit, self.size = limit, 0
        self.known: dict = {}
        self.older: dict = {}

    def turn(self) -> None:
        if self.size > self.limit:
            self.older, self.known, self.size = self.known, {}, 0

    def learn(self, entries: dict) -> None:
        self.known.update(entries)
        self.size += sum(map(len, entries))

    def unknown(self, keys: set) -> set:
        """The keys without an entry in ``known``, where those of the older generation are renewed first."""
        missing = keys.difference(self.known)  # looks up each key, as long as the argument is a plain dictionary
        if not missing:
            return missing
        again = {k: self.older[k] for k in missing if k in self.older}
        self.learn(again)
        return missing.difference(again)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Where chunks end: after eight bytes whose hash has ``CHUNK_BITS`` leading zeros."""
    if len(data) < 8:
        return np.zeros(0, np.int64)
    grams = data.astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] << np.uint64(8 * step) | grams[step:]
    cut = grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CHUNK_BITS) == 0
    cut[1:] &= grams[1:] != grams[:-1]  # one byte repeated at length doesn't end a chunk each time
    return np.flatnonzero(cut) + 8


class ChunkEncoder:
    """Encodes texts from their chunks; ids are held as bytes of 32-bit integers."""

    def __init__(self, tokenizer, word_bytes: int = 1 << 21, chunk_bytes: int = 1 << 23):
        self._encode = tokenizer.encode_batch_fast
        self._words, self._chunks = Recent(word_bytes), Recent(chunk_bytes)
        one, other, both = self._ids(["a", "b", "a \n b "])
        if one + other != both:
            raise ValueError("this tokenizer keeps white space; chunks can only be joined where it is dropped")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.int32).tobytes() for e in self._encode(texts, add_special_tokens=False)]

    def words(self, words: list[bytes]) -> bytes:
        """The ids of words between white space."""
        missing = list(self._words.unknown(set(words)))
        if missing:
            self._words.learn(dict(zip(missing, self._ids([w.decode() for w in missing]), strict=True)))
        return b"".join(map(self._words.known.__getitem__, words))

    def meet(self, chunks: set[bytes]) -> None:
        """Encodes the words of new chunks in one go."""
        self._words.turn()
        self._chunks.turn()
        self.words([w for chunk in self._chunks.unknown(chunks) for w in chunk.split()[1:-1]])

    def _parts(self, chunk: bytes) -> tuple[bytes, bytes | None, bytes]:
        """What stands before the first white space, the ids of the words between, and what follows the last; None without white space."""
        if self._chunks.unknown({chunk}):
            words = chunk.split()
            head = b"" if chunk[:1].isspace() or not words else words.pop(0)
            tail = b"" if chunk[-1:].isspace() or not words else words.pop()
            self._chunks.learn({chunk: (head, None if len(head) == len(chunk) else self.words(words), tail)})
        return self._chunks.known[chunk]

    def text(self, chunks: list[bytes]) -> bytes:
        """The ids of the text that ``chunks`` make up."""
        out, across = [], []
        for chunk in chunks:
            head, inner, tail = self._parts(chunk)
            across.append(head)
            if inner is not None:
                out += (self.words(b"".join(across).split()), inner)
                across = [tail]
        out.append(self.words(b"".join(across).split()))
        return b"".join(out)


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(_tokenizer(definition))


def _encoded(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for part in text_slices(batch):
                data, rows = text_buffer(part.column("text"))
                raw, cuts = data.tobytes(), cut_points(data)
                first, last = np.searchsorted(cuts, rows[:-1] + 8), np.searchsorted(cuts, rows[1:])  # no cut depends on the text before
                texts = []
                for start, end, a, b in zip(*(x.tolist() for x in (rows[:-1], rows[1:], first, last)), strict=True):
                    edges = [start, *cuts[a:b].tolist(), end]
                    texts.append([raw[i:j] for i, j in zip(edges, edges[1:])])
                encoder.meet({chunk for chunks in texts for chunk in chunks})
                out = [encoder.text(chunks) for chunks in texts]
                ends = np.cumsum([0, *map(len, out)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], names=["doc_id", "ids"])
    return run


@lru_cache(maxsize=2)
def _token_texts(definition: str) -> pa.Array | None:
    """The text of every id, if the tokenizer has no decoder of its own; it then only puts spaces between them."""
    tokenizer = _tokenizer(definition)
    if tokenizer.decoder is not None:
        return None
    tokens = {number: token for token, number in tokenizer.get_vocab(with_added_tokens=True).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())


def _decoded(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, tokens = _tokenizer(definition.value), _token_texts(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column("ids")
                if tokens is None:
                    texts = pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
                else:
                    offsets = pa.array(np.cumsum([0, *pc.list_value_length(ids).to_pylist()]), pa.int32())
                    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten())), " ")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, texts], names=["doc_id", "ids", "text"])
    return run


def _definition(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())  # a vocabulary, whose size doesn't depend on the corpus


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id long, text string``), as the tokenizer encodes the whole text.

    ``tokenizer_file`` is a JSON file of the tokenizers library, read by the driver,
    for a tokenizer that drops white space.  Special tokens are not added, but
    recognised in texts.  Null and empty texts have no ids.
    """
    return given_texts(docs).mapInArrow(_encoded(_definition(docs.sparkSession, tokenizer_file)), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds to ``doc_id, ids`` the ``text`` that the tokenizer makes of the ids, special tokens included."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(_definition(encoded.sparkSession, tokenizer_file)), "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    both = decode_ids(encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), file), file)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
