"""Token ids from chunks against the tokenizers library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from civitas.llm.bpe import ChunkEncoder, cut_points, decode_ids, encode_texts, encoded_documents

from .rows import documents, odd_documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def texts():
    """Made-up texts with shared passages, marks of several scripts, and stretches without white space."""
    rng = random.Random(8)
    shared = [prose(rng, 300) for _ in range(3)]
    odd = ["it's  can't stop", "été ́x Å", "a<|endoftext|>b <|startoftext|> <|endof text|>", "　日本語 テスト x", "1234 12.5%!!", "🎉🎉 ok", "\x00 \x1c\x85 end"]
    out = [None, "", " ", *odd, "long" * 5000, "".join(chr(rng.randrange(33, 1000)) for _ in range(8000))]
    for _ in range(40):
        parts = [prose(rng, rng.randrange(60)), rng.choice(shared), rng.choice(odd), rng.choice(shared)]
        rng.shuffle(parts)
        out.append(rng.choice(["", " ", "\n\n"]).join(parts))
    return out


def test_ids_and_text_equal_the_library(spark, library):
    given = texts()
    rows = decode_ids(encode_texts(documents(spark, given), FILE), FILE).collect()
    assert len(rows) == len(given)
    for row in rows:
        ids = library.encode(given[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, row["doc_id"]
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_joins_are_repaired_wherever_a_text_is_cut(library):
    text = "Naïve readers' can't-stop 'll <|endoftext|>café 12ab  end".encode()
    ids = np.array(library.encode(text.decode(), add_special_tokens=False).ids, np.int32).tobytes()
    encoder = ChunkEncoder(library, word_bytes=20, chunk_bytes=20)  # forgets all the time
    rng = random.Random(2)
    for _ in range(300):
        cuts = [0, *sorted(rng.sample(range(1, len(text)), rng.randrange(12))), len(text)]
        assert encoder.text([text[a:b] for a, b in zip(cuts, cuts[1:])]) == ids


def test_a_shared_chunk_is_encoded_once(library):
    class Counting:
        asked = 0

        def encode_batch_fast(self, texts, **options):
            self.asked += len(texts)
            return library.encode_batch_fast(texts, **options)

    counting, rng = Counting(), random.Random(4)
    encoder, passage = ChunkEncoder(counting), prose(rng, 2000)
    def chunks(text):
        data = text.encode()
        edges = [0, *cut_points(np.frombuffer(data, np.uint8)).tolist(), len(data)]
        return [data[a:b] for a, b in zip(edges, edges[1:])]
    first = chunks("one start " + passage)
    encoder.text(first)
    before, again = counting.asked, chunks("quite another beginning " + passage)
    assert len(set(again) - set(first)) <= 2 < len(again)
    encoder.text(again)
    assert counting.asked - before <= 6


def test_a_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        ChunkEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_a_tokenizer_with_a_decoder_decodes_through_it(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Größe  and\n日本語 <|endoftext|>"
    encoded = spark.createDataFrame([(1, Tokenizer.from_file(file).encode(text).ids), (2, [])], "doc_id long, ids array<int>")
    assert [r["text"] for r in decode_ids(encoded, file).orderBy("doc_id").collect()] == [text, ""]


def test_digests_of_odd_documents(spark, library, tmp_path):
    odd = odd_documents(spark)
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    given = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    rows = encoded_documents(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == [1, 2, 3, 4, 5, 6, 6]
    for r in rows:
        ids = library.encode(given[r["doc_id"]], add_special_tokens=False).ids
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(r)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))


def test_empty_table(spark):
    assert encode_texts(documents(spark, ["x"]).limit(0), FILE).collect() == []
