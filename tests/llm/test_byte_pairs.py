"""Byte-pair encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larder.llm import byte_pairs

ODD = [
    "", None, "a", " a", "  a  b\n\n c 's 's's it's 'll''re", "hello<|endoftext|> world <|endoftext|>", "x" * 1000,
    "ab" * 70 + "é" * 90, "漢字かな 🙂🙂 \x1c \x85 \u3000x   y", "\n \n", "a\U00013460 \u1c8ab", "Don't  stop\tME'LL 12½ ²",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_library(spark, path, monkeypatch):
    made = random.Random(1)
    texts = ODD + ["".join(made.choices("aeth nst'  \n\t09é漢 \u3000.!,", k=made.randrange(200))) for _ in range(500)]
    texts += ["".join(made.choices("thesing", k=made.randrange(60, 900))) for _ in range(20)]
    library, definition = Tokenizer.from_file(path), byte_pairs.read_tokenizer(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'x' AS ids")
    encoded = byte_pairs.encode_texts(docs, definition, ["doc_id"])
    expected = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    decoded = {r.doc_id: r.text for r in byte_pairs.decode_ids(encoded, definition, ["doc_id"]).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    monkeypatch.setattr(byte_pairs, "SLICE_CHARACTERS", 50)
    assert byte_pairs.BytePairs(definition).encode(pa.array(texts)).to_pylist() == list(expected.values())
    assert byte_pairs.encode_texts(docs.limit(0), definition, ["doc_id"]).count() == 0


def test_digests_of_documents(spark, path, scratch):
    import hashlib
    import struct

    spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    ids = Tokenizer.from_file(path).encode("Two words", add_special_tokens=False).ids
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert {tuple(r) for r in byte_pairs.document_tokens(spark, scratch, path).collect()} == {
        (1, len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(b"Two words")), (2, 0, sha(b""), sha(b"")),
    }
