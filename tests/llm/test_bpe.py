"""Encoding against a plain merge loop, and as an exact round trip."""

import hashlib
import os

import pyarrow as pa
import regex
import tiktoken

from lodestar.llm import bpe, texts

# made up for the test: odd white space, marks, long runs and mixed scripts
TEXTS = [None, "", " ", "a", "Hello, world's  end\n\n  x", "\t\ta \x1c b\x85 c　d  e", "I'll we've 'tis 'S",
         "a" * 3001, "=" * 500 + "ab" * 700, "naïve Ωmega 中文字 12345 ½ ²", "tail   ", "\n \n", "é🙂🙂 🙂", "<|endoftext|>",
         "x y    z", "​‍ zero\x00null"]


def test_matches_tiktoken_and_decodes_exactly(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, ranks), ranks, keep=("doc_id", "ids")).collect()}
    for i, text, _ in rows:
        assert list(got[i]["ids"]) == library.encode_ordinary(text or ""), repr(text)[:60]
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_digests(spark):
    docs = spark.createDataFrame([(1, "ab ab"), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in bpe.encode_documents(spark, docs).collect()}
    assert got[2]["n_tokens"] == 0 and got[2]["ids_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[1]["decoded_sha256"] == hashlib.sha256(b"ab ab").hexdigest()
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    ids = bpe.encode(docs, ranks).filter("doc_id = 1").first()["ids"]
    assert got[1]["n_tokens"] == len(ids)
    assert got[1]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert bpe.encode_documents(spark, docs.limit(0)).count() == 0


def test_chunks_keep_every_match_whole():
    pattern = regex.compile(bpe.PATTERN)
    for text in filter(None, TEXTS):
        assert [m for c in bpe.CHUNK.findall(text) for m in pattern.findall(c)] == pattern.findall(text)


def test_long_texts_travel_alone():
    """Pieces of a batch are bounded by bytes, so several long texts are never held at once."""
    limit = texts.BATCH_BYTES
    batch = pa.record_batch({"text": ["a" * (limit * 2), "b", "c" * (limit // 2), "d" * (limit // 2), None, "e" * limit, "f"]})
    cut = [piece.column("text").to_pylist() for piece in texts.pieces(batch, 2)]
    assert sum(cut, []) == batch.column("text").to_pylist()
    sizes = [[len(t or "") for t in c] for c in cut]
    assert all(len(s) <= 2 and sum(s) - max(s) <= limit for s in sizes)
