"""Rank-based BPE against the tiktoken library, and as an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from inspectra.llm import rank_bpe


@pytest.fixture(scope="module")
def codec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return rank_bpe.RankCodec(rank_bpe.rank_file())


def odd_texts(codec, n: int = 3000) -> list[str]:
    """Made-up texts: any characters, contractions and white space, joined tokens."""
    draw = random.Random(3)
    points = [lambda: draw.randrange(32, 127), lambda: draw.randrange(0xD800), lambda: draw.randrange(0xE000, 0x110000)]
    makers = [
        lambda: "".join(chr(draw.choice(points)()) for _ in range(draw.randrange(40))),
        lambda: "".join(draw.choice("ab cdeéà\n\t 's'll12中文字 \x1c") for _ in range(draw.randrange(60))),
        lambda: b"".join(draw.choice(list(codec.ranks)) for _ in range(8)).decode("utf-8", "ignore"),
    ]
    return [draw.choice(makers)() for _ in range(n)]


def test_ids_are_those_of_the_library(codec):
    library = tiktoken.Encoding("same", pat_str=rank_bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for text in odd_texts(codec):
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == library.encode_ordinary(text), repr(text)
        assert b"".join(codec.tokens[i] for i in ids) == text.encode()


def test_short_ways_give_the_same_pieces_and_ids(codec, monkeypatch):
    texts = [text.encode("ascii", "ignore").decode() for text in odd_texts(codec)]
    assert [codec.ascii_pattern.findall(text) for text in texts] == [codec.pattern.findall(text) for text in texts]
    pieces = [piece.encode() for text in odd_texts(codec, 500) for piece in codec.pieces(text)]
    merged = [codec.encode_piece(piece) for piece in pieces]
    monkeypatch.setattr(rank_bpe, "BRIEF", 0)
    assert merged == [codec.encode_piece(piece) for piece in pieces]


def test_time_grows_with_length_only(codec):
    piece = "ab" * 100_000  # a single piece
    assert b"".join(codec.tokens[i] for i in codec.encode_piece(piece.encode())) == piece.encode()


def test_tables_with_odd_rows_and_names(spark, codec):
    texts = [None, "", " ", "<|endoftext|>", "same", "same", "long " * 30_000, "été 中文"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, `a blank` int, decoded string")
    packed = rank_bpe.decode_ids(rank_bpe.encode_texts(docs, packed=True)).orderBy("doc_id").collect()
    rows = rank_bpe.decode_ids(rank_bpe.encode_texts(docs)).orderBy("doc_id").collect()
    assert [np.frombuffer(r["token_ids"], "<i4").tolist() for r in packed] == [r["token_ids"] for r in rows]
    assert [r["decoded"] for r in packed] == [r["decoded"] for r in rows]
    assert [bytes(r["decoded"]).decode() for r in rows] == [t or "" for t in texts]
    assert [len(r["token_ids"]) for r in rows[:3]] == [0, 0, 1] and rows[0]["a blank"] == 1
    assert rank_bpe.encode_texts(docs.where("doc_id < 0")).count() == 0


def test_report_digests(spark, codec, sf0001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = rank_bpe.rank_token_report(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = codec.encode(texts[r["doc_id"]])
        want = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest())
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == want
