"""Byte-level BPE: the ids the tiktoken library gives, and an exact way back."""

import os
import random
import struct

import pytest
import tiktoken

from telemetra.llm import bpe_codec
from telemetra.llm.bpe_codec import SPLIT, RankedBytes, decode_with_ranks, encode_with_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as file:
        return RankedBytes(file.read())


def library(codec):
    ranks = {token: rank for rank, token in codec.tokens.items()}
    return tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def unpacked(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


PARTS = ["a", "b", "the", " ", "  ", "\n", "'s", "'l", "l", "é", "日", "1", "½", "!!", "\t", "aaaa", "\u0085", "\x1c",
         "ing", "'", "　", "\U0003d000", "꟱", "Ā", "͸", "𝒳", "\r\n"]


def test_ids_equal_the_librarys(codec, monkeypatch):
    pick = random.Random(5)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 80))) for _ in range(2000)]
    want = library(codec).encode_ordinary_batch(texts)
    assert [unpacked(i) for i in codec.encode(texts)] == want
    monkeypatch.setattr(bpe_codec, "_WINDOW", 7)  # windows that cut through words
    monkeypatch.setattr(bpe_codec, "_REMEMBERED", 1000)
    assert [unpacked(i) for i in codec.encode(texts)] == want


@pytest.mark.parametrize("text", ["a" * 200_000, "日本語" * 50_000, " " * 200_000 + "x", "abcab" * 40_000])
def test_very_long_pre_tokens(codec, text):
    assert unpacked(codec.encode([text])[0]) == library(codec).encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_any_order_of_ranks(seed):
    """Made-up vocabularies whose longer tokens may rank before their parts."""
    pick = random.Random(seed)
    tokens = {"".join(pick.choices("ab", k=pick.randint(2, 5))).encode() for _ in range(12)}
    order = [*tokens, *(bytes([i]) for i in range(256))]
    pick.shuffle(order)
    lines = b"\n".join(bpe_codec.base64.b64encode(t) + b" %d" % i for i, t in enumerate(order))
    small = RankedBytes(lines)
    texts = ["".join(pick.choices("ab ", k=40)) for _ in range(60)]
    assert [unpacked(i) for i in small.encode(texts)] == library(small).encode_ordinary_batch(texts)


def test_documents_come_back(spark, codec):
    rows = [(1, "Où est l'été ?\n\n", "x"), (2, None, None), (3, "", "y"), (1, "Où est l'été ?\n\n", "x"), (None, "a b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_with_ranks(encode_with_ranks(docs, RANKS), RANKS).collect()
    want = [(doc, library(codec).encode_ordinary(text or ""), (text or "").encode()) for doc, text, _ in rows]
    assert sorted(map(str, ((r.doc_id, unpacked(r.ids), bytes(r.data)) for r in got))) == sorted(map(str, want))
    assert encode_with_ranks(docs.limit(0), RANKS).count() == 0
