"""Packing: ids as the tokenizers library gives them, gapless sequences, and few of them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemetra.llm.packing import pack_documents, packing_plan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_every_id_once(spark):
    words = ["alpha", "Bêta", " gamma's", "12", "\n\n", "<|endoftext|>", "ß", "日本", "  "]
    pick = random.Random(3)
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 5, 40, 300]))) for _ in range(80)]
    texts += [None, "", "x " * 3000, texts[0], " " * 5000]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, offset string")
    got = pack_documents(docs, TOKENIZER, capacity=64).collect()
    library = Tokenizer.from_file(TOKENIZER)
    want = []
    for doc, text, _ in [*rows, rows[3]]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 64 or 64
        edges = [0, *range(first, len(ids) + 1, 64)]
        want += [(doc, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in got)
    assert len(sequences) <= -(-total // 64) + 2


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece(seed):
    pick = random.Random(seed)
    histogram = {pick.randint(1, 100): pick.randint(1, 10**pick.randint(0, 9)) for _ in range(60)}
    plan = packing_plan(histogram, 100)
    used = defaultdict(int)
    for makeup, times in plan:
        assert times > 0 and sum(k * n for k, n in makeup.items()) <= 100
        for k, n in makeup.items():
            used[k] += n * times
    assert used == histogram
    assert len(plan) < 500
