"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from telemetra.llm import collocations as module
from telemetra.llm.collocations import collocations


def by_counting(rows, least, longest, best, percent):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + m])) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    absorbed = {(lang, p[i:i + m]) for (lang, p), f in frequent.items() for m in range(2, len(p))
                for i in range(len(p) - m + 1) if 100 * f >= percent * counts[lang, p[i:i + m]]}
    found = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in absorbed:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, totals[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1))


def made_up_texts(seed):
    """Made-up texts with frequent, rare and repeated phrases, and odd rows."""
    pick = random.Random(seed)
    words = ["of", "The", "the", "New", "york", "é", "Ж", "ünd", "x" * 90, "a-b", "12"]
    ends = [" ", "  ", "\t", ". ", "\n", "\x0b", ",", " ", "\x1c"]
    rows = [("".join(w + pick.choices(ends, [30, 3, 1, 2, 1, 1, 1, 1, 1])[0]
                     for w in pick.choices(words, range(11, 0, -1), k=pick.randint(0, 90))),
             pick.choice(["en", "en", "de", None, ""])) for _ in range(200)]
    rows += [(f"word{i} once{i * 7}", "en") for i in range(3000)]
    return [*rows, ("in the end it is so. " * 40, "en"), (None, "en"), ("", "de"), ("x", None), *rows[:20]]


@pytest.mark.parametrize("seed,least,percent,best", [(1, 5, 100, 2000), (2, 12, 100, 30), (3, 8, 60, 2000)])
def test_equal_to_counting_all_phrases(spark, monkeypatch, seed, least, percent, best):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, count int").repartition(5)
    got = collocations(docs, best, 5, least, percent).collect()
    want = by_counting(rows, least, 5, best, percent)
    assert want and sorted(tuple(r) for r in got) == want


def test_summaries_keep_all_that_is_frequent():
    """Made-up streams where few values are frequent, merged with very few counters."""
    pick = random.Random(4)
    for _ in range(30):
        values = [pick.randrange(20) if pick.random() < 0.4 else pick.randrange(2**32) for _ in range(4000)]
        summary = module._Summary(3, 50)
        summary.mass = len(values)
        for i in range(0, 4000, 250):
            keys, counts = module.np.unique(module.np.array(values[i:i + 250], "<u4"), return_counts=True)
            summary.add(keys.tobytes(), counts.astype("<u4").tobytes())
            summary.merge()
            assert module.np.count_nonzero(summary.counts < 50) <= 4000 // 50 + 1
        frequent = {k for k, n in Counter(values).items() if n >= 50}
        survivors = {int(h) >> 24 & 0xFFFFFFFF for h in summary.survivors(8).tolist()}
        assert frequent <= survivors and len(survivors) <= 4000 // 50 + 1 + len(frequent)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
