"""The n-gram join against a comparison of all pairs of Python sets, and components on known graphs."""

import random
import re

import pytest

from telemetra.llm.components import connected_components
from telemetra.llm.jaccard import jaccard_components


def brute_force(rows, words, percent):
    """Sets of word tuples, every pair compared, smallest reachable id."""
    sets = []
    for _, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(own[i:i + words]) for i in range(max(len(own) - words, 0) + 1)} if own else set())
    label = [doc for doc, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((doc, len(s), c) for (doc, _), s, c in zip(rows, sets, label))


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_join_equals_all_pairs(spark, words, percent):
    pick = random.Random(words)
    vocabulary = [f"w{i}é" for i in range(400)]
    texts = []
    for size in [4, 12, 60, 200, 900]:
        base = pick.choices(vocabulary, k=size)
        for changes in range(12):
            copy = list(base)
            for _ in range(changes):
                copy[pick.randrange(size)] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", "  \n", "one", "ONE", "Two\twords", "two words", texts[5].upper(), texts[20],
              "É", "é", "a b c d", "a b c d"]
    pick.shuffle(texts)
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, component_id int")
    got = sorted(tuple(r) for r in jaccard_components(docs, words, percent).collect())
    assert got == brute_force(rows, words, percent)


def test_repeated_ids_nulls_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "x y z"), (2, "x y z"), (None, "lonely text here")]
    got = jaccard_components(spark.createDataFrame(rows, schema), 3, 90).collect()
    assert sorted(r.component_id or 0 for r in got) == [0, 1, 1, 1, 1]
    assert jaccard_components(spark.createDataFrame([], schema)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)] + [(150, 70), (7, 7)]
    got = dict(connected_components(spark.createDataFrame([*chain, *star, *chain], "src long, dst long"))
               .collect())
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 70 for i in [70, *range(100, 160)]}}
