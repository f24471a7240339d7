"""Hash trees and proofs against a plain construction, level by level."""

import random
from hashlib import sha256

import pytest

from telemetra.llm.manifest import check_received


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves, fanout):
    """The root, and for each leaf the digests before and after each of its ancestors."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % fanout
            path.append((nodes[first:i], nodes[i + 1:first + fanout]))
        at = [i // fanout for i in at]
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def manifest(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
        trees[name] = tree([leaf(r[:5]) for r in groups[name]], fanout)
    root, tops = tree([trees[name][0] for name in names], fanout)
    out = []
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            folded = leaf((*row[:4], row[5]))
            for before, after in path + top:
                folded = digest(*before, folded, *after)
            beside = [d for before, after in path + top for d in before + after]
            out.append((row[0], leaf(row[:5]), trees[name][0], root, digest(*beside), folded, folded == root))
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, tree string"


@pytest.mark.parametrize("sizes,fanout", [
    ({"a": 1}, 3), ({None: 2, "b": 1}, 3), ({"web": 100, "é": 28, "z": 27, "": 1, None: 3, "web2": 4}, 3),
    ({f"s{i}": i % 4 + 1 for i in range(40)}, 3), ({"x": 33, "y": 1}, 2)])
def test_equal_to_plain_trees(spark, sizes, fanout):
    """Made-up documents, some with a changed text."""
    pick = random.Random(1)
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = pick.choice([None, "", "a\nb", "é ü", "long " * 50])
            received = text and text.replace("\n", pick.choice(["\n", ""]))
            rows.append((len(rows), source, pick.choice(["en", None]), pick.choice([3, None]), text, received, "extra"))
    pick.shuffle(rows)
    got = check_received(spark.createDataFrame(rows, SCHEMA), fanout).collect()
    want = manifest(rows, fanout)
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(i, "s", "en", 1, t, t, "") for i, t in [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, "")]]
    got = check_received(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, manifest(rows, 3)))
    assert all(r.verified for r in got)


def test_no_documents(spark):
    assert check_received(spark.createDataFrame([], SCHEMA)).count() == 0
