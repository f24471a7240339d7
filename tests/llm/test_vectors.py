"""Vector search and deduplication against numpy over all pairs."""

import os

import numpy as np
import pytest

from telemetra.llm import embedding_dedup
from telemetra.llm.embedding_dedup import near_duplicate_vectors, tables_and_hashes
from telemetra.llm.queries import deduplicated_vectors, nearest_vectors
from telemetra.llm.topk_search import nearest_by_inner_product

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
NAN, INF = float("nan"), float("inf")


def odd_rows(seed: int):
    random = np.random.default_rng(seed)
    base = random.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + random.standard_normal(16) * 0.05 * (i % 5)).astype(np.float32).tolist(),
             int(i % 12 // 4), "x") for i in range(240)]
    rows += [(300 + i, rows[0][1], 0, "x") for i in range(9)]
    return rows + [(400, None, 1, "x"), (401, [], 1, "x"), (450, [NAN] * 16, 1, None), (403, [INF] * 16, 1, "x"),
                   (404, [0.0] * 16, 1, "x"), (405, [0.0] * 16, 1, "x"), (406, [None] * 16, 1, "x"),
                   (407, rows[3][1], None, "x"), (408, rows[3][1], None, "x"), (500, [1.0, 2.0], 1, "x")]


def usable(row):
    return bool(row[1]) and all(x is not None and np.isfinite(x) for x in row[1])


def test_search_equals_all_scores(spark):
    rows = odd_rows(1)
    whole = {r[0]: np.floor(np.array(r[1], np.float64) * 256) for r in rows if usable(r)}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    got = nearest_by_inner_product(spark.createDataFrame([*rows, rows[7]], SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("seed", [2, 3])
def test_links_equal_all_cosines(spark, seed):
    rows = odd_rows(seed)
    n = len(rows)
    near = np.zeros((n, n), bool)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and usable(a) and usable(b) and a[2] is not None and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], np.float64), np.array(b[1], np.float64)
                near[i, j] = x.any() and y.any() and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98
    label = np.array([r[0] for r in rows])
    for _ in range(n):
        label = np.array([min([label[i], *label[near[i]]]) for i in range(n)])
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == n
    links = sum(got[r[0]].n_links for r in rows)
    assert 0.97 * near.sum() <= links <= near.sum()
    assert all(got[r[0]].n_links <= near[i].sum() for i, r in enumerate(rows))
    assert np.mean([got[r[0]].component_id == c for r, c in zip(rows, label)]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_recall_on_a_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).toPandas()
    vectors, labels = np.stack(table.embedding).astype(np.float64), table.label.to_numpy()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    got = deduplicated_vectors(spark, folder).toPandas()
    assert len(got) == len(table)
    assert got.n_links.sum() >= 0.97 * (near.sum() - len(table))
    assert nearest_vectors(spark, folder).groupBy("query_id").count().where("count <> 5").count() == 0


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == nearest_by_inner_product(none).count() == 0


def test_more_vectors_take_more_projections(spark, monkeypatch):
    """As many projections as for a far larger table find the same links."""
    rows = odd_rows(4)
    docs = spark.createDataFrame(rows, SCHEMA)
    before = {r.vec_id: r for r in near_duplicate_vectors(docs).collect()}
    few, many = tables_and_hashes(len(rows)), tables_and_hashes(10**9)
    assert few[0] < many[0] and few[1] < many[1]
    monkeypatch.setattr(embedding_dedup, "FEW_VECTORS", 1)
    after = {r.vec_id: r for r in near_duplicate_vectors(docs).collect()}
    links = sum(r.n_links for r in before.values())
    assert abs(sum(r.n_links for r in after.values()) - links) <= 0.03 * links
    assert np.mean([after[i].component_id == r.component_id for i, r in before.items()]) > 0.97
