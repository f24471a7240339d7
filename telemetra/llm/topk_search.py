"""Exact search for the highest inner products, in three phases with one threshold per query.

Components are split into ``SLICES`` slices, each of which scores every row by itself.  First the rows
that lead a slice are scored in full; the k-th best of them is a cutoff no answer lies below.  A row
that reaches the cutoff must reach its share of it in some slice, so the second phase gathers
just those rows, and the third scores them in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import stored
from telemetra.llm.vectors import finite, matrix
from telemetra.llm.words import column_as_int64

SLICES = 4
BLOCK_ROWS, BLOCK_QUERIES = 8192, 512


def _best_of_block(block: pa.Table, k: int) -> pa.Table:
    """Up to ``k`` best rows of one block for each query of another.

    Queries without a cutoff get the best of what leads some slice, a lower bound; queries with a cutoff
    get their exact best among the rows that reach it.
    """
    is_query = block.column("is_query").to_numpy()
    ids, vectors = column_as_int64(block.column("vec_id")), matrix(block.column("vector"))
    cutoffs = block.column("cutoff").to_numpy()[is_query]
    order = np.argsort(ids[~is_query], kind="stable")
    rows, row_ids = vectors[~is_query][order], ids[~is_query][order]
    queries, query_ids = vectors[is_query], ids[is_query]
    slices = np.array_split(np.arange(vectors.shape[1]), min(SLICES, vectors.shape[1]))
    out = []
    for at in range(0, len(queries) if len(rows) else 0, 64):
        some = queries[at:at + 64]
        parts = np.stack([some[:, s] @ rows[:, s].T for s in slices])
        parts[:, query_ids[at:at + 64, None] == row_ids[None, :]] = -np.inf
        for i, query in enumerate(query_ids[at:at + 64]):
            cutoff = cutoffs[at + i]
            if np.isnan(cutoff):
                top = min(k + 1, len(rows))
                found = np.unique(np.argpartition(parts[:, i], -top, axis=1)[:, -top:])
            else:
                found = np.flatnonzero((parts[:, i] * len(slices) >= cutoff).any(axis=0))
            score = parts[:, i, found].sum(axis=0)
            keep = np.isfinite(score) & ~(score < cutoff)
            found, score = found[keep], score[keep]
            best = np.argsort(-score, kind="stable")[:k]  # rows are in order of id, so ties are too
            out.append((np.full(len(best), query), row_ids[found[best]], score[best].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_by_inner_product(vectors: DataFrame, query_step: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best partners of every query among all other rows of ``vectors(vec_id, embedding)``.

    Queries are the rows whose vec_id ``query_step`` divides.  Components count as ``floor(256 * x)``, and
    ties go to the smaller vec_id.  Returns ``query_id, rank, vec_id, score``, with fewer than ``k`` rows where
    there are fewer partners.  A null vec_id, and a vector that is null, empty or holds a null or
    non-finite component, takes no part; vectors of different lengths do not meet.  A repeated vec_id
    counts once, with its greatest vector.  An empty table gives no rows; other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = stored(vectors.where(finite("embedding") & F.col("vec_id").isNotNull())
                  .groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
                  .select("vec_id", F.size("embedding").alias("size"), whole.alias("vector")), "vectors")
    asked = F.col("vec_id") % query_step == 0
    total, queries = rows.agg(F.count("*"), F.count_if(asked)).first()
    row_blocks, query_blocks = (max(1, math.ceil(n / of)) for n, of in
                                ((total, BLOCK_ROWS), (queries, BLOCK_QUERIES)))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.xxhash64("vec_id")
    candidates = rows.select("*", F.lit(False).alias("is_query"), F.lit(float("nan")).alias("cutoff"),
                             F.pmod(own, F.lit(row_blocks)).cast("int").alias("row_block"),
                             every(query_blocks).alias("query_block"))

    def best(cutoffs: DataFrame | None) -> DataFrame:
        query_rows = rows.where(asked)
        known = F.lit(float("nan"))
        if cutoffs is not None:
            query_rows, known = query_rows.join(cutoffs, "vec_id", "left"), \
                F.coalesce("known", F.lit(float("-inf")))
        query_rows = query_rows.select(*rows.columns, F.lit(True).alias("is_query"), known.alias("cutoff"),
                                       every(row_blocks).alias("row_block"),
                                       F.pmod(own, F.lit(query_blocks)).cast("int").alias("query_block"))
        found = candidates.unionByName(query_rows).groupBy("size", "row_block", "query_block").applyInArrow(
            lambda block: _best_of_block(block, k), "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # With fewer than k rows gathered there is no cutoff, and every row is scored.
    cutoffs = stored(best(None).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("known")), "cutoffs")
    return best(cutoffs).select("query_id", "rank", "vec_id", "score")
