"""Near-duplicate vectors by hashing for Euclidean distance, checked by exact cosine.

For unit vectors the distance tells the cosine: 0.98 is a distance of 0.2.  Each table rounds
random projections to steps of ``WIDTH``; vectors that agree in all of them meet.  A pair at distance 0.2
agrees in one projection with chance 0.84, and an unrelated pair with 0.27.  The more vectors there are, the more projections
a table takes, so that its buckets stay small, and the more tables there are, so that all of them miss such a pair
with a chance of 0.3 percent at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.blocks import meeting_blocks
from telemetra.llm.components import connected_components
from telemetra.llm.tables import stored
from telemetra.llm.vectors import finite, matrix
from telemetra.llm.words import column_as_int64, mix

WIDTH, NEAR_AGREE, FAR_AGREE, MISSED = 1.0, 0.84, 0.27, 0.003
# Projections of a table for up to FEW_VECTORS.
LEAST_HASHES, FEW_VECTORS = 8, 1 << 16
BLOCK_ROWS = 1024
# Rows of buckets that one task compares in one go, and found pairs it holds at a time.
BUNDLE_ROWS, HELD_PAIRS = 8192, 1 << 21


def tables_and_hashes(vectors: int) -> tuple[int, int]:
    """How many tables, and projections in each, to use for so many vectors."""
    more = math.log(max(vectors / FEW_VECTORS, 1)) / -math.log(FAR_AGREE)
    hashes = LEAST_HASHES + math.ceil(more)
    return math.ceil(math.log(MISSED) / math.log1p(-NEAR_AGREE ** hashes)), hashes


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of huge values overflow
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def bucket_keys(unit: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """The bucket of each vector in each table, as 64-bit keys."""
    random = np.random.default_rng(unit.shape[1])
    lines = random.standard_normal((unit.shape[1], tables * hashes))
    # einsum adds up in one order whatever the number of rows, so a vector's keys never vary.
    steps = np.floor((np.einsum("nd,dh->nh", unit, lines) + random.uniform(0, WIDTH, tables * hashes)) / WIDTH)
    steps = steps.astype(np.int64).view(np.uint64).reshape(len(unit), tables, hashes)
    keys = np.broadcast_to(np.arange(tables, dtype=np.uint64) << np.uint64(16), steps.shape[:2]) \
        + np.uint64(unit.shape[1])
    for i in range(hashes):
        keys = mix(keys) + steps[:, :, i]
    return mix(keys).view(np.int64)


def _buckets(batches: Iterator[pa.RecordBatch], tables: int, hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):  # vectors of different lengths never meet
            part = batch.filter(pa.array(sizes == size))
            keys = bucket_keys(_unit(matrix(part.column("embedding"))), tables, hashes)
            rows = np.repeat(np.arange(part.num_rows), tables)
            yield pa.record_batch([part.column("class_id").take(pa.array(rows)),
                                   part.column("label").take(pa.array(rows)), pa.array(keys.ravel()),
                                   pa.array(np.tile(np.arange(tables, dtype=np.int32), part.num_rows))],
                                  names=["class_id", "label", "key", "table"])


def _near_pairs(unit: np.ndarray, edges: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one bucket whose cosine reaches the threshold, a portion at a time."""
    held, found = 0, []
    for start, stop in zip(edges, edges[1:]):
        own = unit[start:stop]
        i, j = np.nonzero(np.triu(own @ own.T >= threshold, 1))
        if len(i):
            found.append((i + start, j + start))
            held += len(i)
        if held > HELD_PAIRS:
            yield tuple(map(np.concatenate, zip(*found)))
            held, found = 0, []
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def _lowest_linked(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows the first row that the links ``i, j`` connect it with."""
    low = np.arange(size)
    while (low[i] != low[j]).any():
        least = np.minimum(low[i], low[j])
        for side in (low[i], low[j]):
            np.minimum.at(low, side, least)
        low = low[low]
    return low


def _links_of_bundle(bundle: pa.Table, threshold: float, tables: int, hashes: int) -> pa.Table:
    """Links of each member (``class_id, n``) and links ``src, dst`` that connect what belongs together.

    A pair that also meets in an earlier table is counted there.  Of two different blocks, only
    pairs between them count; pairs within a block are counted where it meets itself.
    """
    bundle = bundle.sort_by([(name, "ascending") for name in ("label", "table", "key", "low", "high")])
    ids, copies, own, low, high, table, key, label, classes = (column_as_int64(bundle.column(name)) for name in (
        "first_id", "copies", "own", "low", "high", "table", "key", "label", "class_id"))
    unit = _unit(matrix(bundle.column("embedding")))
    new = np.any([c[1:] != c[:-1] for c in (label, table, key, low, high)], axis=0)
    edges = np.concatenate(([0], np.flatnonzero(new) + 1, [len(ids)]))
    counts, links, keys = np.zeros(len(ids), np.int64), [], None
    for i, j in _near_pairs(unit, edges, threshold):
        keys = bucket_keys(unit, tables, hashes) if keys is None else keys
        lowest = _lowest_linked(i, j, len(ids))
        moved = np.flatnonzero(lowest != np.arange(len(ids)))
        links.append(np.stack((ids[moved], ids[lowest[moved]])))
        counted = (low[i] == high[i]) | (own[i] != own[j])
        for earlier in range(tables - 1):
            counted &= (table[i] <= earlier) | (keys[i, earlier] != keys[j, earlier])
        i, j = i[counted], j[counted]
        np.add.at(counts, i, copies[j])
        np.add.at(counts, j, copies[i])
    some = np.flatnonzero(counts)
    src, dst = np.concatenate([np.zeros((2, 0), np.int64), *links], axis=1)
    columns = {"class_id": (classes[some], None), "n": (counts[some], None), "src": (None, src), "dst": (None, dst)}
    return pa.table({name: pa.concat_arrays([
        pa.nulls(n, pa.int64()) if part is None else pa.array(part, pa.int64())
        for part, n in zip(parts, (len(some), len(src)))]) for name, parts in columns.items()})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link ``vectors(vec_id, embedding, label)`` of one label whose cosine is ``threshold`` or more.

    Returns for every row ``vec_id, n_links, component_id, kept``: how many other rows it links with
    directly, the smallest vec_id reachable by links, and whether that is its own.  A null label, and
    a vector that is null, empty, zero or holds a null or non-finite component, links with nothing.
    Repeated rows are copies of each other and link; vectors of different lengths do not.  An empty
    table gives no rows; other columns are ignored.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(finite("embedding") & nonzero & F.col("label").isNotNull()
                           & F.col("vec_id").isNotNull())
    classes = stored(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).select(
        F.xxhash64("label", "embedding").alias("class_id"), "*"), "vectors")
    tables, hashes = tables_and_hashes(classes.count())
    keyed = stored(classes.select("class_id", "label", "embedding").mapInArrow(
        partial(_buckets, tables=tables, hashes=hashes), "class_id long, label int, key long, table int"), "buckets")
    bucket = ["label", "table", "key"]
    sizes = (keyed.groupBy(bucket).agg(F.count("*").alias("members")).where("members > 1")
             .select(*bucket, F.ceil(F.col("members") / BLOCK_ROWS).alias("blocks")))
    members = stored(meeting_blocks(keyed.join(sizes, bucket), "class_id", "blocks"), "members")
    # Most buckets hold a few vectors: many of them, but no more rows than a task can hold, are compared at once.
    bundles = math.ceil(members.count() / BUNDLE_ROWS) or 1
    bundle = F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(bundles))
    found = stored(
        members.join(classes.withColumn("size", F.size("embedding")).drop("label"), "class_id")
        .groupBy("size", bundle.alias("bundle"))
        .applyInArrow(lambda own: _links_of_bundle(own, threshold, tables, hashes),
                      "class_id long, n long, src long, dst long"), "found")
    counts = found.where("n IS NOT NULL").groupBy("class_id").agg(F.sum("n").alias("n"))
    components = connected_components(found.where("src IS NOT NULL").select("src", "dst"))
    groups = (classes.join(counts, "class_id", "left")
              .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
              .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id", "label", "embedding").join(groups, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
