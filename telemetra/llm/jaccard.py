"""Similarity join of documents on their sets of word n-grams.

Documents with equal sets are one class from the start.  Classes meet in tiles: each class has
``TABLES`` keys, each made of several smallest hashes of its set, and the classes with a key in
common are one tile.  A pair at the threshold misses all tiles with a chance under 2**-TABLES.
Within a tile, ordered by size, only sizes that can reach the threshold are compared; bitmap
signatures bound the overlap from above, and what passes is intersected exactly.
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
from telemetra.llm.tables import SMALL_BYTES, stored
from telemetra.llm.words import column_as_int64, mix, slices, word_hashes
from telemetra.plans_support import broadcast_if_small

TABLES = 32
# Shingles in one block of a tile; a task holds two blocks.
BLOCK_SHINGLES = 1 << 20


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text with fewer words is one n-gram."""
    hashes, first = word_hashes(column)
    grams = hashes[:max(len(hashes) - words + 1, 0)].copy()
    for i in range(1, words):
        grams = mix(grams) + hashes[i:i + len(grams)]
    grams = mix(grams)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            own = np.sort(grams[a:b - words + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole]))[0] ^ h
            yield mix(np.array([whole]))
        else:
            yield hashes[:0]


def _set_id(own: np.ndarray) -> int:
    return int(np.add.reduce(mix(own ^ np.uint64(len(own)))).view(np.int64)) if len(own) else 0


def _rows_of_key(percent: int) -> int:
    """How many smallest hashes make a key: as many as a linked pair shares at least every other time."""
    return max(1, int(math.log(0.5) / math.log(percent / 100))) if percent < 100 else 8


def _keys(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 64-bit key per table from the smallest values of the set under multiplicative hashes."""
    low = (own >> np.uint64(32)).astype(np.uint32)
    step = max(1, (1 << 18) // len(low))
    lowest = np.concatenate([(factors[i:i + step, None] * low).min(axis=1)
                             for i in range(0, len(factors), step)]).astype(np.uint64)
    keys = np.arange(TABLES, dtype=np.uint64)
    for part in lowest.reshape(-1, TABLES):
        keys = mix(keys) + part
    return mix(keys).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(7).integers(
        0, 2**31, TABLES * _rows_of_key(percent), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in slices(batches, "text"):
        sets = list(shingle_sets(batch.column("text"), words))
        keys = [_keys(own, factors) if len(own) else own.view(np.int64) for own in sets]
        ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
        yield pa.record_batch(
            [batch.column("doc_id").cast(pa.int64()), pa.array([len(own) for own in sets], pa.int64()),
             pa.array([_set_id(own) for own in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys), pa.int64()))],
            names=["doc_id", "n_shingles", "set_id", "keys"])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Bitmaps whose bits tell whether an odd number of n-grams fell on them.

    Two bitmaps differ in at most as many bits as the sets differ in n-grams.
    """
    bits = 1 << min(max(max(map(len, sets)), 256).bit_length(), 13)
    out = np.zeros((len(sets), bits // 64), np.uint64)
    for row, own in zip(out, sets):
        odd = np.flatnonzero(np.bincount((own & np.uint64(bits - 1)).astype(np.int64)) & 1)
        np.bitwise_or.at(row, odd >> 6, np.uint64(1) << (odd & 63).astype(np.uint64))
    return out


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets overlap in ``percent`` of their union or more."""
    both = np.sort(np.concatenate((a, b)), kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _links_of_tile(tile: pa.Table, words: int, percent: int) -> pa.Table:
    """A spanning forest of the tile's links: pairs already connected need no comparison."""
    tile = tile.combine_chunks()
    found: dict[int, np.ndarray] = {}
    for batch in slices(iter(tile.to_batches()), "text"):
        wanted = column_as_int64(batch.column("set_id"))
        ids = column_as_int64(batch.column("doc_id"))
        for doc, set_id, own in zip(ids, wanted, shingle_sets(batch.column("text"), words)):
            if _set_id(own) == set_id:  # a doc_id that stands on several texts brings all of them
                found[int(doc)] = own
    docs = sorted(found, key=lambda d: (len(found[d]), d))
    sets = [found[d] for d in docs]
    links: list[tuple[int, int]] = []
    if len(docs) > 1:
        sizes, bitmaps, group = np.array([*map(len, sets)]), _signatures(sets), np.arange(len(docs))
        for i in range(1, len(docs)):
            start = int(np.searchsorted(sizes[:i] * 100, sizes[i] * percent))
            open_ = start + np.flatnonzero(group[start:i] != group[i])
            apart = np.bitwise_count(bitmaps[open_] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
            near = open_[apart * (100 + percent) <= (sizes[open_] + sizes[i]) * (100 - percent)]
            for j in near:
                if group[j] != group[i] and linked(sets[j], sets[i], percent):
                    links.append((docs[i], docs[j]))
                    group[group == group[j]] = group[i]
    src, dst = zip(*links) if links else ((), ())
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs(doc_id, text)`` by links between sets of ``words``-word n-grams.

    Two documents link when the n-grams they share are ``percent`` percent of all they have, or
    more.  Returns ``doc_id, n_shingles, component_id`` for every row: the set's size and the smallest
    doc_id reachable by links, its own included.  A text of fewer words is one n-gram; a null, empty or
    blank text has none and links with nothing.  Repeated rows give repeated results, a null doc_id
    never names a group, an empty table gives no rows, and other columns are ignored.
    """
    profiles = stored(docs.select("doc_id", "text").mapInArrow(
        partial(_profiles, words=words, percent=percent),
        "doc_id long, n_shingles long, set_id long, keys array<long>"), "profiles")
    # One row per distinct set, named after its smallest doc_id: copies go no further.
    sets = stored(profiles.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"),
        F.any_value("keys").alias("keys")), "sets")
    keyed = sets.select("first_id", "set_id", "size", F.explode("keys").alias("key"))
    # Near copies meet under many keys; tiles with the same members are one tile.
    tiles = (keyed.groupBy("key")
             .agg(F.count("*").alias("members"), F.sum("size").alias("shingles"),
                  F.sum(F.xxhash64("first_id").cast("decimal(38,0)")).alias("who"))
             .where("members > 1").groupBy("who", "members", "shingles").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("shingles") / BLOCK_SHINGLES).alias("blocks")))
    # A tile too large for one task is cut into blocks, and every two of its blocks meet.
    members = stored(meeting_blocks(
        keyed.join(tiles, "key").select("key", "first_id", "set_id", "blocks"), "first_id", "blocks").drop("own"),
        "members")
    # Few documents are in any tile; while their list is small, only their texts are shuffled.
    links = (docs.select("doc_id", "text")
             .join(broadcast_if_small(members, SMALL_BYTES), F.col("doc_id") == F.col("first_id"))
             .select("key", "low", "high", "doc_id", "set_id", "text").groupBy("key", "low", "high")
             .applyInArrow(lambda tile: _links_of_tile(tile, words, percent), "src long, dst long"))
    groups = sets.select("set_id", "first_id").join(
        connected_components(links).withColumnRenamed("id", "first_id"), "first_id", "left")
    return (profiles.drop("keys").join(groups, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "first_id", "doc_id").alias("component_id")))
