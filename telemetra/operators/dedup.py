"""Keep-the-newest deduplication, shared by compaction jobs, views and stream backfills.

The rule "one row per key, the greatest by some ordering" is written as a
grouped ``max_by`` over a struct of the row rather than a ``row_number``
window: the aggregate is partial, so every map task collapses its own copies
before the shuffle and a key repeated millions of times sends one row per
task, not every copy, to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest.

    Struct ordering compares fields left to right, strings in byte order,
    nulls lowest.  Rows with equal tuples are told apart by a hash, so the
    choice does not depend on how rows are dealt out.  Output columns and their order equal the input's.
    """
    columns = df.columns
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))],
                    F.xxhash64(*columns).alias("_tie"))
    picked = df.groupBy(*key).agg(F.max_by(row, rank).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in columns])


def earliest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is smallest."""
    columns = df.columns
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))])
    picked = df.groupBy(*key).agg(F.min_by(row, rank).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in columns])


def first_copy_per_event(frames: DataFrame) -> DataFrame:
    """Keep each event id once: the copy with the smallest ingest clock."""
    return earliest_by_key(frames, ["event_id"], ["ingest_timestamp_ms"])


def text_columns_after(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """The string columns of ``df`` in order, leaving out ``exclude``."""
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in exclude]
