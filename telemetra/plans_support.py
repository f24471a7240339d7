"""Plan helpers: size-checked broadcasting and deterministic ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that may be broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is known and under the limit.

    Otherwise the join is left to the planner (a shuffle join, or a runtime
    broadcast chosen by adaptive execution from actual sizes).
    """
    size = estimated_size(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the stored rows.

    Used where several branches must see the very same partitioning of a
    result (a sampled range partitioning is otherwise re-sampled per branch),
    and to cut long lineage so a lost executor recomputes from stored data.
    """
    from telemetra.runtime import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: list, name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank over a total ``order`` without funnelling rows through one task.

    Rows are range-partitioned by the order (balanced by sampling), ranked
    within each range, and offset by the row counts of all earlier ranges; the
    per-range counts are one row per range, so broadcasting them is bounded by
    the partition count.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    out = local.join(F.broadcast(offsets), on="_range", how="left")
    return out.select((F.col("_local") + F.col("_offset")).cast("bigint").alias(name),
                      *df.columns)

