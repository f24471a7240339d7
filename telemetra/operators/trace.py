"""Session trace: when each stored session first appeared in each stage's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.plans_support import broadcast_if_small

TRACE_KEY = ("device_id", "session_id", "sensor_type")
# Stage order used to break ties between stages seen at the same time.
STAGES = ("raw", "features", "result", "alert")


def _stage(rows: DataFrame, stage: str, time_col: str) -> DataFrame:
    # Each stage is first reduced to one row per session key (partial aggregate),
    # so only per-session summaries take part in the join below.
    return rows.groupBy(*TRACE_KEY).agg(
        F.min(time_col).alias("first_seen"), F.count(F.lit(1)).alias("rows")
    ).select(*TRACE_KEY, F.lit(stage).alias("stage"), F.lit(STAGES.index(stage)).alias("_o"),
             "first_seen", "rows")


def session_trace(raw: DataFrame, sessions: DataFrame, results: DataFrame,
                  alerts: DataFrame) -> DataFrame:
    """One row per stored session and stage it appears in, ranked by first appearance."""
    keys = sessions.select(*TRACE_KEY).dropna().distinct()
    stages = (
        _stage(raw, "raw", "ts")
        .unionByName(_stage(sessions, "features", "inserted_at"))
        .unionByName(_stage(results, "result", "created_at"))
        .unionByName(_stage(alerts, "alert", "created_at"))
    )
    # Null keys never match: the equi-join drops them.
    matched = stages.join(broadcast_if_small(keys), on=list(TRACE_KEY), how="left_semi")
    step = Window.partitionBy(*TRACE_KEY).orderBy(F.col("first_seen").asc_nulls_last(), "_o")
    return matched.select(*TRACE_KEY, "stage", "first_seen", "rows",
                          F.row_number().over(step).alias("step"))
