"""Session-level batch queries over the ``frames`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.dedup import first_copy_per_event
from telemetra.operators.frames import frame_stats as per_frame_stats
from telemetra.operators.frames import raw_frames
from telemetra.operators.sessions import (
    FEATURE_COLUMNS,
    frame_summaries,
    inputs_from_summaries,
    session_features,
    sessionize_by_parts,
)
from telemetra.sensors import RAW_FRAME
from telemetra.runtime import apply_job_conf
from telemetra.sources.tables import read_table


def session_features_report(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Features of every idle-gap session over all raw frames, any sensor."""
    apply_job_conf(spark)
    frames = raw_frames(read_table(spark, data_dir, "frames"))
    return session_features(frames, gap_ms).select(*FEATURE_COLUMNS)


def deduped_session_features_report(spark: SparkSession, data_dir: str,
                                    gap_ms: int = 5000) -> DataFrame:
    """Session features with each redelivered event counted once (earliest ingest copy).

    Frames are summarised (byte statistics) before the deduplication shuffle,
    so copies are compared and moved without their payloads.
    """
    apply_job_conf(spark)
    summaries = frame_summaries(read_table(spark, data_dir, "frames"))
    first = first_copy_per_event(summaries)
    raw = first.filter(F.col("event_type") == RAW_FRAME)
    return sessionize_by_parts(inputs_from_summaries(raw), gap_ms).select(*FEATURE_COLUMNS)


def frame_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame unsigned-byte statistics of every raw frame, repeats kept."""
    frames = raw_frames(read_table(spark, data_dir, "frames")).select("event_id", "payload")
    return per_frame_stats(frames).select(
        "event_id", "samples", "sample_sum", "sample_sq_sum", "peak", "nonzero", "mean")


def session_drift_report(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Per device: stored session keys against sessions recomputed from its raw frames.

    A stored session and a recomputed one match when device, session id, sensor
    and start time are equal.  Counts show sessions the store lacks
    (``only_recomputed``) and stored sessions the frames do not explain
    (``only_stored``), a check that the feature pipeline kept up with the frames.
    """
    apply_job_conf(spark)
    key = ["device_id", "session_id", "sensor_type", "start_ts_ms"]
    stored = read_table(spark, data_dir, "session_rows").select(*key).distinct() \
        .withColumn("in_store", F.lit(True))
    frames = raw_frames(read_table(spark, data_dir, "frames"))
    recomputed = session_features(frames, gap_ms).select(*key).withColumn("in_frames",
                                                                          F.lit(True))
    both = stored.join(recomputed, on=key, how="full_outer")
    return both.groupBy("device_id").agg(
        F.count(F.when(F.col("in_store"), 1)).alias("stored"),
        F.count(F.when(F.col("in_frames"), 1)).alias("recomputed"),
        F.count(F.when(F.col("in_store") & F.col("in_frames"), 1)).alias("matched"),
        F.count(F.when(F.col("in_store") & F.col("in_frames").isNull(), 1)).alias("only_stored"),
        F.count(F.when(F.col("in_frames") & F.col("in_store").isNull(), 1))
        .alias("only_recomputed"),
    )
