"""Per-frame operators on decoded envelopes: filters, event time, statistics, archive rows.

All of these are narrow (no shuffle) and shared by batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.core import event_time_ms
from telemetra.functions.payload import byte_stats, reading_value
from telemetra.functions.text import base64_text
from telemetra.sensors import RAW_FRAME, parse_sensor_list


def raw_frames(envelopes: DataFrame) -> DataFrame:
    """Keep envelopes whose event type is exactly ``RawFrame`` (case-sensitive)."""
    return envelopes.filter(F.col("event_type") == RAW_FRAME)


def sensor_allowlist(frames: DataFrame, allow: str | list[str] | None) -> DataFrame:
    """Keep frames whose upper-cased sensor type is on the allow-list.

    A string is split on commas; items are stripped and upper-cased and blanks
    dropped.  The sensor type itself is upper-cased but not stripped.  An empty
    list keeps every frame.
    """
    items = parse_sensor_list(allow) if isinstance(allow, str) or allow is None else [
        s.strip().upper() for s in allow if s and s.strip()]
    if not items:
        return frames
    return frames.filter(F.upper(F.col("sensor_type")).isin(items))


def sensor_in(frames: DataFrame, sensors: tuple[str, ...] | list[str] | None) -> DataFrame:
    """Keep frames whose sensor type is exactly one of ``sensors``; None keeps all."""
    if sensors is None:
        return frames
    return frames.filter(F.col("sensor_type").isin(list(sensors)))


def frame_stats(frames: DataFrame) -> DataFrame:
    """Add per-frame unsigned-byte statistics and the frame's sample mean."""
    stats = byte_stats(F.col("payload"))
    out = frames.withColumn("_stats", stats)
    return out.select(
        *[c for c in frames.columns],
        F.col("_stats.samples").alias("samples"),
        F.col("_stats.sample_sum").alias("sample_sum"),
        F.col("_stats.sample_sq_sum").alias("sample_sq_sum"),
        F.col("_stats.peak").alias("peak"),
        F.col("_stats.nonzero").alias("nonzero"),
        F.when(F.col("_stats.samples") > 0,
               F.col("_stats.sample_sum") / F.col("_stats.samples"))
        .otherwise(F.lit(0.0)).alias("mean"),
    )


def raw_archive_rows(frames: DataFrame, source_tag: str = "stream") -> DataFrame:
    """Every frame as a stored raw row: base64 payload on one line and fixed encoding tags."""
    return frames.select(
        "event_id", "schema_version", "event_type", "device_id", "sensor_type", "session_id",
        "sensor_timestamp_ms", "ingest_timestamp_ms",
        F.lit("base64").alias("payload_encoding"),
        F.lit("application/json").alias("payload_content_type"),
        F.lit(source_tag).alias("source"),
        base64_text(F.col("payload")).alias("payload"),
    )


def extract_readings(frames: DataFrame) -> DataFrame:
    """One numeric reading per frame that holds one; frames without a reading are dropped.

    They are dropped as empty arrays: a filter would work out every reading a second time.
    """
    found = F.filter(F.array(reading_value(F.col("payload"))), lambda value: value.isNotNull())
    return frames.select("event_id", "device_id", "sensor_type", event_time_ms().alias("timestamp_ms"),
                         F.explode(found).alias("value"))
