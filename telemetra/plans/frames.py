"""Batch queries over the decoded ``frames`` table (and device profiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import activity, routing
from telemetra.operators.frames import (
    extract_readings,
    raw_archive_rows,
    raw_frames,
    sensor_allowlist,
    sensor_in,
)
from telemetra.operators.windows import WINDOW_COLUMNS, window_means
from telemetra.runtime import apply_job_conf
from telemetra.sensors import ENV_SENSORS, POWER_SENSORS
from telemetra.sources.tables import read_table

# The allow-list shipped in the stream job configuration.
SHIPPED_ALLOWLIST = "grf,pressure"


def readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric reading per raw frame that holds one, any sensor, repeats kept."""
    return extract_readings(raw_frames(read_table(spark, data_dir, "frames")))


def window_means_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 and 5 minute window means of every power and env reading over the whole history."""
    apply_job_conf(spark)
    frames = sensor_in(raw_frames(read_table(spark, data_dir, "frames")),
                       POWER_SENSORS + ENV_SENSORS)
    return window_means(extract_readings(frames)).select(*WINDOW_COLUMNS)


def allowlisted_frames(spark: SparkSession, data_dir: str,
                       allow: str = SHIPPED_ALLOWLIST) -> DataFrame:
    """Frames whose upper-cased sensor type is on the comma-separated allow-list."""
    return sensor_allowlist(read_table(spark, data_dir, "frames"), allow)


def archive_rows(spark: SparkSession, data_dir: str, source_tag: str = "stream") -> DataFrame:
    """Every raw frame as a stored raw row with a base64 payload."""
    return raw_archive_rows(raw_frames(read_table(spark, data_dir, "frames")), source_tag)


def routed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames with their device's domain; frames of unprofiled devices are dropped."""
    return routing.route_by_profile(read_table(spark, data_dir, "frames"),
                                    read_table(spark, data_dir, "profiles"))


def unprofiled_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames whose device has no profile."""
    return routing.unprofiled_events(read_table(spark, data_dir, "frames"),
                                     read_table(spark, data_dir, "profiles"))


def profile_violations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw frames per device and sensor that the device's profile does not allow."""
    frames = raw_frames(read_table(spark, data_dir, "frames"))
    return routing.profile_violations(frames, read_table(spark, data_dir, "profiles"))


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor type: frames with a usable reading, a non-finite one, or none."""
    return activity.reading_quality_by_sensor(raw_frames(read_table(spark, data_dir, "frames")))


def device_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC hour of event time: frames, events, sessions, bytes and late frames."""
    return activity.device_activity_hourly(raw_frames(read_table(spark, data_dir, "frames")))


def watermark_lateness_report(spark: SparkSession, data_dir: str, lag_ms: int = 5000
                              ) -> DataFrame:
    """Per device: frames that would fall behind a 5 s event-time watermark in arrival order."""
    return activity.watermark_lateness(raw_frames(read_table(spark, data_dir, "frames")), lag_ms)


def reading_stats_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, sensor and UTC day: readings, non-finite readings, min, max and mean."""
    return activity.reading_stats_daily(
        extract_readings(raw_frames(read_table(spark, data_dir, "frames"))))
