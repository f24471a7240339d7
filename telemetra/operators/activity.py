"""Fleet activity, reading quality and watermark-lateness reports over frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.core import event_time_ms
from telemetra.functions.payload import reading_value
from telemetra.functions.text import strip
from telemetra.plans_support import broadcast_if_small, materialize

HOUR_MS = 3_600_000


def reading_quality_by_sensor(frames: DataFrame) -> DataFrame:
    """Per stored sensor type: frames, frames with a reading, non-finite readings, frames without."""
    value = reading_value(F.col("payload"))
    scored = frames.select("sensor_type", value.alias("value"))
    non_finite = F.isnan("value") | F.col("value").isin(float("inf"), float("-inf"))
    agg = scored.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count("value").alias("with_reading"),
        F.count(F.when(non_finite, 1)).alias("non_finite"),
    )
    return agg.select(
        "sensor_type", "frames", "with_reading", "non_finite",
        (F.col("frames") - F.col("with_reading")).alias("without_reading"),
    )


def device_activity_hourly(frames: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Per device and UTC hour of event time: frames, distinct events, sessions, bytes, late frames."""
    t = event_time_ms()
    rows = frames.select(
        "device_id", "event_id",
        F.when(strip(F.col("session_id")) != "", F.col("session_id")).alias("session"),
        F.octet_length("payload").cast("bigint").alias("bytes"),
        (F.col("ingest_timestamp_ms") - t > late_after_ms).alias("late"),
        (t - F.pmod(t, F.lit(HOUR_MS))).alias("hour_ms"),
    )
    agg = rows.groupBy("device_id", "hour_ms").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_distinct("session").alias("sessions"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("payload_bytes"),
        F.count(F.when(F.col("late"), 1)).alias("late_frames"),
    )
    return agg.select(
        "device_id", F.timestamp_millis("hour_ms").alias("hour_start"), "frames",
        "distinct_events", "sessions", "payload_bytes", "late_frames",
    )


def watermark_lateness(frames: DataFrame, lag_ms: int = 5000, partitions: int | None = None
                       ) -> DataFrame:
    """Per device: frames, frames behind a global event-time watermark in arrival order, max lag.

    The watermark before a row is the largest event time of all rows that
    arrived earlier (by ingest clock, then event id, then event time), minus
    ``lag_ms``.  That running maximum is a global prefix scan, computed here in
    parallel: rows are range-partitioned by arrival order (balanced by
    sampling, so no key or hour lands whole in one task), each range computes
    its local running maximum, and the per-range maxima (one row per range) are
    prefix-combined and broadcast back.
    """
    spark = frames.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = event_time_ms()
    rows = frames.select("device_id", "event_id", "ingest_timestamp_ms", t.alias("t"))
    arrival = [F.col("ingest_timestamp_ms"), F.col("event_id"), F.col("t")]
    # Stored once so the per-range scan and the per-range maxima see the same ranges.
    ranged = materialize(
        rows.repartitionByRange(n, *arrival).withColumn("range_id", F.spark_partition_id()))
    in_range = Window.partitionBy("range_id").orderBy(*arrival).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("local_prev", F.max("t").over(in_range))
    range_max = ranged.groupBy("range_id").agg(F.max("t").alias("range_max"))
    before = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    prefix = range_max.select("range_id", F.max("range_max").over(before).alias("prefix_prev"))
    joined = local.join(broadcast_if_small(prefix), on="range_id", how="left")
    watermark = F.greatest(F.col("local_prev"), F.col("prefix_prev")) - F.lit(lag_ms)
    scored = joined.select("device_id", "t", watermark.alias("w"))
    late = F.col("w").isNotNull() & (F.col("t") < F.col("w"))
    return scored.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(late, 1)).alias("late_frames"),
        F.coalesce(F.max(F.when(late, F.col("w") - F.col("t"))), F.lit(0).cast("bigint"))
        .alias("max_lag_ms"),
    )


DAY_MS = 86_400_000


def reading_stats_daily(readings: DataFrame) -> DataFrame:
    """Per device, sensor and UTC day of event time: readings and statistics of the finite ones.

    ``readings`` carries ``device_id, sensor_type, timestamp_ms, value`` (see
    ``extract_readings``).  NaN and infinite readings are counted apart and left
    out of the minimum, maximum and mean.
    """
    t = F.col("timestamp_ms")
    finite = ~F.isnan("value") & ~F.col("value").isin(float("inf"), float("-inf"))
    value = F.when(finite, F.col("value"))
    agg = readings.groupBy("device_id", "sensor_type", (t - F.pmod(t, F.lit(DAY_MS)))
                           .alias("day_ms")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~finite, 1)).alias("non_finite"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
    )
    return agg.select("device_id", "sensor_type",
                      F.to_date(F.timestamp_millis("day_ms")).alias("day"),
                      "readings", "non_finite", "min_value", "max_value", "mean_value")
