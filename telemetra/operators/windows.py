"""Tumbling-window means of numeric readings (1 and 5 minute windows).

Windows are epoch-aligned ``[start, start + size)`` in event time.  For batch
runs every reading is assigned to one window per size and all sizes are
aggregated in a single grouped aggregate, so the readings are shuffled once
and the partial aggregate combines each task's rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.schemas import FEATURE_SCHEMA_VERSION

WINDOW_SIZES_MS = (60_000, 300_000)

WINDOW_COLUMNS = (
    "device_id", "sensor_type", "window_start_ms", "window_end_ms", "window_size_ms",
    "count", "mean_value", "feature_schema_version",
)


def window_mean(count_col: str = "count", sum_col: str = "value_sum"):
    """Mean from a mergeable sum and count; 0 for a zero count."""
    return F.when(F.col(count_col) > 0, F.col(sum_col) / F.col(count_col)).otherwise(F.lit(0.0))


def finish_windows(agg: DataFrame) -> DataFrame:
    """Project window sums to the published window-feature columns."""
    return agg.select(
        "device_id", "sensor_type", "window_start_ms",
        (F.col("window_start_ms") + F.col("window_size_ms")).alias("window_end_ms"),
        "window_size_ms", "count",
        window_mean().alias("mean_value"),
        F.lit(FEATURE_SCHEMA_VERSION).alias("feature_schema_version"),
    )


def window_means(readings: DataFrame, sizes_ms: Sequence[int] = WINDOW_SIZES_MS) -> DataFrame:
    """Count and mean per device, sensor and epoch-aligned window, for every size at once.

    ``readings`` carries ``device_id, sensor_type, timestamp_ms, value``.
    Empty windows produce no row.
    """
    sizes = F.array(*[F.lit(int(s)).cast("bigint") for s in sizes_ms])
    assigned = readings.select(
        "device_id", "sensor_type", "value", "timestamp_ms",
        F.explode(sizes).alias("window_size_ms"),
    ).withColumn(
        "window_start_ms",
        F.col("timestamp_ms") - F.pmod(F.col("timestamp_ms"), F.col("window_size_ms")),
    )
    agg = assigned.groupBy("device_id", "sensor_type", "window_size_ms", "window_start_ms").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("value").alias("value_sum"),
    )
    return finish_windows(agg)


def stream_window_means(readings: DataFrame, sizes_ms: Sequence[int] = WINDOW_SIZES_MS,
                        time_col: str = "event_ts") -> DataFrame:
    """Streaming form: one ``window()`` aggregate per size, unioned into one append stream.

    ``readings`` must carry a watermarked timestamp column ``time_col``.  Each
    window is emitted once, when the watermark passes its end.
    """
    parts = []
    for size in sizes_ms:
        agg = readings.groupBy(
            "device_id", "sensor_type", F.window(time_col, f"{int(size)} milliseconds").alias("w")
        ).agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("value_sum"))
        parts.append(
            agg.select(
                "device_id", "sensor_type",
                F.unix_millis(F.col("w.start")).alias("window_start_ms"),
                F.lit(int(size)).cast("bigint").alias("window_size_ms"),
                "count", "value_sum",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return finish_windows(out)
