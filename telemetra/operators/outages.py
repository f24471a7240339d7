"""Stretches in which a device sent nothing for more than a day.

No stretch of over a day fits inside one day, so the first and last frame of each device and day say it all.  They are
found by a partial aggregate, and what is left has one row per device and day, however many frames a device sends.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.core import event_time_ms
from telemetra.sensors import RAW_FRAME

DAY_MS = 86_400_000
DISCONNECTED = "DeviceDisconnected"


def device_outages(frames: DataFrame, as_of: datetime) -> DataFrame:
    """Outages of over a day before ``as_of``, and whether the device announced a disconnect in them.

    ``back_at_ms`` is null for a device that is still silent at ``as_of``; frames from then on are ignored.
    """
    end = int(as_of.timestamp() * 1000)
    t, kind = F.col("t"), F.col("event_type")
    days = frames.select("device_id", "event_type", event_time_ms().alias("t")).where(
        (t < end) & kind.isin(RAW_FRAME, DISCONNECTED)).groupBy("device_id", F.floor(t / DAY_MS).alias("day")).agg(
        F.min(F.when(kind == RAW_FRAME, t)).alias("first_frame"), F.max(F.when(kind == RAW_FRAME, t)).alias("last_frame"),
        F.min(F.when(kind == DISCONNECTED, t)).alias("first_notice"),
        F.max(F.when(kind == DISCONNECTED, t)).alias("last_notice"))
    # From the latest day on, the last value seen is that of the next day that has one.
    later = Window.partitionBy("device_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    found = days.select("device_id", "last_frame", "last_notice",
                        F.last("first_frame", ignorenulls=True).over(later).alias("back_at_ms"),
                        F.last("first_notice", ignorenulls=True).over(later).alias("next_notice"))
    until = F.coalesce("back_at_ms", F.lit(end))
    noticed = (F.col("last_notice") >= F.col("last_frame")) | (F.col("next_notice") <= until)
    return found.where(until - F.col("last_frame") > DAY_MS).select(
        "device_id", F.col("last_frame").alias("silent_from_ms"), "back_at_ms",
        (until - F.col("last_frame")).alias("silent_ms"), F.coalesce(noticed, F.lit(False)).alias("announced"))
