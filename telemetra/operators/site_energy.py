"""Energy used at each site and day, from one-minute means of power."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import strip
from telemetra.operators.dedup import latest_by_key
from telemetra.operators.window_anomalies import finite
from telemetra.plans_support import broadcast_if_small

MINUTE_MS, HOUR_MS = 60_000, 3_600_000
MEANS_PER_KWH = 60_000  # one-minute means of 1 W


def placed_windows(windows: DataFrame, devices: DataFrame) -> DataFrame:
    """Windows with the ``location`` their device had when they began, null if it was not registered yet.

    A device has few registry versions, so they travel as one array and a window picks its own from it.
    """
    history = devices.groupBy(F.col("id").alias("device_id")).agg(
        F.collect_set(F.struct("updated_at", "location", "sensors", "status")).alias("versions"))
    began = F.timestamp_millis("window_start_ms")
    version = F.array_max(F.filter("versions", lambda v: v["updated_at"] <= began))
    return windows.join(broadcast_if_small(history), "device_id", "left").select(
        *windows.columns, strip(version["location"]).alias("location"))


def site_energy_daily(windows: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices, energy and the busiest hour of each location and UTC day.  Minutes without a window add nothing."""
    minutes = windows.where((F.col("sensor_type") == "WATT") & (F.col("window_size_ms") == MINUTE_MS)).select(
        "device_id", "window_start_ms", "inserted_at", "count", "mean_value")
    newest = latest_by_key(minutes, ["device_id", "window_start_ms"], ["inserted_at", "count", "mean_value"])
    placed = placed_windows(newest.where(finite("mean_value")), devices)
    hour = F.col("window_start_ms") - F.pmod("window_start_ms", F.lit(HOUR_MS))
    hours = placed.groupBy("location", "device_id", hour.alias("hour_ms")).agg(
        (F.sum("mean_value") / MEANS_PER_KWH).alias("kwh")).withColumn("day", F.to_date(F.timestamp_millis("hour_ms")))
    days = hours.groupBy("location", "day").agg(
        F.count_distinct("device_id").alias("devices"), F.sum("kwh").alias("energy_kwh"))
    peaks = hours.groupBy("location", "day", "hour_ms").agg(F.sum("kwh").alias("kwh")).groupBy(
        F.col("location").alias("peak_location"), F.col("day").alias("peak_day")).agg(
        F.max("kwh").alias("peak_hour_kwh"), F.max_by("hour_ms", F.struct("kwh", -F.col("hour_ms"))).alias("peak_ms"))
    same = F.col("location").eqNullSafe(F.col("peak_location")) & (F.col("day") == F.col("peak_day"))
    return days.join(peaks, same).select("location", "day", "devices", "energy_kwh", "peak_hour_kwh",
                                         F.timestamp_millis("peak_ms").alias("peak_hour"))
