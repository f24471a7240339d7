"""Device-profile routing and checks.

Profiles are a per-device dimension.  Joins against it broadcast the profile
side only when its estimated size is under a limit; above it Spark falls back
to a shuffle join, where adaptive skew handling splits a hot device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import strip
from telemetra.plans_support import broadcast_if_small


def route_by_profile(frames: DataFrame, profiles: DataFrame,
                     default_agent_type: str | None = None) -> DataFrame:
    """Attach the device's ``agent_type``; frames of devices without a profile are dropped.

    The domain is the device's, not the sensor's, and allowed sensors are not
    checked.  With ``default_agent_type`` set, unprofiled devices keep their
    frames and take that domain instead.
    """
    dim = broadcast_if_small(profiles.select("device_id", "agent_type"))
    if default_agent_type is None:
        return frames.join(dim, on="device_id", how="inner").select(*frames.columns,
                                                                    "agent_type")
    joined = frames.join(dim, on="device_id", how="left")
    return joined.select(*frames.columns,
                         F.coalesce(F.col("agent_type"), F.lit(default_agent_type))
                         .alias("agent_type"))


def unprofiled_events(frames: DataFrame, profiles: DataFrame) -> DataFrame:
    """Frames whose device has no profile (exact id match), columns unchanged."""
    dim = broadcast_if_small(profiles.select("device_id").distinct())
    return frames.join(dim, on="device_id", how="left_anti").select(*frames.columns)


def profile_violations(frames: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per device and stored sensor type, frames whose sensor the device's profile does not allow.

    Frames are first counted per (device, sensor type), so only one row per pair
    reaches the join; the sensor is stripped and upper-cased and compared with the
    upper-cased allowed entries; an empty list allows nothing.
    """
    counted = frames.groupBy("device_id", "sensor_type").agg(F.count(F.lit(1)).alias("frames"))
    dim = broadcast_if_small(profiles.select("device_id", "agent_type", "allowed_sensor_types"))
    joined = counted.join(dim, on="device_id", how="inner")
    sensor = F.upper(strip(F.col("sensor_type")))
    allowed = F.coalesce(
        F.exists(F.col("allowed_sensor_types"), lambda a: F.upper(a) == sensor), F.lit(False)
    )
    return joined.filter(~allowed).select("device_id", "sensor_type", "agent_type", "frames")
