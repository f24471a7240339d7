"""Stored window means that depart from what the same device and sensor showed in the week before.

The week before a window reaches over at most two weeks of the calendar: the end of one and the start of the next.  Running
moments from the start of each week, and others from its end, are enough to put any such stretch together.  So
every window costs the same however many its baseline has, moments are only ever added, and a device with
many windows is dealt out by week.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.dedup import latest_by_key

WEEK_MS = 7 * 86_400_000
SERIES = ("domain", "device_id", "sensor_type", "window_size_ms")


def finite(*columns: str) -> Column:
    """True when none of the columns is NaN or infinite."""
    return reduce(Column.__and__, [~F.isnan(c) & (F.abs(c) != float("inf")) for c in columns])


def _moments(over) -> Column:
    value = F.col("mean_value")
    return F.struct(F.count(value).over(over).alias("n"), F.avg(value).over(over).alias("mean"),
                    F.var_pop(value).over(over).alias("variance"))


def _both(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Count, mean and standard deviation of two stretches together."""
    count = {side: F.coalesce(part["n"], F.lit(0)) for side, part in (("a", a), ("b", b))}
    mean = {side: F.coalesce(part["mean"], F.lit(0.0)) for side, part in (("a", a), ("b", b))}
    spread = {side: F.coalesce(part["variance"], F.lit(0.0)) for side, part in (("a", a), ("b", b))}
    n = count["a"] + count["b"]
    share = count["b"] / n
    apart = mean["b"] - mean["a"]
    variance = spread["a"] * (1 - share) + spread["b"] * share + apart * apart * share * (1 - share)
    return n, mean["a"] + apart * share, F.sqrt(variance)


def window_anomalies(windows: DataFrame, span_ms: int = WEEK_MS, least: int = 5, limit: float = 3.0) -> DataFrame:
    """Compare each window of ``windows``, with a ``domain``, to those of its series that start up to ``span_ms`` earlier.

    Of several rows for one window the newest counts, and windows whose mean is not finite are left out.  Windows with
    fewer than ``least`` earlier ones give no row.
    """
    newest = latest_by_key(windows.select(*SERIES, "window_start_ms", "inserted_at", "count", "mean_value"),
                           [*SERIES, "window_start_ms"], ["inserted_at", "count", "mean_value"])
    time = F.col("window_start_ms")
    rows = newest.where(finite("mean_value")).withColumn("part", F.floor(time / span_ms)).withColumn("time", time)
    part = Window.partitionBy(*SERIES, "part")
    rows = rows.withColumn("since_start", _moments(part.orderBy("time").rowsBetween(Window.unboundedPreceding, -1)))
    ends = rows.select(*SERIES, (F.col("part") + 1).alias("part"), (F.col("time") + span_ms).alias("time"), _moments(
        part.orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)).alias("to_end"))
    # A window needs the end of the part before from the first window on that is not too old: the next one in time.
    latest_first = part.orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, 0)
    joined = rows.unionByName(ends, allowMissingColumns=True).withColumn(
        "to_end", F.last("to_end", ignorenulls=True).over(latest_first)).where("window_start_ms IS NOT NULL")
    count, mean, deviation = _both(F.col("to_end"), F.col("since_start"))
    base = joined.select("*", count.alias("baseline_count")).where(F.col("baseline_count") >= least).select(
        *SERIES, "window_start_ms", "mean_value", "baseline_count", mean.alias("baseline_mean"), deviation.alias("s"))
    divisor = F.greatest("s", F.abs("baseline_mean") / 100)
    off = F.when(divisor == 0, 0.0).otherwise((F.col("mean_value") - F.col("baseline_mean")) / divisor)
    return base.select("domain", "device_id", "sensor_type", "window_start_ms", "window_size_ms", "mean_value",
                       "baseline_count", "baseline_mean", off.alias("deviation")).withColumn(
        "anomaly", F.abs("deviation") > limit)
