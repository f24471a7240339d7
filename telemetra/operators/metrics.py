"""Fleet metrics over the stored tables: counts, recent alerts, throughput, storage size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.core import ts_literal
from telemetra.functions.text import human_size

SECOND_US = 1_000_000


def recent_alert_count(alerts: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """One row: distinct alert ids whose latest ``created_at`` is after ``as_of - hours``."""
    cutoff = ts_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    # The latest version is after the cutoff exactly if any version is.
    return alerts.filter(F.col("created_at") > cutoff).agg(
        F.count_distinct("event_id").alias("alerts_24h"))


def _latest_ts(raw: DataFrame):
    """The newest insert time as a scalar subquery (evaluated once, inlined as a value)."""
    return raw.agg(F.max("ts")).scalar()


def throughput_last_second(raw: DataFrame) -> DataFrame:
    """One row: raw rows inserted in the last second before the newest insert."""
    as_of = _latest_ts(raw)
    return raw.filter(F.col("ts") > as_of - F.expr("INTERVAL 1 SECOND")).agg(
        F.count(F.lit(1)).alias("rows"))


def throughput_series(raw: DataFrame, points: int = 30) -> DataFrame:
    """The last ``points`` one-second insert counts before the newest insert, zero-filled.

    Second k (0 = newest) covers ``(as_of - (k+1) s, as_of - k s]``.
    """
    spark: SparkSession = raw.sparkSession
    as_of = _latest_ts(raw)
    age_us = F.unix_micros(as_of) - F.unix_micros(F.col("ts"))
    counted = (
        raw.filter(F.col("ts") > as_of - F.make_dt_interval(secs=F.lit(points)))
        .select(F.floor(age_us / F.lit(SECOND_US)).cast("bigint").alias("k"))
        .filter((F.col("k") >= 0) & (F.col("k") < points))
        .groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    )
    spine = spark.range(points).withColumnRenamed("id", "k")
    return (
        spine.join(counted, on="k", how="left")
        .select(
            (as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("k")))
            .alias("second_end"),
            F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        )
    )


def storage_size(files: DataFrame) -> DataFrame:
    """One row: total length of the given data files, and the human-readable size."""
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
    return total.select("bytes", human_size(F.col("bytes")).alias("size"))
