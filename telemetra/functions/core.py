"""Time, hashing and ordering expressions shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for a row however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def event_time_ms(sensor_ms: Column | str = "sensor_timestamp_ms",
                  ingest_ms: Column | str = "ingest_timestamp_ms") -> Column:
    """Event time: the sensor clock when it is above 0, else the ingest clock."""
    s = F.col(sensor_ms) if isinstance(sensor_ms, str) else sensor_ms
    i = F.col(ingest_ms) if isinstance(ingest_ms, str) else ingest_ms
    return F.when(s > 0, s).otherwise(i)


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def timestamp_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def key_hash(*cols: str | Column) -> Column:
    """SHA-256 of a natural key; equal exactly when every key column is equal.

    The key is serialised as a JSON array, which escapes separators and keeps
    nulls distinct from empty strings, so different keys never collide by
    construction (only by a SHA-256 collision).
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)


def ts_literal(moment) -> Column:
    """A timestamp literal for an aware ``datetime`` (or epoch ms), independent of the session zone."""
    if isinstance(moment, int):
        ms = moment
    else:
        ms = int(round(moment.timestamp() * 1000))
    return F.timestamp_millis(F.lit(ms).cast("bigint"))


def parse_utc(text: str):
    """Parse 'YYYY-MM-DD HH:MM:SS' as a UTC datetime."""
    from datetime import datetime, timezone
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
