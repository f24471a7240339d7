"""Stored-table maintenance: read rules, compaction, age tiering and schema widening.

Fact tables are append-only and may hold several versions of one row (a
redelivered event, a session reached by several routes, a window stored
again).  Each table has one *read rule* that keeps the newest version per
identity; compaction writes that view to a new location.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.functions.core import key_hash, ts_literal
from telemetra.operators.dedup import latest_by_key, text_columns_after
from telemetra.operators.scoring import alert_id, result_id

SESSION_NATURAL_KEY = ("device_id", "session_id", "sensor_type", "start_ts_ms")
WINDOW_NATURAL_KEY = ("device_id", "sensor_type", "window_start_ms", "window_size_ms")

# Identity of one logical row in each fact table.
TABLE_IDENTITY = {
    "raw_archive": ("event_id",),
    "session_rows": SESSION_NATURAL_KEY,
    "result_rows": ("event_id",),
    "alert_rows": ("event_id",),
    "env_windows": WINDOW_NATURAL_KEY,
    "power_windows": WINDOW_NATURAL_KEY,
}


def latest_event_rows(rows: DataFrame, time_col: str) -> DataFrame:
    """One row per ``event_id``: the latest ``time_col``, ties by the remaining text columns.

    The tie-break compares the other string columns left to right in byte
    order, nulls lowest, which makes the choice deterministic and the rule
    idempotent.
    """
    tiebreak = text_columns_after(rows, exclude=("event_id",))
    return latest_by_key(rows, ["event_id"], [time_col, *tiebreak])


def compact_raw_archive(raw: DataFrame) -> DataFrame:
    return latest_event_rows(raw, "ts").select(*[f.name for f in schemas.RAW_ARCHIVE.fields
                                                 if f.name != "ts"], "ts")


def compact_result_rows(results: DataFrame) -> DataFrame:
    return latest_event_rows(results, "created_at")


def compact_alert_rows(alerts: DataFrame) -> DataFrame:
    out = latest_event_rows(alerts, "created_at")
    return out.select("event_id", "device_id", "session_id", "sensor_type", "model_version",
                      "label", "score", "start_ts_ms", "end_ts_ms", "threshold", "created_at")


def compact_session_rows(sessions: DataFrame) -> DataFrame:
    """One row per natural session key, the latest insert (ties: greatest event id); id rehashed."""
    kept = latest_by_key(sessions, list(SESSION_NATURAL_KEY), ["inserted_at", "event_id"])
    return kept.withColumn("event_id", key_hash(*SESSION_NATURAL_KEY)).select(*sessions.columns)


def compact_window_rows(windows: DataFrame) -> DataFrame:
    """One row per window key, the latest insert (ties: greatest count, mean, id); id rehashed."""
    kept = latest_by_key(windows, list(WINDOW_NATURAL_KEY),
                         ["inserted_at", "count", "mean_value", "event_id"])
    return kept.withColumn("event_id", key_hash(*WINDOW_NATURAL_KEY)).select(*windows.columns)


def distinct_identities(rows: DataFrame, table: str) -> DataFrame:
    """Number of distinct identities of a fact table, as one row ``(table_name, rows)``."""
    key = TABLE_IDENTITY[table]
    ident = F.struct(*[F.col(c) for c in key]) if len(key) > 1 else F.col(key[0])
    return rows.select(ident.alias("k")).agg(F.count_distinct("k").alias("rows")).select(
        F.lit(table).alias("table_name"), "rows")


def with_tier(rows: DataFrame, time_col: str, as_of: datetime, days: int) -> DataFrame:
    """Tag each row hot or cold: cold once ``time + days <= as_of``.  Rows are never dropped."""
    if days < 1:
        raise ValueError("days must be at least 1")
    cold = (F.col(time_col) + F.make_dt_interval(F.lit(days))) <= ts_literal(as_of)
    return rows.withColumn("tier", F.when(F.coalesce(cold, F.lit(False)), "cold").otherwise("hot"))


def table_defaults(rows: DataFrame, table: str, inserted_at=None) -> DataFrame:
    """Fill the stored-table defaults: insert time, ``source`` for raw rows, derived event ids.

    Raw rows without a source take ``ingest``.  Derived rows without an ``event_id`` take a hash of their
    natural key (sessions: device, session, sensor, start; windows: device, sensor, start, size).  Results and
    alerts take the ids that scoring gives them, of device, session, sensor and model version.
    """
    now = inserted_at if inserted_at is not None else F.current_timestamp()
    time_col = schemas.FACT_TABLE_TIME[table]
    out = rows
    if time_col not in out.columns:
        out = out.withColumn(time_col, now)
    if table == "raw_archive":
        out = out.withColumn("source", F.coalesce(F.col("source"), F.lit("ingest"))) \
            if "source" in out.columns else out.withColumn("source", F.lit("ingest"))
    else:
        hashed = {
            "session_rows": lambda: key_hash(*SESSION_NATURAL_KEY),
            "env_windows": lambda: key_hash(*WINDOW_NATURAL_KEY),
            "power_windows": lambda: key_hash(*WINDOW_NATURAL_KEY),
            "result_rows": result_id,
            "alert_rows": lambda: alert_id(result_id()),
        }[table]()
        out = out.withColumn("event_id", F.coalesce(F.col("event_id"), hashed)) \
            if "event_id" in out.columns else out.withColumn("event_id", hashed)
    target = schemas.TABLES[table]
    return out.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
