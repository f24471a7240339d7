"""Batch jobs and reports over the stored tables and the device registry.

Jobs that change a table (compaction, upsert, delete, tiering) write their
result to a fresh location under the shared checkpoint folder and return the
rows read back from it; they never write over the table they read.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.functions.core import event_time_ms, parse_utc
from telemetra.functions.text import strip_py, utf8_prefix
from telemetra.operators import devices as dev
from telemetra.operators import history, metrics, tables, trace
from telemetra.operators.dedup import latest_by_key
from telemetra.operators.frames import raw_frames
from telemetra.operators.scoring import (
    inference_gate,
    feature_vectors,
    score_requests,
    threshold_alerts,
)
from telemetra.plans_support import broadcast_if_small
from telemetra.runtime import apply_job_conf, new_work_dir
from telemetra.sources.tables import read_table, register_table, table_files, write_new_table

# The reporting instant used by the dashboard-style reports.
REPORT_AS_OF = "2026-11-16 00:00:00"
# Search text and page size of the history views.
HISTORY_SEARCH = " HUB-5a1f "
HISTORY_LIMIT = 50
# Devices removed by the delete job's example run.
DELETE_IDS = (" hub-5a1f0e93", "dev-not-registered")
# Device search term; % and _ are literal characters.
DEVICE_SEARCH = "lab_%"

TELEMETRY_TABLES = ("raw_archive", "session_rows", "result_rows", "alert_rows", "env_windows",
                    "power_windows", "devices")


# ---- compaction -------------------------------------------------------------------------

def _compact(spark: SparkSession, data_dir: str, table: str, rule) -> DataFrame:
    apply_job_conf(spark)
    out = rule(read_table(spark, data_dir, table))
    return write_new_table(out, new_work_dir(spark, f"compact-{table}"))


def compact_raw_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored version of each raw event id, written to a new location."""
    return _compact(spark, data_dir, "raw_archive", tables.compact_raw_archive)


def compact_result_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored version of each inference result id, written to a new location."""
    return _compact(spark, data_dir, "result_rows", tables.compact_result_rows)


def compact_alert_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored version of each alert id, written to a new location."""
    return _compact(spark, data_dir, "alert_rows", tables.compact_alert_rows)


def compact_session_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One session row per natural key across all routes, written to a new location."""
    return _compact(spark, data_dir, "session_rows", tables.compact_session_rows)


def compact_env_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One env window row per window key, written to a new location."""
    return _compact(spark, data_dir, "env_windows", tables.compact_window_rows)


def compact_power_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One power window row per window key, written to a new location."""
    return _compact(spark, data_dir, "power_windows", tables.compact_window_rows)


# ---- device registry --------------------------------------------------------------------

def latest_devices_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registry: the newest version of each device."""
    return dev.current_devices(read_table(spark, data_dir, "devices"))


def list_devices_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current devices, newest update first, with their rank."""
    return dev.list_devices(read_table(spark, data_dir, "devices"))


def search_devices_report(spark: SparkSession, data_dir: str, term: str = DEVICE_SEARCH
                          ) -> DataFrame:
    """Current devices whose id or location contains the term, ignoring case."""
    return dev.search_devices(read_table(spark, data_dir, "devices"), term)


def active_devices_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of devices whose current status is online."""
    return dev.count_online(read_table(spark, data_dir, "devices"))


def device_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply requested device changes; write the new registry and the rejected edits."""
    registry, rejected = dev.upsert_devices(read_table(spark, data_dir, "devices"),
                                            read_table(spark, data_dir, "device_edits"))
    root = new_work_dir(spark, "device-upsert")
    write_new_table(rejected, os.path.join(root, "rejected_edits"))
    return write_new_table(registry, os.path.join(root, "devices"))


def device_delete_job(spark: SparkSession, data_dir: str, ids=DELETE_IDS) -> DataFrame:
    """Remove every version of the listed devices; write the registry to a new location."""
    kept = dev.delete_devices(read_table(spark, data_dir, "devices"), ids)
    return write_new_table(kept, new_work_dir(spark, "device-delete"))


# ---- metrics ----------------------------------------------------------------------------

def table_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identities of each stored fact table, one row per table."""
    parts = [tables.distinct_identities(read_table(spark, data_dir, t), t)
             for t in tables.TABLE_IDENTITY]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def storage_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total size of the telemetry tables' data files, from file lengths only."""
    return metrics.storage_size(table_files(spark, data_dir, list(TELEMETRY_TABLES)))


def recent_alerts_report(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF
                         ) -> DataFrame:
    """Alerts whose latest creation time is within 24 hours before ``as_of`` (or later)."""
    return metrics.recent_alert_count(read_table(spark, data_dir, "alert_rows"), parse_utc(as_of))


def throughput_last_second_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows inserted in the last second before the newest insert."""
    return metrics.throughput_last_second(read_table(spark, data_dir, "raw_archive"))


def throughput_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last thirty one-second insert counts, zero-filled."""
    return metrics.throughput_series(read_table(spark, data_dir, "raw_archive"))


def tail_raw_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest stored raw rows with a 200-byte payload preview."""
    raw = read_table(spark, data_dir, "raw_archive")
    order = [F.col("ts").desc_nulls_last(), F.col("event_id").desc_nulls_last(),
             F.col("payload").desc_nulls_last()]
    top = raw.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        "ts", "source", "event_id", utf8_prefix(F.col("payload"), 200).alias("preview"),
    )


def dashboard_metrics_report(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF
                             ) -> DataFrame:
    """One-row fleet summary: raw events, online devices, stored bytes, alerts of the last day."""
    raw = read_table(spark, data_dir, "raw_archive")
    total = raw.agg(F.count_distinct("event_id")).scalar()
    online = active_devices_report(spark, data_dir).scalar()
    size = metrics.storage_size(
        table_files(spark, data_dir, ["raw_archive", "devices", "alert_rows"])).select(
        "bytes").scalar()
    recent = recent_alerts_report(spark, data_dir, as_of).scalar()
    # Four scalar subqueries, each evaluated once, side by side in one row.
    values = {"total_events": total, "active_devices": online, "storage_bytes": size,
              "alerts_24h": recent}
    return spark.range(1).select(
        *[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in values.items()])


def alerts_by_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts per current device location and label."""
    alerts = latest_by_key(read_table(spark, data_dir, "alert_rows"), ["event_id"],
                           ["created_at", "label"])
    per_device = alerts.groupBy("device_id", "label").agg(F.count(F.lit(1)).alias("alerts"))
    current = dev.current_devices(read_table(spark, data_dir, "devices")) \
        .select(F.col("id").alias("device_id"), "location")
    joined = per_device.join(broadcast_if_small(current), on="device_id", how="left")
    return joined.groupBy("location", "label").agg(
        F.sum("alerts").cast("bigint").alias("alerts"),
        F.count_distinct("device_id").alias("devices"))


def device_fleet_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered device: current status and location, frames, last event, alerts."""
    current = dev.current_devices(read_table(spark, data_dir, "devices"))
    frames = raw_frames(read_table(spark, data_dir, "frames")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("frames"), F.max(event_time_ms()).alias("last_seen_ms"))
    alerts = read_table(spark, data_dir, "alert_rows").groupBy("device_id").agg(
        F.count_distinct("event_id").alias("alerts"))
    out = (current.join(frames, current.id == frames.device_id, "left").drop("device_id")
           .join(alerts, current.id == alerts.device_id, "left").drop("device_id"))
    return out.select(
        "id", "location", "status",
        F.coalesce(F.col("frames"), F.lit(0).cast("bigint")).alias("frames"),
        "last_seen_ms",
        F.coalesce(F.col("alerts"), F.lit(0).cast("bigint")).alias("alerts"),
    )


def session_trace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each stored session first appeared in the raw, feature, result and alert tables."""
    return trace.session_trace(
        read_table(spark, data_dir, "raw_archive"), read_table(spark, data_dir, "session_rows"),
        read_table(spark, data_dir, "result_rows"), read_table(spark, data_dir, "alert_rows"))


def tier_fact_tables_job(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF,
                         days: int = 7) -> DataFrame:
    """Write every fact-table row to a hot or a cold location by age; report rows per tier."""
    moment = parse_utc(as_of)
    if days < 1:
        raise ValueError("days must be at least 1")
    root = new_work_dir(spark, "tiers")
    counts = []
    for table, time_col in schemas.FACT_TABLE_TIME.items():
        tagged = tables.with_tier(read_table(spark, data_dir, table), time_col, moment, days)
        stored = write_new_table(tagged, os.path.join(root, table), partition_by=["tier"])
        counts.append(stored.groupBy("tier").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"), "tier", "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_raw_table_report(spark: SparkSession, data_dir: str, view: str = "raw_archive"
                          ) -> DataFrame:
    """The stored raw table with its declared schema, registered as a view for SQL."""
    register_table(spark, data_dir, "raw_archive", view)
    return spark.table(view).select(*[f.name for f in schemas.RAW_ARCHIVE.fields
                                      if f.name != "ts"], "ts")


def score_stored_sessions_job(spark: SparkSession, data_dir: str,
                              results_path: str | None = None,
                              alerts_path: str | None = None) -> DataFrame:
    """Score every stored health session; write results and threshold alerts.

    With table paths given, only results whose key (device, session, sensor,
    start, model version) the results table lacks are appended, and alerts
    likewise by id, so rerunning the backfill adds no duplicates.  Without
    them, both are written to a new location.  Returns this run's results.
    """
    sessions = latest_by_key(read_table(spark, data_dir, "session_rows"),
                             list(tables.SESSION_NATURAL_KEY), ["inserted_at", "event_id"])
    results = score_requests(inference_gate(feature_vectors(sessions)))
    if results_path is None or alerts_path is None:
        root = new_work_dir(spark, "scored-sessions")
        stored = write_new_table(results, os.path.join(root, "results"))
        write_new_table(threshold_alerts(stored), os.path.join(root, "alerts"))
        return stored
    root = new_work_dir(spark, "scored-sessions")
    stored = write_new_table(results, os.path.join(root, "results"))
    key = ["device_id", "session_id", "sensor_type", "start_ts_ms", "model_version"]
    append_missing(spark, stored, results_path, key)
    append_missing(spark, threshold_alerts(stored), alerts_path, ["event_id", "start_ts_ms"])
    return stored


def append_missing(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose key the table at ``path`` does not hold yet (all of them if new)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        held = spark.read.schema(rows.schema).parquet(path).select(*key)
        rows = rows.join(held, on=key, how="left_anti")
    rows.write.mode("append").parquet(path)


# ---- history ----------------------------------------------------------------------------

def _search() -> str:
    return strip_py(HISTORY_SEARCH)


def history_raw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.raw_history(read_table(spark, data_dir, "raw_archive"), _search(),
                               HISTORY_LIMIT)


def history_sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.session_history(read_table(spark, data_dir, "session_rows"), _search(),
                                   HISTORY_LIMIT)


def history_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.result_history(read_table(spark, data_dir, "result_rows"), _search(),
                                  HISTORY_LIMIT)


def history_alerts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.alert_history(read_table(spark, data_dir, "alert_rows"), _search(),
                                 HISTORY_LIMIT)


def history_env_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.window_history(read_table(spark, data_dir, "env_windows"), "env_windows",
                                  _search(), HISTORY_LIMIT)


def history_power_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.window_history(read_table(spark, data_dir, "power_windows"), "power_windows",
                                  _search(), HISTORY_LIMIT)


def history_search_report(spark: SparkSession, data_dir: str, topic: str = "all",
                          search: str = HISTORY_SEARCH, limit="50") -> DataFrame:
    """Search all six stored tables at once; newest matches first in one inspector format.

    The limit is clamped to 1..200 (50 when not a number); each table supplies
    its own newest ``max(limit, 30)`` matches before the merge, so the final
    sort sees at most six small lists.  An unknown topic gives no rows.
    """
    n = history.clamp_limit(limit, 1, 200, 50)
    per_table = max(n, 30)
    term = strip_py(search)
    sources = {
        "rawframes": lambda: history.raw_history(
            read_table(spark, data_dir, "raw_archive"), term, per_table),
        "session-features": lambda: history.session_history(
            read_table(spark, data_dir, "session_rows"), term, per_table),
        "inference-results": lambda: history.result_history(
            read_table(spark, data_dir, "result_rows"), term, per_table),
        "inference-alerts": lambda: history.alert_history(
            read_table(spark, data_dir, "alert_rows"), term, per_table),
        "env-features": lambda: history.window_history(
            read_table(spark, data_dir, "env_windows"), "env_windows", term, per_table),
        "power-features": lambda: history.window_history(
            read_table(spark, data_dir, "power_windows"), "power_windows", term, per_table),
    }
    chosen = list(sources) if topic == "all" else [t for t in sources if t == topic]
    if not chosen:
        return spark.createDataFrame([], "position bigint, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in schemas.INSPECTOR.fields))
    # Each table's search is a few short jobs; running the tables from separate
    # driver threads lets Spark schedule their jobs side by side.
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        parts = [df.drop("position") for df in pool.map(lambda t: sources[t](), chosen)]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return history.newest(merged, n)


def inspect_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message in the inspector format."""
    return history.inspect_messages(read_table(spark, data_dir, "messages"))


def live_snapshot_report(spark: SparkSession, data_dir: str, topic: str = "rawframes",
                         search: str = " Hub-5A1F ", limit="20") -> DataFrame:
    """The live view: newest 250 messages, filtered by topic and search text."""
    return history.live_snapshot(read_table(spark, data_dir, "messages"), topic, search, limit)
