"""Streaming jobs that read topic messages: feature routing, scoring, ingestion.

Each job decodes the records of its input topics with the batch decoders,
transforms them with the batch operators, and publishes per micro-batch.
Progress is committed by the checkpoint only after the batch's writes
succeed, so a stop and restart neither loses nor repeats a batch's output.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.tables import read_if_written
from telemetra.operators import decode
from telemetra.operators.scoring import (
    ALERT_COLUMNS,
    RESULT_COLUMNS,
    feature_vectors,
    inference_gate,
    score_requests,
    threshold_alerts,
)
from telemetra.operators.sessions import FEATURE_COLUMNS
from telemetra.sensors import DOMAIN_SENSORS
from telemetra.sources.topics import TopicStore, as_records
from telemetra.streaming.common import batch_path, query_name
from telemetra.streaming.jobs import JobRun, session_key_text

# Where each feature route publishes, and which sensor types it keeps (None keeps all).
FEATURE_ROUTES = {
    "base": ("features-base", None),
    "health": ("features-health", DOMAIN_SENSORS["health"]),
    "power": ("features-power", DOMAIN_SENSORS["power"]),
    "env": ("features-env", DOMAIN_SENSORS["env"]),
}


def _write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def _publish_records(records: DataFrame, store: TopicStore | None, topic: str, batch_id: int
                     ) -> None:
    if store is None:
        return
    if store.bootstrap:
        records.select("key", "value").write.format("kafka") \
            .option("kafka.bootstrap.servers", store.bootstrap).option("topic", topic).save()
    else:
        records.write.mode("overwrite").parquet(batch_path(store.path(topic), batch_id))


def _start(messages: DataFrame, name: str, checkpoint_root: str, handler, trigger) -> object:
    return (messages.writeStream.option("checkpointLocation",
                                        os.path.join(checkpoint_root, name))
            .foreachBatch(handler).trigger(**(trigger or {"availableNow": True}))
            .queryName(query_name(name)).start())


def start_feature_route(messages: DataFrame, route: str, out_root: str, checkpoint_root: str,
                        store: TopicStore | None = None, trigger: dict | None = None) -> JobRun:
    """Republish valid session feature records to a domain topic (base keeps every sensor)."""
    topic, sensors = FEATURE_ROUTES[route]
    out_dir = os.path.join(out_root, route)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, _ = decode.decode_session_records(batch, ["features-session"])
        rows = rows.select(*FEATURE_COLUMNS)
        if sensors is not None:
            rows = rows.filter(F.col("sensor_type").isin(list(sensors)))
        rows = rows.persist()
        _write_batch(rows, out_dir, batch_id)
        _publish_records(as_records(rows, topic, key=session_key_text()), store, topic, batch_id)
        rows.unpersist()

    q = _start(messages.filter(F.col("topic") == "features-session"), f"feature_{route}",
               checkpoint_root, handle, trigger)
    return JobRun({"route": q}, {route: out_dir})


def start_inference_trigger(messages: DataFrame, out_root: str, checkpoint_root: str,
                            store: TopicStore | None = None, trigger: dict | None = None) -> JobRun:
    """Turn health session feature records into scoring requests with an eight-value vector."""
    out_dir = os.path.join(out_root, "requests")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, _ = decode.decode_session_records(batch, ["features-health"])
        requests = feature_vectors(rows).persist()
        _write_batch(requests, out_dir, batch_id)
        _publish_records(as_records(requests, "inference-requests", key=session_key_text()),
                         store, "inference-requests", batch_id)
        requests.unpersist()

    q = _start(messages.filter(F.col("topic") == "features-health"), "inference_trigger",
               checkpoint_root, handle, trigger)
    return JobRun({"trigger": q}, {"requests": out_dir})


def start_inference_service(messages: DataFrame, out_root: str, checkpoint_root: str,
                            store: TopicStore | None = None, threshold: float = 0.8,
                            trigger: dict | None = None) -> JobRun:
    """Score requests with the variance model; publish results and threshold alerts."""
    results_dir = os.path.join(out_root, "results")
    alerts_dir = os.path.join(out_root, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests, _ = decode.decode_requests(batch)
        results = score_requests(inference_gate(requests)).select(*RESULT_COLUMNS).persist()
        alerts = threshold_alerts(results, threshold).select(*ALERT_COLUMNS)
        _write_batch(results, results_dir, batch_id)
        _write_batch(alerts, alerts_dir, batch_id)
        _publish_records(as_records(results, "inference-results"), store, "inference-results",
                         batch_id)
        _publish_records(as_records(alerts, "inference-alerts"), store, "inference-alerts",
                         batch_id)
        results.unpersist()

    q = _start(messages.filter(F.col("topic") == "inference-requests"), "inference_service",
               checkpoint_root, handle, trigger)
    return JobRun({"service": q}, {"results": results_dir, "alerts": alerts_dir})


def start_raw_ingest(messages: DataFrame, out_root: str, checkpoint_root: str,
                     source_tag: str = "ingest", trigger: dict | None = None) -> JobRun:
    """Decode raw topic messages by content type and append them to the raw table.

    Rows carry their insert time ``ts``; rejected messages are kept with a reason.
    The checkpoint commits a batch only after both writes, so a restart
    re-runs an unfinished batch into the same batch folder.
    """
    rows_dir = os.path.join(out_root, "raw_rows")
    rejects_dir = os.path.join(out_root, "rejected")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = decode.ingest_raw_rows(batch, source_tag)
        _write_batch(rows.withColumn("ts", F.current_timestamp()), rows_dir, batch_id)
        _write_batch(rejected, rejects_dir, batch_id)

    q = _start(messages.filter(F.col("topic") == decode.RAW_TOPIC), "raw_ingest",
               checkpoint_root, handle, trigger)
    return JobRun({"ingest": q}, {"raw_rows": rows_dir, "rejected": rejects_dir})


def write_with_retries(write: Callable[[], None], attempts: int = 3, pause_s: float = 2.0
                       ) -> str | None:
    """Run ``write`` up to ``attempts`` times, ``pause_s`` apart; the last error text, or None."""
    error = None
    for attempt in range(attempts):
        try:
            write()
            return None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if attempt + 1 < attempts:
                time.sleep(pause_s)
    return error


def start_ingest_consumer(messages: DataFrame, tables_root: str, checkpoint_root: str,
                          dead_letter_dir: str, trigger: dict | None = None,
                          attempts: int = 3, pause_s: float = 2.0,
                          writer: Callable[[DataFrame, str], None] | None = None) -> JobRun:
    """Route each record to its stored table; failed writes go to a dead-letter topic.

    Each target table's slice of a batch is written with retries; a slice that
    still fails becomes dead letters ``{original_topic, error, timestamp, payload}``
    with the payload as an escaped string.  The batch commits only afterwards.
    """
    def default_writer(df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    write_fn = writer or default_writer

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = decode.route_topics(batch).persist()
        targets = [r["target_table"] for r in routed.select("target_table").distinct().collect()]
        for table in targets:
            part = routed.filter(F.col("target_table") == table)
            path = batch_path(os.path.join(tables_root, table), batch_id)
            error = write_with_retries(lambda: write_fn(part, path), attempts, pause_s)
            if error is not None:
                letters = part.select(
                    F.col("topic").alias("original_topic"), F.lit(error).alias("error"),
                    F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
                    .alias("timestamp"), "payload")
                (letters.select(F.to_json(F.struct("original_topic", "error", "timestamp",
                                                   "payload")).alias("value"))
                 .write.mode("overwrite").parquet(
                     batch_path(os.path.join(dead_letter_dir, table), batch_id)))
        routed.unpersist()

    q = _start(messages.filter(F.col("value").isNotNull()), "ingest_consumer", checkpoint_root,
               handle, trigger)
    return JobRun({"consumer": q}, {"tables": tables_root, "dead_letters": dead_letter_dir})


def read_routed(spark, tables_root: str, tables: Sequence[str]) -> DataFrame:
    """Read back what the consumer stored: one row per message with its target table."""
    schema = "topic string, partition int, offset bigint, target_table string, payload string"
    parts = []
    for t in tables:
        path = os.path.join(tables_root, t)
        parts.append(read_if_written(spark, path, schema).select(
            "topic", "partition", "offset", "target_table", "payload"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
