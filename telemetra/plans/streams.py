"""Streaming jobs run over the stored tables as finite streams, and their batch backfills.

Each query starts the job's Structured Streaming queries with an
available-now trigger over the table's closed files, waits for them, and
returns what the job wrote, read back.  Checkpoints and outputs live in ``work_dir``;
a later run with the same folder resumes from committed progress.  Without one,
a new folder under the shared checkpoint folder is taken.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from telemetra import schemas
from telemetra.functions.core import key_hash, parse_utc
from telemetra.operators import decode
from telemetra.operators.dedup import latest_by_key
from telemetra.operators.frames import raw_frames
from telemetra.operators.scoring import (
    ALERT_COLUMNS,
    RESULT_COLUMNS,
    feature_vectors,
    inference_gate,
    score_requests,
    threshold_alerts,
)
from telemetra.operators.sessions import FEATURE_COLUMNS, session_features
from telemetra.operators.tables import SESSION_NATURAL_KEY, table_defaults
from telemetra.operators.windows import WINDOW_COLUMNS
from telemetra.runtime import apply_job_conf, new_work_dir
from telemetra.sensors import ENV_SENSORS, HEALTH_SENSORS, POWER_SENSORS
from telemetra.sources.tables import read_if_written, read_table, write_new_table
from telemetra.sources.topics import EARLIEST, TopicStore, stream_topics
from telemetra.streaming import jobs, live_buffer, topic_jobs
from telemetra.streaming.common import batch_path, path_exists, query_name, run_to_completion, stream_table


REJECTED = (StructType().add("topic", "string").add("partition", "integer").add("offset", "long")
            .add("reason", "string"))


def _dirs(spark: SparkSession, name: str, work_dir: str | None = None) -> tuple[str, str, TopicStore]:
    root = work_dir or new_work_dir(spark, name)
    return (os.path.join(root, "out"), os.path.join(root, "checkpoints"),
            TopicStore(root=os.path.join(root, "topics")))


def run_sessionizer(spark: SparkSession, data_dir: str, gap_ms: int = 5000, lag_ms: int = 5000,
                    allow: str | None = None, close_at_end: bool = True,
                    work_dir: str | None = None) -> DataFrame:
    """Stream frames into session features; archive every frame; publish keyed features.

    Sessions still open when the finite input ends are added from the stream's state.
    """
    apply_job_conf(spark)
    out, cp, store = _dirs(spark, "sessionizer", work_dir)
    run = jobs.start_sessionizer(stream_table(spark, data_dir, "frames"), out, cp, gap_ms,
                                 lag_ms, allow, store=store)
    run_to_completion(*run.queries.values())
    emitted = jobs.read_batches(spark, run.outputs["session_features"], schemas.SESSION_FEATURE)
    if not close_at_end:
        return emitted
    return emitted.unionByName(jobs.open_sessions(spark, run.checkpoints["sessions"], gap_ms))


def _run_windows(spark: SparkSession, data_dir: str, sensors, topic: str,
                 work_dir: str | None) -> DataFrame:
    apply_job_conf(spark)
    out, cp, store = _dirs(spark, topic, work_dir)
    run = jobs.start_window_aggregator(stream_table(spark, data_dir, "frames"), out, cp,
                                       sensors, topic, store=store)
    run_to_completion(*run.queries.values())
    emitted = jobs.read_batches(spark, run.outputs["windows"], schemas.WINDOW_FEATURE)
    still_open = jobs.open_windows(spark, run.checkpoints["windows"])
    return emitted.unionByName(still_open).select(*WINDOW_COLUMNS)


def run_env_aggregator(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Env sensor readings streamed into 1 and 5 minute window means."""
    return _run_windows(spark, data_dir, ENV_SENSORS, "env-features", work_dir)


def run_power_aggregator(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Power sensor readings streamed into 1 and 5 minute window means."""
    return _run_windows(spark, data_dir, POWER_SENSORS, "power-features", work_dir)


def run_stream_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """The frame stream with redelivered events removed, each event id kept once."""
    out, cp, _ = _dirs(spark, "dedup", work_dir)
    run = jobs.start_dedup(stream_table(spark, data_dir, "frames"), out, cp)
    run_to_completion(*run.queries.values())
    passed = jobs.read_batches(spark, run.outputs["frames"], schemas.ENVELOPE)
    return passed.unionByName(jobs.held_frames(spark, run.checkpoints["dedup"]))


# Topics that carry raw frames, and the time from which they are replayed.
REPLAYED_TOPICS = (decode.RAW_TOPIC, decode.PROCESSED_TOPIC)
REPLAY_FROM = "2026-11-09 00:00:00"


def run_topic_replay(spark: SparkSession, data_dir: str, topics: Sequence[str] = REPLAYED_TOPICS,
                     start: str | datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Every record of the topics from a point in time on, in each topic partition.

    ``start`` may also be ``earliest`` or ``latest``.  A later run with the same ``work_dir`` adds the records that have
    arrived since, whatever its ``start`` says.
    """
    out, cp, _ = _dirs(spark, "topic-replay", work_dir)
    records = stream_topics(spark, data_dir, cp, topics, start or parse_utc(REPLAY_FROM))
    replay = (records.writeStream.format("parquet").option("path", os.path.join(out, "records"))
              .option("checkpointLocation", os.path.join(cp, "replay")).trigger(availableNow=True)
              .queryName(query_name("topic_replay")).start())
    run_to_completion(replay)
    return read_if_written(spark, os.path.join(out, "records"), schemas.MESSAGE)


def run_live_buffer(spark: SparkSession, data_dir: str, start: str | datetime = EARLIEST,
                    work_dir: str | None = None) -> DataFrame:
    """The live view's buffer of the newest 250 messages after the last record of a stream of all topics."""
    apply_job_conf(spark)
    out, cp, _ = _dirs(spark, "live-buffer", work_dir)
    run = live_buffer.start_live_buffer(stream_topics(spark, data_dir, cp, start=start), out, cp)
    run_to_completion(*run.queries.values())
    return live_buffer.read_live_buffer(spark, run.outputs["buffer"])


def _run_route(spark: SparkSession, data_dir: str, route: str, work_dir: str | None) -> DataFrame:
    out, cp, store = _dirs(spark, f"feature-{route}", work_dir)
    run = topic_jobs.start_feature_route(stream_table(spark, data_dir, "messages"), route, out,
                                         cp, store)
    run_to_completion(*run.queries.values())
    return jobs.read_batches(spark, run.outputs[route], schemas.SESSION_FEATURE)


def run_feature_base(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Every session feature record republished to the base topic."""
    return _run_route(spark, data_dir, "base", work_dir)


def run_feature_health(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Session feature records of health sensors routed to the health topic."""
    return _run_route(spark, data_dir, "health", work_dir)


def run_feature_power(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Session feature records of power sensors routed to the power topic."""
    return _run_route(spark, data_dir, "power", work_dir)


def run_feature_env(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Session feature records of env sensors routed to the env topic."""
    return _run_route(spark, data_dir, "env", work_dir)


def run_inference_trigger(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Health session feature records turned into scoring requests."""
    out, cp, store = _dirs(spark, "inference-trigger", work_dir)
    run = topic_jobs.start_inference_trigger(stream_table(spark, data_dir, "messages"), out, cp,
                                             store)
    run_to_completion(*run.queries.values())
    return jobs.read_batches(spark, run.outputs["requests"], schemas.REQUEST)


def run_inference_service(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Scoring requests scored by the variance model; alerts published on the side."""
    out, cp, store = _dirs(spark, "inference-service", work_dir)
    run = topic_jobs.start_inference_service(stream_table(spark, data_dir, "messages"), out, cp,
                                             store)
    run_to_completion(*run.queries.values())
    return jobs.read_batches(spark, run.outputs["results"], schemas.RESULT)


def run_raw_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Raw topic messages decoded by content type and appended to the raw table."""
    out, cp, _ = _dirs(spark, "raw-ingest", work_dir)
    run = topic_jobs.start_raw_ingest(stream_table(spark, data_dir, "messages"), out, cp)
    run_to_completion(*run.queries.values())
    schema = schemas.StructType(
        [schemas.StructField("partition", schemas.IntegerType()),
         schemas.StructField("offset", schemas.LongType()),
         *schemas.RAW_ROW.fields])
    return jobs.read_batches(spark, run.outputs["raw_rows"], schema)


def run_ingest_consumer(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """Topic records routed to their stored tables, with retries and dead letters."""
    out, cp, _ = _dirs(spark, "ingest-consumer", work_dir)
    tables_root = os.path.join(out, "tables")
    run = topic_jobs.start_ingest_consumer(stream_table(spark, data_dir, "messages"),
                                           tables_root, cp, os.path.join(out, "dead_letters"))
    run_to_completion(*run.queries.values())
    targets = ["rawframes", *decode.DERIVED_TOPIC_TABLES.values()]
    return topic_jobs.read_routed(spark, tables_root, targets)


def merge_feature_streams_job(spark: SparkSession, data_dir: str, table_path: str | None = None
                              ) -> DataFrame:
    """Session, health and base feature topics merged into one row per natural session key.

    Appends to the session table only keys it does not hold yet, so rereading
    the topics adds no row.
    """
    apply_job_conf(spark)
    rows, _ = decode.decode_session_records(
        read_table(spark, data_dir, "messages"),
        ["features-session", "features-health", "features-base"])
    merged = latest_by_key(rows, list(SESSION_NATURAL_KEY),
                           ["msg_ts", "topic", "partition", "offset"])
    shaped = merged.select(
        key_hash(*SESSION_NATURAL_KEY).alias("event_id"), *FEATURE_COLUMNS,
        F.current_timestamp().alias("inserted_at"))
    if table_path is None:
        return write_new_table(shaped, new_work_dir(spark, "merged-sessions"))
    existing = read_if_written(spark, table_path, schemas.SESSION_ROWS)
    fresh = shaped.join(existing.select(*SESSION_NATURAL_KEY), list(SESSION_NATURAL_KEY), "left_anti")
    fresh.write.mode("append").parquet(table_path)
    return spark.read.schema(schemas.SESSION_ROWS).parquet(table_path)


def health_alerts_from_frames_report(spark: SparkSession, data_dir: str,
                                     threshold: float = 0.8) -> DataFrame:
    """Backfill: sessionize frames, keep health sessions, vectorize, score and threshold."""
    apply_job_conf(spark)
    frames = raw_frames(read_table(spark, data_dir, "frames"))
    sessions = session_features(frames)
    results = score_requests(inference_gate(feature_vectors(sessions), HEALTH_SENSORS))
    return threshold_alerts(results, threshold).select(*ALERT_COLUMNS)


def table_loader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw, session, window, result and alert topics into six stored tables with defaults.

    Table defaults: insert time now, source ``ingest`` for raw rows, and for
    derived rows without one an ``event_id`` hashed from the natural key.
    Messages that do not decode go to a table of their own with the reason.  Returns the row count
    written per table.
    """
    apply_job_conf(spark)
    messages = read_table(spark, data_dir, "messages")
    now = F.current_timestamp()
    raw, bad_raw = decode.ingest_raw_rows(messages)
    processed, bad_processed = decode.decode_processed_records(messages)
    sessions, bad_sessions = decode.decode_session_records(
        messages, ["features-session", "features-health", "features-base"])
    windows, bad_windows = decode.decode_window_records(messages)
    results, bad_results = decode.decode_result_records(messages)
    alerts, bad_alerts = decode.decode_result_records(messages, "inference-alerts", with_threshold=True)
    staged = {
        "raw_archive": raw.unionByName(processed).drop("partition", "offset"),
        "session_rows": sessions.select(*FEATURE_COLUMNS),
        "env_windows": windows.filter(F.col("topic") == "features-env").select(*WINDOW_COLUMNS),
        "power_windows": windows.filter(F.col("topic") == "features-power").select(
            *WINDOW_COLUMNS),
        "result_rows": results.drop("topic", "partition", "offset"),
        "alert_rows": alerts.drop("topic", "partition", "offset"),
    }
    staged = {name: table_defaults(df, name, now) for name, df in staged.items()}
    rejects = [bad.select("topic", "partition", "offset", "reason") for bad in
               (bad_raw, bad_processed, bad_sessions, bad_windows, bad_results, bad_alerts)]
    staged["rejected_messages"] = reduce(DataFrame.unionByName, rejects)
    root = new_work_dir(spark, "table-loader")
    counts = []
    for name, df in staged.items():
        stored = write_new_table(df, os.path.join(root, name))
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _scored(features: DataFrame) -> DataFrame:
    return score_requests(inference_gate(feature_vectors(features))).select(*RESULT_COLUMNS)


def _start_scoring(spark: SparkSession, features_dir: str, root: str, checkpoint: str) -> StreamingQuery:
    """Score the sessions that a sessionizer has written since the last run, and store results and alerts."""
    def store(batch: DataFrame, batch_id: int) -> None:
        results, alerts = (batch_path(os.path.join(root, name), batch_id) for name in ("results", "alerts"))
        _scored(batch).write.mode("overwrite").parquet(results)
        threshold_alerts(spark.read.schema(schemas.RESULT).parquet(results)).write.mode("overwrite").parquet(alerts)

    features = spark.readStream.schema(schemas.SESSION_FEATURE).parquet(features_dir)
    return (features.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
            .trigger(availableNow=True).queryName(query_name("scoring")).start())


def end_to_end_stream_job(spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> DataFrame:
    """The whole flow from raw topic messages to raw, session, window, result and alert tables.

    Raw messages are decoded into envelopes by one stream that writes them as
    closed files; the sessionizer and both aggregators stream those files, and
    scoring streams the session features, so a later run scores only new sessions.
    Sessions and windows still open when the finite input ends are added from the
    streams' state, and scored without being stored.  Returns rows per output table.
    """
    apply_job_conf(spark)
    root = work_dir or new_work_dir(spark, "end-to-end")
    cp = os.path.join(root, "checkpoints")
    messages = stream_table(spark, data_dir, "messages").filter(
        F.col("topic") == decode.RAW_TOPIC)
    envelopes_dir, rejects_dir = os.path.join(root, "frames"), os.path.join(root, "rejected_messages")

    def store_decoded(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = decode.decode_envelopes(batch)
        for rows, folder in ((accepted.drop("partition", "offset"), envelopes_dir),
                             (rejected.select("topic", "partition", "offset", "reason"), rejects_dir)):
            rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))

    decoded = (messages.writeStream.option("checkpointLocation", os.path.join(cp, "decode"))
               .foreachBatch(store_decoded)
               .trigger(availableNow=True).queryName(query_name("decode")).start())
    run_to_completion(decoded)
    frames_stream = spark.readStream.schema(schemas.ENVELOPE).parquet(envelopes_dir)
    store = TopicStore(root=os.path.join(root, "topics"))
    sessions = jobs.start_sessionizer(frames_stream, os.path.join(root, "sessions"),
                                      os.path.join(cp, "sessions"), store=store)
    env = jobs.start_window_aggregator(frames_stream, os.path.join(root, "env"),
                                       os.path.join(cp, "env"), ENV_SENSORS, "env-features",
                                       store=store)
    power = jobs.start_window_aggregator(frames_stream, os.path.join(root, "power"),
                                         os.path.join(cp, "power"), POWER_SENSORS,
                                         "power-features", store=store)
    run_to_completion(*sessions.queries.values(), *env.queries.values(),
                      *power.queries.values())
    emitted = sessions.outputs["session_features"]
    if path_exists(spark, emitted):
        run_to_completion(_start_scoring(spark, emitted, root, os.path.join(cp, "scoring")))
    still_open = jobs.open_sessions(spark, sessions.checkpoints["sessions"])
    open_results = _scored(still_open)
    env_windows, power_windows = (
        jobs.read_batches(spark, run.outputs["windows"], schemas.WINDOW_FEATURE)
        .unionByName(jobs.open_windows(spark, run.checkpoints["windows"])) for run in (env, power))
    outputs = {
        "raw_archive": jobs.read_batches(spark, sessions.outputs["raw_archive"], schemas.RAW_ROW),
        "session_features": jobs.read_batches(spark, emitted, schemas.SESSION_FEATURE).unionByName(still_open),
        "env_windows": env_windows,
        "power_windows": power_windows,
        "result_rows": jobs.read_batches(spark, os.path.join(root, "results"), schemas.RESULT).unionByName(open_results),
        "alert_rows": jobs.read_batches(spark, os.path.join(root, "alerts"), schemas.ALERT).unionByName(
            threshold_alerts(open_results)),
        "rejected_messages": jobs.read_batches(spark, rejects_dir, REJECTED),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
