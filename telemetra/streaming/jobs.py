"""Structured Streaming jobs: sessionizer, window aggregators and the dedup stream.

Each job reads decoded frames as a stream, watermarks on event time, and
writes through checkpointed sinks so a restart resumes from committed
progress.  Micro-batch outputs go to per-batch folders that a replay rewrites,
which keeps file sinks exactly-once even though ``foreachBatch`` itself is
at-least-once.

Append mode holds a session or window open until the watermark passes it.
For finite inputs (backfills run with ``availableNow``) the runners can add
what is still open at the end, read from the query's own stored state: exactly
the frames that no emitted session or window holds.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from telemetra.sources.tables import read_if_written
from telemetra.functions.core import event_time_ms
from telemetra import schemas
from telemetra.operators.frames import extract_readings, raw_archive_rows, raw_frames, \
    sensor_allowlist, sensor_in
from telemetra.operators.sessions import FEATURE_COLUMNS, SESSION_KEY, finish_sessions, \
    join_sessions, session_inputs, stream_sessions
from telemetra.operators.windows import WINDOW_COLUMNS, WINDOW_SIZES_MS, finish_windows, \
    stream_window_means
from telemetra.sources.topics import TopicStore, as_records
from telemetra.streaming.common import batch_path, query_name, stored_state
from telemetra.streaming.first_copies import first_copies_for_good
from telemetra.streaming.totals import batch_totals, read_totals


@dataclass
class JobRun:
    """Queries of one job run and where their outputs live."""

    queries: dict[str, StreamingQuery]
    outputs: dict[str, str]
    checkpoints: dict[str, str] = field(default_factory=dict)
    totals: str | None = None

    def report(self, spark: SparkSession) -> DataFrame:
        """Batches, input rows, rows dropped as late and the last watermark of each query, over all runs so far.

        Call it when the queries have stopped.  Late rows of one key and instant count as one.
        """
        for query in self.queries.values():
            batch_totals(spark).wait(query.name)
        return read_totals(spark, self.totals)


def _followed(stream: DataFrame, label: str, totals: str) -> str:
    """A name for a new query, whose batches are added up in the folder ``totals``."""
    name = query_name(label)
    batch_totals(stream.sparkSession).follow(name, label, totals)
    return name


def _publish(batch: DataFrame, batch_id: int, out_dir: str, store: TopicStore | None,
             topic: str | None, key) -> None:
    path = batch_path(out_dir, batch_id)
    batch.write.mode("overwrite").parquet(path)
    if store is not None and topic:
        # Published from the written rows, so that the stateful aggregate runs once.
        written = batch.sparkSession.read.schema(batch.schema).parquet(path)
        records = as_records(written, topic, key=key)
        if store.bootstrap:
            records.select("key", "value").write.format("kafka") \
                .option("kafka.bootstrap.servers", store.bootstrap).option("topic", topic).save()
        else:
            records.write.mode("overwrite").parquet(batch_path(store.path(topic), batch_id))


def session_key_text():
    return F.concat_ws(":", "device_id", "session_id", "sensor_type")


def start_sessionizer(frames: DataFrame, out_root: str, checkpoint_root: str,
                      gap_ms: int = 5000, lag_ms: int = 5000, allow: str | None = None,
                      source_tag: str = "stream", store: TopicStore | None = None,
                      trigger: dict | None = None, partition_by_date: bool = False) -> JobRun:
    """Stream frames into session features; archive every raw frame on the side.

    Every ``RawFrame`` is archived before the sensor allow-list applies, optionally
    in folders by event date.  Session features are published as JSON keyed
    ``device:session:sensor``.
    """
    trigger = trigger or {"availableNow": True}
    raw = raw_frames(frames)
    archive_dir, totals = os.path.join(out_root, "raw_archive"), os.path.join(out_root, "totals")
    archived = raw_archive_rows(raw, source_tag)
    writer = archived.writeStream.format("parquet")
    if partition_by_date:
        # Date of the event time: tiering and time-bounded reads then prune whole folders.
        archived = archived.withColumn("event_date", F.to_date(F.timestamp_millis(
            event_time_ms())))
        writer = archived.writeStream.format("parquet").partitionBy("event_date")
    archive = (writer.option("path", archive_dir)
               .option("checkpointLocation", os.path.join(checkpoint_root, "archive"))
               .outputMode("append").trigger(**trigger)
               .queryName(_followed(frames, "archive", totals)).start())
    inputs = session_inputs(sensor_allowlist(raw, allow)).withWatermark(
        "event_ts", f"{int(lag_ms)} milliseconds")
    features = finish_sessions(stream_sessions(inputs, gap_ms)).select(*FEATURE_COLUMNS)
    features_dir = os.path.join(out_root, "session_features")
    checkpoint = os.path.join(checkpoint_root, "sessions")
    sessions = (features.writeStream.outputMode("append")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(lambda b, i: _publish(b, i, features_dir, store,
                                                    "features-session", session_key_text()))
                .trigger(**trigger).queryName(_followed(frames, "sessions", totals)).start())
    return JobRun({"archive": archive, "sessions": sessions},
                  {"raw_archive": archive_dir, "session_features": features_dir},
                  {"sessions": checkpoint}, totals)


def open_sessions(spark: SparkSession, checkpoint: str, gap_ms: int = 5000) -> DataFrame:
    """Sessions that a stopped sessionizer still holds open, from its stored state.

    The state has sums of sessions, and of instants that the watermark has not passed.
    """
    sums = ["start_ts_ms", "end_ts_ms", "count", "n", "s", "q", "c", "peak",
            "first_mean", "first_order", "last_mean", "last_order"]
    layouts = [[*SESSION_KEY, "session", *sums], sums]
    parts = []
    for operator, names in enumerate(layouts):
        state = stored_state(spark, checkpoint, operator)
        if state is None:
            return spark.createDataFrame([], schemas.SESSION_FEATURE)
        # The values come in the order the aggregate lists them, several under one name: rename by place.
        fields = state.schema["value"].dataType.fields
        named = StructType([StructField(n, f.dataType) for n, f in zip(names, fields, strict=True)])
        values = state.select("key", F.col("value").cast(named).alias("value"))
        parts.append(values.select(*[f"key.{c}" for c in SESSION_KEY],
                                   *[f"value.{c}" for c in sums if not c.endswith("order")]))
    return finish_sessions(join_sessions(parts[0].unionByName(parts[1]), gap_ms)).select(*FEATURE_COLUMNS)


def domain_readings(frames: DataFrame, sensors: Sequence[str] | None) -> DataFrame:
    """Readings of raw frames of the given sensors (exact names), with an event timestamp."""
    readings = extract_readings(sensor_in(raw_frames(frames), sensors))
    return readings.withColumn("event_ts", F.timestamp_millis("timestamp_ms"))


def window_key_text():
    return F.concat_ws(":", "device_id", "sensor_type", F.col("window_start_ms").cast("string"))


def start_window_aggregator(frames: DataFrame, out_root: str, checkpoint_root: str,
                            sensors: Sequence[str] | None, topic: str, lag_ms: int = 5000,
                            store: TopicStore | None = None, trigger: dict | None = None,
                            sizes_ms: Sequence[int] = WINDOW_SIZES_MS) -> JobRun:
    """Stream readings into 1 and 5 minute window means, each emitted once when it closes."""
    trigger = trigger or {"availableNow": True}
    readings = domain_readings(frames, sensors).withWatermark(
        "event_ts", f"{int(lag_ms)} milliseconds")
    windows = stream_window_means(readings, sizes_ms).select(*WINDOW_COLUMNS)
    out_dir, totals = os.path.join(out_root, "windows"), os.path.join(out_root, "totals")
    checkpoint = os.path.join(checkpoint_root, "windows")
    query = (windows.writeStream.outputMode("append")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda b, i: _publish(b, i, out_dir, store, topic, window_key_text()))
             .trigger(**trigger).queryName(_followed(frames, "windows", totals)).start())
    return JobRun({"windows": query}, {"windows": out_dir}, {"windows": checkpoint}, totals)


def open_windows(spark: SparkSession, checkpoint: str,
                 sizes_ms: Sequence[int] = WINDOW_SIZES_MS) -> DataFrame:
    """Windows that a stopped aggregator still holds open, from its stored state."""
    out = spark.createDataFrame([], schemas.WINDOW_FEATURE).select(*WINDOW_COLUMNS)
    for operator in range(len(sizes_ms)):
        state = stored_state(spark, checkpoint, operator)
        if state is None:
            continue
        start, end = (F.unix_millis(F.col(f"key.window.{side}")) for side in ("start", "end"))
        out = out.unionByName(finish_windows(state.select(
            "key.device_id", "key.sensor_type", start.alias("window_start_ms"),
            (end - start).alias("window_size_ms"), "value.count", F.col("value.sum").alias("value_sum"))))
    return out


def start_dedup(frames: DataFrame, out_root: str, checkpoint_root: str, lag_ms: int = 5000,
                trigger: dict | None = None) -> JobRun:
    """Remove redelivered events, keeping the copy of each event id that was ingested first.

    Copies of a frame with a sensor clock share their event time.  The earliest copy is held until the watermark passes
    that time; a repeat that comes after it is late.  Without a clock the event time is the arrival,
    which differs between copies; the ids of those frames are kept for good.
    Opt-in before windows and sessions: the aggregates themselves count repeats.
    """
    trigger = trigger or {"availableNow": True}
    cols = frames.columns
    has_clock = F.coalesce(F.col("sensor_timestamp_ms") > 0, F.lit(False))
    clocked = (frames.filter(has_clock)
               .withColumn("event_ts", F.timestamp_millis("sensor_timestamp_ms"))
               .withWatermark("event_ts", f"{int(lag_ms)} milliseconds")
               .groupBy("event_id", F.window("event_ts", "1 millisecond"))
               .agg(F.min_by(F.struct(*cols), "ingest_timestamp_ms").alias("frame")).select("frame.*"))
    deduped = clocked.unionByName(first_copies_for_good(frames.filter(~has_clock)))
    out_dir, totals = os.path.join(out_root, "frames"), os.path.join(out_root, "totals")
    checkpoint = os.path.join(checkpoint_root, "dedup")
    query = (deduped.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(**trigger)
             .queryName(_followed(frames, "dedup", totals)).start())
    return JobRun({"dedup": query}, {"frames": out_dir}, {"dedup": checkpoint}, totals)


def held_frames(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Frames that a stopped deduplication still holds until the watermark passes them."""
    state = stored_state(spark, checkpoint)
    if state is None:
        return spark.createDataFrame([], schemas.ENVELOPE)
    copy = state.schema["value"].dataType.names[0]
    return state.select(F.col("value").getField(copy).alias("frame")).select("frame.*")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder of per-batch outputs (empty when nothing was written)."""
    return read_if_written(spark, path, schema).select(*[f.name for f in schema.fields])
