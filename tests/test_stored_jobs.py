"""Jobs that write tables, and reports over file sizes, against plain readings of the same tables."""

from __future__ import annotations

import glob
import json
import os
from datetime import datetime

import pytest

from telemetra import schemas
from telemetra.operators import decode
from telemetra.operators.tables import table_defaults
from telemetra.plans import streams, tables
from telemetra.runtime import checkpoint_root
from telemetra.sources.tables import read_table

from .reference import duck
from .test_records import brute

SESSION = [(c, "string", ()) for c in ("device_id", "session_id", "sensor_type")] + [
    (c, "number", ()) for c in schemas.SESSION_FEATURE.names[3:-1]] + [
    ("feature_schema_version", "string", ("schemaVersion", "schema_version"))]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_dashboard_metrics(spark, data_dir):
    got = tables.dashboard_metrics_report(spark, data_dir).first().asDict()
    con = duck(data_dir)
    assert got["total_events"] == con.execute("SELECT count(DISTINCT event_id) FROM raw_archive").fetchone()[0]
    assert got["active_devices"] == tables.active_devices_report(spark, data_dir).first()[0]
    assert got["alerts_24h"] == tables.recent_alerts_report(spark, data_dir).first()[0]
    sizes = [os.path.getsize(os.path.join(data_dir, f"{t}.parquet")) for t in ("raw_archive", "devices", "alert_rows")]
    assert got["storage_bytes"] == sum(sizes)


def test_storage_bytes(spark, data_dir):
    total = sum(os.path.getsize(os.path.join(data_dir, f"{t}.parquet")) for t in tables.TELEMETRY_TABLES)
    assert tables.storage_bytes_report(spark, data_dir).first().bytes == total


def test_merged_feature_streams(spark, data_dir):
    topics = ("features-session", "features-health", "features-base")
    times = {(m.topic, m.partition, m.offset): m.msg_ts for m in read_table(spark, data_dir, "messages").collect()}
    newest = {}
    for place, row in sorted(brute(data_dir, topics, SESSION).items(), key=lambda item: (times[item[0]], item[0])):
        newest[row[:4]] = row
    got = streams.merge_feature_streams_job(spark, data_dir)
    assert {tuple(r)[1:15] for r in got.collect()} == set(newest.values())
    assert got.count() == got.select("event_id").distinct().count() == len(newest)


def test_every_message_is_loaded_or_rejected(spark, data_dir):
    counts = {r.table_name: r["rows"] for r in streams.table_loader_job(spark, data_dir).collect()}
    messages = read_table(spark, data_dir, "messages")
    loaded = [decode.RAW_TOPIC, decode.PROCESSED_TOPIC, "features-session", "features-health", "features-base",
              "features-env", "features-power", "inference-results", "inference-alerts"]
    without_value = messages.where(f"topic = '{decode.RAW_TOPIC}' AND value IS NULL").count()
    assert sum(counts.values()) == messages.where(messages.topic.isin(loaded)).count() - without_value
    processed, _ = decode.decode_processed_records(messages)
    raw, _ = decode.ingest_raw_rows(messages)
    assert processed.count() > 0 and counts["raw_archive"] == raw.count() + processed.count()


def test_default_ids(spark):
    rows = spark.createDataFrame([(None, "d", "s", "GRF", "m", "Normal", 0.9, 1, 2), ("own", "d", "s", "GRF", "m", "x", 0.1, 1, 2)],
                                 schemas.RESULT)
    now = datetime(2026, 11, 3)
    result, own = table_defaults(rows, "result_rows").orderBy("score", ascending=False).collect()
    assert result.event_id.startswith("inf-") and own.event_id == "own"
    alert = table_defaults(rows.selectExpr("*", "0.8D AS threshold"), "alert_rows").orderBy("score", ascending=False).first()
    assert alert.event_id == f"alt-{result.event_id}" and alert.created_at > now


@pytest.mark.parametrize("payload,accepted", [("AAA=", True), ("AAA=\n", False), ("AAAA\n", False), ("AA A", False)])
def test_base64_has_no_line_feed(spark, payload, accepted):
    """Made-up envelopes with a payload that is, or is not, padded base64 without white space."""
    doc = {c: "x" for c in schemas.ENVELOPE_TEXT_FIELDS} | {c: 1 for c in schemas.ENVELOPE_CLOCK_FIELDS}
    value = json.dumps(doc | {"payload_b64": payload}).encode()
    message = spark.createDataFrame([("rawframes", 0, 0, datetime(2026, 11, 3), None, None, value)], schemas.MESSAGE)
    rows, rejected = decode.decode_envelopes(message)
    assert (rows.count(), rejected.count()) == (int(accepted), int(not accepted))


def test_rejected_edits_are_kept(spark, data_dir):
    tables.device_upsert_job(spark, data_dir)
    root = checkpoint_root(spark).removeprefix("file:")
    newest = max(glob.glob(f"{root}/device-upsert-*/rejected_edits"), key=os.path.getmtime)
    rejected = spark.read.parquet(newest)
    blank = [e for e in read_table(spark, data_dir, "device_edits").collect()
             if not (e.id or "").strip() or not (e.location or "").strip()]
    assert blank and rejected.count() == len(blank)
    assert {r.reason for r in rejected.collect()} == {"ID and Location are required"}
