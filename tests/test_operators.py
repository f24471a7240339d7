"""Hand-worked cases for the operators, on small rows built here."""

from __future__ import annotations

import base64
import os
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.functions.envelope_codec import encode_envelope
from telemetra.functions.payload import byte_stats, reading_value
from telemetra.functions.text import base64_text, human_size, utf8_prefix
from telemetra.operators import decode
from telemetra.operators.dedup import latest_by_key
from telemetra.operators.frames import frame_stats, sensor_allowlist
from telemetra.operators.history import clamp_limit
from telemetra.operators.routing import route_by_profile
from telemetra.operators.scoring import argmax_label, threshold_alerts, score_requests
from telemetra.operators.windows import finish_windows, window_means


def frames_df(spark, rows):
    """Frames of one key from (event time, bytes) pairs; the ingest clock is the event time."""
    data = [(f"e{i}", "v1", "RawFrame", "d1", "GRF", "s1", t, t, bytes(b))
            for i, (t, b) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.ENVELOPE)


def test_byte_stats_match_the_example(spark):
    df = spark.createDataFrame([(bytes([255, 128]),), (b"",), (bytes([0, 0, 3]),)], "payload binary")
    got = [tuple(r) for r in df.select(byte_stats(F.col("payload")).alias("s"))
           .select("s.*").collect()]
    assert got == [(2, 383, 81409, 255, 2), (0, 0, 0, 0, 0), (3, 3, 9, 3, 1)]


def test_byte_stats_of_the_demo_payload(spark):
    df = spark.createDataFrame([(b"edge-demo-payload",)], "payload binary")
    s = df.select(byte_stats(F.col("payload")).alias("s")).select("s.*").collect()[0]
    assert (s.samples, s.sample_sum, s.sample_sq_sum, s.peak, s.nonzero) == (17, 1662, 169452,
                                                                              121, 17)


@pytest.mark.parametrize("payload,expected", [
    (b"21.5", 21.5), (b"\t 21.5\r\n", 21.5), (b'"21.5"', 21.5),
    (b'{"v":1,"value":2}', 2.0), (b'{"value":"x","reading":"3.5"}', 3.5),
    (b'{"value":true,"sensor_value":4}', 4.0), (b"[7,8]", 7.0),
    (b"", None), (b"abc", None), (b"inf", None), (b"[]", None), (b'["x",8]', None),
    (b'{"value":[1]}', None), (b"{broken", None), (bytes([0xFF, 0x61]), None),
])
def test_reading_extraction(spark, payload, expected):
    df = spark.createDataFrame([(payload,)], "payload binary")
    got = df.select(reading_value(F.col("payload")).alias("v")).collect()[0].v
    assert got == expected


def test_reading_accepts_nan_and_infinity(spark):
    df = spark.createDataFrame([(b"NaN",), (b"-Infinity",)], "payload binary")
    got = [r.v for r in df.select(reading_value(F.col("payload")).alias("v")).collect()]
    assert math.isnan(got[0]) and got[1] == float("-inf")


def test_window_finisher_cases(spark):
    df = spark.createDataFrame(
        [("device1", "env", 1000, 60000, 5, 100.0), ("device1", "env", 1000, 60000, 0, 0.0)],
        "device_id string, sensor_type string, window_start_ms bigint, window_size_ms bigint, "
        "count bigint, value_sum double")
    out = [(r["count"], r.mean_value, r.feature_schema_version)
           for r in finish_windows(df).collect()]
    assert out == [(5, 20.0, "v1"), (0, 0.0, "v1")]


def test_window_means_both_sizes(spark):
    readings = spark.createDataFrame(
        [("e1", "d", "TEMP", 1000, 1.0), ("e2", "d", "TEMP", 50000, 3.0),
         ("e3", "d", "TEMP", 70000, 5.0)], schemas.READING)
    got = sorted((r.window_size_ms, r.window_start_ms, r["count"], r.mean_value)
                 for r in window_means(readings).collect())
    assert got == [(60000, 0, 2, 2.0), (60000, 60000, 1, 5.0), (300000, 0, 3, 3.0)]


@pytest.mark.parametrize("vector,score,label,alerts", [
    ([], 0.0, "Unknown", False),
    ([0.0, 0.25], 0.15625, "Normal", False),
    ([0.0, 0.5], 0.625, "Anomaly", False),
    ([0.0, 0.578125], 0.8355712890625, "Anomaly", True),
    ([0.0, 0.625], 0.9765625, "Critical", True),
    ([0, 0, 0, 0, 0, 1, 0, 0], 1.0, "Critical", True),
])
def test_variance_scores(spark, vector, score, label, alerts):
    req = spark.createDataFrame([("d", "s", "GRF", 1, 2, "v1", [float(x) for x in vector])],
                                schemas.REQUEST)
    results = score_requests(req)
    r = results.collect()[0]
    assert r.score == pytest.approx(score) and r.label == label
    assert r.model_version == "fallback-v1" and r.event_id.startswith("inf-")
    assert (threshold_alerts(results).count() == 1) == alerts


def test_threshold_is_inclusive(spark):
    req = spark.createDataFrame([("d", "s", "GRF", 1, 2, "v1", [0.0, 0.5])], schemas.REQUEST)
    alerts = threshold_alerts(score_requests(req), threshold=0.625).collect()
    assert len(alerts) == 1 and alerts[0].event_id.startswith("alt-inf-")


def test_argmax_label(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.0, 0.0, 0.0, 1.0],)], "s array<double>")
    assert [r.l for r in df.select(argmax_label(F.col("s")).alias("l")).collect()] == ["Normal",
                                                                                      "3"]


def test_human_sizes(spark):
    df = spark.createDataFrame([(0,), (1023,), (1280,), (1048575,), (-5,)], "b bigint")
    got = [r.s for r in df.select(human_size(F.col("b")).alias("s")).collect()]
    assert got == ["0 B", "1023 B", "1.3 KB", "1024.0 KB", "0 B"]


def test_base64_has_no_line_breaks(spark):
    df = spark.createDataFrame([(bytes(range(60)),)], "p binary")
    text = df.select(base64_text(F.col("p")).alias("t")).collect()[0].t
    assert len(text) == 80 and "\n" not in text
    assert base64.b64decode(text) == bytes(range(60))


def test_utf8_prefix_drops_a_cut_character(spark):
    df = spark.createDataFrame([("a" * 199 + "é",), ("abc",)], "s string")
    got = [r.p for r in df.select(utf8_prefix(F.col("s"), 200).alias("p")).collect()]
    assert got == ["a" * 199, "abc"]


def test_limit_clamping():
    assert [clamp_limit(x, 1, 200, 50) for x in ("0", "999", "abc", "7")] == [1, 200, 50, 7]


def test_allowlist_compares_upper_case_only(spark):
    data = [(f"e{i}", "v1", "RawFrame", "d", s, "s", 1, 1, b"") for i, s in
            enumerate(["grf", "GRF", " GRF", "PLANTAR"])]
    df = spark.createDataFrame(data, schemas.ENVELOPE)
    kept = sorted(r.sensor_type for r in sensor_allowlist(df, "grf, pressure").collect())
    assert kept == ["GRF", "grf"]
    assert sensor_allowlist(df, "").count() == 4


def message_rows(spark, values, topic="rawframes", content_type=None):
    # Made-up topic records for the decoder tests.
    data = [(topic, 0, i, None, None, content_type, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, schemas.MESSAGE)


def test_envelope_decoding_protobuf_json_and_rejects(spark):
    proto = encode_envelope(event_id="a", schema_version="v1", event_type="RawFrame",
                            device_id="d", sensor_type="GRF", session_id="s",
                            sensor_timestamp_ms=5, ingest_timestamp_ms=6, payload=b"\x01\x02")
    good_json = (b'{"event_id":"b","schema_version":"v1","event_type":"RawFrame",'
                 b'"device_id":"d","sensor_type":"GRF","session_id":"s",'
                 b'"sensor_timestamp_ms":1,"ingest_timestamp_ms":2,"payload_b64":"AQI="}')
    missing = good_json.replace(b'"session_id":"s",', b"")
    bad_b64 = good_json.replace(b"AQI=", b"!!!")
    msgs = message_rows(spark, [proto, b"", good_json, missing, bad_b64, None, b"{broken"])
    accepted, rejected = decode.decode_envelopes(msgs)
    acc = {r.offset: r for r in accepted.collect()}
    assert sorted(acc) == [0, 1, 2]
    assert acc[0].event_id == "a" and bytes(acc[0].payload) == b"\x01\x02"
    assert acc[1].event_id == "" and acc[1].sensor_timestamp_ms == 0
    assert acc[2].event_id == "b" and bytes(acc[2].payload) == b"\x01\x02"
    assert accepted.count() + rejected.count() == msgs.count()
    assert all(r.reason for r in rejected.collect())


def test_text_event_ids(spark):
    values = [b'{"event_id":" a "}', b'{"event_id":7}', b"{}"]
    rows, _ = decode.ingest_raw_rows(message_rows(spark, values, content_type="application/json"))
    got = {r.offset: r.event_id for r in rows.collect()}
    assert got[0] == "a"
    assert got[1] == hashlib.sha256(values[1]).hexdigest()
    assert got[2] == hashlib.sha256(values[2]).hexdigest()


def test_bridge_keys(spark):
    values = [b'{"event_id":"a","x":1}', b'{"event_id": "a"}', b'{"event_id":"open']
    got = {r.offset: r.msg_key for r in decode.bridge_keys(message_rows(spark, values)).collect()}
    assert got == {0: "a", 1: None, 2: None}


def test_routing_keeps_the_device_domain(spark):
    frames = spark.createDataFrame(
        [("e1", "v1", "RawFrame", "d1", "TEMP", "s", 1, 1, b""),
         ("e2", "v1", "RawFrame", "d2", "GRF", "s", 1, 1, b"")], schemas.ENVELOPE)
    profiles = spark.createDataFrame([("d1", "health", ["GRF"], None)], schemas.PROFILES)
    out = route_by_profile(frames, profiles).collect()
    assert [(r.event_id, r.agent_type) for r in out] == [("e1", "health")]


def test_latest_by_key_is_idempotent(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("k", 2, "c"), ("j", 1, None)],
                               "k string, t int, v string")
    once = latest_by_key(df, ["k"], ["t", "v"])
    twice = latest_by_key(once, ["k"], ["t", "v"])
    assert sorted(map(tuple, once.collect())) == [("j", 1, None), ("k", 2, "c")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_frame_stats_mean(spark):
    out = frame_stats(frames_df(spark, [(1, [255, 128])])).collect()[0]
    assert out.mean == 191.5


def test_scoring_backfill_reruns_add_nothing(spark, data_root, tmp_path):
    from telemetra.plans.tables import score_stored_sessions_job
    data_dir = os.path.join(data_root, "sf0.001")
    results, alerts = str(tmp_path / "results"), str(tmp_path / "alerts")
    first = score_stored_sessions_job(spark, data_dir, results, alerts).count()
    score_stored_sessions_job(spark, data_dir, results, alerts)
    assert spark.read.parquet(results).count() == first
    stored_alerts = spark.read.parquet(alerts)
    assert stored_alerts.count() == stored_alerts.select("event_id", "start_ts_ms").distinct().count()


def test_trailing_text_after_json_is_not_json(spark):
    df = spark.createDataFrame([(b'{"value":3} junk',), (b'[7] x',), (b'{"value":3}  ',)],
                               "payload binary")
    got = [r.v for r in df.select(reading_value(F.col("payload")).alias("v")).collect()]
    assert got == [None, None, 3.0]


def test_repeated_json_keys_take_the_last_value(spark):
    from telemetra.runtime import apply_job_conf
    apply_job_conf(spark)
    df = spark.createDataFrame([(b'{"value":1,"value":2}',)], "payload binary")
    assert df.select(reading_value(F.col("payload")).alias("v")).collect()[0].v == 2.0


@pytest.mark.parametrize("table,rule", [
    ("raw_archive", "compact_raw_archive"), ("result_rows", "compact_result_rows"),
    ("alert_rows", "compact_alert_rows"), ("session_rows", "compact_session_rows"),
    ("env_windows", "compact_window_rows"), ("power_windows", "compact_window_rows"),
])
def test_compaction_is_idempotent(spark, data_root, table, rule):
    from telemetra.operators import tables
    from telemetra.sources.tables import read_table

    from .reference import rows_of_spark
    once = getattr(tables, rule)(read_table(spark, os.path.join(data_root, "odd"), table))
    twice = getattr(tables, rule)(once.select(*read_table(spark, os.path.join(
        data_root, "odd"), table).columns))
    assert rows_of_spark(twice.select(*once.columns)) == rows_of_spark(once)
