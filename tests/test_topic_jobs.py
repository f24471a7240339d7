"""Jobs between topics against a plain reading of the same messages: rows, published records and their keys."""

from __future__ import annotations

import json
import os
import statistics
from collections import Counter

import pytest

from telemetra.plans import sessions, streams
from telemetra.sensors import ENV_SENSORS, HEALTH_SENSORS, POWER_SENSORS

from .reference import rows_of_spark
from .test_records import brute
from .test_stored_jobs import SESSION

FEATURES = ("duration_ms", "peak_payload_bytes", "mean_payload_bytes", "std_payload_bytes", "impulse_payload_bytes",
            "count", "contact_ratio", "loading_rate")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def published(spark, work_dir, topic):
    return spark.read.parquet(os.path.join(work_dir, "topics", topic)).collect()


def key_of(row):
    return ":".join((row["device_id"], row["session_id"], row["sensor_type"]))


@pytest.mark.parametrize("run,topic,sensors", [
    (streams.run_feature_base, "features-base", None), (streams.run_feature_health, "features-health", HEALTH_SENSORS),
    (streams.run_feature_power, "features-power", POWER_SENSORS), (streams.run_feature_env, "features-env", ENV_SENSORS)])
def test_routed_features(spark, data_dir, tmp_path, run, topic, sensors):
    got = run(spark, data_dir, work_dir=str(tmp_path))
    want = Counter(row for row in brute(data_dir, ("features-session",), SESSION).values()
                   if sensors is None or row[2] in sensors)
    assert Counter(map(tuple, got.collect())) == want
    records = published(spark, str(tmp_path), topic)
    assert Counter(r.key for r in records) == Counter(key_of(json.loads(r.value)) for r in records)
    assert len(records) == sum(want.values())


def variance_score(vector):
    score = min(1.0, 10 * statistics.pvariance(vector))
    return score, "Critical" if score > 0.9 else "Anomaly" if score > 0.6 else "Normal"


def test_scoring_requests(spark, data_dir, tmp_path):
    got = streams.run_inference_trigger(spark, data_dir, work_dir=str(tmp_path)).collect()
    names = [f[0] for f in SESSION]
    records = [dict(zip(names, row)) for row in brute(data_dir, ("features-health",), SESSION).values()]
    assert Counter((key_of(r), r.start_ts_ms, tuple(r.features)) for r in got) == Counter(
        (key_of(r), r["start_ts_ms"], tuple(float(r[c]) for c in FEATURES)) for r in records)
    assert {r.key for r in published(spark, str(tmp_path), "inference-requests")} == set(map(key_of, records))


def test_scored_requests(spark, data_dir, tmp_path):
    from telemetra.operators.decode import decode_requests
    from telemetra.sources.tables import read_table

    got = streams.run_inference_service(spark, data_dir, work_dir=str(tmp_path)).collect()
    requests = [r for r in decode_requests(read_table(spark, data_dir, "messages"))[0].collect()
                if r.sensor_type.upper() in HEALTH_SENSORS]
    want = Counter((key_of(r), r.start_ts_ms, *variance_score(r.features)[1:]) for r in requests if r.features)
    assert want and Counter((key_of(r), r.start_ts_ms, r.label) for r in got if r.label != "Unknown") == want
    alerts = [json.loads(r.value) for r in published(spark, str(tmp_path), "inference-alerts")]
    assert Counter(a["event_id"] for a in alerts) == Counter(f"alt-{r.event_id}" for r in got if r.score >= 0.8)


def test_alerts_from_frames(spark, data_dir):
    got = streams.health_alerts_from_frames_report(spark, data_dir)
    want = Counter()
    for r in sessions.session_features_report(spark, data_dir).collect():
        score, label = variance_score([float(r[c]) for c in FEATURES])
        if r.sensor_type.upper() in HEALTH_SENSORS and score >= 0.8:
            want[key_of(r), r.start_ts_ms, label, 0.8] += 1
    assert want and Counter((key_of(r), r.start_ts_ms, r.label, r.threshold) for r in got.collect()) == want


def test_a_later_run_scores_only_new_sessions(spark, data_root, tmp_path):
    data_dir, work = os.path.join(data_root, "sf0.001"), str(tmp_path)
    first = rows_of_spark(streams.end_to_end_stream_job(spark, data_dir, work_dir=work))
    scored = sorted(os.listdir(os.path.join(work, "results")))
    assert rows_of_spark(streams.end_to_end_stream_job(spark, data_dir, work_dir=work)) == first
    assert sorted(os.listdir(os.path.join(work, "results"))) == scored
