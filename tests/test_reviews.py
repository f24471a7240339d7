"""Reviews of stored tables against plain readings of the same rows, and hand-worked cases."""

from __future__ import annotations

import base64
import json
import math
import os
import random
import statistics
from datetime import datetime, timezone

import pytest

from telemetra import schemas
from telemetra.operators.outages import device_outages
from telemetra.operators.session_review import model_agreement, pipeline_gaps, session_outliers
from telemetra.operators.site_energy import site_energy_daily
from telemetra.operators.window_anomalies import window_anomalies
from telemetra.plans.sessions import session_features_report
from telemetra.sources.tables import read_table

NOON = datetime(2026, 11, 3, 12, tzinfo=timezone.utc)
DAY = 86_400_000


def assert_close(got, want):
    """Rows with the same keys and values, apart from rounding in the last digits."""
    got, want = sorted(map(tuple, got), key=repr), sorted(map(tuple, want), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) else x == y
                   for x, y in zip(a, b, strict=True)), (a, b)


def test_window_anomalies_over_weeks(spark):
    """Made-up series over five weeks, with a huge value that later baselines must not feel."""
    pick = random.Random(6)
    values = {pick.randrange(0, 5 * 7 * DAY, 3_600_000): pick.gauss(20, 2) for _ in range(400)}
    values |= {3_600_000: 1e12, 7 * DAY: 5.0, 14 * DAY: float("nan"), 21 * DAY: float("inf")}
    rows = [("env", "d", "TEMP", 60_000, t, NOON, 1, v) for t, v in values.items()]
    rows += [("env", "d", "TEMP", 60_000, 7 * DAY, NOON, 2, 6.0), ("power", "d", "TEMP", 60_000, 7 * DAY, NOON, 2, 6.0)]
    windows = spark.createDataFrame(rows, "domain string, device_id string, sensor_type string, window_size_ms bigint, "
                                          "window_start_ms bigint, inserted_at timestamp, count bigint, mean_value double")
    values[7 * DAY] = 6.0
    finite = {t: v for t, v in values.items() if math.isfinite(v)}
    want = []
    for t, v in finite.items():
        base = [w for s, w in finite.items() if t - 7 * DAY <= s < t]
        if len(base) >= 5:
            m = statistics.fmean(base)
            deviation = (v - m) / max(statistics.pstdev(base), abs(m) / 100)
            want.append(("env", "d", "TEMP", t, 60_000, v, len(base), m, deviation, abs(deviation) > 3))
    assert_close(window_anomalies(windows).collect(), want)


def test_outages(spark):
    """Made-up frames of devices that fall silent, with and without notice."""
    end = 20 * DAY
    events = [("a", "RawFrame", 1 * DAY), ("a", "RawFrame", 2 * DAY), ("a", "RawFrame", 3 * DAY + 1),
              ("a", "DeviceDisconnected", 2 * DAY), ("a", "DeviceDisconnected", 9 * DAY),
              ("b", "RawFrame", 5 * DAY), ("b", "DeviceDisconnected", 5 * DAY - 1), ("b", "RawFrame", 19 * DAY),
              ("b", "RawFrame", end), ("c", "DeviceDisconnected", 3 * DAY), ("d", "rawframe", 3 * DAY),
              ("e", "RawFrame", 5), ("e", "DeviceDisconnected", 6 * DAY), ("e", "RawFrame", 6 * DAY),
              ("e", "RawFrame", 6 * DAY), ("e", "RawFrame", 19 * DAY + 5)]
    rows = [("x", "v1", kind, device, "GRF", "s", t if i % 2 else 0, t, b"") for i, (device, kind, t) in enumerate(events)]
    got = device_outages(spark.createDataFrame(rows, schemas.ENVELOPE), datetime.fromtimestamp(end / 1000, timezone.utc))
    assert sorted(map(tuple, got.collect())) == sorted([
        ("a", 2 * DAY, 3 * DAY + 1, DAY + 1, True), ("a", 3 * DAY + 1, None, 17 * DAY - 1, True),
        ("b", 5 * DAY, 19 * DAY, 14 * DAY, False), ("e", 5, 6 * DAY, 6 * DAY - 5, True),
        ("e", 6 * DAY, 19 * DAY + 5, 13 * DAY + 5, True)], key=lambda r: r[:2])


def session(device, start, sensor="GRF", at=NOON, **features):
    """A made-up stored session."""
    row = dict.fromkeys(schemas.SESSION_ROWS.names, 0) | {"contact_ratio": 0.0, "loading_rate": 0.0}
    row |= {c: 0.0 for c in ("mean_payload_bytes", "std_payload_bytes", "impulse_payload_bytes")}
    row |= {"event_id": f"{at:%H%M}", "device_id": device, "session_id": "s", "sensor_type": sensor,
            "start_ts_ms": start, "feature_schema_version": "v1", "inserted_at": at} | features
    return tuple(row[c] for c in schemas.SESSION_ROWS.names)


def test_outliers_keep_precision_and_ignore_scale(spark):
    values = [1e9 + i for i in range(20)] + [1e9 + 60]
    rows = [session("d", i, mean_payload_bytes=v, loading_rate=v * 4, contact_ratio=0.5) for i, v in enumerate(values)]
    rows += [session("n", 1, mean_payload_bytes=float("nan")), session("t", 1, "TEMP"), session("p", 1, "PLANTAR")]
    got = {(r.device_id, r.start_ts_ms): r for r in session_outliers(
        spark.createDataFrame([*rows, rows[0]], schemas.SESSION_ROWS)).collect()}
    assert len(got) == 22 and got["p", 1].outlier_score == 0 and got["p", 1].top_feature == "duration_ms"
    # The deviation of about 13 is under a millionth of the values, so nothing stands out.
    assert got["d", 20].outlier_score == 0
    rows = [session("d", i, mean_payload_bytes=v - 9.9e8, loading_rate=(v - 9.9e8) * 4) for i, v in enumerate(values)]
    got = session_outliers(spark.createDataFrame(rows, schemas.SESSION_ROWS)).where("start_ts_ms = 20").first()
    z = (values[20] - statistics.fmean(values)) / statistics.pstdev(values)
    assert math.isclose(got.outlier_score, math.sqrt(2 * z * z / 8), rel_tol=1e-6)


def result(device, start, version="m1", score=0.9, sensor="GRF", label="Normal", at=NOON):
    return "r", device, "s", sensor, version, label, score, start, start, at


def test_gaps(spark):
    sessions = spark.createDataFrame([session(d, 1) for d in "abcdef"] + [session("a", 1), session("t", 1, "TEMP")],
                                     schemas.SESSION_ROWS)
    results = spark.createDataFrame(
        [result("a", 1, score=0.2), result("a", 1, "m2", 0.8), result("b", 1, sensor="grf"), result("c", 1, score=0.79),
         result("d", 1, score=float("nan")), result("e", 2)], schemas.RESULT_ROWS)
    alerts = spark.createDataFrame([(*r[:7], 0.8, *r[7:]) for r in (result("b", 1, sensor="Grf"), result("f", 1))],
                                   schemas.ALERT_ROWS)
    got = pipeline_gaps(sessions, results, alerts).select("device_id", "gap", "max_score").collect()
    assert sorted(map(tuple, got)) == [("a", "alert_missing", 0.8), ("e", "unscored", None), ("f", "unscored", None)]


def test_agreement_pairs_three_versions(spark):
    later = datetime(2026, 11, 4, tzinfo=timezone.utc)
    rows = [result("a", 1, "m1", 0.5), result("a", 1, "m2", 0.7, "grf", "Critical"), result("a", 1, "m3", 0.1),
            result("a", 1, "m1", 0.6, "Grf", at=later), result("b", 1, "m1"), result("c", 1, "m2", 0.5, label="Critical"),
            result("c", 1, "m1", 0.9)]
    got = model_agreement(spark.createDataFrame(rows, schemas.RESULT_ROWS)).collect()
    assert_close(got, [("m1", "m2", "Normal", "Critical", 2, -0.15), ("m1", "m3", "Normal", "Normal", 1, -0.5),
                       ("m2", "m3", "Critical", "Normal", 1, -0.6)])


def plain_restore(rows):
    """Frames and the ids of rejected rows, read row by row."""
    order = [c for c in schemas.RAW_ARCHIVE.names if c not in ("event_id", "ts", "payload")]

    def rank(r):
        others = [(r[c] is not None, r[c].encode() if isinstance(r[c], str) else r[c] or 0) for c in order]
        return r.ts, r.payload.encode(), others

    newest = {}
    for r in rows:
        if r.event_id not in newest or rank(r) > rank(newest[r.event_id]):
            newest[r.event_id] = r
    frames, rejected = set(), set()
    for r in newest.values():
        try:
            doc = json.loads(r.payload, parse_constant=lambda _: 1 / 0) if r.payload.strip()[:1] == "{" else None
        except (ValueError, ZeroDivisionError):
            doc = None
        doc = doc if isinstance(doc, dict) and isinstance(doc.get("payload_b64"), str) else {}
        texts = [doc.get(c) if r[c] is None and isinstance(doc.get(c), str) else r[c] for c in schemas.ENVELOPE_TEXT_FIELDS[1:]]
        clocks = [doc.get(c) if r[c] is None and type(doc.get(c)) is int else r[c] for c in schemas.ENVELOPE_CLOCK_FIELDS]
        texts = [("RawFrame" if i == 1 else "") if t is None else t for i, t in enumerate(texts)]
        payload = r.payload.encode()
        if doc or r.payload_encoding == "base64":
            try:
                payload = base64.b64decode(doc.get("payload_b64", r.payload), validate=True)
            except ValueError:
                rejected.add(r.event_id)
                continue
        frames.add((r.event_id, *texts, *[c or 0 for c in clocks], payload))
    return frames, rejected


def test_energy_moves_with_the_device(spark):
    """Made-up minutes of one device that moves within an hour, and of one that is not registered."""
    start = int(NOON.timestamp() * 1000)
    minutes = [("d", 0, 60.0), ("d", 1, 60.0), ("d", 2, 600.0), ("d", 70, 600.0), ("n", 0, 6.0), ("d", 3, float("nan"))]
    rows = [("e", d, "WATT", start + m * 60_000, 0, 60_000, 1, v, "v1", NOON) for d, m, v in minutes]
    moves = [("d", " hall ", "", "", datetime(2026, 11, 3, 12, 2, tzinfo=timezone.utc)), ("d", "", "", "", NOON),
             ("d", "old", "", "", datetime(2026, 11, 1, tzinfo=timezone.utc))]
    got = site_energy_daily(spark.createDataFrame([*rows, rows[0]], schemas.WINDOW_ROWS),
                            spark.createDataFrame(moves, schemas.DEVICES)).collect()
    day, hour = NOON.date(), NOON.replace(tzinfo=None)
    assert_close([(r[0], *r[1:5], r[5].replace(tzinfo=None)) for r in got], [
        ("", day, 1, 0.002, 0.002, hour), ("hall", day, 1, 0.02, 0.01, hour), (None, day, 1, 0.0001, 0.0001, hour)])
