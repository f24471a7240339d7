"""Message inspection and the live view against a brute-force Python reading."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from telemetra.plans import decoding
from telemetra.plans import tables as table_plans

DEFAULTS = {"rawframes": "RawFrame", "rawframes-processed": "RawFrame",
            "session-features": "SessionFeature", "inference-results": "InferenceResult",
            "inference-alerts": "InferenceAlert", "env-features": "EnvFeature",
            "power-features": "PowerFeature"}


def human(n):
    if n <= 0:
        return "0 B"
    for unit, scale in (("B", 1), ("KB", 1024), ("MB", 1024 ** 2), ("GB", 1024 ** 3)):
        if unit == "B" and n < 1024:
            return f"{n} B"
        if unit != "B" and (n < scale * 1024 or unit == "GB"):
            value = n / scale
            return f"{int(value * 10 + 0.5) / 10:.1f} {unit}"
    return f"{n} B"


def brute_inspect(m):
    value = m["value"] or b""
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        doc = None
    obj = doc if isinstance(doc, dict) else {}
    key = m["msg_key"].decode("utf-8", errors="replace") if m["msg_key"] is not None else ""
    ident = (obj["event_id"] if isinstance(obj.get("event_id"), str)
             else key or f"{m['topic']}-{m['partition']}-{m['offset']}")
    etype = obj["event_type"] if isinstance(obj.get("event_type"), str) \
        else DEFAULTS.get(m["topic"], "EventEnvelope")
    dev = obj["device_id"] if isinstance(obj.get("device_id"), str) else (
        obj["deviceId"] if isinstance(obj.get("deviceId"), str) else "")
    return (ident, etype, dev, len(value), human(len(value)),
            f"partition={m['partition']} offset={m['offset']}")


def _messages(data_dir):
    return pq.read_table(os.path.join(data_dir, "messages.parquet")).to_pylist()


def test_inspect_messages(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        want = {(m["topic"], m["partition"], m["offset"]): brute_inspect(m)
                for m in _messages(data_dir)}
        got = {(r.topic, r.partition, r.offset):
               (r.id, r.event_type, r.device_id, r.size_bytes, r.size, r.summary)
               for r in table_plans.inspect_messages_report(spark, data_dir).collect()}
        assert got == want


def test_live_snapshot(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    msgs = _messages(data_dir)
    buffer = sorted(msgs, key=lambda m: (m["msg_ts"], m["topic"], m["partition"], m["offset"]),
                    reverse=True)[:250]
    term = "hub-5a1f"
    kept = []
    for m in buffer:
        if m["topic"] != "rawframes":
            continue
        ident, etype, dev, _, _, summary = brute_inspect(m)
        text = (m["value"] or b"").decode("utf-8", errors="replace")
        hay = " ".join([ident, m["topic"], etype, dev, summary, text]).lower()
        if term in hay:
            kept.append((m["partition"], m["offset"], ident, etype, dev))
    got = [(r.partition, r.offset, r.id, r.event_type, r.device_id)
           for r in table_plans.live_snapshot_report(spark, data_dir).orderBy("position").collect()]
    assert got == kept[:20]


def test_dead_letters_are_the_rejects(spark, data_root):
    from .test_decoding import brute_envelope
    data_dir = os.path.join(data_root, "sf0.01")
    want = {(m["partition"], m["offset"]) for m in _messages(data_dir)
            if m["topic"] == "rawframes" and brute_envelope(m["value"]) is None}
    letters = decoding.decode_dead_letters_job(spark, data_dir).collect()
    assert {(r.partition, r.offset) for r in letters} == want
    assert all(r.original_topic == "rawframes" and r.error and r.timestamp for r in letters)
