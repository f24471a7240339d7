"""Decoders against a brute-force Python decoding of the same messages."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from telemetra.functions.envelope_codec import decode_one
from telemetra.plans import decoding

TEXT_FIELDS = ["event_id", "schema_version", "event_type", "device_id", "sensor_type",
               "session_id"]
B64 = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def _messages(data_dir):
    return pq.read_table(os.path.join(data_dir, "messages.parquet")).to_pylist()


def _json_object(value):
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def brute_envelope(value):
    if value is None:
        return None
    pb = decode_one(value)
    if pb["ok"]:
        return tuple(pb[c] for c in TEXT_FIELDS) + (pb["sensor_timestamp_ms"],
                                                     pb["ingest_timestamp_ms"], pb["payload"])
    doc = _json_object(value)
    if doc is None:
        return None
    if not all(isinstance(doc.get(c), str) for c in TEXT_FIELDS + ["payload_b64"]):
        return None
    if not all(_is_int(doc.get(c)) for c in ("sensor_timestamp_ms", "ingest_timestamp_ms")):
        return None
    if not B64.match(doc["payload_b64"]):
        return None
    try:
        payload = base64.b64decode(doc["payload_b64"], validate=True)
    except binascii.Error:
        return None
    return tuple(doc[c] for c in TEXT_FIELDS) + (doc["sensor_timestamp_ms"],
                                                 doc["ingest_timestamp_ms"], payload)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelopes_match_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = {}
    total = 0
    for m in _messages(data_dir):
        if m["topic"] != "rawframes":
            continue
        total += 1
        env = brute_envelope(m["value"])
        if env is not None:
            want[(m["partition"], m["offset"])] = env
    got = {}
    for r in decoding.decode_envelopes_report(spark, data_dir).collect():
        got[(r.partition, r.offset)] = tuple(r[c] for c in TEXT_FIELDS) + (
            r.sensor_timestamp_ms, r.ingest_timestamp_ms, bytes(r.payload))
    assert got == want
    assert total > len(want) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_adds_up(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = decoding.decode_quality_report(spark, data_dir).collect()
    raw = [m for m in _messages(data_dir) if m["topic"] == "rawframes"]
    assert sum(r.messages for r in rows) == len(raw)
    for r in rows:
        assert r.protobuf + r.json + r.rejected == r.messages


def test_bridge_keys_match_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    want = {}
    for m in _messages(data_dir):
        if m["topic"] != "rawframes" or m["value"] is None:
            continue
        try:
            text = m["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        marker = '"event_id":"'
        at = text.find(marker)
        key = None
        if at >= 0:
            end = text.find('"', at + len(marker))
            key = text[at + len(marker):end] if end >= 0 else None
        want[(m["partition"], m["offset"])] = key
    got = {(r.partition, r.offset): r.msg_key
           for r in decoding.bridge_publish_job(spark, data_dir).collect()}
    assert got == want


def test_ingest_event_ids(spark, data_root):
    from telemetra.operators.decode import ingest_raw_rows
    from telemetra.sources.tables import read_table
    data_dir = os.path.join(data_root, "sf0.01")
    rows, rejected = ingest_raw_rows(read_table(spark, data_dir, "messages"))
    by_key = {(m["partition"], m["offset"]): m for m in _messages(data_dir)
              if m["topic"] == "rawframes" and m["value"] is not None}
    for r in rows.collect():
        m = by_key[(r.partition, r.offset)]
        if r.payload_encoding == "utf8":
            doc = _json_object(m["value"])
            eid = doc.get("event_id") if doc else None
            stripped = eid.strip("".join(chr(c) for c in range(33))) if isinstance(eid, str) else ""
            text = m["value"].decode("utf-8", errors="replace")
            assert r.event_id == (stripped or hashlib.sha256(text.encode()).hexdigest())
        else:
            assert base64.b64decode(r.payload) == decode_one(m["value"])["payload"]
    assert rows.count() + rejected.count() == len(by_key)
