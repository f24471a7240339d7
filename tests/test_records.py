"""JSON record decoders against a brute-force Python reading of the same messages."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from telemetra.operators import decode
from telemetra.sources.tables import read_table

from .test_decoding import _is_int, _json_object


def camel(name):
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def pick(doc, names, kind):
    for n in names:
        v = doc.get(n)
        if kind == "string" and isinstance(v, str):
            return True, v
        if kind == "integer" and _is_int(v):
            return True, v
        if kind == "number" and (_is_int(v) or isinstance(v, float)):
            return True, float(v) if kind == "number" else v
    return False, None


def brute(data_dir, topics, fields):
    out = {}
    for m in pq.read_table(os.path.join(data_dir, "messages.parquet")).to_pylist():
        if m["topic"] not in topics or m["value"] is None:
            continue
        doc = _json_object(m["value"])
        if doc is None:
            continue
        row, ok = [], True
        for column, kind, extra in fields:
            found, v = pick(doc, [column, camel(column), *extra], kind)
            ok = ok and found
            row.append(v)
        if ok:
            out[(m["topic"], m["partition"], m["offset"])] = tuple(row)
    return out


RESULT = [(c, "string", ()) for c in ("device_id", "session_id", "sensor_type", "model_version",
                                      "label")] + [("score", "number", ()),
                                                   ("start_ts_ms", "integer", ()),
                                                   ("end_ts_ms", "integer", ())]
WINDOW = [("device_id", "string", ()), ("sensor_type", "string", ()),
          ("window_start_ms", "integer", ()), ("window_end_ms", "integer", ()),
          ("window_size_ms", "integer", ()), ("count", "integer", ()),
          ("mean_value", "number", ()),
          ("feature_schema_version", "string", ("schemaVersion", "schema_version"))]


def spark_rows(df, fields):
    return {(r.topic, r.partition, r.offset): tuple(r[c] for c, _, _ in fields)
            for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows, rejected = decode.decode_result_records(read_table(spark, data_dir, "messages"))
    assert spark_rows(rows, RESULT) == brute(data_dir, {"inference-results"}, RESULT)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alert_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    fields = RESULT + [("threshold", "number", ())]
    rows, _ = decode.decode_result_records(read_table(spark, data_dir, "messages"),
                                           "inference-alerts", with_threshold=True)
    assert spark_rows(rows, fields) == brute(data_dir, {"inference-alerts"}, fields)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows, _ = decode.decode_window_records(read_table(spark, data_dir, "messages"))
    assert spark_rows(rows, WINDOW) == brute(data_dir, {"features-env", "features-power"},
                                              WINDOW)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_processed_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    fields = [(c, "string", ()) for c in ("event_id", "schema_version", "event_type",
                                          "device_id", "sensor_type", "session_id")]
    fields += [("sensor_timestamp_ms", "integer", ()), ("ingest_timestamp_ms", "integer", ()),
               ("payload_b64", "string", ())]
    rows, rejected = decode.decode_processed_records(read_table(spark, data_dir, "messages"))
    got = {("rawframes-processed", r.partition, r.offset):
           tuple(r[c] for c, _, _ in fields[:-1]) + (r.payload,) for r in rows.collect()}
    assert got == brute(data_dir, {"rawframes-processed"}, fields)
