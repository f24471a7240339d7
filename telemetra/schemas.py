"""Declared schemas for every record and stored table.

Schemas are fixed and never inferred: each stored table is read with the
schema below so that a stray file with a different layout fails loudly
instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column types used by the flat record layouts below.
_TYPES = {
    "string": StringType(),
    "binary": BinaryType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "array<double>": ArrayType(DoubleType()),
    "array<string>": ArrayType(StringType()),
}


def _flat(columns: str) -> StructType:
    """A flat schema from 'name type, name type, ...' using the types above."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


ENVELOPE = _flat(
    "event_id string, schema_version string, event_type string, device_id string, "
    "sensor_type string, session_id string, sensor_timestamp_ms bigint, "
    "ingest_timestamp_ms bigint, payload binary"
)

ENVELOPE_TEXT_FIELDS = (
    "event_id",
    "schema_version",
    "event_type",
    "device_id",
    "sensor_type",
    "session_id",
)
ENVELOPE_CLOCK_FIELDS = ("sensor_timestamp_ms", "ingest_timestamp_ms")

MESSAGE = _flat(
    "topic string, partition int, offset bigint, msg_ts timestamp, msg_key binary, "
    "content_type string, value binary"
)

READING = _flat(
    "event_id string, device_id string, sensor_type string, timestamp_ms bigint, value double"
)

SESSION_FEATURE = _flat(
    "device_id string, session_id string, sensor_type string, start_ts_ms bigint, "
    "end_ts_ms bigint, duration_ms bigint, count bigint, mean_payload_bytes double, "
    "std_payload_bytes double, peak_payload_bytes bigint, impulse_payload_bytes double, "
    "contact_ratio double, loading_rate double, feature_schema_version string"
)

WINDOW_FEATURE = _flat(
    "device_id string, sensor_type string, window_start_ms bigint, window_end_ms bigint, "
    "window_size_ms bigint, count bigint, mean_value double, feature_schema_version string"
)

REQUEST = _flat(
    "device_id string, session_id string, sensor_type string, start_ts_ms bigint, "
    "end_ts_ms bigint, feature_schema_version string, features array<double>"
)

RESULT = _flat(
    "event_id string, device_id string, session_id string, sensor_type string, "
    "model_version string, label string, score double, start_ts_ms bigint, end_ts_ms bigint"
)

ALERT = _flat(
    "event_id string, device_id string, session_id string, sensor_type string, "
    "model_version string, label string, score double, threshold double, "
    "start_ts_ms bigint, end_ts_ms bigint"
)

RAW_ROW = _flat(
    "event_id string, schema_version string, event_type string, device_id string, "
    "sensor_type string, session_id string, sensor_timestamp_ms bigint, "
    "ingest_timestamp_ms bigint, payload_encoding string, payload_content_type string, "
    "source string, payload string"
)

# Stored tables, as laid out at rest.
RAW_ARCHIVE = _flat(
    "event_id string, schema_version string, event_type string, device_id string, "
    "sensor_type string, session_id string, sensor_timestamp_ms bigint, "
    "ingest_timestamp_ms bigint, payload_encoding string, payload_content_type string, "
    "ts timestamp, source string, payload string"
)

# The raw table before the envelope columns were added.
RAW_ARCHIVE_V1 = _flat("event_id string, ts timestamp, source string, payload string")

SESSION_ROWS = _flat(
    "event_id string, device_id string, session_id string, sensor_type string, "
    "start_ts_ms bigint, end_ts_ms bigint, duration_ms bigint, count bigint, "
    "mean_payload_bytes double, std_payload_bytes double, peak_payload_bytes bigint, "
    "impulse_payload_bytes double, contact_ratio double, loading_rate double, "
    "feature_schema_version string, inserted_at timestamp"
)

RESULT_ROWS = _flat(
    "event_id string, device_id string, session_id string, sensor_type string, "
    "model_version string, label string, score double, start_ts_ms bigint, "
    "end_ts_ms bigint, created_at timestamp"
)

ALERT_ROWS = _flat(
    "event_id string, device_id string, session_id string, sensor_type string, "
    "model_version string, label string, score double, threshold double, "
    "start_ts_ms bigint, end_ts_ms bigint, created_at timestamp"
)

WINDOW_ROWS = _flat(
    "event_id string, device_id string, sensor_type string, window_start_ms bigint, "
    "window_end_ms bigint, window_size_ms bigint, count bigint, mean_value double, "
    "feature_schema_version string, inserted_at timestamp"
)

DEVICES = _flat(
    "id string, location string, sensors string, status string, updated_at timestamp"
)

DEVICE_EDITS = _flat(
    "id string, location string, sensors string, status string, edited_at timestamp"
)

PROFILES = StructType([
    StructField("device_id", StringType(), True),
    StructField("agent_type", StringType(), True),
    StructField("allowed_sensor_types", ArrayType(StringType()), True),
    StructField("upload_policy", StructType([
        StructField("min_batch_size", IntegerType(), True),
        StructField("max_batch_size", IntegerType(), True),
        StructField("flush_interval_ms", LongType(), True),
    ]), True),
])

INSPECTOR = _flat(
    "id string, topic string, event_type string, device_id string, timestamp timestamp, "
    "size_bytes bigint, size string, summary string, payload string, source string"
)

WRITE_DEAD_LETTER = _flat(
    "original_topic string, error string, timestamp string, payload string"
)

ALERT_DEAD_LETTER = StructType([
    StructField("error", StringType(), True),
    StructField("kafka", StructType([
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
    ]), True),
    StructField("payload", StringType(), True),
])

# Stored tables by name, with the column that carries each row's insert time.
TABLES = {
    "frames": ENVELOPE,
    "messages": MESSAGE,
    "raw_archive": RAW_ARCHIVE,
    "session_rows": SESSION_ROWS,
    "result_rows": RESULT_ROWS,
    "alert_rows": ALERT_ROWS,
    "env_windows": WINDOW_ROWS,
    "power_windows": WINDOW_ROWS,
    "devices": DEVICES,
    "device_edits": DEVICE_EDITS,
    "profiles": PROFILES,
}

FACT_TABLE_TIME = {
    "raw_archive": "ts",
    "session_rows": "inserted_at",
    "result_rows": "created_at",
    "alert_rows": "created_at",
    "env_windows": "inserted_at",
    "power_windows": "inserted_at",
}

FEATURE_SCHEMA_VERSION = "v1"
