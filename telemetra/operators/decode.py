"""Decoding topic messages into typed rows, keeping every rejected message with a reason.

Raw envelopes arrive as protobuf or as JSON on one topic.  Protobuf is tried
first (an Arrow-batched UDF); JSON is validated and extracted with JVM
expressions.  Every job returns accepted rows and rejected messages, and the
two always add up to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.core import computed_once
from telemetra.functions.envelope_codec import decode_envelope
from telemetra.functions.jsonrec import Field, object_doc, parse_record, snake_or_camel
from telemetra.functions.text import BASE64_PATTERN, base64_text, strip, utf8_text
from telemetra.schemas import ENVELOPE_TEXT_FIELDS

RAW_TOPIC = "rawframes"
PROCESSED_TOPIC = "rawframes-processed"
PROTOBUF_CONTENT_TYPE = "application/x-protobuf; message=EventEnvelope"

# Derived topics stored under their own table name; every other topic is raw.
DERIVED_TOPIC_TABLES = {
    "session-features": "session_features",
    "inference-results": "inference_results",
    "inference-alerts": "inference_alerts",
    "env-features": "env_features",
    "power-features": "power_features",
}

ENVELOPE_OUT = (*ENVELOPE_TEXT_FIELDS, "sensor_timestamp_ms", "ingest_timestamp_ms", "payload")


def _text(value: Column) -> Column:
    """Value bytes as text when they are valid UTF-8, else null."""
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def json_envelope_fields() -> list[Field]:
    fields = [Field(c, (c,), "string", "string") for c in ENVELOPE_TEXT_FIELDS]
    fields += [Field(c, (c,), "integer", "bigint")
               for c in ("sensor_timestamp_ms", "ingest_timestamp_ms")]
    fields.append(Field("payload_b64", ("payload_b64",), "string", "string"))
    return fields


def _record(text: Column, fields: list[Field], optional: Sequence[Field] = ()) -> Column:
    """Struct of a JSON record's fields, whether it is valid and why not; the text is parsed once."""
    def read(doc: Column) -> Column:
        valid, reason, values = parse_record(doc, fields)
        return F.struct(valid.alias("_valid"), reason.alias("_reason"), *values,
                        *[f.value(doc).alias(f.column) for f in optional])
    return computed_once(object_doc(text), read)


def _with_record(rows: DataFrame, record: Column, name: str) -> DataFrame:
    """Add ``record`` as an exploded array of one, so that a later filter refers to it and does not repeat it."""
    return rows.select("*", F.explode(F.array(record)).alias(name))


def classify_raw(messages: DataFrame) -> DataFrame:
    """Add the decode outcome of each raw message: ``kind`` protobuf, json or rejected.

    Adds ``reason`` (null unless rejected) and the nine envelope columns (null
    when rejected).  Content type is ignored.
    """
    proto = decode_envelope(F.col("value"))
    with_proto = messages.withColumn("_pb", proto)
    # An envelope in protobuf needs no look at its text.
    record = _record(F.when(~F.col("_pb.ok"), _text(F.col("value"))), json_envelope_fields())
    b64_ok = F.coalesce(F.col("_json.payload_b64").rlike(BASE64_PATTERN), F.lit(False))
    staged = _with_record(with_proto, record, "_json").withColumn(
        "_json_ok", F.col("_json._valid") & b64_ok).withColumn("_json_reason", F.coalesce(
            "_json._reason", F.when(~b64_ok, F.lit("payload_b64 is not valid base64"))))
    is_pb = F.col("_pb.ok")
    is_json = ~is_pb & F.col("_json_ok")
    kind = F.when(F.col("value").isNull(), "rejected").when(is_pb, "protobuf") \
        .when(is_json, "json").otherwise("rejected")
    out = staged.withColumn("kind", kind)
    env_cols = []
    for c in ENVELOPE_OUT:
        if c == "payload":
            json_val = F.unbase64(F.col("_json.payload_b64"))
        else:
            json_val = F.col(f"_json.{c}")
        env_cols.append(F.when(F.col("kind") == "protobuf", F.col(f"_pb.{c}"))
                        .when(F.col("kind") == "json", json_val).alias(c))
    why = (F.when(F.col("value").isNull(), F.lit("null value"))
           .when(F.col("kind") == "rejected",
                 F.concat(F.lit("not a protobuf envelope, and not a JSON envelope: "),
                          F.coalesce(F.col("_json_reason"), F.lit("invalid")))))
    return out.select(*messages.columns, "kind", why.alias("reason"), *env_cols)


def decode_envelopes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(envelopes, rejects) of the raw topic; text is neither trimmed nor re-cased."""
    classified = classify_raw(messages.filter(F.col("topic") == RAW_TOPIC))
    accepted = classified.filter(F.col("kind") != "rejected").select(
        "partition", "offset", *ENVELOPE_OUT)
    rejected = classified.filter(F.col("kind") == "rejected").select(
        "topic", "partition", "offset", "reason", "value")
    return accepted, rejected


def dead_letters(rejected: DataFrame, original_topic: str = RAW_TOPIC) -> DataFrame:
    """Dead-letter records for rejected messages: topic, reason, rejection time, payload text."""
    return rejected.select(
        "partition", "offset",
        F.lit(original_topic).alias("original_topic"),
        F.col("reason").alias("error"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("timestamp"),
        F.coalesce(utf8_text(F.col("value")), F.lit("")).alias("payload"),
    )


def decode_quality(messages: DataFrame) -> DataFrame:
    """Per stored content type: messages, protobuf, JSON and rejected counts."""
    classified = classify_raw(messages.filter(F.col("topic") == RAW_TOPIC))
    return classified.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("kind") == "protobuf", 1)).alias("protobuf"),
        F.count(F.when(F.col("kind") == "json", 1)).alias("json"),
        F.count(F.when(F.col("kind") == "rejected", 1)).alias("rejected"),
    )


def ingest_raw_rows(messages: DataFrame, source_tag: str = "ingest"
                    ) -> tuple[DataFrame, DataFrame]:
    """Raw topic messages to stored raw rows, decoded by content type.

    A content type naming protobuf must parse as an envelope; one naming json is
    text; otherwise an envelope when it parses, else text.  Envelope text fields
    are stripped with blanks nulled and zero clocks nulled; a blank id becomes
    the SHA-256 of the message.  Text rows take a non-blank top-level string
    ``event_id``, else the SHA-256 of the text.
    """
    raw = messages.filter((F.col("topic") == RAW_TOPIC) & F.col("value").isNotNull())
    ct = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    staged = raw.withColumn("_pb", decode_envelope(F.col("value"))).withColumn(
        "_mode",
        F.when(F.contains(ct, F.lit("protobuf")), F.when(F.col("_pb.ok"), "envelope")
               .otherwise("rejected"))
        .when(F.contains(ct, F.lit("json")), "text")
        .when(F.col("_pb.ok"), "envelope")
        .otherwise("text"),
    )
    text = utf8_text(F.col("value"))
    doc = object_doc(text)
    doc_id_type = F.schema_of_variant(F.try_variant_get(doc, "$['event_id']", "variant"))
    doc_id = strip(F.when(doc_id_type == "STRING",
                          F.try_variant_get(doc, "$['event_id']", "string")))
    is_env = F.col("_mode") == "envelope"

    def env_text(c: str) -> Column:
        v = strip(F.col(f"_pb.{c}"))
        return F.when(is_env & (v != ""), v)

    def env_clock(c: str) -> Column:
        v = F.col(f"_pb.{c}")
        return F.when(is_env & (v != 0), v)

    env_id = env_text("event_id")
    event_id = F.when(is_env, F.coalesce(env_id, F.sha2(F.col("value"), 256))).otherwise(
        F.coalesce(F.when(doc_id != "", doc_id), F.sha2(text, 256)))
    rows = staged.filter(F.col("_mode") != "rejected").select(
        "partition", "offset",
        event_id.alias("event_id"),
        *[env_text(c).alias(c) for c in ENVELOPE_TEXT_FIELDS[1:]],
        env_clock("sensor_timestamp_ms").alias("sensor_timestamp_ms"),
        env_clock("ingest_timestamp_ms").alias("ingest_timestamp_ms"),
        F.when(is_env, F.lit("base64")).otherwise(F.lit("utf8")).alias("payload_encoding"),
        F.when(is_env, F.lit(PROTOBUF_CONTENT_TYPE)).otherwise(F.lit("application/json"))
        .alias("payload_content_type"),
        F.lit(source_tag).alias("source"),
        F.when(is_env, base64_text(F.col("_pb.payload"))).otherwise(text).alias("payload"),
    )
    rejected = staged.filter(F.col("_mode") == "rejected").select(
        "topic", "partition", "offset",
        F.concat(F.lit("content type names protobuf but the value is not an envelope: "),
                 F.coalesce(F.col("_pb.error"), F.lit(""))).alias("reason"),
        "value")
    return rows, rejected


def _records(messages: DataFrame, topics: list[str], fields: list[Field],
             optional: Sequence[Field] = ()) -> tuple[DataFrame, DataFrame]:
    msgs = messages.filter(F.col("topic").isin(topics)).select("topic", "partition", "offset", "msg_ts", "value")
    staged = _with_record(msgs, _record(_text(F.col("value")), fields, optional), "_record")
    accepted = staged.filter("_record._valid").select("topic", "partition", "offset", "msg_ts", "_record.*").drop(
        "_valid", "_reason")
    rejected = staged.filter("NOT _record._valid").select(
        "topic", "partition", "offset",
        F.coalesce("_record._reason", F.lit("invalid record")).alias("reason"), "value")
    return accepted, rejected


def processed_record_fields() -> list[Field]:
    text = [snake_or_camel(c, "string", "string") for c in ENVELOPE_TEXT_FIELDS]
    clocks = [snake_or_camel(c, "integer", "bigint")
              for c in ("sensor_timestamp_ms", "ingest_timestamp_ms")]
    return text + clocks + [snake_or_camel("payload_b64", "string", "string")]


def decode_processed_records(messages: DataFrame, source_tag: str = "stream"
                             ) -> tuple[DataFrame, DataFrame]:
    """Processed raw records (camelCase or snake_case) as stored raw rows, payload kept in base64."""
    accepted, rejected = _records(messages, [PROCESSED_TOPIC], processed_record_fields())
    rows = accepted.select(
        "partition", "offset", *ENVELOPE_TEXT_FIELDS, "sensor_timestamp_ms",
        "ingest_timestamp_ms",
        F.lit("base64").alias("payload_encoding"),
        F.lit("application/json").alias("payload_content_type"),
        F.lit(source_tag).alias("source"),
        F.col("payload_b64").alias("payload"),
    )
    return rows, rejected


def result_fields(with_threshold: bool) -> list[Field]:
    fields = [snake_or_camel(c, "string", "string")
              for c in ("device_id", "session_id", "sensor_type", "model_version", "label")]
    fields.append(snake_or_camel("score", "number", "double"))
    if with_threshold:
        fields.append(snake_or_camel("threshold", "number", "double"))
    fields += [snake_or_camel(c, "integer", "bigint") for c in ("start_ts_ms", "end_ts_ms")]
    return fields


def decode_result_records(messages: DataFrame, topic: str = "inference-results",
                          with_threshold: bool = False) -> tuple[DataFrame, DataFrame]:
    """Inference results (or alerts) as typed rows; a missing required field rejects the record.

    ``event_id`` is optional and null when absent.
    """
    optional = [snake_or_camel("event_id", "string", "string")]
    accepted, rejected = _records(messages, [topic], result_fields(with_threshold), optional)
    cols = ["device_id", "session_id", "sensor_type", "model_version", "label", "score",
            "start_ts_ms", "end_ts_ms"]
    if with_threshold:
        cols.append("threshold")
    return accepted.select("topic", "partition", "offset", "event_id", *cols), rejected


def window_fields() -> list[Field]:
    return [
        snake_or_camel("device_id", "string", "string"),
        snake_or_camel("sensor_type", "string", "string"),
        snake_or_camel("window_start_ms", "integer", "bigint"),
        snake_or_camel("window_end_ms", "integer", "bigint"),
        snake_or_camel("window_size_ms", "integer", "bigint"),
        snake_or_camel("count", "integer", "bigint"),
        snake_or_camel("mean_value", "number", "double"),
        snake_or_camel("feature_schema_version", "string", "string",
                       extra=("schemaVersion", "schema_version")),
    ]


def decode_window_records(messages: DataFrame, topics=("features-env", "features-power")
                          ) -> tuple[DataFrame, DataFrame]:
    """Window feature records from the env and power topics as typed window rows."""
    accepted, rejected = _records(messages, list(topics), window_fields())
    return accepted.drop("msg_ts"), rejected


SESSION_FEATURE_KINDS = (
    ("device_id", "string", "string"), ("session_id", "string", "string"),
    ("sensor_type", "string", "string"), ("start_ts_ms", "number", "bigint"),
    ("end_ts_ms", "number", "bigint"), ("duration_ms", "number", "bigint"),
    ("count", "number", "bigint"), ("mean_payload_bytes", "number", "double"),
    ("std_payload_bytes", "number", "double"), ("peak_payload_bytes", "number", "bigint"),
    ("impulse_payload_bytes", "number", "double"), ("contact_ratio", "number", "double"),
    ("loading_rate", "number", "double"),
)


def session_feature_fields() -> list[Field]:
    fields = [snake_or_camel(c, k, t) for c, k, t in SESSION_FEATURE_KINDS]
    fields.append(snake_or_camel("feature_schema_version", "string", "string",
                                 extra=("schemaVersion", "schema_version")))
    return fields


def decode_session_records(messages: DataFrame, topics: list[str]
                           ) -> tuple[DataFrame, DataFrame]:
    """Session feature records (all fourteen fields, either spelling) as typed rows."""
    return _records(messages, topics, session_feature_fields())


def request_fields() -> list[Field]:
    return [
        snake_or_camel("device_id", "string", "string"),
        snake_or_camel("session_id", "string", "string"),
        snake_or_camel("sensor_type", "string", "string"),
        snake_or_camel("start_ts_ms", "integer", "bigint"),
        snake_or_camel("end_ts_ms", "integer", "bigint"),
        snake_or_camel("features", "number_array", "array<double>"),
    ]


def decode_requests(messages: DataFrame, topic: str = "inference-requests"
                    ) -> tuple[DataFrame, DataFrame]:
    """Scoring requests with a list of numbers as the feature vector."""
    return _records(messages, [topic], request_fields())


def bridge_keys(messages: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Lines keyed by the literal text after the first ``"event_id":"`` up to the next quote."""
    text = messages.value.cast("string")
    lines = messages.filter((F.col("topic") == topic) & F.is_valid_utf8(text))
    marker = r'"event_id":"([^"]*)"'
    value = F.col("value").cast("string")
    key = F.when(value.rlike(marker), F.regexp_extract(value, marker, 1))
    return lines.select("partition", "offset", key.alias("msg_key"), value.alias("value"))


def route_topics(messages: DataFrame) -> DataFrame:
    """The stored table for each message with a value; unknown topics go to the raw table."""
    target = F.lit("rawframes")
    for topic, table in DERIVED_TOPIC_TABLES.items():
        target = F.when(F.col("topic") == topic, F.lit(table)).otherwise(target)
    return messages.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", target.alias("target_table"),
        utf8_text(F.col("value")).alias("payload"))
