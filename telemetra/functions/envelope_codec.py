"""The protobuf event envelope: a descriptor declared here and a batch decoder UDF.

The wire format is proto3 with fields 1 to 9: six strings, two int64 clocks
and the payload bytes.  Decoding runs in an Arrow-batched UDF on the
executors; everything else about the messages stays in JVM expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

# Envelope fields in wire order (field numbers 1..9) with their proto3 types.
ENVELOPE_FIELDS = (
    ("event_id", "string"),
    ("schema_version", "string"),
    ("event_type", "string"),
    ("device_id", "string"),
    ("sensor_type", "string"),
    ("session_id", "string"),
    ("sensor_timestamp_ms", "int64"),
    ("ingest_timestamp_ms", "int64"),
    ("payload", "bytes"),
)

DECODED_TYPE = StructType(
    [StructField("ok", BooleanType(), False), StructField("error", StringType(), True)]
    + [StructField(name, {"string": StringType(), "int64": LongType(),
                          "bytes": BinaryType()}[kind], True)
       for name, kind in ENVELOPE_FIELDS]
)

_MESSAGE_CLASS = None


def envelope_class():
    """The generated message class for the envelope (built once per process)."""
    global _MESSAGE_CLASS
    if _MESSAGE_CLASS is None:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        proto_types = {
            "string": descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
            "int64": descriptor_pb2.FieldDescriptorProto.TYPE_INT64,
            "bytes": descriptor_pb2.FieldDescriptorProto.TYPE_BYTES,
        }
        file_proto = descriptor_pb2.FileDescriptorProto(
            name="telemetra/envelope.proto", package="telemetra.v1", syntax="proto3")
        message = file_proto.message_type.add(name="EventEnvelope")
        for number, (name, kind) in enumerate(ENVELOPE_FIELDS, start=1):
            message.field.add(name=name, number=number, type=proto_types[kind],
                              label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
        pool = descriptor_pool.DescriptorPool()
        pool.Add(file_proto)
        descriptor = pool.FindMessageTypeByName("telemetra.v1.EventEnvelope")
        _MESSAGE_CLASS = message_factory.GetMessageClass(descriptor)
    return _MESSAGE_CLASS


def encode_envelope(**fields) -> bytes:
    """Serialise an envelope (used to build inputs and by publishers)."""
    cls = envelope_class()
    return cls(**fields).SerializeToString()


def decode_one(value: bytes | None) -> dict:
    """Decode one message value; ``ok`` is False with a reason when it is not an envelope."""
    if value is None:
        return {"ok": False, "error": "null value"}
    cls = envelope_class()
    msg = cls()
    try:
        msg.ParseFromString(value)
    except Exception as exc:  # the parser raises DecodeError and friends
        return {"ok": False, "error": f"not a protobuf envelope: {type(exc).__name__}"}
    out = {"ok": True, "error": None}
    for name, _ in ENVELOPE_FIELDS:
        out[name] = getattr(msg, name)
    return out


@arrow_udf(DECODED_TYPE)
def _decode_envelopes(values: pa.Array) -> pa.Array:
    rows = [decode_one(v) for v in values.to_pylist()]
    return pa.array(rows, type=pa.struct([
        pa.field("ok", pa.bool_(), nullable=False), pa.field("error", pa.string()),
        *[pa.field(name, {"string": pa.string(), "int64": pa.int64(),
                          "bytes": pa.binary()}[kind]) for name, kind in ENVELOPE_FIELDS]]))


def decode_envelope(value: Column) -> Column:
    """Struct ``ok, error`` plus the nine envelope fields (null unless ``ok``)."""
    from telemetra.runtime import ship_package

    ship_package()
    return _decode_envelopes(value)
