"""Batch decoding queries over the ``messages`` table.

Each returns the accepted rows; rejected messages are written, with their
reason, beside the output under the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import decode
from telemetra.runtime import new_work_dir
from telemetra.sources.tables import read_table, write_new_table
from telemetra.sources.topics import TopicStore, as_records, write_records_batch


def _keep_rejects(spark: SparkSession, name: str, rejected: DataFrame) -> None:
    write_new_table(rejected, os.path.join(new_work_dir(spark, name), "rejected"))


def decode_envelopes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic messages decoded into envelopes: protobuf first, then strict JSON.

    Messages are decoded once and stored with their outcome; the envelopes and
    the rejects are both read from that store.
    """
    root = new_work_dir(spark, "decode-envelopes")
    classified = write_new_table(
        decode.classify_raw(read_table(spark, data_dir, "messages").filter(
            F.col("topic") == decode.RAW_TOPIC)),
        os.path.join(root, "classified"), partition_by=["kind"])
    rejected = classified.filter(F.col("kind") == "rejected").select(
        "topic", "partition", "offset", "reason", "value")
    write_new_table(rejected, os.path.join(root, "rejected"))
    return classified.filter(F.col("kind") != "rejected").select(
        "partition", "offset", *decode.ENVELOPE_OUT)


def decode_dead_letters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters for raw messages that fail to decode, also written to the dead-letter topic."""
    _, rejected = decode.decode_envelopes(read_table(spark, data_dir, "messages"))
    letters = decode.dead_letters(rejected)
    root = new_work_dir(spark, "dead-letters")
    stored = write_new_table(letters, os.path.join(root, "letters"))
    store = TopicStore(root=os.path.join(root, "topics"))
    write_records_batch(as_records(stored, "rawframes-dlq",
                                   value=F.to_json(F.struct("original_topic", "error",
                                                            "timestamp", "payload"))),
                        store, "rawframes-dlq")
    return stored


def decode_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content type, how raw messages decode: protobuf, JSON or not at all."""
    return decode.decode_quality(read_table(spark, data_dir, "messages"))


def processed_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed raw records as stored raw rows, payload kept in base64."""
    rows, rejected = decode.decode_processed_records(read_table(spark, data_dir, "messages"))
    _keep_rejects(spark, "decode-processed", rejected)
    return rows


def result_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inference result records as typed rows."""
    rows, rejected = decode.decode_result_records(read_table(spark, data_dir, "messages"))
    _keep_rejects(spark, "decode-results", rejected)
    return rows


def alert_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert records as typed rows; records missing a required field are rejected."""
    rows, rejected = decode.decode_result_records(read_table(spark, data_dir, "messages"),
                                                  topic="inference-alerts", with_threshold=True)
    _keep_rejects(spark, "decode-alerts", rejected)
    return rows


def window_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window feature records of the env and power topics as typed rows."""
    rows, rejected = decode.decode_window_records(read_table(spark, data_dir, "messages"))
    _keep_rejects(spark, "decode-windows", rejected)
    return rows


def bridge_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward raw topic lines unchanged, keyed by their literal event id, to the raw topic."""
    keyed = decode.bridge_keys(read_table(spark, data_dir, "messages"))
    root = new_work_dir(spark, "bridge")
    stored = write_new_table(keyed, os.path.join(root, "lines"))
    store = TopicStore(root=os.path.join(root, "topics"))
    write_records_batch(as_records(stored, "rawframes", key=F.col("msg_key"),
                                   value=F.col("value")), store, "rawframes")
    return stored
