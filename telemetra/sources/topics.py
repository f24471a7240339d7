"""Message topics: Kafka when brokers are configured, else folders of Parquet files.

Both forms carry Kafka's record columns, so jobs are written once against
``topic, partition, offset, msg_ts, msg_key, content_type, value``.  The
file form is what tests and offline backfills use; Spark does not tail files,
so a file topic is read as a finite stream of closed files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.core import ts_literal
from telemetra.plans_support import broadcast_if_small
from telemetra.sources.tables import read_table
from telemetra.streaming.common import path_exists, stream_table


@dataclass(frozen=True)
class TopicStore:
    """Where topics live: ``root`` folder for file topics, or Kafka ``bootstrap`` servers."""

    root: str | None = None
    bootstrap: str | None = None

    def path(self, topic: str) -> str:
        return os.path.join(self.root, topic)


def _from_kafka(df: DataFrame) -> DataFrame:
    content_type = F.expr(
        "CAST(element_at(filter(headers, h -> lower(h.key) = 'content-type'), 1).value AS STRING)")
    return df.select(
        "topic", "partition", "offset", F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"), content_type.alias("content_type"), "value")


EARLIEST, LATEST = "earliest", "latest"


def first_offsets(messages: DataFrame, start: str | datetime) -> DataFrame:
    """Where to begin in each topic partition of ``messages``: ``topic, partition, first_offset``.

    ``start`` is ``earliest``, ``latest`` (after the last message there is) or a time with its zone: the smallest
    offset whose message is no older.  A partition without such a message begins after its last one.
    """
    after_all = F.max("offset") + 1
    if start == EARLIEST:
        first = F.min("offset")
    elif start == LATEST:
        first = after_all
    else:
        first = F.coalesce(F.min(F.when(F.col("msg_ts") >= ts_literal(start), F.col("offset"))), after_all)
    return messages.groupBy("topic", "partition").agg(first.alias("first_offset"))


def _kafka_start(start: str | datetime) -> dict[str, str]:
    if isinstance(start, str):
        return {"startingOffsets": start}
    return {"startingTimestamp": str(int(start.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": "latest"}


def stream_topics(spark: SparkSession, messages_root: str, checkpoint: str, topics: Sequence[str] | None = None,
                  start: str | datetime = EARLIEST, store: TopicStore | None = None,
                  max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream message rows of the named topics, or of all, from ``start`` on in each topic partition.

    ``checkpoint`` is the folder where the query that reads this stream commits its progress.  The first offsets
    are stored there too, so after a stop the stream goes on from what was committed, whatever ``start`` says then.
    Reads Kafka if ``store`` names brokers, else the table ``messages`` under ``messages_root``, to which new files
    may be added.  A topic partition that first appears later is read from its first message.
    """
    if store is not None and store.bootstrap:
        reader = (spark.readStream.format("kafka").options(**_kafka_start(start))
                  .option("kafka.bootstrap.servers", store.bootstrap).option("includeHeaders", "true"))
        named = {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        return _from_kafka(reader.options(**named).load())

    def chosen(messages: DataFrame) -> DataFrame:
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages

    stream = chosen(stream_table(spark, messages_root, "messages", max_files_per_trigger))
    offsets = os.path.join(checkpoint, "first_offsets")
    if not path_exists(spark, os.path.join(offsets, "_SUCCESS")):
        found = first_offsets(chosen(read_table(spark, messages_root, "messages")), start)
        found.coalesce(1).write.mode("overwrite").parquet(offsets)
    begins = spark.read.schema("topic string, partition int, first_offset bigint").parquet(offsets)
    rows = stream.join(broadcast_if_small(begins), ["topic", "partition"], "left")
    return rows.filter(F.col("offset") >= F.coalesce("first_offset", F.lit(0))).select(*stream.columns)


def as_records(df: DataFrame, topic: str, key=None, value=None) -> DataFrame:
    """Shape rows as topic records: ``topic``, string ``key`` and JSON ``value``."""
    key_col = key if key is not None else F.lit(None).cast("string")
    value_col = value if value is not None else F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(F.lit(topic).alias("topic"), key_col.cast("string").alias("key"),
                     value_col.cast("string").alias("value"))


def write_records_batch(records: DataFrame, store: TopicStore, topic: str) -> None:
    """Append ``topic, key, value`` records to a topic (one batch)."""
    if store.bootstrap:
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", store.bootstrap).option("topic", topic).save())
        return
    records.select("topic", "key", "value").write.mode("append").parquet(store.path(topic))
