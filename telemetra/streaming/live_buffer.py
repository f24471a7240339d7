"""The live view's buffer: the newest topic messages, stored anew after every batch of a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.operators.history import inspect_messages
from telemetra.sources.tables import read_if_written
from telemetra.streaming.common import batch_path, delete_path, query_name
from telemetra.streaming.jobs import JobRun

BUFFER_SIZE = 250
MESSAGE_KEY = ("topic", "partition", "offset")


def _newest_first() -> list:
    return [F.col(c).desc() for c in ("msg_ts", *MESSAGE_KEY)]


def newest_messages(messages: DataFrame, size: int = BUFFER_SIZE) -> DataFrame:
    """The ``size`` newest messages, each once.  They are chosen by their keys, so other messages' values do not move."""
    newest = messages.select("msg_ts", *MESSAGE_KEY).distinct().orderBy(*_newest_first()).limit(size)
    return messages.join(F.broadcast(newest.select(*MESSAGE_KEY)), list(MESSAGE_KEY)).dropDuplicates(
        list(MESSAGE_KEY)).select(*messages.columns)


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches whose buffer was stored whole."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "batch_id=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def start_live_buffer(messages: DataFrame, out_root: str, checkpoint: str, size: int = BUFFER_SIZE,
                      trigger: dict | None = None) -> JobRun:
    """Keep the newest messages of a stream: each batch is merged with the buffer of the batch before.

    A buffer is a folder of its own and counts once it is whole, so readers never see half an update, and a batch that runs
    again after a stop finds the same buffer before it.  Those that this run has stored are removed two batches later.
    """
    folder = os.path.join(out_root, "buffer")
    made: list[int] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [v for v in _versions(spark, folder) if v < batch_id]
        before = read_if_written(spark, batch_path(folder, earlier[-1] if earlier else -1), schemas.MESSAGE)
        kept = newest_messages(newest_messages(batch, size).unionByName(before), size)
        kept.coalesce(1).write.mode("overwrite").parquet(batch_path(folder, batch_id))
        made.append(batch_id)
        if len(made) > 2:
            delete_path(spark, batch_path(folder, made.pop(0)))

    query = (messages.writeStream.option("checkpointLocation", os.path.join(checkpoint, "buffer"))
             .foreachBatch(update).trigger(**(trigger or {"availableNow": True}))
             .queryName(query_name("live_buffer")).start())
    return JobRun({"buffer": query}, {"buffer": folder})


def read_live_buffer(spark: SparkSession, folder: str) -> DataFrame:
    """The last whole buffer in the inspector format, newest first by ``position``."""
    versions = _versions(spark, folder)
    rows = read_if_written(spark, batch_path(folder, versions[-1] if versions else -1), schemas.MESSAGE)
    shown = inspect_messages(rows)
    order = [F.col(c).desc() for c in ("timestamp", *MESSAGE_KEY)]
    return shown.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *MESSAGE_KEY, "id",
                        "event_type", "device_id", "timestamp", "size_bytes", "summary", "payload")
