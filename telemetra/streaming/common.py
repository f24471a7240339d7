"""Helpers shared by the streaming jobs: file-table streams, runs to completion, progress."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemetra import schemas


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream a stored table's closed Parquet files with its declared schema.

    A table stored as a folder is streamed directly; a table stored as one file
    is streamed from its parent folder with a file-name filter.  A long history is
    taken in batches of ``max_files_per_trigger`` files.
    """
    from telemetra.runtime import apply_job_conf

    apply_job_conf(spark)
    path = os.path.join(root, f"{name}.parquet")
    reader = spark.readStream.schema(schemas.TABLES[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster file system (not the local disk)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def stored_state(spark: SparkSession, checkpoint: str, operator: int = 0) -> DataFrame | None:
    """Keys and values a stateful operator held after its last batch; None before any batch."""
    if not _is_directory(spark, os.path.join(checkpoint, "state", str(operator))):
        return None
    return spark.read.format("statestore").option("operatorId", operator).load(checkpoint)


def run_to_completion(*queries: StreamingQuery) -> None:
    """Wait for finite (available-now) queries; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        exc = q.exception()
        if exc is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {exc}")


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; rewriting it on replay keeps sinks exactly-once."""
    return os.path.join(root, f"batch_id={batch_id}")


def query_name(base: str) -> str:
    """A name for one run of a streaming query; unique, so two runs may be active at once."""
    import uuid

    return f"{base}_{uuid.uuid4().hex[:8]}"
