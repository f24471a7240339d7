"""Totals of a stream's batches, kept for as long as the stream runs and across restarts.

Spark itself remembers the last hundred batches of a query.  A listener hears of every batch, adds it up and stores
the sums, so a report is right for runs of any length, and also after a crash.
"""

from __future__ import annotations

import json
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

TOTALS = "query string, batches bigint, input_rows bigint, dropped_late bigint, watermark timestamp"


class BatchTotals(StreamingQueryListener):
    """Adds up the batches of the queries it follows; each run of a query has one small file."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._followed: dict[str, tuple[str, str]] = {}
        self._runs: dict[str, dict] = {}
        self._ended: dict[str, threading.Event] = {}

    def follow(self, name: str, label: str, folder: str) -> None:
        """Store the totals of the query called ``name`` in ``folder``, under ``label``; call before it starts."""
        self._followed[name] = label, folder
        self._ended[name] = threading.Event()

    def wait(self, name: str, seconds: float = 60) -> bool:
        """Wait until the last batch of a stopped query has been heard of."""
        return self._ended[name].wait(seconds)

    def onQueryStarted(self, event) -> None:
        if event.name in self._followed:
            label, folder = self._followed[event.name]
            self._runs[str(event.runId)] = {
                "name": event.name, "folder": folder, "file": None,
                "totals": {"query": label, "batches": 0, "input_rows": 0, "dropped_late": 0, "watermark": None}}

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        run = self._runs.get(str(progress.runId))
        if run is None:
            return
        totals = run["totals"]
        totals["batches"] += 1
        totals["input_rows"] += progress.numInputRows
        totals["dropped_late"] += sum(o.numRowsDroppedByWatermark for o in progress.stateOperators)
        totals["watermark"] = (progress.eventTime or {}).get("watermark") or totals["watermark"]
        self._store(run, f"{progress.runId}-{totals['batches']}.json")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        run = self._runs.pop(str(event.runId), None)
        if run:
            self._ended[run["name"]].set()

    def _store(self, run: dict, name: str) -> None:
        """Write the new totals, then take away those they replace."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(run["folder"]).getFileSystem(self.spark._jsc.hadoopConfiguration())
        written = path(os.path.join(run["folder"], f"_{name}"))
        out = files.create(written)
        out.write(bytearray(json.dumps(run["totals"]).encode()))
        out.close()
        files.rename(written, path(os.path.join(run["folder"], name)))
        if run["file"]:
            files.delete(path(os.path.join(run["folder"], run["file"])), False)
        run["file"] = name


_LISTENERS: dict[str, BatchTotals] = {}


def batch_totals(spark: SparkSession) -> BatchTotals:
    """The session's listener, added at the first call."""
    key = f"{spark.sparkContext.applicationId}-{id(spark._jsparkSession)}"
    if key not in _LISTENERS:
        _LISTENERS[key] = BatchTotals(spark)
        spark.streams.addListener(_LISTENERS[key])
    return _LISTENERS[key]


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each query that stored totals in ``folder``, over all its runs."""
    return spark.read.schema(TOTALS).json(folder).groupBy("query").agg(
        *[F.sum(c).alias(c) for c in ("batches", "input_rows", "dropped_late")], F.max("watermark").alias("watermark"))
