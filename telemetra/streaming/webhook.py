"""Alert delivery: post each alert to a webhook; client errors become dead letters.

Delivery runs on the executors in Arrow batches (``mapInPandas``), one HTTP
call per alert, through a sender object that is shipped with the task.  An
answer of 2xx is delivered; 400, 401, 403, 404 and 409 are final and turn into
dead-letter records that keep the source coordinates; anything else raises,
so the micro-batch fails and is retried from the last committed offsets.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.streaming.common import batch_path, query_name
from telemetra.streaming.jobs import JobRun

# HTTP statuses that will not succeed on a retry: the alert becomes a dead letter.
FINAL_CLIENT_ERRORS = (400, 401, 403, 404, 409)

OUTCOME_SCHEMA = ("topic string, partition int, offset bigint, status int, outcome string, "
                  "error string, payload string")


class HttpSender:
    """POST a JSON body to ``url``; returns the HTTP status (errors included)."""

    def __init__(self, url: str, timeout_s: float = 10.0):
        self.url = url
        self.timeout_s = timeout_s

    def __call__(self, body: str) -> int:
        request = urllib.request.Request(self.url, data=body.encode("utf-8"), method="POST",
                                         headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
                return response.status
        except urllib.error.HTTPError as exc:
            return exc.code


class DeliveryError(RuntimeError):
    """A delivery failure that should fail the batch so it is retried."""


def _deliver_partition(sender: Callable[[str], int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, outcomes, errors = [], [], []
            for body in pdf["payload"]:
                if body is None:  # nothing to post
                    statuses.append(None)
                    outcomes.append("dead_letter")
                    errors.append("null value")
                    continue
                status = int(sender(body))
                if 200 <= status < 300:
                    statuses.append(status)
                    outcomes.append("delivered")
                    errors.append(None)
                elif status in FINAL_CLIENT_ERRORS:
                    statuses.append(status)
                    outcomes.append("dead_letter")
                    errors.append(f"HTTP {status}")
                else:
                    raise DeliveryError(f"webhook answered HTTP {status}")
            yield pd.DataFrame({
                "topic": pdf["topic"], "partition": pdf["partition"], "offset": pdf["offset"],
                "status": pd.array(statuses, "Int32"), "outcome": outcomes, "error": errors,
                "payload": pdf["payload"],
            })
    return run


def deliver_alerts(alerts: DataFrame, sender: Callable[[str], int]) -> DataFrame:
    """Post each alert record's JSON text; one outcome row per alert."""
    bodies = alerts.select("topic", "partition", "offset",
                           F.col("value").cast("string").alias("payload"))
    return bodies.mapInPandas(_deliver_partition(sender), OUTCOME_SCHEMA)


def dead_letter_records(outcomes: DataFrame) -> DataFrame:
    """``{error, kafka{topic, partition, offset}, payload}`` for alerts that were refused."""
    return outcomes.filter(F.col("outcome") == "dead_letter").select(
        "error",
        F.struct("topic", "partition", "offset").alias("kafka"),
        "payload",
    )


def start_alert_webhook(messages: DataFrame, sender: Callable[[str], int], out_root: str,
                        checkpoint: str, topic: str = "inference-alerts",
                        trigger: dict | None = None) -> JobRun:
    """Stream alert records to the webhook; write outcomes and dead letters per batch."""
    outcomes_dir = os.path.join(out_root, "outcomes")
    letters_dir = os.path.join(out_root, "dead_letters")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The stored outcomes are read back, so that nothing makes an alert go out twice.
        path = batch_path(outcomes_dir, batch_id)
        deliver_alerts(batch, sender).write.mode("overwrite").parquet(path)
        outcomes = batch.sparkSession.read.schema(OUTCOME_SCHEMA).parquet(path)
        (dead_letter_records(outcomes).select(F.to_json(F.struct("error", "kafka", "payload"))
                                              .alias("value"))
         .write.mode("overwrite").parquet(batch_path(letters_dir, batch_id)))

    query = (messages.filter(F.col("topic") == topic).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(handle)
             .trigger(**(trigger or {"availableNow": True}))
             .queryName(query_name("alert_webhook")).start())
    return JobRun({"webhook": query}, {"outcomes": outcomes_dir, "dead_letters": letters_dir})

