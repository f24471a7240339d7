"""Failure handling: write retries ending in dead letters, and webhook answers that fail a batch."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from telemetra import schemas
from telemetra.streaming.common import run_to_completion
from telemetra.streaming.topic_jobs import start_ingest_consumer
from telemetra.streaming.webhook import start_alert_webhook


def message_folder(spark, path, rows):
    # Made-up topic records for the failure tests.
    spark.createDataFrame(rows, schemas.MESSAGE).write.parquet(path)
    return spark.readStream.schema(schemas.MESSAGE).parquet(path)


def test_failed_writes_become_dead_letters(spark, tmp_path):
    rows = [("inference-results", 0, 1, None, None, None, b'{"a":1}'),
            ("rawframes", 0, 2, None, None, None, b'{"b":2}')]
    stream = message_folder(spark, str(tmp_path / "in"), rows)
    tables, letters = str(tmp_path / "tables"), str(tmp_path / "letters")
    attempts = []

    def flaky_writer(df, path):
        attempts.append(path)
        if "inference_results" in path:
            raise OSError("store unavailable")
        df.write.mode("overwrite").parquet(path)

    run = start_ingest_consumer(stream, tables, str(tmp_path / "cp"), letters,
                                pause_s=0.0, writer=flaky_writer)
    run_to_completion(*run.queries.values())
    assert sum("inference_results" in p for p in attempts) == 3
    assert spark.read.parquet(os.path.join(tables, "rawframes")).count() == 1
    dead = [json.loads(r.value) for r in
            spark.read.parquet(os.path.join(letters, "inference_results")).collect()]
    assert len(dead) == 1
    assert dead[0]["original_topic"] == "inference-results"
    assert "store unavailable" in dead[0]["error"] and dead[0]["payload"] == '{"a":1}'


def test_server_errors_fail_the_batch(spark, tmp_path):
    rows = [("inference-alerts", 0, 1, None, None, None, b'{"event_id":"x"}')]
    stream = message_folder(spark, str(tmp_path / "in"), rows)

    def down(body: str) -> int:
        # Made-up receiver that is unavailable.
        return 503

    run = start_alert_webhook(stream, down, str(tmp_path / "out"), str(tmp_path / "cp"))
    with pytest.raises(StreamingQueryException):
        run_to_completion(*run.queries.values())
    # Nothing was committed, so a restart retries the same alerts.
    assert not os.path.exists(os.path.join(str(tmp_path / "cp"), "commits", "0"))
