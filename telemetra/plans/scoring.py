"""Scoring stored sessions with a trained classifier instead of the variance rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators.dedup import latest_by_key
from telemetra.operators.scoring import (
    RESULT_COLUMNS,
    feature_vectors,
    inference_gate,
    score_with_model,
    train_session_classifier,
)
from telemetra.operators.tables import SESSION_NATURAL_KEY
from telemetra.sources.tables import read_table

MODEL_VERSION = "logreg-v1"


def health_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests of every stored health session (one per natural key)."""
    sessions = latest_by_key(read_table(spark, data_dir, "session_rows"),
                             list(SESSION_NATURAL_KEY), ["inserted_at", "event_id"])
    return inference_gate(feature_vectors(sessions))


def stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of stored results (newest per result id), keyed like the requests."""
    return latest_by_key(read_table(spark, data_dir, "result_rows"), ["event_id"],
                         ["created_at", "label"])


def score_with_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored health session scored by a classifier trained on the stored result labels.

    Training uses every session that has a stored label; held-out evaluation of
    the method is part of the tests.
    """
    requests = health_requests(spark, data_dir)
    labels = stored_labels(spark, data_dir)
    predict = train_session_classifier(requests, labels)
    return score_with_model(requests, predict, MODEL_VERSION).select(*RESULT_COLUMNS)
