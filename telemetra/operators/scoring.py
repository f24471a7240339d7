"""Scoring health sessions: feature vectors, the variance model, a pluggable model, alerts.

Everything here is a narrow, per-row step that runs after the session
aggregate: no shuffle.  The default model is pure column arithmetic; a
user-supplied model runs as an Arrow-batched pandas UDF on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from telemetra.functions.core import key_hash
from telemetra.sensors import HEALTH_SENSORS

# Session feature columns, in the order the scoring vector uses them.
VECTOR_FIELDS = ("duration_ms", "peak_payload_bytes", "mean_payload_bytes", "std_payload_bytes",
                 "impulse_payload_bytes", "count", "contact_ratio", "loading_rate")

DEFAULT_MODEL_VERSION = "fallback-v1"
DEFAULT_THRESHOLD = 0.8
# Labels of a classifier's output positions, in order.
CLASS_LABELS = ("Normal", "Anomaly", "Critical")

RESULT_COLUMNS = ("event_id", "device_id", "session_id", "sensor_type", "model_version", "label",
                  "score", "start_ts_ms", "end_ts_ms")
ALERT_COLUMNS = ("event_id", "device_id", "session_id", "sensor_type", "model_version", "label",
                 "score", "threshold", "start_ts_ms", "end_ts_ms")


def feature_vectors(features: DataFrame) -> DataFrame:
    """One scoring request per session: key, bounds, version and the eight-value vector."""
    return features.select(
        "device_id", "session_id", "sensor_type", "start_ts_ms", "end_ts_ms",
        "feature_schema_version",
        F.array(*[F.col(c).cast("double") for c in VECTOR_FIELDS]).alias("features"),
    )


def inference_gate(requests: DataFrame, sensors: Sequence[str] = HEALTH_SENSORS) -> DataFrame:
    """Keep requests whose upper-cased sensor type is listed; an empty list keeps nothing."""
    return requests.filter(F.upper(F.col("sensor_type")).isin(list(sensors)))


def variance_score(vector: Column) -> tuple[Column, Column]:
    """(score, label) of the default model: ``min(1, 10 * population variance)``.

    Computed in two passes (mean, then squared deviations).  A null or empty
    vector scores 0 with label ``Unknown``; a NaN variance scores 1.
    """
    n = F.size(vector)
    mean = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x) / n
    sq = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    var = sq / n
    empty = vector.isNull() | (n <= 0)
    score = (F.when(empty, F.lit(0.0))
             .when(F.isnan(var), F.lit(1.0))
             .otherwise(F.least(F.lit(1.0), var * F.lit(10.0))))
    label = (F.when(empty, F.lit("Unknown"))
             .when(score > 0.9, F.lit("Critical"))
             .when(score > 0.6, F.lit("Anomaly"))
             .otherwise(F.lit("Normal")))
    return score, label


def result_id() -> Column:
    """The stable id of a result: equal for one device, session, sensor and model version."""
    return F.concat(F.lit("inf-"), key_hash("device_id", "session_id", "sensor_type", "model_version"))


def alert_id(result: Column) -> Column:
    """The id of the alert that a result raises."""
    return F.concat(F.lit("alt-"), result)


def inference_results(requests: DataFrame, score: Column, label: Column,
                      model_version: Column | str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Results: request key and bounds, model version, label, score and a stable id.

    The id is ``inf-`` plus a hash of device, session, sensor and model version.
    """
    version = F.lit(model_version) if isinstance(model_version, str) else model_version
    scored = requests.select(
        "device_id", "session_id", "sensor_type", "start_ts_ms", "end_ts_ms",
        version.alias("model_version"), label.alias("label"), score.alias("score"),
    )
    return scored.select(
        result_id().alias("event_id"),
        *RESULT_COLUMNS[1:],
    )


def score_requests(requests: DataFrame) -> DataFrame:
    """Score requests with the default variance model."""
    score, label = variance_score(F.col("features"))
    return inference_results(requests, score, label)


def threshold_alerts(results: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """An alert for each result with ``score >= threshold``, whatever the label."""
    return results.filter(F.col("score") >= F.lit(threshold)).select(
        alert_id(F.col("event_id")).alias("event_id"),
        "device_id", "session_id", "sensor_type", "model_version", "label", "score",
        F.lit(float(threshold)).alias("threshold"), "start_ts_ms", "end_ts_ms",
    )


def argmax_label(scores: Column, labels: Sequence[str] = CLASS_LABELS) -> Column:
    """Label of the first maximum class score; positions past the label list print their index."""
    pos = F.array_position(scores, F.array_max(scores))  # 1-based, first occurrence
    names = F.array(*[F.lit(x) for x in labels])
    return F.coalesce(F.try_element_at(names, pos.cast("int")), (pos - 1).cast("string"))


def score_with_model(requests: DataFrame, predict: Callable, model_version: str,
                     labels: Sequence[str] = CLASS_LABELS) -> DataFrame:
    """Score requests with a user's batch predictor: FP32 vectors in, class scores out.

    ``predict`` maps a 2-D float32 numpy array (one row per request) to a 2-D
    array of class scores.  It runs on executors over Arrow batches.  The
    label is the first maximum's class; the score is that maximum.
    """
    @pandas_udf("array<double>")
    def _predict(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        batch = np.stack([np.asarray(v, dtype=np.float32) for v in vectors])
        out = np.asarray(predict(batch), dtype=np.float64)
        return pd.Series([row.tolist() for row in out])

    with_scores = requests.withColumn("_class_scores", _predict(F.col("features")))
    score = F.array_max(F.col("_class_scores"))
    label = argmax_label(F.col("_class_scores"), labels)
    return inference_results(with_scores, score, label, model_version)


def train_session_classifier(requests: DataFrame, labels: DataFrame,
                             classes: Sequence[str] = CLASS_LABELS, max_iter: int = 100):
    """Fit a multinomial logistic regression on labelled scoring requests (distributed).

    ``labels`` carries the request key (device, session, sensor, start) and a
    ``label``.  Returns a batch predictor for :func:`score_with_model`: a
    function from a float32 matrix of vectors to class scores (softmax), holding
    only the fitted coefficients, so it ships cheaply to the executors.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    key = ["device_id", "session_id", "sensor_type", "start_ts_ms"]
    names = F.array(*[F.lit(c) for c in classes])
    finite = F.forall("features", lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    train = (requests.join(labels.select(*key, "label"), key)
             .filter(F.col("label").isin(list(classes)) & finite)
             .select(array_to_vector("features").alias("x"),
                     (F.array_position(names, F.col("label")) - 1).cast("double").alias("y")))
    model = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial",
                               maxIter=max_iter, standardization=True).fit(train)
    weights = model.coefficientMatrix.toArray()
    bias = model.interceptVector.toArray()

    def predict(batch):
        z = np.asarray(batch, dtype=np.float64) @ weights.T + bias
        z -= z.max(axis=1, keepdims=True)
        e = np.exp(z)
        return e / e.sum(axis=1, keepdims=True)

    return predict
