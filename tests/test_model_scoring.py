"""Scoring with a trained classifier: held-out accuracy on labels that follow a known rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from telemetra import schemas
from telemetra.operators.scoring import score_with_model, train_session_classifier


def made_up_requests(spark, n=600, seed=7):
    """Made-up scoring requests whose label depends on the peak and contact ratio."""
    rng = random.Random(seed)
    requests, labels = [], []
    for i in range(n):
        peak = rng.uniform(0, 255)
        contact = rng.uniform(0, 1)
        features = [rng.uniform(0, 5000), peak, rng.uniform(0, 100), rng.uniform(0, 50),
                    rng.uniform(0, 1e5), float(rng.randint(1, 50)), contact, rng.uniform(-5, 5)]
        label = "Critical" if peak > 170 else ("Anomaly" if contact > 0.6 else "Normal")
        requests.append((f"d{i % 9}", f"s{i}", "GRF", 1000 + i, 2000 + i, "v1", features))
        labels.append((f"d{i % 9}", f"s{i}", "GRF", 1000 + i, label))
    req = spark.createDataFrame(requests, schemas.REQUEST)
    lab = spark.createDataFrame(labels, "device_id string, session_id string, sensor_type string, "
                                        "start_ts_ms bigint, label string")
    return req, lab


def test_held_out_accuracy(spark):
    requests, labels = made_up_requests(spark)
    held_out = F.pmod(F.xxhash64("session_id"), F.lit(5)) == 0
    predict = train_session_classifier(requests.filter(~held_out), labels)
    scored = score_with_model(requests.filter(held_out), predict, "test-model")
    joined = scored.join(labels.withColumnRenamed("label", "truth"),
                         ["device_id", "session_id", "sensor_type", "start_ts_ms"])
    rows = joined.select("label", "truth", "score", "model_version").collect()
    assert len(rows) > 80
    accuracy = sum(r.label == r.truth for r in rows) / len(rows)
    assert accuracy >= 0.85
    assert all(0.0 <= r.score <= 1.0 and r.model_version == "test-model" for r in rows)
