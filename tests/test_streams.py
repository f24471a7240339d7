"""Streams equal their batch counterparts on the same input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from telemetra.operators.dedup import first_copy_per_event
from telemetra.plans import frames as frame_plans
from telemetra.plans import sessions as session_plans
from telemetra.plans import streams as stream_plans
from telemetra.sensors import ENV_SENSORS, POWER_SENSORS
from telemetra.sources.tables import read_table

from .reference import rows_of_spark


def test_sessionizer_equals_batch_sessions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    streamed = stream_plans.run_sessionizer(spark, data_dir)
    batch = session_plans.session_features_report(spark, data_dir)
    assert rows_of_spark(streamed) == rows_of_spark(batch.select(*streamed.columns))


def test_aggregators_equal_batch_windows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    batch = frame_plans.window_means_report(spark, data_dir)
    for run, sensors in ((stream_plans.run_env_aggregator, ENV_SENSORS),
                         (stream_plans.run_power_aggregator, POWER_SENSORS)):
        streamed = run(spark, data_dir)
        want = batch.filter(F.col("sensor_type").isin(list(sensors)))
        assert rows_of_spark(streamed) == rows_of_spark(want.select(*streamed.columns))


def test_stream_dedup_keeps_each_event_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    streamed = stream_plans.run_stream_dedup(spark, data_dir)
    want = first_copy_per_event(read_table(spark, data_dir, "frames"))
    assert streamed.count() == streamed.select("event_id").distinct().count()
    assert rows_of_spark(streamed) == rows_of_spark(want.select(*streamed.columns))


def test_raw_ingest_stream_equals_batch(spark, data_root):
    from telemetra.operators.decode import ingest_raw_rows

    data_dir = os.path.join(data_root, "sf0.01")
    streamed = stream_plans.run_raw_ingest(spark, data_dir)
    batch, _ = ingest_raw_rows(read_table(spark, data_dir, "messages"))
    assert rows_of_spark(streamed) == rows_of_spark(batch.select(*streamed.columns))


def test_consumer_routes_every_message(spark, data_root):
    from telemetra.operators.decode import route_topics

    data_dir = os.path.join(data_root, "sf0.01")
    streamed = stream_plans.run_ingest_consumer(spark, data_dir)
    batch = route_topics(read_table(spark, data_dir, "messages"))
    assert rows_of_spark(streamed) == rows_of_spark(batch.select(*streamed.columns))
