"""Plan properties: where Python runs, what is broadcast, and order independence."""

from __future__ import annotations

import os
from hypothesis import strategies as st
from telemetra.plans import frames as frame_plans
from telemetra.plans import sessions as session_plans
from telemetra.plans import tables as table_plans


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_at_a_time_python(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for query in (session_plans.session_features_report, frame_plans.window_means_report,
                  frame_plans.readings_report, table_plans.history_search_report,
                  table_plans.compact_raw_archive_job):
        assert "BatchEvalPython" not in plan_text(query(spark, data_dir))


def test_json_and_window_paths_stay_in_the_jvm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for query in (frame_plans.window_means_report, frame_plans.readings_report,
                  frame_plans.reading_quality_report, table_plans.table_counts_report):
        assert "EvalPython" not in plan_text(query(spark, data_dir))


def test_routing_broadcasts_profiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = plan_text(frame_plans.routed_frames(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


frame_rows = st.lists(
    st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["GRF", "TEMP"]),
              st.integers(min_value=0, max_value=40_000),
              st.binary(min_size=0, max_size=6)),
    min_size=1, max_size=40)


def test_spool_lines_are_parsed_once(spark):
    """Made-up spool lines: a record's text is not parsed again for each of its fields."""
    from telemetra.sources.backlog import read_spool_lines, split_spool_lines
    fields = ("event_id", "schema_version", "event_type", "device_id", "sensor_type", "session_id")
    line = "{" + "".join(f'"{f}":"x",' for f in fields) + '"sensor_timestamp_ms":1,"ingest_timestamp_ms":2,"payload_b64":"%s"}'
    lines = spark.createDataFrame([(line % "AAE=", "a"), (line % "!", "b"), ("no", "c")], "value string, file string")
    good, bad = split_spool_lines(read_spool_lines(lines))
    assert [bytes(r.payload) for r in good.collect()] == [b"\x00\x01"]
    assert {(r.file, r.reason) for r in bad.collect()} == {("b", "payload_b64 is not valid base64"), ("c", "not a JSON object")}
    for df in good, bad:
        assert 1 <= df._jdf.queryExecution().optimizedPlan().toString().count("end-of-text") <= 8
