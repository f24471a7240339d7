"""History search against the plain rule: deduplicate the whole table, then search."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from telemetra.functions.core import key_hash
from telemetra.functions.text import any_contains_ci
from telemetra.operators import history
from telemetra.operators.dedup import latest_by_key
from telemetra.operators.tables import SESSION_NATURAL_KEY, WINDOW_NATURAL_KEY
from telemetra.plans.tables import history_search_report
from telemetra.sources.tables import read_table

from .reference import rows_of_spark

TABLES = {
    "raw_archive": (["event_id"], ["ts", "payload"], "ts", lambda: F.col("event_id"),
                    ["event_id", "payload"]),
    "session_rows": (list(SESSION_NATURAL_KEY), ["inserted_at", "event_id"], "inserted_at",
                     lambda: F.col("event_id"),
                     ["event_id", "device_id", "session_id", "sensor_type"]),
    "result_rows": (["event_id"], ["created_at", "label"], "created_at",
                    lambda: F.col("event_id"),
                    ["event_id", "device_id", "session_id", "label", "model_version"]),
    "alert_rows": (["event_id"], ["created_at", "label"], "created_at",
                   lambda: key_hash("device_id", "session_id", "sensor_type", "model_version"),
                   ["device_id", "session_id", "label", "model_version"]),
    "env_windows": (list(WINDOW_NATURAL_KEY), ["inserted_at", "count"], "inserted_at",
                    lambda: key_hash(*WINDOW_NATURAL_KEY), ["device_id", "sensor_type"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(TABLES))
@pytest.mark.parametrize("search,limit", [("HUB-5a1f", 50), ("", 7), ("a", 200), ("e", 1)])
def test_newest_matches_equal_plain_rule(spark, data_root, folder, table, search, limit):
    key, order, time_col, rank_id, searched = TABLES[table]
    rows = read_table(spark, os.path.join(data_root, folder), table)
    match = any_contains_ci([F.col(c) for c in searched], search)
    plain = latest_by_key(rows, key, order).filter(match)
    fast = history.current_matches(rows, key, order, time_col, match)

    def top(df):
        return df.orderBy(F.col(time_col).desc_nulls_last(),
                          rank_id().asc_nulls_first()).limit(limit)

    assert rows_of_spark(top(fast)) == rows_of_spark(top(plain))


def test_times_do_not_depend_on_the_time_zone_of_this_machine(spark, monkeypatch):
    """An hour that summer time repeats keeps its place."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        raw = spark.sql("""SELECT 'e1' AS event_id, TIMESTAMP '2026-11-01 06:30:00 UTC' AS ts, 'p' AS payload""")
        kept = history.current_matches(raw, ["event_id"], ["ts", "payload"], "ts", F.lit(True))
        assert kept.select(F.unix_seconds("ts")).first()[0] == 1793514600
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("search,limit", [("HUB-5a1f", "50"), ("", "35")])
def test_search_of_all_tables_merges_the_newest_of_each(spark, data_root, search, limit):
    data_dir = os.path.join(data_root, "sf0.01")
    merged = history_search_report(spark, data_dir, search=search, limit=limit).orderBy("position").collect()
    assert [r.position for r in merged] == list(range(1, len(merged) + 1))
    assert all(a.timestamp >= b.timestamp for a, b in zip(merged, merged[1:]))
    found = 0
    for topic in ("rawframes", "session-features", "inference-results", "inference-alerts", "env-features", "power-features"):
        own = history_search_report(spark, data_dir, topic, search, limit).orderBy("position").collect()
        kept = [r.id for r in merged if r.topic == topic]
        assert kept == [r.id for r in own[:len(kept)]]
        assert all(r.timestamp <= merged[-1].timestamp for r in own[len(kept):])
        found += len(own)
    assert len(merged) == min(int(limit), found)
