"""Topic streams: where they start, how they go on after a stop, and the live buffer they keep."""

from __future__ import annotations

import os
import random
from datetime import datetime, timezone

import pytest

from telemetra import schemas
from telemetra.plans import streams, tables
from telemetra.plans.reference_sql import reference_sql
from telemetra.sources.topics import EARLIEST, LATEST, stream_topics
from telemetra.streaming import live_buffer
from telemetra.streaming.common import run_to_completion

from .reference import assert_same, duck, rows_of_spark


def message(topic, partition, offset, second, value=b"{}"):
    """A made-up message."""
    moment = datetime.fromtimestamp(1_790_000_000 + second, timezone.utc)
    return topic, partition, offset, moment, None, None, value


def add_file(spark, folder, rows, at):
    """Append one file of messages to a topic folder, modified at ``at``, so that files come in order."""
    path = os.path.join(folder, "messages.parquet")
    before = set(os.listdir(path)) if os.path.isdir(path) else set()
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(path)
    for name in set(os.listdir(path)) - before:
        os.utime(os.path.join(path, name), (1_000_000 + at, 1_000_000 + at))


FIRST = [message("a", 0, 5, 10), message("a", 0, 6, 30), message("a", 0, 7, 20), message("a", 1, 0, 5),
         message("b", 0, 0, 99), message("A", 0, 0, 99)]
LATER = [message("a", 0, 8, 1), message("a", 1, 1, 50), message("a", 2, 0, 2), message("b", 0, 1, 100)]


@pytest.mark.parametrize("start,first,later", [
    (EARLIEST, {(0, 5), (0, 6), (0, 7), (1, 0)}, {(0, 8), (1, 1), (2, 0)}),
    (LATEST, set(), {(0, 8), (1, 1), (2, 0)}),
    # Offset 7 is older than the start, but comes after a message that is not.
    (datetime.fromtimestamp(1_790_000_025, timezone.utc), {(0, 6), (0, 7)}, {(0, 8), (1, 1), (2, 0)})])
def test_start_and_resume(spark, tmp_path, start, first, later):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    add_file(spark, data, FIRST, 1)

    def replayed(begin):
        rows = streams.run_topic_replay(spark, data, ["a"], begin, work).collect()
        assert len(rows) == len({(r.topic, r.partition, r.offset) for r in rows})
        return {(r.partition, r.offset) for r in rows if r.topic == "a"}

    assert replayed(start) == first
    add_file(spark, data, LATER, 2)
    # The start is ignored now: what was committed counts.
    assert replayed(EARLIEST) == first | later
    assert replayed(LATEST) == first | later


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_reference(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(streams.run_topic_replay(spark, data_dir), duck(data_dir), reference_sql.load("topic_replay"))


def test_buffer_equals_batch_view(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    buffer = streams.run_live_buffer(spark, data_dir)
    assert buffer.count() == 250
    view = tables.live_snapshot_report(spark, data_dir, topic="all", search="", limit="100")
    first = buffer.filter("position <= 100").select(*view.columns)
    assert rows_of_spark(first) == rows_of_spark(view)


def test_buffer_after_every_batch(spark, tmp_path):
    """Messages in any order and split, one of them twice, and a stop in between."""
    pick = random.Random(2)
    rows = [message(pick.choice("ab"), 0, i, pick.randrange(40), pick.choice([None, b"x"])) for i in range(40)]
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    for i in range(4):
        add_file(spark, data, rows[i * 10:i * 10 + 10] + rows[:i], i)
        stream = stream_topics(spark, data, work, max_files_per_trigger=1)
        run = live_buffer.start_live_buffer(stream, work, work, size=12)
        run_to_completion(*run.queries.values())
        got = live_buffer.read_live_buffer(spark, run.outputs["buffer"]).orderBy("position").collect()
        newest = sorted(rows[:i * 10 + 10], key=lambda r: (r[3], r[0], r[1], r[2]), reverse=True)[:12]
        assert [(r.topic, r.offset) for r in got] == [(r[0], r[2]) for r in newest]
        assert [r.position for r in got] == list(range(1, len(got) + 1))


def test_latest_start_leaves_the_buffer_empty(spark, tmp_path):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    add_file(spark, data, FIRST, 1)
    assert streams.run_live_buffer(spark, data, LATEST, work).count() == 0
    add_file(spark, data, LATER, 2)
    assert streams.run_live_buffer(spark, data, LATEST, work).count() == 4
