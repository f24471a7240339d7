"""A stream stopped after a committed batch and restarted equals the batch result."""

from __future__ import annotations

import os
import random
import time

import pytest

from telemetra import schemas
from telemetra.plans import streams
from telemetra.streaming import jobs
from telemetra.streaming.common import run_to_completion

from .reference import rows_of_spark


def made_up_frames(spark):
    """Made-up, on-time frames: 3 devices, 2 sensors, bursts 20 s apart over 4 minutes."""
    rows = []
    n = 0
    for device in ("d1", "d2", "d3"):
        for sensor in ("GRF", "TEMP"):
            for burst in range(12):
                for k in range(3):
                    t = 1_000_000 + burst * 20_000 + k * 1_500
                    payload = bytes([(n * 7 + j) % 256 for j in range(n % 5)])
                    rows.append((f"e{n:05d}", "v1", "RawFrame", device, sensor, "s1", t,
                                 t + 40, payload))
                    n += 1
    rows.sort(key=lambda r: r[7])
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_archive_can_be_partitioned_by_event_date(spark, tmp_path):
    frames = made_up_frames(spark)
    spool = str(tmp_path / "frames")
    frames.write.parquet(spool)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    stream = spark.readStream.schema(schemas.ENVELOPE).parquet(spool)
    run = jobs.start_sessionizer(stream, out, cp, partition_by_date=True)
    run_to_completion(*run.queries.values())
    archive = spark.read.parquet(os.path.join(out, "raw_archive"))
    assert archive.count() == frames.count()
    assert "event_date" in archive.columns
    assert os.path.isdir(os.path.join(out, "raw_archive", "event_date=1970-01-01"))


def stream_of_files(spark, folder, *files):
    """Made-up frames ``(event_id, sensor clock, arrival)`` as a stream of one file per batch."""
    for i, rows in enumerate(files):
        part = str(folder / f"part{i}")
        spark.createDataFrame([(e, "v1", "RawFrame", "d1", "GRF", "s1", t, arrival, bytes([1]))
                               for e, t, arrival in rows], schemas.ENVELOPE).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(os.path.join(part, name), (1_000_000 + i * 10, 1_000_000 + i * 10))
    return (spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", 1)
            .parquet(str(folder / "part*")))


def test_late_frames_do_not_repeat_an_emitted_session(spark, tmp_path):
    frames = stream_of_files(
        spark, tmp_path, [("a", 100_000, 1)], [("b", 120_000, 2)], [("c", 121_000, 3)],
        [("d", 104_000, 4), ("e", 108_000, 4), ("f", 113_000, 4), ("g", 117_000, 4)])
    run = jobs.start_sessionizer(frames, str(tmp_path / "out"), str(tmp_path / "cp"))
    run_to_completion(*run.queries.values())
    emitted = jobs.read_batches(spark, run.outputs["session_features"], schemas.SESSION_FEATURE)
    still_open = jobs.open_sessions(spark, run.checkpoints["sessions"])
    assert [(r.start_ts_ms, r["count"]) for r in emitted.collect()] == [(100_000, 1)]
    assert [(r.start_ts_ms, r.end_ts_ms, r["count"]) for r in still_open.collect()] == [(117_000, 121_000, 3)]
    assert run.report(spark).where("query = 'sessions'").first().dropped_late == 3


@pytest.mark.parametrize("seed", range(3))
def test_no_two_sessions_within_the_gap_for_any_order_of_files(spark, tmp_path, seed):
    """Made-up bursts whose files arrive out of order."""
    pick = random.Random(seed)
    times = [100_000 + burst * 9_000 + pick.randrange(0, 7_000, 500) for burst in range(9) for _ in range(4)]
    times.sort(key=lambda t: t + pick.randrange(12_000))
    rows = [(f"e{i}", t, i) for i, t in enumerate(times)]
    frames = stream_of_files(spark, tmp_path, *[rows[i:i + 9] for i in range(0, 36, 9)])
    run = jobs.start_sessionizer(frames, str(tmp_path / "out"), str(tmp_path / "cp"))
    run_to_completion(*run.queries.values())
    emitted = jobs.read_batches(spark, run.outputs["session_features"], schemas.SESSION_FEATURE)
    found = emitted.unionByName(jobs.open_sessions(spark, run.checkpoints["sessions"])).orderBy("start_ts_ms").collect()
    assert all(b.start_ts_ms - a.end_ts_ms > 5_000 for a, b in zip(found, found[1:]))
    counted, largest, kept = sum(r["count"] for r in found), 0, 0
    for i in range(0, 36, 9):
        kept += sum(t >= largest - 5_000 for t in times[i:i + 9])
        largest = max(largest, *times[i:i + 9])
    assert counted >= kept  # a frame that is not late is never dropped


def test_totals_cover_more_batches_than_spark_remembers(spark, tmp_path):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    try:
        files = [[(f"e{i}", 100_000 + 20_000 * i, i), (f"late{i}", 50_000, i)] for i in range(6)]
        run = jobs.start_sessionizer(stream_of_files(spark, tmp_path, *files), str(tmp_path / "out"), str(tmp_path / "cp"))
        run_to_completion(*run.queries.values())
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert len(run.queries["sessions"].recentProgress) <= 2
    report = {r["query"]: r for r in run.report(spark).collect()}
    assert report["sessions"].dropped_late == 4 and report["sessions"].input_rows == 12
    assert report["archive"].input_rows == 12
    # A further run adds to the totals.
    again = jobs.start_sessionizer(spark.readStream.schema(schemas.ENVELOPE).parquet(str(tmp_path / "part*")),
                                   str(tmp_path / "out"), str(tmp_path / "cp"))
    run_to_completion(*again.queries.values())
    assert again.report(spark).where("query = 'sessions'").first().input_rows == 12


def test_earliest_copy_of_several_files_in_one_batch(spark, tmp_path):
    stream_of_files(
        spark, tmp_path, [("a", 100_000, 900), ("n", 0, 500_000)], [("a", 100_000, 400), ("n", 0, 300_000)],
        [("a", 100_000, 700), ("b", 101_000, 800), ("n", 0, 400_000)])
    frames = spark.readStream.schema(schemas.ENVELOPE).parquet(str(tmp_path / "part*"))
    run = jobs.start_dedup(frames, str(tmp_path / "out"), str(tmp_path / "cp"))
    run_to_completion(*run.queries.values())
    passed = jobs.read_batches(spark, run.outputs["frames"], schemas.ENVELOPE)
    held = jobs.held_frames(spark, run.checkpoints["dedup"])
    assert sorted((r.event_id, r.ingest_timestamp_ms) for r in passed.unionByName(held).collect()) == [
        ("a", 400), ("b", 800), ("n", 300_000)]


def test_repeats_without_a_sensor_clock_are_dropped_whenever_they_come(spark, tmp_path):
    frames = stream_of_files(
        spark, tmp_path, [("a", 0, 100_000), ("b", 100_000, 100_000)], [("c", 900_000, 900_000)],
        [("a", 0, 950_000), ("b", 100_000, 950_000), ("d", 0, 950_000)])
    run = jobs.start_dedup(frames, str(tmp_path / "out"), str(tmp_path / "cp"))
    run_to_completion(*run.queries.values())
    got = jobs.read_batches(spark, run.outputs["frames"], schemas.ENVELOPE).unionByName(
        jobs.held_frames(spark, run.checkpoints["dedup"]))
    assert sorted((r.event_id, r.ingest_timestamp_ms) for r in got.collect()) == [
        ("a", 100_000), ("b", 100_000), ("c", 900_000), ("d", 950_000)]


def test_second_run_in_one_folder_repeats_nothing(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (streams.run_sessionizer, streams.run_env_aggregator, streams.run_stream_dedup,
                streams.run_feature_base, streams.end_to_end_stream_job):
        folder = str(tmp_path / job.__name__)
        first = rows_of_spark(job(spark, data_dir, work_dir=folder))
        assert first and rows_of_spark(job(spark, data_dir, work_dir=folder)) == first
