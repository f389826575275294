"""The batch job's stored stages, and the incremental job's restart and replay behaviour."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from tests.fixtures import build_platoons
from trackmine.operators import detect
from trackmine.plans import batch, jobs
from trackmine.plans.store import superseded_runs
from trackmine.schemas import EGO_TRAJECTORY
from trackmine.sources.stored import decode_payload, read_event_tables
from trackmine.sources.tables import track_points
from trackmine.streaming import incremental


@pytest.fixture(scope="module")
def platoons(data_root):
    return build_platoons(data_root)


def _sample_keys(df):
    return sorted((r.recording_id, r.scenario_type, r.ego_id, r.event_start_frame, r.cutin_frame,
                   r.ego_trajectory, r.surrounding_vehicles) for r in df.collect())


def test_batch_run_stores_every_stage_and_reruns_in_place(spark, platoons, out_dir):
    points = track_points(spark, platoons)
    summary = {r.recording_id: r for r in batch.run_batch(spark, points, None, out_dir).collect()}
    assert set(summary) == {1, 2}
    for r in summary.values():
        assert r.status == "ok" and r.events == 63 and r.samples == 53
        assert (r.car_following_events, r.onramp_merge_events, r.lane_cutin_events) == (52, 7, 4)
        assert r.skipped_events == 10
    first = batch.read_stored_samples(spark, out_dir)
    assert first.count() == 106
    first_keys = _sample_keys(first)
    (run,) = os.listdir(f"{out_dir}/clean")
    parts = sorted(p for p in os.listdir(f"{out_dir}/clean/{run}") if p[len("recording_id="):].isdigit())
    assert parts == ["recording_id=1", "recording_id=2"]
    events = batch.read_stored_events(spark, out_dir)
    assert events.count() == 126
    # rerunning one recording replaces its rows and leaves the other recording alone
    batch.run_batch(spark, points.filter("recording_id = 1"), None, out_dir, ingested_at="rerun")
    again = batch.read_stored_samples(spark, out_dir)
    assert again.count() == 106
    stamps = {r.recording_id: r.ingested_at for r in again.select("recording_id", "ingested_at").distinct().collect()}
    assert stamps[1] == "rerun" and stamps[2] != "rerun"
    assert first_keys == _sample_keys(again)


def test_stopped_rerun_changes_nothing(spark, platoons, out_dir, monkeypatch):
    """A rerun that stops before any of its writes leaves the earlier rows readable."""
    points = track_points(spark, platoons).filter("recording_id = 1")
    batch.run_batch(spark, points, None, out_dir, ingested_at="first")
    want, events = _sample_keys(batch.read_stored_samples(spark, out_dir)), batch.read_stored_events(spark, out_dir).count()
    writes, write = [], DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if path.startswith(out_dir):
            writes.append(path)
            if len(writes) == stop:
                raise InterruptedError(path)
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    for stop in range(1, 20):
        writes.clear()
        try:
            batch.run_batch(spark, points, None, out_dir, ingested_at=f"rerun {stop}")
            break
        except InterruptedError:
            stored = batch.read_stored_samples(spark, out_dir)
            assert _sample_keys(stored) == want and {r.ingested_at for r in stored.collect()} == {"first"}
            assert batch.read_stored_events(spark, out_dir).count() == events
            assert [r.status for r in batch.read_summary(spark, out_dir).collect()] == ["ok"]
    assert stop > 6 and "summary" in writes[-1]
    stored = batch.read_stored_samples(spark, out_dir)
    assert _sample_keys(stored) == want and {r.ingested_at for r in stored.collect()} == {f"rerun {stop}"}
    # the first run and the stopped ones that stored clean tracks can go
    assert superseded_runs(spark, out_dir).count() == len(os.listdir(f"{out_dir}/clean")) - 1


def test_empty_and_eventless_recordings_get_a_status(spark, data_root, out_dir):
    folder = f"{data_root}/sf0.001"
    summary = jobs.run_summary(spark, folder).collect()
    statuses = {r.status for r in summary}
    assert statuses <= {"no_clean_rows", "no_events", "ok"}
    assert len(summary) == 22
    for r in summary:
        assert (r.status == "no_clean_rows") == (r.clean_rows == 0)


def test_fixed_run_counts_fixed_windows(spark, platoons, out_dir):
    points = track_points(spark, platoons)
    summary = batch.run_batch(spark, points, None, out_dir, windower="fixed").collect()
    stored = batch.read_stored_samples(spark, out_dir)
    assert sum(r.samples for r in summary) == stored.count() == jobs.samples_fixed(spark, platoons).count()


def test_incremental_equals_batch_after_restart_and_replay(spark, platoons):
    work = tempfile.mkdtemp(prefix="trackmine-stream-", dir="/tmp")
    arrivals = os.path.join(work, "arrivals")
    os.makedirs(arrivals)
    schema = "arrival_id bigint, recording_id bigint, uri string, received_at timestamp, size_bytes bigint"
    points = track_points(spark, platoons)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")

    def announce(name, rows):
        tmp = os.path.join(work, name)
        df = spark.createDataFrame(rows, schema).coalesce(1)
        df.write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(tmp, part), os.path.join(arrivals, f"{name}.parquet"))

    from datetime import datetime

    # made-up announcements: recording 1, then a replay of 1 (arriving late) and recording 2
    announce("a1", [(1, 1, "u1", datetime(2026, 1, 1, 10), 1)])
    incremental.process_arrivals(spark, arrivals, points, None, out, ckpt)
    after_first = batch.read_stored_samples(spark, out)
    assert {r.recording_id for r in after_first.select("recording_id").distinct().collect()} == {1}
    # a restart with the same checkpoint and no new files processes nothing
    incremental.process_arrivals(spark, arrivals, points, None, out, ckpt)
    announce("a2", [(2, 2, "u2", datetime(2026, 1, 1, 11), 1), (3, 1, "u1", datetime(2026, 1, 1, 9), 1)])
    incremental.process_arrivals(spark, arrivals, points, None, out, ckpt)
    final = batch.read_stored_samples(spark, out)
    assert final.count() == 106
    assert _sample_keys(final) == _sample_keys(jobs.samples_gap_aware(spark, platoons).withColumn(
        "ego_trajectory", F.to_json("ego_trajectory")).withColumn("surrounding_vehicles", F.to_json("surrounding_vehicles")))


def test_rerun_without_events_leaves_none(spark, platoons, out_dir):
    points = track_points(spark, platoons)
    batch.run_batch(spark, points, None, out_dir)
    # a rerun of recording 1 in which every vehicle is seen twice only
    short = points.filter("recording_id = 1 and Frame_ID <= 2")
    assert [r.events for r in batch.run_batch(spark, short, None, out_dir).collect()] == [0]
    for df in (batch.read_stored_samples(spark, out_dir), batch.read_stored_events(spark, out_dir)):
        assert {r.recording_id for r in df.select("recording_id").distinct().collect()} == {2}


def test_files_of_many_small_recordings_are_written_by_several_tasks(spark, out_dir):
    events = spark.range(400).selectExpr("id % 40 as recording_id", "'lane_cutin' as scenario_type", "id as ego_id")
    detect.write_events(events, f"{out_dir}/events")
    files = glob.glob(f"{out_dir}/events/scenario_type=lane_cutin/recording_id=[0-9]*/part-*")
    assert len(files) == 40 and len({os.path.basename(f).split("-")[1] for f in files}) > 4
    assert read_event_tables(spark, f"{out_dir}/events").count() == 400


@pytest.mark.parametrize("name", ["sink_samples", "event_table_scan", "scenario_run", "scenario_run_fixed", "incremental_samples"])
def test_stored_stages_without_detections(spark, data_root, name):
    """Recordings too small for any event give typed tables."""
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    assert df.schema["recording_id"].dataType.typeName() == "long"
    assert df.filter("scenario_type is null").count() == 0


def test_announced_recording_without_rows(spark, platoons, out_dir):
    schema = "arrival_id bigint, recording_id bigint, uri string, received_at timestamp, size_bytes bigint"
    spark.createDataFrame([(1, 77, "u", None, 1)], schema).write.parquet(f"{out_dir}/arrivals")
    incremental.process_arrivals(spark, f"{out_dir}/arrivals", track_points(spark, platoons), None, f"{out_dir}/out", f"{out_dir}/ckpt")
    assert batch.read_stored_samples(spark, f"{out_dir}/out").isEmpty()


def test_jobs_store_what_they_return(spark, platoons, out_dir):
    spark.conf.set(jobs.OUTPUT_KEY, out_dir)
    try:
        clean, events = jobs.clean_tracks(spark, platoons), jobs.all_events(spark, platoons)
        windows = jobs.samples_gap_aware(spark, platoons)
    finally:
        spark.conf.unset(jobs.OUTPUT_KEY)
    found = {name.split("_")[0]: f"{out_dir}/{name}" for name in os.listdir(out_dir)}
    assert set(found) == {"clean", "events", "samples"}
    assert spark.read.parquet(found["clean"]).count() == clean.count()
    assert read_event_tables(spark, found["events"]).count() == events.count() == 126
    assert spark.read.parquet(found["samples"]).count() == windows.count() == 106
    # one file per small recording, however many partitions wrote it
    assert [len([f for f in os.listdir(f"{found['clean']}/recording_id={r}") if f.endswith(".parquet")]) for r in (1, 2)] == [1, 1]


def test_type_without_events_is_an_empty_table(spark, platoons, out_dir):
    events = jobs.events_of(jobs.clean_points(spark, platoons)).filter("scenario_type = 'lane_cutin'")
    detect.write_events(events, out_dir)
    assert spark.read.parquet(f"{out_dir}/scenario_type=car_following").count() == 0
    assert read_event_tables(spark, out_dir).count() == events.count() > 0


def test_unreadable_event_table_is_reported(spark, platoons, out_dir, caplog):
    detect.write_events(jobs.events_of(jobs.clean_points(spark, platoons)), out_dir)
    # deliberately damaged file
    folder = f"{out_dir}/scenario_type=onramp_merge/recording_id=1"
    with open(f"{folder}/part-bad.parquet", "w") as file:
        file.write("not a table")
    left = read_event_tables(spark, out_dir)
    assert "onramp_merge" in caplog.text and left.filter("scenario_type = 'onramp_merge'").isEmpty() and not left.isEmpty()


def test_other_read_errors_are_raised(spark, platoons, out_dir, monkeypatch):
    detect.write_events(jobs.events_of(jobs.clean_points(spark, platoons)), out_dir)

    def lost(self):
        raise PySparkException("made-up failure: a node was lost while reading")

    monkeypatch.setattr(DataFrame, "count", lost)
    with pytest.raises(PySparkException, match="node was lost"):
        read_event_tables(spark, out_dir)


def test_only_json_lists_are_payloads(spark):
    # deliberately bad payloads
    texts = ['[{"frame": 1}]', '[{"frame": 1}] xx', '{"frame": 1}', "", None, "[", " [] "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [len(r.p) for r in df.select("i", decode_payload(F.col("t"), EGO_TRAJECTORY).alias("p")).orderBy("i").collect()]
    assert got == [1, 0, 0, 0, 0, 0, 0]
