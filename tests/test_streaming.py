"""Streaming jobs over a landing folder of several feed files equal the batch answers."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from octaspace.plans import reference_sql as R
from octaspace.sources.schemas import FEED_SCHEMA
from octaspace.sources.store import committed_versions
from octaspace.streaming import jobs

from frames import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The sf0.001 feed cut into four files by arrival order, with one copy repeated in a later file."""
    feed = spark.read.parquet(os.path.join(sf0001, "point_feed.parquet"))
    rows = feed.orderBy("received_at", "seq").collect()
    folder = tempfile.mkdtemp(prefix="octaspace-landing-")
    quarter = len(rows) // 4 + 1
    for i in range(4):
        part = rows[i * quarter : (i + 1) * quarter]
        if i == 3:
            part = part + rows[:3]
        spark.createDataFrame(part, feed.schema).coalesce(1).write.parquet(os.path.join(folder, f"feed{i}"))
        src = os.path.join(folder, f"feed{i}")
        f = [n for n in os.listdir(src) if n.endswith(".parquet")][0]
        os.rename(os.path.join(src, f), os.path.join(folder, f"point_feed-{i}.parquet"))
    return folder


def test_stream_ingest_equals_batch(spark, landing, sf0001):
    got = jobs.stream_ingest_point_feed(spark, landing, files_per_batch=1)
    assert_same(rows_of_spark(got), rows_of_duck(duck(sf0001), R.INGEST_POINT_FEED))
    again = jobs.stream_ingest_point_feed(spark, landing, files_per_batch=1)
    assert again.count() == got.count()


def test_stream_cell_counts(spark, landing, sf0001):
    got = jobs.stream_cell_counts(spark, landing, files_per_batch=1)
    assert_same(rows_of_spark(got), rows_of_duck(duck(sf0001), R.CELL_COUNTS))


def test_stream_latest_positions(spark, landing, sf0001):
    got = jobs.stream_latest_positions(spark, landing, files_per_batch=1)
    assert_same(rows_of_spark(got), rows_of_duck(duck(sf0001), R.LATEST_POSITIONS))
    assert_same(rows_of_spark(jobs.stream_latest_positions(spark, landing, files_per_batch=1)), rows_of_spark(got))


def test_keyed_table_is_written_once_for_many_batches(spark, landing, sf0001):
    root = jobs._root(spark, "latest", landing)
    before = len(committed_versions(spark, root, "latest"))
    assert before == 1
    jobs.stream_latest_positions(spark, landing, files_per_batch=1)
    assert len(committed_versions(spark, root, "latest")) == before, "nothing new, nothing written"
    # A late file replaces only what was observed later.
    feed = spark.read.parquet(os.path.join(landing, "point_feed-0.parquet"))
    state = jobs.latest_state(spark, root).orderBy("id").limit(2).collect()
    newer, older = state[0], state[1]
    hour = dt.timedelta(hours=1)
    late = [
        (newer["id"], 0.5, 0.5, 0.5, None, newer["observed_at"] + hour, newer["observed_at"], 10**12, None),
        (older["id"], 0.5, 0.5, 0.5, None, older["observed_at"] - hour, older["observed_at"], 10**12 + 1, None),
    ]
    late = spark.createDataFrame(late, feed.schema)
    late.coalesce(1).write.parquet(os.path.join(landing, "late"))
    part = [n for n in os.listdir(os.path.join(landing, "late")) if n.endswith(".parquet")][0]
    extra = tempfile.mkdtemp(prefix="octaspace-landing-")
    for name in os.listdir(landing):
        if name.startswith("point_feed"):
            shutil.copy(os.path.join(landing, name), extra)
    jobs.stream_latest_positions(spark, extra, files_per_batch=2)
    shutil.copy(os.path.join(landing, "late", part), os.path.join(extra, "point_feed-late.parquet"))
    got = {r["id"]: r for r in jobs.stream_latest_positions(spark, extra).collect()}
    assert got[newer["id"]]["seq"] == 10**12
    assert got[older["id"]]["seq"] == older["seq"]


def test_stream_index_refresh(spark, landing, sf0001):
    got = jobs.stream_index_refresh(spark, landing, files_per_batch=1)
    assert_same(rows_of_spark(got), rows_of_duck(duck(sf0001), R.STREAM_INDEX_REFRESH))


def test_stream_windowed_counts_are_closed_windows(spark, landing, sf0001):
    got = jobs.stream_windowed_cell_counts(spark, landing, files_per_batch=1)
    exact = {(r[0], r[1]): r[2] for r in rows_of_duck(duck(sf0001), R.HOURLY_CELL_COUNTS)}
    rows = got.collect()
    assert rows, "some windows must close"
    for r in rows:
        assert r["window_end"] > r["window_start"]
        # A closed window never counts more than the batch answer (late rows may be dropped).
        assert r["n"] <= exact[(r["window_start"], r["cell"])]


def test_stream_silent_particles(spark, landing, sf0001):
    want = rows_of_duck(duck(sf0001), R.STREAM_SILENT_PARTICLES)
    assert any(row[2] is None for row in want) and any(row[2] for row in want)
    assert_same(rows_of_spark(jobs.stream_silent_particles(spark, landing, files_per_batch=1)), want)
    assert_same(rows_of_spark(jobs.stream_silent_particles(spark, landing, files_per_batch=1)), want)


def test_late_readings_change_a_silence(spark):
    """Made-up readings: day 20 shows the silence from day 1, then late ones of days 9 and 12 split it."""
    folder = tempfile.mkdtemp(prefix="octaspace-landing-")

    def land(number, days):
        at = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in days]
        rows = [(1, 0.5, 0.5, 0.5, None, t, t, t.day, None) for t in at]
        path = f"{folder}/written-{number}"
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(path)
        part = [n for n in os.listdir(path) if n.endswith(".parquet")][0]
        shutil.copy(os.path.join(path, part), os.path.join(folder, f"point_feed-{number}.parquet"))
        found = jobs.stream_silent_particles(spark, folder).selectExpr("day(silent_since)", "day(resumed_at)").collect()
        return sorted(tuple(row) for row in found)

    assert land(0, [1]) == []
    assert land(1, [20]) == [(1, 20)]
    assert land(2, [9, 12]) == [(1, 9), (12, 20)]


@pytest.mark.parametrize("ahead", ["feed", "probes"])
def test_stream_probe_readings(spark, landing, sf0001, ahead):
    """Either stream may be ahead, and a run without new files adds nothing."""
    folder = tempfile.mkdtemp(prefix="octaspace-landing-")
    feed = [(os.path.join(landing, n), n) for n in sorted(os.listdir(landing)) if n.startswith("point_feed-") and n[11].isdigit()]
    probes = [(os.path.join(sf0001, "probe_points.parquet"), "probe_points.parquet")]
    want = rows_of_duck(duck(sf0001), R.STREAM_PROBE_READINGS.replace("0.05", "0.3"))
    assert want
    first, second = (feed, probes) if ahead == "feed" else (probes, feed)
    for source, name in first[:2]:
        shutil.copy(source, os.path.join(folder, name))
    jobs.stream_probe_readings(spark, folder, distance=0.3, files_per_batch=1)
    for source, name in first[2:] + second:
        shutil.copy(source, os.path.join(folder, name))
    for _ in range(2):
        assert_same(rows_of_spark(jobs.stream_probe_readings(spark, folder, distance=0.3, files_per_batch=1)), want)
