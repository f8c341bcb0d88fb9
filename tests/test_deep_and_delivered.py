"""Deep keys, large coordinates, delivered files and the batch job, on small made-up inputs."""

import datetime as dt
import math
import os

import pytest

from octaspace.operators import  trajectories
from octaspace.plans import cell_reports, feed_jobs, index_jobs
from octaspace.sources.schemas import FEED_SCHEMA, SCHEMAS
from octaspace.sources.tables import SchemaMismatch
from octaspace.streaming import jobs as stream_jobs

POINTS = "id bigint, x double, y double, z double"


def _tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_index_changes_lists_particles_without_a_position(spark, tmp_path):
    at = dt.datetime(2026, 3, 2)
    where = _tables(spark, tmp_path, particle_store=[(1, None, 0.5, 0.5, at), (2, 0.5, 0.5, 0.5, at)], cell_index=[("", 2, 0.5, 0.5, 0.5), ("7", 3, 0.9, 0.9, 0.9)])
    got = {(r["id"], tuple(r["old_cubes"]), r["new_cube"]) for r in index_jobs.index_changes(spark, where).collect()}
    assert got == {(1, (), None), (3, ("7",), None)}


@pytest.mark.parametrize("order", ("ab", "ba"))
def test_every_delivered_file_is_checked(spark, tmp_path, order):
    at = dt.datetime(2026, 3, 2)
    good = spark.createDataFrame([(1, 0.1, 0.2, 0.3, 1, at, at, 1, None)], FEED_SCHEMA)
    folder = tmp_path / "point_feed.parquet"
    for name, frame in zip(order, (good, good.drop("z"))):
        frame.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        part = next(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        folder.mkdir(exist_ok=True)
        os.rename(tmp_path / name / part, folder / f"point_feed_{name}.parquet")
    with pytest.raises(SchemaMismatch, match="z"):
        feed_jobs.ingest_point_feed(spark, str(tmp_path))
    with pytest.raises(SchemaMismatch, match="z"):
        stream_jobs.stream_ingest_point_feed(spark, str(folder))


def test_sketched_counts_stay_within_five_percent(spark, data_dir):
    where = os.path.join(data_dir, "sf0.1")
    exact = cell_reports.distinct_particles_per_cell(spark, where).select("cell", "particles")
    both = exact.join(cell_reports.approx_distinct_particles_per_cell(spark, where), "cell")
    assert both.count() == exact.count()
    assert both.where("abs(particles_estimate - particles) > 0.05 * particles").count() == 0


def test_one_hour_of_one_particle_is_cut_into_pieces(spark):
    start = dt.datetime(2026, 3, 2)
    side = [0.1 if (i // 7) % 2 else 0.9 for i in range(4000)]
    rows = [(1, i, start + dt.timedelta(milliseconds=i * 800), side[i], 0.1, 0.1) for i in range(4000)] + [(2, 5000, start, 0.1, 0.1, 0.1)]
    points = spark.createDataFrame(rows, "id bigint, seq bigint, observed_at timestamp, x double, y double, z double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in trajectories._pieces(points, 1).groupBy("id", "piece").count().collect()]
        visits = trajectories.cell_visits(points, 1).where("id = 1").orderBy("visit").collect()
        moves = {(r["from_cell"], r["to_cell"]): (r["moves"], r["particles"]) for r in trajectories.cell_transitions(points, 1).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) < 2000
    assert [v["visit"] for v in visits] == list(range(1, 573))
    assert [v["positions"] for v in visits] == [7] * 571 + [3]
    assert moves == {("1", "0"): (286, 1), ("0", "1"): (285, 1)}
