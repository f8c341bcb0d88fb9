"""Paths that pass close to probes equal those found by comparing every step with every probe."""

import datetime as dt
import math
import os

import pytest

from octaspace.operators import passes, trajectories
from octaspace.plans import neighbour_jobs
from octaspace.plans import reference_sql as R

from frames import duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_comparing_every_step(spark, data_dir, tables):
    where = os.path.join(data_dir, tables)
    got = {row[:2]: row[2:] for row in rows_of_spark(neighbour_jobs.trajectory_passes(spark, where))}
    want = {row[:2]: row[2:] for row in rows_of_duck(duck(where), R.TRAJECTORY_PASSES)}
    assert want and got.keys() == want.keys()
    for key, (closest, first_at) in want.items():
        assert math.isclose(got[key][0], closest, abs_tol=1e-7)
        assert abs(got[key][1] - first_at) <= dt.timedelta(seconds=1)


def test_passes_between_readings(spark):
    """Made-up readings: one particle crosses, one stands still, one comes from far outside."""
    at = [dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc) for hour in (0, 10)]
    rows = [(1, 1, at[0], 0.0, 0.5, 0.5), (1, 2, at[1], 1.0, 0.5, 0.5), (2, 3, at[0], 0.5, 0.5, 0.52), (3, 4, at[0], -1e6, 0.5, 0.5), (3, 5, at[1], 1e6, 0.5, 0.5)]
    points = spark.createDataFrame(rows, "id long, seq long, observed_at timestamp, x double, y double, z double")
    places = spark.createDataFrame([(7, 0.5, 0.55, 0.5), (8, 0.5, 0.9, 0.5)], "probe_id long, x double, y double, z double")
    steps = passes.path_steps(trajectories.with_previous(points))
    found = {r["id"]: r for r in passes.passes(steps, places, 0.1).selectExpr("*", "unix_seconds(first_at) AS s").collect()}
    assert found.keys() == {1, 2, 3} and {r["probe_id"] for r in found.values()} == {7}
    assert math.isclose(found[1]["closest"], 0.05) and math.isclose(found[2]["closest"], math.hypot(0.05, 0.02))
    entered = 0.5 - math.sqrt(0.1**2 - 0.05**2)
    assert abs(found[1]["s"] - at[0].timestamp() - 36000 * entered) <= 1 and found[2]["s"] == at[0].timestamp()
    assert passes.passes(steps, places.limit(0), 0.1).count() == 0


def test_generated_code_is_short_enough_to_be_compiled(spark):
    """Java interprets methods of more than 8000 bytes, which takes many times as long."""
    points = spark.createDataFrame([(1, 1, dt.datetime(2026, 3, 2), 0.5, 0.5, 0.5)], "id long, seq long, observed_at timestamp, x double, y double, z double")
    places = spark.createDataFrame([(7, 0.5, 0.55, 0.5)], "probe_id long, x double, y double, z double")
    steps = passes.path_steps(trajectories.with_previous(points))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = passes.passes(steps, places, 0.1)._jdf.queryExecution().executedPlan()
        found = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenStringSeq(plan)
        sizes = [found.apply(i)._3().maxMethodCodeSize() for i in range(found.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(sizes) < 8000, sizes
