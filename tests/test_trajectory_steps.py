"""Trajectory lengths and snapshots of a few hand-made readings."""

import datetime as dt

from octaspace.operators import trajectories

POINTS = "id long, seq long, observed_at timestamp, x double, y double, z double"


def _at(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def _readings(spark):
    return spark.createDataFrame(
        [
            (1, 10, _at(2, 18), 0.0, 0.0, 0.0),
            (1, 11, _at(3, 6), 3.0, 4.0, 0.0),
            (1, 12, _at(3, 6), 6.0, 8.0, 0.0),  # the same time again: this one counts
            (1, 13, _at(5), 0.0, 0.0, 0.0),
            (2, 14, _at(4), 0.5, 0.5, 0.5),
            (3, 15, _at(4, 1), 0.5, 0.5, 0.5),
        ],
        POINTS,
    ).repartition(3)


def test_lengths(spark):
    got = {r["id"]: r for r in trajectories.trajectory_lengths(_readings(spark)).collect()}
    assert (got[1]["positions"], got[1]["path_length"], got[1]["displacement"]) == (3, 20.0, 0.0)
    assert got[1]["top_speed"] == 10.0 / (12 * 3600)
    assert (got[2]["positions"], got[2]["path_length"], got[2]["displacement"], got[2]["top_speed"]) == (1, 0.0, 0.0, None)


def test_snapshots(spark):
    rows = trajectories.trajectory_snapshots(_readings(spark)).selectExpr("id", "unix_seconds(snapshot_at) AS s", "round(x, 9) AS x").collect()
    found = {(r["id"], r["s"]): r["x"] for r in rows}
    day = {d: int(_at(d).timestamp()) for d in (3, 4, 5)}
    assert found == {(1, day[3]): 3.0, (1, day[4]): round(6 * 24 / 42, 9), (1, day[5]): 0.0, (2, day[4]): 0.5}
