"""Cells read from counts equal the cells of the indexes themselves."""

import random

import pytest
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey
from octaspace.operators import cells, shapes

CAPACITIES = (1, 3, 20)


def _points(spark):
    """Made-up points: spread, crowded, coincident, negative and outside the unit cube."""
    r = random.Random(5)
    rows = [tuple(r.uniform(-1.5, 1.5) for _ in range(3)) for _ in range(150)]
    rows += [tuple(0.3 + r.random() / 5000 for _ in range(3)) for _ in range(60)]
    rows += [(-0.25, 0.5, -0.7)] * 25 + [(0.0, 0.0, 0.0), (1.0, -1.0, 1e10)]
    return spark.createDataFrame(rows, "x double, y double, z double")


def test_no_points_have_no_cells(spark):
    assert shapes.cell_sizes(_points(spark).limit(0), CAPACITIES, 3).count() == 0


REQUESTS = [
    # request_id, scope, bottom_up, max_node_size, max_levels
    (1, "all", False, 3, 30),
    (2, "all", False, 20, 0),
    (3, "some", False, 1, 2),
    (4, "all", True, 3, 12),
    (5, "some", True, 3, 0),
    (6, "some", True, 1, 30),
    (7, "all", True, 20, 2),
    (8, "no such scope", True, 1, 3),
]


def test_deep_keys_are_made_only_while_cells_are_overfull(spark):
    points = _points(spark).checkpoint()
    ends = []

    def keys(end):
        ends.append(end)
        return add_zkey(points, "_key", end, absolute=True).withColumn("_fine", F.col("_key"))

    # The 60 close points still share a cell at depth 5, the 25 equal ones at any depth.
    shapes.split_counts(keys, 29, 100)
    assert ends == [5]
    ends.clear()
    shapes.split_counts(keys, 29, 24)
    assert ends == [5, 8, 11, 21, 30]


def test_first_digits_equal_those_of_the_whole_key(spark):
    points = _points(spark).withColumn("levels", F.lit(27))
    for depth, first in ((27, 5), ("levels", 5), ("levels", 22)):
        rows = add_zkey(add_zkey(points, "whole", depth), "cut", depth, first=first).select("whole", "cut").collect()
        assert all(r["cut"] == r["whole"][:first] for r in rows)


def test_neighbours_at_the_coarsest_and_deepest_levels(spark):
    def found(depth, *rows):
        counts = spark.createDataFrame(list(rows), "cell string, n long")
        return {tuple(r) for r in cells.cell_neighbours(counts, depth).collect()}

    assert found(0, ("", 5)) == set()
    # Cells 0 and 1 share a face; both have three neighbours in all.
    assert found(1, ("0", 5), ("1", 2)) == {("0", "1", 5, 2), ("0", "2", 5, 0), ("0", "4", 5, 0), ("1", "0", 2, 5), ("1", "3", 2, 0), ("1", "5", 2, 0)}
    corner = "7" * 30
    assert found(30, (corner, 1)) == {(corner, corner[:-1] + d, 1, 0) for d in "653"}
