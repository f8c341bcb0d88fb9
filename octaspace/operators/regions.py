"""Searches by region in points that are stored in the order of their cells.

The table is sorted by a fine Z-order key, so a region is a few ranges of keys,
and Spark skips every file and row group whose keys lie outside them. Many
regions at once are matched by the cells that they touch instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey
from octaspace.sources.sinks import store_table

AXES = "xyz"
#: Digits of the stored keys.
DEPTH = 20
#: Coordinates beyond this are filed as if they lay there.
FARTHEST = 2.0**40
#: Ranges of keys that one region is split into at most, so that the filter stays short.
RANGES = 64


def _held(value: Column) -> Column:
    return F.greatest(F.least(value, F.lit(FARTHEST)), F.lit(-FARTHEST))


def store_by_cell(spark: SparkSession, points: DataFrame, root: str, name: str = "points_by_cell") -> DataFrame:
    """Store ``points`` (id, x, y, z) sorted by their ``cell`` of 20 digits and return the stored table."""
    near = points.select("id", *AXES, *[_held(F.col(c)).alias(f"_{c}") for c in AXES])
    keyed = add_zkey(near, "cell", DEPTH, *(f"_{c}" for c in AXES)).select("cell", "id", *AXES)
    return store_table(spark, keyed, root, name, cluster="cell", order=["id"])


def _steps(low: float, high: float, depth: int) -> list[tuple[int, int]]:
    """Ranges of grid steps, end exclusive, that the keys of coordinates from ``low`` to ``high`` have along one axis."""
    size = 2**depth
    first, last = (math.trunc(max(-FARTHEST, min(FARTHEST, v)) * size) for v in (low, high))
    if last - first >= size:
        return [(0, size)]
    first, last = first % size, last % size
    return [(first, last + 1)] if first <= last else [(first, size), (0, last + 1)]


def key_ranges(low: Sequence[float], high: Sequence[float]) -> list[str]:
    """Cells, from coarse ones down to the finest, that together cover the box from ``low`` to ``high``."""
    wanted = [_steps(a, b, DEPTH) for a, b in zip(low, high)]
    done, partly = [], [("", 0, 0, 0)]
    for depth in range(1, DEPTH + 1):
        width = 2 ** (DEPTH - depth)
        whole, split = [], []
        for key, *corner in partly:
            for digit in range(8):
                at = [c + width * (digit >> axis & 1) for axis, c in enumerate(corner)]
                if all(any(a < x + width and x < b for a, b in ranges) for x, ranges in zip(at, wanted)):
                    inner = all(any(a <= x and x + width <= b for a, b in ranges) for x, ranges in zip(at, wanted))
                    (whole if inner else split).append((key + str(digit), *at))
        if len(done) + len(whole) + len(split) > RANGES:
            break
        done, partly = done + whole, split
    return sorted(key for key, *_ in done + partly)


def points_in_box(stored: DataFrame, low: Sequence[float], high: Sequence[float]) -> DataFrame:
    """Rows of ``store_by_cell`` with ``low <= (x, y, z) <= high``; the ranges of keys reach the scan."""
    ranges = F.lit(False)
    for key in key_ranges(low, high):
        # '8' follows every digit of a cell key.
        ranges = ranges | ((F.col("cell") >= key) & (F.col("cell") < key + "8") if key else F.lit(True))
    inside = [F.col(c).between(a, b) for c, a, b in zip(AXES, low, high)]
    return stored.where(ranges).where(inside[0] & inside[1] & inside[2])


def points_around(probes: DataFrame, stored: DataFrame, reach: float) -> DataFrame:
    """For each probe the rows of ``store_by_cell`` in the box that reaches ``reach`` to either side of it.

    Gives ``probe_id``, the point, its ``distance`` and ``in_radius`` (at most
    ``reach``). Cells are at least as wide as a box, so a probe looks into two of
    them along each axis at most.
    """
    if not reach >= 0:
        raise ValueError(f"reach must not be negative, got {reach}")
    depth = DEPTH if reach == 0 else max(0, min(DEPTH, math.floor(-math.log2(2 * reach))))
    size = 2**depth
    boxes = probes.select("probe_id", *[F.col(c).alias(f"p_{c}") for c in AXES])
    # Rounding may put a point at the very edge of a box into the next cell.
    room = reach * (1 + 1e-9)
    for c in AXES:
        # Steps are counted on the finest grid, whose keys are cut to this depth.
        first, last = (F.shiftright((_held(F.col(f"p_{c}") + side) * 2**DEPTH).cast("long"), DEPTH - depth) for side in (-room, room))
        steps = F.array_distinct(F.transform(F.sequence(first, last), lambda i: F.pmod(i, F.lit(size)) / float(size)))
        boxes = boxes.withColumn(f"_{c}", F.explode(steps))
    touched = add_zkey(boxes, "_near", depth, *(f"_{c}" for c in AXES)).drop(*(f"_{c}" for c in AXES))
    met = stored.withColumn("_near", F.left("cell", F.lit(depth))).join(touched, "_near")
    inside = [(F.col(c) >= F.col(f"p_{c}") - reach) & (F.col(c) <= F.col(f"p_{c}") + reach) for c in AXES]
    distance = F.sqrt(sum((F.col(c) - F.col(f"p_{c}")) * (F.col(c) - F.col(f"p_{c}")) for c in AXES))
    found = met.where(inside[0] & inside[1] & inside[2]).select("probe_id", "id", *AXES, distance.alias("distance"))
    return found.withColumn("in_radius", F.col("distance") <= reach)
