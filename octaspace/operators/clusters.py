"""Clusters of points that hang together through neighbours within a fixed reach.

Space is cut into cells so small that all points of a cell are neighbours, so a
cell is one node however many points it holds. Cells near each other are compared
by the bounds of their points: far apart, surely linked, or undecided. Undecided
ones with few points are compared point by point, others are cut into octants
first. No step lists the pairs of a dense clump.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from octaspace.operators.graphs import connected
from octaspace.sources.store import settle

AXES = "xyz"
#: A box of the join of near cells is this many times as wide as the reach.
BOX = 4
#: Pairs of points up to which two parts are compared point by point.
FEW_PAIRS = 200
#: Beyond so many steps along an axis, positions that differ at all are out of reach.
FARTHEST = 2.0**50

BOUNDS = [f"{side}_{axis}" for axis in AXES for side in ("lo", "hi")]


def _step(value: Column, width: float) -> Column:
    """Number of the step of ``width`` that holds ``value``; a far value is a step of its own."""
    return F.when(F.abs(value) < FARTHEST * width, F.floor(value / width).cast("double")).otherwise(value * 2.0**200)


def _parts(points: DataFrame, width: float, *within: str) -> DataFrame:
    """Occupied cells of ``width`` inside each group of ``within``: ``part`` (their smallest id), ``n`` and bounds."""
    steps = [_step(F.col(c), width).alias(f"s_{c}") for c in AXES]
    bounds = [f(c).alias(f"{side}_{c}") for c in AXES for side, f in (("lo", F.min), ("hi", F.max))]
    return points.groupBy(*within, *steps).agg(F.min("id").alias("part"), F.count("*").alias("n"), *bounds)


def _labelled(points: DataFrame, parts: DataFrame, width: float, *within: str) -> DataFrame:
    """``points`` with the ``part`` that holds them."""
    keys = {f"s_{c}": _step(F.col(c), width) for c in AXES}
    found = parts.select(*within, *keys, F.col("part").alias("_part"))
    return points.withColumns(keys).join(found, [*within, *keys]).select("id", *AXES, F.col("_part").alias("part"))


def _gaps(a: str, b: str) -> tuple[Column, Column]:
    """Least and greatest distance that points within the bounds of ``a`` and ``b`` can have."""
    lo, hi = (lambda t, c: F.col(f"{t}.lo_{c}")), (lambda t, c: F.col(f"{t}.hi_{c}"))
    near = [F.greatest(lo(a, c) - hi(b, c), lo(b, c) - hi(a, c), F.lit(0.0)) for c in AXES]
    far = [F.greatest(hi(a, c) - lo(b, c), hi(b, c) - lo(a, c)) for c in AXES]
    return tuple(F.sqrt(sum(d * d for d in parts)) for parts in (near, far))


def _near_cells(cells: DataFrame, reach: float) -> DataFrame:
    """Pairs of cells with points that may be within ``reach``: ``a``, ``b``, ``n`` pairs of points, and whether all are.

    A cell has a home box, where its bounds begin, and visits every box that its
    reach touches, so each pair meets at the home of one of them.
    """
    def box(value: Column) -> Column:
        return F.floor(F.greatest(F.least(value / (BOX * reach), F.lit(1e15)), F.lit(-1e15)))

    keys = [f"b_{c}" for c in AXES]
    home = cells.select("part", "n", *BOUNDS, *[box(F.col(f"lo_{c}")).alias(f"b_{c}") for c in AXES])
    near = cells.select("part", "n", *BOUNDS)
    room = reach * (1 + 1e-9) * 2
    for c in AXES:
        near = near.withColumn(f"b_{c}", F.explode(F.sequence(box(F.col(f"lo_{c}") - room), box(F.col(f"hi_{c}") + room))))
    least, most = _gaps("a", "b")
    met = home.alias("a").join(near.alias("b"), [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a.part") < F.col("b.part"), least <= reach])
    return met.select(F.col("a.part").alias("a"), F.col("b.part").alias("b"), (F.col("a.n") * F.col("b.n")).alias("n"), (most <= reach).alias("sure"))


def _touching(pairs: DataFrame, points: DataFrame, reach: float) -> DataFrame:
    """Links ``a``, ``b`` of those ``pairs`` whose parts ``p`` and ``q`` have points within ``reach``."""
    of = {side: points.select(F.col("part").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in AXES]) for side in "pq"}
    apart = F.sqrt(sum((F.col(f"p_{c}") - F.col(f"q_{c}")) * (F.col(f"p_{c}") - F.col(f"q_{c}")) for c in AXES))
    return pairs.join(of["p"], "p").join(of["q"], "q").where(apart <= reach).select("a", "b").distinct()


def cell_links(points: DataFrame, cells: DataFrame, width: float, reach: float) -> DataFrame:
    """Pairs ``a``, ``b`` of cells with at least one point each within ``reach`` of the other.

    ``points`` are labelled with their cell in ``part``.
    """
    near = settle(_near_cells(cells, reach))
    found = near.where("sure").select("a", "b")
    pairs = near.where("not sure").select("a", "b", "n", F.col("a").alias("p"), F.col("b").alias("q"))
    while True:
        found = found.unionByName(_touching(pairs.where(F.col("n") <= FEW_PAIRS), points, reach))
        pairs = pairs.where(F.col("n") > FEW_PAIRS)
        if pairs.isEmpty():
            return found
        # Cut the crowded parts into octants and compare those that may be in reach.
        width /= 2
        crowded = pairs.select(F.inline(F.array(F.struct(F.col("p").alias("part")), F.struct(F.col("q").alias("part"))))).distinct()
        inside = points.join(crowded, "part", "left_semi").withColumnRenamed("part", "whole")
        octants = settle(_parts(inside, width, "whole"))
        points = settle(_labelled(inside, octants, width, "whole"))
        halves = octants.drop(*[f"s_{c}" for c in AXES])
        least, most = _gaps("s", "t")
        met = pairs.join(halves.alias("s"), F.col("p") == F.col("s.whole")).join(halves.alias("t"), F.col("q") == F.col("t.whole")).where(least <= reach)
        split = settle(met.select("a", "b", (F.col("s.n") * F.col("t.n")).alias("n"), F.col("s.part").alias("p"), F.col("t.part").alias("q"), (most <= reach).alias("sure")))
        sure = split.where("sure").select("a", "b").distinct()
        found = found.unionByName(sure)
        pairs = settle(split.where("not sure").drop("sure").join(sure, ["a", "b"], "left_anti"))


def clusters(points: DataFrame, reach: float) -> DataFrame:
    """``id``, ``cluster_id`` and ``size`` of each point.

    Points (unique ``id``, finite x, y, z) within ``reach`` of each other are in one
    cluster, as are those joined by a chain of such; it is named by its smallest id.
    """
    # The diagonal of a cell stays below the reach.
    width = reach / math.sqrt(3) * (1 - 1e-9)
    cells = settle(_parts(points, width))
    placed = settle(_labelled(points, cells, width))
    groups = connected(cell_links(placed, cells, width, reach))
    named = cells.join(groups, F.col("part") == F.col("node"), "left").select("part", "n", F.coalesce("root", "part").alias("cluster_id"))
    sizes = named.groupBy("cluster_id").agg(F.sum("n").alias("size"))
    return placed.join(named.drop("n").join(sizes, "cluster_id"), "part").select("id", "cluster_id", "size")
