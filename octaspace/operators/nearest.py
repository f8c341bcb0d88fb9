"""Nearest points of many probes, found by descending an octree of the points.

A cell's bounds and count limit how far the nearest points can be: with ``k``
points in a cell, none of them is farther than the farthest corner of its bounds.
Each probe first takes such a limit from the cells it lies in, and from the points
of its own leaf. Then all probes descend together, two levels a round, and drop
each cell that begins beyond their limit, so only a few small cells are ever
listed for a probe and only their points are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from octaspace.functions.keys import MAX_DEPTH, add_zkey
from octaspace.operators.builders import COARSE_DEPTH, index_adaptive
from octaspace.sources.store import settle

AXES = "xyz"
#: Levels of the tree that a round descends, and points in a cell that is not split.
STRIDE = 2
LEAF = 32


def _squeezed(value: Column) -> Column:
    """A rising map of all numbers into the unit interval, straight within it, so that the tree covers points anywhere."""
    return F.when(value < 0, 0.25 / (1 - value)).when(value < 1, 0.25 + value / 2).otherwise(1 - 0.25 / F.greatest(value, F.lit(1.0)))


def _tree(points: DataFrame, leaf: int) -> tuple[DataFrame, DataFrame]:
    """Points with their leaf ``cell``, and the tree's cells: ``above``, ``cell``, ``leaf``, ``n`` and bounds.

    ``above`` is the next higher cell that a descent stops at.
    """
    squeezed = points.select("id", F.struct(*AXES).alias("at"), *[_squeezed(F.col(c)).alias(c) for c in AXES])
    filed = settle(index_adaptive(squeezed, leaf).select("cell", "id", *[F.col(f"at.{c}").alias(c) for c in AXES]))
    bounds = [f(c).alias(f"{side}_{c}") for c in AXES for side, f in (("lo", F.min), ("hi", F.max))]
    leaves = filed.groupBy("cell").agg(F.count("*").alias("n"), *bounds)
    size = F.length("cell")
    stops = F.sequence(F.lit(0), size + F.pmod(-size, F.lit(STRIDE)), F.lit(STRIDE))
    prefixes = leaves.select("*", F.explode(stops).alias("depth"))
    rolled = [f(c).alias(c) for side, f in (("lo", F.min), ("hi", F.max)) for c in (f"{side}_{a}" for a in AXES)]
    upper = prefixes.select(F.left("cell", F.col("depth")).alias("stop"), "depth", (size <= F.col("depth")).alias("leaf"), "n", *[f"{s}_{a}" for a in AXES for s in ("lo", "hi")])
    cells = upper.groupBy("stop", "depth", "leaf").agg(F.sum("n").alias("n"), *rolled)
    above = F.when(F.col("depth") > 0, F.left("stop", F.col("depth") - STRIDE))
    return filed, settle(cells.withColumn("above", above).withColumnRenamed("stop", "cell"))


def _range(side: str) -> Column:
    """Distance from the probe to the nearest or the farthest corner of a cell's bounds."""
    gaps = []
    for c in AXES:
        under, over = F.col(f"lo_{c}") - F.col(f"p_{c}"), F.col(f"p_{c}") - F.col(f"hi_{c}")
        gaps.append(F.greatest(under, over, F.lit(0.0)) if side == "near" else F.greatest(-under, -over))
    return F.sqrt(sum(g * g for g in gaps))


def _distance() -> Column:
    return F.sqrt(sum((F.col(c) - F.col(f"p_{c}")) * (F.col(c) - F.col(f"p_{c}")) for c in AXES))


def _first_limits(asked: DataFrame, filed: DataFrame, cells: DataFrame, deepest: int, k: int) -> DataFrame:
    """``probe_id`` and ``limit``: a distance within which ``k`` points lie, from the cells that hold the probe."""
    places = asked.select("*", *[_squeezed(F.col(f"p_{c}")).alias(c) for c in AXES])
    depths = F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("_d")
    around = add_zkey(places, "_key", MAX_DEPTH, absolute=True).select(*asked.columns, "_key", depths)
    around = around.select(*asked.columns, "_d", F.left("_key", F.col("_d")).alias("cell"))
    full, size = cells.where(F.col("n") >= k).drop("above", "depth"), F.length("cell")
    # The few upper cells hold many probes each.
    upper = around.where(F.col("_d") <= COARSE_DEPTH).join(F.broadcast(full.where(size <= COARSE_DEPTH)), "cell")
    lower = around.where(F.col("_d") > COARSE_DEPTH).join(full.where(size > COARSE_DEPTH), "cell")
    met = settle(upper.unionByName(lower).select(*asked.columns, "cell", "leaf", _range("far").alias("limit")))
    own = met.where("leaf").join(filed, "cell").select("probe_id", _distance().alias("limit"))
    nth = own.withColumn("_nth", F.row_number().over(Window.partitionBy("probe_id").orderBy("limit"))).where(F.col("_nth") <= k)
    measured = nth.where(F.col("_nth") == k).select("probe_id", "limit")
    return met.select("probe_id", "limit").unionByName(measured).groupBy("probe_id").agg(F.min("limit").alias("limit"))


def nearest(probes: DataFrame, points: DataFrame, k: int = 5) -> DataFrame:
    """``probe_id``, ``rank`` (from 1), ``id`` and ``distance`` of the ``k`` points nearest to each probe.

    Both tables have finite doubles x, y, z, anywhere in space. Of equally near
    points the smaller id comes first. With fewer than ``k`` points all are listed.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    # Of points at one place, only the first ones can be listed; cells then always get smaller.
    same = Window.partitionBy(*AXES).orderBy("id")
    some = points.withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") <= k).select("id", *AXES)
    filed, cells = _tree(settle(some), max(LEAF, 2 * k))
    deepest = cells.agg(F.max("depth")).first()[0]
    asked = probes.select("probe_id", *[F.col(c).alias(f"p_{c}") for c in AXES])
    if deepest is None:
        return asked.select("probe_id", F.lit(1).alias("rank"), F.col("probe_id").alias("id"), F.col("p_x").alias("distance")).limit(0)
    one = Window.partitionBy("probe_id")
    # Room for rounding: a point may seem a little farther than its cell's corner.
    within = F.col("_near") <= F.col("limit") * (1 + 1e-9)
    # The root may be a leaf; every probe meets this one row first, like any other cell.
    limits = _first_limits(asked, filed, cells, deepest, k)
    open_cells = asked.join(limits, "probe_id", "left").withColumns({"above": F.lit(""), "limit": F.coalesce("limit", F.lit(float("inf")))})
    arrived = None
    for depth in range(0, deepest + 1, STRIDE):
        level = cells.where(F.col("depth") == depth).withColumn("above", F.coalesce("above", F.lit(""))).drop("depth")
        if 8**depth <= 4096:
            # No more cells than that exist so far up.
            level = F.broadcast(level)
        met = open_cells.join(level, "above").withColumn("_near", _range("near")).where(within)
        limit = F.least("limit", F.min(F.when(F.col("n") >= k, _range("far"))).over(one))
        kept = met.withColumn("limit", limit).where(within)
        kept = settle(kept.select("probe_id", *[f"p_{c}" for c in AXES], "cell", "leaf", "limit", "_near"))
        leaves = kept.where("leaf").drop("leaf")
        arrived = leaves if arrived is None else arrived.unionByName(leaves)
        open_cells = kept.where("not leaf").select("probe_id", *[f"p_{c}" for c in AXES], F.col("cell").alias("above"), "limit")
    last = arrived.withColumn("limit", F.min("limit").over(one)).where(within)
    measured = last.join(filed, "cell").select("probe_id", "id", _distance().alias("distance"))
    ranked = measured.withColumn("rank", F.row_number().over(one.orderBy("distance", "id")))
    return ranked.where(F.col("rank") <= k).select("probe_id", "rank", "id", "distance")
