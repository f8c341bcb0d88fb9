"""Cells of octree indexes and their sizes, without filing a single point.

Which cells an index has follows from cell counts alone: a cell is split when
it is overfull, and its points settle in those children that are not. So the
points are counted once per cell, and any number of capacities and strategies
are then read from the counts of the split cells and their children.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from octaspace.functions.keys import MAX_DEPTH, add_zkey
from octaspace.operators.builders import STAGES
from octaspace.sources.store import settle


def split_counts(
    keys: Callable[[int], DataFrame], last: int, least: int | Column, groups: Sequence[str] = (), group_last: Column | None = None
) -> DataFrame:
    """Points per part of every cell at depths 0..``last`` that holds more than ``least``, and of the root.

    ``keys(end)`` gives the first ``end`` digits of each point's counting key
    ``_key`` and refinement key ``_fine``. A part is the points of cell ``node``
    that share the next digit of both: ``next`` (empty below the last level) and
    ``digit``. ``n`` is its size, ``n_node`` that of the cell and ``n_next`` that
    of the child cell that the counting key leads to. A cell has at most 64 parts.

    With ``groups``, columns without nulls, each group of points is counted on its
    own; ``least`` and ``group_last``, its own last depth, may then be among them.

    Levels are counted in stages, each for the points of cells that are still
    overfull. The upper stages are short, so their keys are, and each count
    stands for many points.
    """
    ends = F.lit(last) if group_last is None else group_last
    stages = [(first, min(final, last) + 1) for first, final in STAGES if first <= last]
    found = crowded = None
    for first, end in stages:
        rows = keys(end).where(ends >= first).select(*groups, *[F.coalesce(c, F.lit("")).alias(c) for c in ("_key", "_fine")])
        if crowded is not None:
            rows = rows.withColumn("_cell", F.left("_key", F.lit(first))).join(crowded, [*groups, "_cell"], "left_semi")
        digits = F.least(F.lit(end), ends + 1)
        cut = rows.select(*groups, F.left("_key", digits).alias("_key"), F.left("_fine", digits).alias("_fine"))
        cells = cut.groupBy(*groups, "_key", "_fine").agg(F.count(F.lit(1)).alias("n"))
        levels = cells.select("*", F.explode(F.sequence(F.lit(first), F.least(F.lit(end - 1), ends))).alias("d"))
        after = F.col("d") + 1
        parts = levels.select(
            *groups,
            F.left("_key", F.col("d")).alias("node"),
            F.substring("_key", after, F.lit(1)).alias("next"),
            F.substring("_fine", after, F.lit(1)).alias("digit"),
            "n",
        )
        sizes = parts.groupBy(*groups, "node", "next", "digit").agg(F.sum("n").alias("n"))
        sizes = sizes.withColumns(
            {
                "n_node": F.sum("n").over(Window.partitionBy(*groups, "node")),
                "n_next": F.sum("n").over(Window.partitionBy(*groups, "node", "next")),
            }
        ).where((F.length("node") == 0) | (F.col("n_node") > least))
        if len(stages) > 1:
            sizes = settle(sizes)
        found = sizes if found is None else found.unionByName(sizes)
        if end <= last:
            deeper = sizes.where((F.length("node") == end - 1) & (F.col("n_next") > least) & (ends >= end))
            # Written, so that Spark knows its size and joins it without shuffling the points.
            crowded = settle(deeper.select(*groups, F.concat("node", "next").alias("_cell")).distinct())
            if crowded.isEmpty():
                break
    return found


def _refinement_keys(points: DataFrame, end: int) -> DataFrame:
    return add_zkey(points, "_key", end, absolute=True).withColumn("_fine", F.col("_key"))


def _bottom_up_keys(points: DataFrame, max_levels: int | str, end: int) -> DataFrame:
    # Digits of the refinement key are the same at any depth.
    return add_zkey(add_zkey(points, "_key", max_levels, first=end), "_fine", end, absolute=True)


def _top_down_cell(capacity: Column, max_levels: Column) -> Column:
    depth = F.length("node")
    settled = (F.col("n_next") <= capacity) | (depth == max_levels - 1)
    inner = (F.col("n_node") > capacity) & (depth < max_levels) & settled
    whole = (depth == 0) & ((F.col("n_node") <= capacity) | (max_levels == 0))
    return F.when(whole, F.lit("")).when(inner, F.concat("node", "digit"))


def _bottom_up_cell(capacity: Column, max_levels: Column) -> Column:
    depth = F.length("node")
    settled = (F.col("n_next") <= capacity) | (depth == max_levels)
    return F.when(settled & (depth == 0), F.lit("")).when(settled & (F.col("n_node") > capacity), F.concat("node", "digit"))


def cell_sizes(
    points: DataFrame,
    capacities: Sequence[int],
    max_levels: int,
    strategies: Sequence[str] = ("adaptive", "bounded", "bottom_up"),
) -> DataFrame:
    """``strategy``, ``max_node_size``, ``cell`` and ``occ``: the cells that each builder would make at each capacity.

    ``points`` needs finite double columns x, y, z. Equal to counting the rows
    of the indexes themselves by cell.
    """
    sizes = F.explode(F.array(*[F.lit(int(c)) for c in capacities])).alias("max_node_size")
    least, capacity = min(capacities), F.col("max_node_size")
    found = []
    down = {"adaptive": MAX_DEPTH, "bounded": max_levels}
    down = {name: depth for name, depth in down.items() if name in strategies}
    if down:
        deepest = max(down.values())
        parts = split_counts(partial(_refinement_keys, points.select("x", "y", "z")), max(deepest, 1) - 1, least)
        found.append((parts, [(name, _top_down_cell(capacity, F.lit(depth))) for name, depth in down.items()]))
    if "bottom_up" in strategies:
        parts = split_counts(partial(_bottom_up_keys, points.select("x", "y", "z"), max_levels), max_levels, least)
        found.append((parts, [("bottom_up", _bottom_up_cell(capacity, F.lit(max_levels)))]))
    rows = None
    for parts, cells in found:
        each = F.inline(F.array(*[F.struct(F.lit(name).alias("strategy"), cell.alias("cell")) for name, cell in cells]))
        part = parts.select("*", sizes).select("max_node_size", "n", each).where(F.col("cell").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("strategy", "max_node_size", "cell").agg(F.sum("n").alias("occ"))


def requested_cell_sizes(points: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id``, ``cell`` and ``n``: the cells of the index that each request asks for.

    ``points`` has finite doubles x, y, z and the ``scope`` it belongs to.
    ``requests``, a small table, has ``request_id``, ``scope``, ``bottom_up``
    (else top-down), ``max_node_size`` and ``max_levels``, none of them null. A
    scope is counted once for all its top-down requests, and once for each
    depth bound of its bottom-up ones, whose keys depend on it.
    """
    found = None
    for upward in (False, True):
        wanted = requests.where(F.col("bottom_up") == upward).drop("bottom_up")
        same = ["scope", "max_levels"] if upward else ["scope"]
        last = F.max("max_levels") if upward else F.greatest(F.max("max_levels"), F.lit(1)) - 1
        builds = wanted.groupBy(*same).agg(F.min("max_node_size").alias("least"), last.alias("last"))
        deepest = builds.agg(F.max("last")).first()[0]
        if deepest is None:
            continue
        scoped = points.select("scope", "x", "y", "z").join(builds, "scope")
        keys = partial(_bottom_up_keys, scoped, "max_levels") if upward else partial(_refinement_keys, scoped)
        parts = split_counts(keys, deepest, F.col("least"), [*same, "least", "last"], F.col("last")).drop("least", "last")
        cell = (_bottom_up_cell if upward else _top_down_cell)(F.col("max_node_size"), F.col("max_levels"))
        part = parts.join(wanted, same).select("request_id", cell.alias("cell"), "n").where(F.col("cell").isNotNull())
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = requests.select("request_id", F.lit("").alias("cell"), F.lit(0).cast("long").alias("n")).limit(0)
    return found.groupBy("request_id", "cell").agg(F.sum("n").alias("n"))
