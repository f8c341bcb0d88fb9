"""Levels of detail: a thin, evenly spread sample first, refined cell by cell.

A level shows one point, that with the smallest id, of every cell of a grid three
steps finer than the level's own cells. A point belongs to the first level that
shows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey
from octaspace.sources.store import settle

#: A cell of a level holds up to 8 ** FINER points.
FINER = 3
LAST_LEVEL = 27
#: Grid depths looked at together. Only points that share a cell with others go on to the next.
STAGES = ((3, 12), (13, 21), (22, 30))


def detail_levels(points: DataFrame) -> DataFrame:
    """``points`` (unique ``id``, finite x, y, z) with their ``level`` and ``node``, the cell of that level that holds them.

    Points that no grid separates are all on the last level.
    """
    keyed = settle(add_zkey(points, "_key", LAST_LEVEL + FINER, absolute=True))
    shown, left = None, keyed.select("id", "_key")
    for first, last in STAGES:
        cells = left.groupBy(F.left("_key", F.lit(last)).alias("cell")).agg(F.min("id").alias("id"), F.count("*").alias("n"))
        cells = settle(cells)
        wider = cells.select("id", "cell", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("depth"))
        firsts = wider.groupBy(F.left("cell", F.col("depth")).alias("cell"), "depth").agg(F.min("id").alias("id"))
        seen = firsts.groupBy("id").agg(F.min("depth").alias("depth"))
        shown = seen if shown is None else shown.unionByName(seen)
        crowded = cells.where("n > 1").select(F.col("cell").alias("_cell"))
        if last == LAST_LEVEL + FINER or crowded.isEmpty():
            break
        left = left.join(crowded, F.left("_key", F.lit(last)) == F.col("_cell"), "left_semi")
    levels = shown.groupBy("id").agg((F.min("depth") - FINER).alias("level"))
    placed = keyed.join(levels, "id", "left").withColumn("level", F.coalesce("level", F.lit(LAST_LEVEL)).cast("int"))
    return placed.withColumn("node", F.left("_key", F.col("level"))).drop("_key")
