"""Compact code of an index's tree: numbered nodes with one byte of child flags each.

Nodes are numbered level by level and by their digits, so the children of a node
follow one another, and its first child and flags are all that a descent needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from octaspace.sources.store import settle


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``node_no``, counted from 0 by ``order``; each range of nodes is numbered by its own task."""
    cut = settle(nodes.repartitionByRange(*order).withColumn("_piece", F.spark_partition_id()))
    # One row for each range.
    sizes = cut.groupBy("_piece").agg(F.count("*").alias("_n"))
    before = sizes.select("_piece", (F.sum("_n").over(Window.orderBy("_piece")) - F.col("_n")).alias("_before"))
    local = F.row_number().over(Window.partitionBy("_piece").orderBy(*order))
    return cut.withColumn("_at", local).join(before, "_piece").withColumn("node_no", F.col("_before") + F.col("_at") - 1).drop("_piece", "_before", "_at")


def encode_tree(index: DataFrame, cube: str = "cube") -> DataFrame:
    """``node_no``, ``child_flags``, ``first_child`` and ``rows`` of every cell of ``index`` and all cells above them.

    Bit ``c`` of the flags is set when the node has a child with digit ``c``;
    ``first_child`` is the number of the lowest one, null without children, and
    ``rows`` counts the rows filed in the node itself.
    """
    cells = index.groupBy(F.col(cube).alias("cube")).agg(F.count("*").alias("n"))
    upwards = cells.select("cube", "n", F.explode(F.sequence(F.lit(0), F.length("cube"))).alias("depth"))
    own = F.when(F.length("cube") == F.col("depth"), F.col("n")).otherwise(0)
    nodes = upwards.groupBy(F.left("cube", F.col("depth")).alias("node"), "depth").agg(F.sum(own).alias("rows"))
    numbered = settle(_numbered(nodes, "depth", "node"))
    children = numbered.where("depth > 0").select(F.left("node", F.col("depth") - 1).alias("node"), F.right("node", F.lit(1)).cast("int").alias("digit"), "node_no")
    flags = children.groupBy("node").agg(F.sum(F.call_function("shiftleft", F.lit(1), F.col("digit"))).cast("int").alias("child_flags"), F.min("node_no").alias("first_child"))
    found = numbered.join(flags, "node", "left")
    return found.select("node_no", F.coalesce("child_flags", F.lit(0)).alias("child_flags"), "first_child", "rows")


def _children() -> Column:
    """Digit and number of each child of a node."""
    digits = F.filter(F.sequence(F.lit(0), F.lit(7)), lambda c: F.getbit("child_flags", c) == 1)
    return F.transform(digits, lambda digit, i: F.struct(digit.cast("string").alias("cube"), (F.col("first_child") + i).alias("node_no")))


def decode_tree(nodes: DataFrame) -> DataFrame:
    """``cube`` and ``rows`` of every node of ``encode_tree`` that has rows of its own.

    Each node starts with its last digit; every round puts the digits of the node
    it hangs on before them, which doubles their number.
    """
    children = nodes.where("child_flags > 0").select(F.col("node_no").alias("up"), F.inline(_children()))
    root = nodes.where("node_no = 0").select(F.lit(None).cast("long").alias("up"), F.lit("").alias("cube"), "node_no")
    known = settle(children.unionByName(root))
    while not known.where("up > 0").isEmpty():
        above = known.select(F.col("node_no").alias("_no"), F.col("up").alias("_up"), F.col("cube").alias("_cube"))
        joined = known.join(above, F.col("up") == F.col("_no"), "left")
        known = settle(joined.select("node_no", F.col("_up").alias("up"), F.concat(F.coalesce("_cube", F.lit("")), F.col("cube")).alias("cube")))
    return known.join(nodes.where("rows > 0").select("node_no", "rows"), "node_no").select("cube", "rows")
