"""Jobs that publish points and indexes in forms made for their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.operators import detail, tree_code
from octaspace.plans.common import cell_index, stored_points
from octaspace.session import storage_dir
from octaspace.sources.sinks import store_table


def build_detail_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the particles in levels of detail, grouped by level and node, for a viewer that refines region by region."""
    levels = detail.detail_levels(stored_points(spark, tables_dir))
    out = levels.select("id", "level", "node", *[F.col(c).cast("float").alias(c) for c in "xyz"])
    return store_table(spark, out, storage_dir(spark), "detail_levels", cluster="level", order=["node", "id"])


def encode_cell_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the index's tree as numbered nodes with child flags, and check that its cells can be read from it again."""
    index = cell_index(spark, tables_dir)
    encoded = store_table(spark, tree_code.encode_tree(index), storage_dir(spark), "cell_tree", cluster="node_no")
    decoded = tree_code.decode_tree(encoded).select("cube", F.col("rows").alias("n"))
    filed = index.select("cube", F.lit(-1).cast("long").alias("n"))
    wrong = decoded.unionByName(filed).groupBy("cube").agg(F.sum("n").alias("n")).where("n != 0")
    if not wrong.isEmpty():
        raise RuntimeError(f"the stored tree does not give back cell {wrong.first()['cube']!r}")
    return encoded
