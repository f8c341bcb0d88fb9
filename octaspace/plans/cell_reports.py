"""Cell reports over the usable feed positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.operators import approx, basins, cells, feed as feed_ops, histogram
from octaspace.operators.cells import assign_cells as _assign
from octaspace.plans.common import feed_positions, stored_points
from octaspace.sources.tables import read_table


def cell_counts(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """Positions per occupied cell at ``depth``."""
    return histogram.cell_counts(feed_positions(spark, tables_dir), depth)


def cell_neighbours(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """Face-adjacent cells of every occupied cell at ``depth``, for smoothing densities across cell boundaries."""
    return cells.cell_neighbours(cell_counts(spark, tables_dir, depth), depth)


def density_basins(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """The density peak that each occupied cell at ``depth`` belongs to, and how many positions its basin holds."""
    return basins.density_basins(cell_counts(spark, tables_dir, depth))


def rollup_cell_counts(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """Counts of every ancestor cell, derived from the depth-``depth`` histogram."""
    return histogram.rollup_cell_counts(feed_positions(spark, tables_dir), depth)


def assign_cells(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """Every position labelled with its depth-``depth`` cell."""
    return _assign(feed_positions(spark, tables_dir), depth).select("seq", "id", "cell")


def attach_cell_counts(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """Every position with its cell and the cell's population."""
    return histogram.attach_cell_counts(feed_positions(spark, tables_dir), depth).select("seq", "id", "cell", "n")


def split_by_capacity(spark: SparkSession, tables_dir: str, depth: int = 3, capacity: int = 1000) -> DataFrame:
    """Positions flagged as in a fitting or an overfull cell."""
    return histogram.split_by_capacity(feed_positions(spark, tables_dir), depth, capacity).select(
        "seq", "cell", "n", "overfull"
    )


def top_dense_cells(spark: SparkSession, tables_dir: str, depth: int = 8, k: int = 20) -> DataFrame:
    """The ``k`` most crowded cells at ``depth``."""
    return histogram.top_cells(feed_positions(spark, tables_dir), depth, k)


def overfull_cells(spark: SparkSession, tables_dir: str, capacity: int = 1000, max_levels: int = 10) -> DataFrame:
    """Cells at depths 0..max_levels holding more than ``capacity`` positions."""
    return histogram.overfull_cells(feed_positions(spark, tables_dir), capacity, max_levels)


def distinct_particles_per_cell(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """Positions and distinct particles per cell."""
    return histogram.distinct_particles_per_cell(feed_positions(spark, tables_dir), depth)


def hourly_cell_counts(spark: SparkSession, tables_dir: str, depth: int = 3) -> DataFrame:
    """Positions per cell per UTC hour of observation."""
    return histogram.hourly_cell_counts(feed_positions(spark, tables_dir), depth)


def out_of_cube_points(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """Positions outside the unit cube with the key they get by wrapping."""
    return feed_ops.outside_unit_cube(feed_positions(spark, tables_dir), depth)


def coincident_points(spark: SparkSession, tables_dir: str, capacity: int = 1000) -> DataFrame:
    """Exact coordinates shared by more positions than a cell may hold."""
    return feed_ops.coincident(feed_positions(spark, tables_dir), capacity)


def float_narrowing_changes(spark: SparkSession, tables_dir: str, depth: int = 10) -> DataFrame:
    """Positions whose cell changes when stored as float."""
    return feed_ops.narrowing_changes(feed_positions(spark, tables_dir), depth)


def union_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of stored points (as doubles, nulls kept) and feed positions."""
    store = read_table(spark, tables_dir, "particle_store").select(
        F.lit("store").alias("source"), "id", *[F.col(a).cast("double").alias(a) for a in "xyz"]
    )
    pos = feed_positions(spark, tables_dir).select(F.lit("feed").alias("source"), "id", "x", "y", "z")
    return store.unionByName(pos)


def approx_distinct_particles_per_cell(spark: SparkSession, tables_dir: str, depth: int = 6) -> DataFrame:
    """HLL estimate of distinct particles per cell."""
    return approx.approx_distinct_particles(feed_positions(spark, tables_dir), depth)


def approx_cell_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated occupied cells at depths 2, 4, 6, 8 and 10."""
    return approx.approx_cell_count(feed_positions(spark, tables_dir))


def approx_hot_cells(spark: SparkSession, tables_dir: str, depth: int = 8) -> DataFrame:
    """Cells holding at least one percent of all positions."""
    return approx.hot_cells(feed_positions(spark, tables_dir), depth)
