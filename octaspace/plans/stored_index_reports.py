"""Reports and checks over a stored cell index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.operators import cells, maintenance, probes, stats
from octaspace.plans.common import cell_index
from octaspace.session import storage_dir
from octaspace.sources.sinks import store_index
from octaspace.sources.tables import read_table


def depth_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of cell depth, one observation per indexed row."""
    return stats.depth_stats(cell_index(spark, tables_dir))


def occupancy_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of rows per cell, one observation per cell."""
    return stats.occupancy_stats(cell_index(spark, tables_dir))


def index_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth and occupancy statistics of the stored index in one row."""
    return stats.index_summary(cell_index(spark, tables_dir))


def depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and cells at each depth."""
    return stats.depth_histogram(cell_index(spark, tables_dir))


def occupancy_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cells hold each number of rows."""
    return stats.occupancy_histogram(cell_index(spark, tables_dir))


def approx_occupancy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of rows per cell."""
    return stats.occupancy_quantiles(cell_index(spark, tables_dir))


def index_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the tree implied by the stored keys."""
    return stats.tree_nodes(cell_index(spark, tables_dir))


def cell_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box (lower corner, edge) of every stored cell."""
    return cells.cell_geometry(cell_index(spark, tables_dir))


def cell_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of the points filed in each cell."""
    return stats.cell_extents(cell_index(spark, tables_dir))


def cell_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean position of the points filed in each cell."""
    return stats.cell_centroids(cell_index(spark, tables_dir))


def refine_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indexed point moved one level down."""
    idx = cell_index(spark, tables_dir)
    wide = idx.select("cube", "id", *[F.col(a).cast("double").alias(a) for a in "xyz"])
    return cells.refine_cells(wide).select("cube", "id", "child")


def coarsen_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indexed point moved one level up."""
    return cells.coarsen_cells(cell_index(spark, tables_dir).select("cube", "id")).select("cube", "id", "parent")


def points_in_cell(spark: SparkSession, tables_dir: str, prefix: str = "5") -> DataFrame:
    """Indexed points filed in ``prefix`` or below."""
    return probes.points_in_cell(cell_index(spark, tables_dir), prefix)


def locate_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cell containing each probe position, and its rows."""
    pr = read_table(spark, tables_dir, "probe_points")
    return probes.locate(pr, cell_index(spark, tables_dir))


def verify_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stale, duplicate, orphan or mislabelled rows of the stored index."""
    store = read_table(spark, tables_dir, "particle_store")
    return maintenance.verify_index(cell_index(spark, tables_dir), store)


def write_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the index keyed by (cube, id), clustered by cube; returns the stored copy."""
    return store_index(spark, cell_index(spark, tables_dir), storage_dir(spark), name="cell_index_copy")
