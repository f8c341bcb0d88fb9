"""Jobs that relate stored particles to each other and to probes by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from octaspace.operators import clusters, nearest, passes, regions, trajectories
from octaspace.plans.common import feed_positions, stored_points
from octaspace.session import storage_dir
from octaspace.sources.store import settle
from octaspace.sources.tables import read_table, usable


def mean_spacing(points: DataFrame) -> float:
    """Edge of the cube that each point would have to itself if all were spread evenly over the unit cube."""
    return max(points.count(), 1) ** (-1 / 3)


def particle_clusters(spark: SparkSession, tables_dir: str, share: float = 0.2) -> DataFrame:
    """Clumps of stored particles: chains of neighbours within ``share`` of the mean spacing."""
    points = stored_points(spark, tables_dir)
    return clusters.clusters(points, share * mean_spacing(points))


def nearest_particles(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stored particles closest to each probe, however far away."""
    probes = usable(read_table(spark, tables_dir, "probe_points"))
    return nearest.nearest(probes, stored_points(spark, tables_dir), k)


def search_regions(spark: SparkSession, tables_dir: str, reach: float | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Stored particles in a box around each probe; ``reach`` is half the mean spacing if not given.

    The particles are stored by cell first. Later searches may pass that table,
    the newest version of ``points_by_cell``, as ``stored``.
    """
    if stored is None:
        stored = regions.store_by_cell(spark, stored_points(spark, tables_dir), storage_dir(spark))
    probes = usable(read_table(spark, tables_dir, "probe_points"))
    return regions.points_around(probes, stored, mean_spacing(stored) / 2 if reach is None else reach)


def trajectory_passes(spark: SparkSession, tables_dir: str, reach: float | None = None) -> DataFrame:
    """Particles whose path passed each probe's place; ``reach`` is half the mean spacing of all readings if not given."""
    moves = settle(trajectories.with_previous(feed_positions(spark, tables_dir)))
    probes = usable(read_table(spark, tables_dir, "probe_points"))
    return passes.passes(passes.path_steps(moves), probes, mean_spacing(moves) / 2 if reach is None else reach)
