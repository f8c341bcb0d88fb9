"""Jobs over the delivered point feed: hygiene, positions and trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.operators import encounters
from octaspace.operators import feed as feed_ops
from octaspace.operators import trajectories
from octaspace.plans.common import feed, feed_positions
from octaspace.session import storage_dir
from octaspace.sources.schemas import FEED_SCHEMA
from octaspace.sources.sinks import store_table
from octaspace.sources.tables import read_table, records
from octaspace.functions.keys import all_finite


def dedupe_point_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered record (distinct seq), bad coordinates included."""
    return records(feed(spark, tables_dir))


def late_positions(spark: SparkSession, tables_dir: str, bound_us: int = feed_ops.HOUR_US) -> DataFrame:
    """Records received more than ``bound_us`` after observation."""
    return feed_ops.late_records(feed(spark, tables_dir), bound_us)


def feed_quality_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, copies, unusable, outside the cube, late and distinct particles."""
    runs = read_table(spark, tables_dir, "runs")
    return feed_ops.feed_quality(feed(spark, tables_dir), runs)


def quarantine_bad_points(spark: SparkSession, tables_dir: str, store: bool = True) -> DataFrame:
    """Records that cannot be indexed, with the reason; stored as the quarantine table."""
    bad = feed_ops.quarantine(feed(spark, tables_dir))
    if not store:
        return bad
    return store_table(spark, bad, storage_dir(spark), "quarantine")


def count_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows, distinct records, usable positions and distinct particles."""
    return feed_ops.count_points(feed(spark, tables_dir))


def narrow_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with coordinates rounded to 32-bit float as storage does."""
    return feed_ops.narrowed(feed(spark, tables_dir))


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable position per particle by observation time (ties: higher seq)."""
    from octaspace.sources.tables import usable

    return trajectories.latest_positions(usable(feed(spark, tables_dir)))


def busiest_particles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top particles by usable positions."""
    return trajectories.busiest(feed_positions(spark, tables_dir), k)


def trajectory_cell_visits(spark: SparkSession, tables_dir: str, depth: int = 4) -> DataFrame:
    """Each particle's trajectory as a sequence of cell visits."""
    return trajectories.cell_visits(feed_positions(spark, tables_dir), depth)


def cell_transitions(spark: SparkSession, tables_dir: str, depth: int = 4) -> DataFrame:
    """Moves between cells along trajectories."""
    return trajectories.cell_transitions(feed_positions(spark, tables_dir), depth)


def trajectory_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each particle travelled, how far it got and how fast it moved."""
    return trajectories.trajectory_lengths(feed_positions(spark, tables_dir))


def trajectory_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each particle was at every midnight between its readings."""
    return trajectories.trajectory_snapshots(feed_positions(spark, tables_dir))


def particle_encounters(spark: SparkSession, tables_dir: str, distance: float = 0.02, minutes: float = 10) -> DataFrame:
    """Particles of one run that came close to each other, how often and how close."""
    return encounters.encounters(feed_positions(spark, tables_dir), distance, minutes)


def ingest_point_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed with its declared schema (a mismatching file fails), drop
    copies, store the quarantine table and the clean positions table.

    Returns the stored positions table.
    """
    raw = feed(spark, tables_dir, check=True)
    root = storage_dir(spark)
    store_table(spark, feed_ops.quarantine(raw), root, "quarantine")
    clean = records(raw.where(all_finite("x", "y", "z"))).select(*[f.name for f in FEED_SCHEMA.fields])
    return store_table(spark, clean, root, "positions", cluster="seq")
