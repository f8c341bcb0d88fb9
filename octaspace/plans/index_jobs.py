"""Index builds over the keyed particle table, and its upkeep from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.operators import builders, maintenance, shapes, stats
from octaspace.plans.common import cell_index, depth_bound, feed_positions, stored_points
from octaspace.session import storage_dir
from octaspace.sources.sinks import store_index, store_table
from octaspace.sources.tables import read_table, store_points, usable

STRATEGIES = ("adaptive", "bounded", "bottom_up")
SWEEP_CAPACITIES = (50, 200, 1000, 5000)


def _index_cols(df: DataFrame) -> DataFrame:
    return df.select("cell", "id", "x", "y", "z")


def index_adaptive(spark: SparkSession, tables_dir: str, capacity: int = 1000) -> DataFrame:
    """Stored points split until no cell holds more than ``capacity``."""
    return _index_cols(builders.index_adaptive(stored_points(spark, tables_dir), capacity))


def index_bounded(spark: SparkSession, tables_dir: str, capacity: int = 1000, max_levels: int = 10) -> DataFrame:
    """Stored points split while overfull, down to depth ``max_levels``."""
    return _index_cols(builders.index_bounded(stored_points(spark, tables_dir), capacity, max_levels))


def index_bottom_up(spark: SparkSession, tables_dir: str, capacity: int = 1000, max_levels: int = 10) -> DataFrame:
    """Stored points indexed bottom-up from depth ``max_levels``."""
    return _index_cols(builders.index_bottom_up(stored_points(spark, tables_dir), capacity, max_levels))


def estimate_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the particle table and the depth bound it implies (octal digits)."""
    from octaspace.functions.keys import octal_digits

    n = read_table(spark, tables_dir, "particle_store").agg(F.count(F.lit(1)).alias("n"))
    return n.select("n", octal_digits("n").alias("max_levels"))


def preview_points(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stored points with the smallest ids (a top-k, not a sort)."""
    store = read_table(spark, tables_dir, "particle_store")
    top = store.select("id", *[F.col(a).cast("double").alias(a) for a in "xyz"]).orderBy("id").limit(k)
    return top


def scan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored particle table as typed points, coordinates widened to double."""
    store = read_table(spark, tables_dir, "particle_store", check=True)
    return store.select("id", *[F.col(a).cast("double").alias(a) for a in "xyz"])


def _top_down_rows(points: DataFrame, capacity, max_levels) -> DataFrame:
    """Adaptive and bounded cells from one pass, as one row per (point, strategy)."""
    top = builders.index_adaptive_and_bounded(points, capacity, max_levels)
    tagged = F.array(
        *[F.struct(F.lit(s).alias("strategy"), F.col(s).alias("cell")) for s in ("adaptive", "bounded")]
    )
    return top.select(*points.columns, F.inline(tagged))


def _all_strategies(points: DataFrame, capacity, max_levels) -> DataFrame:
    """All three indexes of ``points`` tagged by strategy: adaptive and bounded share one pass."""
    bottom = builders.index_bottom_up(points, capacity, max_levels)
    bottom = bottom.select(*points.columns, "cell", F.lit("bottom_up").alias("strategy"))
    return _top_down_rows(points, capacity, max_levels).unionByName(bottom)


def compare_strategies(spark: SparkSession, tables_dir: str, capacity: int = 1000, store: bool = True) -> DataFrame:
    """Build all three indexes of the stored points and compare their shapes.

    The depth bound is estimated from the point count. The bottom-up index is
    built and stored keyed by (cube, id); the shapes of the others follow from
    cell counts.
    """
    pts = stored_points(spark, tables_dir)
    bound = depth_bound(pts)
    counted = STRATEGIES
    if store:
        bottom = builders.index_bottom_up(pts, capacity, bound)
        out = bottom.select(F.col("cell").alias("cube"), "id", *[F.col(a).cast("float").alias(a) for a in "xyz"])
        stored = store_index(spark, out, storage_dir(spark), name="compared_index")
        counted = ("adaptive", "bounded")
    cells = shapes.cell_sizes(pts, [capacity], bound, counted)
    if store:
        kept = stored.groupBy(F.col("cube").alias("cell")).agg(F.count(F.lit(1)).alias("occ"))
        cells = cells.unionByName(kept.withColumns({"strategy": F.lit("bottom_up"), "max_node_size": F.lit(capacity)}))
    found = stats.shape_of_cells(cells, "max_node_size", keys=["strategy"])
    return found.select(
        "strategy", "points", "cells", "depth_min", "depth_max", "depth_mean", "largest_cell", "overfull_cells", "root_rows"
    )


def strategy_disagreements(spark: SparkSession, tables_dir: str, capacity: int = 1000) -> DataFrame:
    """Stored points that the three builders file in different cells.

    The three indexes are combined with one aggregation by id rather than
    two joins.
    """
    pts = stored_points(spark, tables_dir)
    bound = depth_bound(pts)
    tagged = _all_strategies(pts.select("id", "x", "y", "z"), capacity, bound)
    wide = tagged.groupBy("id").agg(*[F.max(F.when(F.col("strategy") == s, F.col("cell"))).alias(s) for s in STRATEGIES])
    agree = (F.col("adaptive") == F.col("bounded")) & (F.col("bounded") == F.col("bottom_up"))
    return wide.where(~agree)


def capacity_sweep(spark: SparkSession, tables_dir: str, capacities=SWEEP_CAPACITIES) -> DataFrame:
    """Index shapes of all three builders at several capacities, all read from one set of cell counts."""
    pts = stored_points(spark, tables_dir)
    cells = shapes.cell_sizes(pts, capacities, depth_bound(pts))
    found = stats.shape_of_cells(cells, "max_node_size", keys=["strategy", "max_node_size"])
    return found.select(
        "strategy", F.col("max_node_size").cast("int"), "cells", "depth_max", "largest_cell", "overfull_cells"
    )


def _bottom_up_rebuild(points: DataFrame, capacity: int = 1000) -> DataFrame:
    bound = depth_bound(points)
    return builders.index_bottom_up(points, capacity, bound).withColumnRenamed("cell", "cube")


def rebuild_cell_index(spark: SparkSession, tables_dir: str, capacity: int = 1000, store: bool = True) -> DataFrame:
    """Rebuild the stored index bottom-up from the particle table, depth bound from the data."""
    idx = _bottom_up_rebuild(stored_points(spark, tables_dir), capacity)
    out = idx.select("cube", "id", *[F.col(a).cast("float").alias(a) for a in "xyz"])
    if not store:
        return out
    return store_index(spark, out, storage_dir(spark))


def index_trajectory_positions(spark: SparkSession, tables_dir: str, capacity: int = 1000, store: bool = True) -> DataFrame:
    """Index every usable reading bottom-up and store it keyed by (cube, seq)."""
    pos = feed_positions(spark, tables_dir).select("seq", "id", "x", "y", "z")
    if store:
        # De-duplicated once: the build counts, keys and joins the positions.
        pos = store_table(spark, pos, storage_dir(spark), "indexed_positions")
    idx = _bottom_up_rebuild(pos, capacity).select("seq", "id", "cube")
    if not store:
        return idx
    stored = store_table(spark, idx.select("cube", "seq", "id"), storage_dir(spark), "position_index", cluster="cube", order=["seq"])
    return stored.select("seq", "id", "cube")


def upsert_particles(spark: SparkSession, tables_dir: str, store: bool = True) -> DataFrame:
    """Merge the feed's latest positions into the particle table (latest write wins) and store it."""
    st = read_table(spark, tables_dir, "particle_store")
    merged = maintenance.merge_latest(st, usable(read_table(spark, tables_dir, "point_feed")))
    if not store:
        return merged
    return store_table(spark, merged, storage_dir(spark), "particle_store", cluster="id")


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How merging the feed inserts, updates or keeps particles."""
    st = read_table(spark, tables_dir, "particle_store")
    return maintenance.upsert_summary(st, usable(read_table(spark, tables_dir, "point_feed")))


def incremental_index_update(spark: SparkSession, tables_dir: str, capacity: int = 1000) -> DataFrame:
    """Merge the feed into the particle table, then replace the stored index with a bottom-up
    build of the merged points (equal to a full rebuild; the old index is not trusted)."""
    merged = upsert_particles(spark, tables_dir, store=True)
    pts = store_points(merged)
    idx = _bottom_up_rebuild(pts, capacity)
    out = idx.select("cube", "id", *[F.col(a).cast("float").alias(a) for a in "xyz"])
    stored = store_index(spark, out, storage_dir(spark))
    return stored.select("id", "cube", "x", "y", "z")


def index_changes(spark: SparkSession, tables_dir: str, capacity: int = 1000) -> DataFrame:
    """Particles whose cell differs between the stored index and a fresh bottom-up rebuild.

    Stored particles without a usable position have no new cell and are listed too.
    """
    ids = read_table(spark, tables_dir, "particle_store").select("id").distinct()
    new = ids.join(_bottom_up_rebuild(stored_points(spark, tables_dir), capacity).select("id", "cube"), "id", "left")
    return maintenance.index_changes(cell_index(spark, tables_dir), new)

