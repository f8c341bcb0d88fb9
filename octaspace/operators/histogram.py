"""Cell histograms: counts per cell, roll-ups to every ancestor, overfull cells.

Counting is a ``groupBy`` with partial (map-side) aggregation, so a hot cell
holding a large share of the points costs one row per task in the shuffle.
Ancestor counts come from the finest histogram, never from the points again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey


def cell_counts(points: DataFrame, depth: int = 6) -> DataFrame:
    """Positions per occupied cell at ``depth``: (cell, n)."""
    keyed = add_zkey(points.select("x", "y", "z"), "cell", depth)
    return keyed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))


def prefix_rollup(counts: DataFrame, depth: int, cell: str = "cell", n: str = "n") -> DataFrame:
    """Counts of every ancestor (depths 0..depth) from counts of depth-``depth`` keys."""
    expanded = counts.select(n, F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth"), cell).select(
        F.left(F.col(cell), F.col("depth")).alias("cell"), F.col("depth").cast("int").alias("depth"), n
    )
    return expanded.groupBy("cell", "depth").agg(F.sum(n).cast("long").alias("n"))


def rollup_cell_counts(points: DataFrame, depth: int = 6) -> DataFrame:
    """(cell, depth, n) for every prefix of every position's depth-``depth`` key."""
    return prefix_rollup(cell_counts(points, depth), depth)


def overfull_cells(points: DataFrame, capacity: int = 1000, max_levels: int = 10) -> DataFrame:
    """Every cell at depth 0..max_levels holding more than ``capacity`` positions."""
    rolled = rollup_cell_counts(points, max_levels)
    return rolled.where(F.col("n") > F.lit(capacity))


def attach_cell_counts(points: DataFrame, depth: int = 6) -> DataFrame:
    """Each position with its depth-``depth`` cell and that cell's population ``n``.

    The histogram is joined back on the cell key (no window over a hot
    partition): adaptive execution broadcasts it when small and splits
    skewed keys otherwise.
    """
    keyed = add_zkey(points, "cell", depth)
    # Counting ids, null or not, makes both sides read the same columns, so the
    # points are scanned and de-duplicated once.
    counts = keyed.groupBy("cell").agg(F.count(F.struct(*points.columns)).alias("n"))
    return keyed.join(counts, "cell")


def split_by_capacity(points: DataFrame, depth: int = 3, capacity: int = 1000) -> DataFrame:
    """Positions with their cell population and ``overfull = n > capacity``."""
    return attach_cell_counts(points, depth).withColumn("overfull", F.col("n") > F.lit(capacity))


def top_cells(points: DataFrame, depth: int = 8, k: int = 20) -> DataFrame:
    """The ``k`` most crowded cells: (rank, cell, n), ties by cell string.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k (no global sort);
    the rank is numbered over those k rows only.
    """
    top = cell_counts(points, depth).orderBy(F.col("n").desc(), F.col("cell").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("cell").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cell", "n")


def distinct_particles_per_cell(points: DataFrame, depth: int = 6) -> DataFrame:
    """Per cell: positions and distinct particle ids (a two-level aggregation)."""
    keyed = add_zkey(points.select("x", "y", "z", "id"), "cell", depth).select("cell", "id")
    per_id = keyed.groupBy("cell", "id").agg(F.count(F.lit(1)).alias("c"))
    return per_id.groupBy("cell").agg(F.sum("c").cast("long").alias("positions"), F.count(F.lit(1)).alias("particles"))


def hour_start(ts: str = "observed_at"):
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def hourly_cell_counts(points: DataFrame, depth: int = 3) -> DataFrame:
    """Positions per (UTC hour of observation, cell)."""
    keyed = add_zkey(points.select("x", "y", "z", "observed_at"), "cell", depth).select(
        hour_start("observed_at").alias("window_start"), "cell"
    )
    return keyed.groupBy("window_start", "cell").agg(F.count(F.lit(1)).alias("n"))
