"""Approximate cell statistics with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well inside 5%.
RSD = 0.01
# log2 of the registers of a per-cell sketch: a relative error of about 0.8%.
SKETCH_BITS = 14


def approx_distinct_particles(points: DataFrame, depth: int = 6) -> DataFrame:
    """Per occupied cell (exact set of cells), a sketch's estimate of the distinct ids.

    A sketch lists the values it has seen until there are many, so small cells
    are counted almost exactly and take little memory.
    """
    keyed = add_zkey(points.select("x", "y", "z", "id"), "cell", depth)
    return keyed.groupBy("cell").agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(SKETCH_BITS))).cast("double").alias("particles_estimate"))


def approx_cell_count(points: DataFrame, depths=(2, 4, 6, 8, 10), rsd: float = RSD) -> DataFrame:
    """Estimated number of occupied cells at several depths, in one pass over the points."""
    keyed = points.select("x", "y", "z")
    for d in depths:
        keyed = add_zkey(keyed, f"k{d}", d)
    one = keyed.agg(*[F.approx_count_distinct(f"k{d}", rsd).alias(f"d{d}") for d in depths])
    pairs = F.array(*[F.struct(F.lit(d).alias("depth"), F.col(f"d{d}").cast("double").alias("cells_estimate")) for d in depths])
    return one.select(F.explode(pairs).alias("p")).select("p.depth", "p.cells_estimate")


def hot_cells(points: DataFrame, depth: int = 8, share: float = 0.01) -> DataFrame:
    """Cells holding at least ``share`` of all positions, with their counts.

    Counts come from a partial (map-side) aggregation, whose state per task
    is bounded by the cells that task sees; the threshold is applied against
    the total from the same histogram. The counts are exact, which is within
    any tolerance asked of the estimate.
    """
    counts = add_zkey(points.select("x", "y", "z"), "cell", depth).groupBy("cell").agg(F.count(F.lit(1)).alias("n_estimate"))
    total = counts.agg(F.sum("n_estimate").alias("_total"))
    return counts.crossJoin(total).where(F.col("n_estimate") >= F.lit(share) * F.col("_total")).select("cell", "n_estimate")
