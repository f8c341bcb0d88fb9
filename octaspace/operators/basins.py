"""Basins of density: the cells from which ever denser neighbours lead to one peak."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.operators.cells import GRID_BITS, grid_place
from octaspace.operators.graphs import ends_of_chains
from octaspace.sources.store import settle


def density_basins(counts: DataFrame) -> DataFrame:
    """``cell``, ``n``, ``peak`` and ``basin_n`` of each cell in ``counts`` (``cell`` of one depth, ``n``).

    Each cell leads to the fullest of itself and the occupied cells that touch it,
    also at a corner; of equally full ones the first by key counts as fuller.
    """
    placed = settle(counts.select("cell", "n", *grid_place("cell")))
    # A cell offers itself to every place it touches; what nobody occupies drops out.
    moves = F.array(*(F.struct(*((F.col(g) + step).alias(g) for g, step in zip(GRID_BITS, steps))) for steps in product((-1, 0, 1), repeat=3)))
    offers = placed.select((-F.col("n")).alias("less"), F.col("cell").alias("to"), F.inline(moves))
    best = offers.groupBy(*GRID_BITS).agg(F.min(F.struct("less", "to")).alias("best"))
    steps = placed.join(best, [*GRID_BITS]).select("cell", "n", F.col("best.to").alias("peak"))
    led = ends_of_chains(steps, "cell", "peak")
    return led.join(led.groupBy("peak").agg(F.sum("n").alias("basin_n")), "peak").select("cell", "n", "peak", "basin_n")
