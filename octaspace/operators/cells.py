"""Per-row cell operators: label, refine, coarsen and locate cells in space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from octaspace.functions.keys import KEY_DEPTH, add_zkey, all_finite, cell_parent, child_digit


def assign_cells(points: DataFrame, depth: int = 6, cell: str = "cell") -> DataFrame:
    """Label every point with its Z-order cell key at a fixed depth (0 gives the root '')."""
    return add_zkey(points, cell, depth)


def refine_cells(index: DataFrame, cube: str = "cube", child: str = "child") -> DataFrame:
    """Move every indexed point one level down: ``child = cube + digit(length(cube) + 1)``.

    Only the key's length is used; nothing checks that the point lies in the
    cell. The child is null when a coordinate is null or not finite.
    """
    digit = child_digit("x", "y", "z", F.length(F.col(cube)) + 1)
    return index.withColumn(
        child, F.when(all_finite("x", "y", "z"), F.concat(F.col(cube), digit.cast("string")))
    )


def coarsen_cells(index: DataFrame, cube: str = "cube", parent: str = "parent") -> DataFrame:
    """Move every indexed point one level up: the parent key, null for the root."""
    return index.withColumn(parent, cell_parent(cube))


def cell_box(cube: str = "cube"):
    """(depth, x_min, y_min, z_min, size) of a cell key as exact binary fractions."""
    c = F.col(cube)
    n = F.length(c)
    xs, ys, zs = [], [], []
    for i in range(1, KEY_DEPTH + 1):
        d = F.ascii(F.substring(c, i, 1)) - F.lit(48)
        w = F.lit(2.0**-i)
        live = F.lit(i) <= n
        xs.append(F.when(live, F.pmod(d, F.lit(2)) * w).otherwise(F.lit(0.0)))
        ys.append(F.when(live, F.pmod(F.floor(d / 2), F.lit(2)) * w).otherwise(F.lit(0.0)))
        zs.append(F.when(live, F.floor(d / 4) * w).otherwise(F.lit(0.0)))

    def total(parts):
        out = parts[0]
        for p in parts[1:]:
            out = out + p
        return out.cast("double")

    return (
        n.cast("int").alias("depth"),
        total(xs).alias("x_min"),
        total(ys).alias("y_min"),
        total(zs).alias("z_min"),
        F.pow(F.lit(2.0), -n).alias("size"),
    )


def cell_geometry(index: DataFrame, cube: str = "cube") -> DataFrame:
    """One row per distinct cell of an index: depth, lower corner and edge length."""
    cells = index.select(cube).distinct()
    return cells.select(cube, *cell_box(cube))


#: Of each digit from 0 to 7, the bit of each axis.
GRID_BITS = {"gx": "01010101", "gy": "00110011", "gz": "00001111"}


def grid_place(cell: str) -> list[Column]:
    """Grid coordinates ``gx``, ``gy`` and ``gz`` of a cell: the bits of one axis in all digits, coarsest first."""
    return [F.conv(F.concat(F.lit("0"), F.translate(cell, "01234567", b)), 2, 10).cast("long").alias(g) for g, b in GRID_BITS.items()]


def cell_neighbours(counts: DataFrame, depth: int) -> DataFrame:
    """Face-adjacent cells of each cell in ``counts`` (``cell`` of ``depth`` digits, ``n``), with both populations.

    Each cell sends its count to the pairs it forms with its neighbours, so a
    pair knows both after one aggregation and the counts are read once.
    """
    bits = GRID_BITS
    placed = counts.select("cell", "n", *grid_place("cell"))
    moves = [F.struct(*[(F.col(g) + (step if g == axis else 0)).alias(g) for g in bits]) for axis in bits for step in (-1, 1)]
    near = placed.select("cell", "n", F.explode(F.array(*moves)).alias("to"))
    near = near.where(F.least("to.gx", "to.gy", "to.gz") >= 0).where(F.greatest("to.gx", "to.gy", "to.gz") < 2**depth)
    near = near.select("cell", "n", *[F.lpad(F.bin(f"to.{g}"), depth, "0").alias(g) for g in bits])

    def digit(i):
        x, y, z = (F.substring(g, i, F.lit(1)).cast("int") for g in bits)
        return (x + 2 * y + 4 * z).cast("string")

    key = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(max(depth, 1))), digit), "")
    ends = near.select("cell", "n", key.alias("to")).select("cell", "n", F.least("cell", "to").alias("a"), F.greatest("cell", "to").alias("b"))
    counted = [F.sum(F.when(F.col("cell") == F.col(c), F.col("n")).otherwise(0)).alias(f"n_{c}") for c in "ab"]
    pairs = ends.groupBy("a", "b").agg(*counted)
    sides = [
        F.struct(F.col(p).alias("cell"), F.col(q).alias("neighbour"), F.col(f"n_{p}").alias("n"), F.col(f"n_{q}").alias("neighbour_n"))
        for p, q in ("ab", "ba")
    ]
    return pairs.select(F.inline(F.array(*sides))).where(F.col("n") > 0)
