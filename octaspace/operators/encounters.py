"""Particles of one run that came close to each other at nearly the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A box is this many times as wide as the reach along each axis, so a reading meets about five boxes.
BOX = 4
#: Boxes beyond this number along an axis count as one; distances are checked exactly anyway.
FARTHEST = 1e15
BOX_KEYS = ("bt", "bx", "by", "bz")


def _box(value: Column, reach: float) -> Column:
    return F.floor(F.greatest(F.least(value / (BOX * reach), F.lit(FARTHEST)), F.lit(-FARTHEST)))


def home_box(points: DataFrame, at: Column, distance: float, span: int) -> DataFrame:
    """``points`` with the one box (``BOX_KEYS``) that each lies in; ``at`` is its time in microseconds."""
    return points.withColumns({"bt": F.floor(at / (BOX * span)), **{f"b{c}": _box(F.col(c), distance) for c in "xyz"}})


def boxes_within_reach(points: DataFrame, at: Column, distance: float, span: int) -> DataFrame:
    """``points`` once for each box that anything within ``distance`` and ``span`` microseconds of them may lie in."""
    # Room for rounding of the boxes' edges.
    reach = distance * (1 + 1e-9)
    near = points.withColumn("bt", F.explode(F.sequence(*[F.floor((at + s) / (BOX * span)) for s in (-span, span)])))
    for c in "xyz":
        near = near.withColumn(f"b{c}", F.explode(F.sequence(*[_box(F.col(c) + s, distance) for s in (-reach, reach)])))
    return near


def distance_between(a: str, b: str) -> Column:
    """Euclidean distance between the positions of the joined tables ``a`` and ``b``."""
    return F.sqrt(sum((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) * (F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) for c in "xyz"))


def encounters(points: DataFrame, distance: float = 0.02, minutes: float = 10) -> DataFrame:
    """``id_a``, ``id_b``, ``contacts`` and ``closest`` for each two ids with a contact.

    A contact is a pair of readings of one run within ``distance`` and
    ``minutes`` of each other. Space and time are cut into boxes: a reading has
    one home box and visits every box within its reach, so an equi-join finds
    each pair once, wherever it lies.
    """
    span = int(minutes * 60_000_000)
    known = points.where("run_id is not null").select("run_id", "id", F.unix_micros("observed_at").alias("t"), "x", "y", "z")
    a = home_box(known, F.col("t"), distance, span).alias("a")
    b = boxes_within_reach(known, F.col("t"), distance, span).alias("b")
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("run_id", *BOX_KEYS)]
    met = a.join(b, same + [F.col("a.id") < F.col("b.id"), F.abs(F.col("a.t") - F.col("b.t")) <= span])
    close = met.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), distance_between("a", "b").alias("apart")).where(F.col("apart") <= distance)
    return close.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("contacts"), F.min("apart").alias("closest"))
