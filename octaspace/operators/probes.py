"""Point lookups against a stored index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.functions.keys import KEY_DEPTH, add_zkey, all_finite


def locate(probes: DataFrame, index: DataFrame, cube: str = "cube") -> DataFrame:
    """For each probe, the deepest cell c of the index with c = zkey(probe, length(c)), and its rows.

    Candidate keys are generated only at the depths the index actually uses
    (a handful of values, gathered by a tiny aggregate), and matched with an
    equi-join on the key. Each probe then keeps its deepest match.
    """
    cells = index.groupBy(cube).agg(F.count(F.lit(1)).alias("n")).withColumn("_len", F.length(cube))
    # At most KEY_DEPTH + 1 distinct lengths: a bounded read on the driver,
    # taken straight from the index (partial aggregation leaves a few rows per task).
    used = index.select(F.length(cube).alias("_len")).where(F.col("_len") <= KEY_DEPTH).distinct()
    lengths = sorted(r[0] for r in used.collect())
    if not lengths:
        return probes.select("probe_id", F.lit(None).cast("string").alias(cube), F.lit(None).cast("long").alias("n"))
    ok = probes.where(all_finite("x", "y", "z"))
    cand = ok.select("probe_id", "x", "y", "z", F.explode(F.array(*[F.lit(v) for v in lengths])).alias("_len"))
    # Finite probes always have a key; stating it as non-null keeps the join
    # from inferring a null filter that Catalyst would push under the key steps.
    cand = add_zkey(cand, cube, "_len").select("probe_id", "_len", F.coalesce(F.col(cube), F.lit("")).alias(cube))
    hits = cand.join(cells.select(cube, "_len", "n"), [cube, "_len"])
    best = hits.groupBy("probe_id").agg(F.max_by(F.struct(cube, "n"), F.col("_len")).alias("b"))
    return probes.select("probe_id").join(best, "probe_id", "left").select(
        "probe_id", F.col("b").getField(cube).alias("cube"), F.col("b.n").alias("n")
    )


def points_in_cell(index: DataFrame, prefix: str = "5", cube: str = "cube") -> DataFrame:
    """Index rows filed in ``prefix`` or any descendant (a prefix filter pushed to the scan)."""
    return index.where(F.col(cube).startswith(prefix))

