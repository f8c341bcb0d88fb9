"""Keyed particle table upserts and stored-index maintenance checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey, finite


def _candidates(store: DataFrame, points: DataFrame) -> DataFrame:
    """Store rows and feed positions as write candidates: (id, t, prio, seq, x, y, z float).

    On equal times a position (prio 1) beats the stored row (prio 0), then
    the higher seq wins. Position coordinates are rounded to float as stored.
    """
    old = store.select(
        "id", F.col("updated_at").alias("t"), F.lit(0).alias("prio"), F.lit(None).cast("long").alias("seq"),
        F.col("x").cast("float").alias("x"), F.col("y").cast("float").alias("y"), F.col("z").cast("float").alias("z"),
    )
    new = points.select(
        "id", F.col("observed_at").alias("t"), F.lit(1).alias("prio"), "seq",
        F.col("x").cast("float").alias("x"), F.col("y").cast("float").alias("y"), F.col("z").cast("float").alias("z"),
    )
    return old.unionByName(new)


def merge_latest(store: DataFrame, points: DataFrame) -> DataFrame:
    """Merged particle table: per id the latest write wins (id, x, y, z float, updated_at).

    One aggregation by id with ``max_by`` (partial on the map side, so a hot
    particle costs one row per task); copies of a feed record give the same
    winner, so the feed needs no de-duplication first.
    """
    cand = _candidates(store, points)
    order = F.struct("t", "prio", F.coalesce(F.col("seq"), F.lit(-(2**63))))
    win = F.max_by(F.struct("x", "y", "z", "t"), order)
    return cand.groupBy("id").agg(win.alias("w")).select(
        "id", "w.x", "w.y", "w.z", F.col("w.t").alias("updated_at")
    )


def upsert_summary(store: DataFrame, points: DataFrame) -> DataFrame:
    """inserted (ids only in the feed), updated (stored ids won by a position), kept (stored ids that keep their row)."""
    cand = _candidates(store, points)
    order = F.struct("t", "prio", F.coalesce(F.col("seq"), F.lit(-(2**63))))
    per_id = cand.groupBy("id").agg(F.max_by("prio", order).alias("winner"), F.min("prio").alias("has_store"))
    stored = F.col("has_store") == 0
    return per_id.agg(
        F.count(F.when(~stored, 1)).alias("inserted"),
        F.count(F.when(stored & (F.col("winner") == 1), 1)).alias("updated"),
        F.count(F.when(stored & (F.col("winner") == 0), 1)).alias("kept"),
    )


def verify_index(index: DataFrame, store: DataFrame) -> DataFrame:
    """Rows of a stored index with a problem: missing_particle, duplicate_id, moved or wrong_cell (first that applies)."""
    xd, yd, zd = (F.col(a).cast("double") for a in "xyz")
    checkable = finite(xd) & finite(yd) & finite(zd) & (xd >= 0) & (yd >= 0) & (zd >= 0)
    # The own-cell test is settled on the index side, before the joins: the
    # filter on the problem then stays above the joins instead of being pushed
    # under (and inlining) the key's projection steps.
    keyed = index.select(
        "*",
        F.when(checkable, F.length("cube")).alias("_len"),
        *[F.when(checkable, c).alias(f"_w{a}") for a, c in zip("xyz", (xd, yd, zd))],
    )
    keyed = add_zkey(keyed, "_own", "_len", "_wx", "_wy", "_wz")
    keyed = keyed.select(
        *index.columns, (F.col("_len").isNotNull() & (F.col("cube") != F.col("_own"))).alias("_wrong")
    )
    dup = index.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    st = store.select("id", F.col("x").alias("sx"), F.col("y").alias("sy"), F.col("z").alias("sz"), F.lit(True).alias("_in"))
    j = keyed.join(dup, "id").join(st, "id", "left")
    moved = ~(F.col("x").eqNullSafe(F.col("sx")) & F.col("y").eqNullSafe(F.col("sy")) & F.col("z").eqNullSafe(F.col("sz")))
    wrong = F.col("_wrong")
    problem = (
        F.when(F.col("_in").isNull(), F.lit("missing_particle"))
        .when(F.col("_rows") > 1, F.lit("duplicate_id"))
        .when(moved, F.lit("moved"))
        .when(wrong, F.lit("wrong_cell"))
    )
    return j.select("cube", "id", problem.alias("problem")).where(F.col("problem").isNotNull())


def index_changes(old_index: DataFrame, new_index: DataFrame, cube: str = "cube") -> DataFrame:
    """Per id in either index: its sorted distinct old cells and its new cell, unless they agree exactly."""
    old = old_index.groupBy("id").agg(F.array_sort(F.collect_set(cube)).alias("old_cubes"))
    new = new_index.select("id", F.col(cube).alias("new_cube"))
    j = old.join(new, "id", "full_outer").select(
        "id", F.coalesce(F.col("old_cubes"), F.array().cast("array<string>")).alias("old_cubes"), "new_cube"
    )
    same = F.col("new_cube").isNotNull() & (F.size("old_cubes") == 1) & (F.col("old_cubes")[0] == F.col("new_cube"))
    return j.where(~same)
