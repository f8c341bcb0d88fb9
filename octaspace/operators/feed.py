"""Feed hygiene: copies, unusable rows, lateness and per-run quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey, all_finite, finite
from octaspace.sources.tables import bad_reason, records, usable

HOUR_US = 3_600_000_000


def lateness_us():
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("observed_at"))


def late_records(feed: DataFrame, bound_us: int = HOUR_US) -> DataFrame:
    """Records (one per seq) that arrived more than ``bound_us`` after observation."""
    late = feed.where(lateness_us() > F.lit(bound_us))
    return records(late.select("seq", "id", "observed_at", "received_at")).withColumn("lateness_us", lateness_us())


def quarantine(feed: DataFrame) -> DataFrame:
    """Records with a null or non-finite coordinate, with the reason."""
    bad = feed.where(~all_finite("x", "y", "z"))
    return records(bad.select("seq", "id", "run_id", "observed_at", "x", "y", "z")).select(
        "seq", "id", "run_id", "observed_at", bad_reason().alias("reason")
    )


def outside_unit_cube(points: DataFrame, depth: int = 6) -> DataFrame:
    """Positions with a coordinate < 0 or >= 1, with the key they get by wrapping."""
    out = (F.col("x") < 0) | (F.col("x") >= 1) | (F.col("y") < 0) | (F.col("y") >= 1) | (F.col("z") < 0) | (F.col("z") >= 1)
    return add_zkey(points.where(out).select("seq", "id", "x", "y", "z"), "cell", depth)


def count_points(feed: DataFrame) -> DataFrame:
    """rows, records (distinct seq), positions (usable records) and particles (distinct ids among them)."""
    per_seq = feed.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("id").alias("id"), F.max(all_finite("x", "y", "z")).alias("ok")
    )
    per_id = per_seq.groupBy("id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("ok"), 1)).alias("positions")
    )
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "records", "positions")]
    return per_id.agg(*totals, F.count(F.when(F.col("positions") > 0, 1)).alias("particles"))


def feed_quality(feed: DataFrame, runs: DataFrame, late_us: int = HOUR_US) -> DataFrame:
    """Per run_id (null is its own group): rows, copies, bad, outside, late, particles, with the run name."""
    per_seq = feed.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("run_id").alias("run_id"),
        F.first("id").alias("id"),
        F.first("x").alias("x"),
        F.first("y").alias("y"),
        F.first("z").alias("z"),
        F.first("observed_at").alias("observed_at"),
        F.first("received_at").alias("received_at"),
    )
    ok = all_finite("x", "y", "z")
    outside = ok & ((F.col("x") < 0) | (F.col("x") >= 1) | (F.col("y") < 0) | (F.col("y") >= 1) | (F.col("z") < 0) | (F.col("z") >= 1))
    flagged = per_seq.select(
        "run_id",
        "id",
        "copies",
        (~ok).alias("bad"),
        outside.alias("outside"),
        (lateness_us() > F.lit(late_us)).alias("late"),
    )
    # Distinct ids per run via a (run_id, id) pre-aggregation.
    per_id = flagged.groupBy("run_id", "id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("bad"), 1)).alias("bad"),
        F.count(F.when(F.col("outside"), 1)).alias("outside"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )
    per_run = per_id.groupBy("run_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("records")).cast("long").alias("copies"),
        F.sum("bad").cast("long").alias("bad"),
        F.sum("outside").cast("long").alias("outside"),
        F.sum("late").cast("long").alias("late"),
        F.count(F.lit(1)).alias("particles"),
    )
    names = runs.select("run_id", "name")
    return per_run.join(names, "run_id", "left").select(
        "run_id", "name", "rows", "copies", "bad", "outside", "late", "particles"
    )


def narrowed(feed: DataFrame) -> DataFrame:
    """One row per record with coordinates rounded to float and widened back."""
    recs = records(feed.select("seq", "id", "x", "y", "z"))
    return recs.select("seq", "id", *[F.col(a).cast("float").cast("double").alias(a) for a in "xyz"])


def narrowing_changes(points: DataFrame, depth: int = 10) -> DataFrame:
    """Positions whose depth-``depth`` key changes when coordinates are stored as float."""
    keyed = points.select("seq", "id", "x", "y", "z", *[F.col(a).cast("float").cast("double").alias(f"_n{a}") for a in "xyz"])
    keyed = add_zkey(keyed, "cell_double", depth)
    keyed = add_zkey(keyed, "cell_float", depth, "_nx", "_ny", "_nz")
    return keyed.where(F.col("cell_double") != F.col("cell_float")).select("seq", "id", "cell_double", "cell_float")


def coincident(points: DataFrame, capacity: int = 1000) -> DataFrame:
    """Exact coordinates shared by more than ``capacity`` positions (-0.0 equals 0.0)."""
    norm = [F.when(F.col(a) == 0, F.lit(0.0)).otherwise(F.col(a)).alias(a) for a in "xyz"]
    per_id = points.select(*norm, "id").groupBy("x", "y", "z", "id").agg(F.count(F.lit(1)).alias("c"))
    groups = per_id.groupBy("x", "y", "z").agg(F.sum("c").cast("long").alias("n"), F.count(F.lit(1)).alias("particles"))
    return groups.where(F.col("n") > F.lit(capacity))


__all__ = [
    "late_records",
    "quarantine",
    "outside_unit_cube",
    "count_points",
    "feed_quality",
    "narrowed",
    "narrowing_changes",
    "coincident",
    "finite",
    "usable",
]
