"""Particle trajectories: latest positions, busiest particles, cell visits and moves.

A particle's readings are ordered by (observed_at, seq). One long-tracked
particle can hold a large share of all rows, so sequence work never sorts a
whole particle in one task: readings are range-partitioned by (id, time), which
cuts a trajectory into pieces of about equal size however its readings are
spread, runs are found inside each piece with a window, and the pieces are
stitched with a window over one small summary row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey
from octaspace.session import storage_dir
from octaspace.sources.store import publish


def latest_positions(points: DataFrame) -> DataFrame:
    """Per id, the reading with the latest observed_at (ties: higher seq).

    ``max_by`` is a partial aggregate, so a hot particle is reduced map-side;
    exact copies of a record give the same winner, so no de-duplication
    shuffle is needed first.
    """
    order = F.struct("observed_at", "seq")
    win = F.max_by(F.struct("x", "y", "z", "run_id", "observed_at", "seq"), order)
    return points.groupBy("id").agg(win.alias("w")).select(
        "id", "w.x", "w.y", "w.z", "w.run_id", "w.observed_at", "w.seq"
    )


def busiest(points: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` ids by positions (ties: smaller id) with first and last observation."""
    per_id = points.groupBy("id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    top = per_id.orderBy(F.col("positions").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("positions").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "positions", "first_observed", "last_observed"
    )


def _pieces(points: DataFrame, depth: int) -> DataFrame:
    """Readings with their cell and ``piece``, the range partition that holds them.

    """
    keyed = add_zkey(points.select("id", "seq", "observed_at", "x", "y", "z"), "cell", depth).select("id", "seq", "observed_at", "cell")
    return _cut(keyed, "id", "observed_at", "seq")


def _cut(readings: DataFrame, *order: str) -> DataFrame:
    """``readings`` in ranges of ``order``, with the number of each one's range in ``piece``.

    The table is stored, because ranges are sampled and would differ between two
    readers of the plan.
    """
    spark = readings.sparkSession
    cut = readings.repartitionByRange(*order).withColumn("piece", F.spark_partition_id())
    return spark.read.schema(cut.schema).parquet(publish(cut, storage_dir(spark), "trajectory_pieces"))


def _steps(pieces: DataFrame) -> DataFrame:
    """Readings with the cell of the one before in their piece, and their run's number there."""
    local = Window.partitionBy("id", "piece").orderBy("observed_at", "seq")
    stepped = pieces.withColumn("before", F.lag("cell").over(local))
    starts = F.when(F.col("before").isNull() | (F.col("before") != F.col("cell")), 1).otherwise(0)
    return stepped.withColumn("run", F.sum(starts).over(local.rowsBetween(Window.unboundedPreceding, 0)))


def _seams(steps: DataFrame) -> DataFrame:
    """One row per piece: its first and last cell, its runs and the last cell of the piece before."""
    order = F.struct("observed_at", "seq")
    ends = steps.groupBy("id", "piece").agg(
        F.min_by("cell", order).alias("first_cell"), F.max_by("cell", order).alias("last_cell"), F.max("run").alias("runs")
    )
    return ends.withColumn("before", F.lag("last_cell").over(Window.partitionBy("id").orderBy("piece")))


def cell_visits(points: DataFrame, depth: int = 4) -> DataFrame:
    """Maximal runs of consecutive readings in one cell: (id, visit, cell, entered_at, left_at, positions)."""
    steps = _steps(_pieces(points, depth))
    goes_on = F.coalesce(F.col("before") == F.col("first_cell"), F.lit(False)).cast("int")
    seams = _seams(steps).withColumn("goes_on", goes_on)
    # Visits before a piece: runs of earlier pieces, less those that went on from one to the next.
    earlier = Window.partitionBy("id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = seams.withColumn("offset", F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(earlier), F.lit(0)) - F.col("goes_on"))
    local = steps.groupBy("id", "piece", "run", "cell").agg(
        F.min("observed_at").alias("entered_at"), F.max("observed_at").alias("left_at"), F.count(F.lit(1)).alias("positions")
    )
    placed = local.join(offsets.select("id", "piece", "offset"), ["id", "piece"])
    return placed.groupBy("id", (F.col("offset") + F.col("run")).cast("int").alias("visit"), "cell").agg(
        F.min("entered_at").alias("entered_at"), F.max("left_at").alias("left_at"), F.sum("positions").cast("long").alias("positions")
    )


def cell_transitions(points: DataFrame, depth: int = 4) -> DataFrame:
    """Moves between consecutive readings of an id whose cells differ: (from_cell, to_cell, moves, particles).

    Moves are counted inside pieces, and between a piece and the one before it.
    """
    steps = _steps(_pieces(points, depth))
    inner = steps.select("id", F.col("before").alias("from_cell"), F.col("cell").alias("to_cell"))
    outer = _seams(steps).select("id", F.col("before").alias("from_cell"), F.col("first_cell").alias("to_cell"))
    moves = inner.unionByName(outer).where(F.col("from_cell") != F.col("to_cell"))
    per_id = moves.groupBy("from_cell", "to_cell", "id").agg(F.count(F.lit(1)).alias("c"))
    return per_id.groupBy("from_cell", "to_cell").agg(F.sum("c").cast("long").alias("moves"), F.count(F.lit(1)).alias("particles"))


def with_previous(points: DataFrame) -> DataFrame:
    """``id`` and the readings ``now`` and ``before`` it, null for the first of an id.

    A reading has ``observed_at``, x, y and z; of several at one time only that
    with the highest seq counts. The first reading of a piece follows the last
    one of the piece before.
    """
    single = points.groupBy("id", "observed_at").agg(F.max_by(F.struct("x", "y", "z"), "seq").alias("p"))
    pieces = _cut(single.select("id", "observed_at", "p.x", "p.y", "p.z"), "id", "observed_at")
    reading = F.struct("observed_at", "x", "y", "z")
    local = Window.partitionBy("id", "piece").orderBy("observed_at")
    inner = pieces.select("id", reading.alias("now"), F.lag(reading).over(local).alias("before")).where(F.col("before").isNotNull())
    ends = pieces.groupBy("id", "piece").agg(F.min(reading).alias("now"), F.max(reading).alias("last"))
    return inner.unionByName(ends.select("id", "now", F.lag("last").over(Window.partitionBy("id").orderBy("piece")).alias("before")))


def _distance(a: str, b: str):
    return F.sqrt(sum((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) * (F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) for c in "xyz"))


def trajectory_lengths(points: DataFrame) -> DataFrame:
    """Per id: positions, first and last observation, path length, displacement and top speed (per second)."""
    seconds = (F.unix_micros("now.observed_at") - F.unix_micros("before.observed_at")) / 1e6
    steps = with_previous(points).withColumn("step", _distance("now", "before")).withColumn("speed", F.col("step") / seconds)
    per_id = steps.groupBy("id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("now").alias("first"),
        F.max("now").alias("last"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("path_length"),
        F.max("speed").alias("top_speed"),
    )
    return per_id.select(
        "id",
        "positions",
        F.col("first.observed_at").alias("first_observed"),
        F.col("last.observed_at").alias("last_observed"),
        "path_length",
        _distance("last", "first").alias("displacement"),
        "top_speed",
    )


def trajectory_snapshots(points: DataFrame, every_us: int = 86_400_000_000) -> DataFrame:
    """Where each id was at every multiple of ``every_us`` since 1970 (midnights UTC), between its readings.

    Coordinates are interpolated linearly in time; nothing is extrapolated.
    """
    now, before, at = F.unix_micros("now.observed_at"), F.unix_micros("before.observed_at"), F.col("at")
    every = F.lit(every_us)
    # The first reading of an id only counts for its own time.
    first = F.coalesce(before - F.pmod(before, every) + every, now + F.pmod(-now, every))
    last = now - F.pmod(now, every)
    times = with_previous(points).withColumns({"from": first, "to": last}).where(F.col("from") <= F.col("to"))
    placed = times.select("id", "now", "before", F.explode(F.sequence("from", "to", every)).alias("at"))
    share = (at - before) / (now - before)

    def between(c: str):
        a, b = F.col(f"before.{c}"), F.col(f"now.{c}")
        return F.when(at == now, b).otherwise(a + (b - a) * share).alias(c)

    return placed.select(F.timestamp_micros("at").alias("snapshot_at"), "id", *[between(c) for c in "xyz"])
