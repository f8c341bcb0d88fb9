"""Particles whose path passed close to given places, even between two readings.

A path is straight between readings. Space is cut into boxes; each step of a path
is cut into parts no longer than a box, and a part meets the places in the boxes
within reach of it. So a place is compared with the parts around it only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A box is this many times as wide as the reach along each axis.
BOX = 8


def _dot(a: list[Column], b: list[Column]) -> Column:
    return sum((p * q for p, q in zip(a[1:], b[1:])), a[0] * b[0])


def _length(a: list[Column]) -> Column:
    return F.sqrt(_dot(a, a))


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``, computed once a row.

    A filter on a plain column moves below it and repeats all that it is made of,
    which makes generated code too long to be compiled.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def path_steps(moves: DataFrame) -> DataFrame:
    """``id``, the ends ``a`` and ``b`` of each step and its times ``t0`` and ``t1`` in microseconds.

    ``moves`` holds readings ``now`` with the one ``before``, null for the first
    of an id, which is a step on the spot. Of steps on one spot the first is enough.
    """
    start = F.coalesce("before", "now")
    place = [F.struct(*(end[c] for c in "xyz")).alias(name) for end, name in ((start, "a"), (F.col("now"), "b"))]
    steps = moves.select("id", *place, F.unix_micros(start["observed_at"]).alias("t0"), F.unix_micros("now.observed_at").alias("t1"))
    still = steps.where("a = b").groupBy("id", "a", "b").agg(F.min("t0").alias("t0"), F.min("t0").alias("t1"))
    return steps.where("a != b").unionByName(still)


def passes(steps: DataFrame, places: DataFrame, reach: float) -> DataFrame:
    """``probe_id``, ``id``, ``closest`` and ``first_at`` of each path that comes within ``reach`` of a place.

    ``places`` has ``probe_id`` and finite x, y and z. Only the parts of steps
    between the outermost places are cut up, so a reading far off costs nothing.
    """
    width = BOX * reach
    edges = places.agg(*(f(c).alias(f.__name__ + c) for c in "xyz" for f in (F.min, F.max))).first()
    if edges["minx"] is None:
        return places.sparkSession.createDataFrame([], "probe_id bigint, id bigint, closest double, first_at timestamp")
    a, b = ([F.col(end)[c] for c in "xyz"] for end in "ab")
    move = [q - p for p, q in zip(a, b)]
    enter, leave = [F.lit(0.0)], [F.lit(1.0)]
    for c, start, by in zip("xyz", a, move):
        low, high = edges[f"min{c}"] - 2 * reach, edges[f"max{c}"] + 2 * reach
        at = [(F.lit(edge) - start) / F.nullif(by, F.lit(0.0)) for edge in (low, high)]
        # A step along the edges is either between them all the time or never.
        beside = F.when(start.between(low, high), 0.0).otherwise(2.0)
        enter.append(F.coalesce(F.least(*at), beside))
        leave.append(F.coalesce(F.greatest(*at), F.lit(1.0)))
    # Dealt anew, so that an id which stays among many places is not left to one task.
    inside = _once(steps.repartition("id", "t0"), enter=F.greatest(*enter), leave=F.least(*leave)).where("enter <= leave")
    parts = F.ceil((F.col("leave") - F.col("enter")) * _length(move) / width)
    cut = inside.withColumn("parts", F.greatest(parts, F.lit(1))).withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), "parts")))
    share = (F.col("leave") - F.col("enter")) / F.col("parts")
    ends = [F.col("enter") + share * (F.col("part") - back) for back in (1, 0)]
    # Room for rounding of the boxes' edges.
    room = reach * (1 + 1e-6)
    near = cut
    for c, start, by in zip("xyz", a, move):
        p, q = (start + by * end for end in ends)
        span = [F.floor((F.least(p, q) - room) / width), F.floor((F.greatest(p, q) + room) / width)]
        near = near.withColumn(f"b{c}", F.explode(F.sequence(*span)))
    boxed = places.select("probe_id", *(F.col(c).alias(f"p{c}") for c in "xyz"), *(F.floor(F.col(c) / width).alias(f"b{c}") for c in "xyz"))
    # Plain columns: what a step has once is not made again for each place it meets.
    flat = near.select("id", "t0", "t1", *(p.alias(f"a{c}") for c, p in zip("xyz", a)), *(m.alias(f"m{c}") for c, m in zip("xyz", move)), "bx", "by", "bz")
    start, move, place = ([F.col(f"{kind}{c}") for c in "xyz"] for kind in "amp")
    met = flat.join(boxed, ["bx", "by", "bz"])
    offset = [p - s for p, s in zip(place, start)]
    # Share of the step at which the endless line through it is closest.
    on_line = F.coalesce(_dot(offset, move) / F.nullif(_dot(move, move), F.lit(0.0)), F.lit(0.0))
    met = _once(met, on_line=on_line)
    on_step = F.greatest(F.least("on_line", F.lit(1.0)), F.lit(0.0))
    close = met.withColumn("closest", _length([o - m * on_step for o, m in zip(offset, move)])).where(F.col("closest") <= reach)
    close = close.withColumn("beside", _length([o - m * F.col("on_line") for o, m in zip(offset, move)]))
    lead = F.sqrt(F.greatest(reach * reach - F.col("beside") * F.col("beside"), F.lit(0.0))) / F.nullif(_length(move), F.lit(0.0))
    first = F.greatest(F.least(F.col("on_line") - F.coalesce(lead, F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    timed = close.withColumn("at", F.col("t0") + F.round(first * (F.col("t1") - F.col("t0"))).cast("long"))
    return timed.groupBy("probe_id", "id").agg(F.min("closest").alias("closest"), F.timestamp_micros(F.min("at")).alias("first_at"))
