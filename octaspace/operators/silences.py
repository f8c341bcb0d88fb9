"""Particles that were not observed for longer than a given time.

What has been observed is kept as spans: one for each particle and slot of
time that holds readings, with the first and last of them. A slot is as long as
the shortest silence, so no silence lies inside a span. Spans of any two sets of
readings merge by their minimum and maximum, in any order and however often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_SCHEMA = "id bigint, slot bigint, first timestamp, last timestamp"


def observed_spans(readings: DataFrame, longest_us: int) -> DataFrame:
    """Spans of ``readings`` (``id``, ``observed_at``) in slots of ``longest_us`` microseconds."""
    at = F.unix_micros("observed_at")
    slot = (at - F.pmod(at, F.lit(longest_us))).alias("slot")
    return readings.groupBy("id", slot).agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """One span for each particle and slot."""
    return spans.groupBy("id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(spans: DataFrame, longest_us: int) -> DataFrame:
    """``id``, ``silent_since`` and ``resumed_at`` of each silence of over ``longest_us`` microseconds.

    ``resumed_at`` is null while a silence lasts: then time runs up to the newest
    reading of all particles. ``spans`` must be merged.
    """
    now = spans.agg(F.unix_micros(F.max("last"))).first()[0]
    later = F.lead("first").over(Window.partitionBy("id").orderBy("slot"))
    gaps = spans.select("id", F.col("last").alias("silent_since"), later.alias("resumed_at"))
    until = F.coalesce(F.unix_micros("resumed_at"), F.lit(now).cast("long"))
    return gaps.where(until - F.unix_micros("silent_since") > longest_us)
