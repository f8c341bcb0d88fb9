"""Groups and chains in tables of links, found with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.sources.store import settle


def _mark(links: DataFrame) -> tuple:
    """A value that changes when the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each node that has a link to another one.

    Every node's larger neighbours are moved to its smallest one, then its smaller
    neighbours are, until each group is a star around its smallest node. A chain
    of any length takes about as many rounds as its length has digits, and a node
    with very many links is only ever aggregated or joined.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v")
    now = settle(pairs.distinct())
    mark = _mark(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        lowest = moved.groupBy("u").agg(F.min("v").alias("least"))
        ends = F.inline(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v"))))
        now = settle(moved.join(lowest, "u").select(ends).where("u != v").distinct())
        before, mark = mark, _mark(now)
        if mark == before:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def ends_of_chains(steps: DataFrame, node: str, to: str) -> DataFrame:
    """``steps`` with ``to`` moved on to the end of its chain.

    Each ``node`` leads to one node of the table, and the last one of a chain to
    itself. Every round doubles how far a node sees, so their number grows with
    the logarithm of the longest chain.
    """
    now = settle(steps)
    while True:
        on = now.select(F.col(node).alias("_at"), F.col(to).alias("_on"))
        jumped = now.join(on, F.col(to) == F.col("_at"))
        now = settle(jumped.select(*[c for c in steps.columns if c != to], F.col("_on").alias(to), (F.col("_on") != F.col(to)).alias("_moved")))
        if now.where("_moved").isEmpty():
            return now.drop("_moved")
        now = now.drop("_moved")
