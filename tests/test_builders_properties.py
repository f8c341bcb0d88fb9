"""Builder properties and an independent level-by-level cross-check.

The cross-check composes the per-level operators one level at a time: count
per cell, attach counts, split overfull cells, refine them one level and union
the settled parts. It shares no code with the
histogram plan of the builders.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey
from octaspace.operators.cells import coarsen_cells, refine_cells
from octaspace.plans import stored_index_reports
from octaspace.plans.common import stored_points


def _top_down(points, cap, bound):
    """Level by level from the root: settle fitting cells, refine overfull ones."""
    cur = points.withColumn("cube", F.lit(""))
    settled = []
    for level in range(bound + 1):
        cur = cur.checkpoint(eager=True)
        counts = cur.groupBy("cube").agg(F.count(F.lit(1)).alias("n"))
        j = cur.join(counts, "cube")
        fits = j.where((F.col("n") <= cap) | F.lit(level == bound)).drop("n")
        settled.append(fits.checkpoint(eager=True))
        over = j.where((F.col("n") > cap) & F.lit(level < bound)).drop("n")
        cur = refine_cells(over).select(F.col("child").alias("cube"), "id", "x", "y", "z")
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def _bottom_up_levels(points, cap, bound):
    """From depth L upward: a point settles in the child of its deepest overfull prefix."""
    keyed = add_zkey(points, "cube", bound)
    hist = keyed.groupBy("cube").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    settled = []
    cur = keyed
    for level in range(bound, 0, -1):
        cur = cur.checkpoint(eager=True)
        rec = cur.withColumn("pre", F.left("cube", F.lit(level)))
        counts = hist.withColumn("pre", F.left("cube", F.lit(level))).groupBy("pre").agg(F.sum("n").alias("c"))
        j = rec.join(counts, "pre")
        over = j.where(F.col("c") > cap).select(F.col("pre").alias("cube"), "id", "x", "y", "z")
        settled.append(refine_cells(over).select(F.col("child").alias("cube"), "id", "x", "y", "z").checkpoint(eager=True))
        cur = j.where(F.col("c") <= cap).select("cube", "id", "x", "y", "z")
    settled.append(cur.withColumn("cube", F.lit("")))
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def _cells(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


@pytest.fixture(scope="module")
def clustered(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        if i < 120:
            rows.append((i, 0.3, 0.6, 0.9))  # coincident
        elif i < 250:
            rows.append((i, 0.5 + rnd.gauss(0, 0.01), 0.25 + rnd.gauss(0, 0.01), 0.7 + rnd.gauss(0, 0.01)))
        else:
            rows.append((i, rnd.random(), rnd.random(), rnd.random()))
    return spark.createDataFrame(rows, "id long, x double, y double, z double")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()



@pytest.fixture
def strict_codegen(spark):
    """Fail instead of falling back to interpreted mode when generated code does not compile."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    yield
    spark.conf.set("spark.sql.codegen.fallback", "true")


def test_probe_lookup_compiles(spark, sf001, strict_codegen):
    stored_index_reports.locate_probes(spark, sf001).write.format("noop").mode("overwrite").save()
