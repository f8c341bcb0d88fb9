"""Hand-traced cases for the cell keys and the three builders."""

import pytest
from pyspark.sql import functions as F

from octaspace.functions.keys import add_zkey, parity_key, zkey

# Ten points, capacity 2: every builder gives a different answer.
GOLDEN = [
    (1, 0.05, 0.05, 0.05, "0000", "0000", "00", "000"),
    (2, 0.10, 0.05, 0.05, "0001", "0001", "00", "000"),
    (3, 0.05, 0.10, 0.05, "0002", "0002", "00", "000"),
    (4, 0.20, 0.05, 0.05, "0011", "001", "00", "001"),
    (5, 0.30, 0.30, 0.05, "0300", "03", "03", "03"),
    (6, 0.60, 0.10, 0.10, "1007", "1", "1", ""),
    (7, 0.90, 0.10, 0.10, "1116", "1", "1", ""),
    (8, 0.60, 0.60, 0.60, "7007", "70", "70", "70"),
    (9, 0.70, 0.70, 0.70, "7077", "70", "70", "70"),
    (10, 0.90, 0.90, 0.90, "7770", "77", "77", "77"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(i, x, y, z) for i, x, y, z, *_ in GOLDEN]
    return spark.createDataFrame(rows, "id long, x double, y double, z double")


def _cells(df):
    return {r["id"]: r["cell"] for r in df.select("id", "cell").collect()}


def test_depth4_keys(golden):
    got = {r["id"]: r["k"] for r in golden.select("id", zkey("x", "y", "z", 4).alias("k")).collect()}
    assert got == {g[0]: g[4] for g in GOLDEN}


KEY_CASES = [
    (0.3, 0.6, 0.9, 0, "", ""),
    (0.5, 0.0, 0.0, 1, "1", "1"),
    (0.0, 0.5, 0.0, 1, "2", "2"),
    (0.0, 0.0, 0.5, 1, "4", "4"),
    (0.3, 0.6, 0.9, 3, "654", "654"),
    (0.999, 0.999, 0.999, 3, "777", "777"),
    (1.0, 0.0, 0.0, 3, "000", "000"),
    (1.3, 0.0, 0.0, 2, "01", "01"),
    (-0.1, 0.0, 0.0, 2, "00", "00"),
    (-0.3, 0.0, 0.0, 2, "11", "01"),
]


@pytest.mark.parametrize("x,y,z,d,zk,pk", KEY_CASES)
def test_key_edge_cases(spark, x, y, z, d, zk, pk):
    df = spark.createDataFrame([(x, y, z)], "x double, y double, z double")
    row = df.select(zkey("x", "y", "z", d).alias("a"), parity_key("x", "y", "z", d).alias("b")).first()
    assert (row["a"], row["b"]) == (zk, pk)
    row = df.select(zkey("x", "y", "z", F.lit(d)).alias("a")).first()
    assert row["a"] == zk


def test_zkey_matches_digit_rule(spark):
    """The interleaved key equals the digit-by-digit rule at every depth, negatives and wraps included."""
    import random

    rnd = random.Random(7)
    vals = [0.0, 0.5, 0.25, 0.999999, 1.0, 1.3, -0.1, -0.3, -1e-9, 0.1234567891234]
    rows = [(rnd.choice(vals + [rnd.uniform(-1.5, 1.5)]), rnd.uniform(-1.5, 1.5), rnd.random()) for _ in range(60)]
    df = spark.createDataFrame(rows, "x double, y double, z double")

    def rule(x, y, z, d):
        import math

        g = [int(math.trunc(c * 2**d)) for c in (x, y, z)]
        return "".join(str(((g[0] >> (d - i)) & 1) + 2 * ((g[1] >> (d - i)) & 1) + 4 * ((g[2] >> (d - i)) & 1)) for i in range(1, d + 1))

    for d in (0, 1, 2, 5, 10, 21, 22, 30):
        keyed = df.select("x", "y", "z", zkey("x", "y", "z", d).alias("a"), zkey("x", "y", "z", F.lit(d)).alias("b"))
        keyed = add_zkey(keyed.withColumn("d", F.lit(d)), "c", d)
        keyed = add_zkey(keyed, "e", "d")
        keyed = add_zkey(keyed, "f", d, absolute=True)
        for r in keyed.collect():
            want = rule(r["x"], r["y"], r["z"], d)
            assert r["a"] == want and r["b"] == want and r["c"] == want and r["e"] == want, (d, r)
            assert r["f"] == rule(abs(r["x"]), abs(r["y"]), abs(r["z"]), d), (d, r)
