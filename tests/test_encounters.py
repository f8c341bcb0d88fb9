"""Contacts of made-up readings equal those of comparing every two readings."""

import datetime as dt
import math
import random
from collections import defaultdict

from octaspace.operators.encounters import encounters


def test_equals_comparing_every_pair(spark):
    r = random.Random(3)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (r.randrange(12), r.choice([1, 2, None]), start + dt.timedelta(minutes=r.randrange(90)), *(r.choice([-0.01, 0.0, 0.01, 0.02, 0.08, 1e300]) for _ in "xyz"))
        for _ in range(300)
    ]
    want = defaultdict(list)
    for a in rows:
        for b in rows:
            apart = math.sqrt(sum((p - q) * (p - q) for p, q in zip(a[3:], b[3:])))
            if a[0] < b[0] and a[1] is not None and a[1] == b[1] and abs(a[2] - b[2]) <= dt.timedelta(minutes=10) and apart <= 0.02:
                want[a[0], b[0]].append(apart)
    points = spark.createDataFrame(rows, "id long, run_id long, observed_at timestamp, x double, y double, z double")
    got = {(p["id_a"], p["id_b"]): (p["contacts"], p["closest"]) for p in encounters(points).collect()}
    assert got == {k: (len(v), min(v)) for k, v in want.items()}
