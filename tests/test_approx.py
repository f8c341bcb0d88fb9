"""Approximate counts stay inside their tolerances against exact answers."""

import os

from octaspace.plans import cell_reports, stored_index_reports
from octaspace.plans import reference_sql as R

from frames import duck


def test_approx_distinct_particles(spark, sf001):
    con = duck(sf001)
    exact = {r[0]: r[2] for r in con.execute(R.DISTINCT_PARTICLES_PER_CELL).fetchall()}
    got = {r["cell"]: r["particles_estimate"] for r in cell_reports.approx_distinct_particles_per_cell(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_cell_count(spark, sf001):
    con = duck(sf001)
    got = {r["depth"]: r["cells_estimate"] for r in cell_reports.approx_cell_count(spark, sf001).collect()}
    for d in (2, 4, 6, 8, 10):
        sql = R.CELL_COUNTS.replace(R.zkey_sql(6), R.zkey_sql(d))
        exact = len(con.execute(sql).fetchall())
        assert abs(got[d] - exact) <= 0.05 * exact


def test_approx_hot_cells(spark, sf001):
    con = duck(sf001)
    sql = R.CELL_COUNTS.replace(R.zkey_sql(6), R.zkey_sql(8))
    exact = dict(con.execute(sql).fetchall())
    total = sum(exact.values())
    got = {r["cell"]: r["n_estimate"] for r in cell_reports.approx_hot_cells(spark, sf001).collect()}
    for c, n in exact.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.009 * total:
            assert c not in got
    assert all(abs(got[c] - exact[c]) <= 0.001 * total for c in got)


def test_approx_occupancy_quantiles(spark, sf001):
    con = duck(sf001)
    occ = sorted(r[0] for r in con.execute("SELECT count(*) FROM cell_index GROUP BY cube").fetchall())
    cells = len(occ)
    got = {r["q"]: r["occupancy"] for r in stored_index_reports.approx_occupancy_quantiles(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        ranks = [i for i, o in enumerate(occ) if o == v]
        assert ranks and min(abs(i - q * cells) for i in ranks) <= 0.01 * cells + 1


def test_empty_index_quantiles(spark, tmp_path):
    spark.createDataFrame([], "cube string, id long, x float, y float, z float").write.parquet(str(tmp_path / "cell_index.parquet"))
    got = stored_index_reports.approx_occupancy_quantiles(spark, str(tmp_path)).collect()
    assert sorted(r["q"] for r in got) == [0.5, 0.9, 0.99] and all(r["occupancy"] is None for r in got)
