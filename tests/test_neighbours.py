"""Clusters, nearest points, region searches, detail levels, basins and tree codes against plain versions."""

import math
import os
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from octaspace.operators import basins, clusters, detail, nearest, regions, tree_code
from octaspace.operators.graphs import ends_of_chains
from octaspace.plans import neighbour_jobs, published_forms
from octaspace.session import storage_dir
from octaspace.sources.store import read_latest

POINTS = "id bigint, x double, y double, z double"


def apart(p, q):
    return math.sqrt(sum((a - b) ** 2 for a, b in zip(p, q)))


@pytest.fixture(scope="module")
def cloud():
    """A dense clump, two planes a little apart, a long chain, equal points and some far outside the cube, by id."""
    pick = random.Random(5)
    spread = lambda n, at, width: [tuple(pick.gauss(c, width) for c in at) for _ in range(n)]
    rows = spread(150, (0.5, 0.5, 0.5), 0.004) + spread(60, (0.2, 0.7, 0.1), 0.2) + [(0.9, 0.9, 0.9)] * 40
    rows += [(0.3 + pick.random() * 0.01, 0.3 + pick.random() * 0.01, z) for z in (0.3, 0.3 + 0.0201, 0.3 + 0.0201 + 0.0199) for _ in range(40)]
    rows += [(0.019 * i, 0.05, 0.05) for i in range(80)]
    rows += [(1e30, 0.0, -3.0), (1e30, 0.0, -3.0), (-2.5, 7.0, 1e7), (-2.5, 7.01, 1e7), (-0.001, -0.001, -0.001), (0.001, 0.001, 0.001)]
    pick.shuffle(rows)
    return dict(enumerate(rows, 100))


@pytest.fixture(scope="module")
def points(spark, cloud):
    return spark.createDataFrame([(i, *p) for i, p in cloud.items()], POINTS).repartition(3)


@pytest.mark.parametrize("few", (200, 1))
def test_clusters_equal_a_search_over_all_pairs(points, cloud, few, monkeypatch):
    monkeypatch.setattr(clusters, "FEW_PAIRS", few)
    want, reach = {}, 0.02
    for i in cloud:
        if i not in want:
            want[i], waiting = i, [i]
            while waiting:
                at = cloud[waiting.pop()]
                near = [j for j, p in cloud.items() if j not in want and apart(at, p) <= reach]
                want.update(dict.fromkeys(near, i))
                waiting += near
    sizes = Counter(want.values())
    got = {r["id"]: (r["cluster_id"], r["size"]) for r in clusters.clusters(points, reach).collect()}
    assert got == {i: (root, sizes[root]) for i, root in want.items()}
    assert clusters.clusters(points.limit(0), reach).count() == 0


@pytest.mark.parametrize("k", (1, 5, 1000))
def test_nearest_points_equal_a_full_ranking(spark, points, cloud, k):
    places = [(0.5, 0.5, 0.5), (0.9, 0.9, 0.9), (40.0, -3.0, 0.2), (1e20, 0.0, 0.0), (0.31, 0.31, 0.31), (0.05, 0.05, 0.05), (1e30, 0.0, -3.0)]
    probes = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], POINTS.replace("id", "probe_id", 1))
    got = sorted(tuple(r) for r in nearest.nearest(probes, points, k).collect())
    want = []
    for i, place in enumerate(places):
        ranked = sorted((apart(place, p), j) for j, p in cloud.items())[:k]
        want += [(i, rank, j, pytest.approx(distance)) for rank, (distance, j) in enumerate(ranked, 1)]
    assert got == want
    assert nearest.nearest(probes, points.limit(0), k).count() == 0
    assert nearest.nearest(probes.limit(0), points, k).count() == 0


def test_first_limits_hold_enough_points_but_not_many(spark):
    pick, k = random.Random(8), 5
    places = {i: tuple(pick.random() for _ in range(3)) for i in range(3000)}
    filed, cells = nearest._tree(spark.createDataFrame([(i, *p) for i, p in places.items()], POINTS), 32)
    asked = spark.createDataFrame([(i, *places[i]) for i in range(0, 3000, 60)], "probe_id bigint, p_x double, p_y double, p_z double")
    limits = nearest._first_limits(asked, filed, cells, cells.agg(F.max("depth")).first()[0], k).collect()
    within = [sum(apart(places[r["probe_id"]], p) <= r["limit"] * (1 + 1e-9) for p in places.values()) for r in limits]
    assert len(within) == 50 and min(within) >= k and sorted(within)[25] < 100


def test_boxes_around_probes_and_single_boxes(spark, points, cloud):
    stored = regions.store_by_cell(spark, points, storage_dir(spark), "test_points_by_cell")
    places = [(0.5, 0.5, 0.5), (0.0, 0.0, 0.0), (-2.5, 7.0, 1e7), (1e30, 0.0, -3.0), (0.9, 0.9, 0.9)]
    probes = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], POINTS.replace("id", "probe_id", 1))
    for reach in (0.0, 0.003, 0.2, 0.6, 5.0):
        want = {(i, j): apart(p, q) <= reach for i, p in enumerate(places) for j, q in cloud.items() if all(a - reach <= b <= a + reach for a, b in zip(p, q))}
        rows = regions.points_around(probes, stored, reach).collect()
        assert len(rows) == len(want) and {(r["probe_id"], r["id"]): r["in_radius"] for r in rows} == want
    for low, high in (((0.2, 0.2, 0.2), (0.5, 0.5, 0.6)), ((-3, -3, -3), (0.01, 9, 1e8)), ((0.9, 0.9, 0.9), (0.9, 0.9, 0.9)), ((0.8, -0.2, 0.0), (1.3, 0.1, 0.1))):
        inside = regions.points_in_box(stored, low, high)
        assert sorted(r["id"] for r in inside.collect()) == [i for i, p in cloud.items() if all(a <= v <= b for a, v, b in zip(low, p, high))]
    # This box is one cell, so its range of keys is short enough to be shown.
    edge = math.nextafter(0.75, 0)
    plan = regions.points_in_box(stored, (0.5, 0.5, 0.5), (edge, edge, edge))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(cell,70)" in plan


def _digits(point, count):
    bits = [[int(abs(v) % 1 * 2**j) % 2 for v in point] for j in range(1, count + 1)]
    return "".join(str(x + 2 * y + 4 * z) for x, y, z in bits)


def test_detail_levels_show_one_point_of_each_cell(points, cloud):
    keys = {i: _digits(p, 30) for i, p in cloud.items()}
    got = {r["id"]: r for r in detail.detail_levels(points).collect()}
    assert len(got) == len(cloud)
    firsts = [{keys[i][:length]: i for i in sorted(keys, reverse=True)} for length in range(31)]
    for i, key in keys.items():
        level = next((length - 3 for length in range(3, 31) if firsts[length][key[:length]] == i), 27)
        assert (got[i]["level"], got[i]["node"]) == (level, key[:level])
    assert max(Counter(r["node"] for r in got.values() if r["level"] < 27).values()) <= 512


def test_basins_lead_to_the_fullest_neighbour(spark):
    pick, depth = random.Random(2), 4
    place = lambda cell: tuple(int("".join(str(int(d) >> axis & 1) for d in cell), 2) for axis in range(3))
    full = {"".join(str(pick.randrange(8)) for _ in range(depth)): pick.randrange(1, 5) for _ in range(900)}
    # A long ridge that rises by one from cell to cell.
    full |= {"".join("1" if x >> bit & 1 else "0" for bit in range(depth - 1, -1, -1)): 100 + x for x in range(2**depth)}
    at = {place(cell): cell for cell in full}

    def peak(cell):
        near = [tuple(a + b for a, b in zip(place(cell), step)) for step in product((-1, 0, 1), repeat=3)]
        best = min((at[p] for p in near if p in at), key=lambda c: (-full[c], c))
        return cell if best == cell else peak(best)

    sums = Counter()
    for cell, n in full.items():
        sums[peak(cell)] += n
    got = basins.density_basins(spark.createDataFrame(list(full.items()), "cell string, n bigint")).collect()
    assert {tuple(r) for r in got} == {(c, n, peak(c), sums[peak(c)]) for c, n in full.items()}
    assert [tuple(r) for r in basins.density_basins(spark.createDataFrame([("", 7)], "cell string, n bigint")).collect()] == [("", 7, "", 7)]


def test_long_chains_take_few_rounds(spark):
    steps = spark.range(1000).select("id", F.greatest(F.col("id") - 1, F.lit(0)).alias("to"))
    assert [r["to"] for r in ends_of_chains(steps, "id", "to").distinct().select("to").distinct().collect()] == [0]


def test_trees_come_back_from_their_code(spark):
    cubes = ["", "0", "00", "07", "0", "5312", "53", "0000000000000000000000000000000", "7"]
    encoded = tree_code.encode_tree(spark.createDataFrame([(c,) for c in cubes], "cube string"))
    rows = sorted(encoded.collect())
    nodes = sorted({c[:i] for c in cubes for i in range(len(c) + 1)}, key=lambda c: (len(c), c))
    number = {cell: i for i, cell in enumerate(nodes)}
    for cell, row in zip(nodes, rows, strict=True):
        children = [d for d in range(8) if cell + str(d) in number]
        assert tuple(row) == (number[cell], sum(2**d for d in children), number[cell + str(children[0])] if children else None, cubes.count(cell))
    assert {tuple(r) for r in tree_code.decode_tree(encoded).collect()} == set(Counter(cubes).items())
    assert tree_code.encode_tree(spark.createDataFrame([], "cube string")).count() == 0


def test_jobs_over_the_tables(spark, odd_dir):
    stored = neighbour_jobs.stored_points(spark, odd_dir)
    names = {r["id"] for r in stored.collect()}
    grouped = neighbour_jobs.particle_clusters(spark, odd_dir)
    assert grouped.dtypes == [("id", "bigint"), ("cluster_id", "bigint"), ("size", "bigint")] and {r["id"] for r in grouped.collect()} == names
    closest = neighbour_jobs.nearest_particles(spark, odd_dir)
    assert closest.dtypes == [("probe_id", "bigint"), ("rank", "int"), ("id", "bigint"), ("distance", "double")]
    found = neighbour_jobs.search_regions(spark, odd_dir)
    kept = read_latest(spark, storage_dir(spark), "points_by_cell")
    wider = neighbour_jobs.search_regions(spark, odd_dir, reach=0.1, stored=kept)
    assert found.join(wider, ["probe_id", "id"], "left_anti").count() == 0 < found.count()
    levels = published_forms.build_detail_levels(spark, odd_dir)
    assert levels.dtypes == [("id", "bigint"), ("level", "int"), ("node", "string"), *((c, "float") for c in "xyz")] and levels.count() == len(names)
    tree = published_forms.encode_cell_tree(spark, odd_dir)
    assert tree.dtypes == [("node_no", "bigint"), ("child_flags", "int"), ("first_child", "bigint"), ("rows", "bigint")]
    assert tree.agg(F.sum("rows")).first()[0] == spark.read.parquet(os.path.join(odd_dir, "cell_index.parquet")).count()
