"""DuckDB statements that state what many jobs return, over views named after the input tables.

They are written independently of the Spark plans: keys digit by digit
with list functions, builder depths with window counts per prefix, winners
with ``row_number``. Tests run them next to the Spark jobs and compare.
Parameters are those of each job's defaults.
"""

from __future__ import annotations


def _g(c: str, d) -> str:
    return f"CAST(trunc(({c}) * pow(2, {d})) AS BIGINT)"


def zkey_sql(d, x: str = "x", y: str = "y", z: str = "z") -> str:
    """Z-order key of depth ``d`` (an int or a SQL integer expression): two's-complement bits."""
    def bit(c: str) -> str:
        return f"(({_g(c, d)} >> (({d}) - i)) & 1)"

    return (
        f"array_to_string(list_transform(range(1, ({d}) + 1), lambda i: "
        f"({bit(x)} + 2 * {bit(y)} + 4 * {bit(z)})::VARCHAR), '')"
    )


def digit_sql(j, x: str = "x", y: str = "y", z: str = "z") -> str:
    """Refinement digit of level ``j``: parity of trunc(c * 2^j) per axis."""
    def par(c: str) -> str:
        return f"(abs({_g(c, j)}) % 2)"

    return f"({par(x)} + 2 * {par(y)} + 4 * {par(z)})"


def parity_key_sql(d, x: str = "x", y: str = "y", z: str = "z") -> str:
    def par(c: str) -> str:
        return f"(abs(CAST(trunc(({c}) * pow(2, i)) AS BIGINT)) % 2)"

    return (
        f"array_to_string(list_transform(range(1, ({d}) + 1), lambda i: "
        f"({par(x)} + 2 * {par(y)} + 4 * {par(z)})::VARCHAR), '')"
    )


FINITE = "isfinite(x) AND isfinite(y) AND isfinite(z)"

POSITIONS = f"""positions AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq) AS _r FROM point_feed WHERE {FINITE}
  ) WHERE _r = 1)"""

RECORDS = """records AS (
  SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS _r FROM point_feed) WHERE _r = 1)"""

STORE_POINTS = f"""pts AS (
  SELECT id, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z FROM particle_store WHERE {FINITE})"""


def _octal_digits(n: str) -> str:
    return f"(CASE WHEN {n} <= 0 THEN 0 ELSE length(format('{{:o}}', {n})) END)"


# Positions per occupied depth-6 cell.
CELL_COUNTS = f"""WITH {POSITIONS}
SELECT {zkey_sql(6)} AS cell, count(*) AS n FROM positions GROUP BY 1"""

# Every prefix of the depth-6 keys with its position count.
ROLLUP_CELL_COUNTS = f"""WITH {POSITIONS},
keyed AS (SELECT {zkey_sql(6)} AS k FROM positions),
lv AS (SELECT unnest(range(0, 7)) AS d)
SELECT substr(k, 1, d) AS cell, d::INTEGER AS depth, count(*) AS n FROM keyed, lv GROUP BY 1, 2"""

# Particle table size and the octal-digit depth bound.
ESTIMATE_DEPTH = f"""SELECT count(*) AS n, {_octal_digits('count(*)')}::INTEGER AS max_levels FROM particle_store"""

# Cell depth statistics over stored index rows.
DEPTH_STATS = """SELECT count(*) AS n, avg(length(cube)) AS mean, stddev_pop(length(cube)) AS stddev,
  min(length(cube))::INTEGER AS min, max(length(cube))::INTEGER AS max FROM cell_index"""

# Rows-per-cell statistics of the stored index.
OCCUPANCY_STATS = """WITH o AS (SELECT cube, count(*) AS c FROM cell_index GROUP BY cube)
SELECT count(*) AS n, avg(c) AS mean, stddev_pop(c) AS stddev, min(c) AS min, max(c) AS max FROM o"""

# The five stored points with the smallest ids.
PREVIEW_POINTS = """SELECT id, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z FROM particle_store ORDER BY id LIMIT 5"""

# Stored rows and feed positions as one bag.
UNION_LEVELS = f"""WITH {POSITIONS}
SELECT 'store' AS source, id, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z FROM particle_store
UNION ALL SELECT 'feed', id, x, y, z FROM positions"""

# Latest usable position per id.
LATEST_POSITIONS = f"""WITH {POSITIONS}
SELECT id, x, y, z, run_id, observed_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, seq DESC) AS r FROM positions) WHERE r = 1"""

# One row per delivered record.
DEDUPE_POINT_FEED = f"""WITH {RECORDS}
SELECT id, x, y, z, run_id, observed_at, received_at, seq, remark FROM records"""

# Records more than an hour late.
LATE_POSITIONS = f"""WITH {RECORDS}
SELECT seq, id, observed_at, received_at, epoch_us(received_at) - epoch_us(observed_at) AS lateness_us
FROM records WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000"""

# Per run_id quality counts with the run name.
FEED_QUALITY_BY_RUN = f"""WITH {RECORDS},
copies AS (SELECT run_id, count(*) AS rows FROM point_feed GROUP BY run_id),
flags AS (
  SELECT run_id, count(*) AS records,
    count(*) FILTER (WHERE NOT coalesce({FINITE}, false)) AS bad,
    count(*) FILTER (WHERE coalesce({FINITE}, false) AND (x < 0 OR x >= 1 OR y < 0 OR y >= 1 OR z < 0 OR z >= 1)) AS outside,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000) AS late
  FROM records GROUP BY run_id),
ids AS (SELECT run_id, count(DISTINCT id) AS particles FROM point_feed GROUP BY run_id)
SELECT f.run_id, r.name, c.rows, c.rows - f.records AS copies, f.bad, f.outside, f.late, i.particles
FROM flags f JOIN copies c ON c.run_id IS NOT DISTINCT FROM f.run_id
JOIN ids i ON i.run_id IS NOT DISTINCT FROM f.run_id LEFT JOIN runs r ON r.run_id = f.run_id"""

# Positions outside the unit cube with their depth-6 key.
OUT_OF_CUBE_POINTS = f"""WITH {POSITIONS}
SELECT seq, id, x, y, z, {zkey_sql(6)} AS cell FROM positions
WHERE x < 0 OR x >= 1 OR y < 0 OR y >= 1 OR z < 0 OR z >= 1"""

# Exact coordinates shared by more than 1000 positions.
COINCIDENT_POINTS = f"""WITH {POSITIONS}
SELECT x + 0.0 AS x, y + 0.0 AS y, z + 0.0 AS z, count(*) AS n, count(DISTINCT id) AS particles
FROM positions GROUP BY 1, 2, 3 HAVING count(*) > 1000"""

# Positions whose depth-10 key changes when narrowed to float.
FLOAT_NARROWING_CHANGES = f"""WITH {POSITIONS},
k AS (SELECT seq, id, {zkey_sql(10)} AS cell_double,
  {zkey_sql(10, 'x::FLOAT::DOUBLE', 'y::FLOAT::DOUBLE', 'z::FLOAT::DOUBLE')} AS cell_float FROM positions)
SELECT * FROM k WHERE cell_double <> cell_float"""

# Top ten particles by positions.
BUSIEST_PARTICLES = f"""WITH {POSITIONS},
c AS (SELECT id, count(*) AS positions, min(observed_at) AS first_observed, max(observed_at) AS last_observed
  FROM positions GROUP BY id)
SELECT * FROM (SELECT row_number() OVER (ORDER BY positions DESC, id)::INTEGER AS rank, id, positions,
  first_observed, last_observed FROM c) WHERE rank <= 10"""

_CANDIDATES = f"""{POSITIONS},
cand AS (
  SELECT id, updated_at AS t, 0 AS prio, NULL::BIGINT AS seq, x, y, z FROM particle_store
  UNION ALL SELECT id, observed_at, 1, seq, x::FLOAT, y::FLOAT, z::FLOAT FROM positions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY t DESC, prio DESC, seq DESC NULLS LAST) AS r,
    min(prio) OVER (PARTITION BY id) AS has_store FROM cand)"""

# Merged particle table: latest write per id.
UPSERT_PARTICLES = f"""WITH {_CANDIDATES}
SELECT id, x, y, z, t AS updated_at FROM ranked WHERE r = 1"""

# Inserted, updated and kept particles of the merge.
UPSERT_CHANGE_SUMMARY = f"""WITH {_CANDIDATES}
SELECT count(*) FILTER (WHERE has_store = 1) AS inserted,
  count(*) FILTER (WHERE has_store = 0 AND prio = 1) AS updated,
  count(*) FILTER (WHERE has_store = 0 AND prio = 0) AS kept FROM ranked WHERE r = 1"""

# Generator row and id counts per run.
GENERATED_ID_AUDIT = """WITH r AS (SELECT run_id, CAST(round(sqrt(requested_size)) AS BIGINT) AS r FROM runs),
g AS (SELECT run_id, r, s AS seq, (s // (r + 1)) * r + s % (r + 1) AS id FROM r, range(0, r * (r + 1)) t(s)),
c AS (SELECT run_id, id, count(*) AS n FROM g GROUP BY ALL),
a AS (SELECT run_id, sum(n)::BIGINT AS rows, count(*) AS distinct_ids, count(*) FILTER (WHERE n > 1) AS repeated_ids
  FROM c GROUP BY run_id)
SELECT r.run_id, r.r, coalesce(rows, 0) AS rows, coalesce(distinct_ids, 0) AS distinct_ids,
  coalesce(repeated_ids, 0) AS repeated_ids FROM r LEFT JOIN a USING (run_id)"""

# Records with a null or non-finite coordinate.
QUARANTINE_BAD_POINTS = f"""WITH {RECORDS}
SELECT seq, id, run_id, observed_at,
  CASE WHEN x IS NULL OR y IS NULL OR z IS NULL THEN 'null_coordinate' ELSE 'non_finite_coordinate' END AS reason
FROM records WHERE NOT coalesce({FINITE}, false)"""

# Depth statistics over rows and occupancy statistics over cells.
INDEX_SUMMARY = """WITH o AS (SELECT cube, count(*) AS c FROM cell_index GROUP BY cube),
d AS (SELECT count(*) AS rows, avg(length(cube)) AS depth_mean, stddev_pop(length(cube)) AS depth_stddev,
  min(length(cube))::INTEGER AS depth_min, max(length(cube))::INTEGER AS depth_max FROM cell_index)
SELECT d.*, (SELECT count(*) FROM o) AS cells, (SELECT avg(c) FROM o) AS occupancy_mean,
  (SELECT stddev_pop(c) FROM o) AS occupancy_stddev, (SELECT min(c) FROM o) AS occupancy_min,
  (SELECT max(c) FROM o) AS occupancy_max FROM d"""

# Resolved index requests with the first failing check.
VALIDATE_INDEX_REQUESTS = """WITH n AS (
  SELECT q.*, CASE WHEN replace(lower(trim(q.strategy)), '-', '_') IN ('adaptive', 'bounded', 'bottom_up')
    THEN replace(lower(trim(q.strategy)), '-', '_') END AS s,
    coalesce(q.max_node_size, 1000) AS m, r.run_id AS known FROM index_requests q LEFT JOIN runs r ON r.run_id = q.run_id),
v AS (SELECT request_id, s AS strategy, m::INTEGER AS max_node_size, max_levels::INTEGER AS max_levels,
  CASE WHEN s IS NULL THEN 'unknown_strategy' WHEN m < 1 THEN 'bad_capacity'
    WHEN s <> 'adaptive' AND max_levels IS NOT NULL AND (max_levels < 0 OR max_levels > 30) THEN 'bad_depth'
    WHEN run_id IS NOT NULL AND known IS NULL THEN 'unknown_run' END AS reason FROM n)
SELECT request_id, strategy, max_node_size, max_levels, reason IS NULL AS valid, reason FROM v"""

# Positions per UTC hour and depth-3 cell.
HOURLY_CELL_COUNTS = f"""WITH {POSITIONS}
SELECT make_timestamp((epoch_us(observed_at) // 3600000000) * 3600000000) AS window_start,
  {zkey_sql(3)} AS cell, count(*) AS n FROM positions GROUP BY 1, 2"""

_VISITS = f"""{POSITIONS},
k AS (SELECT id, seq, observed_at, {zkey_sql(4)} AS cell FROM positions),
f AS (SELECT *, CASE WHEN lag(cell) OVER w IS DISTINCT FROM cell THEN 1 ELSE 0 END AS s FROM k
  WINDOW w AS (PARTITION BY id ORDER BY observed_at, seq)),
v AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY observed_at, seq ROWS UNBOUNDED PRECEDING) AS visit FROM f)"""

# Runs of consecutive readings of a particle in one depth-4 cell.
TRAJECTORY_CELL_VISITS = f"""WITH {_VISITS}
SELECT id, visit::INTEGER AS visit, any_value(cell) AS cell, min(observed_at) AS entered_at,
  max(observed_at) AS left_at, count(*) AS positions FROM v GROUP BY id, visit"""

# Moves between consecutive readings whose depth-4 cells differ.
CELL_TRANSITIONS = f"""WITH {POSITIONS},
k AS (SELECT id, {zkey_sql(4)} AS cell, lag({zkey_sql(4)}) OVER (PARTITION BY id ORDER BY observed_at, seq) AS prev
  FROM positions)
SELECT prev AS from_cell, cell AS to_cell, count(*) AS moves, count(DISTINCT id) AS particles
FROM k WHERE prev IS NOT NULL AND prev <> cell GROUP BY 1, 2"""

# The particle table as doubles.
SCAN_POINTS = """SELECT id, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z FROM particle_store"""

# Records with coordinates narrowed to float.
NARROW_COORDINATES = f"""WITH {RECORDS}
SELECT seq, id, x::FLOAT::DOUBLE AS x, y::FLOAT::DOUBLE AS y, z::FLOAT::DOUBLE AS z FROM records"""

# Every position with its depth-6 key.
ASSIGN_CELLS = f"""WITH {POSITIONS}
SELECT seq, id, {zkey_sql(6)} AS cell FROM positions"""

# Every index row moved one level down.
REFINE_CELLS = f"""SELECT cube, id, CASE WHEN {FINITE} THEN cube || {digit_sql('length(cube) + 1', 'x::DOUBLE', 'y::DOUBLE', 'z::DOUBLE')}::VARCHAR END AS child
FROM cell_index"""

# Every index row moved one level up.
COARSEN_CELLS = """SELECT cube, id, CASE WHEN length(cube) > 0 THEN substr(cube, 1, length(cube) - 1) END AS parent FROM cell_index"""

# Positions with their depth-6 cell population.
ATTACH_CELL_COUNTS = f"""WITH {POSITIONS},
k AS (SELECT seq, id, {zkey_sql(6)} AS cell FROM positions)
SELECT seq, id, cell, count(*) OVER (PARTITION BY cell) AS n FROM k"""

# Positions flagged against capacity 1000 at depth 3.
SPLIT_BY_CAPACITY = f"""WITH {POSITIONS},
k AS (SELECT seq, {zkey_sql(3)} AS cell FROM positions),
c AS (SELECT seq, cell, count(*) OVER (PARTITION BY cell) AS n FROM k)
SELECT seq, cell, n, n > 1000 AS overfull FROM c"""

# Rows, records, positions and particles of the feed.
COUNT_POINTS = f"""WITH {POSITIONS}
SELECT (SELECT count(*) FROM point_feed) AS rows, (SELECT count(DISTINCT seq) FROM point_feed) AS records,
  (SELECT count(*) FROM positions) AS positions, (SELECT count(DISTINCT id) FROM positions) AS particles"""

# Lower corner and edge of every stored cell.
CELL_GEOMETRY = """WITH c AS (SELECT DISTINCT cube FROM cell_index),
d AS (SELECT cube, list_transform(range(1, length(cube) + 1), lambda i: ascii(substr(cube, i, 1)) - 48) AS ds FROM c)
SELECT cube, length(cube)::INTEGER AS depth,
  coalesce(list_sum(list_transform(range(1, length(cube) + 1), lambda i: (ds[i] % 2) * pow(2, -i))), 0.0)::DOUBLE AS x_min,
  coalesce(list_sum(list_transform(range(1, length(cube) + 1), lambda i: ((ds[i] // 2) % 2) * pow(2, -i))), 0.0)::DOUBLE AS y_min,
  coalesce(list_sum(list_transform(range(1, length(cube) + 1), lambda i: (ds[i] // 4) * pow(2, -i))), 0.0)::DOUBLE AS z_min,
  pow(2, -length(cube))::DOUBLE AS size FROM d"""

# Bounding box of each stored cell's points.
CELL_EXTENTS = """SELECT cube, count(*) AS rows, min(x::DOUBLE) AS x_min, max(x::DOUBLE) AS x_max,
  min(y::DOUBLE) AS y_min, max(y::DOUBLE) AS y_max, min(z::DOUBLE) AS z_min, max(z::DOUBLE) AS z_max
FROM cell_index GROUP BY cube"""

# Mean position of each stored cell's points.
CELL_CENTROIDS = """SELECT cube, count(*) AS rows, avg(x::DOUBLE) AS x_mean, avg(y::DOUBLE) AS y_mean,
  avg(z::DOUBLE) AS z_mean FROM cell_index GROUP BY cube"""

# Every node implied by the stored keys.
INDEX_TREE_NODES = """WITH c AS (SELECT cube, count(*) AS n FROM cell_index GROUP BY cube),
p AS (SELECT substr(cube, 1, d) AS node, d, n, d = length(cube) AS self FROM c, range(0, 31) t(d) WHERE d <= length(cube))
SELECT node, d::INTEGER AS depth, sum(n)::BIGINT AS rows, bool_or(self) AS leaf FROM p GROUP BY node, d"""

# Rows and cells at each depth.
DEPTH_HISTOGRAM = """SELECT length(cube)::INTEGER AS depth, count(*) AS rows, count(DISTINCT cube) AS cells
FROM cell_index GROUP BY 1"""

# Cells per occupancy value.
OCCUPANCY_HISTOGRAM = """SELECT c AS occupancy, count(*) AS cells FROM (SELECT cube, count(*) AS c FROM cell_index GROUP BY cube) GROUP BY c"""

# The 20 most crowded depth-8 cells.
TOP_DENSE_CELLS = f"""WITH {POSITIONS},
c AS (SELECT {zkey_sql(8)} AS cell, count(*) AS n FROM positions GROUP BY 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, cell)::INTEGER AS rank, cell, n FROM c) WHERE rank <= 20"""

# Cells at depths 0..10 over capacity 1000.
OVERFULL_CELLS = f"""WITH {POSITIONS},
keyed AS (SELECT {zkey_sql(10)} AS k FROM positions)
SELECT substr(k, 1, d) AS cell, d::INTEGER AS depth, count(*) AS n FROM keyed, range(0, 11) t(d)
GROUP BY 1, 2 HAVING count(*) > 1000"""

# Positions and distinct particles per depth-6 cell.
DISTINCT_PARTICLES_PER_CELL = f"""WITH {POSITIONS}
SELECT {zkey_sql(6)} AS cell, count(*) AS positions, count(DISTINCT id) AS particles FROM positions GROUP BY 1"""

# Depth bound per run from the requested size.
RUN_DEPTH_ESTIMATES = f"""SELECT run_id, requested_size, {_octal_digits('requested_size')}::INTEGER AS max_levels FROM runs"""

# Stored index rows under cell '5'.
POINTS_IN_CELL = """SELECT cube, id, x, y, z FROM cell_index WHERE starts_with(cube, '5')"""

# The deepest stored cell holding each probe.
LOCATE_PROBES = f"""WITH c AS (SELECT cube, length(cube) AS l, count(*) AS n FROM cell_index GROUP BY cube),
ls AS (SELECT DISTINCT l FROM c),
cand AS (SELECT p.probe_id, ls.l, {zkey_sql('ls.l', 'p.x', 'p.y', 'p.z')} AS k
  FROM probe_points p, ls WHERE isfinite(p.x) AND isfinite(p.y) AND isfinite(p.z)),
hit AS (SELECT cand.probe_id, c.cube, c.n, row_number() OVER (PARTITION BY cand.probe_id ORDER BY c.l DESC) AS r
  FROM cand JOIN c ON c.cube = cand.k AND c.l = cand.l)
SELECT p.probe_id, h.cube, h.n FROM probe_points p LEFT JOIN (SELECT * FROM hit WHERE r = 1) h USING (probe_id)"""

# Stored index rows with a problem.
VERIFY_STORED_INDEX = f"""WITH d AS (SELECT id, count(*) AS n FROM cell_index GROUP BY id),
j AS (SELECT i.cube, i.id, i.x, i.y, i.z, d.n, s.id AS sid, s.x AS sx, s.y AS sy, s.z AS sz
  FROM cell_index i JOIN d USING (id) LEFT JOIN particle_store s ON s.id = i.id),
p AS (SELECT cube, id, CASE
    WHEN sid IS NULL THEN 'missing_particle'
    WHEN n > 1 THEN 'duplicate_id'
    WHEN x IS DISTINCT FROM sx OR y IS DISTINCT FROM sy OR z IS DISTINCT FROM sz THEN 'moved'
    WHEN isfinite(x) AND isfinite(y) AND isfinite(z) AND x >= 0 AND y >= 0 AND z >= 0
      AND cube <> {zkey_sql('length(cube)', 'x::DOUBLE', 'y::DOUBLE', 'z::DOUBLE')} THEN 'wrong_cell' END AS problem FROM j)
SELECT * FROM p WHERE problem IS NOT NULL"""


def bounded_sql(m: int = 1000, levels: int = 10) -> str:
    """Bounded index of the stored points by window counts per refinement prefix."""
    return f"""WITH {STORE_POINTS},
keyed AS (SELECT *, {parity_key_sql(levels)} AS k FROM pts),
counted AS (SELECT id, k, d, count(*) OVER (PARTITION BY substr(k, 1, d)) AS n FROM keyed, range(0, {levels}) t(d)),
dep AS (SELECT id, count(*) FILTER (WHERE n > {m}) AS dd FROM counted GROUP BY id)
SELECT substr(k, 1, coalesce(dd, 0)) AS cell, id, x, y, z FROM keyed LEFT JOIN dep USING (id)"""


def adaptive_sql(m: int = 1000) -> str:
    """Adaptive index of the stored points (refinement stops at 30 levels)."""
    return bounded_sql(m, 30)


def bottom_up_sql(m: int = 1000, levels: int = 10, points: str = STORE_POINTS) -> str:
    """Bottom-up index: settle below the deepest overfull prefix of the depth-L Z-order key."""
    return f"""WITH {points},
keyed AS (SELECT *, {zkey_sql(levels)} AS k FROM pts),
counted AS (SELECT id, k, d, count(*) OVER (PARTITION BY substr(k, 1, d)) AS n FROM keyed, range(1, {levels} + 1) t(d)),
dep AS (SELECT id, count(*) FILTER (WHERE n > {m}) AS kk FROM counted GROUP BY id),
j AS (SELECT keyed.*, coalesce(kk, 0) AS kk FROM keyed LEFT JOIN dep USING (id))
SELECT CASE WHEN kk = 0 THEN '' ELSE substr(k, 1, kk) || {digit_sql('kk + 1')}::VARCHAR END AS cell, id, x, y, z FROM j"""


INDEX_BOUNDED = bounded_sql()
INDEX_ADAPTIVE = adaptive_sql()
INDEX_BOTTOM_UP = bottom_up_sql()


def grouped_builder_sql(points: str, strategy: str, row_key: str = "id", groups: tuple = ()) -> str:
    """Index of CTE ``pts`` (columns: groups, row key, x, y, z, m = capacity, lv = depth bound)
    with one of the three strategies; returns groups, row key and ``cell``."""
    g = list(groups)
    part = ", ".join(g + ["substr(k, 1, d)"])
    sel = ", ".join(g + [row_key])
    if strategy == "bottom_up":
        key, levels = zkey_sql("lv"), "d BETWEEN 1 AND lv"
        cell = f"CASE WHEN kk = 0 THEN '' ELSE substr(k, 1, kk) || {digit_sql('kk + 1')}::VARCHAR END"
    else:
        bound = "lv" if strategy == "bounded" else "30"
        key, levels = parity_key_sql(bound), f"d < {bound}"
        cell = "substr(k, 1, kk)"
    return f"""WITH {points},
keyed AS (SELECT *, {key} AS k FROM pts),
counted AS (SELECT {sel}, m, count(*) OVER (PARTITION BY {part}) AS n
  FROM keyed, range(0, 31) t(d) WHERE {levels}),
dep AS (SELECT {sel}, count(*) FILTER (WHERE n > m) AS kk FROM counted GROUP BY ALL),
j AS (SELECT keyed.*, coalesce(dep.kk, 0) AS kk FROM keyed LEFT JOIN dep USING ({sel}))
SELECT {sel}, {cell} AS cell FROM j"""


def _store_pts(m: str = "1000", lv: str | None = None) -> str:
    lv = lv or _octal_digits("count(*) OVER ()")
    return f"""pts AS (
  SELECT id, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z, {m} AS m, {lv} AS lv
  FROM particle_store WHERE {FINITE})"""


def _shape_sql(index_cte: str, keys: str, cap: str) -> str:
    return f"""cells AS (SELECT {keys}, cell, count(*) AS occ, any_value({cap}) AS cap FROM {index_cte} GROUP BY ALL)
SELECT {keys}, sum(occ)::BIGINT AS points, count(*) AS cells, min(length(cell))::INTEGER AS depth_min,
  max(length(cell))::INTEGER AS depth_max, sum(length(cell) * occ) / sum(occ) AS depth_mean,
  max(occ) AS largest_cell, count(*) FILTER (WHERE occ > cap) AS overfull_cells,
  coalesce(sum(occ) FILTER (WHERE cell = ''), 0)::BIGINT AS root_rows FROM cells GROUP BY ALL"""


# Bottom-up rebuild of the stored index, depth bound from the point count.
REBUILD_CELL_INDEX = f"""WITH b AS ({grouped_builder_sql(_store_pts(), 'bottom_up')})
SELECT b.cell AS cube, b.id, s.x, s.y, s.z FROM b JOIN particle_store s USING (id)"""

# Bottom-up index of every usable reading, keyed by seq.
INDEX_TRAJECTORY_POSITIONS = f"""WITH {POSITIONS},
b AS ({grouped_builder_sql(f"pts AS (SELECT seq, id, x, y, z, 1000 AS m, {_octal_digits('count(*) OVER ()')} AS lv FROM positions)", 'bottom_up', row_key='seq')})
SELECT b.seq, p.id, b.cell AS cube FROM b JOIN positions p USING (seq)"""

_THREE = " UNION ALL ".join(
    f"SELECT '{s}' AS strategy, id, cell, 1000 AS m FROM ({grouped_builder_sql(_store_pts(), s)})"
    for s in ("adaptive", "bounded", "bottom_up")
)

# Shapes of the three indexes of the stored points.
COMPARE_STRATEGIES = f"""WITH idx AS ({_THREE}),
{_shape_sql('idx', 'strategy', 'm')}"""

# Stored points filed differently by the three builders.
STRATEGY_DISAGREEMENTS = f"""WITH idx AS ({_THREE}),
w AS (SELECT id, max(cell) FILTER (WHERE strategy = 'adaptive') AS adaptive,
  max(cell) FILTER (WHERE strategy = 'bounded') AS bounded, max(cell) FILTER (WHERE strategy = 'bottom_up') AS bottom_up
  FROM idx GROUP BY id)
SELECT * FROM w WHERE NOT (adaptive = bounded AND bounded = bottom_up)"""

_SWEEP_PTS = f"""pts AS (
  SELECT c AS m, id, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z,
    {_octal_digits('count(*) OVER (PARTITION BY c)')} AS lv
  FROM particle_store, (SELECT unnest([50, 200, 1000, 5000]) AS c) WHERE {FINITE})"""

# Index shapes of the three builders at capacities 50, 200, 1000 and 5000.
CAPACITY_SWEEP = "WITH idx AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS strategy, m, id, cell FROM ({grouped_builder_sql(_SWEEP_PTS, s, groups=('m',))})"
    for s in ("adaptive", "bounded", "bottom_up")
) + """),
cells AS (SELECT strategy, m, cell, count(*) AS occ FROM idx GROUP BY ALL)
SELECT strategy, m::INTEGER AS max_node_size, count(*) AS cells, max(length(cell))::INTEGER AS depth_max,
  max(occ) AS largest_cell, count(*) FILTER (WHERE occ > m) AS overfull_cells FROM cells GROUP BY ALL"""

# Bottom-up index shape per registered run of the feed.
PER_RUN_INDEX_STATS = f"""WITH {POSITIONS},
b AS ({grouped_builder_sql(f"pts AS (SELECT run_id, seq, x, y, z, 1000 AS m, {_octal_digits('count(*) OVER (PARTITION BY run_id)')} AS lv FROM positions WHERE run_id IN (SELECT run_id FROM runs))", 'bottom_up', row_key='seq', groups=('run_id',))}),
cells AS (SELECT run_id, cell, count(*) AS occ FROM b GROUP BY ALL)
SELECT run_id, sum(occ)::BIGINT AS points, count(*) AS cells, sum(length(cell) * occ) / sum(occ) AS depth_mean,
  max(length(cell))::INTEGER AS depth_max, max(occ) AS largest_cell,
  coalesce(sum(occ) FILTER (WHERE cell = ''), 0)::BIGINT AS root_rows FROM cells GROUP BY run_id"""

_REQUEST_PTS = f"""{POSITIONS},
v AS ({VALIDATE_INDEX_REQUESTS.replace('SELECT request_id, strategy, max_node_size, max_levels, reason IS NULL AS valid, reason FROM v', 'SELECT v.*, q.run_id FROM v JOIN index_requests q USING (request_id) WHERE reason IS NULL')}),
rp AS (SELECT v.request_id, v.strategy, v.max_node_size AS m, v.max_levels AS given, p.seq, p.x, p.y, p.z
  FROM v JOIN positions p ON v.run_id IS NULL OR p.run_id = v.run_id),
pts AS (SELECT *, coalesce(given, {_octal_digits('count(*) OVER (PARTITION BY request_id)')}) AS lv FROM rp)"""


def _request_builder(strategy: str) -> str:
    src = _REQUEST_PTS.replace("FROM rp)", f"FROM rp WHERE strategy = '{strategy}')")
    return grouped_builder_sql(src, strategy, row_key="seq", groups=("request_id",))


# Cell counts of every valid index request's index.
RUN_INDEX_REQUESTS = "WITH idx AS (" + " UNION ALL ".join(
    f"SELECT request_id, cell FROM ({_request_builder(s)})" for s in ("adaptive", "bounded", "bottom_up")
) + """)
SELECT request_id, cell, count(*) AS n FROM idx GROUP BY ALL"""

# Particles whose cell differs between the stored index and a bottom-up rebuild.
INDEX_CHANGES = f"""WITH b AS ({grouped_builder_sql(_store_pts(), 'bottom_up')}),
o AS (SELECT id, list_sort(list(DISTINCT cube)) AS old_cubes FROM cell_index GROUP BY id),
n AS (SELECT s.id, b.cell FROM (SELECT DISTINCT id FROM particle_store) s LEFT JOIN b ON s.id = b.id),
j AS (SELECT coalesce(o.id, n.id) AS id, coalesce(o.old_cubes, []::VARCHAR[]) AS old_cubes, n.cell AS new_cube
  FROM o FULL OUTER JOIN n ON o.id = n.id)
SELECT * FROM j WHERE NOT coalesce(new_cube IS NOT NULL AND len(old_cubes) = 1 AND old_cubes[1] = new_cube, false)"""

# Bottom-up index of the merged particle table.
INCREMENTAL_INDEX_UPDATE = f"""WITH {_CANDIDATES},
merged AS (SELECT id, x, y, z FROM ranked WHERE r = 1),
b AS ({grouped_builder_sql(f"pts AS (SELECT id, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z, 1000 AS m, {_octal_digits('count(*) OVER ()')} AS lv FROM merged WHERE {FINITE})", 'bottom_up')})
SELECT b.id, b.cell AS cube, m.x, m.y, m.z FROM b JOIN merged m USING (id)"""

# The stored index with one row per (cube, id).
WRITE_INDEX = """SELECT DISTINCT cube, id, x, y, z FROM cell_index"""

# Clean positions with all feed columns.
INGEST_POINT_FEED = f"""WITH {POSITIONS}
SELECT id, x, y, z, run_id, observed_at, received_at, seq, remark FROM positions"""

STREAM_INGEST_POINT_FEED = INGEST_POINT_FEED
STREAM_CELL_COUNTS = CELL_COUNTS
STREAM_LATEST_POSITIONS = LATEST_POSITIONS

# Bottom-up index (capacity 1000, depth 10) of every particle's latest position.
STREAM_INDEX_REFRESH = f"""WITH {POSITIONS},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, seq DESC) AS r
  FROM positions) WHERE r = 1),
b AS ({grouped_builder_sql("pts AS (SELECT id, x, y, z, 1000 AS m, 10 AS lv FROM latest)", 'bottom_up')})
SELECT id, cell AS cube FROM b"""

_TRACK = f"""{POSITIONS},
single AS (SELECT id, observed_at, epoch_us(observed_at) AS t, x, y, z FROM (
  SELECT *, row_number() OVER (PARTITION BY id, observed_at ORDER BY seq DESC) AS r FROM positions) WHERE r = 1),
track AS (SELECT *, lag(t) OVER w AS t0, lag(x) OVER w AS x0, lag(y) OVER w AS y0, lag(z) OVER w AS z0
  FROM single WINDOW w AS (PARTITION BY id ORDER BY observed_at))"""

# Path length, displacement and top speed per particle.
TRAJECTORY_LENGTHS = f"""WITH {_TRACK},
steps AS (SELECT *, sqrt(pow(x - x0, 2) + pow(y - y0, 2) + pow(z - z0, 2)) AS step FROM track)
SELECT id, count(*) AS positions, min(observed_at) AS first_observed, max(observed_at) AS last_observed,
  coalesce(sum(step), 0) AS path_length,
  sqrt(pow(arg_max(x, t) - arg_min(x, t), 2) + pow(arg_max(y, t) - arg_min(y, t), 2) + pow(arg_max(z, t) - arg_min(z, t), 2)) AS displacement,
  max(step / ((t - t0) / 1e6)) AS top_speed
FROM steps GROUP BY id"""

# Interpolated positions at midnights.
TRAJECTORY_SNAPSHOTS = f"""WITH {_TRACK},
days AS (SELECT unnest(range((SELECT min(t) // 86400000000 FROM track), (SELECT max(t) // 86400000000 + 1 FROM track))) * 86400000000 AS m)
SELECT make_timestamp(m) AT TIME ZONE 'UTC' AS snapshot_at, id,
  CASE WHEN m = t THEN x ELSE x0 + (x - x0) * (m - t0) / (t - t0) END AS x,
  CASE WHEN m = t THEN y ELSE y0 + (y - y0) * (m - t0) / (t - t0) END AS y,
  CASE WHEN m = t THEN z ELSE z0 + (z - z0) * (m - t0) / (t - t0) END AS z
FROM days JOIN track ON m = t OR (m > t0 AND m < t)"""

# Occupied depth-6 cells and the cells that share a face with them.
CELL_NEIGHBOURS = f"""WITH {POSITIONS},
grid AS (SELECT {_g('x', 6)} & 63 AS gx, {_g('y', 6)} & 63 AS gy, {_g('z', 6)} & 63 AS gz, count(*) AS n FROM positions GROUP BY ALL),
moves(dx, dy, dz) AS (VALUES (1, 0, 0), (-1, 0, 0), (0, 1, 0), (0, -1, 0), (0, 0, 1), (0, 0, -1)),
pairs AS (SELECT *, gx + dx AS hx, gy + dy AS hy, gz + dz AS hz FROM grid, moves)
SELECT {zkey_sql(6, 'p.gx / 64.0', 'p.gy / 64.0', 'p.gz / 64.0')} AS cell, {zkey_sql(6, 'p.hx / 64.0', 'p.hy / 64.0', 'p.hz / 64.0')} AS neighbour,
  p.n, coalesce(g.n, 0) AS neighbour_n
FROM pairs p LEFT JOIN grid g ON g.gx = hx AND g.gy = hy AND g.gz = hz
WHERE least(hx, hy, hz) >= 0 AND greatest(hx, hy, hz) < 64"""

# Pairs of particles of one run with readings within 0.02 and ten minutes of each other.
PARTICLE_ENCOUNTERS = f"""WITH {POSITIONS},
p AS (SELECT id, run_id, epoch_us(observed_at) AS t, x, y, z FROM positions WHERE run_id IS NOT NULL),
pairs AS (SELECT a.id AS id_a, b.id AS id_b, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2)) AS apart
  FROM p a JOIN p b ON a.run_id = b.run_id AND a.id < b.id AND abs(a.t - b.t) <= 600000000 AND abs(a.x - b.x) <= 0.021)
SELECT id_a, id_b, count(*) AS contacts, min(apart) AS closest FROM pairs WHERE apart <= 0.02 GROUP BY ALL"""

# Times of over three days without a reading; null ends those that last.
STREAM_SILENT_PARTICLES = f"""WITH {POSITIONS},
steps AS (SELECT id, observed_at AS silent_since, lead(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS resumed_at FROM positions)
SELECT * FROM steps
WHERE epoch_us(coalesce(resumed_at, (SELECT max(observed_at) FROM positions))) - epoch_us(silent_since) > 259200000000"""

# Probes and the readings within 0.05 and ten minutes of them that arrived within three days.
STREAM_PROBE_READINGS = f"""WITH {POSITIONS},
pairs AS (SELECT probe_id, seq, id, sqrt(pow(p.x - q.x, 2) + pow(p.y - q.y, 2) + pow(p.z - q.z, 2)) AS distance
  FROM positions p JOIN (SELECT * FROM probe_points WHERE {FINITE}) q ON abs(epoch_us(observed_at) - epoch_us(asked_at)) <= 600000000
  WHERE epoch_us(received_at) - epoch_us(observed_at) <= 259200000000)
SELECT * FROM pairs WHERE distance <= 0.05"""

# Paths within reach of a probe: each step against each probe, entered where the distance first equals the reach.
TRAJECTORY_PASSES = f"""WITH {_TRACK},
steps AS (SELECT id, t, coalesce(t0, t) AS t0, coalesce(x0, x) AS x0, coalesce(y0, y) AS y0, coalesce(z0, z) AS z0, x, y, z FROM track),
pairs AS (SELECT s.id, probe_id, t0, t - t0 AS took, 0.5 * pow((SELECT count(*) FROM track), -1.0 / 3) AS r,
  pow(s.x - x0, 2) + pow(s.y - y0, 2) + pow(s.z - z0, 2) AS dd, pow(q.x - x0, 2) + pow(q.y - y0, 2) + pow(q.z - z0, 2) AS qq,
  (s.x - x0) * (q.x - x0) + (s.y - y0) * (q.y - y0) + (s.z - z0) * (q.z - z0) AS dq
  FROM steps s, (SELECT * FROM probe_points WHERE {FINITE}) q),
least_far AS (SELECT *, CASE WHEN dd = 0 THEN 0 ELSE greatest(0, least(1, dq / dd)) END AS u FROM pairs),
near AS (SELECT *, sqrt(greatest(qq - 2 * u * dq + u * u * dd, 0)) AS apart FROM least_far)
SELECT probe_id, id, min(apart) AS closest,
  make_timestamp(min(t0 + CASE WHEN qq <= r * r OR dd = 0 THEN 0
    ELSE took * (dq - sqrt(greatest(dq * dq - dd * (qq - r * r), 0))) / dd END)::BIGINT) AT TIME ZONE 'UTC' AS first_at
FROM near WHERE apart <= r GROUP BY ALL"""
