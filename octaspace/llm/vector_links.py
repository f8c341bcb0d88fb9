"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors are rotated by a fixed random rotation and cut into blocks of few
dimensions. Two vectors within a squared distance ``b`` are within the block's
share of ``b``, in proportion to its dimensions, in at least one block. The
vectors of a label meet in tiles. There each block is joined by a sweep along its
first dimension, and the vectors that are near in a block are compared exactly.
So a vector is sent once to each tile, however many others it is near to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.llm.components import local_roots, named_components
from octaspace.llm.frames import release_memory, runs, settle, tiles, whole_groups

BLOCK = 8
#: Vectors of a part; those of a label that fit it meet in one tile, else every two parts do.
TILE_ROWS = 32_000
#: Room for rounding in squared distances of unit vectors, in double and in single precision.
SLACK, COARSE_SLACK = 1e-9, 1e-5
#: Distances held at once in a sweep, pairs compared exactly at once, and pairs held before they are summed up.
SWEEP, EXACT, HELD = 4_000_000, 50_000, 1_000_000


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _rotated(units: np.ndarray) -> np.ndarray:
    """Each row rotated; a row's result does not depend on the others, so all tasks agree on it."""
    return np.einsum("ij,jk->ik", units, _rotation(units.shape[1]))


def _blocks(size: int) -> np.ndarray:
    """Where each block of dimensions starts."""
    return np.arange(0, size, BLOCK)


def _budgets(size: int, budget: float) -> np.ndarray:
    starts = _blocks(size)
    return budget * np.diff(np.append(starts, size)) / size + SLACK


def _units(vectors: pa.ChunkedArray) -> np.ndarray:
    found = vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _near_in_block(here: np.ndarray, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, each once, within a squared distance of ``budget`` or a little more."""
    order = np.argsort(here[:, 0])
    line, rows = here[order, 0], here[order].astype(np.float32)
    half = (rows**2).sum(axis=1) / 2
    ends = np.searchsorted(line, line + np.sqrt(budget) + SLACK, side="right")
    at = 0
    while at < len(rows):
        stop = min(len(rows), at + max(1, min(512, SWEEP // int(ends[at] - at))))
        end = ends[stop - 1]
        # |a - b|^2 <= budget, solved for the product.
        least = half[at:stop, None] - np.float32((budget + COARSE_SLACK) / 2)
        found = np.flatnonzero(rows[at:stop] @ rows[at:end].T - half[at:end] >= least)
        left, right = np.divmod(found, end - at)
        once = right > left
        yield order[at + left[once]], order[at + right[once]]
        at = stop


def _close_pairs(units: np.ndarray, part: np.ndarray, across: bool, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one tile with a cosine of at least ``least``, each once: in the first block in which it is near."""
    size, budget = units.shape[1], 2 - 2 * least
    turned, budgets = _rotated(units), _budgets(size, budget)
    blocks = [turned[:, start : start + BLOCK] for start in _blocks(size)]
    for block, here in enumerate(blocks):
        for left, right in _near_in_block(here, budgets[block]):
            if across:
                apart = part[left] != part[right]
                left, right = left[apart], right[apart]
            for start in range(0, len(left), EXACT):
                a, b = left[start : start + EXACT], right[start : start + EXACT]
                for other in range(block + 1):
                    near = ((blocks[other][a] - blocks[other][b]) ** 2).sum(axis=1) <= budgets[other]
                    kept = near if other == block else ~near
                    a, b = a[kept], b[kept]
                exact = np.einsum("ij,ij->i", units[a], units[b]) >= least
                if exact.any():
                    yield a[exact], b[exact]


def _summed(pairs: Iterator[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the links of each row, and the first row that they lead to."""
    count = len(weights)
    total, root = np.zeros(count), np.arange(count)
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def add() -> None:
        nonlocal total, root
        a, b = (np.concatenate(x) for x in zip(*held))
        total = total + np.bincount(a, weights[b], minlength=count) + np.bincount(b, weights[a], minlength=count)
        root = local_roots(count, np.concatenate((np.arange(count), a)), np.concatenate((root, b)))
        held.clear()

    for pair in pairs:
        held.append(pair)
        if sum(len(a) for a, _ in held) >= HELD:
            add()
    if held:
        add()
    return total.astype(np.int64), root


def _links(nodes: DataFrame, least: float) -> DataFrame:
    """Per node and tile: the weight of its links there, and a node that it is connected to."""
    met = tiles(nodes.select(F.xxhash64("label", F.size("v")).alias("group"), "node", "weight", "v"), "group", "node", TILE_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", 5_000):
            keys, nodes, weights, part, other = (table.column(c).to_numpy() for c in ("tile", "node", "weight", "part", "other"))
            for start, end in zip(*runs(keys)):
                if end - start < 2:
                    continue
                units = _units(table.column("v").slice(start, end - start))
                across = bool(part[start] != other[start])
                total, root = _summed(_close_pairs(units, part[start:end], across, least), weights[start:end])
                linked = np.flatnonzero(total)
                if len(linked):
                    here = nodes[start:end]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (here[linked], here[root[linked]], total[linked])], names=["a", "b", "n"])
            release_memory()

    # A tile is much work for few bytes, so small partitions are not put together.
    spread = 4 * nodes.sparkSession.sparkContext.defaultParallelism
    chosen = met.select("tile", "part", "other", "node", "weight", "v")
    return chosen.repartition(spread, "tile").sortWithinPartitions("tile").mapInArrow(run, "a bigint, b bigint, n bigint")


def near_duplicate_vectors(vectors: DataFrame, ident: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """One row per vector: ``ident``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal labels and lengths are linked when their cosine, in double
    precision, is at least ``least``. A null label, and a vector that is null,
    empty, zero or has a null or non-finite part, links with nothing. Equal
    vectors are compared once and all counted; repeated rows are vectors of
    their own. ``component_id`` is the smallest id that links lead to, and
    ``kept`` tells whether it is the row's own (never for a row without an id).
    """
    # Single precision stays as it is until vectors are compared: half the bytes to move.
    kind = "array<float>" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(ident).alias("_id"), F.col(label).cast("string").alias("label"), F.col(vector).cast(kind).alias("v"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("v").isNotNull() & ~bad & F.exists("v", lambda x: x != 0)
    keyed = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "v")))

    distinct = keyed.where(F.col("node").isNotNull()).groupBy("node").agg(F.first("label").alias("label"), F.first("v").alias("v"), F.count("*").alias("weight"), F.min("_id").alias("first"))
    nodes = settle(distinct)
    found = settle(_links(nodes, least))
    named = named_components(nodes, found, "node", "first").select("node", "component_id")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    known = nodes.select("node", "weight").join(counts, "node", "left").join(named, "node")
    known = known.select("node", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    out = keyed.select("_id", "node").join(known, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("_id").alias(ident),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("_id") == component, F.lit(False)).alias("kept"),
    )
