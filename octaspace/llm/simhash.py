"""Near-duplicate documents by SimHash fingerprints, found through an index of byte positions.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least
``8 - d`` bytes at the same positions. The index holds each distinct
fingerprint under chosen triples of positional bytes, picked so that any set of
shared bytes of that size contains one; pairs that meet are counted by their
shared positional bytes, and those that reach the guaranteed minimum are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.llm.components import local_roots, named_components
from octaspace.llm.frames import of_text, settle, tiles, whole_groups

SEED = 42
#: Words hashed at once, and fingerprints compared with each other in one tile.
STRIDE = 200_000
TILE_ROWS = 20_000

#: For each byte value, its bits from the lowest one up.
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of the ``size``-word shingles of ``text``; zero when it has no words.

    Words are runs without ASCII white space, A-Z lower-cased; repeated shingles
    count each time. A bit is set when over half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    total = len(words) - size + 1
    counts = np.zeros(2048, dtype=np.int64)
    offsets = np.arange(8) * 256
    digest = xxhash.xxh64_intdigest
    for first in range(0, total, STRIDE):
        some = words[first : min(first + STRIDE, total) + size - 1]
        joined = b" ".join(some)
        ends = np.cumsum(np.fromiter(map(len, some), dtype=np.int64, count=len(some)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        bounds = zip(starts[: len(some) - size + 1].tolist(), ends[size - 1 :].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in bounds], dtype="<u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + offsets).ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", size: int = 4, out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a long in ``out`` (null and blank texts: zero)."""

    def run(texts: list[bytes]) -> pa.Array:
        return pa.array(np.array([fingerprint(text, size) for text in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(out, of_text(run, "bigint")(text))


def indexed_positions(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any two fingerprints within ``distance`` bits fully share.

    With four or more bytes shared, 20 of the 56 triples do: positions stand in
    three classes, and a triple is used when it lies in one class or has two
    positions in a class and one in the next.
    """
    if not 0 <= distance <= 7:
        raise ValueError("the byte index needs a distance of 0 to 7 bits")
    shared = 8 - distance
    chosen = list(combinations(range(8), min(3, shared)))
    if shared < 4:
        return chosen

    def used(triple: tuple[int, ...]) -> bool:
        kinds = sorted(p % 3 for p in triple)
        return kinds in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])

    return [t for t in chosen if used(t)]


def _linked(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between rows with equal (sorted) keys."""
    count = len(keys)
    root = np.arange(count)
    left = np.flatnonzero(keys[:-1] == keys[1:])
    step = 1
    while len(left):
        differ = prints[left] ^ prints[left + step]
        same = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - distance
        close = left[same][np.bitwise_count(differ[same]) <= distance]
        if len(close):
            # Roots so far stand for the links found before.
            moved = np.flatnonzero(root != np.arange(count))
            root = local_roots(count, np.concatenate((moved, close)), np.concatenate((root[moved], close + step)))
        step += 1
        left = left[left + step < count]
        left = left[keys[left] == keys[left + step]]
    found = np.flatnonzero(root != np.arange(count))
    return found, root[found]


def links(prints: DataFrame, distance: int, column: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct fingerprints. Not every close pair is listed, but any
    two are connected by listed links, each of them between close fingerprints or
    along a chain of such.
    """
    keys = [
        F.lit(i * 2**24) + sum((F.shiftright(F.col(column), 8 * p).bitwiseAND(F.lit(255))) * (256**k) for k, p in enumerate(places))
        for i, places in enumerate(indexed_positions(distance))
    ]
    postings = prints.select(column, F.explode(F.array(*keys)).alias("posting"))
    met = tiles(postings, "posting", column, TILE_ROWS).select("tile", column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", 500_000):
            values = table.column(column).to_numpy()
            a, b = _linked(table.column("tile").to_numpy(), values, distance)
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], names=["a", "b"])

    return met.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text", size: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: ``ident``, ``text_hash``, ``fingerprint`` (long), ``component_id`` and ``root``.

    ``component_id`` is the smallest ``ident`` that links of at most ``distance``
    differing bits lead to. Equal fingerprints are linked, those of blank texts
    included. Documents without an id belong to their component but do not name
    it: it is null when none of its documents has an id. ``root`` is the smallest
    fingerprint of the component. Repeated rows stay.
    """
    prints = settle(with_fingerprint(docs.select(F.col(ident).alias("_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("_text")), "_text", size).drop("_text"))
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("_id").alias("first")))
    named = named_components(distinct, links(distinct, distance), "fingerprint", "first")
    return prints.join(named, "fingerprint").select(F.col("_id").alias(ident), "text_hash", "fingerprint", "component_id", "root")


def keep_one(docs: DataFrame, ident: str = "doc_id", text: str = "text", size: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: that with the smallest ``ident``.

    Rows without an id stay only in groups that have none; among equal ids, the
    smallest text hash decides, and of repeated rows one is left.
    """
    groups = near_duplicates(docs, ident, text, size, distance)
    first = F.min(F.struct(F.col(ident).isNull().alias("n"), F.col(ident).alias("i"), F.col("text_hash").alias("h"))).alias("k")
    kept = groups.groupBy("root").agg(first).select(F.col("k.i").alias("_id"), F.col("k.h").alias("_hash")).distinct()
    marked = docs.select(F.struct("*").alias("row"), F.col(ident).alias("own_id"), F.xxhash64(text).alias("own_hash"))
    left = marked.join(kept, F.col("own_id").eqNullSafe(F.col("_id")) & (F.col("own_hash") == F.col("_hash")), "left_semi")
    return left.dropDuplicates(["own_id", "own_hash"]).select("row.*")
