"""Helpers for operators that run numpy or Python code on Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from octaspace.sources.store import settle

__all__ = ["added", "append_columns", "joined", "map_batches", "of_text", "pieces", "read_file", "release_memory", "runs", "settle", "tiles", "whole_groups"]

#: Bytes of column data handed to an operator at once; one longer row is handed over alone.
PIECE_BYTES = 4_000_000


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file, such as a tokenizer's, from any file system that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def release_memory() -> None:
    """Give free memory back to the system: workers outlive their tasks and share the executor's memory."""
    pa.default_memory_pool().release_unused()
    # Only some C libraries keep freed memory and have this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def append_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with the columns of ``new`` at its end, in place of any of the same names."""
    keep = [i for i, name in enumerate(batch.schema.names) if name not in new]
    names = [batch.schema.names[i] for i in keep] + list(new)
    return pa.RecordBatch.from_arrays([batch.column(i) for i in keep] + list(new.values()), names=names)


def added(schema: T.StructType, ddl: str) -> T.StructType:
    """``schema`` with the columns of ``ddl`` at its end, in place of any of the same names."""
    new = T.StructType.fromDDL(ddl)
    return T.StructType([f for f in schema.fields if f.name not in new.names] + new.fields)


def pieces(batch: pa.RecordBatch, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``limit`` bytes, so that long texts do not meet in memory."""
    rows = batch.num_rows
    if rows and batch.nbytes > limit:
        step = max(1, int(rows * limit / batch.nbytes))
        for start in range(0, rows, step):
            part = batch.slice(start, step)
            if part.num_rows > 1 and part.nbytes > 2 * limit:
                yield from pieces(part, limit)
            else:
                yield part
    elif rows:
        yield batch


def map_batches(df: DataFrame, run: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], ddl: str, only: bool = False, limit: int = PIECE_BYTES) -> DataFrame:
    """Apply ``run`` to Arrow batches of ``df`` of about ``limit`` bytes.

    ``ddl`` names the columns it adds or, with ``only``, all that it returns.
    """

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, limit):
                yield from run(part)
            release_memory()

    return df.mapInArrow(over, T.StructType.fromDDL(ddl) if only else added(df.schema, ddl))


def of_text(run: Callable[[list[bytes]], pa.Array], kind: str, limit: int = PIECE_BYTES) -> Callable[[str], Column]:
    """A function of a text column that gives ``run``'s value of type ``kind`` for each text in UTF-8.

    Only the texts go to Python, about ``limit`` bytes at once, and only the
    values come back; all other columns stay where they are. Null is an empty text.
    """

    @F.arrow_udf(kind)
    def over(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = pieces(pa.RecordBatch.from_arrays([texts], names=["text"]), limit)
            found = [run(part.column(0).to_pylist()) for part in parts]
            yield pa.concat_arrays(found) if found else run([])
            release_memory()

    return lambda text: over(F.coalesce(F.col(text).cast("binary"), F.lit(b"")))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by the integer column ``key``.

    Each has at least ``rows`` rows but for the last one, so small groups share
    the cost of a call. Memory follows the largest group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if count >= rows:
            last = held[-1].column(key)[-1].as_py()
            if keys[-1] != last:
                cut = int(np.searchsorted(keys, last, side="right")) if keys[0] == last else 0
                if cut:
                    held.append(batch.slice(0, cut))
                yield pa.Table.from_batches(held)
                batch, held, count = batch.slice(cut), [], 0
        held.append(batch)
        count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values in ``keys``."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` sorted, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def tiles(df: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Split the groups of ``key`` with over ``limit`` rows so that every pair of members still meets.

    Members of a large group are dealt into parts by a hash of ``member``, and
    each two parts meet in a tile. Adds ``tile`` (a long that takes the place of
    the key), ``part`` (where the row belongs) and ``other`` (the part it meets
    there; equal to ``part`` in the tile that holds the part alone). Groups
    within the limit stay one tile, so only large groups are copied.
    """
    large = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > limit)
    parts = F.coalesce(F.ceil(F.col("_n") / F.lit(limit)).cast("int"), F.lit(1))
    dealt = df.join(large, key, "left").withColumns({"_parts": parts}).drop("_n")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    pair = (F.least("part", "other"), F.greatest("part", "other"))
    tile = F.when(F.col("_parts") == 1, F.col(key)).otherwise(F.xxhash64(key, *pair))
    return met.withColumn("tile", tile).drop("_parts")
