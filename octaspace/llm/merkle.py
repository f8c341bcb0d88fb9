"""Hash trees over the rows of a dataset, with a witness for each row.

Rows are the leaves of one tree per group, and the trees' roots those of another
one. A tree is built by appending: nodes that have no full run of siblings yet
are open, and carry the witnesses of all leaves below them; when a run is
complete, it becomes one node of the next level, and each of these witnesses
grows by its siblings. Aligned blocks of leaves are appended in tasks of their
own, and their roots are appended as further nodes, again in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from octaspace.llm.frames import settle, whole_groups

#: Children of a node, and the levels of a block.
FAN = 8
LEVELS = 3
BLOCK = FAN**LEVELS

STEP = "struct<before:binary,after:binary>"


def leaf(*columns: str | Column) -> Column:
    """Digest of a row: SHA-256, in hexadecimal, of each value's length in bytes, a colon and the value, ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def fold(digest: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to, both digests in hexadecimal."""
    return F.aggregate(witness, digest, lambda node, step: F.sha2(F.concat(_hex(step["before"]), node, _hex(step["after"])), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness, from the leaf's level upwards and from left to right, as one hexadecimal string."""
    return F.array_join(F.transform(witness, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), "")


class OpenTree:
    """A tree of so many levels that nodes are appended to."""

    def __init__(self, levels: int):
        self.levels = levels
        #: By level, the nodes without a full run: digest and range of leaves.
        self.open: list[list[tuple[bytes, int, int]]] = [[] for _ in range(levels + 1)]
        #: Of each leaf, the siblings before and after its node on every completed level.
        self.witnesses: list[list[tuple[bytes, bytes]]] = []

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1, len(self.witnesses))

    def _add(self, level: int, digest: bytes, first: int, end: int) -> None:
        self.open[level].append((digest, first, end))
        if level < self.levels and len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [node[0] for node in run]
        for i, (_, first, end) in enumerate(run):
            step = b"".join(digests[:i]), b"".join(digests[i + 1 :])
            for witness in self.witnesses[first:end]:
                witness.append(step)
        self._add(level + 1, hashlib.sha256(b"".join(digests).hex().encode()).digest(), run[0][1], run[-1][2])

    def root(self) -> bytes:
        """Complete the runs that stay short and return the only node left."""
        for level in range(self.levels):
            if self.open[level]:
                self._complete(level)
        return self.open[self.levels][0][0]


def _grown(digests: Sequence[bytes], size: int) -> OpenTree:
    """A block's tree; ``size`` is the number of nodes in all blocks of its group."""
    levels = 0
    while levels < LEVELS and FAN**levels < size:
        levels += 1
    tree = OpenTree(levels)
    for digest in digests:
        tree.append(digest)
    return tree


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` within ``tree`` by ``order``, and the tree's ``size``.

    Nodes are cut into ranges of about equal size, so a large tree is numbered by many tasks.
    """
    cut = settle(nodes.repartitionByRange("tree", *order).withColumn("piece", F.spark_partition_id()))
    counts = cut.groupBy("tree", "piece").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    offsets = counts.select("tree", "piece", (F.sum("n").over(tree.orderBy("piece")) - F.col("n")).alias("offset"), F.sum("n").over(tree).alias("size"))
    numbered = cut.withColumn("local", F.row_number().over(Window.partitionBy("tree", "piece").orderBy(*order)))
    place = (F.col("offset") + F.col("local") - 1).alias("place")
    return settle(numbered.join(offsets, ["tree", "piece"]).select("tree", place, "size", "digest", "row"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with each block's in one task and in order; nodes without a place come first."""
    tile = F.xxhash64("tree", "block").alias("tile")
    return nodes.select(tile, "*").repartition("tile").sortWithinPartitions("tile", "tree", "block", "place")


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[str, int]], int, int]]:
    """Table, keys, start and end of each block in batches of ``_blocks``."""
    for table in whole_groups(batches, "tile", 5_000):
        table = table.combine_chunks()
        keys = list(zip(table.column("tree").to_pylist(), table.column("block").to_pylist()))
        start = 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[start]:
                yield table, keys, start, end
                start = end


def _block_roots(nodes: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, keys, start, end in _each_block(batches):
            size = table.column("size")[start].as_py()
            root = _grown(table.column("digest").slice(start, end - start).to_pylist(), size).root()
            tree, block = keys[start]
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree]), "place": [block], "size": [-(-size // BLOCK)], "digest": pa.array([root], pa.binary())})

    cut = nodes.select("tree", F.floor(F.col("place") / BLOCK).alias("block"), "place", "size", "digest")
    return _blocks(cut).mapInArrow(run, "tree string, place bigint, size bigint, digest binary")


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``digest``, ``row``, ``roots`` and ``witness`` of each node.

    ``above`` has the last two for each block of ``nodes``, by its place.
    """
    row = nodes.schema["row"].dataType.simpleString() if "row" in nodes.columns else "boolean"
    if "row" not in nodes.columns:
        nodes = nodes.withColumn("row", F.lit(None).cast("boolean"))
    empty = {"roots": F.lit(None).cast("array<binary>"), "witness": F.lit(None).cast(f"array<{STEP}>")}
    below = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumns(empty)
    tops = above.select("tree", F.col("place").alias("block"), "roots", "witness")
    schema = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _, start, end in _each_block(batches):
            roots = table.column("roots")[start].as_py()
            upper = [(s["before"], s["after"]) for s in table.column("witness")[start].as_py()]
            nodes = table.slice(start + 1, end - start - 1)
            tree = _grown(nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py())
            tree.root()
            steps = [step for witness in tree.witnesses for step in (*witness, *upper)]
            width = len(steps) // len(nodes)
            values = pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in zip(*steps)] if steps else [pa.array([], pa.binary())] * 2, fields=list(schema.value_type))
            witnesses = pa.ListArray.from_arrays(pa.array(range(0, width * len(nodes) + 1, width) if width else [0] * (len(nodes) + 1), pa.int32()), values)
            kept = [nodes.column(c).combine_chunks() for c in ("tree", "place", "digest", "row")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([roots] * len(nodes), pa.list_(pa.binary())), witnesses], names=["tree", "place", "digest", "row", "roots", "witness"])

    together = _blocks(below.unionByName(tops, allowMissingColumns=True))
    return together.mapInArrow(run, f"tree string, place bigint, digest binary, row {row}, roots array<binary>, witness array<{STEP}>")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of blocks of these, and so on to one node per tree."""
    layers = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        layers.append(settle(_block_roots(layers[-1])))
        most = -(-most // BLOCK)
        if most <= 1:
            return layers


def _down(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    for nodes in reversed(layers[:-1]):
        above = _extended(nodes, above)
    return above


def with_witnesses(leaves: DataFrame, order: str = "doc_id", group: str = "lang", digest: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` (in hexadecimal) and ``witness``.

    ``digest`` holds each row's digest in hexadecimal. Rows of one ``group`` form
    a tree by ascending ``order``, nulls first; equal ones are ordered by digest.
    Every eight nodes, the last ones of a level also when fewer, become one, until
    one is left. The groups' roots, null first, form a tree in the same way. A
    witness holds, from the leaf upwards, the digests before and after its node on
    each level; ``fold`` leads from it to the root. Columns of these names are
    replaced; repeated rows are leaves of their own; no rows give no rows.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), F.col(order).alias("rank"), F.unhex(digest).alias("digest"), F.struct(*kept).alias("row"))
    trees = _layers(_placed(nodes, ["rank", "digest"]))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree").alias("row"))
    forest = _layers(_placed(subroots, ["rank"]))
    root = forest[-1].select("tree", "place", F.array("digest").alias("roots"), F.array().cast(f"array<{STEP}>").alias("witness"))
    tops = _down(forest, root).select("row.tree", F.lit(0).cast("long").alias("place"), F.array_prepend("roots", F.col("digest")).alias("roots"), "witness")
    return _down(trees, tops).select("row.*", _hex(F.col("roots")[0]).alias("subroot"), _hex(F.col("roots")[1]).alias("root"), "witness")
