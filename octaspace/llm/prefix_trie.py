"""Which beginnings conversations share, found with a Z-fast trie.

A conversation is a sequence of turns, each one a digest. The trie is compacted:
a node stands for the turns from its parent's end to its own. It is filed in a
hash table under the beginning whose length, of those on its edge, is divisible
by the largest power of two. Where a new conversation leaves the trie is then
found by a binary search over such lengths. Conversations are dealt to shards by
ranges of their digests, each shard inserts its own batch by batch, and edges are
expanded to one node per turn in the end. Only the beginnings of a shard's first
and last conversation can occur in others too; their counts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from octaspace.llm.frames import runs, settle, whole_groups

#: Bytes of a turn in a sequence: its digest and, in the last four, the length of its text.
TURN = 20
#: Conversations of the shard itself, and the nearest ones of the shards beside it.
OWN, BEFORE, AFTER = range(3)
COUNTS = ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def _fattest(above: int, upto: int) -> int:
    """The number over ``above`` and up to ``upto`` that the largest power of two divides."""
    return upto & (-1 << ((above ^ upto).bit_length() - 1))


class Node:
    """The turns of ``sequence`` from the parent's depth to ``depth``, and what ends or begins there."""

    __slots__ = ("parent", "depth", "sequence", "children", "copies", "first", "earlier", "leaves", "saved", "branches")

    def __init__(self, parent: Node | None, depth: int, sequence: bytes):
        self.parent, self.depth, self.sequence = parent, depth, sequence
        self.children: dict[bytes, Node] = {}
        self.copies, self.first, self.earlier = 0, None, False
        self.leaves = self.saved = self.branches = 0

    def handle(self) -> bytes:
        return self.sequence[: TURN * _fattest(self.parent.depth, self.depth)]


class Trie:
    def __init__(self):
        self.root = Node(None, 0, b"")
        self.nodes: dict[bytes, Node] = {}
        self.before: Node | None = None

    def _exit(self, sequence: bytes) -> tuple[Node, Node | None]:
        """The deepest node that ``sequence`` reaches the end of, and the one on whose edge it leaves the trie, if any."""
        size = len(sequence) // TURN
        node, upto = self.root, size
        while node.depth < upto:
            length = _fattest(node.depth, upto)
            found = self.nodes.get(sequence[: TURN * length])
            if found is None:
                upto = length - 1
            elif found.depth <= size and sequence.startswith(found.sequence[TURN * length : TURN * found.depth], TURN * length):
                node = found
            else:
                return found.parent, found
        return node, node.children.get(sequence[TURN * node.depth : TURN * (node.depth + 1)])

    def _attach(self, node: Node) -> Node:
        at = TURN * node.parent.depth
        node.parent.children[node.sequence[at : at + TURN]] = node
        self.nodes[node.handle()] = node
        return node

    def insert(self, sequence: bytes) -> Node:
        """The node at the end of ``sequence``, made where the trie has none."""
        node, edge = self._exit(sequence)
        size = len(sequence) // TURN
        if edge is not None:
            depth, most = node.depth + 1, min(size, edge.depth)
            while depth < most and sequence.startswith(edge.sequence[TURN * depth : TURN * (depth + 1)], TURN * depth):
                depth += 1
            del self.nodes[edge.handle()]
            node = self._attach(Node(node, depth, edge.sequence))
            edge.parent = node
            self._attach(edge)
        return node if node.depth == size else self._attach(Node(node, size, sequence))

    def file(self, sequence: bytes, kind: int, copies: int | None, first: int | None) -> None:
        """Insert a conversation of this shard with its number of copies, or one of a shard beside it."""
        node = self.insert(sequence)
        if kind == OWN:
            node.copies, node.first = copies, first
        elif kind == BEFORE:
            self.before = node

    def expanded(self) -> Iterator[tuple]:
        """For each beginning of this shard's conversations its digest, that of the one a turn shorter, and ``COUNTS``."""
        while self.before:
            self.before.earlier, self.before = True, self.before.parent
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        totals: dict[int, list[int]] = {}
        for node in reversed(order):
            below = [child for child in node.children.values() if child.copies]
            node.leaves = sum(child.leaves for child in below) + (not node.children and node.copies > 0)
            node.copies += sum(child.copies for child in below)
            node.first = min((n.first for n in (node, *below) if n.first is not None), default=None)
            node.branches = sum(not child.earlier for child in below)
            saved = sum(child.saved for child in below)
            top = node.parent.depth if node.parent else 0
            along = []
            for depth in range(node.depth, top, -1):
                size = int.from_bytes(node.sequence[TURN * depth - 4 : TURN * depth], "big")
                saved += size * (node.copies - (not node.earlier))
                along.append(saved)
            node.saved = saved
            totals[id(node)] = along
        ends = {id(self.root): hashlib.md5()}
        if self.root.copies:
            root = self.root
            yield ends[id(root)].digest(), None, 0, root.first, root.copies, root.branches, root.leaves, root.saved
        for node in order[1:]:
            if not node.copies:
                continue
            digest = ends[id(node.parent)].copy()
            for depth, saved in enumerate(reversed(totals.pop(id(node))), node.parent.depth + 1):
                above = digest.digest()
                digest.update(node.sequence[TURN * (depth - 1) : TURN * depth])
                branches = node.branches if depth == node.depth else int(not node.earlier)
                yield digest.digest(), above, depth, node.first, node.copies, branches, node.leaves, saved
            ends[id(node)] = digest


def sequences(turns: DataFrame, ident: str, turn: str, role: str, text: str) -> DataFrame:
    """``id`` and ``sequence`` of each conversation. A task holds the digests of one conversation at a time."""
    who, what = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.substring(F.sha2(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, what), 256), 1, 32)
    token = F.concat(digest, F.lpad(F.hex(F.octet_length(what)), 8, "0"))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), token.alias("token"))))
    return turns.groupBy(F.col(ident).alias("id")).agg(F.unhex(F.array_join(ordered["token"], "")).alias("sequence"))


def _shard_nodes(distinct: DataFrame) -> DataFrame:
    """Beginnings of the conversations of each shard: ``node``, ``above`` (the one a turn shorter) and their counts.

    A shard also inserts the last conversation of the shard before it, whose
    beginnings were counted there, and the first one of the shard after it, which
    shows whether its own last conversation goes on elsewhere.
    """
    cut = settle(distinct.repartitionByRange("sequence").withColumn("shard", F.spark_partition_id().cast("long")))
    edges = cut.groupBy("shard").agg(F.min("sequence").alias("least"), F.max("sequence").alias("most"))
    # One row for each shard, of which there are as many as partitions.
    beside = Window.orderBy("shard")
    guards = [edges.select("shard", F.lit(kind).alias("kind"), c.over(beside).alias("sequence")) for kind, c in ((BEFORE, F.lag("most")), (AFTER, F.lead("least")))]
    rows = cut.withColumn("kind", F.lit(OWN))
    for guard in guards:
        rows = rows.unionByName(guard.where("sequence is not null"), allowMissingColumns=True)
    schema = pa.schema([(n, pa.binary() if n in ("node", "above") else pa.int64()) for n in ("node", "above", *COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", 1):
            for start, end in zip(*runs(table.column("shard").to_numpy())):
                trie = Trie()
                for batch in table.slice(start, end - start).to_batches():
                    for row in zip(*(batch.column(c).to_pylist() for c in ("sequence", "kind", "copies", "first"))):
                        trie.file(*row)
                found = trie.expanded()
                while some := list(islice(found, 20_000)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    ddl = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'bigint'}" for f in schema)
    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, ddl)


def _listed(ids: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of its ascending ``id``s joined by commas.

    Ids are joined in ranges first, so a node with very many is read as a few long strings.
    """
    cut = settle(ids.where("id is not null").repartitionByRange("node", "id").withColumn("piece", F.spark_partition_id()))
    joined = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    parts = cut.groupBy("node", "piece").agg(joined.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return parts.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(run, "node binary, ends_sha256 string")


def shared_beginnings(
    turns: DataFrame, members: DataFrame | None = None, ident: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``conv_id`` is the smallest id of the ``n_convs`` conversations that begin so
    and ``parent_conv_id`` that of the beginning one turn shorter (null for the
    empty one). ``depth`` counts turns, ``n_children`` beginnings one turn longer,
    and ``n_leaves`` conversations from here on that no other one continues.
    ``saved_tokens`` sums, from here on, the UTF-8 bytes of each turn that later
    conversations share with the first. ``ends_sha256`` is the digest of the ids of
    conversations that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, nulls first, and equal ones by their digests; a
    null role or text is empty. ``members`` may name conversations without turns in
    its column ``ident``. Turns without an id are one conversation, which counts but
    gives no name. No conversations give no rows.
    """
    found = sequences(turns, ident, turn, role, text)
    if members is not None:
        everyone = members.select(F.col(ident).alias("id")).unionByName(found.select("id")).distinct().withColumnRenamed("id", "_id")
        found = everyone.join(found, F.col("_id").eqNullSafe(F.col("id")), "left").select(F.col("_id").alias("id"), F.coalesce("sequence", F.lit(b"")).alias("sequence"))
    found = settle(found)
    shards = _shard_nodes(found.groupBy("sequence").agg(F.count("*").alias("copies"), F.min("id").alias("first")))
    sums = [F.sum(c).alias(c) for c in COUNTS[2:]]
    nodes = settle(shards.groupBy("node", "above", "depth").agg(F.min("conv_id").alias("conv_id"), *sums))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    ends = _listed(found.select(F.unhex(F.md5("sequence")).alias("node"), "id"))
    named = nodes.join(parents, "above", "left").join(ends, "node", "left")
    return named.select("conv_id", "depth", "parent_conv_id", *COUNTS[2:], F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
