"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes has an anchor: of its ``GRAM``-byte substrings
the one with the smallest hash. Strings in a row with one anchor form a segment,
and equal strings lie in segments with equal anchors, at the same place. So
anchors are matched first, with hashes only:

* a segment that occurs twice as a whole is repeated from end to end;
* of the other segments with a repeated anchor (at the ends of shared passages)
  the bytes are fetched, and a suffix array is built for each group. A scan with
  a stack over its common-prefix lengths visits the tree of prefix intervals;
  those whose occurrences differ in the byte before them are the maximal
  repeats, reported with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.llm.frames import joined, map_batches, runs, settle, tiles, whole_groups

LENGTH = 200
GRAM = 96
#: Segments compared with each other in one tile, and string starts sorted at once.
TILE_ROWS = 2_000
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
POSITION = np.uint64(0xFFFFFFFF)
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(np.full(max(0, count - 1), base))))[:count]


INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minima within blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def segments(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Anchor hash, digest, first start and number of starts of each segment of one text."""
    size = len(data)
    if size < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * _powers(BASE, size), dtype=np.uint64)))
    back = _powers(INVERSE, size)
    grams = _mixed((sums[gram:] - sums[:-gram]) * back[: size - gram + 1])
    places = np.arange(len(grams), dtype=np.uint64)
    least = _least_in_windows((grams & ~POSITION) | places, length - gram + 1)
    anchors = (least & POSITION).astype(np.int64)
    first, end = runs(anchors)
    last = end - 1 + length
    whole = (sums[last] - sums[first]) * back[first]
    digest = _mixed(whole + (last - first).astype(np.uint64) * BASE)
    return grams[anchors[first]].view(np.int64), digest.view(np.int64), first, end - first


SEGMENT = "deal bigint, anchor bigint, digest bigint, doc bigint, start bigint, starts int"


def _segment_rows(docs: DataFrame) -> DataFrame:
    """The segments of all texts, each with the key ``deal`` that brings it to its like.

    A task compares its own segments first. Of those that are equal, one is
    dealt by its anchor (``known`` 1) and stands for the others, which are
    spread evenly (``known`` 2), so no anchor gathers many equal segments.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [segments(np.frombuffer(t or b"", dtype=np.uint8)) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        docs = np.repeat(batch.column("doc").to_numpy(), [len(f[0]) for f in found])
        anchor, digest, start, starts = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((digest, anchor))
        again = np.zeros(len(anchor) + 1, dtype=bool)
        again[1:-1] = (anchor[order][1:] == anchor[order][:-1]) & (digest[order][1:] == digest[order][:-1])
        known = np.zeros(len(anchor), dtype=np.int32)
        known[order] = np.where(again[:-1], 2, again[1:])
        spread = _mixed(_mixed(docs.view(np.uint64)) + start.astype(np.uint64)).view(np.int64)
        columns = (np.where(known == 2, spread, anchor), anchor, digest, docs, start.astype(np.int64), starts.astype(np.int32), known)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["deal", "anchor", "digest", "doc", "start", "starts", "known"])

    return map_batches(docs, run, f"{SEGMENT}, known int", only=True)


def _repeated_anchors(rows: DataFrame) -> DataFrame:
    """Rows whose anchor occurs again, with ``whole`` (the segment occurs again too) and ``first`` (of its kind).

    Rows stream past in order and only the last one is held, so an anchor may
    have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        before = (None, None)

        def told(table: pa.Table, final: bool) -> pa.RecordBatch:
            """Decide on all rows but, unless ``final``, the last one, which needs its successor."""
            nonlocal before
            deal, digest, known = (table.column(c).to_numpy() for c in ("deal", "digest", "known"))
            count = len(deal)
            same = np.zeros(count + 1, dtype=bool)
            kind = np.zeros(count + 1, dtype=bool)
            same[1:-1] = deal[1:] == deal[:-1]
            kind[1:-1] = same[1:-1] & (digest[1:] == digest[:-1])
            same[0] = before[0] is not None and before[0] == deal[0]
            kind[0] = same[0] and before[1] == digest[0]
            upto = count if final else count - 1
            if upto:
                before = (deal[upto - 1], digest[upto - 1])
            known = known[:upto]
            keep = np.flatnonzero(same[:upto] | same[1 : upto + 1] | (known > 0))
            columns = [table.column(c).combine_chunks().take(pa.array(keep)) for c in ("anchor", "digest", "doc", "start", "starts")]
            columns += [pa.array((kind[:upto] | kind[1 : upto + 1] | (known > 0))[keep]), pa.array((~kind[:upto] & (known < 2))[keep])]
            return pa.RecordBatch.from_arrays(columns, names=["anchor", "digest", "doc", "start", "starts", "whole", "first"])

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch] if held is None else [held, batch])
                yield told(table, final=False)
                held = batch.slice(batch.num_rows - 1)
        if held is not None:
            yield told(pa.Table.from_batches([held]), final=True)

    dealt = rows.repartition("deal").sortWithinPartitions("deal", "digest")
    return dealt.mapInArrow(run, "anchor bigint, digest bigint, doc bigint, start bigint, starts int, whole boolean, first boolean")


def suffix_array(texts: list[bytes], starts: list[int]) -> tuple[np.ndarray, ...]:
    """The suffixes that begin at the first ``starts[i]`` bytes of ``texts[i]``, in order.

    Returns the text and place of each, the length of the prefix that it shares
    with the one before it, and the byte that stands before it (-1 at a text's start).
    """
    count = np.array(starts)
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    sizes = np.array([len(t) for t in texts])
    offset = np.cumsum(sizes) - sizes
    width = int(sizes.max())
    data = np.frombuffer(b"".join(texts) + b"\0" * width, dtype=np.uint8)
    at = offset[owner] + place
    rest = sizes[owner] - place
    # A suffix is filled up with zeros; prefix lengths are cut to the real ends below.
    table = np.lib.stride_tricks.sliding_window_view(data, width)[at]
    table[np.arange(width) >= rest[:, None]] = 0
    order = np.argsort(table.view(f"V{width}").ravel(), kind="stable")
    table, owner, place, rest, at = table[order], owner[order], place[order], rest[order], at[order]
    differ = table[1:] != table[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shared = np.concatenate(([0], np.minimum(shared, np.minimum(rest[1:], rest[:-1]))))
    before = np.where(place > 0, data[at - 1].astype(np.int64), -1)
    return owner, place, shared, before


def maximal_repeats(shared: np.ndarray, before: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(first, end, prefix)`` of a suffix array whose common prefix is a maximal repeat.

    The stack holds the open intervals of the prefix tree. An interval closes
    where the shared length falls below its own; it is reported when its
    suffixes are not all preceded by the same byte, as then no longer string has
    the same occurrences. A text's start counts as a byte of its own.
    """
    long = np.concatenate((shared >= length, [False]))
    changes = np.flatnonzero(np.diff(np.concatenate(([False], long)).astype(np.int8)))
    varied = np.concatenate(([0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))))
    for begin, end in zip(changes[::2].tolist(), changes[1::2].tolist()):
        lengths = shared[begin:end]
        if (lengths == lengths[0]).all():
            closed = [(begin - 1, end, int(lengths[0]))]
        else:
            closed, stack = [], []
            for i, value in enumerate([*lengths.tolist(), 0], begin):
                first = i - 1
                while stack and stack[-1][1] > value:
                    first, prefix = stack.pop()
                    closed.append((first, i, prefix))
                if value and (not stack or stack[-1][1] < value):
                    stack.append((first, value))
        for first, stop, prefix in closed:
            if varied[stop - 1] > varied[first] or before[first] < 0:
                yield first, stop, prefix


def repeated_spans(texts: list[bytes], starts: list[int], length: int) -> dict[int, list[tuple[int, int]]]:
    """Of each text, by its place in the list, the spans that occurrences of maximal repeats cover."""
    owner, place, shared, before = suffix_array(texts, starts)
    found: dict[int, list[tuple[int, int]]] = {}
    for first, stop, prefix in maximal_repeats(shared, before, length):
        for text, at in zip(owner[first:stop].tolist(), place[first:stop].tolist()):
            found.setdefault(text, []).append((at, at + prefix))
    return {text: joined(spans) for text, spans in found.items()}


def _edge_spans(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Repeated spans of the segments that do not occur again as a whole."""
    mixed = rows.where(~F.col("whole")).select("anchor").distinct()
    wanted = rows.where("first").join(mixed, "anchor", "left_semi")
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "starts", "whole")).alias("wanted"))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "wanted"))):
            body = text.encode()
            out += [w | {"doc": doc, "segment": body[w["start"] : w["start"] + w["starts"] - 1 + LENGTH]} for w in wanted]
        yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("start", pa.int64()), ("starts", pa.int32()), ("whole", pa.bool_()), ("segment", pa.binary())])
    fetched = map_batches(docs.join(lists, "doc"), cut, "anchor bigint, doc bigint, start bigint, starts int, whole boolean, segment binary", only=True)
    placed = fetched.withColumn("member", F.xxhash64("doc", "start"))
    met = tiles(placed, "anchor", "member", TILE_ROWS).select("tile", "doc", "start", "starts", "whole", "segment")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", 2_000):
            keys, docs, begins, starts, whole = (table.column(c).to_numpy() for c in ("tile", "doc", "start", "starts", "whole"))
            texts = table.column("segment").to_pylist()
            found = []
            for first, end in zip(*runs(keys)):
                if end - first > 1 and not whole[first:end].all():
                    for i, spans in repeated_spans(texts[first:end], starts[first:end].tolist(), LENGTH).items():
                        if not whole[first + i]:
                            found += [(docs[first + i], begins[first + i] + a, begins[first + i] + b) for a, b in spans]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c, dtype=np.int64)) for c in zip(*found)], names=["doc", "start", "end"])

    return met.repartition("tile").sortWithinPartitions("tile").mapInArrow(search, "doc bigint, start bigint, end bigint")


def remove_repeats(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``ident``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    Each byte of ``text`` in UTF-8 goes that lies in a string of 200 bytes which
    also starts elsewhere, in this document or another; all strings are judged
    on the input. Repeated rows are copies of each other. A null text is empty.
    """
    keyed = docs.select(F.col(ident).alias("id"), F.xxhash64(ident, text).alias("doc"), F.col(text).alias("text"))
    rows = settle(_repeated_anchors(_segment_rows(keyed.select("doc", "text"))))
    edges = settle(_edge_spans(keyed.select("doc", "text"), rows))
    whole = rows.where("whole").select("doc", "start", (F.col("start") + F.col("starts") - 1 + LENGTH).alias("end"))
    spans = whole.unionByName(edges).groupBy("doc").agg(F.array_distinct(F.collect_list(F.struct("start", "end"))).alias("spans"))
    schema = pa.schema([(n, pa.int64()) for n in ("id", "n_bytes", "n_removed", "n_spans")] + [("kept", pa.binary())])

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        for ident, body, spans in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
            body = body or b""
            kept, at, gone, count = [], 0, 0, 0
            for start, end in joined([(s["start"], s["end"]) for s in spans or ()]):
                kept.append(body[at:start])
                count, gone, at = count + 1, gone + end - start, end
            kept.append(body[at:])
            out.append((ident, len(body), gone, count, b"".join(kept)))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return map_batches(keyed.join(spans, "doc", "left").select("id", "text", "spans"), cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", only=True).withColumnRenamed("id", ident)
