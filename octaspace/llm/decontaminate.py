"""Benchmark passages in documents: a set join on word windows with a prefix filter.

An item's windows are its runs of ``size`` consecutive words, or the whole item
when it is shorter. The words of a window are ordered by how rare they are in
the documents; since all of them must occur, the rarest one is the prefix that
has to match. Documents are probed with these words only, the window's length
and the word's place in it bound where it may lie, and the words there are
compared exactly.

Items are taken in blocks of bounded size, each held by every task while the
documents stream past, so documents are never shuffled and the benchmark may be
of any size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.llm.frames import append_columns, joined, map_batches, of_text

#: Text of the items in one block.
BLOCK_BYTES = 2_000_000

#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


def _blocks(items: DataFrame, ident: str, text: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for name, body in items.select(F.col(ident).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        words = words_of(bytes(body) if body is not None else None)
        if words:
            block.append((name, words))
            size += len(body)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _word_counts(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts = shared.value, Counter()
        for batch in batches:
            for body in batch.column(0).to_pylist():
                counts.update(filter(wanted.__contains__, words_of(body)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    found = docs.select(F.col(text).cast("binary")).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in found.collect()}


class WindowIndex:
    """Windows of some items by their rarest word."""

    def __init__(self, block: list[tuple[str | None, list[bytes]]], size: int, counts: dict[bytes, int]):
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for name, words in block:
            length = min(size, len(words))
            order = [(counts.get(word, 0), word) for word in words]
            for start in range(len(words) - length + 1):
                window = words[start : start + length]
                rarest = min(range(length), key=lambda k: order[start + k])
                self.items[b" ".join(window)].add(name)
                places[window[rarest]].add((rarest, length))
        self.places = {word: sorted(at) for word, at in places.items()}

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Spans of ``words`` (end exclusive) that are windows, and the items these are from."""
        spans, names, places, items = [], set(), self.places, self.items
        for at in [i for i, word in enumerate(words) if word in places]:
            for before, length in places[words[at]]:
                start = at - before
                if start >= 0 and start + length <= len(words):
                    owners = items.get(b" ".join(words[start : start + length]))
                    if owners:
                        spans.append((start, start + length))
                        names |= owners
        return spans, names


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", size: int = 10
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (pairs of word positions, flattened, end exclusive) and ``hit_items``.

    ``hit_items`` holds the ids, as sorted distinct strings, of the items with a
    window in the document. Items without an id mark words but are not listed.
    Null and empty texts have no words; repeated rows stay; columns of these
    names are replaced.
    """
    added = "n_words bigint, hit_spans array<bigint>, hit_items array<string>"
    types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()))
    out = docs.withColumns(dict(zip(("n_words", "hit_spans", "hit_items"), (F.lit(None).cast(t) for t in ("bigint", "array<bigint>", "array<string>")))))

    def search(source: DataFrame, shared) -> DataFrame:
        def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            index, rows = shared.value, []
            before = zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())
            for body, (old_spans, old_names) in zip(batch.column(text).cast(pa.binary()).to_pylist(), before):
                words = words_of(body)
                spans, names = index.find(words)
                if old_spans:
                    spans += zip(old_spans[::2], old_spans[1::2])
                names = {name for name in names if name is not None}.union(old_names or ())
                rows.append((len(words), [x for span in joined(spans) for x in span], sorted(names)))
            columns = zip(*rows)
            yield append_columns(batch, {n: pa.array(c, t) for n, c, t in zip(("n_words", "hit_spans", "hit_items"), columns, types)})

        return map_batches(source, run, added)

    context = docs.sparkSession.sparkContext
    empty = True
    for block in _blocks(items, item_id, item_text):
        counts = _word_counts(docs, text, {word for _, words in block for word in words})
        out = search(out, context.broadcast(WindowIndex(block, size, counts)))
        empty = False
    return search(out, context.broadcast(WindowIndex([], size, {}))) if empty else out


def n_hit(spans: str = "hit_spans"):
    """How many words the flattened ``spans`` cover: ends less starts."""
    return F.coalesce(F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", size: int = 10) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    source, context = docs, docs.sparkSession.sparkContext
    for block in _blocks(items, "item_id", "text"):
        counts = _word_counts(source, text, {word for _, words in block for word in words})
        index = context.broadcast(WindowIndex(block, size, counts))
        holds = of_text(lambda texts, index=index: pa.array([bool(index.value.find(words_of(body))[0]) for body in texts], pa.bool_()), "boolean")
        docs = docs.where(~holds(text))
    return docs
