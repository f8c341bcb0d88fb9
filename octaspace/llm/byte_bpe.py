"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary of pieces.

A text is cut into pieces by the tokenizer's split pattern; merges never cross
pieces. Each task gathers the distinct pieces of a stretch of documents and
merges them all at once: an inverted index leads from a merge's rank to the
positions of its token pair in any piece, ranks are applied in order, and only
the pairs beside a merged position are looked up again. Documents are then put
together from the ids of their pieces. No rows are shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from octaspace.llm.frames import of_text, read_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of documents whose new pieces are merged together, and words remembered by a task.
STRETCH_BYTES = 2_000_000
REMEMBERED_WORDS = 200_000
#: Stands for the rank of a pair that never merges.
NO_RANK = np.int32(2**31 - 1)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file (``base64 token, space, rank`` per line) as bytes, from any file system Spark reads.

    The vocabulary is a fixed file of the tokenizer, so the driver may hold it.
    """
    return read_file(spark, path)


def token_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Id of each token."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))}


@lru_cache(maxsize=1)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in token_ranks(rank_file).items()}


class MergeTable:
    """The id that each mergeable pair of ids becomes."""

    def __init__(self, rank_file: bytes):
        ranks = token_ranks(rank_file)
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        keys = np.fromiter(pairs.keys(), dtype=np.int64, count=len(pairs))
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))[order]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; ``NO_RANK`` where the two never merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)


def _by_rank(ranks: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``places`` split by their rank, those without one left out."""
    has = ranks != NO_RANK
    ranks, places = ranks[has], places[has]
    if len(ranks):
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranks)]):
            yield int(ranks[start]), places[start:end]


def merge_pieces(pieces: list[bytes], table: MergeTable) -> tuple[bytes, np.ndarray]:
    """Token ids of all pieces, as little-endian 32-bit integers, and the byte at which each piece starts.

    The lowest rank present anywhere goes first and, within a piece, from left
    to right. Where a merge makes a pair of a still lower rank, that pair is
    next, so each piece sees the order it would see alone; a second occurrence
    right beside such a merge waits for its turn.
    """
    if not pieces:
        return b"", np.zeros(1, dtype=np.int64)
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    # A slot without a token stands between pieces, so nothing merges across them.
    starts = np.cumsum(lengths + 1) - lengths
    total = int(starts[-1] + lengths[-1] + 1)
    raw = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", dtype=np.uint8)
    ids = table.byte_ids[raw]
    gap = np.zeros(total, dtype=bool)
    gap[0] = True
    gap[starts + lengths] = True
    ids[gap] = -1
    after = np.arange(1, total + 1, dtype=np.int32)
    before = np.arange(-1, total - 1, dtype=np.int32)
    pair = np.full(total, NO_RANK, dtype=np.int32)
    inner = np.flatnonzero(~gap[:-1] & ~gap[1:])
    pair[inner] = table.rank_of(ids[inner], ids[inner + 1])

    def makes_lower(rank: int, at: np.ndarray) -> bool:
        """Whether merging at any of ``at`` can make a pair that goes before the other ones of this rank."""
        beside = np.unique(np.concatenate((ids[before[at]], ids[after[after[at]]], [rank])))
        beside = beside[beside >= 0]
        merged = np.full(len(beside), rank)
        return bool((np.minimum(table.rank_of(merged, beside), table.rank_of(beside, merged)) < rank).any())

    index: dict[int, list[np.ndarray]] = defaultdict(list)
    for rank, places in _by_rank(pair[inner], inner):
        index[rank].append(places)
    waiting = list(index)
    heapq.heapify(waiting)
    while waiting:
        rank = heapq.heappop(waiting)
        lists = index.pop(rank)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        at = at[pair[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:
            previous = np.concatenate(([-2], at[:-1]))
            touching = after[previous] == at
            touching[0] = False
            if makes_lower(rank, at):
                # Of occurrences that touch, only the first of each run merges now.
                touching[1:] |= after[after[previous[1:]]] == at[1:]
                first = ~touching
            else:
                # Every second occurrence of a run merges, as those between share a token with them.
                begins = np.flatnonzero(~touching)
                first = (np.arange(len(at)) - begins[np.cumsum(~touching) - 1]) % 2 == 0
            later = at[~first]
            at = at[first]
        else:
            later = at[:0]
        gone = after[at]
        following = after[gone]
        ids[at] = rank
        ids[gone] = -2
        pair[gone] = NO_RANK
        after[at] = following
        before[following] = at
        preceding = before[at]
        right = table.rank_of(ids[at], np.maximum(ids[following], 0))
        right[ids[following] < 0] = NO_RANK
        left = table.rank_of(np.maximum(ids[preceding], 0), ids[at])
        left[ids[preceding] < 0] = NO_RANK
        pair[at] = right
        pair[preceding] = left
        later = later[pair[later] == rank]
        if len(later):
            index[rank].append(later)
            heapq.heappush(waiting, rank)
        for new_rank, places in _by_rank(np.concatenate([right, left]), np.concatenate([at, preceding])):
            if new_rank not in index:
                heapq.heappush(waiting, new_rank)
            index[new_rank].append(np.unique(places))
    live = ids >= 0
    kept = np.concatenate(([0], np.cumsum(live)))
    return ids[live].astype("<u4").tobytes(), 4 * np.append(kept[starts], kept[-1])


class Encoder:
    """Encodes texts, remembering the ids of words it has met.

    A space between two characters that are not white space always starts a
    piece, so a text may be cut there and each word split and merged once.
    """

    def __init__(self, rank_file: bytes, pattern: str):
        self.table = MergeTable(rank_file)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str], starts: np.ndarray) -> list[bytes]:
        """Ids of each run of pieces, given the places in ``pieces`` where runs start."""
        ids, bounds = merge_pieces([p.encode() for p in pieces], self.table)
        cuts = np.append(bounds[starts], len(ids)).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: set[str]) -> None:
        if words:
            # No word holds a space, so only the first piece of each one starts with a space.
            pieces = self.split(" " + " ".join(words))
            starts = np.flatnonzero(np.fromiter((p[0] == " " for p in pieces), dtype=bool, count=len(pieces)))
            self.known.update(zip(words, self._ids(pieces, starts)))

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        cut = [self.split(text) for text in texts]
        starts = np.cumsum([0, *map(len, cut)])[:-1]
        return self._ids([piece for one in cut for piece in one], starts) if texts else []

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new: set[str] = set()
        for text in texts:
            new.update(text.split(" "))
        new.difference_update(self.known)
        # Where a space meets other white space, the text is split as a whole.
        loose = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        self._learn(new - loose)
        whole = [bool(loose) and not loose.isdisjoint(text.split(" ")) for text in texts]
        # The first word has no space before it.
        apart = iter(self._encode_each([text if w else text.partition(" ")[0] for text, w in zip(texts, whole)]))
        return [
            next(apart) if w else next(apart) + b"".join(map(self.known.__getitem__, text.split(" ")[1:]))
            for text, w in zip(texts, whole)
        ]


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


def encode(docs: DataFrame, rank_path: str, text: str = "text", pattern: str = SPLIT_PATTERN, ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the binary column ``ids`` (little-endian 32-bit integers).

    Special tokens are ordinary text. A null or empty text has no ids. Rows,
    repeated ones too, are kept as they are; a column already named ``ids`` is
    replaced.
    """
    spread = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, rank_path))

    def run(texts: list[bytes]) -> pa.Array:
        return pa.array(_encoder(spread.value, pattern).encode_all([body.decode() for body in texts]), pa.binary())

    return docs.withColumn(ids, of_text(run, "binary", STRETCH_BYTES)(text))


def decode(encoded: DataFrame, rank_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that ``ids`` stand for in the binary column ``out`` (null ids: no bytes)."""
    spread = encoded.sparkSession.sparkContext.broadcast(read_ranks(encoded.sparkSession, rank_path))

    def run(encodings: list[bytes]) -> pa.Array:
        token = _tokens(spread.value).__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(one, dtype="<u4").tolist())) for one in encodings], pa.binary())

    return encoded.withColumn(out, of_text(run, "binary")(ids))
