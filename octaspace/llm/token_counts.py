"""Token counts of texts, kept in a cache by digests of their content and of the tokenizer.

Only digests are joined with the cache. Of each content that it lacks, one text
is encoded, and the new counts are appended, so a text that is met again, in the
same table or in a later one, is never encoded twice by one tokenizer.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib.metadata import version
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.llm.frames import map_batches, read_file, settle
from octaspace.sources.store import exists

CACHE_SCHEMA = "content binary, n_tokens bigint"

#: Cuts a text before each space between two characters that are not white space.
APART = re.compile(r"(?<=\S) (?=\S)").split
#: Words whose counts a task remembers.
REMEMBERED_WORDS = 300_000

Counter = Callable[[list[str]], list[int]]


def _splits_at_spaces(model: bytes) -> bool:
    """Whether no token of a ``tokenizers`` file ever reaches from one word into the next one's space."""
    rules = json.loads(model)
    split = rules["pre_tokenizer"] or {}
    bytes_only = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    special = any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in rules["added_tokens"])
    return rules["normalizer"] is None and bytes_only and not special


def _by_words(count: Counter) -> Counter:
    """``count`` for texts whose words it may count one by one: each word is counted once and remembered."""
    known: dict[str, int] = {}

    def total(texts: list[str]) -> list[int]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        cut = [APART(text) for text in texts]
        first = count([words[0] for words in cut])
        new = list({word for words in cut for word in islice(words, 1, None)}.difference(known))
        known.update(zip(new, count([" " + word for word in new])))
        return [n + sum(map(known.__getitem__, islice(words, 1, None))) for n, words in zip(first, cut)]

    return total


@lru_cache(maxsize=1)
def _counter(library: str, model: bytes) -> Counter:
    """Counts the tokens of each text, without tokens that stand for its start or end."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: list(map(len, pieces.encode(texts, num_threads=1)))
    # Spark runs one task on each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    return _by_words(count) if _splits_at_spaces(model) else count


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``n_bytes`` (in UTF-8) and ``n_tokens`` of it.

    ``tokenizer`` is a file of the library ``tokenizers`` (``.json``) or
    ``sentencepiece`` (``.model``), ``cache`` a folder that every executor can
    reach. A null text counts as an empty one. Repeated rows stay; columns named
    like the new ones are replaced. A stopped run adds nothing to the cache or all
    its counts, and runs side by side may add a count twice, which does no harm.
    """
    spark = docs.sparkSession
    library = "sentencepiece" if tokenizer.endswith(".model") else "tokenizers"
    model = read_file(spark, tokenizer)
    folder = f"{cache}/{hashlib.sha256(f'{library} {version(library)} '.encode() + model).hexdigest()}"

    body = F.coalesce(F.col(text), F.lit(""))
    content = F.unhex(F.sha2(body, 256)).alias("content")
    pick = F.xxhash64(ident).alias("pick")
    others = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    rows = settle(docs.select(F.struct(*others).alias("row"), F.octet_length(body).cast("long").alias("n_bytes"), content, pick))

    def known() -> DataFrame:
        if not exists(spark, f"{folder}/_SUCCESS"):
            return spark.createDataFrame([], CACHE_SCHEMA)
        return spark.read.schema(CACHE_SCHEMA).parquet(folder).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    # One row stands for all with its content. Rows are told apart by their ids, so
    # many copies do not meet in one task. Stored misses have a known size: when they
    # are few, Spark broadcasts them and no text is shuffled.
    missing = settle(rows.join(known(), "content", "left_anti").groupBy("content").agg(F.min("pick").alias("pick")))
    texts = docs.select(content, pick, body.alias("body")).join(missing, ["content", "pick"], "left_semi").dropDuplicates(["content", "pick"]).select("content", "body")
    shared = spark.sparkContext.broadcast(model)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = _counter(library, shared.value)(batch.column("body").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    map_batches(texts, count, CACHE_SCHEMA, only=True).write.mode("append").parquet(folder)
    return rows.join(known(), "content").select("row.*", "n_bytes", "n_tokens")
