"""Hash trees, token counts and shared beginnings against plain Python versions. All rows are made up for the tests."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from octaspace.llm import merkle, prefix_trie, token_counts


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of ``leaves``, and for each one the siblings before and after its node on every level."""
    proofs, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append((nodes[run[0] : i], nodes[i + 1 : run[-1] + 1]))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [(1,), (8,), (9, 1), (1300, 513, 64, 1), tuple([1] * 70)])
def test_witnesses_lead_to_the_root(spark, sizes):
    rows = [(i if i else None, f"g{g}" if g else None, f"text {i % 50}") for g, size in enumerate(sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(5).withColumn("leaf", merkle.leaf("doc_id", "text"))
    leaves = leaves.withColumn("root", F.lit(0))
    folded = merkle.fold(F.col("leaf"), F.col("witness"))
    got = {(r["lang"], r["doc_id"]): r for r in merkle.with_witnesses(leaves).withColumns({"folded": folded, "proof": merkle.siblings(F.col("witness"))}).collect()}
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for ident, lang, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] or 0)):
        groups[lang].append((ident, digest("-" if ident is None else f"{len(str(ident))}:{ident}", f"{len(text)}:{text}")))
    trees = {lang: plain_tree([leaf for _, leaf in found]) for lang, found in groups.items()}
    root, tops = plain_tree([tree[0] for tree in trees.values()])
    for (lang, found), top in zip(groups.items(), tops):
        for (ident, leaf), proof in zip(found, trees[lang][1]):
            row = got[lang, ident]
            assert (row["leaf"], row["subroot"], row["root"], row["folded"]) == (leaf, trees[lang][0], root, root)
            assert row["proof"] == "".join(x for before, after in proof + top for x in before + after)


def test_repeated_rows_and_no_rows_in_a_hash_tree(spark):
    leaves = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, None)], "doc_id bigint, lang string, text string")
    leaves = leaves.withColumn("leaf", merkle.leaf("doc_id", "text"))
    found = merkle.with_witnesses(leaves).withColumn("folded", merkle.fold(F.col("leaf"), F.col("witness"))).collect()
    assert len(found) == 3 and {r["folded"] for r in found} == {found[0]["root"]}
    assert merkle.with_witnesses(leaves.limit(0)).count() == 0


TEXTS = [
    None, "", " ", "a", "Two  spaces and\ttabs \n  here ", "<|endoftext|>x <|endoftext|> y", "we'll don't 12,5 %", "日本語のテキスト🙂" * 20, "aaaa" * 2000,
    "word " * 3000, "x\x1c y  z q", " leading", "same", "same",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, tmp_path, monkeypatch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [text or "" for text in TEXTS]
    if name.endswith(".model"):
        want = [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    else:
        want = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    rows = [*enumerate(TEXTS), (None, "same"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).withColumns({"n_tokens": F.lit("x"), "content": F.lit(1)})
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, str(tmp_path))
        assert got.columns == ["doc_id", "content", "n_bytes", "n_tokens"]
        expected = [(i, len((t or "").encode()), want[TEXTS.index(t)]) for i, t in rows]
        assert sorted(map(tuple, got.select("doc_id", "n_bytes", "n_tokens").collect()), key=repr) == sorted(expected, key=repr)
    (folder,) = tmp_path.iterdir()
    kept = spark.read.parquet(str(folder))
    # The second run found every content in the cache.
    assert kept.count() == kept.select("content").distinct().count() == len(set(texts))
    more = docs.limit(0).select("doc_id", "text")
    assert token_counts.count_tokens(more, path, str(tmp_path)).count() == 0


def plain_beginnings(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for ident, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(ident)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        spared = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += spared
            leaves[node[:depth]] += not children[node]
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(node)))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], digest(ends)))
    return rows


def test_beginnings_equal_a_plain_count(spark):
    pick = random.Random(3)
    said = [("user", "é" * n) for n in range(3)] + [("assistant", "ok"), ("", "")]
    spine = tuple(pick.choice(said) for _ in range(70))
    conversations = {i: tuple(pick.choice(said) for _ in range(pick.randrange(6))) for i in range(300)}
    conversations |= {1000 + i: spine[: pick.randrange(71)] + tuple(pick.choice(said) for _ in range(pick.randrange(3))) for i in range(200)}
    conversations |= {2000 + i: spine[:9] for i in range(300)}
    rows = [(i, n or None, role or None, text or None) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(7)
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = [tuple(r) for r in prefix_trie.shared_beginnings(turns, members).collect()]
    assert sorted(got, key=repr) == sorted(plain_beginnings(conversations), key=repr)


def test_conversations_without_ids_and_none(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a"), (4, 1, "user", "a"), (4, 1, "user", "a")], "conv_id bigint, turn bigint, role string, text string")
    got = sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in prefix_trie.shared_beginnings(turns).collect())
    assert got == [(0, 4, 2), (1, 4, 2), (2, 4, 1)]
    assert prefix_trie.shared_beginnings(turns.limit(0)).count() == 0


def test_exit_nodes_of_long_edges():
    trie = prefix_trie.Trie()
    turn = lambda n: n.to_bytes(16, "big") + b"\0\0\0\1"
    whole = [turn(n) for n in range(40)]
    trie.insert(b"".join(whole))
    for depth in (33, 7, 8, 39, 1):
        node = trie.insert(b"".join(whole[:depth]))
        assert node.depth == depth and trie.insert(b"".join(whole[:depth])) is node
    assert trie.insert(b"".join(whole[:20]) + turn(99)).parent.depth == 20
