"""Table jobs of the corpus operators: each takes ``(spark, tables_dir)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.llm import byte_bpe, decontaminate, html_text, line_templates, quality, repeats, secret_scan, simhash, token_counts, vector_links, warc
from octaspace.session import storage_dir, table_path

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = html_text.with_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of each vector among those of its label with a cosine of at least 0.98."""
    return vector_links.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), least=0.98)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, learnt from labels but for a held-out fifth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_on_labels(docs, _table(spark, tables_dir, "labels"))
    scored = quality.score(docs, model).drop("text")
    return scored.select("doc_id", quality.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), size=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, tokenizer_path()).drop("text"), tokenizer_path())
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere too."""
    left = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web archives of all pages, written with repeated payloads as revisits and read back."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return warc.archive_pages(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the fixed shapes, a digest of these, and all spans."""
    found = secret_scan.with_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    kinds = ("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = of(*kinds)
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, tables_dir, "benchmark")).drop("text")
    items = F.col("hit_items")
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.n_hit().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur across them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def counted_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 512 tokens; counts are kept for later runs."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(docs, tokenizer, f"{storage_dir(spark)}/token_counts")
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
