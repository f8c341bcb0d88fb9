"""Training-corpus pipeline: filter, clean, de-duplicate, decontaminate and tokenize documents.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the table
``documents``. Each stage's result is written as Parquet and read again, so a
stage starts from a stored table whatever happens to the executors meanwhile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.llm import byte_bpe, decontaminate, line_templates, quality, simhash
from octaspace.llm.jobs import tokenizer_path
from octaspace.session import checkpoint_dir, table_path

#: Documents whose probability of being good is lower are rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from ``labels``, does not reject."""
    model = quality.fit_on_labels(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("body"))
    return quality.score(rows, model, "body").where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that recur across them; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, size=4, distance=4)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text again."""
    encoded = byte_bpe.encode(docs, tokenizer_path())
    decoded = byte_bpe.decode(encoded, tokenizer_path())
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"), "exact": same}).drop("decoded", "text")


STAGES = [
    ("quality", keep_good),
    ("common lines", drop_common_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark copies", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the stored result of the last one."""
    folder = f"{checkpoint_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
