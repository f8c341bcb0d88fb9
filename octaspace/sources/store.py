"""Versioned table storage on any Hadoop-compatible file system.

Each write of table ``name`` goes to a fresh folder
``<root>/<name>/v=<millis>-<token>``; Spark's job commit drops a ``_SUCCESS``
marker there when the write completes. Readers take the newest committed
version. So a write never overwrites the path being read, a write that stops
half way is invisible, and re-running a job publishes the same table again.
Nothing is deleted; old versions can be vacuumed by the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from octaspace.session import checkpoint_dir

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    fs, base = _fs(spark, f"{root}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith("v="):
            if fs.exists(p.suffix("/_SUCCESS")):
                out.append(p.toString())
    return sorted(out)


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    versions = committed_versions(spark, root, name)
    return versions[-1] if versions else None


def new_version_path(root: str, name: str) -> str:
    return f"{root}/{name}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, name: str, partition_hint: DataFrame | None = None) -> str:
    """Write ``df`` as a new committed version of table ``name`` and return its path."""
    path = new_version_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {name} under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def settle(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    It cuts lineage and keeps a result that several later steps read from being
    computed again, also when an executor is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
