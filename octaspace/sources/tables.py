"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.functions.keys import all_finite, finite
from octaspace.session import table_path
from octaspace.sources.schemas import SCHEMAS


FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A delivered file does not carry the declared columns and types."""


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = False) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    With ``check=True`` the schema of each file must hold every declared column
    with the declared type (nullability aside), else ``SchemaMismatch``.
    Reading with the declared schema keeps column pruning and filter pushdown.
    """
    schema = SCHEMAS[name]
    path = table_path(tables_dir, name)
    if check:
        check_files(spark, spark.read.schema(schema).parquet(path).inputFiles(), schema)
    return spark.read.schema(schema).parquet(path)


def check_files(spark: SparkSession, files: list[str], declared) -> None:
    """Raise ``SchemaMismatch`` if any Parquet file lacks a declared column or has it in another type.

    Only footers are read, each by a task of its own.
    """
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(found, declared, file)


def check_schema(found, declared, where: str = "") -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def records(feed: DataFrame) -> DataFrame:
    """One row per delivered record: redelivered copies share ``seq`` and are identical."""
    return feed.dropDuplicates(["seq"])


def usable(df: DataFrame) -> DataFrame:
    """Rows whose x, y and z are all non-null and finite (values outside [0, 1) are kept)."""
    return df.where(all_finite("x", "y", "z"))


def positions(feed: DataFrame) -> DataFrame:
    """Usable feed positions, one per distinct ``seq``.

    The finiteness filter runs before the de-duplication shuffle, so bad rows
    are dropped at the scan and never shuffled.
    """
    return records(usable(feed))


def store_points(store: DataFrame) -> DataFrame:
    """Stored particles with finite coordinates, widened exactly from float to double."""
    return usable(store).select(
        "id",
        F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
        F.col("z").cast("double").alias("z"),
    )


def bad_reason():
    """'null_coordinate' when any coordinate is null, else 'non_finite_coordinate' when one is NaN/inf."""
    any_null = F.col("x").isNull() | F.col("y").isNull() | F.col("z").isNull()
    bad = ~(finite("x") & finite("y") & finite("z"))
    return F.when(any_null, F.lit("null_coordinate")).when(bad, F.lit("non_finite_coordinate"))
