"""Shared loading steps for the table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octaspace.functions.keys import octal_digits
from octaspace.sources.tables import positions, read_table, store_points


def feed(spark: SparkSession, tables_dir: str, check: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "point_feed", check=check)


def feed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable feed positions, one per distinct seq."""
    return positions(feed(spark, tables_dir))


def stored_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored particles with finite coordinates, as doubles."""
    return store_points(read_table(spark, tables_dir, "particle_store"))


def cell_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_index")


def depth_bound(points: DataFrame) -> int:
    """Depth bound estimated from the point count: its number of octal digits (0 for none).

    One count on the driver; the builders then specialise their plans on it.
    """
    n = points.count()
    return len(oct(n)) - 2 if n > 0 else 0


def with_octal_depth(counts: DataFrame, n: str, out: str = "max_levels") -> DataFrame:
    return counts.withColumn(out, octal_digits(F.col(n)))
