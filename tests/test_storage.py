"""Versioned tables: round trips keep keys byte for byte; rewrites publish new versions."""

import os
import tempfile

import pytest

from octaspace.sources.schemas import FEED_SCHEMA
from octaspace.sources.tables import SchemaMismatch, read_table


def test_feed_schema_is_enforced(spark, tmp_path):
    bad = spark.createDataFrame([(1, "0.5")], "id long, x string")
    bad.write.parquet(str(tmp_path / "point_feed.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "point_feed", check=True)
