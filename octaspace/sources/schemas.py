"""Declared schemas of the tables this library reads and writes."""

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("remark", T.StringType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("x", T.FloatType()),
        T.StructField("y", T.FloatType()),
        T.StructField("z", T.FloatType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("cube", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("x", T.FloatType()),
        T.StructField("y", T.FloatType()),
        T.StructField("z", T.FloatType()),
    ]
)

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("requested_size", T.LongType()),
        T.StructField("seed", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("max_node_size", T.IntegerType()),
        T.StructField("max_levels", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "point_feed": FEED_SCHEMA,
    "particle_store": STORE_SCHEMA,
    "cell_index": INDEX_SCHEMA,
    "probe_points": PROBE_SCHEMA,
    "runs": RUNS_SCHEMA,
    "index_requests": REQUESTS_SCHEMA,
}
