"""Streaming versions of the feed jobs.

The feed is read as a stream of parquet files with the declared schema (a
file with other types fails the query). Every job keeps its progress and
state in a checkpoint under the storage folder, so a restart after a stop
neither loses nor repeats a row. Sinks are either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` publishing a new
committed table version per micro-batch (a replayed batch publishes the same
content again).

Each job runs until the files present are processed (``availableNow``) and
returns the resulting table; call it again to pick up newly landed files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from octaspace.functions.keys import add_zkey, all_finite
from octaspace.operators import builders, encounters, silences
from octaspace.session import storage_dir
from octaspace.sources.schemas import FEED_SCHEMA, PROBE_SCHEMA
from octaspace.sources.store import committed_versions, exists, latest_path, publish, read_latest
from octaspace.sources.tables import bad_reason, check_files

FEED_GLOB = "point_feed*.parquet"
PROBE_GLOB = "probe_points*.parquet"
#: Most files in a micro-batch; each one costs a commit, and some jobs republish their table.
FILES_PER_BATCH = 1000
LATEST_SCHEMA = "id bigint, x double, y double, z double, run_id bigint, observed_at timestamp, seq bigint"


def _root(spark: SparkSession, name: str, landing_dir: str) -> str:
    tag = hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{storage_dir(spark)}/streams/{name}-{tag}"


def feed_stream(
    spark: SparkSession, landing_dir: str, glob: str = FEED_GLOB, files_per_batch: int = FILES_PER_BATCH, schema: StructType = FEED_SCHEMA
) -> DataFrame:
    """The feed files in ``landing_dir`` as a stream, one or more files per micro-batch.

    Every file there must have the declared schema, else ``SchemaMismatch`` is
    raised before any of them is processed.
    """
    present = spark.read.schema(schema).option("pathGlobFilter", glob).parquet(landing_dir).inputFiles()
    check_files(spark, present, schema)
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(writer, name: str):
    """Process every file available now, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _sunk(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a file sink has written to ``path``; empty when no batch has run yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_ingest_point_feed(spark: SparkSession, landing_dir: str, glob: str = FEED_GLOB, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append clean positions (copies dropped, across batches too) and quarantine bad records.

    De-duplication keeps every seen ``seq`` in the state store, which is what
    makes a copy in a later micro-batch disappear.
    """
    root = _root(spark, "ingest", landing_dir)
    src = feed_stream(spark, landing_dir, glob, files_per_batch)
    good = src.where(all_finite("x", "y", "z")).dropDuplicates(["seq"])
    bad = (
        src.where(~all_finite("x", "y", "z"))
        .dropDuplicates(["seq"])
        .select("seq", "id", "run_id", "observed_at", bad_reason().alias("reason"))
    )
    for df, name in ((good, "positions"), (bad, "quarantine")):
        w = df.writeStream.format("parquet").option("path", f"{root}/{name}").option(
            "checkpointLocation", f"{root}/_checkpoints/{name}"
        ).outputMode("append")
        _run(w, name)
    return _sunk(spark, f"{root}/positions", FEED_SCHEMA)


def stream_cell_counts(spark: SparkSession, landing_dir: str, depth: int = 6, glob: str = FEED_GLOB, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running positions per depth-``depth`` cell; each micro-batch publishes the full counts."""
    root = _root(spark, f"cell_counts_d{depth}", landing_dir)
    src = feed_stream(spark, landing_dir, glob, files_per_batch)
    kept = src.where(all_finite("x", "y", "z")).dropDuplicates(["seq"]).select("x", "y", "z")
    counts = add_zkey(kept, "cell", depth).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch, root, "counts")

    _run(counts.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint"), "counts")
    if latest_path(spark, root, "counts") is None:
        return spark.createDataFrame([], "cell string, n bigint")
    return read_latest(spark, root, "counts")


def _latest(rows: DataFrame) -> DataFrame:
    """The reading with the latest observation time, then the highest seq, of each id."""
    win = F.max_by(F.struct("x", "y", "z", "run_id", "observed_at", "seq"), F.struct("observed_at", "seq"))
    return rows.groupBy("id").agg(win.alias("w")).select("id", "w.x", "w.y", "w.z", "w.run_id", "w.observed_at", "w.seq")


#: Schema of each keyed table, and how its rows and later changes become one row a key.
KEYED = {"latest": (LATEST_SCHEMA, _latest), "spans": (silences.SPAN_SCHEMA, silences.merge_spans)}


def _changes(spark: SparkSession, root: str, name: str = "latest") -> str:
    """Name of the table of changes since the newest version of the keyed table ``name``."""
    base = latest_path(spark, root, name)
    folder = "changes" if name == "latest" else f"changes_{name}"
    return f"{folder}/{base.rsplit('v=', 1)[1] if base else 'start'}"


def latest_state(spark: SparkSession, root: str, name: str = "latest") -> DataFrame:
    """The keyed table under ``root`` as of the last micro-batch: its newest version and the changes since.

    The winner of a key does not depend on how often a change is read, so a
    replayed micro-batch alters nothing.
    """
    schema, merge = KEYED[name]
    base = latest_path(spark, root, name)
    paths = [*([base] if base else []), *committed_versions(spark, root, _changes(spark, root, name))]
    return merge(spark.read.schema(schema).parquet(*paths)) if paths else spark.createDataFrame([], schema)


def _fold(spark: SparkSession, root: str, name: str = "latest") -> DataFrame:
    """Publish the keyed table with all changes in it, if there are any, and return it."""
    if committed_versions(spark, root, _changes(spark, root, name)):
        publish(latest_state(spark, root, name), root, name)
    if latest_path(spark, root, name) is None:
        return spark.createDataFrame([], KEYED[name][0])
    return read_latest(spark, root, name, KEYED[name][0])


def stream_latest_positions(spark: SparkSession, landing_dir: str, glob: str = FEED_GLOB, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Latest position per particle by observation time, upserted into a keyed table per micro-batch.

    A micro-batch adds only the positions of its own ids, so its cost does not
    grow with the table; ``latest_state`` reads the table with these in place,
    and they are folded into it once, when the files present are processed.
    """
    root = _root(spark, "latest", landing_dir)
    src = feed_stream(spark, landing_dir, glob, files_per_batch).where(all_finite("x", "y", "z"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(_latest(batch), root, _changes(spark, root))

    _run(src.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint"), "latest")
    return _fold(spark, root)


def stream_windowed_cell_counts(
    spark: SparkSession,
    landing_dir: str,
    depth: int = 3,
    lateness: str = "1 hour",
    window: str = "1 hour",
    glob: str = FEED_GLOB,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Hourly per-cell counts by observation time; a window closes once the watermark
    (latest observation minus ``lateness``) passes its end, and later rows are dropped.
    Closed windows are appended to a file sink."""
    root = _root(spark, f"windowed_d{depth}", landing_dir)
    src = feed_stream(spark, landing_dir, glob, files_per_batch).where(all_finite("x", "y", "z"))
    src = src.withWatermark("observed_at", lateness).dropDuplicatesWithinWatermark(["seq"])
    counts = add_zkey(src, "cell", depth).groupBy(F.window("observed_at", window).alias("w"), "cell").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cell", "n")
    w = out.writeStream.format("parquet").option("path", f"{root}/counts").option(
        "checkpointLocation", f"{root}/_checkpoint"
    ).outputMode("append")
    _run(w, "windowed")
    return _sunk(spark, f"{root}/counts", out.schema)


def stream_index_refresh(
    spark: SparkSession,
    landing_dir: str,
    capacity: int = 1000,
    max_levels: int = 10,
    glob: str = FEED_GLOB,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep every particle's latest position and republish its bottom-up index after each micro-batch."""
    root = _root(spark, f"index_refresh_m{capacity}_l{max_levels}", landing_dir)
    src = feed_stream(spark, landing_dir, glob, files_per_batch).where(all_finite("x", "y", "z"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(_latest(batch), root, _changes(spark, root))
        # The build reads all positions several times, so they are folded first.
        idx = builders.index_bottom_up(_fold(spark, root).select("id", "x", "y", "z"), capacity, max_levels)
        publish(idx.select("id", F.col("cell").alias("cube")), root, "index")

    _run(src.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint"), "index")
    if latest_path(spark, root, "index") is None:
        return spark.createDataFrame([], "id bigint, cube string")
    return read_latest(spark, root, "index")


def stream_silent_particles(
    spark: SparkSession, landing_dir: str, hours: float = 72, glob: str = FEED_GLOB, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Particles without a reading for more than ``hours``, those still silent included.

    A micro-batch adds the spans of its own readings to a keyed table, from which
    silences follow at any time: ``latest_state`` reads it while the stream runs.
    A late reading thus shortens, splits or ends a silence reported before.
    """
    longest = int(hours * 3_600_000_000)
    root = _root(spark, f"silent_{longest}", landing_dir)
    src = feed_stream(spark, landing_dir, glob, files_per_batch).where(all_finite("x", "y", "z"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(silences.observed_spans(batch, longest), root, _changes(spark, root, "spans"))

    _run(src.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint"), "silent")
    found = silences.silences(_fold(spark, root, "spans"), longest)
    publish(found, root, "silences")
    return read_latest(spark, root, "silences", found.schema)


def stream_probe_readings(
    spark: SparkSession,
    landing_dir: str,
    distance: float = 0.05,
    minutes: int = 10,
    lateness_hours: int = 72,
    glob: str = FEED_GLOB,
    probe_glob: str = PROBE_GLOB,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Probes with the readings within ``distance`` and ``minutes`` of them, while both stream in.

    Readings received more than ``lateness_hours`` after their observation are
    left out, so a row is forgotten once both streams are that far past it. Files
    of either stream must land in order of time, but for that lateness; one
    stream may be any time ahead of the other.
    """
    span, late = minutes * 60_000_000, lateness_hours * 3_600_000_000
    root = _root(spark, f"probe_readings_{distance}_{minutes}_{lateness_hours}", landing_dir)
    # The streams' clocks stay behind by a little more than the latest row allowed.
    delay = f"{lateness_hours * 60 + minutes} minutes"
    readings = feed_stream(spark, landing_dir, glob, files_per_batch).where(all_finite("x", "y", "z"))
    in_time = readings.where(F.unix_micros("received_at") - F.unix_micros("observed_at") <= late)
    once = in_time.withWatermark("observed_at", delay).dropDuplicates(["seq", "observed_at"])
    probes = feed_stream(spark, landing_dir, probe_glob, files_per_batch, PROBE_SCHEMA).where(all_finite("x", "y", "z"))
    a = encounters.home_box(once, F.unix_micros("observed_at"), distance, span).alias("a")
    b = encounters.boxes_within_reach(probes.withWatermark("asked_at", delay), F.unix_micros("asked_at"), distance, span).alias("b")
    near = F.expr(f"observed_at >= asked_at - interval {minutes} minutes and observed_at <= asked_at + interval {minutes} minutes")
    met = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in encounters.BOX_KEYS] + [near])
    out = met.select("probe_id", "seq", "id", encounters.distance_between("a", "b").alias("distance")).where(F.col("distance") <= distance)
    sink = out.writeStream.format("parquet").option("path", f"{root}/matches").option("checkpointLocation", f"{root}/_checkpoint")
    _run(sink.outputMode("append"), "probe readings")
    return _sunk(spark, f"{root}/matches", out.schema)
