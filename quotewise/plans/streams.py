"""Streaming jobs over a dataset folder, one function per query.

The dataset's ``quote_messages`` file stands in for the topic and is read
with the file stream source; ``spread_points`` likewise for the stored
versions. Each function runs its stream until the input available now is
consumed (an ``availableNow`` trigger), with its checkpoint and outputs in a
fresh folder under the shared folder, and returns the resulting table as a
batch DataFrame. Stateful streams use as many state partitions as the
cluster has cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotewise.schema import DEFAULT_MEASUREMENT, MESSAGE_SCHEMA, VERSION_SCHEMA
from quotewise.sources import tables
from quotewise.sources.files import new_location, read_files_stream
from quotewise.sources.store import POINT_COLUMNS, PointStore
from quotewise.sources.topic import read_topic
from quotewise.streaming.jobs import moving_average_stream as smooth_stream
from quotewise.streaming.jobs import smoothed_result, spread_store_stream
from quotewise.streaming.sink import batch_table_writer, read_batch_table, run_to_end
from quotewise.streaming.stats import run_stats_stream, stats_result


#: Files that one micro-batch takes at most.
FILES_A_BATCH = 1000


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _topic_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The dataset's message table as an unbounded topic stream from its first record."""
    return read_topic(
        spark,
        path=tables.stream_path(data_dir, tables.QUOTE_MESSAGES),
        max_per_trigger=max_files_per_trigger,
    )


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the topic stream exactly once, as stored.

    Records go straight to Spark's file sink, whose commit log keeps a replayed batch
    from being stored twice.
    """
    out = new_location(spark, "topic_stream_source")
    records = _topic_stream(spark, data_dir, FILES_A_BATCH).writeStream.format("parquet")
    records = records.option("path", f"{out}/records").option("checkpointLocation", f"{out}/_checkpoint")
    records.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/records")


BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def microbatch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand each micro-batch to a function that logs its records with the batch id."""
    out = new_location(spark, "microbatch_sink")
    stream = _topic_stream(spark, data_dir).select("topic", "partition", "offset")
    run_to_end(stream, batch_table_writer(f"{out}/log"), f"{out}/_checkpoint", state_partitions=_cores(spark))
    return read_batch_table(spark, f"{out}/log", BATCH_LOG_SCHEMA).select("batch_id", "topic", "partition", "offset")


def _stats(spark: SparkSession, data_dir: str, job: str, mode: str, watermark: str | None) -> DataFrame:
    out = new_location(spark, job)
    run_stats_stream(
        _topic_stream(spark, data_dir),
        mode,
        f"{out}/emitted",
        f"{out}/_checkpoint",
        "1 second",
        watermark,
        state_partitions=_cores(spark),
    )
    return stats_result(spark, f"{out}/emitted", mode)


def complete_mode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming one-second statistics in complete mode: the table the last batch emitted."""
    return _stats(spark, data_dir, "complete_mode_stats", "complete", "1 second")


def update_mode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming one-second statistics in update mode without watermark: latest emission per window."""
    return _stats(spark, data_dir, "update_mode_stats", "update", None)


def watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-mode statistics with a one-second watermark: each final window once."""
    return _stats(spark, data_dir, "watermark", "append", "1 second")


def spread_stream_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main streaming job: topic to one-second points kept in the store."""
    out = new_location(spark, "spread_stream_store")
    store = PointStore(spark, f"{out}/store")
    query = spread_store_stream(
        _topic_stream(spark, data_dir),
        store,
        f"{out}/_checkpoint",
        measurement=DEFAULT_MEASUREMENT,
        trigger={"availableNow": True},
        state_partitions=_cores(spark),
    )
    query.awaitTermination()
    return store.current().select(*POINT_COLUMNS)


def timeseries_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions, read as a stream, merged batch by batch into the table of current points."""
    out = new_location(spark, "timeseries_upsert")
    store = PointStore(spark, f"{out}/store")
    versions = read_files_stream(
        spark, VERSION_SCHEMA, tables.stream_path(data_dir, tables.SPREAD_POINTS), max_files_per_trigger=FILES_A_BATCH
    )
    run_to_end(versions, lambda batch, _: store.write_versions(batch), f"{out}/_checkpoint")
    store.compact()
    return store.versions()


def moving_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 15-second means advancing by one second over stored points read as a stream."""
    out = new_location(spark, "moving_average_stream")
    versions = read_files_stream(spark, VERSION_SCHEMA, tables.stream_path(data_dir, tables.SPREAD_POINTS))
    query = smooth_stream(
        versions,
        PointStore(spark, f"{out}/points"),
        f"{out}/smoothed",
        f"{out}/_checkpoint",
        measurement=DEFAULT_MEASUREMENT,
        period_seconds=15,
        trigger={"availableNow": True},
        state_partitions=_cores(spark),
    )
    query.awaitTermination()
    return smoothed_result(spark, f"{out}/smoothed", 15)
