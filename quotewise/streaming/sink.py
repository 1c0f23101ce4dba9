"""Micro-batch sinks.

``foreachBatch`` hands each micro-batch to a function together with its batch
id. A batch that fails before its commit is replayed with the same id and the
same input after a restart. The sinks below only ever append, into a folder
per batch id; a replay appends exact copies of rows already written, and the
readers drop those copies, so every row counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewise.sources.files import read_if_present, rebalanced_for_write

BatchFunction = Callable[[DataFrame, int], None]

# State store kept in RocksDB on local disk and checkpointed to the shared
# folder, instead of in executor memory: for state that keeps every window.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(
    stream: DataFrame,
    fn: BatchFunction,
    checkpoint: str,
    *,
    output_mode: str = "append",
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
    rocksdb_state: bool = False,
) -> StreamingQuery:
    """Start ``stream`` and call ``fn(batch_df, batch_id)`` once per micro-batch.

    The function is bound before the query starts. ``trigger`` takes the
    keyword of ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to consume what is there and stop, or
    ``{"processingTime": "1 second"}``); the default runs batches back to
    back until stopped. The checkpoint records consumed offsets and state,
    so a restart resumes after the last committed batch.

    ``state_partitions`` sets the shuffle partitions of this query alone (its
    stateful operators and the batches handed to ``fn``); the session's
    setting is restored once the query has started. Stateful streams cannot
    coalesce partitions adaptively, and a checkpoint keeps the number of its
    first start, so choose it for the state's size. ``rocksdb_state`` keeps
    this query's state in RocksDB rather than in executor memory, for state
    that grows for as long as the job runs; like the partition count, the
    choice belongs to the checkpoint from its first start.
    """
    writer = stream.writeStream.foreachBatch(fn).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    settings = {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    if not settings:
        return writer.start()
    spark = stream.sparkSession
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # The query runs on a copy of the session taken at start.
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_to_end(
    stream: DataFrame,
    fn: BatchFunction,
    checkpoint: str,
    *,
    output_mode: str = "append",
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Consume everything available now in micro-batches, then stop."""
    query = start_stream(
        stream,
        fn,
        checkpoint,
        output_mode=output_mode,
        trigger={"availableNow": True},
        query_name=query_name,
        state_partitions=state_partitions,
    )
    query.awaitTermination()
    return query


def batch_table_writer(path: str, partition_cols: tuple[str, ...] = ()) -> BatchFunction:
    """A batch function that appends each batch's rows with a ``batch_id`` column.

    Rows go to ``<path>/<partition cols...>/batch_id=N``. Nothing is ever
    removed: a replayed batch appends copies, which :func:`read_batch_table`
    drops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = rebalanced_for_write(batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), *partition_cols)
        rows.write.mode("append").partitionBy(*partition_cols, "batch_id").parquet(path)

    return write


def read_batch_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows stored by :func:`batch_table_writer`, copies from replays dropped; empty if none.

    The rows a batch emits are distinct (keyed results or records), so only
    replayed copies are removed.
    """
    return read_if_present(spark, path, schema).dropDuplicates()
