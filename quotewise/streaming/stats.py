"""Spread statistics over a message stream, in complete, update or append mode.

* **complete**: state keeps every window, late quotes are folded in and each
  batch re-emits the whole table. A watermark changes nothing.
* **update**: each batch emits only the windows it changed; the latest
  emission of a window is its result. Without a watermark, late quotes are
  folded in as well and state keeps every window.
* **append** (needs a watermark): a window is emitted once, when the
  watermark has passed its end; quotes arriving later than the watermark
  are dropped and the window's state is evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.functions.quotes import event_time
from quotewise.operators.messages import _parsed
from quotewise.operators.spreads import spread_aggregates
from quotewise.schema import DEFAULT_WINDOW
from quotewise.streaming.sink import batch_table_writer, read_batch_table, run_to_end
from quotewise.operators.store import resolve_versions

STATS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("min_spread", T.DoubleType()),
        T.StructField("max_spread", T.DoubleType()),
        T.StructField("avg_spread", T.DoubleType()),
        T.StructField("sample_size", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
STATS_COLUMNS = tuple(f.name for f in STATS_SCHEMA.fields if f.name != "batch_id")


def spread_ticks_stream(messages: DataFrame) -> DataFrame:
    """Event time and spread of each quote with a usable timestamp."""
    parsed = _parsed(messages, ("bid_price", "ask_price", "timestamp"), ())
    ticks = parsed.select(
        event_time(F.col("q.timestamp")).alias("event_time"),
        (F.col("q.ask_price") - F.col("q.bid_price")).alias("spread"),
    )
    return ticks.where(F.col("event_time").isNotNull())


def stream_spread_stats(messages: DataFrame, window: str = DEFAULT_WINDOW, watermark: str | None = None) -> DataFrame:
    """Windowed spread statistics of a message stream (or a bounded table).

    Output: ``window_start``, ``window_end`` and the four metrics. With
    ``watermark`` the event-time lateness bound is declared on the quotes,
    which lets append mode emit final windows and evict their state. Spark's
    watermark begins at 1970, so quotes from before are late from the start.
    """
    ticks = spread_ticks_stream(messages)
    if watermark:
        ticks = ticks.withWatermark("event_time", watermark)
    stats = ticks.groupBy(F.window("event_time", window).alias("w")).agg(*spread_aggregates())
    return stats.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "min_spread",
        "max_spread",
        "avg_spread",
        "sample_size",
    )


def run_stats_stream(
    messages: DataFrame,
    mode: str,
    output: str,
    checkpoint: str,
    window: str = DEFAULT_WINDOW,
    watermark: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run the windowed statistics in ``mode`` until the input is consumed.

    Every batch's emission is kept under ``output`` with its batch id, which
    :func:`stats_result` turns back into the result of that mode.
    """
    stats = stream_spread_stats(messages, window, watermark)
    run_to_end(stats, batch_table_writer(output), checkpoint, output_mode=mode, state_partitions=state_partitions)


def emissions(spark: SparkSession, output: str) -> DataFrame:
    """Every emitted row with the id of the batch that emitted it."""
    return read_batch_table(spark, output, STATS_SCHEMA)


def stats_result(spark: SparkSession, output: str, mode: str) -> DataFrame:
    """The result a consumer of ``mode`` holds after the last batch.

    complete: the table emitted by the last batch; update: the latest
    emission of each window; append: every emission. Each window counts once, even
    if a replayed batch gave it a mean that differs in the last bit.
    """
    rows = emissions(spark, output)
    if mode == "complete":
        # A literal batch id lets the scan skip the folders of all other batches.
        last = rows.agg(F.max("batch_id")).first()[0]
        return rows.where(F.col("batch_id") == F.lit(last)).dropDuplicates(["window_start"]).select(*STATS_COLUMNS)
    if mode == "update":
        return resolve_versions(rows, key=("window_start",)).select(*STATS_COLUMNS)
    if mode == "append":
        return rows.dropDuplicates(["window_start"]).select(*STATS_COLUMNS)
    raise ValueError(f"unknown output mode: {mode}")
