"""Spread statistics that give up their state, and a table of the quotes that came too late for them.

A second is closed for a topic partition once a quote of that partition is a second past its end.
Its statistics are then written, once, and its state is dropped; a quote that follows for the same
second goes to the table of late quotes. Each partition has its own clock, so the outcome does not
depend on how partitions are read next to each other, nor on where micro-batches end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewise.functions.quotes import floor_div, spread, window_start_seconds
from quotewise.operators.messages import RECORD_KEY, quotes_in_order
from quotewise.sources.files import read_if_present
from quotewise.streaming.sink import batch_table_writer, read_batch_table, start_stream

#: Quotes of one partition are put in order within blocks of so many offsets.
BLOCK_OFFSETS = 100_000
#: How many seconds past its end a window stays open.
GRACE_SECONDS = 1

_SOURCE = ("topic", "partition")
_CLOCKS = "topic string, partition int, newest long"
_LATE = "topic string, partition int, offset long, window_start timestamp, spread double, newest_before long"
_SUMS = "min_spread double, max_spread double, total_spread double, spreads long, quotes long"
_WINDOWS = f"topic string, partition int, start long, {_SUMS}"


def _closed(start: str, newest: str) -> Column:
    """Whether the one-second window from ``start`` on is closed when ``newest`` was the newest timestamp."""
    return F.col(start) + 1 + GRACE_SECONDS <= window_start_seconds(newest)


def with_newest_before(quotes: DataFrame, clocks: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """``quotes`` with ``newest_before``, the largest timestamp at smaller offsets of the same partition.

    ``clocks`` holds the newest timestamp of each partition before these quotes. Only the
    maximum of each block passes from block to block, so a busy partition is shared by many tasks.
    """
    blocks = quotes.withColumn("block", floor_div("offset", block_offsets))
    newest = blocks.groupBy(*_SOURCE, "block").agg(F.max("timestamp").alias("newest"))
    earlier = clocks.select(*_SOURCE, F.lit(-1).cast("long").alias("block"), "newest")
    in_order = Window.partitionBy(*_SOURCE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.unionByName(earlier).withColumn("carried", F.max("newest").over(in_order)).drop("newest")
    inside = Window.partitionBy(*_SOURCE, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest("carried", F.max("timestamp").over(inside))
    return blocks.join(carried, [*_SOURCE, "block"]).withColumn("newest_before", before).drop("block", "carried")


def _add_up(windows: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("total_spread", "spreads", "quotes")]
    lowest_and_highest = [F.min("min_spread").alias("min_spread"), F.max("max_spread").alias("max_spread")]
    return windows.groupBy(*_SOURCE, "start").agg(*lowest_and_highest, *sums)


def late_quotes_stream(messages: DataFrame, results: str, checkpoint: str, **options) -> StreamingQuery:
    """Write the statistics of closed seconds and the late quotes to tables under the folder ``results``.

    What is still open is kept there, too, one small table for each micro-batch; a batch that is
    replayed starts from the table of the batch before it. Each partition must arrive in offset order.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def state(name: str, schema: str) -> DataFrame:
            if not batch_id:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(f"{results}/{name}/{batch_id - 1}")

        # A replay may have written a table twice, with sums that differ in their last digits.
        clocks = state("clocks", _CLOCKS).distinct()
        opened = state("open", _WINDOWS).dropDuplicates([*_SOURCE, "start"])
        quotes = quotes_in_order(batch, ("bid_price", "ask_price")).select(
            *RECORD_KEY, "timestamp", window_start_seconds("timestamp").alias("start"), spread().alias("spread")
        )
        quotes = with_newest_before(quotes, clocks).withColumn("late", F.coalesce(_closed("start", "newest_before"), F.lit(False)))
        quotes.persist()
        try:
            late = quotes.where("late").withColumn("window_start", F.timestamp_seconds("start"))
            batch_table_writer(f"{results}/late")(late.select(*RECORD_KEY, "window_start", "spread", "newest_before"), batch_id)

            seen = quotes.select(*_SOURCE, F.col("timestamp").alias("newest")).unionByName(clocks)
            clocks = seen.groupBy(*_SOURCE).agg(F.max("newest").alias("newest"))
            s = F.col("spread")
            added = quotes.where("not late").select(
                *_SOURCE,
                "start",
                *[s.alias(c) for c in ("min_spread", "max_spread", "total_spread")],
                s.isNotNull().cast("long").alias("spreads"),
                F.lit(1).cast("long").alias("quotes"),
            )
            windows = _add_up(added.unionByName(opened)).join(clocks, [*_SOURCE])
            closed = _closed("start", "newest")
            batch_table_writer(f"{results}/closed")(windows.where(closed).drop("newest"), batch_id)
            windows.where(~closed).drop("newest").write.mode("append").parquet(f"{results}/open/{batch_id}")
            clocks.write.mode("append").parquet(f"{results}/clocks/{batch_id}")
        finally:
            quotes.unpersist()

    return start_stream(messages, write, checkpoint, **options)


def late_quotes(spark: SparkSession, results: str) -> DataFrame:
    """The late quotes so far: record key, ``window_start``, ``spread`` and ``newest_before``."""
    return read_batch_table(spark, f"{results}/late", f"{_LATE}, batch_id long").drop("batch_id")


def closed_window_stats(spark: SparkSession, results: str) -> DataFrame:
    """Spread statistics of each topic partition's closed seconds, without the late quotes.

    Output: topic, partition, ``window_start``, ``min_spread``, ``max_spread``, ``avg_spread``, ``sample_size``.
    """
    rows = read_if_present(spark, f"{results}/closed", f"{_WINDOWS}, batch_id long")
    return rows.dropDuplicates([*_SOURCE, "start"]).select(
        *_SOURCE,
        F.timestamp_seconds("start").alias("window_start"),
        "min_spread",
        "max_spread",
        F.when(F.col("spreads") > 0, F.col("total_spread") / F.col("spreads")).alias("avg_spread"),
        F.col("quotes").alias("sample_size"),
    )
