"""Reports on prices and feeds over a dataset folder, one function per query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewise.operators import captures, market
from quotewise.operators.quantiles import SUMMARIES, day_quantiles, spread_summaries
from quotewise.operators.store import resolve_versions
from quotewise.schema import QUOTE_FIELDS
from quotewise.operators.messages import quotes_in_order
from quotewise.sources import tables
from quotewise.sources.files import new_location, read_if_present, rebalanced_for_write
from quotewise.sources.history import QuoteHistory
from quotewise.sources.lines import read_point_lines, write_point_lines
from quotewise.sources.topic import read_topic
from quotewise.streaming import boards, late


#: Files of the topic that one micro-batch takes at most.
FILES_A_BATCH = 1000


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of each symbol's mid price: open, high, low, close."""
    return market.price_bars(tables.read_messages(spark, data_dir))


def symbol_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's median and time-weighted spread of a day."""
    return market.symbol_day_report(tables.read_messages(spark, data_dir))


def best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and ask over all venues after each instant of a symbol."""
    return market.best_quotes(tables.read_messages(spark, data_dir))


def capture_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic quote beside the newest capture of its symbol at that moment."""
    return captures.capture_comparison(tables.read_messages(spark, data_dir), tables.read_captures(spark, data_dir))


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic and captured quotes merged into one history that holds each distinct quote once."""
    history = QuoteHistory(spark, new_location(spark, "quote_history"))
    history.merge(quotes_in_order(tables.read_messages(spark, data_dir)).select(*QUOTE_FIELDS), "in_topic")
    history.merge(tables.read_captures(spark, data_dir), "in_captures")
    return history.quotes()


def spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90 % and 99 % spread of each symbol and day, from stored summaries per minute."""
    path = new_location(spark, "spread_quantiles")
    summaries = spread_summaries(tables.read_messages(spark, data_dir))
    rebalanced_for_write(summaries, "day").write.mode("append").partitionBy("day").parquet(path)
    return day_quantiles(read_if_present(spark, path, SUMMARIES), {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def point_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current points written as text lines for a time-series database, and read back."""
    path = new_location(spark, "point_line_export")
    write_point_lines(resolve_versions(tables.read_spread_points(spark, data_dir)), path)
    return read_point_lines(spark, path).select("measurement", "time", "line")


def _run(spark: SparkSession, data_dir: str, job: str, start: Callable[..., StreamingQuery], *args: DataFrame) -> str:
    """Run a streaming job over the topic until it is consumed; the folder of its results."""
    out = new_location(spark, job)
    messages = read_topic(spark, path=tables.stream_path(data_dir, tables.QUOTE_MESSAGES), max_per_trigger=FILES_A_BATCH)
    cores = spark.sparkContext.defaultParallelism
    query = start(messages, *args, f"{out}/results", f"{out}/_checkpoint", trigger={"availableNow": True}, state_partitions=cores)
    query.awaitTermination()
    return f"{out}/results"


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest quote of every symbol after the topic has been read as a stream."""
    return boards.latest_quotes(spark, _run(spark, data_dir, "latest_quotes", boards.latest_quotes_stream))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a symbol's quotes stopped for over 15 seconds, after the topic has been read as a stream."""
    return boards.recorded_outages(spark, _run(spark, data_dir, "feed_outages", boards.feed_outages_stream))


def late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that came after the statistics of their second were final, after the topic has been read as a stream."""
    return late.late_quotes(spark, _run(spark, data_dir, "late_quotes", late.late_quotes_stream))


def spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds in which a subscribed symbol's spread is far above normal, after the topic has been read as a stream."""
    norms = boards.normal_spreads(tables.read_subscriptions(spark, data_dir), tables.read_spread_points(spark, data_dir))
    path = new_location(spark, "normal_spreads")
    norms.write.parquet(path)
    norms = spark.read.schema(norms.schema).parquet(path)
    return boards.spread_alerts(spark, _run(spark, data_dir, "spread_alerts", boards.spread_alerts_stream, norms))
