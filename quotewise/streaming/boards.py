"""Streaming jobs whose results can be read while they run: newest quotes, outages, alerts.

Each micro-batch appends what it changed, and readers put the batches together. A
batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewise.functions.quotes import spread, window_start
from quotewise.operators.market import exact_median
from quotewise.operators.messages import quotes_in_order
from quotewise.operators.outages import SLOTS, feed_outages, quote_slots
from quotewise.operators.store import resolve_versions
from quotewise.operators.subscriptions import active_subscriptions
from quotewise.schema import QUOTE_FIELDS, QUOTE_SCHEMA
from quotewise.sources.files import read_if_present
from quotewise.streaming.sink import batch_table_writer, read_batch_table, start_stream

_ARRIVAL = "struct<timestamp: long, broker_time: timestamp, partition: int, offset: long>"
#: An alert means an average spread above this many times the normal one, by more than the margin.
ALERT_FACTOR, ALERT_MARGIN = 3, 1e-6
_ALERTS = "symbol string, time timestamp, avg_spread double, norm double, batch_id long"


def latest_quotes_stream(messages: DataFrame, board: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep the newest quote of every symbol on the board at the folder ``board``.

    State holds one whole quote per symbol, so a late quote never replaces a newer one
    and never fills its NULLs. ``options`` go to :func:`start_stream`.
    """
    arrival = F.struct("timestamp", "broker_time", "partition", "offset")
    quotes = quotes_in_order(messages).where(F.col("symbol").isNotNull())
    newest = quotes.groupBy(F.col("symbol").alias("name")).agg(
        F.max_by(F.struct(*QUOTE_FIELDS), arrival).alias("quote"), F.max(arrival).alias("arrival")
    )
    return start_stream(newest, batch_table_writer(board), checkpoint, output_mode="update", **options)


def latest_quotes(spark: SparkSession, board: str) -> DataFrame:
    """The board as it is now: the ten fields of each symbol's newest quote."""
    rows = read_if_present(spark, board, f"name string, quote {QUOTE_SCHEMA.simpleString()}, arrival {_ARRIVAL}")
    return rows.groupBy("name").agg(F.max_by("quote", "arrival").alias("quote")).select("quote.*")


def feed_outages_stream(messages: DataFrame, slots: str, checkpoint: str, **options) -> StreamingQuery:
    """Record at the folder ``slots`` when each symbol had quotes. The stream itself needs no state."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_table_writer(slots)(quote_slots(batch), batch_id)

    return start_stream(messages, write, checkpoint, **options)


def recorded_outages(spark: SparkSession, slots: str) -> DataFrame:
    """The outages in what has been recorded so far; see :func:`feed_outages`."""
    return feed_outages(read_batch_table(spark, slots, f"{SLOTS}, batch_id long"))


def normal_spreads(subscriptions: DataFrame, versions: DataFrame) -> DataFrame:
    """``symbol`` and ``norm``, the median of the stored mean spreads of its series, for active subscriptions.

    Points whose current version has no mean spread, or NaN, do not count.
    """
    means = resolve_versions(versions).where(~F.isnan("avg_spread"))
    norms = exact_median(means, ("measurement",), "avg_spread")
    return active_subscriptions(subscriptions).join(norms, "measurement").select("symbol", F.col("median").alias("norm"))


def spread_alerts_stream(
    messages: DataFrame, norms: DataFrame, alerts: str, checkpoint: str, **options
) -> StreamingQuery:
    """Compare the mean spread of every symbol and second with the symbol's ``norm``.

    State keeps each second's mean, so late quotes correct or withdraw an alert. ``norms`` is
    read in every batch: save it first if it is costly to compute.
    """
    quotes = quotes_in_order(messages, ("symbol", "bid_price", "ask_price"))
    rows = quotes.select("symbol", window_start("timestamp").alias("time"), spread().alias("spread"))
    # Symbols without a norm need no state.
    rows = rows.where(~F.isnan("spread")).join(norms.select("symbol"), "symbol", "left_semi")
    means = rows.groupBy("symbol", "time").agg(F.avg("spread").alias("avg_spread"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_table_writer(alerts)(batch.join(norms, "symbol").select("symbol", "time", "avg_spread", "norm"), batch_id)

    return start_stream(means, write, checkpoint, output_mode="update", **options)


def _alarming() -> Column:
    return F.col("avg_spread") > ALERT_FACTOR * F.col("norm") + ALERT_MARGIN


def spread_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts that stand now: ``symbol, time, avg_spread, norm``."""
    newest = resolve_versions(read_if_present(spark, alerts, _ALERTS), key=("symbol", "time"))
    return newest.where(_alarming()).drop("batch_id")
