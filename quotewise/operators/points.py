"""Window statistics as time-series points, and per-symbol series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.quotes import spread, window_start_seconds
from quotewise.operators.messages import _parsed
from quotewise.operators.subscriptions import active_subscriptions
from quotewise.schema import DEFAULT_MEASUREMENT


def metric_points(stats: DataFrame, measurement: str = DEFAULT_MEASUREMENT) -> DataFrame:
    """One point per window: the measurement name, the window **start** as time,
    and the four metrics as fields. Points carry no tags."""
    return stats.select(
        F.lit(measurement).alias("measurement"),
        F.col("window_start").alias("time"),
        "min_spread",
        "max_spread",
        "avg_spread",
        "sample_size",
    )


def subscribed_symbol_points(
    messages: DataFrame,
    subscriptions: DataFrame,
    size_seconds: int = 1,
) -> DataFrame:
    """Points per measurement for the quotes of actively subscribed symbols.

    A quote is kept when its symbol equals (exactly, case and spaces
    included) the symbol of an active subscription, which names the
    measurement. Several symbols may feed one measurement.

    Quotes are first reduced to partial statistics per (symbol, window);
    only that much smaller table meets the subscriptions, and the partials
    are then merged per (measurement, window). A hot symbol never reaches
    the join as raw rows, whatever the size of the subscription table.
    """
    parsed = _parsed(messages, ("symbol", "bid_price", "ask_price", "timestamp"), ())
    ticks = parsed.select(
        F.col("q.symbol").alias("symbol"),
        window_start_seconds(F.col("q.timestamp"), size_seconds).alias("ws"),
        spread(F.col("q.ask_price"), F.col("q.bid_price")).alias("spread"),
    ).where(F.col("ws").isNotNull() & F.col("symbol").isNotNull())
    partial = ticks.groupBy("symbol", "ws").agg(
        F.min("spread").alias("mn"),
        F.max("spread").alias("mx"),
        F.sum("spread").alias("sm"),
        F.count("spread").alias("cs"),
        F.count(F.lit(1)).alias("n"),
    )
    subs = active_subscriptions(subscriptions).select("symbol", "measurement")
    joined = partial.join(subs, on="symbol", how="inner")
    merged = joined.groupBy("measurement", "ws").agg(
        F.min("mn").alias("min_spread"),
        F.max("mx").alias("max_spread"),
        F.try_divide(F.sum("sm"), F.sum("cs")).alias("avg_spread"),
        F.sum("n").alias("sample_size"),
    )
    return merged.select(
        "measurement",
        F.timestamp_seconds("ws").alias("time"),
        "min_spread",
        "max_spread",
        "avg_spread",
        F.col("sample_size").cast("bigint").alias("sample_size"),
    )
