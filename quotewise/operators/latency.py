"""Delivery delay of quotes: how long after its event time a quote reached the topic.

A watermark of delay ``d`` treats a quote as late when the stream has already
seen event times more than ``d`` ahead of it. The delay between a quote's
event time and the broker's append time bounds how late it can arrive, so a
per-minute summary of those delays shows how many quotes a given watermark
delay would put at risk, before state is bounded with one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.quotes import floor_div, window_start_seconds
from quotewise.operators.messages import _parsed

MICROS_PER_SECOND = 1_000_000


def quote_delay_stats(messages: DataFrame, delay_seconds: float = 1.0, size_seconds: int = 60) -> DataFrame:
    """Per event-time window of ``size_seconds``: quotes, quotes appended more
    than ``delay_seconds`` after their event time, quotes appended before their
    event time, and the largest delay in seconds.

    Only quotes with a usable timestamp count. Delays are measured in whole
    microseconds (event time floored to the microsecond).
    """
    parsed = _parsed(messages, ("timestamp",), ("timestamp",))
    event_us = floor_div(F.col("q.timestamp"), 1_000)
    delay_us = F.unix_micros(F.col("timestamp")) - event_us
    rows = parsed.select(
        window_start_seconds(F.col("q.timestamp"), size_seconds).alias("ws"),
        delay_us.alias("delay_us"),
    ).where(F.col("ws").isNotNull())
    limit = F.lit(int(round(delay_seconds * MICROS_PER_SECOND)))
    stats = rows.groupBy("ws").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(F.when(F.col("delay_us") > limit, 1)).alias("delayed_quotes"),
        F.count(F.when(F.col("delay_us") < 0, 1)).alias("ahead_quotes"),
        F.max("delay_us").alias("max_delay_us"),
    )
    return stats.select(
        F.timestamp_seconds("ws").alias("window_start"),
        "quotes",
        "delayed_quotes",
        "ahead_quotes",
        (F.col("max_delay_us") / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_seconds"),
    )
