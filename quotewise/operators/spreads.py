"""Spreads and their per-window statistics.

The statistics of a window are the smallest, largest and mean non-NULL spread
and the number of quotes, NULL spreads included. All four are algebraic, so
Spark computes them as a partial aggregate before the shuffle and a final one
after it: a busy second or a hot symbol costs one partial row per task, never
one task holding all of its quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.functions.quotes import event_time, spread, window_start_seconds
from quotewise.operators.messages import RECORD_KEY, _parsed
from quotewise.schema import QUOTE_FIELDS

_SPREAD_INPUTS = ("bid_price", "ask_price", "timestamp")


def spread_aggregates(spread_col: str = "spread") -> list[Column]:
    """min, max and mean of the non-NULL spreads and the count of all rows.

    Spark orders NaN above every number: one NaN makes the maximum and the
    mean NaN, and the minimum is NaN only when every spread is NaN. Metrics
    are NULL for a window without any non-NULL spread.
    """
    s = F.col(spread_col)
    return [
        F.min(s).alias("min_spread"),
        F.max(s).alias("max_spread"),
        F.avg(s).alias("avg_spread"),
        F.count(F.lit(1)).alias("sample_size"),
    ]


def quote_spread(quotes: DataFrame) -> DataFrame:
    """Every input column plus the signed ``spread`` = ask minus bid, unrounded."""
    return quotes.withColumn("spread", spread())


def spread_ticks(messages: DataFrame) -> DataFrame:
    """Messages reduced to (``timestamp``, ``spread``), the input of the window aggregate.

    One row per record, with NULL timestamps and NULL spreads kept.
    """
    parsed = _parsed(messages, _SPREAD_INPUTS, ())
    return parsed.select(
        event_time(F.col("q.timestamp")).alias("timestamp"),
        spread(F.col("q.ask_price"), F.col("q.bid_price")).alias("spread"),
    )


def tumbling_window(messages: DataFrame, size_seconds: int = 1) -> DataFrame:
    """Each record's epoch-aligned ``[window_start, window_end)`` event-time window.

    Records without a usable timestamp are absent.
    """
    parsed = _parsed(messages, ("timestamp",), RECORD_KEY)
    start = window_start_seconds(F.col("q.timestamp"), size_seconds)
    windows = parsed.select(*RECORD_KEY, start.alias("ws")).where(F.col("ws").isNotNull())
    return windows.select(
        *RECORD_KEY,
        F.timestamp_seconds("ws").alias("window_start"),
        F.timestamp_seconds(F.col("ws") + size_seconds).alias("window_end"),
    )


def window_spread_stats(
    quotes: DataFrame,
    size_seconds: int = 1,
    by: Sequence[str] = (),
    nanos_col: str = "timestamp",
    with_end: bool = False,
) -> DataFrame:
    """Spread statistics per epoch-aligned window of ``size_seconds`` over typed quotes.

    ``quotes`` needs ``bid_price``, ``ask_price`` and the epoch-nanosecond
    ``nanos_col``; rows with a NULL time are dropped. ``by`` adds grouping
    columns (for example ``symbol``); by default all quotes form one series.
    Output: ``by`` columns, ``window_start`` (and ``window_end`` if asked),
    ``min_spread``, ``max_spread``, ``avg_spread``, ``sample_size``.
    """
    ticks = quotes.select(
        *by,
        window_start_seconds(F.col(nanos_col), size_seconds).alias("ws"),
        spread().alias("spread"),
    ).where(F.col("ws").isNotNull())
    stats = ticks.groupBy(*by, "ws").agg(*spread_aggregates())
    bounds = [F.timestamp_seconds("ws").alias("window_start")]
    if with_end:
        bounds.append(F.timestamp_seconds(F.col("ws") + size_seconds).alias("window_end"))
    return stats.select(*by, *bounds, "min_spread", "max_spread", "avg_spread", "sample_size")


def spread_stats(
    messages: DataFrame,
    size_seconds: int = 1,
    by: Sequence[str] = (),
    with_end: bool = False,
) -> DataFrame:
    """Per-window spread statistics straight from topic messages.

    Only the fields the aggregate needs are parsed. Quotes of all symbols are
    pooled unless ``by=["symbol"]`` (any quote field may group); repeated
    messages count each time.
    """
    unknown = set(by) - set(QUOTE_FIELDS)
    if unknown:
        raise ValueError(f"can only group by quote fields, not {sorted(unknown)}")
    fields = (*_SPREAD_INPUTS, *[f for f in by if f not in _SPREAD_INPUTS])
    parsed = _parsed(messages, fields, ())
    quotes = parsed.select("q.*")
    return window_spread_stats(quotes, size_seconds, by=by, with_end=with_end)
