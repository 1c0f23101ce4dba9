"""Quantiles of spreads from small summaries that can be stored and merged.

A summary is a KLL sketch: it holds a bounded number of a group's spreads, and
merging two gives the summary of both groups together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.quotes import SECONDS_PER_DAY, floor_div, spread, window_start_seconds
from quotewise.operators.messages import quotes_in_order

#: Spreads that a sketch keeps at its top level. Shares are then off by 0.003 at most in 99 % of cases.
SKETCH_SIZE = 1000
SUMMARIES = "symbol string, minute long, quotes long, sketch binary, day date"


def spread_summaries(messages: DataFrame) -> DataFrame:
    """One summary of the spreads of each symbol (NULL is one, too) and minute, with its UTC ``day``.

    Quotes without a timestamp or spread, or with a NaN, are left out.
    """
    quotes = quotes_in_order(messages, ("symbol", "bid_price", "ask_price"))
    rows = quotes.select("symbol", window_start_seconds("timestamp", 60).alias("minute"), spread().alias("spread"))
    rows = rows.where(F.col("spread").isNotNull() & ~F.isnan("spread"))
    summaries = rows.groupBy("symbol", "minute").agg(
        F.count("*").alias("quotes"), F.kll_sketch_agg_double("spread", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    return summaries.withColumn("day", F.date_from_unix_date(floor_div("minute", SECONDS_PER_DAY).cast("int")))


def day_quantiles(summaries: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Per symbol and day the number of quotes and the spread at each of the named ``shares``."""
    days = summaries.groupBy("symbol", "day").agg(
        F.sum("quotes").alias("quotes"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items()]
    return days.select("symbol", "day", "quotes", *found)
