"""Symbol subscriptions: which quotes the relay passes on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Rows of symbols that are subscribed now."""
    return subscriptions.where(F.col("active"))


def symbol_subscription(quotes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Quotes whose symbol equals an actively subscribed symbol exactly.

    Case and white space matter; NULL symbols never match. Repeated quotes
    stay repeated and every column is copied unchanged. This stands in for
    subscribing to a feed symbol by symbol.

    Spark broadcasts the active symbols if their size allows it; otherwise both
    sides are shuffled on the symbol, and adaptive execution splits a hot
    symbol's partition.
    """
    symbols = active_subscriptions(subscriptions).select("symbol").distinct()
    return quotes.join(symbols, on="symbol", how="left_semi").select(*quotes.columns)


def subscription_coverage(quotes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscribed symbols against the symbols quotes actually carry.

    ``quotes`` holds decoded quotes with ``symbol`` and ``event_time``. One
    row per symbol seen on either side: ``subscribed`` (a subscriptions row
    exists, exact match), ``active`` (its flag, NULL if not subscribed),
    ``quotes`` (how many quotes carry the symbol) and ``last_event_time``.
    Variants such as lower case or trailing spaces show up as unsubscribed
    symbols; the NULL symbol is its own row.

    Quotes are counted per symbol before the join, so a hot symbol meets the
    subscriptions as one row; both sides of the full outer join then hold one
    row per symbol.
    """
    counts = quotes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"), F.max("event_time").alias("last_event_time")
    )
    subs = subscriptions.select("symbol", F.lit(True).alias("subscribed"), "active")
    joined = counts.join(subs, on="symbol", how="full_outer")
    return joined.select(
        "symbol",
        F.coalesce(F.col("subscribed"), F.lit(False)).alias("subscribed"),
        "active",
        F.coalesce(F.col("quotes"), F.lit(0)).cast("bigint").alias("quotes"),
        "last_event_time",
    )
