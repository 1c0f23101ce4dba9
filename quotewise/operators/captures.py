"""Topic quotes beside the captured feed, and both merged into one history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.quotes import NANOS_PER_SECOND, floor_div, spread
from quotewise.operators.messages import RECORD_KEY, quotes_in_order

#: Quotes look for their capture within blocks of this length.
BLOCK_SECONDS = 3600


def capture_comparison(messages: DataFrame, captures: DataFrame) -> DataFrame:
    """Each topic quote with the newest capture of its symbol at that moment, however old.

    Of captures that share symbol and time the smallest spread counts. Output: ``topic,
    partition, offset, symbol, timestamp, spread, capture_timestamp, capture_spread``.

    Quotes and captures meet in blocks of time. A block also gets the newest capture
    from before it, so no block needs another one's rows.
    """
    block = floor_div("timestamp", BLOCK_SECONDS * NANOS_PER_SECOND).alias("block")
    quotes = quotes_in_order(messages, ("symbol", "bid_price", "ask_price")).where(F.col("symbol").isNotNull())
    quotes = quotes.select(*RECORD_KEY, "symbol", block, "timestamp", spread().alias("spread"))
    kept = captures.where("symbol IS NOT NULL AND timestamp IS NOT NULL")
    kept = kept.groupBy("symbol", block, "timestamp").agg(F.min(spread()).alias("capture_spread"))

    # Per block of quotes, the last block before it that has captures, and that block's newest.
    newest = kept.groupBy("symbol", "block").agg(
        F.max_by(F.struct("timestamp", "capture_spread"), "timestamp").alias("c")
    )
    wanted = quotes.select("symbol", "block").distinct()
    before = Window.partitionBy("symbol").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    places = newest.select("symbol", "block", "c", F.lit(False).alias("wanted")).unionByName(
        wanted.withColumn("wanted", F.lit(True)), allowMissingColumns=True
    )
    opening = places.withColumn("c", F.last("c", ignorenulls=True).over(before)).where("wanted AND c IS NOT NULL")

    found = kept.select("symbol", "block", "timestamp", F.struct("timestamp", "capture_spread").alias("c"))
    found = found.unionByName(opening.select("symbol", "block", "c.timestamp", "c"))
    both = quotes.withColumn("is_quote", F.lit(True)).unionByName(
        found.withColumn("is_quote", F.lit(False)), allowMissingColumns=True
    )
    # A capture of the same instant comes before the quote.
    upto = Window.partitionBy("symbol", "block").orderBy("timestamp", "is_quote")
    upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("c", F.last("c", ignorenulls=True).over(upto)).where("is_quote")
    return matched.select(
        *RECORD_KEY,
        "symbol",
        "timestamp",
        "spread",
        F.col("c.timestamp").alias("capture_timestamp"),
        F.col("c.capture_spread").alias("capture_spread"),
    )
