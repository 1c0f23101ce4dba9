"""Outages of the feed: times in which a symbol's quotes stopped.

Quotes are first reduced to one row per symbol and 15 seconds of clock time. No gap
within such a row is long enough to count, so outages follow from these rows alone,
and rows from different batches can be put together in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.quotes import NANOS_PER_SECOND, SECONDS_PER_DAY, event_time, floor_div
from quotewise.operators.messages import quotes_in_order

SILENCE_SECONDS = 15
_SLOTS_A_DAY = SECONDS_PER_DAY // SILENCE_SECONDS
SLOTS = "symbol string, slot long, first long, last long, quotes long"


def quote_slots(messages: DataFrame) -> DataFrame:
    """First and last timestamp and number of quotes of each symbol and slot of ``SILENCE_SECONDS``."""
    quotes = quotes_in_order(messages, ("symbol",)).where(F.col("symbol").isNotNull())
    slot = floor_div("timestamp", SILENCE_SECONDS * NANOS_PER_SECOND)
    return quotes.groupBy("symbol", slot.alias("slot")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("quotes")
    )


def feed_outages(slots: DataFrame) -> DataFrame:
    """Successive quotes of a symbol and UTC day that are over ``SILENCE_SECONDS`` apart.

    Output: ``symbol, silent_from, silent_until`` and ``quotes_before``, the symbol's quotes since
    its previous outage of the day.
    """
    merged = slots.groupBy("symbol", floor_div("slot", _SLOTS_A_DAY).alias("day"), "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("quotes").alias("quotes")
    )
    day = Window.partitionBy("symbol", "day").orderBy("slot")
    resumed = F.col("first") - F.lag("last").over(day) > SILENCE_SECONDS * NANOS_PER_SECOND
    runs = (
        merged.withColumn("resumed", F.coalesce(resumed, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("resumed").over(day))
        .groupBy("symbol", "day", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("quotes").alias("quotes"))
    )
    until = F.lead("first").over(Window.partitionBy("symbol", "day").orderBy("run"))
    return runs.withColumn("until", until).where(F.col("until").isNotNull()).select(
        "symbol",
        event_time("last").alias("silent_from"),
        event_time("until").alias("silent_until"),
        F.col("quotes").alias("quotes_before"),
    )
