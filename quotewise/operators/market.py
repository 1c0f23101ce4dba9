"""Reports on prices: bars, daily spreads, and the best quote over all venues.

Quotes of one symbol and instant go by the broker's time, then partition and offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.quotes import NANOS_PER_SECOND, SECONDS_PER_DAY, floor_div, spread, window_start_seconds
from quotewise.operators.messages import quotes_in_order

#: Quotes of one symbol are ordered within blocks of this length, not over a whole day.
BLOCK_SECONDS = 900
_BLOCKS_A_DAY = SECONDS_PER_DAY // BLOCK_SECONDS


def _arrival() -> Column:
    return F.struct("timestamp", "broker_time", "partition", "offset")


def nanos_day(nanos: str = "timestamp") -> Column:
    """The UTC day of epoch nanoseconds."""
    return F.date_from_unix_date(floor_div(nanos, SECONDS_PER_DAY * NANOS_PER_SECOND).cast("int"))


def standing_price(price: str) -> Column:
    """The price, or NULL where there is no such side on the book: NULL, NaN, zero or below."""
    return F.when(~F.isnan(price) & (F.col(price) > 0), F.col(price))


def price_bars(messages: DataFrame, size_seconds: int = 60) -> DataFrame:
    """Opening, highest, lowest and closing mid price of each symbol and window, and the number of quotes.

    Only quotes with a symbol and both prices count. Output: ``symbol, window_start,
    open, high, low, close, quotes``.
    """
    quotes = quotes_in_order(messages, ("symbol", "bid_price", "ask_price")).where(F.col("symbol").isNotNull())
    mids = quotes.select(
        "symbol",
        window_start_seconds("timestamp", size_seconds).alias("start"),
        ((standing_price("bid_price") + standing_price("ask_price")) / 2).alias("mid"),
        _arrival().alias("at"),
    ).where(F.col("mid").isNotNull())
    bars = mids.groupBy("symbol", "start").agg(
        F.min_by("mid", "at").alias("open"),
        F.max("mid").alias("high"),
        F.min("mid").alias("low"),
        F.max_by("mid", "at").alias("close"),
        F.count("*").alias("quotes"),
    )
    return bars.select("symbol", F.timestamp_seconds("start").alias("window_start"), "open", "high", "low", "close", "quotes")


def exact_median(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``by``, ``n`` (rows with a value) and ``median`` of each group, the mean of the two middle values if ``n`` is even.

    Equal values are counted before they are put in order, so what is ordered is a
    group's different values.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("v")).agg(F.count("*").alias("c"))
    group = Window.partitionBy(*by)
    placed = counts.select(*by, "v", F.sum("c").over(group.orderBy("v")).alias("upto"), F.sum("c").over(group).alias("n"))
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("n"), F.col("v")))
    upper = F.min(F.when(F.col("upto") * 2 > F.col("n"), F.col("v")))
    return placed.groupBy(*by).agg(F.max("n").alias("n"), ((lower + upper) / 2).alias("median"))


def symbol_day_report(messages: DataFrame) -> DataFrame:
    """Each symbol's quotes of a UTC day, their median spread and their spread weighted by how long it stood.

    Quotes without a spread, or with a NaN, are left out; no symbol is a group, too. Quotes
    of one instant count with their mean, for as long as no later quote comes. The last
    instant of the day has no weight, and a day with one instant no weighted spread.
    Output: ``symbol, day, quotes, median_spread, time_weighted_spread``.
    """
    quotes = quotes_in_order(messages, ("symbol", "bid_price", "ask_price"))
    rows = quotes.select("symbol", nanos_day().alias("day"), "timestamp", spread().alias("spread"))
    rows = rows.where(F.col("spread").isNotNull() & ~F.isnan("spread"))
    medians = exact_median(rows, ("symbol", "day"), "spread")

    # Within a block each instant's weight is the time to the next one; the last
    # one's reaches to the first instant of the day's next block.
    block = floor_div("timestamp", BLOCK_SECONDS * NANOS_PER_SECOND)
    instants = rows.groupBy("symbol", "day", block.alias("block"), "timestamp").agg(F.avg("spread").alias("spread"))
    onward = F.lead("timestamp").over(Window.partitionBy("symbol", "day", "block").orderBy("timestamp"))
    blocks = (
        instants.withColumn("weighted", F.col("spread") * (onward - F.col("timestamp")))
        .groupBy("symbol", "day", "block")
        .agg(
            F.sum("weighted").alias("inside"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.max_by("spread", "timestamp").alias("last_spread"),
        )
    )
    following = F.lead("first").over(Window.partitionBy("symbol", "day").orderBy("block"))
    days = (
        blocks.withColumn("across", F.col("last_spread") * (following - F.col("last")))
        .groupBy("symbol", "day")
        .agg(
            (F.coalesce(F.sum("inside"), F.lit(0.0)) + F.coalesce(F.sum("across"), F.lit(0.0))).alias("weighted"),
            (F.max("last") - F.min("first")).alias("time"),
        )
        .select(F.col("symbol").alias("s"), F.col("day").alias("d"), F.try_divide("weighted", "time").alias("weighted"))
    )
    return medians.join(days, F.col("symbol").eqNullSafe(F.col("s")) & (F.col("day") == F.col("d"))).select(
        "symbol",
        "day",
        F.col("n").alias("quotes"),
        F.col("median").alias("median_spread"),
        F.col("weighted").alias("time_weighted_spread"),
    )


_BEST = "symbol string, timestamp long, best_bid double, best_ask double, spread double"


_STANDING = "symbol string, block long, standing array<struct<side: string, venue: string, price: double>>"


def _standing_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prices that stand when each block begins; the last ones of blocks come by symbol and block."""
    item = pa.struct([("side", pa.string()), ("venue", pa.string()), ("price", pa.float64())])
    types = (pa.string(), pa.int64(), pa.list_(item))
    place, day = None, None
    prices: dict[tuple[str, str | None], float] = {}
    for batch in batches:
        found = []
        for symbol, block, side, venue, price in zip(*(c.to_pylist() for c in batch.columns)):
            if (symbol, block) != place:
                place = symbol, block
                if (symbol, block // _BLOCKS_A_DAY) != day:
                    day = symbol, block // _BLOCKS_A_DAY
                    prices.clear()
                if prices:
                    found.append((symbol, block, [{"side": s, "venue": v, "price": p} for (s, v), p in prices.items()]))
            if price is None:
                prices.pop((side, venue), None)
            else:
                prices[side, venue] = price
        columns = list(zip(*found)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["symbol", "block", "standing"])


def _best_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best standing prices after each instant; rows come by symbol, block and time, what stood before first."""
    place, instant = None, None
    bids: dict[str | None, float] = {}
    asks: dict[str | None, float] = {}
    found: list[tuple] = []

    def replace(standing: dict[str | None, float], venue: str | None, price: float | None) -> None:
        if price is None:
            standing.pop(venue, None)
        else:
            standing[venue] = price

    def close() -> None:
        if instant is not None:
            bid, ask = max(bids.values(), default=None), min(asks.values(), default=None)
            found.append((place[0], instant, bid, ask, None if bid is None or ask is None else ask - bid))

    def rows() -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        columns = list(zip(*found)) or [()] * 5
        found.clear()
        names = ["symbol", "timestamp", "best_bid", "best_ask", "spread"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        for symbol, block, time, bid_at, bid, ask_at, ask, standing in zip(*(c.to_pylist() for c in batch.columns)):
            if (symbol, block) != place or time != instant:
                close()
                instant = time
            if (symbol, block) != place:
                place = symbol, block
                bids.clear()
                asks.clear()
            if standing is None:
                replace(bids, bid_at, bid)
                replace(asks, ask_at, ask)
            else:
                for before in standing:
                    (bids if before["side"] == "bid" else asks)[before["venue"]] = before["price"]
        yield rows()
    close()
    yield rows()


def best_quotes(messages: DataFrame) -> DataFrame:
    """The highest bid and the lowest ask standing over all venues after each instant of a symbol.

    A quote replaces what its venues had: its bid that of ``bid_exchange``, its ask that of
    ``ask_exchange``. A price that is NULL, NaN or not above 0 leaves none. Each UTC day begins
    with nothing. Output: ``symbol, timestamp, best_bid, best_ask, spread``.

    A symbol's day is worked through in blocks at the same time. Each block starts from
    the last price of every venue in the blocks before it.
    """
    fields = ("symbol", "bid_exchange", "bid_price", "ask_exchange", "ask_price")
    quotes = quotes_in_order(messages, fields).where(F.col("symbol").isNotNull())
    rows = quotes.select(
        "symbol",
        floor_div("timestamp", BLOCK_SECONDS * NANOS_PER_SECOND).alias("block"),
        "timestamp",
        "bid_exchange",
        standing_price("bid_price").alias("bid"),
        "ask_exchange",
        standing_price("ask_price").alias("ask"),
        _arrival().alias("at"),
    )
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.col("bid_exchange").alias("venue"), F.col("bid").alias("price")),
        F.struct(F.lit("ask").alias("side"), F.col("ask_exchange").alias("venue"), F.col("ask").alias("price")),
    )
    last = rows.select("symbol", "block", "at", F.inline(sides)).groupBy("symbol", "block", "side", "venue")
    last = last.agg(F.max_by("price", "at").alias("price"))
    # Blocks without quotes need no prices to begin with, so each block that has some gets one row.
    by_day = last.repartition("symbol", floor_div("block", _BLOCKS_A_DAY)).sortWithinPartitions("symbol", "block")
    opening = by_day.select("symbol", "block", "side", "venue", "price").mapInArrow(_standing_before, _STANDING)
    # What stood before has no time and so comes first in its block.
    changes = rows.unionByName(opening, allowMissingColumns=True).repartition("symbol", "block")
    ordered = changes.sortWithinPartitions("symbol", "block", "timestamp", "at")
    columns = ("symbol", "block", "timestamp", "bid_exchange", "bid", "ask_exchange", "ask", "standing")
    return ordered.select(*columns).mapInArrow(_best_of_blocks, _BEST)
