"""Window statistics on hand-built quotes: window edges, NULLs, NaN, repeats."""

import math

from pyspark.sql import functions as F

from quotewise.operators.spreads import spread_stats, tumbling_window
from tests.helpers import T0_NS, T0_US, messages, quote_text


def _by_second(df):
    rows = df.select(F.unix_micros("window_start").alias("us"), "min_spread", "max_spread", "avg_spread", "sample_size").collect()
    return {(r.us - T0_US) // 1_000_000: (r.min_spread, r.max_spread, r.avg_spread, r.sample_size) for r in rows}


def test_window_edges_nulls_and_repeats(spark):
    values = [
        quote_text(100.0, 100.25, T0_NS),  # start of a window is inclusive
        quote_text(100.0, 100.75, T0_NS + 999_999_999),  # last nanosecond stays in second 0
        quote_text(100.5, 100.25, T0_NS + 1_000_000_000),  # end is exclusive; negative spread kept
        quote_text(100.0, None, T0_NS + 1_500_000_000),  # counted, not averaged
        quote_text(None, None, T0_NS + 3_000_000_000),  # only NULL spreads: NULL metrics
        quote_text(0.0, 100.0, T0_NS + 4_000_000_000),  # zero bid kept
        quote_text(0.0, 100.0, T0_NS + 4_000_000_000),  # a repeat counts twice
        quote_text(100.0, 101.0, None),  # no time: dropped
    ]
    got = _by_second(spread_stats(messages(spark, values)))
    assert got == {
        0: (0.25, 0.75, 0.5, 2),
        1: (-0.25, -0.25, -0.25, 2),
        3: (None, None, None, 1),
        4: (100.0, 100.0, 100.0, 2),
    }


def test_nan_ranks_above_numbers(spark):
    values = [
        '{"bid_price": 1, "ask_price": NaN, "timestamp": %d}' % T0_NS,
        quote_text(1.0, 2.0, T0_NS + 1),
        '{"bid_price": 1, "ask_price": NaN, "timestamp": %d}' % (T0_NS + 1_000_000_000),
    ]
    got = _by_second(spread_stats(messages(spark, values)))
    mn, mx, avg, n = got[0]
    assert mn == 1.0 and math.isnan(mx) and math.isnan(avg) and n == 2
    mn, mx, avg, n = got[1]
    assert math.isnan(mn) and math.isnan(mx) and n == 1


def test_negative_and_extreme_times_floor(spark):
    values = [
        quote_text(1.0, 2.0, -1),  # one nanosecond before the epoch: second -1
        quote_text(1.0, 2.0, -9_223_372_036_854_775_808),  # smallest BIGINT does not overflow
        quote_text(1.0, 2.0, 9_223_372_036_854_775_807),
    ]
    df = tumbling_window(messages(spark, values))
    got = sorted(r.s for r in df.select(F.unix_seconds("window_start").alias("s")).collect())
    assert got == [-9_223_372_037, -1, 9_223_372_036]


def test_minute_windows_sum_their_seconds(spark):
    values = [quote_text(1.0, 1.0 + i / 64, T0_NS + i * 7_000_000_000) for i in range(30)]
    msgs = messages(spark, values)
    minute = spread_stats(msgs, 60).orderBy("window_start").collect()
    seconds = spread_stats(msgs, 1).collect()
    assert sum(r.sample_size for r in minute) == sum(r.sample_size for r in seconds) == 30
    first_minute = [r for r in seconds if r.window_start < minute[1].window_start]
    assert minute[0].min_spread == min(r.min_spread for r in first_minute)
