"""Reports on prices and feeds: bounds, round trips, and independence from batches. All quotes are made up."""

import json
import math
import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from quotewise.operators import captures as cap
from quotewise.operators import market
from quotewise.operators.outages import feed_outages, quote_slots
from quotewise.operators.quantiles import day_quantiles, spread_summaries
from quotewise.schema import VERSION_SCHEMA
from quotewise.sources.history import QuoteHistory
from quotewise.sources.lines import read_point_lines, write_point_lines
from quotewise.sources.topic import read_topic
from quotewise.streaming import boards, late
from tests.compare import assert_same_rows, spark_rows
from tests.helpers import T0_NS, captures, messages

SECOND = 1_000_000_000


def test_quantiles_keep_their_bound_in_any_order(spark):
    rng = random.Random(1)
    values = {"HOT": [rng.lognormvariate(0, 2) for _ in range(30_000)], "FEW": [0.5, 0.25], "SAME": [1.0] * 500}
    rows = [(s, v, T0_NS + rng.randrange(86_400) * SECOND) for s, spreads in values.items() for v in spreads]
    texts = [json.dumps({"symbol": s, "bid_price": 0, "ask_price": v, "timestamp": t}) for s, v, t in rows]
    later = spread_summaries(messages(spark, texts[20_000:]))
    summaries = spread_summaries(messages(spark, texts[:20_000])).unionByName(later).orderBy(F.rand(2))
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 40_000
    found = {r.symbol: r for r in day_quantiles(summaries, {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    for symbol, spreads in values.items():
        row, n = found[symbol], len(spreads)
        assert row.quotes == n
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in spreads
            assert sum(v < value for v in spreads) <= (share + 0.01) * n
            assert sum(v <= value for v in spreads) >= (share - 0.01) * n


def test_lines_read_back_as_the_points(spark, scratch):
    import datetime as dt

    nan, inf = float("nan"), float("inf")
    metrics = [(0.1 + 0.2, -0.0, 5e-324), (nan, inf, -inf), (None, None, None), (1e300, -1.7976931348623157e308, 1 / 3)]
    names = ["plain", "a b,c", "back\\slash\\", "\\, \\ =", "é😀 i=1i"]
    start = dt.datetime(1969, 12, 31, 23, 59, 59, 123456, tzinfo=dt.timezone.utc)
    rows = [
        (name, start + dt.timedelta(days=30 * i), *m, i, 1) for name in names for i, m in enumerate(metrics)
    ]
    write_point_lines(spark.createDataFrame(rows, VERSION_SCHEMA), f"{scratch}/lines")
    expected = [
        (r[0], r[1], *[v if v is not None and math.isfinite(v) else None for v in r[2:5]], r[5]) for r in rows
    ]
    found = read_point_lines(spark, f"{scratch}/lines")
    schema = found.drop("line").schema
    assert_same_rows(spark_rows(found.drop("line")), spark_rows(spark.createDataFrame(expected, schema)))
    line = found.where("measurement = 'a b,c' AND sample_size = 2").first().line
    assert line == f"a\\ b\\,c sample_size=2i {int((start.timestamp() + 60 * 86400) * 1e6) * 1000}"


def _topic_in_files(spark, scratch, n=3000, files=4):
    """Quotes in shuffled event order, in several files of one folder."""
    rng = random.Random(7)
    texts = []
    for _ in range(n):
        quote = {"symbol": rng.choice(["A", "B", "b ", None]), "timestamp": T0_NS + rng.randrange(4000) * SECOND * 3}
        quote |= {"bid_price": rng.choice([None, 1.0, 2.0]), "ask_price": rng.choice([2.0, 3.0, None, 50.0])}
        texts.append(json.dumps(quote))
    records = messages(spark, texts)
    for i in range(files):
        records.where(F.col("offset") % files == i).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    return records


def test_boards_do_not_depend_on_batches_or_restarts(spark, scratch):
    records = _topic_in_files(spark, scratch)
    norms = spark.createDataFrame([("A", 0.5), ("B", 10.0)], "symbol string, norm double")
    jobs = {
        "latest": (boards.latest_quotes_stream, (), boards.latest_quotes),
        "outages": (boards.feed_outages_stream, (), boards.recorded_outages),
        "alerts": (boards.spread_alerts_stream, (norms,), boards.spread_alerts),
    }
    for name, (start, extra, read) in jobs.items():
        results = []
        for files, batches in ((None, 1), (1, 4)):
            out = f"{scratch}/{name}-{batches}"
            stream = read_topic(spark, path=f"{scratch}/topic", max_per_trigger=files)
            for _ in range(2):  # The second run finds nothing new.
                query = start(stream, *extra, f"{out}/r", f"{out}/c", trigger={"availableNow": True}, state_partitions=2)
                query.awaitTermination()
            results.append(spark_rows(read(spark, f"{out}/r")))
        assert results[0] and len(results[0]) == len(set(map(str, results[0])))
        assert_same_rows(results[1], results[0], name)
    assert_same_rows(spark_rows(feed_outages(quote_slots(records))), spark_rows(boards.recorded_outages(spark, f"{scratch}/outages-1/r")))


def test_merging_again_adds_no_quote(spark, scratch):
    nan = float("nan")
    rows = [
        ("A", "V", 0.0, 1, "N", nan, 2, ["R", "Y"], "C", T0_NS),
        ("A", "V", -0.0, 1, "N", nan, 2, ["R", "Y"], "C", T0_NS),
        ("A", "V", 0.0, 1, "N", nan, 2, ["Y", "R"], "C", T0_NS),
        (None, None, None, None, None, None, None, None, None, T0_NS),
        (None, None, None, None, None, None, None, [], None, T0_NS),
        ("A", None, None, None, None, None, None, None, None, None),
    ]
    quotes = captures(spark, rows)
    history = QuoteHistory(spark, f"{scratch}/history")
    history.merge(quotes, "in_topic")
    first = history.quotes().collect()
    assert len(first) == 4 and all(r.in_topic and not r.in_captures for r in first)
    history.merge(quotes.union(quotes), "in_topic")
    assert history.quotes().count() == 4
    assert spark.read.parquet(history.path).count() == 4
    history.merge(quotes.limit(1), "in_captures")
    assert sorted(r.in_captures for r in history.quotes().collect()) == [False, False, False, True]


def _random_quotes(n):
    rng = random.Random(11)
    for i in range(n):
        price = [rng.choice([None, 0, -1, float("nan"), 1.5, 2.5, 3.5]) for _ in "ba"]
        venue = [rng.choice(["V", "N", None, "Q"]) for _ in "ba"]
        yield i, rng.choice("AB"), T0_NS + rng.randrange(200) * 1500 * SECOND, price, venue


def test_standing_prices_cross_blocks_but_not_days(spark):
    """Best quotes against a plain walk through the quotes, over blocks in which some venues are silent."""
    quotes = list(_random_quotes(600))
    texts = [
        json.dumps({"symbol": s, "timestamp": t, "bid_price": p[0], "ask_price": p[1], "bid_exchange": v[0], "ask_exchange": v[1]})
        for _, s, t, p, v in quotes
    ]
    expected, standing = {}, defaultdict(dict)
    for _, symbol, time, prices, venues in sorted(quotes, key=lambda q: (q[2], q[0])):
        sides = [standing[symbol, time // (86_400 * SECOND), side] for side in "ba"]
        for side, price, venue in zip(sides, prices, venues):
            side[venue] = price if price is not None and price > 0 else None
        live = [[p for p in side.values() if p is not None] for side in sides]
        expected[symbol, time] = max(live[0], default=None), min(live[1], default=None)
    found = {(r.symbol, r.timestamp): (r.best_bid, r.best_ask) for r in market.best_quotes(messages(spark, texts)).collect()}
    assert found == expected


def test_blocks_without_quotes_get_no_standing_prices():
    names = ["symbol", "block", "side", "venue", "price"]
    last = [("A", 1, "bid", "V", 1.0), ("A", 1, "ask", None, 2.0), ("A", 90, "bid", "V", None)]
    last += [("A", 95, "bid", "N", 3.0), ("A", 96, "bid", "V", 4.0), ("B", 97, "bid", "V", 5.0)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows]) for rows in (last[:2], last[2:])]
    found = [tuple(r.values()) for b in market._standing_before(iter(batches)) for r in b.to_pylist()]
    bid, ask = {"side": "bid", "venue": "V", "price": 1.0}, {"side": "ask", "venue": None, "price": 2.0}
    assert found == [("A", 90, [bid, ask]), ("A", 95, [ask])]


def test_captures_are_found_however_old_and_repeats_change_nothing(spark):
    rng = random.Random(12)
    times = [T0_NS + rng.randrange(100) * 1300 * SECOND for _ in range(80)]
    kept = [(rng.choice("ABC"), t, rng.choice([None, 1.0, 2.0, float("nan")])) for t in times]
    table = captures(spark, [(s, None, 1.0, None, None, a, None, None, None, t) for s, t, a in kept * 2])
    asked = [(rng.choice("ABD"), T0_NS - SECOND + rng.randrange(150) * 1300 * SECOND) for _ in range(200)]
    texts = [json.dumps({"symbol": s, "timestamp": t}) for s, t in asked]
    found = {r.offset: r for r in cap.capture_comparison(messages(spark, texts), table).collect()}
    assert len(found) == len(asked)
    for at, (symbol, time) in enumerate(asked):
        newest = max((t for s, t, _ in kept if s == symbol and t <= time), default=None)
        spreads = [a - 1 for s, t, a in kept if s == symbol and t == newest and a is not None]
        smallest = min(spreads, key=lambda v: (math.isnan(v), v), default=None)
        row = found[at]
        assert row.capture_timestamp == newest
        assert str(row.capture_spread) == str(smallest)


def test_even_and_odd_medians(spark):
    rows = [("a", v) for v in (4.0, 1.0, 1.0, 3.0)] + [("b", 2.0), ("b", None), (None, 5.0)]
    found = market.exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()
    assert {r.g: (r.n, r.median) for r in found} == {"a": (4, 2.0), "b": (1, 2.0), None: (1, 5.0)}


def test_late_quotes_and_closed_seconds_do_not_depend_on_batches(spark, scratch):
    """Against a plain walk through each partition, with the job stopped and started again in between."""
    rng = random.Random(13)
    times = [[T0_NS + (i // 4 + rng.choice([0, 0, 0, -1, -3, 2])) * SECOND + rng.randrange(SECOND) for i in range(120)] for _ in "ab"]
    spreads = [[rng.choice([None, 0.5, 0.25, -1.0]) for _ in range(120)] for _ in "ab"]
    expected, windows, newest = {}, defaultdict(list), [None, None]
    for p in (0, 1):
        for i, (t, s) in enumerate(zip(times[p], spreads[p])):
            second = t // SECOND
            if newest[p] is not None and (second + 1) * SECOND <= newest[p] - SECOND:
                expected[p, i] = (second, s, newest[p])
            else:
                windows[p, second].append(s)
            newest[p] = max(t, newest[p] or t)
    assert len(expected) > 5
    closed = {k: v for k, v in windows.items() if (k[1] + 2) * SECOND <= newest[k[0]]}

    def add_files(first, last, step):
        for i in range(first, last, step):
            for p in (0, 1):
                texts = [
                    json.dumps({"bid_price": 0 if s is not None else None, "ask_price": s, "timestamp": t})
                    for t, s in zip(times[p], spreads[p])
                ]
                rows = messages(spark, texts, p).where(F.col("offset").between(i, min(last, i + step) - 1))
                rows.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    def run():
        topic = read_topic(spark, path=f"{scratch}/topic", max_per_trigger=3)
        args = (f"{scratch}/results", f"{scratch}/checkpoint")
        late.late_quotes_stream(topic, *args, trigger={"availableNow": True}, state_partitions=2).awaitTermination()

    add_files(0, 70, 35)
    run()
    add_files(70, 120, 50)
    run()
    found = late.late_quotes(spark, f"{scratch}/results").withColumn("second", F.unix_seconds("window_start")).collect()
    assert {(r.partition, r.offset): (r.second, r.spread, r.newest_before) for r in found} == expected
    assert len(found) == len(expected)
    stats = late.closed_window_stats(spark, f"{scratch}/results").withColumn("second", F.unix_seconds("window_start")).collect()
    assert {(r.partition, r.second): r.sample_size for r in stats} == {k: len(v) for k, v in closed.items()}
    for r in stats:
        known = [s for s in closed[r.partition, r.second] if s is not None]
        mean = sum(known) / len(known) if known else None
        assert (r.min_spread, r.max_spread) == (min(known, default=None), max(known, default=None))
        assert r.avg_spread == mean or math.isclose(r.avg_spread, mean)


def test_newest_timestamps_pass_from_block_to_block(spark):
    rng = random.Random(14)
    rows = [("t", 0, i, rng.randrange(1000) + i) for i in range(300) if i % 7]
    quotes = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp long")
    clocks = spark.createDataFrame([("t", 0, 500), ("t", 1, 9999)], "topic string, partition int, newest long")
    found = {r.offset: r.newest_before for r in late.with_newest_before(quotes, clocks, 16).collect()}
    assert found == {o: max([500, *(t for *_, other, t in rows if other < o)]) for *_, o, _ in rows}
