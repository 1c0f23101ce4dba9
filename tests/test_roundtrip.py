"""Encoding quotes as JSON messages and reading them back."""

import math

from pyspark.sql import functions as F

from quotewise.functions.quotes import quote_json
from quotewise.operators.messages import quote_flatten
from quotewise.operators.subscriptions import symbol_subscription
from quotewise.plans.loads import relay_messages
from quotewise.sources.topic import publish, read_topic
from tests.compare import spark_rows
from tests.helpers import captures, messages

# Made-up captured quotes, with NULLs, NaN, an empty list, repeats and odd symbols.
ROWS = [
    ("ZQXT", "V", 100.0, 3, "N", 100.25, 2, ["R"], "C", 1704067200100000000),
    ("ZQXT", "V", 100.0, 3, "N", 100.25, 2, ["R"], "C", 1704067200100000000),
    ("zqxt", None, 0.0, None, "Q", float("nan"), 1, [], "A", -5),
    ("ZQXT ", "P", 1e-300, 2147483647, "P", -0.0, -2147483648, ["R", "Y"], None, None),
    (None, "ü", None, 1, "\"\\", None, 1, None, "B", 9223372036854775807),
    ("café 板", "N", 1.5, 1, "N", 1.25, 1, ["中"], "C", 1),
]


def _flat_rows(df):
    return [tuple((("nan",) if isinstance(v, float) and math.isnan(v) else v) for v in r) for r in spark_rows(df)]


def test_json_encode_round_trip(spark):
    df = captures(spark, ROWS)
    encoded = df.select(quote_json().alias("value"))
    decoded = quote_flatten(encoded.select(F.col("value").cast("binary").alias("value")))
    assert sorted(map(repr, _flat_rows(decoded))) == sorted(map(repr, _flat_rows(df)))
    # NULL fields are written, not omitted.
    assert all(v.count(":") >= 10 for v in [r.value for r in encoded.collect()])


def test_relay_publishes_subscribed_quotes_only(spark, scratch):
    subs = spark.createDataFrame(
        [("ZQXT", "iex", "testmeasurement", True), ("zqxt", "iex", "spread_zqxt", False)],
        "symbol string, feed string, measurement string, active boolean",
    )
    df = captures(spark, ROWS)
    publish(relay_messages(df, subs), path=f"{scratch}/topic")
    back = read_topic(spark, path=f"{scratch}/topic", stream=False)
    assert {r.topic for r in back.collect()} == {"raw-data"}
    decoded = quote_flatten(back.select("value"))
    assert sorted(map(repr, _flat_rows(decoded))) == sorted(map(repr, _flat_rows(symbol_subscription(df, subs))))
    assert decoded.count() == 2


def test_publish_keeps_values_and_nulls(spark, scratch):
    values = ['{"a": 1}', None, "", '{"a": 1}']
    publish(messages(spark, values).select("value"), path=f"{scratch}/topic")
    back = read_topic(spark, path=f"{scratch}/topic", stream=False)
    got = sorted((r.value is None, bytes(r.value or b"")) for r in back.collect())
    assert got == sorted((v is None, (v or "").encode()) for v in values)


def test_relay_stream_over_new_capture_files(spark, scratch):
    from quotewise.plans.loads import relay_stream
    from quotewise.schema import QUOTE_SCHEMA
    from quotewise.sources.files import read_files_stream

    subs = spark.createDataFrame([("ZQXT", "iex", "testmeasurement", True)], "symbol string, feed string, measurement string, active boolean")
    folder = f"{scratch}/captures"
    captures(spark, ROWS[:3]).coalesce(1).write.mode("append").parquet(folder)
    captures(spark, ROWS[3:]).coalesce(1).write.mode("append").parquet(folder)

    def run():
        stream = read_files_stream(spark, QUOTE_SCHEMA, folder)
        relay_stream(stream, subs, f"{scratch}/ck", path=f"{scratch}/topic").trigger(availableNow=True).start().awaitTermination()

    run()
    captures(spark, ROWS[:1]).coalesce(1).write.mode("append").parquet(folder)  # a new file arrives
    run()
    back = quote_flatten(spark.read.parquet(f"{scratch}/topic").select("value"))
    expected = symbol_subscription(captures(spark, ROWS + ROWS[:1]), subs)
    assert sorted(map(repr, _flat_rows(back))) == sorted(map(repr, _flat_rows(expected)))
