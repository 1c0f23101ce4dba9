"""Properties over generated quotes: round trips and batch-split independence."""

import math
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotewise.functions.quotes import quote_json
from quotewise.operators.messages import quote_flatten
from quotewise.operators.spreads import spread_stats
from quotewise.sources.topic import read_topic
from quotewise.streaming.stats import run_stats_stream, stats_result
from tests.compare import assert_same_rows, spark_rows
from tests.helpers import T0_NS, captures, messages, quote_text

text = st.one_of(st.none(), st.text(max_size=6))
price = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
size = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
quote = st.tuples(
    text, text, price, size, text, price, size,
    st.one_of(st.none(), st.lists(st.text(max_size=3), max_size=3)),
    text, st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
)


def _canon(rows):
    return sorted(repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)) for r in rows)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(quote, min_size=1, max_size=12))
def test_decoding_undoes_encoding(spark, rows):
    df = captures(spark, rows)
    encoded = df.select(quote_json().cast("binary").alias("value"))
    assert _canon(spark_rows(quote_flatten(encoded))) == _canon(spark_rows(df))


# (second 0-5, 1/64 price steps for exact sums, or None for a missing time)
tick = st.tuples(st.one_of(st.none(), st.integers(0, 5_999_999_999)), st.integers(-8, 40))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(tick, min_size=1, max_size=6), min_size=1, max_size=4))
def test_any_batch_split_gives_the_batch_result(spark, batches):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = os.path.join(scratch, "topic")
    for i, batch in enumerate(batches):
        values = [quote_text(1.0, 1.0 + s / 64, None if t is None else T0_NS + t) for t, s in batch]
        messages(spark, values, partition=i).coalesce(1).write.mode("append").parquet(topic)
    out = os.path.join(scratch, "out")
    run_stats_stream(read_topic(spark, path=topic, max_per_trigger=1), "update", out, os.path.join(scratch, "ck"))
    expected = spread_stats(spark.read.parquet(topic), 1, with_end=True)
    assert_same_rows(spark_rows(stats_result(spark, out, "update")), spark_rows(expected), "split")
    if any(t is not None for b in batches for t, _ in b):
        assert stats_result(spark, out, "update").agg(F.sum("sample_size")).first()[0] == sum(
            1 for b in batches for t, _ in b if t is not None
        )
