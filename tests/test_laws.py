"""Laws the jobs satisfy, checked on the dataset tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quotewise.functions.quotes import quote_json
from quotewise.operators.messages import decode_quotes, quote_flatten
from quotewise.plans import batch
from quotewise.sources import tables
from tests.compare import spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables in the test data folder")
    return path


def test_window_counts_add_up_to_the_quotes(spark, data_dir):
    stats = batch.spread_stats(spark, data_dir)
    total = stats.agg(F.sum("sample_size")).first()[0]
    assert total == decode_quotes(tables.read_messages(spark, data_dir), ("timestamp",)).count()
    assert stats.where("sample_size < 1").count() == 0
    assert stats.where("NOT isnan(min_spread) AND NOT isnan(max_spread) AND min_spread > max_spread").count() == 0


def test_minutes_aggregate_their_seconds(spark, data_dir):
    seconds = batch.spread_stats(spark, data_dir).withColumn(
        "minute", F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / 60) * 60)
    )
    rolled = seconds.groupBy("minute").agg(
        F.sum("sample_size").alias("n"), F.min("min_spread").alias("mn")
    )
    minutes = batch.spread_stats_minute(spark, data_dir)
    joined = minutes.join(rolled, minutes["window_start"] == rolled["minute"], "full_outer")
    assert joined.where("minute IS NULL OR window_start IS NULL OR n <> sample_size").count() == 0
    assert joined.where("NOT (min_spread <=> mn)").count() == 0


def test_encoding_the_capture_table_round_trips(spark, data_dir):
    caps = tables.read_captures(spark, data_dir)
    decoded = quote_flatten(caps.select(quote_json().cast("binary").alias("value")))

    def canon(rows):
        return sorted(repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)) for r in rows)

    assert canon(spark_rows(decoded)) == canon(spark_rows(caps))
