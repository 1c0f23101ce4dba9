"""Schemas and fixed names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten quote fields, in the order the relay writes them.
QUOTE_FIELDS = (
    "symbol",
    "bid_exchange",
    "bid_price",
    "bid_size",
    "ask_exchange",
    "ask_price",
    "ask_size",
    "conditions",
    "tape",
    "timestamp",
)

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bid_exchange", T.StringType()),
        T.StructField("bid_price", T.DoubleType()),
        T.StructField("bid_size", T.IntegerType()),
        T.StructField("ask_exchange", T.StringType()),
        T.StructField("ask_price", T.DoubleType()),
        T.StructField("ask_size", T.IntegerType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
        T.StructField("tape", T.StringType()),
        # Event time in epoch nanoseconds.
        T.StructField("timestamp", T.LongType()),
    ]
)

# Records as a topic reader returns them (the Kafka source columns we use).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The four metrics of one window, in output order.
METRICS = ("min_spread", "max_spread", "avg_spread", "sample_size")

POINT_SCHEMA = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("min_spread", T.DoubleType()),
        T.StructField("max_spread", T.DoubleType()),
        T.StructField("avg_spread", T.DoubleType()),
        T.StructField("sample_size", T.LongType()),
    ]
)

# A stored point version: a point plus the batch that wrote it.
VERSION_SCHEMA = T.StructType(list(POINT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])

SUBSCRIPTION_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Defaults of the pipeline.
DEFAULT_TOPIC = "raw-data"
DEFAULT_MEASUREMENT = "testmeasurement"
DEFAULT_WINDOW = "1 second"
DEFAULT_WATERMARK = "1 second"
DEFAULT_RETENTION_DAYS = 30
DEFAULT_SMOOTHING_SECONDS = 15
