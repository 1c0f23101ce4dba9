"""Reading the tables of a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``: the topic mirror ``quote_messages``, the captured quotes
``quote_captures``, the stored series ``spread_points`` and the
``subscriptions`` of the relay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotewise.schema import MESSAGE_SCHEMA, QUOTE_SCHEMA, SUBSCRIPTION_SCHEMA, VERSION_SCHEMA

QUOTE_MESSAGES = "quote_messages"
QUOTE_CAPTURES = "quote_captures"
SPREAD_POINTS = "spread_points"
SUBSCRIPTIONS = "subscriptions"
EVENTS = "events"

SCHEMAS: dict[str, T.StructType] = {
    QUOTE_MESSAGES: MESSAGE_SCHEMA,
    QUOTE_CAPTURES: QUOTE_SCHEMA,
    SPREAD_POINTS: VERSION_SCHEMA,
    SUBSCRIPTIONS: SUBSCRIPTION_SCHEMA,
}


def table_file(name: str) -> str:
    return f"{name}.parquet"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{table_file(name)}"


def stream_path(base: str, name: str) -> str:
    """The table's path as a pattern, which a stream accepts for a file and for a folder of files alike."""
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset folder ``base`` with its fixed schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """The topic mirror."""
    return read_table(spark, base, QUOTE_MESSAGES)


def read_captures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, QUOTE_CAPTURES)


def read_spread_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SPREAD_POINTS)


def read_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SUBSCRIPTIONS)
