"""Building small message and quote tables inside tests.

All quotes and messages built here are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from quotewise.schema import MESSAGE_SCHEMA, QUOTE_SCHEMA

T0_NS = 1_704_067_200_000_000_000  # 2024-01-01 00:00:00 UTC in epoch nanoseconds
T0_US = T0_NS // 1000


def quote_text(bid, ask, ns, **extra) -> str:
    body = {"bid_price": bid, "ask_price": ask, "timestamp": ns}
    body.update(extra)
    return json.dumps(body)


def messages(spark: SparkSession, values: list, partition: int = 0) -> DataFrame:
    """Topic records holding ``values`` (str, bytes or None) at offsets 0, 1, 2, ..."""
    import datetime as dt

    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        rows.append(("raw-data", partition, i, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), raw))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def captures(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, QUOTE_SCHEMA)
