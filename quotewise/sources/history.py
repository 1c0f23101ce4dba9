"""The quote history: every distinct quote once, with the feeds that held it.

Layout: ``<path>/event_day=YYYY-MM-DD/part-*.parquet``. Merging appends the quotes that a
feed had not given before; reading merges what is left of repeats, as after a
replayed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.functions.quotes import event_time, utc_day
from quotewise.operators.store import changed_points
from quotewise.schema import QUOTE_FIELDS, QUOTE_SCHEMA
from quotewise.sources.files import read_if_present, rebalanced_for_write

FEEDS = ("in_topic", "in_captures")
_STORED = T.StructType(
    [*QUOTE_SCHEMA.fields, *[T.StructField(f, T.BooleanType()) for f in FEEDS], T.StructField("event_day", T.DateType())]
)


class QuoteHistory:
    """Distinct quotes on a shared file system.

    Quotes are the same if all ten fields are: NULL equals NULL, NaN equals NaN and 0
    equals -0; lists compare in order and strings exactly. Quotes without a
    timestamp are left out.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, quotes: DataFrame, feed: str) -> None:
        """Add the quotes that ``feed``, one of ``FEEDS``, has not given yet. Only their days are read."""
        new = quotes.where(F.col("timestamp").isNotNull()).select(*QUOTE_FIELDS).distinct()
        new = new.withColumn("event_day", utc_day(event_time("timestamp"))).persist()
        try:
            days = [row[0] for row in new.select("event_day").distinct().collect()]
            known = read_if_present(self.spark, self.path, _STORED).where(F.col("event_day").isin(days) & F.col(feed))
            added = changed_points(new, known.select(*new.columns))
            added = added.withColumns({f: F.lit(f == feed) for f in FEEDS})
            rebalanced_for_write(added, "event_day").write.mode("append").partitionBy("event_day").parquet(self.path)
        finally:
            new.unpersist()

    def quotes(self) -> DataFrame:
        """The ten fields of each quote, its ``event_time``, and for each feed whether it held the quote."""
        stored = read_if_present(self.spark, self.path, _STORED)
        merged = stored.groupBy(*QUOTE_FIELDS).agg(*[F.bool_or(f).alias(f) for f in FEEDS])
        return merged.select(*QUOTE_FIELDS, event_time("timestamp").alias("event_time"), *FEEDS)
