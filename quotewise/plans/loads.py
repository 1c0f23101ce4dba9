"""Loading jobs: topic to typed quote tables, captures to typed tables, captures to topic.

Typed quote tables are partitioned by UTC event day. Records or rows that
cannot give a usable quote are written to a quarantine table beside them
instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.quotes import event_time, quote_json
from quotewise.operators import messages as msg
from quotewise.operators.subscriptions import symbol_subscription
from quotewise.schema import DEFAULT_TOPIC, QUOTE_FIELDS
from quotewise.sources.files import rebalanced_for_write
from quotewise.sources.topic import publish, publish_stream


def decode_topic_to_tables(messages: DataFrame, out: str, checkpoint: str | None = None) -> tuple[str, str]:
    """Decode a message stream into ``<out>/quotes`` and ``<out>/quarantine``.

    Quotes keep their record key, the ten fields and ``event_time`` and are
    partitioned by ``event_day``; quarantined records keep their key and
    reason. Each table is written by its own stream into a Parquet file sink,
    whose commit log makes it exactly-once: running the job again over the
    same offsets adds nothing, and a replayed batch is not stored twice.
    Runs until the input available now is consumed.
    """
    quotes_path, quarantine_path = f"{out}/quotes", f"{out}/quarantine"
    checkpoint = checkpoint or f"{out}/_checkpoints"
    quotes = msg.with_event_day(msg.decode_quotes(messages))
    queries = [
        rebalanced_for_write(quotes, "event_day")
        .writeStream.format("parquet")
        .option("path", quotes_path)
        .option("checkpointLocation", f"{checkpoint}/quotes")
        .partitionBy("event_day")
        .trigger(availableNow=True)
        .start(),
        msg.message_quarantine(messages)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start(),
    ]
    for query in queries:
        query.awaitTermination()
    return quotes_path, quarantine_path


def load_captures_to_tables(captures: DataFrame, out: str) -> tuple[str, str]:
    """Write captured quotes with event time to ``<out>/quotes`` by event day.

    Rows without a timestamp go to ``<out>/quarantine`` unchanged. Nothing
    else is cleaned: NULL fields, NaN and crossed prices stay as they are.
    Both tables are new: the job refuses to write over an existing folder.
    """
    quotes_path, quarantine_path = f"{out}/quotes", f"{out}/quarantine"
    rows = captures.select(*QUOTE_FIELDS)
    timed = rows.where(F.col("timestamp").isNotNull()).withColumn("event_time", event_time("timestamp"))
    typed = msg.with_event_day(timed)
    rebalanced_for_write(typed, "event_day").write.partitionBy("event_day").parquet(quotes_path)
    rows.where(F.col("timestamp").isNull()).write.parquet(quarantine_path)
    return quotes_path, quarantine_path


def relay_messages(captures: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Captured quotes of actively subscribed symbols as JSON message values."""
    return symbol_subscription(captures.select(*QUOTE_FIELDS), subscriptions).select(quote_json().alias("value"))


def relay_captures(
    captures: DataFrame,
    subscriptions: DataFrame,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Publish every captured quote of an active symbol as one unkeyed JSON record."""
    publish(relay_messages(captures, subscriptions), bootstrap_servers=bootstrap_servers, path=path, topic=topic)


def relay_stream(
    captures: DataFrame,
    subscriptions: DataFrame,
    checkpoint: str,
    *,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
):
    """Stream writer relaying new capture files as they arrive; call ``.start()``."""
    return publish_stream(
        relay_messages(captures, subscriptions), checkpoint, bootstrap_servers=bootstrap_servers, path=path, topic=topic
    )
