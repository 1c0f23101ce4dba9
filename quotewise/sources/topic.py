"""The message topic: reading it as a table or stream, and publishing to it.

With a Kafka bootstrap address the topic is a Kafka topic. Without one, a
folder of Parquet message files stands in for it, with the same columns a
Kafka reader returns (``topic, partition, offset, timestamp, value``); the
file stream source then plays the broker, and its checkpoint records which
files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotewise.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA
from quotewise.sources.files import read_files_stream

MESSAGE_COLUMNS = tuple(MESSAGE_SCHEMA.fieldNames())


def read_topic(
    spark: SparkSession,
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    file_glob: str | None = None,
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
    stream: bool = True,
) -> DataFrame:
    """The topic as an unbounded (``stream=True``) or bounded table.

    Every record appears once, value as raw bytes, NULL values included.
    ``starting_offsets`` applies to Kafka; a file folder is read from its
    first file. ``max_per_trigger`` bounds a micro-batch (offsets for Kafka,
    files for a folder). ``min_partitions`` spreads each batch over at least
    that many tasks for parsing: the Kafka reader splits large offset ranges
    (no shuffle), while a folder's rows are dealt round-robin (a shuffle, worth
    it when the folder holds fewer files than the cluster has cores).
    """
    if bootstrap_servers:
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if stream and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", int(min_partitions))
        return reader.load().select(*MESSAGE_COLUMNS)
    if path is None:
        raise ValueError("give either bootstrap_servers or the path of a message folder")
    if stream:
        records = read_files_stream(spark, MESSAGE_SCHEMA, path, file_glob, max_per_trigger)
    else:
        reader = spark.read.schema(MESSAGE_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        records = reader.parquet(path)
    if min_partitions:
        records = records.repartition(int(min_partitions))
    return records.select(*MESSAGE_COLUMNS)


def _records(values: DataFrame, topic: str) -> DataFrame:
    # Unkeyed records: only the value, as bytes, and the topic name are written.
    # Offsets and append times belong to the target; a folder leaves them out.
    return values.select(F.lit(topic).alias("topic"), F.col("value").cast("binary").alias("value"))


def publish(
    values: DataFrame,
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Append each row's ``value`` as one unkeyed record to ``topic``.

    Without a broker the records are appended as Parquet files to ``path``.
    Values are written unchanged and a repeated value is published again.
    """
    records = _records(values, topic)
    if bootstrap_servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
        return
    if path is None:
        raise ValueError("give either bootstrap_servers or the path of a message folder")
    records.write.mode("append").parquet(path)


def publish_stream(
    values: DataFrame,
    checkpoint: str,
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataStreamWriter:
    """A stream writer that publishes each new ``value`` as an unkeyed record.

    The checkpoint makes the relay exactly-once for the file sink and
    at-least-once for Kafka. Start it with ``.start()`` after choosing a trigger.
    """
    records = _records(values, topic)
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if bootstrap_servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    if path is None:
        raise ValueError("give either bootstrap_servers or the path of a message folder")
    return writer.format("parquet").option("path", path)
