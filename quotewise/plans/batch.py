"""Batch jobs over a dataset folder, one function per query.

Each function takes a SparkSession and the folder holding the tables
(``quote_messages``, ``quote_captures``, ``spread_points``,
``subscriptions``) and returns a DataFrame. Jobs that write tables put them
in fresh folders under the cluster's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions import quotes as fq
from quotewise.operators import messages as msg
from quotewise.operators.latency import quote_delay_stats as quote_delay_stats_of
from quotewise.operators import points as pts
from quotewise.operators import series as ser
from quotewise.operators import spreads as spr
from quotewise.operators import store as sto
from quotewise.operators.subscriptions import subscription_coverage as coverage_of
from quotewise.operators.subscriptions import symbol_subscription as select_subscribed
from quotewise.schema import DEFAULT_MEASUREMENT, DEFAULT_RETENTION_DAYS, DEFAULT_TOPIC, QUOTE_FIELDS
from quotewise.plans.loads import decode_topic_to_tables, load_captures_to_tables, relay_captures
from quotewise.sources import tables
from quotewise.sources.files import new_location
from quotewise.sources.store import POINT_COLUMNS, PointStore
from quotewise.sources.topic import publish, read_topic

# The reporting date the read-side jobs of a dataset are run for.
REPORT_AS_OF = "2026-03-16T00:00:00+00:00"

# Decoding -----------------------------------------------------------------


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value as UTF-8 text, ``raw_value``, with its record key."""
    return msg.payload_decode(tables.read_messages(spark, data_dir))


def quote_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's key and its ten quote fields, parsed permissively."""
    return msg.quote_json_parse(tables.read_messages(spark, data_dir))


def quote_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten quote fields of every record as plain columns, without metadata."""
    return msg.quote_flatten(tables.read_messages(spark, data_dir))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's nanosecond timestamp and its event time, floored to the microsecond."""
    return msg.event_times(tables.read_messages(spark, data_dir))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot give a usable quote, with their reason."""
    return msg.message_quarantine(tables.read_messages(spark, data_dir))


def quote_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole topic into a typed quote table partitioned by event day.

    Unusable records go to a quarantine table beside it. The returned frame
    is the quote table read back.
    """
    out = new_location(spark, "quote_decode")
    quotes_path, _ = decode_topic_to_tables(
        read_topic(spark, path=tables.stream_path(data_dir, tables.QUOTE_MESSAGES)),
        out,
    )
    return spark.read.parquet(quotes_path).select(*msg.RECORD_KEY, *QUOTE_FIELDS, "event_time")


def quote_capture_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load captured quotes, add event time, set rows without time aside, write by day."""
    out = new_location(spark, "quote_capture_load")
    quotes_path, _ = load_captures_to_tables(tables.read_captures(spark, data_dir), out)
    return spark.read.parquet(quotes_path).select(*QUOTE_FIELDS, "event_time")


# Spreads and windows ------------------------------------------------------


def quote_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured quotes with their signed spread."""
    return spr.quote_spread(tables.read_captures(spark, data_dir))


def spread_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event time, spread) of every record: the input of the window aggregate."""
    return spr.spread_ticks(tables.read_messages(spark, data_dir))


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's one-second event-time window."""
    return spr.tumbling_window(tables.read_messages(spark, data_dir), 1)


def spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-second window: min, max and mean spread and quote count over the topic."""
    return spr.spread_stats(tables.read_messages(spark, data_dir), 1)


def min_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest spread of each one-second window."""
    return spread_stats(spark, data_dir).select("window_start", "min_spread")


def max_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest spread of each one-second window."""
    return spread_stats(spark, data_dir).select("window_start", "max_spread")


def avg_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spread of each one-second window."""
    return spread_stats(spark, data_dir).select("window_start", "avg_spread")


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of quotes in each one-second window, NULL spreads included."""
    return spread_stats(spark, data_dir).select("window_start", "sample_size")


def spread_stats_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics over one-minute windows."""
    return spr.spread_stats(tables.read_messages(spark, data_dir), 60)


def spread_stats_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per symbol and one-second window; symbols group exactly, NULL included."""
    return spr.spread_stats(tables.read_messages(spark, data_dir), 1, by=("symbol",))


def spread_stats_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second statistics over typed captured quotes."""
    return spr.window_spread_stats(tables.read_captures(spark, data_dir), 1)


def quote_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time minute: quotes, quotes reaching the topic over 1 s late, early ones, largest delay."""
    return quote_delay_stats_of(tables.read_messages(spark, data_dir), 1.0, 60)


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second statistics as points of the pooled measurement."""
    return pts.metric_points(spread_stats(spark, data_dir), DEFAULT_MEASUREMENT)


# Subscriptions and relay --------------------------------------------------


def symbol_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured quotes of actively subscribed symbols."""
    return select_subscribed(tables.read_captures(spark, data_dir), tables.read_subscriptions(spark, data_dir))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol on either side: subscribed, active, quotes on the topic, latest event time."""
    quotes = msg.decode_quotes(tables.read_messages(spark, data_dir), ("symbol",))
    return coverage_of(quotes, tables.read_subscriptions(spark, data_dir))


def quote_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured quote as one JSON object text, NULL fields written as null."""
    return tables.read_captures(spark, data_dir).select(fq.quote_json().alias("value"))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the topic's values unchanged to a message folder and read the records back."""
    out = new_location(spark, "topic_publish")
    publish(tables.read_messages(spark, data_dir).select("value"), path=out, topic=DEFAULT_TOPIC)
    return spark.read.parquet(out).select("topic", "value")


def quote_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay job: publish captured quotes of active symbols as JSON messages; read them back."""
    out = new_location(spark, "quote_relay")
    relay_captures(tables.read_captures(spark, data_dir), tables.read_subscriptions(spark, data_dir), path=out)
    return spark.read.parquet(out).select("topic", F.col("value").cast("string").alias("value"))


def subscribed_symbol_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-measurement points of active symbols, upserted into a store and read back."""
    messages, subscriptions = tables.read_messages(spark, data_dir), tables.read_subscriptions(spark, data_dir)
    points = pts.subscribed_symbol_points(messages, subscriptions, 1)
    store = PointStore(spark, new_location(spark, "subscribed_symbol_points"))
    store.upsert(points)
    return store.current().select(*POINT_COLUMNS)


# Store and read side ------------------------------------------------------


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store without the versions that are over 30 days old on the reporting date."""
    store = PointStore(spark, new_location(spark, "retention"))
    store.write_versions(tables.read_spread_points(spark, data_dir))
    store.expire(REPORT_AS_OF, DEFAULT_RETENTION_DAYS)
    return store.versions()


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store rewritten with one current row per point and without points past their retention."""
    store = PointStore(spark, new_location(spark, "store_compaction"))
    store.write_versions(tables.read_spread_points(spark, data_dir))
    store.compact(REPORT_AS_OF, DEFAULT_RETENTION_DAYS)
    return store.versions()


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds whose stored point is missing, differs from the topic's quotes or has none."""
    expected = spread_stats(spark, data_dir).withColumnRenamed("window_start", "time")
    versions = tables.read_spread_points(spark, data_dir).where(F.col("measurement") == DEFAULT_MEASUREMENT)
    return sto.audit_points(expected, sto.resolve_versions(versions))


def spread_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from captured quotes: new points replace stored ones.

    The dataset's stored series is loaded into a fresh store, the one-second
    points of the captures are upserted over it (only changed points are
    written), and the current points are returned. In production the upsert
    goes straight into the live store: ``PointStore(spark, path).upsert(points)``.
    """
    store = PointStore(spark, new_location(spark, "spread_backfill"))
    store.write_versions(tables.read_spread_points(spark, data_dir))
    stats = spr.window_spread_stats(tables.read_captures(spark, data_dir), 1)
    store.upsert(pts.metric_points(stats, DEFAULT_MEASUREMENT))
    return store.current().select(*POINT_COLUMNS)


def _current_series(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = tables.read_spread_points(spark, data_dir).where(F.col("measurement") == DEFAULT_MEASUREMENT)
    return ser.metric_select(sto.resolve_versions(versions), DEFAULT_MEASUREMENT)


def metric_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metrics of the pooled series in long form, current versions only."""
    return _current_series(spark, data_dir)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric smoothed over a trailing 15-second time frame."""
    return ser.moving_average(_current_series(spark, data_dir), 15)


def series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each metric over non-overlapping 15-second windows."""
    return ser.series_downsample(_current_series(spark, data_dir), 15)


def spread_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard read side: resolve, expire after 30 days, select, smooth over 15 s."""
    versions = tables.read_spread_points(spark, data_dir).where(F.col("measurement") == DEFAULT_MEASUREMENT)
    current = sto.resolve_versions(versions)
    kept = sto.retention(current, REPORT_AS_OF, DEFAULT_RETENTION_DAYS)
    return ser.moving_average(ser.metric_select(kept, DEFAULT_MEASUREMENT), 15)
