"""Decoding topic messages into typed quotes, and setting bad ones aside."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.quotes import (
    event_time,
    lone_object,
    parse_alone,
    payload_text,
    quote_schema,
    strict_price,
    utc_day,
)
from quotewise.functions.validation import quarantine_reason, typed_fields
from quotewise.schema import QUOTE_FIELDS

RECORD_KEY = ("topic", "partition", "offset")


def _parsed(messages: DataFrame, fields: Iterable[str] | None, keep: Iterable[str]) -> DataFrame:
    """Parse each message once into a struct column ``q`` next to ``keep``.

    A text that is not exactly one JSON object in valid UTF-8 gives NULL
    fields (see ``functions.quotes.parse_alone``). Mistyped fields are NULL
    while the other fields of the object keep their values.

    The parser runs inside a generator over a one-element array, and fields
    are only read from its output. Catalyst would otherwise rewrite each field
    access into its own single-field parse, and would push later filters on
    quote fields (such as a NULL-timestamp filter) beneath the projection,
    parsing every record several times.
    """
    keep = list(keep)
    schema = quote_schema(fields)
    text = payload_text(F.col("value"))
    values = parse_alone(text, schema)
    raw = messages.select(*keep, text.alias("_text"), F.inline(F.array(F.struct(values.alias("_a")))))
    one = raw.select(*keep, "_text", lone_object(F.col("_a")).alias("_q"))
    members = []
    for f in schema.fields:
        member = F.col(f"_q.{f.name}")
        if f.name in ("bid_price", "ask_price"):
            member = strict_price(member, F.col("_text"), f.name)
        members.append(member.alias(f.name))
    return one.select(*keep, F.struct(*members).alias("q"))


def payload_decode(messages: DataFrame) -> DataFrame:
    """Rename the message value to ``raw_value`` and read its bytes as UTF-8 text."""
    return messages.select(*RECORD_KEY, payload_text("value").alias("raw_value"))


def quote_json_parse(messages: DataFrame) -> DataFrame:
    """Record key plus the ten quote fields parsed from each message's JSON text."""
    return _parsed(messages, None, RECORD_KEY).select(*RECORD_KEY, "q.*")


def quote_flatten(messages: DataFrame) -> DataFrame:
    """The ten quote fields as plain columns; message metadata is dropped.

    Records whose value is not a JSON object give ten NULL fields and are kept.
    """
    return _parsed(messages, None, ()).select("q.*")


def event_times(messages: DataFrame) -> DataFrame:
    """Record key, the integer ``timestamp_ns`` of each message and its ``event_time``.

    Only the timestamp is parsed. NULL (absent, mistyped, beyond 64 bits, or
    not a JSON object) gives NULL.
    """
    parsed = _parsed(messages, ("timestamp",), RECORD_KEY)
    return parsed.select(
        *RECORD_KEY,
        F.col("q.timestamp").alias("timestamp_ns"),
        event_time(F.col("q.timestamp")).alias("event_time"),
    )


def decode_quotes(messages: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Typed quotes with event time for every record whose timestamp is usable.

    Output: topic, partition, offset, the quote fields (all ten by default)
    and ``event_time``. Records without a JSON object or without an integer
    timestamp are absent; see :func:`message_quarantine` for those.
    """
    names = list(QUOTE_FIELDS) if fields is None else [f for f in QUOTE_FIELDS if f in set(fields) | {"timestamp"}]
    parsed = _parsed(messages, names, RECORD_KEY)
    return parsed.select(
        *RECORD_KEY,
        *[F.col(f"q.{n}").alias(n) for n in names],
        event_time(F.col("q.timestamp")).alias("event_time"),
    ).where(F.col("timestamp").isNotNull())


def quotes_in_order(messages: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Quotes with a usable timestamp and what orders those of one instant: ``broker_time``, partition, offset.

    Output: topic, partition, offset, ``broker_time`` (when the broker appended the record)
    and the quote fields asked for, ``timestamp`` among them.
    """
    names = None if fields is None else {*fields, "timestamp"}
    parsed = _parsed(messages.withColumnRenamed("timestamp", "broker_time"), names, (*RECORD_KEY, "broker_time"))
    return parsed.select(*RECORD_KEY, "broker_time", "q.*").where(F.col("timestamp").isNotNull())


def with_event_day(quotes: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add the UTC day of ``time_col`` as ``event_day``, the partition column of quote tables."""
    return quotes.withColumn("event_day", utc_day(time_col))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Records that cannot give a usable quote, with the first reason each.

    Output: topic, partition, offset, reason. Reasons are ``null_value``,
    ``not_object``, ``no_timestamp`` and ``bad_field``; valid records are
    absent.
    """
    # The parsed value is produced by a generator so that it is computed once
    # and not re-evaluated by each of the checks that read it.
    parsed = messages.select(*RECORD_KEY, "value", F.inline(F.array(F.struct(typed_fields("value").alias("_t")))))
    reasons = parsed.select(*RECORD_KEY, quarantine_reason("value", F.col("_t")).alias("reason"))
    return reasons.where(F.col("reason").isNotNull())
