"""Column-level building blocks: decoding, event time, spreads, validation."""

from quotewise.functions.quotes import (
    event_time,
    floor_div,
    parse_quote,
    payload_text,
    quote_json,
    quote_schema,
    spread,
    utc_day,
    window_start,
    window_start_seconds,
)
from quotewise.functions.validation import quarantine_reason

__all__ = [
    "event_time",
    "floor_div",
    "parse_quote",
    "payload_text",
    "quarantine_reason",
    "quote_json",
    "quote_schema",
    "spread",
    "utc_day",
    "window_start",
    "window_start_seconds",
]
