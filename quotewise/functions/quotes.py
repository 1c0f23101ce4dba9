"""Column expressions for decoding quotes and computing spreads.

All helpers return built-in Spark expressions, so they run inside whole-stage
code generation and work the same in batch and streaming plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.schema import QUOTE_SCHEMA

NANOS_PER_MICRO = 1_000
NANOS_PER_SECOND = 1_000_000_000
SECONDS_PER_DAY = 86_400

_PRICE_FIELDS = ("bid_price", "ask_price")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column | str, divisor: int) -> Column:
    """Integer division rounded toward minus infinity, exact for every BIGINT.

    ``div`` truncates toward zero, so negative values with a remainder are
    moved one step down. Nothing here can overflow, even for the smallest
    BIGINT, which matters under ANSI mode.
    """
    x = _col(x)
    d = F.lit(divisor).cast("bigint")
    q = F.call_function("div", x, d)
    return F.when((x < 0) & (F.pmod(x, d) != 0), q - 1).otherwise(q)


def payload_text(value: Column | str = "value") -> Column:
    """A message value's bytes read as UTF-8 text, unchanged. NULL stays NULL."""
    return _col(value).cast(T.StringType())


def quote_schema(fields: Iterable[str] | None = None) -> T.StructType:
    """The quote schema, optionally pruned to ``fields`` (kept in schema order)."""
    if fields is None:
        return QUOTE_SCHEMA
    wanted = set(fields)
    unknown = wanted - set(QUOTE_SCHEMA.fieldNames())
    if unknown:
        raise ValueError(f"unknown quote fields: {sorted(unknown)}")
    return T.StructType([f for f in QUOTE_SCHEMA.fields if f.name in wanted])


def parse_quote(text: Column | str, fields: Iterable[str] | None = None) -> Column:
    """Parse JSON text permissively into a quote struct.

    Keys match case-sensitively, unknown keys are ignored, and a field whose
    JSON value is absent, null, mistyped or out of range is NULL while the
    other fields keep their values. A string field given another JSON value
    holds that value's JSON text. Text that is not one JSON object gives NULL
    fields. Passing only the ``fields`` a job needs keeps the parser from
    materializing the rest. Operators parse through a generator so that the
    parse runs once per record (see ``operators.messages``).
    """
    return F.from_json(_col(text), quote_schema(fields))


def parse_alone(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed with ``schema`` if it is exactly one JSON object in valid UTF-8, else NULL.

    The text is read as ``[text, {"__end": true}]``. Only one whole object
    leaves the marker as the second and last element: further values, a
    stray bracket or trailing text do not. Use the result through a generator,
    so that it is computed once.
    """
    marked = T.StructType([*schema.fields, T.StructField("__end", T.BooleanType())])
    framed = F.concat(F.lit("["), text, F.lit(',{"__end":true}]'))
    values = F.from_json(framed, T.ArrayType(marked), {"allowSingleQuotes": "false"})
    return F.when(F.is_valid_utf8(text), values)


def lone_object(values: Column) -> Column:
    """The object in the result of :func:`parse_alone`, NULL when there is not exactly one."""
    return F.when((F.size(values) == 2) & F.get(values, 1)["__end"], F.get(values, 0))


def strict_price(parsed: Column, text: Column | str, name: str) -> Column:
    """A parsed price, NULL when the JSON held a quoted string.

    The JSON reader turns the strings "NaN" and "Infinity" into doubles; a
    quoted price is a mistyped field, so such values are cleared. The text
    check only runs for the rare non-finite values.
    """
    text = _col(text)
    non_finite = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    # With the bare tokens gone, what is left under the key is the quoted string.
    plain = F.regexp_replace(text, r":\s*[+-]?(NaN|INF|Infinity)", ":null")
    quoted = F.try_variant_get(F.try_parse_json(plain), f"$.{name}", "string").isNotNull()
    return F.when(non_finite & quoted, F.lit(None).cast("double")).otherwise(parsed)


def event_time(nanos: Column | str) -> Column:
    """Epoch nanoseconds to a TIMESTAMP, flooring to the microsecond.

    Integer arithmetic keeps a quote in the last nanoseconds of a second in
    that second; sub-microsecond digits are cut, never rounded up.
    """
    return F.timestamp_micros(floor_div(nanos, NANOS_PER_MICRO))


def window_start_seconds(nanos: Column | str, size_seconds: int = 1) -> Column:
    """Epoch seconds of the epoch-aligned window of ``size_seconds`` holding ``nanos``."""
    return floor_div(nanos, size_seconds * NANOS_PER_SECOND) * F.lit(size_seconds).cast("bigint")


def window_start(nanos: Column | str, size_seconds: int = 1) -> Column:
    """Start of the epoch-aligned ``[start, start + size)`` window as a TIMESTAMP."""
    return F.timestamp_seconds(window_start_seconds(nanos, size_seconds))


def spread(ask: Column | str = "ask_price", bid: Column | str = "bid_price") -> Column:
    """Signed bid-ask spread, ask minus bid, unrounded; NULL if either is NULL."""
    return _col(ask) - _col(bid)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(_col(ts)), SECONDS_PER_DAY).cast("int"))


def quote_json() -> Column:
    """The ten quote columns as one JSON object; NULL fields are written as null.

    Non-finite prices are written as the bare tokens ``NaN``, ``Infinity`` and
    ``-Infinity`` (read back as numbers by Spark and most JSON readers)
    rather than as quoted strings, so parsing the text with the quote schema
    returns the row exactly. Only rows holding such a price are rewritten.
    """
    text = F.to_json(F.struct(*[F.col(n) for n in QUOTE_SCHEMA.fieldNames()]), {"ignoreNullFields": "false"})
    non_finite = F.lit(False)
    for name in _PRICE_FIELDS:
        p = F.col(name)
        non_finite = non_finite | F.coalesce(F.isnan(p) | (F.abs(p) == F.lit(float("inf"))), F.lit(False))
    bare = F.regexp_replace(text, r'"(bid_price|ask_price)":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return F.when(non_finite, bare).otherwise(text)
