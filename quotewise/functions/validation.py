"""Validation of topic messages: why a record cannot give a usable quote.

The message text is parsed once, as a struct whose quote fields are all typed
VARIANT. A VARIANT field accepts any JSON value, so the parse only fails on
text that is not exactly one JSON object. The
VARIANT of each field then tells its JSON type (string, integer, decimal,
double, boolean, array, object or null), so a quoted number or a string in
place of a list is told apart from the real thing without leaving the JVM.
The reader accepts NaN and Infinity as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.functions.quotes import _col, lone_object, parse_alone, payload_text
from quotewise.schema import QUOTE_FIELDS

# Reasons, in the order they are tested; the first that applies is reported.
NULL_VALUE = "null_value"
NOT_OBJECT = "not_object"
NO_TIMESTAMP = "no_timestamp"
BAD_FIELD = "bad_field"
REASONS = (NULL_VALUE, NOT_OBJECT, NO_TIMESTAMP, BAD_FIELD)

_STRING_FIELDS = ("symbol", "bid_exchange", "ask_exchange", "tape")
_PRICE_FIELDS = ("bid_price", "ask_price")
_SIZE_FIELDS = ("bid_size", "ask_size")
TYPED_SCHEMA = T.StructType([T.StructField(f, T.VariantType()) for f in QUOTE_FIELDS])


def typed_fields(value: Column | str = "value") -> Column:
    """The message text parsed by :func:`parse_alone`, with VARIANT fields."""
    return parse_alone(payload_text(_col(value)), TYPED_SCHEMA)


def _type_of(field: Column) -> Column:
    """VARIANT type name; NULL when the key is absent, VOID for JSON null."""
    return F.schema_of_variant(field)


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == F.lit("VOID"))


def _is_integer(t: Column) -> Column:
    # Integers that fit 64 bits are typed BIGINT; wider ones become DECIMAL(p,0).
    return t == F.lit("BIGINT")


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def quarantine_reason(value: Column | str = "value", fields: Column | None = None) -> Column:
    """The first reason a message value cannot give a usable quote, else NULL.

    * ``null_value``: the record has no value.
    * ``not_object``: the value is not exactly one JSON object in valid UTF-8.
    * ``no_timestamp``: no integer ``timestamp`` within 64 bits.
    * ``bad_field``: another quote key holds a wrong type: strings for symbol,
      exchanges and tape; numbers (NaN allowed) for prices; integers within
      32 bits for sizes; an array of strings for conditions. JSON null is
      always allowed and unknown keys are ignored. Keys are case-sensitive.

    ``fields`` may pass the value already parsed by :func:`typed_fields`;
    the checks read it a dozen times, so a plan should compute it once.
    """
    value = _col(value)
    parsed = typed_fields(value) if fields is None else fields
    q = lone_object(parsed)
    is_object = q.isNotNull()
    has_timestamp = _is_integer(_type_of(q.getField("timestamp")))

    checks = []
    for key in _STRING_FIELDS:
        t = _type_of(q.getField(key))
        checks.append(_absent_or_null(t) | (t == F.lit("STRING")))
    for key in _PRICE_FIELDS:
        t = _type_of(q.getField(key))
        checks.append(_absent_or_null(t) | _is_number(t))
    for key in _SIZE_FIELDS:
        t = _type_of(q.getField(key))
        fits = F.try_variant_get(q.getField(key), "$", "int").isNotNull()
        checks.append(_absent_or_null(t) | (_is_integer(t) & fits))
    conditions = q.getField("conditions")
    t = _type_of(conditions)
    elements = F.try_variant_get(conditions, "$", "array<variant>")
    strings_only = ~F.exists(elements, lambda x: F.coalesce(F.schema_of_variant(x), F.lit("VOID")) != "STRING")
    checks.append(_absent_or_null(t) | (t.startswith("ARRAY") & strings_only))
    # A field of which the reader can make nothing, such as an object that repeats a key, is NULL like an absent one.
    unread = F.array_compact(F.array(*[F.when(q.getField(f).isNull(), F.lit(f)) for f in QUOTE_FIELDS]))
    keys = F.map_keys(F.from_json(payload_text(value), "map<string,string>"))
    checks.append(~F.when(F.size(unread) > 0, F.coalesce(F.arrays_overlap(unread, keys), F.lit(False))).otherwise(False))
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c

    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_OBJECT))
        .when(~F.coalesce(has_timestamp, F.lit(False)), F.lit(NO_TIMESTAMP))
        .when(~F.coalesce(all_ok, F.lit(False)), F.lit(BAD_FIELD))
    )
