"""Parsing topic messages: permissive typing, strict keys, quarantine reasons."""

import math

from quotewise.operators.messages import message_quarantine, payload_decode, quote_flatten, quote_json_parse
from tests.helpers import T0_NS, messages, quote_text

BASE = '"bid_price":1,"ask_price":2,"timestamp":%d' % T0_NS


def _parsed(spark, values):
    return [r.asDict() for r in quote_json_parse(messages(spark, values)).orderBy("offset").collect()]


def test_field_typing(spark):
    values = [
        "{%s,\"extra\":1}" % BASE,  # unknown key ignored
        "{%s,\"bid_size\":3000000000}" % BASE,  # size beyond 32 bits
        "{%s,\"conditions\":\"R\"}" % BASE,  # conditions not a list
        '{"bid_price":"1.5","ask_price":2,"timestamp":%d}' % T0_NS,  # quoted price
        '{"BID_PRICE":1,"ask_price":2,"timestamp":%d}' % T0_NS,  # key in upper case
        '{"bid_price":1,"ask_price":NaN,"timestamp":%d}' % T0_NS,  # NaN price
        '{"bid_price":1,"ask_price":2,"timestamp":"2024-01-01T00:00:00Z"}',  # ISO time
        '{"bid_price":"NaN","ask_price":"Infinity","timestamp":%d}' % T0_NS,  # quoted non-finite prices
        '{"symbol":12,"tape":true,"bid_exchange":[1],"timestamp":5}',  # non-string values keep JSON text
        '{"timestamp":1.5}',  # a fraction is no integer
    ]
    rows = _parsed(spark, values)
    assert [r["bid_price"] for r in rows[:5]] == [1.0, 1.0, 1.0, None, None]
    assert rows[1]["bid_size"] is None and rows[1]["ask_price"] == 2.0
    assert rows[2]["conditions"] is None and rows[2]["timestamp"] == T0_NS
    assert math.isnan(rows[5]["ask_price"])
    assert rows[6]["timestamp"] is None and rows[6]["bid_price"] == 1.0
    assert rows[7]["bid_price"] is None and rows[7]["ask_price"] is None
    assert (rows[8]["symbol"], rows[8]["tape"], rows[8]["bid_exchange"]) == ("12", "true", "[1]")
    assert rows[9]["timestamp"] is None


def test_not_an_object_gives_null_fields(spark):
    values = ["[{%s}]" % BASE, "not json", "{}", "", None, '{"symbol": ']
    flat = quote_flatten(messages(spark, values)).collect()
    assert len(flat) == len(values)
    assert all(all(v is None for v in r) for r in flat)


def test_payload_text_is_unchanged(spark):
    # Made-up note text with non-ASCII words, surrounding spaces kept.
    values = ['  {"note": "café 板"}  ', "", None]
    got = [r.raw_value for r in payload_decode(messages(spark, values)).orderBy("offset").collect()]
    assert got == values


def test_quarantine_reasons(spark):
    values = [
        None,
        "",
        "not json",
        "[{%s}]" % BASE,
        "{%s} trailing" % BASE,
        "{%s}{\"a\":1}" % BASE,
        b"\xff\xfe{}",  # made-up bytes that are not UTF-8
        "{}",
        '{"timestamp":"2024-01-01T00:00:00Z"}',
        '{"timestamp":99999999999999999999}',
        '{"timestamp":1.5}',
        '{"bid_price":"1.5","timestamp":5}',
        '{"bid_size":3000000000,"timestamp":5}',
        '{"conditions":"R","timestamp":5}',
        '{"conditions":["R",1],"timestamp":5}',
        '{"symbol":12,"timestamp":5}',
        '{"bid_price":true,"timestamp":5}',
        # Made-up objects that repeat a key.
        '{"symbol":{"a":1,"a":2},"timestamp":5}',
        '{"bid_price":NaN,"tape":{"a":1,"a":2},"timestamp":5}',
        # Valid records: NaN price, nulls, unknown and upper-case keys.
        '{"bid_price":NaN,"ask_price":null,"BID_PRICE":"x","symbol":null,"conditions":[],"timestamp":5}',
        '{"note":{"symbol":1,"symbol":2},"timestamp":5}',
        '{"bid_price":1,"ask_price":2e3,"bid_size":-2147483648,"conditions":["R","Y"],"timestamp":-5}',
    ]
    got = {r.offset: r.reason for r in message_quarantine(messages(spark, values)).collect()}
    expected = ["null_value"] + ["not_object"] * 6 + ["no_timestamp"] * 4 + ["bad_field"] * 8
    assert got == dict(enumerate(expected))


def test_decoded_and_quarantined_split_the_topic(spark):
    from quotewise.operators.messages import decode_quotes

    values = ["{%s}" % BASE, "{}", None, '{"bid_price":"x","timestamp":5}']
    msgs = messages(spark, values)
    decoded = {r.offset for r in decode_quotes(msgs).collect()}
    quarantined = {r.offset: r.reason for r in message_quarantine(msgs).collect()}
    # A record with a usable time but a mistyped field is decoded and also flagged.
    assert decoded == {0, 3}
    assert quarantined == {1: "no_timestamp", 2: "null_value", 3: "bad_field"}


def test_extra_text_or_bad_bytes_give_no_quote(spark):
    values = [
        "{%s} trailing" % BASE,
        "{%s}{\"a\":1}" % BASE,
        "{%s},{\"a\":1}" % BASE,
        "{%s}  \n" % BASE,  # trailing white space is fine
        b'{"bid_price":1,"ask_price":2,"timestamp":5,"note":"\xff"}',  # made-up bytes that are not UTF-8
    ]
    rows = _parsed(spark, values)
    assert [r["timestamp"] for r in rows] == [None, None, None, T0_NS, None]


def test_only_one_whole_json_object_is_a_quote(spark):
    """Deliberately malformed texts, made up for the test."""
    from quotewise.operators.messages import decode_quotes, message_quarantine

    good = quote_text(1.0, 2.0, T0_NS)
    bad = [good + "]", good + "] junk", "{'timestamp':5}", good + good, f"{good},{good}", f"[{good}]", "null", "5", good + ","]
    df = messages(spark, [good, *bad])
    assert [r.offset for r in decode_quotes(df).collect()] == [0]
    reasons = {r.offset: r.reason for r in message_quarantine(df).collect()}
    assert reasons == {i: "not_object" for i in range(1, len(bad) + 1)}


def test_nan_price_beside_a_nested_key_of_the_same_name(spark):
    from quotewise.operators.messages import decode_quotes

    texts = ['{"x":{"bid_price":"a"},"bid_price":NaN,"timestamp":5}', '{"bid_price":"NaN","timestamp":5}']
    prices = [r.bid_price for r in decode_quotes(messages(spark, texts)).orderBy("offset").collect()]
    assert prices[0] != prices[0] and prices[1] is None
