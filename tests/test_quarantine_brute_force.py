"""The quarantine against a direct classification with Python's json module."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotewise.operators.messages import message_quarantine
from tests.helpers import messages

KEYS = ["symbol", "bid_exchange", "bid_price", "bid_size", "ask_exchange", "ask_price", "ask_size", "conditions", "tape", "timestamp"]

json_value = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**70), 2**70),
    st.floats(allow_nan=True, allow_infinity=False),
    st.text(max_size=4),
    st.lists(st.one_of(st.text(max_size=2), st.integers(0, 3), st.none()), max_size=3),
    st.dictionaries(st.text(max_size=2), st.integers(0, 3), max_size=2),
)
good_value = {
    "symbol": st.text(max_size=4),
    "bid_exchange": st.text(max_size=1),
    "ask_exchange": st.text(max_size=1),
    "tape": st.sampled_from(["A", "B", "C"]),
    "bid_price": st.floats(allow_nan=True, allow_infinity=False),
    "ask_price": st.integers(-5, 500),
    "bid_size": st.integers(-(2**31), 2**31 - 1),
    "ask_size": st.integers(0, 9),
    "conditions": st.lists(st.text(max_size=2), max_size=3),
    "timestamp": st.integers(-(2**63), 2**63 - 1),
}


@st.composite
def message(draw):
    kind = draw(st.integers(0, 9))
    if kind == 0:
        return draw(
            st.sampled_from(
                [None, "", "  ", "not json", "[1]", '{"symbol": ', "5", '"x"', "null", "{} x",
                 '{"timestamp": 1}{"a": 1}', '{"timestamp": 1},{"a": 1}', '{"timestamp": 1} \n']
            )
        )
    obj = {}
    for k in KEYS:
        if draw(st.integers(0, 5)) == 0:
            continue
        obj[k] = draw(json_value) if draw(st.integers(0, 7)) == 0 else draw(good_value[k])
    if draw(st.booleans()):
        obj["BID_PRICE"] = draw(json_value)
    return json.dumps(obj)


def classify(text):
    if text is None:
        return "null_value"
    try:
        o = json.loads(text)
    except ValueError:
        return "not_object"
    if not isinstance(o, dict):
        return "not_object"

    def is_int(v, bits):
        return isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)

    if not is_int(o.get("timestamp"), 64):
        return "no_timestamp"
    for k in ("symbol", "bid_exchange", "ask_exchange", "tape"):
        if o.get(k) is not None and not isinstance(o[k], str):
            return "bad_field"
    for k in ("bid_price", "ask_price"):
        v = o.get(k)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "bad_field"
    for k in ("bid_size", "ask_size"):
        if o.get(k) is not None and not is_int(o[k], 32):
            return "bad_field"
    c = o.get("conditions")
    if c is not None and (not isinstance(c, list) or not all(isinstance(x, str) for x in c)):
        return "bad_field"
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message(), min_size=1, max_size=40))
def test_quarantine_matches_direct_classification(spark, values):
    got = {r.offset: r.reason for r in message_quarantine(messages(spark, values)).collect()}
    expected = {i: classify(v) for i, v in enumerate(values) if classify(v) is not None}
    assert got == expected
