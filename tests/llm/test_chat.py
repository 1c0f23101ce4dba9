"""Chat records of several layouts. All chats are made up for the tests."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotewise.llm.chat import (
    END,
    MIDDLE,
    START,
    canonical_turns,
    chat_digests,
    escape,
    format_chat,
    format_records,
    formatted_text,
    read_chat,
    unescape,
)

ASKED = [("user", "Hi"), ("assistant", "Hello")]
RULED = [("system", "Be brief"), *ASKED]
RECORDS = [
    ({"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}]}, ASKED),
    ({"messages": [{"role": "user", "content": "Hi", "name": "Ann"}, {"role": "tool", "content": None}]}, [ASKED[0], ("tool", "")]),
    ({"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}], "id": 7}, ASKED),
    ({"prompt": "Hi", "response": "Hello"}, ASKED),
    ({"system": "Be brief", "prompt": "Hi", "completion": "Hello", "source": {"url": "x"}}, RULED),
    ({"question": "Hi", "answer": None}, [("user", "Hi"), ("assistant", "")]),
    ({"instruction": "Add", "input": "1 2", "output": "3"}, [("user", "Add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "Hi", "output": "Hello"}, ASKED),
    ({"messages": []}, []),
    ({"messages": None}, []),
    ({"text": "no chat"}, None),
    ({"prompt": "half a record"}, None),
    ({}, None),
]


def test_layouts_give_the_same_turns(spark):
    rows = [(i, json.dumps(record), "x") for i, (record, _) in enumerate(RECORDS)]
    rows += [(100, None, "x"), (101, "not json", "x"), (102, "[1]", "x"), (None, '{"prompt":"é😀","response":"\\u0000"}', None)]
    table = spark.createDataFrame(rows, "id int, record string, turns string")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(table).collect()}
    assert {i: found[i] for i in range(len(RECORDS))} == {i: turns for i, (_, turns) in enumerate(RECORDS)}
    assert [found[i] for i in (100, 101, 102)] == [None] * 3
    assert found[None] == [("user", "é😀"), ("assistant", "\0")]


def test_other_columns_keep_their_values(spark):
    table = spark.createDataFrame([(1, '{"prompt":"a","response":"b"}', "x", "y")], "`a.b` int, record string, _row string, _r string")
    assert [tuple(r)[:3] for r in format_records(table).collect()] == [(1, "x", "y")]
    assert format_records(table.where("false")).count() == 0


PIECES = st.sampled_from([START, MIDDLE, END, "<", "\\", "|", "start|>", "<\\|end|>", "\n", "é😀", "a", "$1", ""])
TEXTS = st.lists(PIECES, max_size=8).map("".join)


@settings(max_examples=5, deadline=None)
@given(chats=st.lists(st.lists(st.tuples(TEXTS | st.just("assistant"), TEXTS), max_size=5), min_size=40, max_size=80))
def test_any_text_survives_the_format(spark, chats):
    table = spark.createDataFrame([(c,) for c in chats], "turns array<struct<role: string, text: string>>")
    rows = table.select("turns", format_chat(F.col("turns")).alias("s"))
    rows = rows.select("turns", "s", formatted_text(F.col("s")).alias("text"))
    for row in rows.select("turns", "s", "text", read_chat(F.col("text")).alias("back")).collect():
        assert row.back == row.turns
        assert sum(row.text.count(marker) for marker in (START, MIDDLE, END)) == 3 * len(row.turns)
        assert sum(s.loss for s in row.s) == sum(t.role == "assistant" for t in row.turns)


def test_escaping_is_reversible_and_leaves_other_texts_alone(spark):
    texts = ["\\### Assistant: </turn> ok", "<\\\\|end|>", START * 3, "a < b | c", "x" * 1_000_000 + END]
    table = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    rows = table.select("t", "e", unescape(F.col("e")).alias("back")).collect()
    assert all(r.back == r.t and START not in r.e and END not in r.e for r in rows)
    assert [r.e == r.t for r in rows] == [True, False, False, True, False]


def test_digests_count_what_is_learnt(spark):
    table = spark.createDataFrame([(1, json.dumps(RECORDS[0][0]))], "conv_id long, record string")
    row = chat_digests(table).first()
    assert (row.n_turns, row.loss_chars, row.formatted_chars) == (2, 5, len("userHiassistantHello") + 2 * len(START + MIDDLE + END))
