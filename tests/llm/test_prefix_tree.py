"""The tree of common beginnings against one built in memory. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotewise.llm import ordering, prefix_tree
from quotewise.llm.ordering import number_rows, rank_list, running

SCHEMA = "conv_id long, turn long, role string, text string, a string, node string, depth string"


def _plain_tree(chats: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] += not children[node]
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    found = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(chats[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        counts = (len(ids), children[node], leaves[node], saved[node])
        found.add((ids[0], len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("small_blocks", [False, True])
def test_tree_matches_one_built_in_memory(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(ordering, "BLOCK", 4)
        monkeypatch.setattr(prefix_tree, "FAMILY", 3)
        monkeypatch.setattr(prefix_tree, "ID_RANGE", 8)
        monkeypatch.setattr(prefix_tree, "rank_list", lambda walk: rank_list(walk, short=30))
    rng = random.Random(3)
    hello = ("user", "Hello é")
    chats = {i: (hello, *[(rng.choice("ua"), rng.choice("xyz") * 3) for _ in range(rng.randrange(5))]) for i in range(60)}
    chats |= {i: chats[0] for i in range(60, 80)} | {100: (), 101: tuple(("", "") for _ in range(30)), 102: (("u", "x"),)}
    rows = [(i, None if n == 0 else n * 3, r or None, t or None, "x", "x", "x") for i, turns in chats.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "u", "no conversation", "x", "x", "x")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    found = [tuple(r) for r in prefix_tree.prefix_tree(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_tree(chats)


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree.prefix_tree(empty).count() == 0
    alone = prefix_tree.prefix_tree(empty, spark.createDataFrame([(5,), (7,), (5,), (None,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(5, 0, None, 2, 0, 1, 0)]


def test_turns_with_one_number_keep_one_order(spark):
    rows = [(c, 1, "u", t, None, None, None) for c, texts in ((1, "abca"), (2, "caab")) for t in texts]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and all(r.n_convs == 2 for r in found)


def test_lists_are_ranked_from_their_end(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    found = {r.id: r.to_end for r in rank_list(links, short=20).collect()}
    assert found == {e: len(order) - at for at, e in enumerate(order)}


def test_numbers_and_totals_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK", 50)
    rows = spark.range(1000).selectExpr("IF(id < 900, 1, id % 7 + 2) AS g", "id % 400 AS x", "id").repartition(5)
    numbered = number_rows(rows, ["g"], [F.col("x"), F.col("id")])
    found = running(numbered.selectExpr("g", "x", "id", "n", "x AS s", "id AS h"), ["g"], "n", sums=["s"], xors=["h"])
    groups = defaultdict(list)
    for r in found.collect():
        groups[r.g].append(r)
    for group in groups.values():
        total = mixed = 0
        for at, r in enumerate(sorted(group, key=lambda r: (r.x, r.id))):
            total, mixed = total + r.x, mixed ^ r.id
            assert (r.n, r.s, r.h) == (at, total, mixed)
