"""The tree of common beginnings of conversations, and what sharing them saves.

Each distinct sequence of first turns is a node. A walk around the tree passes every
node twice, on entering and on leaving its subtree, so sums over a subtree are
differences of running totals along the walk. The walk is a linked list whose
ranking gives each passage its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import save_and_read
from quotewise.llm.ordering import number_rows, rank_list, running

#: Children of one node that meet their parent in one group of a join.
FAMILY = 4096
#: Conversation ids that are written as one text.
ID_RANGE = 65_536


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth``, the keys of each prefix (``a, b``) and of the one before, and the size of its last text.

    A prefix is known by the sum (XOR) of two 64-bit hashes of each of its turns and their
    places, so every turn also knows the prefix before it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    numbered = number_rows(slim, ["conv_id"], order, "depth").withColumn("depth", F.col("depth") + 1)
    own = numbered.select(
        "conv_id", "depth", "size", F.xxhash64("depth", "a").alias("own_a"), F.xxhash64("depth", "b").alias("own_b")
    )
    summed = running(own.withColumns({"a": F.col("own_a"), "b": F.col("own_b")}), ["conv_id"], "depth", xors=["a", "b"])
    before = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"before_{c}") for c in "ab"]
    none = F.lit(0).cast("long")
    roots = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", none.alias("depth"), none.alias("a"), none.alias("b"),
        F.lit(None).cast("long").alias("before_a"), F.lit(None).cast("long").alias("before_b"), none.alias("size"),
    )
    return summed.select("conv_id", "depth", "a", "b", *before, "size").unionByName(roots)


def _ends(prefixes: DataFrame) -> DataFrame:
    """``a, b`` and ``ends_sha256``: the digest of the ids of the conversations that end there, ascending.

    Ids are first joined in ranges, each a bounded text; a digest then reads those in
    order, one at a time.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"))
    texts = last.groupBy("a", "b", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(*node, digest.hexdigest())])

    ordered = texts.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids")
    return ordered.mapInArrow(run, "a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["a", "b", "ends_sha256"])


def _group(node: str) -> Column:
    return F.floor(F.col(node) / FAMILY)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their number of children, the first of them, their parent and whether they are its last child.

    Nodes are numbered parent by parent, so siblings follow each other. A node meets its
    children in groups of at most ``FAMILY``.
    """
    families = nodes.where("before_a IS NOT NULL").groupBy(F.col("before_a").alias("a"), F.col("before_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.min("node").alias("first_child"), F.max("node").alias("last_child")
    )
    known = save_and_read(nodes.join(families, ["a", "b"], "left"), "nodes")
    parents = known.where("n_children IS NOT NULL").select(
        F.col("a").alias("before_a"),
        F.col("b").alias("before_b"),
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
        F.col("last_child").alias("last_sibling"),
        F.explode(F.sequence(_group("first_child"), _group("last_child"))).alias("_group"),
    )
    return known.withColumn("_group", _group("node")).join(parents, ["before_a", "before_b", "_group"], "left").drop("_group")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``. Turns go by ``turn``, nulls first; those with the
    same number in an order that depends on their content alone. A null role or text is
    empty. Rows without a ``conv_id`` belong to no conversation. ``conversations`` names all ids,
    if some have no turns; without any conversation there is no node.

    A node is known by ``conv_id``, the smallest of the conversations that begin so, and
    ``depth``, its number of turns. It has ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens``
    (UTF-8 bytes saved by storing each turn of its subtree once rather than for every
    conversation) and ``ends_sha256``, the digest of the conversations that end there.
    """
    prefixes = save_and_read(_prefixes(turns, turns if conversations is None else conversations), "prefixes")
    nodes = prefixes.groupBy("a", "b", "before_a", "before_b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size")
    )
    order = [F.col(c).asc_nulls_first() for c in ("before_a", "before_b", "a", "b")]
    nodes = save_and_read(_with_parents(number_rows(nodes, [], order, "node")), "nodes")

    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    inside = F.coalesce(F.col("first_child") * 2, leave)
    onward = F.when(F.col("node") < F.col("last_sibling"), (F.col("node") + 1) * 2).otherwise(F.col("parent") * 2 + 1)
    saved = (F.col("n_convs") - 1) * F.col("size")
    leaf = F.col("n_children").isNull().cast("long")
    none = F.lit(0).cast("long")
    steps = F.array(
        F.struct(enter.alias("id"), inside.alias("next"), leaf.alias("leaves"), saved.alias("saved")),
        F.struct(leave.alias("id"), onward.alias("next"), none.alias("leaves"), none.alias("saved")),
    )
    walk = nodes.select(F.inline(steps))
    placed = rank_list(walk).join(walk.select("id", "leaves", "saved"), "id")
    # Counted from the end of the walk, a subtree lies between leaving and entering it.
    totals = running(placed, [], "to_end", sums=["leaves", "saved"])
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    subtrees = totals.groupBy(F.floor(F.col("id") / 2).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens")
    )
    found = nodes.join(subtrees, "node").join(_ends(prefixes), ["a", "b"], "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", none).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
