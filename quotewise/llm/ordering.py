"""Positions and running totals over rows in order, without one task for a whole group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.common import save_and_read

#: Rows of one group that running totals handle together.
BLOCK = 65_536
#: A list of at most this many elements is ranked by one task.
SHORT_LIST = 65_536


def number_rows(rows: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "n") -> DataFrame:
    """``rows`` with their number from 0 within their group of ``by``, in ``order``.

    Rows are sorted over all tasks; each task numbers its share and adds the
    rows of the group that earlier shares hold.
    """
    placed = rows.repartitionByRange(*by, *order).withColumn("_share", F.spark_partition_id())
    placed = save_and_read(placed, "shares")
    sizes = placed.groupBy(*by, "_share").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*by, "_share", F.sum("_size").over(earlier).alias("_before")).where("_before > 0")
    at = F.row_number().over(Window.partitionBy(*by, "_share").orderBy(*order)).cast("long") - 1
    numbered = placed.withColumn("_at", at).join(before, [*by, "_share"], "left")
    return numbered.select(*rows.columns, (F.col("_at") + F.coalesce("_before", F.lit(0))).alias(name))


def running(
    rows: DataFrame, by: Sequence[str], position: str, sums: Sequence[str] = (), xors: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with ``sums`` and ``xors`` replaced by their totals up to and with the row.

    ``position`` numbers the rows of each group of ``by`` without gaps, so that blocks of
    ``BLOCK`` positions can be added up on their own and then shifted by the blocks before.
    """
    totals = {**{c: (F.sum, Column.__add__) for c in sums}, **{c: (F.bit_xor, Column.bitwiseXOR) for c in xors}}
    blocks = rows.withColumn("_block", F.floor(F.col(position) / BLOCK))
    whole = blocks.groupBy(*by, "_block").agg(*[f(c).alias(f"_{c}") for c, (f, _) in totals.items()])
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select(*by, "_block", *[f(f"_{c}").over(earlier).alias(f"_{c}") for c, (f, _) in totals.items()])
    within = Window.partitionBy(*by, "_block").orderBy(position)
    shifted = blocks.withColumns({c: f(c).over(within) for c, (f, _) in totals.items()})
    # Only groups longer than a block have anything to add.
    shifted = shifted.join(before.where("_block > 0"), [*by, "_block"], "left")
    return shifted.select(
        *[
            totals[c][1](F.col(c), F.coalesce(f"_{c}", F.lit(0))).alias(c) if c in totals else F.col(c)
            for c in rows.columns
        ]
    )


def _rank_short(links: DataFrame) -> DataFrame:
    """Steps to the end of a list short enough for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, following, steps = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            following += batch.column(1).to_pylist()
            steps += batch.column(2).to_pylist()
        before = {after: at for at, after in enumerate(following)}
        to_end, at, passed = np.zeros(len(ids), np.int64), before.get(None), 0
        while at is not None:
            passed += steps[at]
            to_end[at] = passed
            at = before.get(ids[at])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(to_end)], names=["id", "to_end"])

    return links.select("id", "next", "steps").coalesce(1).mapInArrow(run, "id long, to_end long")


def _coin(element: str, tossed: int) -> Column:
    return F.xxhash64(element, F.lit(tossed)).bitwiseAND(1)


def rank_list(links: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """``id`` and ``to_end``, the number of elements from it to the end, itself included.

    ``links`` has ``id`` and ``next`` of every element of one linked list; the last one's
    ``next`` is null. In each round, an element whose coin shows 0 takes in the next one if
    its coin shows 1, which removes about a quarter of the list. When at most ``short``
    elements are left, one task ranks them, and those taken in follow, latest first.
    """
    left = save_and_read(links.select("id", "next", F.lit(1).cast("long").alias("steps")), "links")
    taken = []
    while left.count() > short:
        takes = F.col("next").isNotNull() & (_coin("id", len(taken)) == 0) & (_coin("next", len(taken)) == 1)
        takers = left.where(takes).select(F.col("id").alias("taker"), F.col("next").alias("id"), F.col("steps").alias("more"))
        met = save_and_read(left.withColumn("takes", takes).join(takers, "id", "left"), "links")
        taken.append(met.where("taker IS NOT NULL").select("id", "next", "steps"))
        left = met.where("taker IS NOT NULL OR NOT takes").select(
            F.coalesce("taker", "id").alias("id"), "next", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        )
    ranked = _rank_short(left)
    for part in reversed(taken):
        ranked = save_and_read(ranked, "ranks")
        ahead = ranked.select(F.col("id").alias("next"), "to_end")
        found = part.join(ahead, "next", "left")
        ranked = ranked.unionByName(
            found.select("id", (F.col("steps") + F.coalesce("to_end", F.lit(0))).alias("to_end"))
        )
    return ranked
