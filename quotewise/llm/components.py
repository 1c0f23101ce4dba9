"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import save_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``edges``.

    ``edges`` has ``a`` and ``b``, in either order. Each step takes the least
    root among neighbours, then the root of that root, and is saved, so the
    number of steps grows with the logarithm of a component's width.
    """
    both = edges.select("a", "b").unionAll(edges.select("b", "a")).distinct()
    both = save_and_read(both, "edges")
    roots = save_and_read(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("near")
        )
        found = roots.join(near, "node").withColumn("next", F.least("root", "near"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        moved = found.join(above, "next").select("node", "root", F.least("next", "above").alias("new"))
        moved = save_and_read(moved, "roots")
        done = moved.where("new < root").isEmpty()
        roots = moved.select("node", F.col("new").alias("root"))
        if done:
            return roots
