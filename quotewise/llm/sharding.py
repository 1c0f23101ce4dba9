"""Assigning documents to shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose size is a
prime. Shards take turns claiming their next free slot until the table is full, so
all get nearly equal parts, and adding or removing one moves few documents.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_table(shards: list[str], size: int = 65_537) -> np.ndarray:
    """The index in ``shards`` that owns each of ``size`` slots; ``size`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shard names must be distinct, and between one and the number of slots")
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at = [xxhash.xxh64_intdigest(name, seed=1) % size for name in shards]
    skip = [xxhash.xxh64_intdigest(name, seed=2) % (size - 1) + 1 for name in shards]
    table, left = [-1] * size, size
    while left:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % size
            table[at[shard]] = shard
            left -= 1
            if not left:
                break
    return np.array(table, np.int32)


def assign_shards(docs: DataFrame, shards: list[str], size: int = 65_537) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, found by the hash of ``doc_id``.

    The table is broadcast: it has ``size`` rows, whatever the input. Rows without a
    ``doc_id`` go by their text, and those without either to one slot.
    Repeated rows share a shard; an empty table gives an empty result.
    """
    owners = ",".join(map(str, fill_table(shards, size)))
    slots = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owners), ",").cast("array<int>")).alias("slot", "owner")
    )
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = slots.select("slot", F.get(names, F.col("owner")).alias("shard"))
    key = F.coalesce(F.xxhash64(F.when(F.col("doc_id").isNotNull(), F.col("doc_id"))), F.lit(0))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(key)
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], size: int = 65_537) -> None:
    """Write ``docs`` as Parquet to a new folder ``path``, one subfolder for each shard."""
    assign_shards(docs, shards, size).drop("slot").write.partitionBy("shard").parquet(path)
