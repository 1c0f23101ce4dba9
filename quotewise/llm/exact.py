"""Exact deduplication of texts by recipes of content-defined chunks.

Texts are cut where their content says so, each chunk gets an identifier, and two
texts are equal when their lists of identifiers are. Chunks travel once, to
check that equal identifiers mean equal bytes; after that only the lists move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import save_and_read, text_or_empty

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: A random number for each byte value, for the rolling hash.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def cut(data: bytes, least: int = 1024, most: int = 16_384, bits: int = 12) -> list[bytes]:
    """Chunks of ``data``, cut where a hash of the last 16 bytes begins with ``bits`` zero bits.

    Every chunk but the last has between ``least`` and ``most`` bytes.
    """
    if len(data) <= least:
        return [data]
    h = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        h[width:] += h[:-width] << np.uint32(width)
    chunks, start = [], 0
    for end in (np.flatnonzero(h >> np.uint32(32 - bits) == 0) + 1).tolist() + [len(data)]:
        while end - start > most:
            chunks.append(data[start : start + most])
            start += most
        if end - start >= least or end == len(data):
            chunks.append(data[start:end])
            start = end
    return [c for c in chunks if c]


def _recipes(docs: DataFrame, hash_bits: int) -> DataFrame:
    """``doc_id``, digest and list of chunk identifiers of every normalised text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().translate(LOWER) for t in batch.column(1)]
            recipes = [[_identifier(c, hash_bits) for c in cut(t)] for t in texts]
            digests = [hashlib.sha256(t).hexdigest() for t in texts]
            columns = [batch.column(0), pa.array(digests), pa.array(recipes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_sha256", "recipe"])

    return docs.mapInArrow(run, "doc_id long, text_sha256 string, recipe array<long>")


def _identifier(chunk: bytes, hash_bits: int) -> int:
    return xxhash.xxh3_64_intdigest(chunk) >> (64 - hash_bits)


def _chunks(docs: DataFrame, hash_bits: int) -> DataFrame:
    """``chunk`` and ``content`` of every chunk, repeats within a batch left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list({c for t in batch.column(1) for c in cut(t.as_py().translate(LOWER))})
            columns = [pa.array([_identifier(c, hash_bits) for c in found], pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "content"])

    return docs.mapInArrow(run, "chunk long, content binary")


def find_copies(docs: DataFrame, hash_bits: int = 63) -> DataFrame:
    """One row for every row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A to Z; null counts as empty.
    Of equal texts the row with the largest ``doc_id`` is kept; of rows that share
    that, too, exactly one. Null ids come last. An identifier that stands for
    different chunks is not trusted: texts with such a chunk are told apart
    by their digest as well.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    recipes = save_and_read(_recipes(rows, hash_bits).withColumn("row", F.monotonically_increasing_id()), "recipes")
    shared = _chunks(rows, hash_bits).distinct().groupBy("chunk").count().where("count > 1").select("chunk")
    doubtful = (
        recipes.select("row", F.explode("recipe").alias("chunk"))
        .join(shared, "chunk", "left_semi")
        .select("row", F.lit(True).alias("doubtful"))
        .distinct()
    )
    known = recipes.join(doubtful, "row", "left").withColumn(
        "proof", F.when(F.col("doubtful"), F.col("text_sha256")).otherwise("")
    )
    groups = known.groupBy("recipe", "proof").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    return known.join(groups, ["recipe", "proof"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
