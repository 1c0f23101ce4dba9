"""Joining texts by the Jaccard similarity of their word shingles.

Texts that agree in a band of MinHash values meet in a bucket. There, further
values are compared step by step; a pair is dropped as soon as it is very
unlikely, given the matches so far, to reach the threshold. What is left is
verified on the full sets. Buckets are worked through in tiles of bounded size, which
give back link counts and components, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import save_and_read, text_or_empty
from quotewise.llm.components import connected_components
from quotewise.llm.shingles import SHINGLE_WORDS, MinHash, shingles_of, words_of

#: A pair at 0.8 shares a band with probability 0.99995; more similar ones nearly always do.
BANDS, ROWS = 25, 5
#: Texts and words of a tile's side.
TILE_TEXTS, TILE_WORDS = 512, 400_000


def least_matches(threshold: float, tolerance: float, step: int = 25) -> dict[int, int]:
    """For each number of compared values, the matches a pair needs to stay.

    With a uniform prior, ``m`` matches of ``n`` leave the similarity a Beta
    distribution, whose chance to exceed the threshold is that of at most ``m``
    successes in ``n + 1`` trials at the threshold.
    """

    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if chance(m, n) >= tolerance) for n in range(step, BANDS * ROWS + 1, step)}


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: digests of the text and of its words, number of words, and a key for each band."""
    schema = "doc_id long, text_sha256 string, words binary, n_words long, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(BANDS * ROWS)
        mix = np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            digests, keys, counts, bands = [], [], [], []
            for text in batch.column(1):
                text = text.as_py()
                words = words_of(text)
                digests.append(hashlib.sha256(text).hexdigest())
                keys.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None)
                counts.append(len(words))
                key = np.zeros(BANDS, np.uint64)
                for part in minhash(shingles_of(words)).reshape(BANDS, ROWS).astype(np.uint64).T:
                    key = (key ^ part) * mix
                    key ^= key >> np.uint64(29)
                bands.append(key.view(np.int64) if words else None)
            columns = [
                batch.column(0),
                pa.array(digests),
                pa.array(keys, pa.binary()),
                pa.array(counts, pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_sha256", "words", "n_words", "bands"])

    return docs.mapInArrow(run, schema)


def _compare_tiles(members: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Per text and tile: documents it links to, and the first text it is connected with there."""
    needed = least_matches(threshold, tolerance)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        first_side = (table["side"].to_numpy() == table["low"].to_numpy()) if table.num_rows else np.zeros(0, bool)
        whole_tile = table["low"][0].as_py() == table["high"][0].as_py()
        sets = [shingles_of(words_of(t.as_py())) for t in table["text"]]
        minhash = MinHash(BANDS * ROWS)
        values = np.array([minhash(s) for s in sets])
        a, b = np.triu_indices(len(ids), 1) if whole_tile else np.nonzero(first_side[:, None] & ~first_side[None, :])
        matches, done = np.zeros(len(a), np.int64), 0
        for n, least in needed.items():
            matches += (values[a, done:n] == values[b, done:n]).sum(axis=1)
            stay, done = matches >= least, n
            a, b, matches = a[stay], b[stay], matches[stay]
        # A pair that shares several bands counts in the first one only.
        here = table["band"][0].as_py()
        for band in range(here + 1):
            part = slice(band * ROWS, (band + 1) * ROWS)
            stay = (values[a, part] == values[b, part]).all(axis=1) == (band == here)
            a, b = a[stay], b[stay]

        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        shared, here = np.zeros(len(a), np.int64), np.zeros(codes.max() + 1, np.int32)
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        for i in np.unique(a):
            own = codes[starts[i] : starts[i] + sizes[i]]
            here[own] = 1
            at = slice(*np.searchsorted(a, [i, i + 1]))
            shared[at] = np.add.reduceat(here[codes], starts)[b[at]]
            here[own] = 0
        linked = shared >= threshold * (sizes[a] + sizes[b] - shared) - 1e-9
        a, b = a[linked], b[linked]

        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = np.arange(len(ids))
        while True:
            low = np.minimum(root[a], root[b])
            new = root.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            if (new == root).all():
                break
            root = new
        keep = links > 0
        columns = [pa.array(ids[keep]), pa.array(links[keep].astype(np.int64)), pa.array(ids[root][keep])]
        return pa.table(columns, names=["id", "links", "root"])

    groups = members.groupBy("band", "key", "low", "high")
    return groups.applyInArrow(run, "id long, links long, root long")


def join_similar(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row for every row of ``docs``: ``doc_id, class_id, n_links, kept, text_sha256``.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``threshold``; case and ASCII punctuation do not count. ``n_links``
    is the number of other rows linked to this one, copies included.
    Rows connected through links form a class, named for one of its ``doc_id``s,
    and exactly one row of a class is ``kept``. Texts under five words are one shingle;
    texts without words, null ones included, are linked to nothing.
    """
    source = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    rows = save_and_read(_sketches(source).withColumn("row", F.monotonically_increasing_id()), "sketches")
    # Rows with the same words count as one text from here on.
    texts = rows.where("words is not null").groupBy("words").agg(
        F.min(F.struct("row", "doc_id", "text_sha256")).alias("first"), F.count("*").alias("copies")
    )
    texts = save_and_read(texts.select("words", "first.*", "copies"), "texts")
    keys = rows.join(texts.select("row", "copies"), "row").select(
        F.col("row").alias("id"), "doc_id", "text_sha256", "n_words", "copies", F.posexplode("bands").alias("band", "key")
    )
    buckets = (
        keys.groupBy("band", "key")
        .agg(
            F.count("*").alias("n"),
            F.sum("n_words").alias("n_words"),
            F.min("id").alias("first"),
            F.bit_xor(F.xxhash64("id")).alias("members"),
        )
        .where("n > 1")
        # Buckets with the same members, as near copies have them, are compared once.
        .groupBy("n", "n_words", "first", "members")
        .agg(F.min(F.struct("band", "key")).alias("bucket"))
    )
    sides = F.greatest(F.ceil(F.col("n") / TILE_TEXTS), F.ceil(F.col("n_words") / TILE_WORDS)).cast("int")
    buckets = buckets.select("bucket.*", sides.alias("sides"))
    members = (
        keys.drop("n_words")
        .join(buckets, ["band", "key"])
        .withColumn("side", F.pmod(F.xxhash64("id"), F.col("sides")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
        .select("*", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
        .drop("other", "sides")
    )
    members = save_and_read(members, "members")
    found = save_and_read(_compare_tiles(_with_text(members, source), threshold, tolerance), "links")
    return _classes(rows, texts, found)


def _with_text(members: DataFrame, source: DataFrame) -> DataFrame:
    """``members`` with the text of each, found by identifier and digest.

    Rows that repeat both hold the same text, so any of them will do.
    """
    key = ["name", "text_sha256"]
    name = F.coalesce("doc_id", F.lit(-1)).alias("name")
    members = members.select("*", name).drop("doc_id")
    needed = members.select(key).distinct()
    bodies = source.select(name, F.sha2("text", 256).alias("text_sha256"), "text").join(needed, key, "left_semi")
    return members.join(bodies.dropDuplicates(key), key).drop(*key)


def _classes(rows: DataFrame, texts: DataFrame, found: DataFrame) -> DataFrame:
    edges = found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    roots = connected_components(edges).withColumnRenamed("node", "row")
    links = found.groupBy(F.col("id").alias("row")).agg(F.sum("links").alias("links"))
    texts = texts.join(links, "row", "left").join(roots, "row", "left").select(
        "words",
        F.coalesce("root", "row").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    names = rows.select(F.col("row").alias("root"), F.col("doc_id").alias("class_id"))
    classes = texts.join(names, "root")
    return rows.join(classes, "words", "left").select(
        "doc_id",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("root", "row") == F.col("row")).alias("kept"),
        "text_sha256",
    )
