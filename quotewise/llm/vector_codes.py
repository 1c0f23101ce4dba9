"""Vectors compressed to product codes, exactly, in integers.

A vector is cut into equal parts and each part is replaced by the index of the
nearest entry of that part's codebook. Parts and entries are compared after a
Walsh-Hadamard transform: it keeps squared distances up to a fixed factor and
gathers most of a difference in the first coefficients, so most entries are ruled
out after a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are whole multiples of 1 / SCALE.
SCALE = 4096
#: Components beyond this count as this, so that sums of squares fit 64 bits.
LARGEST = 2048.0


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is neither null nor holds a null, NaN or infinite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def whole_parts(column: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """The vectors as integers, by vector, part and position; short vectors are filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    whole = np.zeros((len(column), parts * width), np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole[np.arange(parts * width) < lengths[:, None]] = np.floor(np.clip(values, -LARGEST, LARGEST) * SCALE)
    return whole.reshape(len(column), parts, width)


def _butterflies(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform along the last axis, a power of two long, in natural order."""
    step = 1
    while step < x.shape[-1]:
        pairs = x.reshape(*x.shape[:-1], -1, 2, step)
        left, right = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack((left + right, left - right), -2).reshape(x.shape)
        step *= 2
    return x


@lru_cache
def sequency_order(size: int) -> np.ndarray:
    """The rows of the transform by their number of sign changes."""
    rows = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(rows, axis=1) != 0).sum(1), kind="stable")


def transform(x: np.ndarray) -> np.ndarray:
    """Coefficients of ``x`` along its last axis, filled up with zeros, slowest changes first.

    Squared distances grow by the number of coefficients.
    """
    size = 1 << (x.shape[-1] - 1).bit_length()
    filled = np.zeros((*x.shape[:-1], size), np.int64)
    filled[..., : x.shape[-1]] = x
    return _butterflies(filled)[..., sequency_order(size)]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed point the nearest entry, the first of equals, and its squared distance.

    The squares are added up coefficient by coefficient. An entry is out once its sum
    exceeds the whole distance of the entry that looked nearest at first.
    """
    first = (points[:, :1] - entries[:, 0]) ** 2
    limit = ((points - entries[first.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(first <= limit[:, None])
    total = first[row, entry]
    for at in range(1, points.shape[1]):
        total = total + (points[row, at] - entries[entry, at]) ** 2
        left = total <= limit[row]
        row, entry, total = row[left], entry[left], total[left]
    order = np.lexsort((entry, total, row))
    best = order[np.unique(row[order], return_index=True)[1]]
    return entry[best], total[best] // points.shape[1]


def _assign(whole: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry, by vector and part."""
    points, entries = transform(whole), transform(codebooks)
    found = [nearest(points[:, part], entries[part]) for part in range(len(codebooks))]
    return np.stack([index for index, _ in found], 1), np.stack([distance for _, distance in found], 1)


def _entry_sums(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Number and sum of the parts nearest to each entry, one row for each component."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            whole = whole_parts(batch.column(0), parts, width)
            chosen, _ = _assign(whole, codebooks)
            for part in range(parts):
                np.add.at(sums[part], chosen[:, part], whole[:, part])
                counts[part] += np.bincount(chosen[:, part], minlength=entries)
        slot = np.flatnonzero(np.repeat(counts.ravel(), width))
        columns = [slot, sums.ravel()[slot], np.repeat(counts.ravel(), width)[slot]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["slot", "total", "count"])

    found = vectors.select("embedding").mapInArrow(run, "slot long, total long, count long")
    return found.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))


def train_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Codebooks by part, entry and position, learnt from every usable row; None if there is none.

    Each codebook starts as that part of the vectors with the smallest ``vec_id``, nulls
    last, and so has fewer entries if there are fewer vectors. In each round every
    entry moves to the mean of the parts nearest to it, rounded down; unused ones stay.
    Only the codebooks pass through the driver: ``parts * entries * width`` numbers.
    """
    usable = usable_vectors(vectors).select("vec_id", "embedding")
    length = usable.agg(F.max(F.size("embedding"))).first()[0]
    if length is None:
        return None
    start = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    first = pa.array([row.embedding for row in start], pa.list_(pa.float64()))
    codebooks = whole_parts(first, parts, max(-(-length // parts), 1)).swapaxes(0, 1).copy()
    for _ in range(rounds):
        flat = codebooks.reshape(-1)
        for row in _entry_sums(usable, codebooks).collect():
            flat[row["slot"]] = row["total"] // row["count"]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray | None) -> DataFrame:
    """``vec_id, label, code, error`` of every usable row.

    ``code`` holds the index of each part's nearest entry, ``error`` the squared distance
    between the vector and what the code stands for, in units of 1 / ``SCALE``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distance = _assign(whole_parts(batch.column(2), len(codebooks), codebooks.shape[2]), codebooks)
            code = pa.array(list(chosen), pa.list_(pa.int64()))
            columns = [batch.column(0), batch.column(1), code, pa.array(distance.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    rows = usable_vectors(vectors).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    return rows.mapInArrow(run, "vec_id long, label long, code array<long>, error long")


def codebooks_text(codebooks: np.ndarray | None) -> str:
    """All components by part, entry and position, separated by commas."""
    return "" if codebooks is None else ",".join(map(str, codebooks.ravel().tolist()))
