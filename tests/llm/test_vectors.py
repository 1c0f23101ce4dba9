"""Product codes against plain squared distances."""

import numpy as np

from quotewise.llm import jobs
from quotewise.llm.vector_codes import encode_vectors, nearest, train_codebooks, transform, usable_vectors, whole_parts

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(5)
    x = rng.integers(-9000, 9000, (50, 6))
    found = transform(x)
    assert found.shape == (50, 8)
    assert ((found[:, None] - found[None]) ** 2).sum(-1).tolist() == (8 * ((x[:, None] - x[None]) ** 2).sum(-1)).tolist()
    changes = (np.diff(transform(np.eye(8, dtype=np.int64)).T, axis=1) != 0).sum(1)
    assert changes.tolist() == list(range(8))


def test_nearest_takes_the_first_of_equals():
    rng = np.random.default_rng(6)
    points, entries = rng.integers(-3, 4, (400, 4)), rng.integers(-3, 4, (16, 4))
    plain = ((points[:, None] - entries[None]) ** 2).sum(-1)
    index, distance = nearest(transform(points), transform(entries))
    assert index.tolist() == plain.argmin(1).tolist() and distance.tolist() == plain.min(1).tolist()


def _brute_force(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    whole = np.floor(vectors * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(-1)
        chosen = distance.argmin(2)
        for part in range(parts) if turn < rounds else ():
            for entry in set(chosen[:, part]):
                mine = whole[chosen[:, part] == entry, part]
                books[part, entry] = mine.sum(0) // len(mine)
    return chosen, distance.min(2).sum(1), books


def test_codes_match_brute_force(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet")
    rows = sorted(vectors.collect(), key=lambda r: r.vec_id)
    chosen, errors, books = _brute_force(np.array([r.embedding for r in rows], np.float64), 8, 16, 6)
    found = {r.vec_id: r for r in jobs.compress_vectors(spark, f"{data_root}/sf0.001").collect()}
    assert (train_codebooks(vectors) == books).all()
    assert len(found) == len(rows)
    by_label = {}
    for row, error in zip(rows, errors.tolist()):
        by_label[row.label] = by_label.get(row.label, 0) + error
    for row, code, error in zip(rows, chosen, errors.tolist()):
        mine = found[row.vec_id]
        assert (mine.code, mine.error) == ("".join(f"{c:02x}" for c in code), error)
        assert mine.label_error == by_label[row.label]


def test_odd_vectors(spark):
    """Unusable vectors are left out; short, huge, repeated and empty ones, null ids and clashing names are not."""
    nan, inf = float("nan"), float("inf")
    good = [[1.0, -2.0, 0.5], [1.0, -2.0, 0.5], [0.25], [], [3e38, 0.0, -3e38]]
    bad = [None, [1.0, None, 2.0], [nan, 0.0, 0.0], [0.0, inf, 0.0]]
    rows = [(i if i else None, v, None, "x", "x") for i, v in enumerate(good + bad)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert usable_vectors(table).count() == len(good)
    books = train_codebooks(table, parts=2, entries=16, rounds=2)
    found = encode_vectors(table, books)
    assert found.columns == ["vec_id", "label", "code", "error"]
    assert [r.error for r in found.collect()] == [0] * len(good)
    empty = table.where("false")
    assert train_codebooks(empty) is None and encode_vectors(empty, None).count() == 0


def test_short_vectors_are_filled_with_zeros():
    import pyarrow as pa

    column = pa.array([[0.5], [1.0, 1.0, 1.0]], pa.list_(pa.float32()))
    assert whole_parts(column, 2, 2).tolist() == [[[2048, 0], [0, 0]], [[4096, 4096], [4096, 0]]]
