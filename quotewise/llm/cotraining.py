"""Scoring document quality with two classifiers that teach each other.

One classifier sees only the text, the other only what is known about the page. In
each round both label documents without a label, and what one is sure of becomes
training data for the other. At the end each is calibrated on labels kept
aside, and their evidence is added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.common import save_and_read, text_or_empty

TEXT_FEATURES, PAGE_FEATURES = 2048, 64
#: Into how many groups languages fall, by a hash, where each gets its own share.
LANGUAGE_GROUPS = 16


def text_features(text: bytes) -> np.ndarray:
    """How often pairs of bytes occur (hashed, unit length), and the share of distinct words."""
    out = np.zeros(TEXT_FEATURES, np.float32)
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(codes) > 1:
        pairs = ((codes[:-1] * 256 + codes[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(21)
        out += np.sqrt(np.bincount(pairs, minlength=TEXT_FEATURES))
        out /= np.linalg.norm(out)
    words = text.split()
    out[0] = len(set(words)) / len(words) if words else 0
    return out


def page_features(lang: str | None, source: str | None, n_chars: int | None) -> np.ndarray:
    """Language, source and length class, one-hot with hashing."""
    out = np.zeros(PAGE_FEATURES, np.float32)
    for value in (f"lang={lang}", f"source={source}", f"length={int(n_chars or 0).bit_length()}"):
        out[xxhash.xxh32_intdigest(value) % PAGE_FEATURES] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression, the intercept last; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0.5, 0.5 / max(1, (y > 0.5).sum()), 0.5 / max(1, (y <= 0.5).sum())).astype(np.float32)
    w = last = np.zeros(x.shape[1], np.float32)
    rate = 4 / max(1e-6, float((weight * (x**2).sum(axis=1)).sum()))
    for step in range(1, steps + 1):  # gradient descent with momentum
        ahead = w + (step - 1) / (step + 2) * (w - last)
        slope = x.T @ (weight * (_sigmoid(x @ ahead) - y)) + penalty * ahead
        w, last = (ahead - rate * slope).astype(np.float32), w
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Weights of each view, and slope and intercept that calibrate it."""

    text: np.ndarray
    page: np.ndarray
    text_scale: tuple[float, float]
    page_scale: tuple[float, float]

    def log_odds(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        views = ((text, self.text, self.text_scale), (page, self.page, self.page_scale))
        return tuple(a * (x @ w[:-1] + w[-1]) + b for x, w, (a, b) in views)


#: For each view, the rows it is sure of: features of the text and of the page, and labels.
Lessons = tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]


def co_train(
    text: np.ndarray, page: np.ndarray, labels: np.ndarray, teach: Callable[[list[np.ndarray]], Lessons], rounds: int = 3
) -> QualityModel:
    """A model from rows with a label (0 or 1), and from what the views teach each other.

    Every fourth row is kept aside for calibration. In each round, ``teach`` takes the weights
    of both views; what one view is sure of, the other one learns.
    """
    aside, views = np.arange(len(labels)) % 4 == 0, (text, page)
    known = [[(x[~aside], labels[~aside])] for x in views]
    for left in range(rounds, -1, -1):
        weights = [fit_logistic(*map(np.concatenate, zip(*rows))) for rows in known]
        for i, lesson in enumerate(teach(weights) if left else ()):
            known[1 - i].append((lesson[1 - i], lesson[2]))
    scales = []
    for x, w in zip(views, weights):
        z = (x[aside] @ w[:-1] + w[-1])[:, None]
        a, b = fit_logistic(z.astype(np.float32), labels[aside], 1e-3)
        scales.append((float(a), float(b)))
    return QualityModel(*weights, *scales)


def surest_documents(
    docs: DataFrame, taken: DataFrame, weights: list[np.ndarray], per_group: int = 25, sure: float = 0.9
) -> DataFrame:
    """``doc_id, view, label`` of the documents that each view is surest of, out of all but those in ``taken``.

    At most ``per_group`` for each view, label and group of languages, so that common
    languages don't crowd out rare ones. A view must give the label at least ``sure``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, (x, w) in enumerate(zip(_both(batch), weights)):
                p = _sigmoid((x @ w[:-1] + w[-1]).astype(np.float64))
                at = np.flatnonzero(np.maximum(p, 1 - p) >= sure)
                found = batch.select(["doc_id", "lang"]).take(pa.array(at))
                columns = [*found.columns, pa.array(np.full(len(at), view, np.int32)), pa.array(p[at])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "view", "p"])

    scored = _inputs(docs).where("doc_id is not null").mapInArrow(run, "doc_id long, lang string, view int, p double")
    label = F.round("p").alias("label")
    group = F.pmod(F.xxhash64("lang"), F.lit(LANGUAGE_GROUPS)).alias("languages")
    free = scored.join(taken, "doc_id", "left_anti").groupBy("doc_id", "view").agg(F.max("p").alias("p"), F.min("lang").alias("lang"))
    best_first = Window.partitionBy("view", "label", "languages").orderBy(F.abs(F.col("p") - 0.5).desc(), "doc_id")
    ranked = free.select("doc_id", "view", "p", label, group).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= per_group).select("doc_id", "view", "label")


def _examples(docs: DataFrame, chosen: DataFrame) -> Lessons:
    """The features and labels of the few documents in ``chosen``, for each view that chose them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [pa.array([r.tobytes() for r in x], pa.binary()) for x in _both(batch)]
            columns = [*batch.select(["doc_id", "view", "label"]).columns, *features]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "view", "label", "text", "page"])

    rows = _inputs(docs).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "view"])
    found = rows.mapInArrow(run, "doc_id long, view int, label double, text binary, page binary").toArrow()
    found = found.sort_by([("label", "ascending"), ("doc_id", "ascending")])  # the same folds whatever the order of arrival
    view, labels = found["view"].to_numpy(), found["label"].to_numpy().astype(np.float32)
    text, page = (
        np.frombuffer(b"".join(found[c].to_pylist()), np.float32).reshape(-1, n)
        for c, n in (("text", TEXT_FEATURES), ("page", PAGE_FEATURES))
    )
    return tuple((text[view == i], page[view == i], labels[view == i]) for i in (0, 1))


def _both(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = [text_features(t.as_py()) for t in batch.column("text")]
    about = zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "n_chars")))
    page = [page_features(*row) for row in about]
    return np.array(text).reshape(-1, TEXT_FEATURES), np.array(page).reshape(-1, PAGE_FEATURES)


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"), "lang", "source", "n_chars"
    )


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000) -> QualityModel | None:
    """A model from at most ``sample_rows`` labelled documents, half of each kind, and all without a label.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Without labels of both kinds there
    is no model. In each round, every document without a label is scored, and the surest
    ones leave the rest as if they had been labelled.
    """
    labels = labels.where("doc_id is not null and quality is not null")
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("double").alias("label"))
    here = labelled.join(docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
    kinds = [here.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2) for kind in (0, 1)]
    sample = save_and_read(kinds[0].unionAll(kinds[1]).select("doc_id", F.lit(0).alias("view"), "label"), "labelled-sample")
    text, page, y = _examples(docs, sample)[0]
    if len(set(y.tolist())) < 2:
        return None
    taken = labelled.select("doc_id")

    def teach(weights: list[np.ndarray]) -> Lessons:
        nonlocal taken
        surest = save_and_read(surest_documents(docs, taken, weights), "pseudo-labels")
        taken = taken.unionAll(surest.select("doc_id"))
        return _examples(docs, surest)

    return co_train(text, page, y, teach)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, text_score, page_score, quality_score, kept`` for every row of ``docs``.

    Scores are probabilities of good quality, 0.5 and over being ``kept``; without a
    model all are 0.5. Missing page data count as a value of their own, and null texts
    as empty. Repeated rows score alike.
    """
    schema = "doc_id long, text_score double, page_score double, quality_score double, kept boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, page = model.log_odds(*_both(batch)) if model else np.zeros((2, batch.num_rows))
            scores = [_sigmoid(z.astype(np.float64)) for z in (text, page, text + page)]
            columns = [batch.column("doc_id"), *map(pa.array, scores), pa.array(scores[2] >= 0.5)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return _inputs(docs).mapInArrow(run, schema)
