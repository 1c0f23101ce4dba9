"""Finding passages that repeat across documents, word for word or nearly so.

Short runs of words serve as seeds. Seeds that two documents share are
chained in order, at a cost for the gaps between them, and the words along each
chain are aligned to find where its passages begin and end. Every place of a
seed is first compared with the seed's first and last document, so a passage that
thousands of documents share costs no more than thousands of comparisons. Then the
places of a common seed are put in order of what follows them. Neighbours in that order
go on alike for longest, so they are compared wherever that is longer than the passages found.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.common import save_and_read, saved_meanwhile, text_or_empty
from quotewise.llm.shingles import folded

#: Words of a seed. One in ``SPARSITY`` runs of so many words is a seed, by its hash alone, so
#: an edit nearby never changes which of the unedited runs are seeds.
SEED, SPARSITY = 5, 4
#: How many of the common seeds that follow a place put it in order among the places of its seed.
AHEAD = 20
#: Cost of each word between two seeds, on either side.
GAP_COST = 0.1
#: Words that a chain spans at least. One seed can be a common turn of phrase; two
#: that stand alike are worth aligning.
LEAST_SPAN = 12
#: Of matches at one distance, those inside a stretch of so many words add nothing to a chain.
THINNED = 12
#: Words added around a chain for the alignment; how far it looks for the next match.
MARGIN, REACH = 60, 12


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
#: Bytes of text that are hashed at once, up to the end of the word there.
_BLOCK = 1 << 16


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``_BASE`` and of its inverse, modulo 2**64."""
    bases = np.ones((2, n), np.uint64)
    bases[0, 1:], bases[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(bases, axis=1, dtype=np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, as a difference of sums over the text."""
    text, at, found = folded(text), 0, [np.zeros(0, np.uint64)]
    while at < len(text):
        end = text.find(b" ", at + _BLOCK)
        codes = np.frombuffer(text, np.uint8, (end if end >= 0 else len(text)) - at, at)
        at += len(codes)
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = codes != ord(" ")
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        size = _BLOCK
        while size < len(codes):
            size *= 2
        powers, inverse = _powers(size)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * powers[: len(codes)], out=sums[1:])
        h = (sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]]
        found.append((h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
    return np.concatenate(found)


def pick_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of ``SEED`` words whose hash makes them seeds."""
    n = max(0, len(words) - SEED + 1)
    h = words[:n].copy()
    for i in range(1, SEED):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i : n + i]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    at = np.flatnonzero(h % np.uint64(SPARSITY) == 0)
    return at, h[at]


def thin_out(doc: np.ndarray, other: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which matches to chain: of those of a pair at one distance, the first and the last in every ``THINNED`` words."""
    order = np.lexsort((x, y - x, other, doc))
    keys = [v[order] for v in (doc, other, y - x, x // THINNED)]
    edge = np.ones(len(x) + 1, bool)
    edge[1:-1] = np.any([k[1:] != k[:-1] for k in keys], axis=0) if len(x) > 1 else True
    kept = np.zeros(len(x), bool)
    kept[order[edge[:-1] | edge[1:]]] = True
    return kept


def best_chains(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """Chains of matches (sorted by ``x``, then ``y``) as indices in order, best first.

    Every match is in one chain; where two chains fork, the lesser one begins.

    A chain's score is ``SEED`` for each match less ``GAP_COST`` for each word between
    neighbours. A Fenwick tree over ``y`` holds the best chain to continue.
    """
    ranks = sorted(set(y.tolist()))
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    waiting: list[tuple[int, float, int]] = []
    for i, (a, b) in enumerate(zip(x.tolist(), y.tolist())):
        if waiting and x[waiting[0][2]] < a:  # a match continues only those further left
            for rank, value, j in waiting:
                while rank < len(tree):
                    if value > tree[rank][0]:
                        tree[rank] = (value, j)
                    rank += rank & -rank
            waiting = []
        rank = bisect_left(ranks, b)
        value, j, at = float("-inf"), -1, rank
        while at:
            value, j = max((value, j), tree[at])
            at -= at & -at
        gain = value - GAP_COST * (a + b)
        score[i] = SEED + max(0.0, gain)
        if gain > 0:
            before[i] = j
        waiting.append((rank + 1, score[i] + GAP_COST * (a + b), i))
    chains, taken = [], set()
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in taken:
            taken.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _equal_runs(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Place in ``a``, place in ``b`` and length of the equal runs from their starts on."""
    i = j = 0
    runs = []
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j)
        unequal = np.flatnonzero(a[i : i + n] != b[j : j + n])
        run = int(unequal[0]) if len(unequal) else n
        if run:
            runs.append((i, j, run))
        i, j = i + run, j + run
        # After a difference, go on where two words match again at the same distance, else at the
        # nearest place where three do.
        left, right = a[i : i + REACH + 2], b[j : j + REACH + 2]
        n = min(len(left), len(right))
        beside = left[:n] == right[:n]
        again = np.flatnonzero(beside[:-1] & beside[1:])
        if len(again):
            i, j = i + int(again[0]), j + int(again[0])
            continue
        if n < 3:
            break
        equal = left[:, None] == right[None, :]
        again = np.argwhere(equal[:-2, :-2] & equal[1:-1, 1:-1] & equal[2:, 2:])
        if not len(again):
            break
        skip = again[again.sum(axis=1).argmin()]
        i, j = i + int(skip[0]), j + int(skip[1])
    return runs


def align(a: np.ndarray, b: np.ndarray, at_a: int, at_b: int) -> np.ndarray:
    """The equal runs around a shared seed, in order: place in ``a``, place in ``b``, length."""
    left = [(at_a - i - n, at_b - j - n, n) for i, j, n in _equal_runs(a[:at_a][::-1], b[:at_b][::-1])]
    right = [(at_a + i, at_b + j, n) for i, j, n in _equal_runs(a[at_a:], b[at_b:])]
    return np.array(left[::-1] + right, np.int64).reshape(-1, 3)


def _alike(runs: np.ndarray, least_words: int, identity: float) -> Iterator[tuple[int, int, int, int, int]]:
    """The longest stretch of ``runs`` with enough equal words, then those on either side of it.

    Each is start and end in one text, start and end in the other, and equal words.
    """
    waiting = [runs]
    while waiting:
        runs = waiting.pop()
        if not len(runs) or runs[-1, 0] + runs[-1, 2] - runs[0, 0] < least_words:
            continue
        ends, same = runs[:, :2] + runs[:, 2:], np.cumsum(runs[:, 2])
        best = (0, 0, 0)
        for first in range(len(runs)):
            if ends[-1, 0] - runs[first, 0] <= best[0]:
                break
            spans = ends[first:] - runs[first, :2]
            equal = same[first:] - same[first] + runs[first, 2]
            enough = np.flatnonzero((equal >= identity * spans.max(axis=1)) & (spans[:, 0] >= least_words))
            if len(enough):
                best = max(best, (int(spans[enough[-1], 0]), first, first + int(enough[-1])))
        words, first, last = best
        if words:
            equal = int(same[last] - same[first] + runs[first, 2])
            yield int(runs[first, 0]), int(ends[last, 0]), int(runs[first, 1]), int(ends[last, 1]), equal
            waiting += [runs[:first], runs[last + 1 :]]


def shared_passages(
    a: np.ndarray, b: np.ndarray, seeds: Iterable[tuple[int, int]], least_words: int, identity: float
) -> list[tuple[int, int, int, int, int]]:
    """Every passage around one of ``seeds``: start and end in ``a`` and in ``b``, and equal words."""
    found, end_a, end_b = [], 0, 0
    for x, y in seeds:  # in order, so one that lies before the last end was aligned
        if x < end_a and y < end_b:
            continue
        runs = align(a, b, x, y)
        if not len(runs):  # what follows a place is compared by a part of each hash, so a few seeds differ
            continue
        end_a, end_b = runs[-1, :2] + runs[-1, 2]
        found += _alike(runs, least_words, identity)
    return list(dict.fromkeys(found))


def _seeds(source: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, places, seeds = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, h = pick_seeds(word_hashes(text.as_py()))
                docs.append(np.full(len(at), doc, np.int64))
                places.append(at.astype(np.int32))
                seeds.append(h.view(np.int64))
            if docs:
                columns = [pa.array(np.concatenate(c)) for c in (seeds, docs, places)]
                yield pa.RecordBatch.from_arrays(columns, names=["seed", "doc", "place"])

    return source.select("doc", "text").mapInArrow(run, "seed long, doc long, place int")


def _shared(seeds: DataFrame) -> DataFrame:
    """The seeds that several documents have, with the first and the last of these and a place in each.

    ``places`` is how often the seed occurs.
    """
    # Numbers of fixed width, so that Spark adds up by hash and need not sort.
    ends = seeds.groupBy("seed").agg(
        F.min("doc").alias("low"),
        F.max("doc").alias("high"),
        F.min_by("place", "doc").alias("low_place"),
        F.max_by("place", "doc").alias("high_place"),
        F.count("*").alias("places"),
    )
    return seeds.join(ends.where("low <> high"), "seed")


def _matches(shared: DataFrame) -> DataFrame:
    partners = F.array(
        F.struct(F.col("low").alias("doc"), F.col("low_place").alias("place")),
        F.struct(F.col("high").alias("doc"), F.col("high_place").alias("place")),
    )
    return (
        shared.select("doc", F.col("place").alias("x"), F.explode(partners).alias("to"))
        .where("doc <> to.doc")
        .select("doc", "x", F.col("to.doc").alias("other"), F.col("to.place").alias("y"))
    )


def _what_follows(seeds: DataFrame, parts: int) -> DataFrame:
    """``seeds`` with the next ``AHEAD`` seeds of the document, each as three bytes: words up to it and 16 bits of it."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("place", "ascending")])
        seed, doc, place = (table[c].to_numpy() for c in ("seed", "doc", "place"))
        new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))  # rows can repeat
        seed, doc, place = seed[new], doc[new], place[new]
        step = np.zeros((len(doc) + AHEAD, 3), np.uint8)
        gap = np.diff(place)
        near = (doc[1:] == doc[:-1]) & (gap < 256)
        step[1 : len(doc), 0] = np.where(near, gap, 0)
        step[: len(doc), 1:] = seed.view(np.uint8).reshape(-1, 8)[:, 2:4]
        ahead = np.lib.stride_tricks.sliding_window_view(step[1:].reshape(-1), 3 * AHEAD)[::3][: len(doc)]
        ahead = ahead.reshape(-1, AHEAD, 3) * np.logical_and.accumulate(ahead[:, ::3] > 0, axis=1)[:, :, None]
        whole = pa.FixedSizeBinaryArray.from_buffers(pa.binary(3 * AHEAD), len(doc), [None, pa.py_buffer(ahead.tobytes())])
        return pa.table([seed, whole.cast(pa.binary()), doc, place], names=["seed", "ahead", "doc", "place"])

    placed = seeds.select("seed", "doc", "place", F.pmod(F.xxhash64("doc"), F.lit(parts)).alias("part"))
    return placed.groupBy("part").applyInArrow(run, "seed long, ahead binary, doc long, place int")


def _longest_matches(followed: DataFrame, least_words: int) -> DataFrame:
    """For every place, where its seed stands in other documents and most of what follows is the same.

    ``x`` and ``y`` are where such a stretch begins, ``words`` is its length, ``steps`` are
    the words from its beginning to seeds in it that are near enough to each other for a chain.
    A text that says a few words over and over goes on alike from each of them. Of such
    places, the first and the last in every ``least_words`` are compared, so no passage fits between them.
    """

    least_span = min(LEAST_SPAN, least_words)

    def matches(rows: pa.Table, first: int, last: int) -> pa.RecordBatch:
        """Those of the rows from ``first`` up to ``last``."""
        seed, doc, place = (rows[c].to_numpy() for c in ("seed", "doc", "place"))
        ahead = np.frombuffer(b"".join(rows["ahead"].to_pylist()), np.uint8).reshape(-1, AHEAD, 3)
        new = np.append(True, (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]))
        starts = np.append(np.flatnonzero(new), len(doc))
        edge = np.append(new, True)
        edge[1:-1] |= (ahead[1:] != ahead[:-1]).any(axis=(1, 2)) | (place[1:] // least_words != place[:-1] // least_words)
        at, found = np.flatnonzero((edge[:-1] | edge[1:])[first:last]) + first, []
        own = np.cumsum(new)[at] - 1
        for other in (starts[own] - 1, starts[own + 1]):  # the nearest rows of other documents
            i, j = (v[(other >= 0) & (other < len(doc))] for v in (at, other))
            i, j = (v[seed[i] == seed[j]] for v in (i, j))
            same = np.logical_and.accumulate((ahead[i] == ahead[j]).all(axis=2) & (ahead[i, :, 0] > 0), axis=1)
            upto = np.zeros((len(i), AHEAD + 1), np.int32)
            np.cumsum(ahead[i, :, 0] * same, axis=1, out=upto[:, 1:])
            i, j, upto = (v[upto[:, -1] + SEED >= least_span] for v in (i, j, upto))
            found.append((doc[i], place[i], doc[j], place[j], upto))
        *columns, upto = (np.concatenate(c) for c in zip(*found))
        kept = np.ones(upto.shape, bool)  # the first, and the last in every ``THINNED`` words
        kept[:, 1:-1] = upto[:, 1:-1] // THINNED != upto[:, 2:] // THINNED
        steps = pa.ListArray.from_arrays(np.append(0, kept.sum(axis=1).cumsum()).astype(np.int32), upto[kept])
        columns = [*map(pa.array, (*columns, upto[:, -1] + np.int32(SEED))), steps]
        return pa.RecordBatch.from_arrays(columns, names=["doc", "x", "other", "y", "words", "steps"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            if not len(rows):
                continue
            # The last document's places wait for the row that follows them.
            seed, doc = rows["seed"].to_numpy(), rows["doc"].to_numpy()
            unlike = np.flatnonzero((seed != seed[-1]) | (doc != doc[-1]))
            last = int(unlike[-1]) + 1 if len(unlike) else 0
            if last > first:
                yield matches(rows, first, last)
            held, first = rows.slice(max(0, last - 1)), min(1, last)
        if held is not None:
            yield matches(held, first, len(held))

    ordered = followed.repartition("seed").sortWithinPartitions("seed", "ahead", "doc", "place")
    return ordered.mapInArrow(run, "doc long, x int, other long, y int, words int, steps array<int>")


def _chains(matches: DataFrame, least_span: int) -> DataFrame:
    """Chains of at least ``least_span`` words in each pair of documents, with their seeds' places."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("other", "ascending"), ("x", "ascending"), ("y", "ascending")])
        doc, other, x, y = (table[c].to_numpy() for c in ("doc", "other", "x", "y"))
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
        doc, other, x, y = doc[new], other[new], x[new].astype(np.int32), y[new].astype(np.int32)
        kept = thin_out(doc, other, x, y)
        doc, other, x, y = doc[kept], other[kept], x[kept], y[kept]
        cuts = np.flatnonzero((doc[1:] != doc[:-1]) | (other[1:] != other[:-1])) + 1
        firsts, lasts = np.append(0, cuts), np.append(cuts, len(doc))
        wide = x[lasts - 1] - x[firsts] + SEED >= least_span  # most pairs share a single turn of phrase
        rows = []
        for lo, hi in zip(firsts[wide].tolist(), lasts[wide].tolist()):
            for chain in best_chains(x[lo:hi], y[lo:hi]):
                at = np.array(chain) + lo
                if x[at[-1]] - x[at[0]] + SEED >= least_span:
                    rows.append((int(doc[lo]), int(other[lo]), x[at].tobytes(), y[at].tobytes()))
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["doc", "other", "xs", "ys"])

    return matches.groupBy("part").applyInArrow(run, "doc long, other long, xs binary, ys binary")


def _slices(requests: DataFrame, source: DataFrame) -> DataFrame:
    """The words around each requested stretch, as hashes."""
    schema = "chain long, side int, doc long, doc_id long, places binary, first long, words binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, last, words = [], None, None
            texts = batch.column("text")
            for i, r in enumerate(batch.drop_columns(["text"]).to_pylist()):
                if r["doc"] != last:
                    last, words = r["doc"], word_hashes(texts[i].as_py())
                places = np.frombuffer(r["places"], np.int32)
                first = max(0, int(places[0]) - MARGIN)
                part = words[first : int(places[-1]) + SEED + MARGIN]
                rows.append((r["chain"], r["side"], r["doc"], r["doc_id"], r["places"], first, part.tobytes()))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 7
            names = [c.split()[0] for c in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return requests.join(source, "doc").mapInArrow(run, schema)


def _align_pairs(pairs: DataFrame, least_words: int, identity: float) -> DataFrame:
    schema = (
        "doc long, doc_id long, start_word long, end_word long, "
        "other_doc_id long, other_start_word long, other_end_word long, same_words long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                a, b = r["a"], r["b"]
                words = [np.frombuffer(s["words"], np.uint64) for s in (a, b)]
                seeds = zip(*((np.frombuffer(s["places"], np.int32) - s["first"]).tolist() for s in (a, b)))
                for a0, a1, b0, b1, same in shared_passages(*words, seeds, least_words, identity):
                    place = (a0 + a["first"], a1 + a["first"], b["doc_id"], b0 + b["first"], b1 + b["first"], same)
                    rows.append((a["doc"], a["doc_id"], *place))
            columns = zip(*rows) if rows else [[]] * 8
            names = [c.split()[0] for c in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return pairs.mapInArrow(run, schema)


def _passages(matches: DataFrame, source: DataFrame, parts: int, least_words: int, identity: float) -> DataFrame:
    """The passages around chains of ``matches``."""
    matches = matches.withColumn("part", F.pmod(F.xxhash64("doc", "other"), F.lit(parts)))
    chains = _chains(matches, min(LEAST_SPAN, least_words)).withColumn("chain", F.monotonically_increasing_id())
    chains = save_and_read(chains, "chains")
    requests = chains.select("chain", F.lit(0).alias("side"), "doc", F.col("xs").alias("places"))
    requests = requests.unionAll(chains.select("chain", F.lit(1), "other", "ys"))
    slices = _slices(requests, source)
    side = F.struct("doc", "doc_id", "places", "first", "words")
    pairs = slices.groupBy("chain").agg(
        F.max(F.when(F.col("side") == 0, side)).alias("a"), F.max(F.when(F.col("side") == 1, side)).alias("b")
    )
    # Chains that fork can lead to the same passage.
    return _align_pairs(pairs, least_words, identity).distinct()


def find_repeated_passages(
    docs: DataFrame, least_words: int = 50, identity: float = 0.8, part_matches: int = 200_000
) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with another.

    One row for each passage and other document it was compared with: ``doc_id``,
    ``start_word``, ``end_word`` (exclusive), the same for the other document, and
    ``same_words``, of which there are at least ``identity`` in proportion. A passage of 60 words or
    more is found with a probability of at least 0.9 if 85 % of its words are the same in both texts;
    nearer to 80 %, short ones are often missed. So are some that are hardly longer than
    ``least_words``, if many documents have nearly all of them. Words carry no case or ASCII punctuation. Null, empty and short texts have no passages;
    rows that repeat both id and text count as one document.
    """
    doc_id = F.col("doc_id").cast("long")
    source = docs.select(
        F.xxhash64(doc_id, text_or_empty()).alias("doc"), doc_id.alias("doc_id"), text_or_empty().cast("binary").alias("text")
    )
    with saved_meanwhile(_seeds(source), "seeds") as seeds:
        shared = save_and_read(_shared(seeds), "shared-seeds")
    # A seed has at most two matches.
    parts = max(1, round(2 * shared.count() / part_matches))
    found = save_and_read(_passages(_matches(shared), source, parts, least_words, identity), "passages")

    # Where only two places have a seed, its documents have met.
    followed = _what_follows(shared.where("places > 2"), parts)
    longest = _longest_matches(followed, least_words)
    known = found.select("doc", "start_word", "end_word").distinct()
    inside = (F.col("start_word") <= F.col("x")) & (F.col("end_word") >= F.col("x") + F.col("words"))
    longer = longest.join(known, (longest["doc"] == known["doc"]) & inside, "left_anti")
    longer = longer.select("doc", "x", "other", "y", F.explode("steps").alias("step"))
    longer = longer.selectExpr("doc", "x + step AS x", "other", "y + step AS y")
    more = _passages(longer, source, parts, least_words, identity)
    return found.unionAll(more).drop("doc").distinct()
