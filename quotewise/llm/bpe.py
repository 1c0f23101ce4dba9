"""Byte-level BPE by replaying the merges over a vocabulary of words.

The words of many texts are laid out in one array. An index leads from each
possible merge to the places where it applies; merges are taken in rank order and
each one touches only those places and their neighbours. Every distinct word is
merged once, however often it occurs.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import text_or_empty

#: How a text is split into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GAP, GONE = -1, -2
#: So many words are merged at a time. Their places then fit in the processor's cache.
PART = 2_000


def read_ranks(rank_file: str) -> bytes:
    """The rank file: on each line a token in Base64 and its rank."""
    with open(rank_file, "rb") as f:
        return f.read()


class MergeReplay:
    """Encodes words by the ranks of ``rank_file``'s content."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.shift = max(self.tokens).bit_length()
        #: The rank of each merge by the two tokens that it joins, as one number.
        self.merges = {
            (left << self.shift) | right: rank
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        }
        pairs = (self.byte_ids[:, None] << self.shift) | self.byte_ids
        self.byte_merges = np.array([self.merges.get(pair, -1) for pair in pairs.ravel().tolist()])

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """The token ids of each word."""
        words = list(dict.fromkeys(words))
        return dict(zip(words, self.encode_each(words)))

    def encode_each(self, words: list[bytes]) -> Iterator[list[int]]:
        """The token ids of each of the distinct ``words``, in their order."""
        known = list(map(self.ranks.get, words))
        new = [word for word, rank in zip(words, known) if rank is None]
        merged = chain.from_iterable(self._replay(new[at : at + PART]) for at in range(0, len(new), PART))
        return (next(merged) if rank is None else [rank] for rank in known)

    def _index(self, found: np.ndarray) -> dict[int, list[int]]:
        """For each merge in ``found``, the places where it applies, in order."""
        places = np.flatnonzero(found >= 0)
        places = places[np.argsort(found[places], kind="stable")]
        ranks, first = np.unique(found[places], return_index=True)
        places, first = places.tolist(), first.tolist()
        return {rank: places[a:b] for rank, a, b in zip(ranks.tolist(), first, [*first[1:], len(places)])}

    def _replay(self, words: list[bytes]) -> Iterator[list[int]]:
        """The ids that are left of each word once every merge is applied."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"\0" + b"".join([word + b"\0" for word in words]), np.uint8)
        gaps = np.zeros(len(data), bool)
        gaps[0], gaps[np.cumsum(lengths + 1)] = True, True
        found = self.byte_merges[(data[:-1].astype(np.int64) << 8) | data[1:]]
        found[gaps[:-1] | gaps[1:]] = -1
        index = self._index(found)
        applies = [*found.tolist(), None]  # the merge of each place with the next one
        ids = np.where(gaps, GAP, self.byte_ids[data]).tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merged, shift = self.merges.get, self.shift  # pairs with a GAP are negative and so never found
        waiting = list(index)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            held, hold_until = [], -1
            for i in sorted(index.pop(rank, ())):
                if i < hold_until:
                    held.append(i)
                    continue
                if applies[i] != rank:
                    continue  # an earlier merge took one of the two
                j = after[i]
                ids[i], ids[j], applies[j] = rank, GONE, None
                h, k = before[i], after[j]
                after[i], before[k] = k, i
                for left, pair in (h, (ids[h] << shift) | rank), (i, (rank << shift) | ids[k]):
                    applies[left] = new = merged(pair)
                    if new is None:
                        continue
                    if new in index:
                        index[new].append(left)
                    else:
                        index[new] = [left]
                        heappush(waiting, new)
                    if new < rank:  # the rest of this word waits for the earlier merge
                        hold_until = ids.index(GAP, i)
            if held:
                index.setdefault(rank, []).extend(held)
                heappush(waiting, rank)
        start = 1
        for length in lengths.tolist():
            yield [i for i in ids[start : start + length] if i != GONE]
            start += length + 1


class WordIds(dict):
    """What of each word met so far goes into the result, and the bytes its ids stand for."""

    def __init__(self, content: bytes, digests: bool, most: int = 300_000):
        self.replay, self.digests, self.most = MergeReplay(content), digests, most
        #: Words met again since the memory was last full.
        self.repeated: set[str] = set()

    def learn(self, texts: list[list[str]]) -> None:
        """Merge the new words of ``texts`` together. A full memory keeps the words that came more than once."""
        if len(self) > self.most:
            kept = {word: self[word] for word in self.repeated}
            self.clear()
            self.update(kept)
            self.repeated.clear()
        words = set(chain.from_iterable(texts))
        new = list(words.difference(self))
        self.repeated |= words.difference(new)
        token = self.replay.tokens.__getitem__
        for word, ids in zip(new, self.replay.encode_each([word.encode() for word in new])):
            self[word] = ",".join(map(str, ids)) if self.digests else ids, b"".join(map(token, ids))


@functools.lru_cache(maxsize=2)
def word_ids(content: bytes, digests: bool) -> WordIds:
    """One for each Python worker, so that the tasks it runs share what they learnt."""
    return WordIds(content, digests)


def encode_texts(docs: DataFrame, rank_file: str, block_chars: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` (the bytes the ids stand for) of every text.

    Texts are taken in blocks of about ``block_chars`` characters; the distinct new
    words of a block are merged together. Null and empty texts have no ids; an
    empty table gives an empty result; repeated rows are encoded alike.
    """

    def whole(parts: list[tuple[list[int], bytes]]) -> tuple:
        return [i for ids, _ in parts for i in ids], b"".join([data for _, data in parts])

    types = (pa.int64(), pa.list_(pa.int32()), pa.binary())
    return _encode(docs, rank_file, block_chars, "doc_id long, ids array<int>, decoded binary", types, whole)


def encode_digests(docs: DataFrame, rank_file: str, block_chars: int = 2_000_000) -> DataFrame:
    """Like :func:`encode_texts`, but with ``n_tokens`` and digests of both columns.

    ``ids_sha256`` is taken over the decimal ids joined by commas.
    """

    def whole(parts: list[tuple[str, bytes]]) -> tuple:
        ids = ",".join([ids for ids, _ in parts])
        return ids.count(",") + bool(ids), _sha256(ids.encode()), _sha256(b"".join([data for _, data in parts]))

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    types = (pa.int64(), pa.int64(), pa.string(), pa.string())
    return _encode(docs, rank_file, block_chars, schema, types, whole, digests=True)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _encode(
    docs: DataFrame,
    rank_file: str,
    block_chars: int,
    schema: str,
    types: tuple[pa.DataType, ...],
    whole: Callable[[list[tuple]], tuple],
    digests: bool = False,
) -> DataFrame:
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, find = word_ids(content.value, digests), regex.compile(PATTERN).findall

        def block(doc_ids: list, texts: list[list[str]]) -> pa.RecordBatch:
            known.learn(texts)
            rows = [whole([known[word] for word in words]) for words in texts]
            columns = [doc_ids, *zip(*rows)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            doc_ids, texts, chars = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                doc_ids.append(doc_id)
                texts.append(find(text))
                chars += len(text)
                if chars >= block_chars:
                    yield block(doc_ids, texts)
                    doc_ids, texts, chars = [], [], 0
            if doc_ids:
                yield block(doc_ids, texts)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, schema)
