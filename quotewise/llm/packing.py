"""Packing token sequences of fixed length by the sum-of-squares rule.

A piece goes where the sum, over all residual gaps, of the squared number of open
sequences with that gap becomes smallest. That keeps many different gaps on
offer, so later pieces tend to fit one exactly.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import save_and_read, text_or_empty

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """The ids of each word asked for, as little-endian 32-bit numbers, encoded once and kept.

    A word of Western European letters is lower-cased and goes straight to the tokenizer's
    merge model, and punctuation after it is a word of its own: far fewer remain to be encoded.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.most = most
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = filter(str.isalpha, map(chr, range(256)))
        self.spelling = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if not stem.isalpha() or max(stem) > "\xff":
            ids = b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            ids = b"".join([self.packed[token.id] for token in self.merge(word.translate(self.spelling))])
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One for each Python worker, so that the tasks it runs share what they learnt."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of every text: ``doc_id, piece, start, length, ids_crc32``.

    A text's ids are those of the tokenizer without special tokens, then
    ``end_id``; only longer ones are cut, every ``capacity`` ids. ``ids_crc32``
    is taken over unsigned 32-bit little-endian ids. Null counts as empty. The
    tokenizer must be byte-level, ignore case and take every run of letters, and
    of punctuation, on its own.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.uint32(end_id).astype("<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        known = word_ids(content.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.of_text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            names = [c.split()[0] for c in PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, PIECE)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; longest pieces are placed first.

    A new sequence is opened only when no open one has room.
    """
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        had = count[size:]
        if had.any():
            # Change of the sum, halved, when a gap g shrinks to g - size; a full sequence is closed.
            change = np.where(had > 0, count[: len(had)] - had + 1.0, np.inf)
            if had[0]:
                change[0] = 0.5 - had[0]
            gap = size + int(change.argmin())
            place = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, place = capacity, used
            used += 1
        sequence[i], offset[i] = place, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(place)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, block_pieces: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``capacity``.

    ``pieces`` has the columns of :func:`token_pieces`, lengths from 1 to
    ``capacity``. Pieces are dealt into blocks of about ``block_pieces``, each
    packed by one task, so every block leaves at most a few sequences part-filled
    that a single pack over all would have filled. Repeated rows are packed each on
    its own; an empty table gives an empty result.
    """
    # Row numbers stay the same on recomputation because they are read, not made, below.
    pieces = save_and_read(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    blocks = max(1, round(pieces.count() / block_pieces))
    schema = f"{PIECE}, sequence_id long, offset long"

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        sequence, offset = sum_of_squares(table["length"].to_numpy(), capacity)
        block = table["block"][0].as_py()
        table = table.drop_columns(["row", "block"])
        return table.append_column("sequence_id", pa.array(sequence + (block << 32))).append_column(
            "offset", pa.array(offset)
        )

    block = F.pmod(F.xxhash64("row"), F.lit(blocks))
    return pieces.withColumn("block", block).groupBy("block").applyInArrow(run, schema)
