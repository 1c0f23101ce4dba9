import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quotewise.llm import bpe, cotraining, packing, sharding
from tests.llm.helpers import no_documents, odd_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoding():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_merge_replay_gives_the_library_s_ids(encoding):
    rng = random.Random(1)
    words = [bytes(rng.choice(b"aaeinrst tho") for _ in range(rng.randint(1, 40))) for _ in range(5000)]
    words += [rng.randbytes(12) for _ in range(1000)] + [b"a" * 5000, b"ab" * 3000]
    ids = bpe.MergeReplay(bpe.read_ranks(RANKS)).encode_words(words)
    assert all(ids[w] == encoding._encode_single_piece(w) for w in words)


def test_a_full_memory_keeps_repeated_words(encoding):
    known = bpe.WordIds(bpe.read_ranks(RANKS), digests=False, most=50)
    for start in range(0, 300, 20):
        texts = [[f" word{i}", " often", " often"] for i in range(start, start + 40)]
        known.learn(texts)
        assert all(known[w] == (encoding.encode_ordinary(w), w.encode()) for words in texts for w in words)
        assert len(known) < 100


def test_a_full_memory_keeps_words_that_came_back_in_later_texts():
    known = bpe.WordIds(bpe.read_ranks(RANKS), digests=False, most=50)
    for start in 0, 30:
        known.learn([[" seldom", *[f" word{i}" for i in range(start, start + 30)]]])
    known.learn([[" new"]])
    assert set(known) == {" seldom", " new"}


def test_texts_come_back_from_their_ids(spark, encoding):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in bpe.encode_texts(docs, RANKS, block_chars=1000).collect():
        assert r.ids == encoding.encode_ordinary(texts[r.doc_id]) and r.decoded.decode() == texts[r.doc_id]
    for r in bpe.encode_digests(docs, RANKS).collect():
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())


def test_pieces_hold_the_tokenizer_s_ids(spark, data_root):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    more = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id + 1000", "text")
    texts = {r.doc_id: r.text or "" for r in docs.unionAll(more).collect()}
    tokenizer, expected = Tokenizer.from_file(WORDS), set()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            expected.add((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    found = packing.token_pieces(docs.unionAll(more), WORDS).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_packing_is_gapless_and_tight(spark):
    lengths = np.random.default_rng(2).integers(1, 900, 20_000)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)]
    packed = packing.pack(spark.createDataFrame(rows, packing.PIECE), block_pieces=7000).collect()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(packed) == len(lengths) and len(sequences) <= 1.01 * lengths.sum() / 2048 + 3


def test_shard_table_is_even_and_steady(spark):
    names = [f"s{i}" for i in range(20)]
    table, fewer = sharding.fill_table(names), sharding.fill_table(names[:-1])
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    assert (table != fewer).mean() < 0.1
    docs = odd_documents(spark)
    placed = sharding.assign_shards(docs, names).collect()
    assert len(placed) == docs.count() and all(names[table[r.slot]] == r.shard for r in placed)
    with pytest.raises(ValueError):
        sharding.fill_table(names, 100)


def test_shards_are_written_to_a_folder_each(spark, scratch):
    docs = odd_documents(spark).drop("slot")
    sharding.write_shards(docs, f"{scratch}/shards", ["a", "b"])
    assert spark.read.parquet(f"{scratch}/shards").count() == docs.count()


def test_co_trained_model_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = cotraining.train_quality_model(docs, labels.where("doc_id % 2 = 0"), sample_rows=1000)
    held_out = cotraining.score_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert held_out.where("kept = (quality = 1)").count() > 0.95 * held_out.count()
    assert cotraining.train_quality_model(docs, labels.where("quality = 1")) is None


def test_rare_languages_get_pseudo_labels(spark):
    rows = [(i, f"text {i}", "en" if i % 100 else "eo", "web", 6) for i in range(1, 401)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    text, page = np.zeros(cotraining.TEXT_FEATURES + 1), np.zeros(cotraining.PAGE_FEATURES + 1)
    page[-1] = 5  # this view is sure that all are good, the other one of nothing
    taken = docs.select("doc_id").where("doc_id in (1, 100)")
    found = cotraining.surest_documents(docs, taken, [text, page], per_group=3).collect()
    assert {(r.view, r.label) for r in found} == {(1, 1.0)}
    assert sorted(r.doc_id for r in found) == [2, 3, 4, 200, 300, 400]


def test_a_model_from_odd_rows(spark):
    docs = odd_documents(spark)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality").where("doc_id < 9 or doc_id is null")
    scores = cotraining.score_quality(docs, cotraining.train_quality_model(docs, labels))
    assert scores.where("quality_score between 0 and 1").count() == docs.count()
    assert cotraining.train_quality_model(docs.where("false"), labels) is None


def test_odd_rows_and_empty_tables(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    operators = (
        lambda d: bpe.encode_digests(d, RANKS),
        lambda d: packing.pack(packing.token_pieces(d, WORDS)).where("piece = 0"),
        lambda d: sharding.assign_shards(d, ["a", "b"]),
        lambda d: cotraining.score_quality(d, None),
    )
    for operator in operators:
        assert operator(docs).count() == docs.count()
        assert operator(none).count() == 0
