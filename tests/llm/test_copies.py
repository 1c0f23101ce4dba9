import random
from collections import Counter, defaultdict

from quotewise.llm import exact, near, passages
from quotewise.llm.components import connected_components
from quotewise.llm.shingles import shingles_of, words_of
from tests.llm.helpers import no_documents, odd_documents, random_words


def lower(text):
    return (text or "").encode().translate(exact.LOWER)


def test_exact_copies_match_plain_python_even_with_clashing_identifiers(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: lower(r.text) for r in docs.collect()}
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    for bits in (63, 6):
        for r in exact.find_copies(docs, bits).collect():
            same = groups[texts[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), max(same) == r.doc_id)


def test_chunks_join_up_and_follow_the_content():
    data = random.Random(4).randbytes(200_000)
    chunks = exact.cut(data)
    assert b"".join(chunks) == data and all(1024 <= len(c) <= 16_384 for c in chunks[:-1])
    assert len(set(chunks) & set(exact.cut(b"inserted" + data))) > 0.8 * len(chunks)


def similar_by_brute_force(docs):
    rows = docs.collect()
    sets = [set(shingles_of(words_of((r.text or "").encode())).tolist()) for r in rows]
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for h in s:
            holders[h].append(i)
    links = defaultdict(set)
    for i, s in enumerate(sets):
        for j, n in Counter(j for h in s for j in holders[h]).items():
            if j != i and n >= 0.8 * (len(s) + len(sets[j]) - n) - 1e-9:
                links[rows[i].doc_id].add(rows[j].doc_id)
    return links


def assert_join_is_whole(docs):
    links = similar_by_brute_force(docs)
    rows = near.join_similar(docs).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == docs.count()
    assert all(r.n_links == len(links[r.doc_id]) for r in rows)
    assert all(classes[a] == classes[b] for a, others in links.items() for b in others)
    assert sum(r.kept for r in rows) == len(set(classes.values()))


def test_similarity_join_finds_every_link(spark, data_root, monkeypatch):
    assert_join_is_whole(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text"))
    # One large group of near copies, worked through in several tiles.
    monkeypatch.setattr(near, "TILE_TEXTS", 60)
    base, rng, rows = random_words(3, 80), random.Random(3), []
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(80)] = f"x{rng.randrange(50)}"
        rows.append((i, " ".join(words)))
    assert_join_is_whole(spark.createDataFrame(rows, "doc_id long, text string"))


def test_pruning_keeps_pairs_at_the_threshold():
    needed = near.least_matches(0.8, 1e-6)
    assert needed[25] < 15 and 60 < needed[125] < 90


def test_components_of_a_long_path(spark):
    edges = spark.range(200).selectExpr("id + 1 AS a", "id AS b").unionAll(spark.range(1).selectExpr("900L", "901L"))
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_repeated_passages_with_and_without_edits(spark):
    passage, edited = random_words(5, 60), random_words(6, 70)
    changed = edited[:20] + ["new"] + edited[21:45] + edited[46:]
    texts = [
        random_words(7, 100) + passage + random_words(8, 50),
        random_words(9, 10) + passage + random_words(10, 80),
        edited + random_words(11, 30),
        random_words(12, 33) + changed,
        random_words(13, 50) + passage[:30],  # too short to count
        random_words(14, 300),
    ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.other_doc_id): r for r in passages.find_repeated_passages(docs).collect()}
    assert set(found) == {(0, 1), (1, 0), (2, 3), (3, 2)}
    assert tuple(found[0, 1])[1:] == (100, 160, 1, 10, 70, 60)
    assert tuple(found[3, 2])[1:] == (33, 102, 2, 0, 70, 68)


def test_all_passages_of_a_pair_are_found(spark):
    rows, expected = [], set()
    for k, (first, gap, second) in enumerate([(100, 30, 100), (100, 60, 100), (40, 15, 300)] * 4):
        head, tail = random_words(100 + k, first), random_words(200 + k, second)
        for side in (0, 1):
            text = head + random_words(300 + 2 * k + side, gap) + tail
            rows.append((2 * k + side, " ".join(f"{k}{w}" for w in text)))
            places = [(0, first)] * (first >= 50) + [(first + gap, first + gap + second)]
            expected |= {(2 * k + side, *p) for p in places}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.start_word, r.end_word) for r in passages.find_repeated_passages(docs).collect()}
    assert found == expected


def test_word_hashes_tell_words_apart_wherever_they_stand():
    words = [w.encode() for w in random_words(700, 30_000)] + [b"x" * 200_000, "\u00e9t\u00e9".encode()]
    text = b" ".join(words) + b"  .. " + words[0].upper() + b"," + words[-1]
    hashes = passages.word_hashes(text).tolist()
    assert len(hashes) == len(words) + 2 == len(words_of(text))
    assert len(set(zip(words_of(text), hashes))) == len(set(hashes)) == len(set(words_of(text)))
    assert not len(passages.word_hashes(b"")) and not len(passages.word_hashes(b" ;"))


def test_most_edited_passages_are_found(spark):
    """Pairs of made-up texts that share one passage, in which a share of the words was replaced."""
    rng, rows, trials = random.Random(15), [], {}
    for length in (60, 100, 200):
        for same in (1, 0.95, 0.9, 0.85):
            for _ in range(60):
                k = len(rows)
                passage = [f"{k}p{i}" for i in range(length)]
                edited = list(passage)
                for i in rng.sample(range(length), round(length * (1 - same))):
                    edited[i] = f"{k}e{i}"
                for side, middle in enumerate((passage, edited)):
                    around = [[f"{k}s{side}{part}{i}" for i in range(80)] for part in "ab"]
                    rows.append((k + side, " ".join(around[0] + middle + around[1])))
                trials[k] = length, same
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id for r in passages.find_repeated_passages(docs).collect() if r.other_doc_id == r.doc_id + 1}
    hits = Counter(trials[k] for k in found if k in trials)
    assert len(hits) == 12 and min(hits.values()) >= 0.9 * 60, hits


def test_passages_made_of_common_blocks_are_found(spark):
    blocks = [[f"b{k}{w}" for w in random_words(400 + k, 45)] for k in range(5)]
    texts = {i: random_words(500 + i, 20) + sum(blocks, []) + random_words(600 + i, 20) for i in (100, 101)}
    # Each block and each two halves of neighbours also stand in documents of their own.
    pieces = blocks + [a[23:] + b[:22] for a, b in zip(blocks, blocks[1:])]
    for i in range(100):
        for k, piece in enumerate(pieces):
            texts[1000 + i * len(pieces) + k] = random_words(2000 + 10 * i + k, 10) + piece
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {tuple(r)[:6] for r in passages.find_repeated_passages(docs).collect()}
    assert {(100, 20, 245, 101, 20, 245), (101, 20, 245, 100, 20, 245)} <= found


def test_short_passages_are_found_though_many_documents_have_their_parts(spark):
    texts, expected = {}, set()
    for k in range(6):
        passage = [f"p{k}{w}" for w in random_words(800 + k, 64)]
        for i in (2 * k, 2 * k + 1):
            texts[i] = random_words(900 + i, 20) + passage + random_words(950 + i, 20)
        expected |= {(2 * k, 20, 84, 2 * k + 1, 20, 84), (2 * k + 1, 20, 84, 2 * k, 20, 84)}
        for i in range(120):  # parts too short to count
            start = (0, 6, 13, 19)[i % 4]
            texts[1000 * (k + 1) + i] = random_words(5000 + 200 * k + i, 10) + passage[start : start + 45]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    for rows in (docs, docs.unionAll(docs)):
        assert {tuple(r)[:6] for r in passages.find_repeated_passages(rows).collect()} == expected


def test_two_words_said_over_and_over_are_compared_a_few_times(spark):
    pairs = ([f"on{i}", f"and{i}"] for i in range(100))
    pair = next(p for p in pairs if len(passages.pick_seeds(passages.word_hashes(" ".join(p * 3).encode()))[0]) == 1)
    lengths = {i: 600 if i % 4 == 0 else 120 for i in range(20)}
    texts = {i: random_words(30_000 + i, 20) + pair * (n // 2) + random_words(31_000 + i, 20) for i, n in lengths.items()}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    rows, covered = passages.find_repeated_passages(docs).collect(), defaultdict(set)
    for r in rows:
        covered[r.doc_id].update(range(r.start_word, r.end_word))
    assert all(covered[i] >= set(range(20, 20 + n)) for i, n in lengths.items())
    # Two neighbours, and for each at most two places in 50 words, besides those near the end.
    assert max(Counter(r.doc_id for r in rows).values()) <= 2 * (2 * 600 // 50 + 10)


def test_places_that_only_seem_to_go_on_alike(spark):
    passage, endings = random_words(20, 60), {}
    for k in range(10_000):  # until two endings differ in all but the part of their hashes that orders places
        ending = [f"{w}e" for w in random_words(20_000 + k, passages.SEED)]
        for h in passages.pick_seeds(passages.word_hashes(" ".join(ending).encode()))[1]:
            pair = endings.setdefault(int(h) >> 16 & 0xFFFF, ending), ending
        if endings and pair[0] != pair[1]:
            break
    assert not set(pair[0]) & set(pair[1])
    texts = [passage + [f"{i}between{j}" for j in range(15)] + pair[i % 2] for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = passages.find_repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(12))
    assert {(r.start_word, r.end_word, r.other_start_word, r.other_end_word) for r in found} == {(0, 60, 0, 60)}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    copies = exact.find_copies(docs).collect()
    assert len(copies) == docs.count()
    assert sum(r.kept for r in copies) == len({lower(r.text) for r in docs.collect()})
    assert near.join_similar(docs).count() == docs.count()
    assert passages.find_repeated_passages(docs).count() > 0
    for operator in (exact.find_copies, near.join_similar, passages.find_repeated_passages):
        assert operator(no_documents(spark)).count() == 0
