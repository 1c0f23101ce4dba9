import corpus_pipeline
from tests.llm.helpers import no_documents, odd_documents, random_words

BASE = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_their_promises(spark, data_root):
    docs = odd_documents(spark)
    good = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert good.columns == docs.columns
    single = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert single.count() == docs.selectExpr("lower(coalesce(text, ''))").distinct().count()
    distinct = corpus_pipeline.drop_near_copies(spark, single, "")
    assert 0 < distinct.count() < single.count() and distinct.columns == docs.columns
    assert corpus_pipeline.hide_secrets(spark, docs, "").columns == docs.columns


def test_no_other_column_changes(spark, scratch):
    """Columns named like those that operators add keep their values, from one end to the other."""
    names = ["kept", "n_words", "_id", "id", "digest", "document", "known_secrets", "_secrets", "text_sha256", "base_failed"]
    # The secret is made up for the test.
    letters = str.maketrans("0123456789", "aeioulnrst")
    prose = [". The ".join(" of ".join(random_words(seed + at, 9)) for at in range(0, 90, 9)) for seed in range(0, 600, 100)]
    texts = [text.translate(letters) + ". password=hunter2hunter2" for text in prose]
    rows = [(i, t, "en", "web", len(t), *[f"{name} {i}" for name in names]) for i, t in enumerate(texts + texts[:2])]
    docs = spark.createDataFrame(rows + [(None,) * len(rows[0]), (3, "", *rows[0][2:])], [*BASE, *names])
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns and left.count()
        for row in left.where("doc_id IS NOT NULL").collect():
            assert [row[name] for name in names] == [f"{name} {row.doc_id}" for name in names]
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5, 6, 7]
    assert all("hunter2" not in r.text and r.n_chars == len(r.text) for r in left.collect())
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({r.doc_id for r in packed}) == [2, 3, 4, 5, 6, 7]


def test_an_empty_table_passes_through(spark):
    docs = no_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
