"""A corpus made ready for training: filtered, deduplicated, cleared of secrets, packed.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it
kept. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.common import read_documents, save_and_read, text_or_empty
from quotewise.llm.exact import find_copies
from quotewise.llm.jobs import tokenizer_path
from quotewise.llm.near import join_similar
from quotewise.llm.packing import pack, token_pieces
from quotewise.llm.quality import apply_quality_rules
from quotewise.llm.secrets import mask_secrets


def _whole_rows(docs: DataFrame, *more: Column) -> DataFrame:
    """Identifier and text next to each whole row, whose columns no operator then sees or changes."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"), *more)


def _keep(docs: DataFrame, decisions: DataFrame, text: Column) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, matched by identifier and digest of ``text``.

    Of rows that repeat both, one stays.
    """
    id_and_digest = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id")]
    kept = decisions.where("kept").select(*id_and_digest, F.col("text_sha256").alias("digest"))
    rows = _whole_rows(docs, *id_and_digest, F.sha2(text.cast("binary"), 256).alias("digest"))
    return rows.join(kept, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("document.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules. Null and empty texts fail; an empty table stays empty."""
    return apply_quality_rules(_whole_rows(docs)).where("kept").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts. Null and empty texts are equal; an empty table stays empty."""
    lower = F.translate(text_or_empty(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return _keep(docs, find_copies(docs.select("doc_id", "text")), lower)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies. Texts too short to compare only equal themselves."""
    return _keep(docs, join_similar(docs.select("doc_id", "text")), text_or_empty())


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, with a mask in place of each secret. Null texts stay null; an empty table stays empty."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every document, packed into sequences. A null or empty text has one, its end."""
    return pack(token_pieces(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``data_dir``; each result is saved."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save_and_read(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
