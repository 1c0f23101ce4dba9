"""The corpus operators applied to the tables of a dataset folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame
of identifiers, counts and digests rather than texts, so results of two runs or
two implementations can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import bpe, cotraining, exact, licenses, near, packing, passages, quality, secrets, sharding
from quotewise.llm import vector_codes
from quotewise.llm.common import read_documents, save_and_read
from quotewise.sources.tables import table_path

SHARDS = 64


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the known formats, places of all."""
    found = secrets.find_secrets(read_documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in secrets.KNOWN_FORMATS],
        F.sha2(secrets.spans_text(F.col("known_secrets")), 256).alias("base_sha256"),
        secrets.spans_text(secrets.all_secrets()).alias("spans"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.apply_quality_rules(read_documents(spark, data_dir))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, with the places of the fixed phrases."""
    found = licenses.find_licenses(read_documents(spark, data_dir))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["word"]).alias("first_word"),
        F.array_max(F.col("phrases")["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(F.col("phrases")["label"])), ",").alias("base_labels"),
        F.array_join("license_labels", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the ``labels`` table."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    return cotraining.score_quality(docs, cotraining.train_quality_model(docs, labels))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share, word for word or nearly so."""
    return passages.find_repeated_passages(read_documents(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 2048."""
    return packing.pack(packing.token_pieces(read_documents(spark, data_dir), tokenizer_path("word_bpe_49k.json")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its equals stays."""
    return exact.find_copies(read_documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    shards = [f"shard-{i:04d}" for i in range(SHARDS)]
    return sharding.assign_shards(read_documents(spark, data_dir), shards).select("doc_id", "slot", "shard")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return bpe.encode_digests(read_documents(spark, data_dir), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near.join_similar(read_documents(spark, data_dir))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product code and error of every usable vector of ``embeddings``, and the error of all with its label."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    codebooks = vector_codes.train_codebooks(vectors)
    encoded = save_and_read(vector_codes.encode_vectors(vectors, codebooks), "vector-codes")
    by_label = encoded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(vector_codes.codebooks_text(codebooks)), 256).alias("codebooks_sha256"),
    )
