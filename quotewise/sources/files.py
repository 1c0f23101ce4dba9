"""Streaming reads of Parquet files, and scratch locations for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def read_files_stream(
    spark: SparkSession,
    schema: T.StructType,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files of ``folder``; new files become new rows.

    ``file_glob`` restricts the files taken (for example one table of a
    dataset folder); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rebalanced_for_write(df: DataFrame, *partition_cols: str, spread: Column | None = None) -> DataFrame:
    """``df`` shuffled so each output partition value is written by few tasks.

    Uses the ``rebalance`` hint: adaptive execution coalesces small shuffle
    partitions (few files per folder instead of one per task and folder) and
    splits a skewed value, such as a hot day, over several tasks. Stateful
    streams run without adaptive execution, which leaves the hint without effect;
    there each partition value is written by one task for each value of ``spread``.
    """
    if spread is not None and df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        return df.repartition(*partition_cols, spread)
    return df.hint("rebalance", *partition_cols)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, stores and intermediate tables of the jobs live
    under it, so every executor and a restarted driver see them. Only a
    local-mode session without the setting gets a fresh temporary folder
    (then registered as its checkpoint folder); a cluster session without it
    is an error, since a node-local folder would not survive the loss of
    that node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: set it to a folder that every node of the cluster can reach"
            )
        root = tempfile.mkdtemp(prefix="quotewise-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/quotewise/{job}/{uuid.uuid4().hex}"
