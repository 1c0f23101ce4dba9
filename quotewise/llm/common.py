"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.sources.files import new_location
from quotewise.sources.tables import table_path

#: White space that separates words.
SPACES = " \t\n\v\f\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """The runs of characters other than ``SPACES``, in order."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it.

    A column mentioned inside a lambda is otherwise computed again for every
    array element the lambda visits.
    """
    return F.transform(F.array(value), use)[0]


def save_and_read(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    What follows no longer depends on the steps that made ``df``, so the loss of
    an executor costs a read and not a recomputation.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as :func:`save_and_read` gives it, for the length of a ``with`` block.

    The table is removed afterwards, so whatever is made from it must be written by then.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.parquet(path)  # refuses a folder that exists, so this one is new
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
