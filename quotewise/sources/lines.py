"""Points as text lines, the form in which a time-series database imports them.

A line is ``measurement field=value,... time``: commas and spaces in the measurement
follow a backslash, whole numbers end in ``i``, and the time is in epoch nanoseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.quotes import NANOS_PER_MICRO, event_time
from quotewise.schema import METRICS


def point_line() -> Column:
    """The line of a point. A metric that is NULL, NaN or infinite is left out, as the format cannot hold it."""

    def field(metric: str) -> Column:
        value = F.col(metric)
        text = F.concat(F.lit(f"{metric}="), value.cast("string"))
        if metric == "sample_size":
            return F.concat(text, F.lit("i"))
        # concat_ws skips NULL.
        return F.when(F.abs(value) < float("inf"), text)

    name = F.regexp_replace("measurement", "([, ])", r"\\$1")
    nanos = F.unix_micros("time") * NANOS_PER_MICRO
    return F.concat_ws(" ", name, F.concat_ws(",", *[field(m) for m in METRICS]), nanos.cast("string"))


def write_point_lines(points: DataFrame, path: str) -> None:
    """Write each point as one line to text files in the new folder ``path``."""
    points.select(point_line().alias("value")).write.text(path)


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """The points in text files written by :func:`write_point_lines`, each with its ``line``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    # The fields and the time hold no spaces, whatever the measurement holds.
    parts = [F.regexp_extract("line", r"^(.*) ([^ ]*) (-?\d+)$", i) for i in (1, 2, 3)]

    def metric(name: str) -> Column:
        text = F.regexp_extract(parts[1], rf"(?:^|,){name}=([^,i]*)", 1)
        return F.when(text != "", text).cast("bigint" if name == "sample_size" else "double").alias(name)

    return lines.select(
        F.regexp_replace(parts[0], r"\\([, ])", "$1").alias("measurement"),
        event_time(parts[2].cast("bigint")).alias("time"),
        *[metric(m) for m in METRICS],
        "line",
    )
