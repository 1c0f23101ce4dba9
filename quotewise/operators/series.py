"""Read side of the store: metric selection and smoothing of a series.

A series in long form has one row per entry ``(time, field, value)``, where
``field`` names a metric (``min_spread``, ``max_spread``, ``avg_spread`` or
``sample_size``) and ``value`` is a double.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.quotes import floor_div
from quotewise.operators.store import as_utc
from quotewise.schema import DEFAULT_SMOOTHING_SECONDS, METRICS

MICROS_PER_SECOND = 1_000_000
# Smoothing runs per (field, block of time); one hour keeps every block small
# while the copied look-back rows stay a tiny share of the input.
DEFAULT_BLOCK_SECONDS = 3_600


def metric_select(
    points: DataFrame,
    measurement: str,
    fields: Sequence[str] = METRICS,
    start: dt.datetime | str | None = None,
    stop: dt.datetime | str | None = None,
) -> DataFrame:
    """Raw values of chosen metrics of one measurement, in long form.

    ``points`` holds one current row per point. The measurement matches
    exactly; ``[start, stop)`` optionally bounds time. Each point gives one
    ``(time, field, value)`` entry per chosen field whose value is not NULL
    (NaN is kept); ``sample_size`` becomes a double exactly.
    """
    unknown = set(fields) - set(METRICS)
    if unknown:
        raise ValueError(f"unknown metrics: {sorted(unknown)}")
    df = points.where(F.col("measurement") == F.lit(measurement))
    if start is not None:
        df = df.where(F.col("time") >= F.lit(as_utc(start)))
    if stop is not None:
        df = df.where(F.col("time") < F.lit(as_utc(stop)))
    wide = df.select("time", *[F.col(f).cast("double").alias(f) for f in fields])
    long = wide.unpivot(["time"], list(fields), "field", "value")
    return long.where(F.col("value").isNotNull())


def moving_average(
    series: DataFrame,
    period_seconds: int = DEFAULT_SMOOTHING_SECONDS,
    by: Sequence[str] = ("field",),
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Trailing time-frame mean: each entry's value becomes the mean of its series
    over ``[time - (period - 1 s), time]``.

    The frame is by time, not by row count: partial frames are allowed and
    missing seconds are not filled. A NaN in the frame gives NaN.

    Rather than one task per series, entries are split into blocks of
    ``block_seconds``. Entries in the last ``period - 1`` seconds of a block
    are also copied into the next block as look-back rows, so every frame
    lies inside one block; copies are dropped after the window function.
    """
    if period_seconds < 1:
        raise ValueError("period_seconds must be at least 1")
    lookback = (period_seconds - 1) * MICROS_PER_SECOND
    block = block_seconds * MICROS_PER_SECOND
    if lookback >= block:
        raise ValueError("block_seconds must exceed the smoothing period")
    us = F.unix_micros(F.col("time"))
    own = floor_div(us, block)
    near_end = (us - own * F.lit(block)) >= F.lit(block - lookback)
    placed = series.select(
        *by,
        "time",
        "value",
        us.alias("_us"),
        F.explode(
            F.when(
                near_end,
                F.array(
                    F.struct(own.alias("block"), F.lit(False).alias("copy")),
                    F.struct((own + 1).alias("block"), F.lit(True).alias("copy")),
                ),
            ).otherwise(F.array(F.struct(own.alias("block"), F.lit(False).alias("copy"))))
        ).alias("_p"),
    )
    frame = Window.partitionBy(*by, F.col("_p.block")).orderBy("_us").rangeBetween(-lookback, 0)
    smoothed = placed.select(*by, "time", F.avg("value").over(frame).alias("value"), F.col("_p.copy").alias("_copy"))
    return smoothed.where(~F.col("_copy")).select("time", *by, "value")


def series_downsample(
    series: DataFrame,
    period_seconds: int = DEFAULT_SMOOTHING_SECONDS,
    by: Sequence[str] = ("field",),
) -> DataFrame:
    """Mean per field over non-overlapping, epoch-aligned windows of ``period_seconds``.

    Output: ``window_start``, ``by`` columns, ``value``. Empty windows give no row.
    """
    period = period_seconds * MICROS_PER_SECOND
    start_us = floor_div(F.unix_micros(F.col("time")), period) * F.lit(period)
    grouped = series.select(*by, start_us.alias("_ws"), "value").groupBy("_ws", *by).agg(F.avg("value").alias("value"))
    return grouped.select(F.timestamp_micros("_ws").alias("window_start"), *by, "value")
