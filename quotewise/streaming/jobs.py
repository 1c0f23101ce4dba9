"""Streaming jobs that keep the point store current.

``spread_store_stream`` is the main job: topic -> decoded quotes -> one-second
spread statistics -> points -> store. It runs in update mode without a
watermark by default: state keeps every window, late quotes are folded into
their window, and each micro-batch upserts only the points it changed. The
checkpoint records consumed offsets and window state, so a restart resumes
after the last committed batch; a replayed batch is stored under its first
number again, so what other writers stored since stays current.

``moving_average_stream`` smooths stored points read as a stream, replacing
an older version of a point by its newer one in every window it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotewise.functions.quotes import floor_div, utc_day
from quotewise.operators.points import metric_points
from quotewise.operators.series import MICROS_PER_SECOND, metric_select
from quotewise.operators.store import resolve_versions, time_bounds
from quotewise.schema import DEFAULT_MEASUREMENT, DEFAULT_SMOOTHING_SECONDS, DEFAULT_WINDOW, METRICS
from quotewise.sources.store import PointStore
from quotewise.streaming.sink import batch_table_writer, read_batch_table, start_stream
from quotewise.streaming.stats import stream_spread_stats


def spread_store_stream(
    messages: DataFrame,
    store: PointStore,
    checkpoint: str,
    *,
    measurement: str = DEFAULT_MEASUREMENT,
    window: str = DEFAULT_WINDOW,
    mode: str = "update",
    watermark: str | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    rocksdb_state: bool = False,
) -> StreamingQuery:
    """Start the job that turns a message stream into stored spread points.

    ``mode="complete"`` re-sends every window each batch, as a dashboard feed
    would; ``mode="update"`` (the default) sends only changed windows. Both
    give the same store. A ``watermark`` bounds state but drops quotes that
    arrive later than it. Without one, state keeps every window for as long as
    the job runs; ``rocksdb_state`` keeps it in RocksDB instead of memory.
    """
    points = metric_points(stream_spread_stats(messages, window, watermark), measurement)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, batch_id, checkpoint)

    return start_stream(
        points,
        write,
        checkpoint,
        output_mode=mode,
        trigger=trigger,
        state_partitions=state_partitions,
        rocksdb_state=rocksdb_state,
    )


SMOOTHED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _window_smoother(points: PointStore, output: str, period_seconds: int, measurement: str):
    """The batch function of :func:`moving_average_stream`."""
    period = period_seconds
    write_output = batch_table_writer(output)

    def smooth(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select("measurement", "time", *METRICS).persist()
        try:
            bounds = time_bounds(changed)
            if bounds is None:
                return
            points.write_batch(changed, batch_id, output)
            # Windows [w, w + period) that contain a changed point.
            sec = floor_div(F.unix_micros(F.col("time")), MICROS_PER_SECOND)
            touched = changed.select(
                F.explode(F.sequence(sec - (period - 1), sec)).alias("w")
            ).distinct()
            # Current entries that can fall into a touched window, from the days of
            # those windows only. The list grows with the calendar, not with the input.
            first = bounds[0].replace(microsecond=0) - dt.timedelta(seconds=period - 1)
            after = bounds[1].replace(microsecond=0) + dt.timedelta(seconds=period)
            margin = F.make_dt_interval(secs=F.lit(period))
            reach = F.explode(
                F.array(utc_day(F.col("time") - margin), utc_day("time"), utc_day(F.col("time") + margin))
            )
            days = [r.d for r in changed.select(reach.alias("d")).distinct().collect()]
            current = points.current(
                start=first,
                stop=after,
                measurement=measurement,
                days=days,
            )
            entries = metric_select(current, measurement)
            esec = floor_div(F.unix_micros(F.col("time")), MICROS_PER_SECOND)
            placed = entries.select("field", "value", F.explode(F.sequence(esec - (period - 1), esec)).alias("w"))
            placed = placed.join(touched, on="w", how="left_semi")
            means = placed.groupBy("w", "field").agg(F.avg("value").alias("value"))
            # Touched windows left without an entry of a field get a tombstone.
            slots = touched.select("w", F.explode(F.array(*[F.lit(f) for f in METRICS])).alias("field"))
            result = slots.join(means, on=["w", "field"], how="left").select(
                F.timestamp_seconds("w").alias("window_start"),
                "field",
                "value",
                F.col("value").isNotNull().alias("present"),
            )
            write_output(result, batch_id)
        finally:
            changed.unpersist()

    return smooth


def moving_average_stream(
    versions: DataFrame,
    points: PointStore,
    output: str,
    checkpoint: str,
    *,
    measurement: str = DEFAULT_MEASUREMENT,
    period_seconds: int = DEFAULT_SMOOTHING_SECONDS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the job smoothing stored points, read as a stream of versions.

    Windows are ``[w, w + period)`` for every whole second ``w``, advancing by
    one second. A streaming aggregate keeps the newest version of each point
    (largest ``batch_id``) and emits the points a batch changed. For those,
    the batch function records the point in ``points`` and recomputes only
    the windows containing them from current points, so a newer version
    replaces the older one in every window. Windows that lose their last
    entry of a field are recorded as absent.
    """
    mine = versions.where(F.col("measurement") == F.lit(measurement))
    newest = resolve_versions(mine)
    fn = _window_smoother(points, output, period_seconds, measurement)
    return start_stream(
        newest, fn, checkpoint, output_mode="update", trigger=trigger, state_partitions=state_partitions
    )


def smoothed_result(spark: SparkSession, output: str, period_seconds: int = DEFAULT_SMOOTHING_SECONDS) -> DataFrame:
    """The smoothed series after the last batch: one row per (window, field) with an entry."""
    rows = read_batch_table(spark, output, SMOOTHED_SCHEMA)
    latest = resolve_versions(rows, key=("window_start", "field"))
    return latest.where(F.col("present")).select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(period_seconds))).alias("window_end"),
        "field",
        "value",
    )
