"""Streaming statistics across micro-batches: late data, output modes, restarts."""

import math
import os

from pyspark.sql import functions as F

from quotewise.operators.spreads import spread_stats
from quotewise.plans.loads import decode_topic_to_tables
from quotewise.sources.store import PointStore
from quotewise.sources.topic import read_topic
from quotewise.streaming.jobs import spread_store_stream
from quotewise.streaming.stats import emissions, run_stats_stream, stats_result
from tests.compare import assert_same_rows, spark_rows
from tests.helpers import T0_NS, T0_US, messages, quote_text

# (seconds after T0 or None, spread) per micro-batch; batch 3 holds a late quote for second 0.
BATCHES = [
    [(0.1, 0.25), (0.9, 0.75), (1.0, 0.5)],
    [(5.0, 1.0)],
    [(6.0, 0.25)],
    [(0.5, 2.0), (5.5, 0.5), (None, 9.0)],
    [(60.0, 0.25)],
]


def _stage(spark, folder, batches=BATCHES):
    """One file per batch, written in order, so the file source reads one per trigger."""
    for i, batch in enumerate(batches):
        values = [quote_text(1.0, 1.0 + s, None if t is None else T0_NS + int(round(t * 1e9))) for t, s in batch]
        messages(spark, values, partition=i).coalesce(1).write.mode("append").parquet(folder)


def _counts(df):
    return {(r.us - T0_US) // 1_000_000: r.sample_size for r in df.select(F.unix_micros("window_start").alias("us"), "sample_size").collect()}


def _per_batch(spark, out):
    rows = emissions(spark, out).select(F.unix_micros("window_start").alias("us"), "sample_size", "batch_id").collect()
    got = {}
    for r in rows:
        got.setdefault(r.batch_id, {})[(r.us - T0_US) // 1_000_000] = r.sample_size
    return got


def _run(spark, scratch, mode, watermark):
    topic = os.path.join(scratch, "topic")
    _stage(spark, topic)
    stream = read_topic(spark, path=topic, max_per_trigger=1)
    out = os.path.join(scratch, "out")
    run_stats_stream(stream, mode, out, os.path.join(scratch, "ck"), "1 second", watermark)
    return out


def test_complete_mode_keeps_late_quotes(spark, scratch):
    out = _run(spark, scratch, "complete", "1 second")
    per_batch = _per_batch(spark, out)
    assert per_batch[0] == {0: 2, 1: 1}
    assert per_batch[3] == {0: 3, 1: 1, 5: 2, 6: 1}
    final = stats_result(spark, out, "complete").where(F.col("window_start") == F.timestamp_micros(F.lit(T0_US))).first()
    assert (final.min_spread, final.max_spread, final.avg_spread, final.sample_size) == (0.25, 2.0, 1.0, 3)
    assert _counts(stats_result(spark, out, "complete")) == {0: 3, 1: 1, 5: 2, 6: 1, 60: 1}


def test_update_mode_emits_changed_windows_and_equals_batch(spark, scratch):
    out = _run(spark, scratch, "update", None)
    per_batch = _per_batch(spark, out)
    assert per_batch[1] == {5: 1} and per_batch[2] == {6: 1} and per_batch[3] == {0: 3, 5: 2}
    topic = spark.read.parquet(os.path.join(scratch, "topic"))
    expected = spread_stats(topic, 1, with_end=True)
    assert_same_rows(spark_rows(stats_result(spark, out, "update")), spark_rows(expected), "update")


def test_append_mode_emits_final_windows_once(spark, scratch):
    out = _run(spark, scratch, "append", "1 second")
    per_batch = _per_batch(spark, out)
    assert per_batch.get(2) == {0: 2, 1: 1}
    assert {w for b in per_batch.values() for w in b} == {0, 1, 5, 6}
    assert _counts(stats_result(spark, out, "append")) == {0: 2, 1: 1, 5: 2, 6: 1}


def test_store_job_survives_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _stage(spark, topic, BATCHES[:2])
    store = PointStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "ck")

    def run():
        spread_store_stream(read_topic(spark, path=topic), store, checkpoint, trigger={"availableNow": True}).awaitTermination()

    run()
    _stage_more = BATCHES[2:]
    for i, batch in enumerate(_stage_more, start=2):
        values = [quote_text(1.0, 1.0 + s, None if t is None else T0_NS + int(round(t * 1e9))) for t, s in batch]
        messages(spark, values, partition=i).coalesce(1).write.mode("append").parquet(topic)
    run()
    run()  # nothing new: no further batch, store unchanged
    expected = spread_stats(spark.read.parquet(topic), 1).select(
        F.lit("testmeasurement").alias("measurement"), F.col("window_start").alias("time"),
        "min_spread", "max_spread", "avg_spread", "sample_size")
    current = store.current().drop("batch_id")
    assert_same_rows(spark_rows(current), spark_rows(expected), "restart")
    # Replaying a batch appends copies that resolve to the same store.
    store.write_batch(current.limit(2), 0)
    assert_same_rows(spark_rows(store.current().drop("batch_id")), spark_rows(current), "replay")


def test_topic_source_resumes_after_last_consumed_record(spark, scratch):
    from quotewise.streaming.sink import batch_table_writer, read_batch_table, run_to_end
    from quotewise.plans.streams import BATCH_LOG_SCHEMA

    topic, log, checkpoint = (os.path.join(scratch, n) for n in ("topic", "log", "ck"))
    _stage(spark, topic, BATCHES[:3])

    def run():
        stream = read_topic(spark, path=topic, max_per_trigger=1).select("topic", "partition", "offset")
        run_to_end(stream, batch_table_writer(log), checkpoint)

    run()
    _stage_later = BATCHES[3:]
    for i, batch in enumerate(_stage_later, start=3):
        values = [quote_text(1.0, 1.0 + s, None if t is None else T0_NS + int(round(t * 1e9))) for t, s in batch]
        messages(spark, values, partition=i).coalesce(1).write.mode("append").parquet(topic)
    run()
    rows = read_batch_table(spark, log, BATCH_LOG_SCHEMA).collect()
    keys = [(r.partition, r.offset) for r in rows]
    assert len(keys) == len(set(keys)) == sum(len(b) for b in BATCHES)
    # One file per trigger: batch ids 0..4 without gaps, each partition in its own batch.
    assert sorted({r.batch_id for r in rows}) == [0, 1, 2, 3, 4]
    assert all(r.batch_id == r.partition for r in rows)


def test_streaming_moving_average_replaces_old_versions(spark, scratch):
    import datetime as dt

    from quotewise.schema import VERSION_SCHEMA
    from quotewise.sources.files import read_files_stream
    from quotewise.streaming.jobs import moving_average_stream, smoothed_result

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # (second, avg_spread, batch_id) per micro-batch; later batches bring newer versions.
    batches = [
        [(0, 9.0, 0), (10, 2.0, 0), (30, 4.0, 0)],
        [(0, 1.0, 1), (20, 3.0, 1), (30, 4.0, 0)],  # second 30 again: a repeated copy
        [(10, None, 2), (31, float("nan"), 2)],  # second 10 loses its value; NaN enters
    ]
    folder = os.path.join(scratch, "versions")
    for batch in batches:
        rows = [("testmeasurement", t0 + dt.timedelta(seconds=s), None, None, a, 1, b) for s, a, b in batch]
        rows.append(("spread_other", t0, None, None, 100.0, 1, 9))
        spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    stream = read_files_stream(spark, VERSION_SCHEMA, folder, max_files_per_trigger=1)
    out = os.path.join(scratch, "smoothed")
    query = moving_average_stream(
        stream, PointStore(spark, os.path.join(scratch, "points")), out, os.path.join(scratch, "ck"),
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    got = {
        (r.w, r.field): r.value
        for r in smoothed_result(spark, out)
        .select((F.unix_seconds("window_start") - int(t0.timestamp())).alias("w"), "field", "value")
        .collect()
    }
    # Brute force over the final versions: avg_spread at 0 -> 1.0, 20 -> 3.0, 30 -> 4.0, 31 -> NaN;
    # sample_size 1.0 at 0, 10, 20, 30, 31.
    final_avg = {0: 1.0, 20: 3.0, 30: 4.0, 31: float("nan")}
    final_n = {0: 1.0, 10: 1.0, 20: 1.0, 30: 1.0, 31: 1.0}
    expected = {}
    for field, entries in (("avg_spread", final_avg), ("sample_size", final_n)):
        for w in range(-14, 32):
            inside = [v for s, v in entries.items() if w <= s < w + 15]
            if inside:
                expected[(w, field)] = sum(inside) / len(inside)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (math.isnan(v) and math.isnan(got[k])) or math.isclose(got[k], v), (k, got[k], v)


def test_decode_job_rerun_adds_nothing(spark, scratch):
    from quotewise.plans.loads import decode_topic_to_tables

    topic = os.path.join(scratch, "topic")
    _stage(spark, topic)
    out = os.path.join(scratch, "decoded")

    def run():
        return decode_topic_to_tables(read_topic(spark, path=topic), out)

    quotes_path, quarantine_path = run()
    first = sorted(spark_rows(spark.read.parquet(quotes_path)))
    run()
    assert sorted(spark_rows(spark.read.parquet(quotes_path))) == first
    assert len(first) == sum(1 for b in BATCHES for t, _ in b if t is not None)
    assert [r.reason for r in spark.read.parquet(quarantine_path).collect()] == ["no_timestamp"]


def test_store_is_the_same_in_complete_and_update_mode(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _stage(spark, topic)
    currents = []
    for mode in ("complete", "update"):
        store = PointStore(spark, os.path.join(scratch, f"store_{mode}"))
        stream = read_topic(spark, path=topic, max_per_trigger=1)
        spread_store_stream(
            stream, store, os.path.join(scratch, f"ck_{mode}"), mode=mode, trigger={"availableNow": True}
        ).awaitTermination()
        currents.append(spark_rows(store.current().drop("batch_id")))
    assert_same_rows(currents[0], currents[1], "modes")
    assert len(currents[0]) == 5


def test_store_job_with_rocksdb_state(spark, scratch):
    topic = os.path.join(scratch, "topic")
    _stage(spark, topic)
    store = PointStore(spark, os.path.join(scratch, "store"))
    query = spread_store_stream(
        read_topic(spark, path=topic, max_per_trigger=2), store, os.path.join(scratch, "ck"),
        trigger={"availableNow": True}, state_partitions=2, rocksdb_state=True,
    )
    query.awaitTermination()
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert any(k.startswith("rocksdb") for k in metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    expected = spread_stats(spark.read.parquet(topic), 1)
    assert store.current().count() == expected.count() == 5


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, scratch):
    from quotewise.plans import batch, streams

    source, folder = f"{data_root}/sf0.001", f"{scratch}/data"
    for name in ("quote_messages", "spread_points"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (
        streams.topic_stream_source,
        streams.microbatch_sink,
        streams.complete_mode_stats,
        streams.update_mode_stats,
        streams.watermark,
        streams.spread_stream_store,
        streams.moving_average_stream,
        batch.quote_decode,
    ):
        assert job(spark, folder).count() == job(spark, source).count() > 0, job.__name__


def test_few_files_for_each_day(spark, scratch):
    day = 86_400
    batches = [[(d * day + i * 1_000.0, 0.5) for d in range(3) for i in range(80)] for _ in range(6)]
    topic = os.path.join(scratch, "topic")
    _stage(spark, topic, batches)

    def most_files(folder):
        return max(sum(f.endswith(".parquet") for f in files) for _, _, files in os.walk(folder))

    store = PointStore(spark, os.path.join(scratch, "store"))
    stream = read_topic(spark, path=topic)
    spread_store_stream(
        stream, store, os.path.join(scratch, "ck"), trigger={"availableNow": True}, state_partitions=8
    ).awaitTermination()
    assert store.current().count() == 240
    assert most_files(store.path) <= 4
    quotes, _ = decode_topic_to_tables(read_topic(spark, path=topic), os.path.join(scratch, "decoded"))
    assert spark.read.parquet(quotes).count() == 6 * 240
    assert most_files(quotes) == 1
