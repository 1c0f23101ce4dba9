"""Stored versions, upserts, retention and smoothing of the series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotewise.operators.series import metric_select, moving_average, series_downsample
from quotewise.operators.store import audit_points, resolve_versions, retention
from quotewise.schema import VERSION_SCHEMA
from quotewise.sources.store import PointStore
from quotewise.streaming.sink import batch_table_writer
from quotewise.streaming.stats import STATS_SCHEMA, stats_result
from tests.compare import assert_same_rows, spark_rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# (second after T0, batch_id, avg_spread)
VERSIONS = [(0, 0, 9.0), (0, 1, 1.0), (1, 0, 2.0), (14, 1, 3.0), (15, 1, 4.0), (40, 2, 5.0)]


def _versions(spark, rows=VERSIONS, measurement="testmeasurement"):
    data = [(measurement, T0 + dt.timedelta(seconds=s), None, None, a, 1, b) for s, b, a in rows]
    return spark.createDataFrame(data, VERSION_SCHEMA)


T0_S = int(T0.timestamp())


def _seconds(df, col="time"):
    return df.withColumn("_s", F.unix_seconds(col) - F.lit(T0_S))


def _avg_series(df):
    return {r._s: r.value for r in _seconds(df).where("field = 'avg_spread'").collect()}


def test_newest_version_wins(spark):
    current = resolve_versions(_versions(spark))
    got = {r._s: (r.avg_spread, r.batch_id) for r in _seconds(current).collect()}
    assert got == {0: (1.0, 1), 1: (2.0, 0), 14: (3.0, 1), 15: (4.0, 1), 40: (5.0, 2)}


def test_newest_version_wins_even_when_null(spark):
    rows = [(0, 0, 9.0), (0, 1, None)]
    current = resolve_versions(_versions(spark, rows)).collect()
    assert len(current) == 1 and current[0].avg_spread is None


def test_moving_average_by_time_frame(spark):
    series = metric_select(resolve_versions(_versions(spark)), "testmeasurement")
    assert _avg_series(moving_average(series, 15)) == {0: 1.0, 1: 1.5, 14: 2.0, 15: 3.0, 40: 5.0}


def test_moving_average_across_blocks_matches_brute_force(spark):
    rnd = random.Random(7)
    seconds = sorted(rnd.sample(range(0, 400), 150))
    rows = [(s, 0, rnd.choice([float("nan")] if s == 123 else [rnd.uniform(-1, 1)])) for s in seconds]
    series = metric_select(resolve_versions(_versions(spark, rows)), "testmeasurement", ["avg_spread"])
    got = moving_average(series, 15, block_seconds=20)
    values = dict((s, a) for s, _, a in rows)
    expected = []
    for s in seconds:
        frame = [values[t] for t in seconds if s - 14 <= t <= s]
        expected.append((T0 + dt.timedelta(seconds=s), "avg_spread", sum(frame) / len(frame)))
    exp_df = spark.createDataFrame(expected, "time timestamp, field string, value double")
    assert_same_rows(spark_rows(got.select("time", "field", "value")), spark_rows(exp_df), "blocks")


def test_downsample_windows(spark):
    series = metric_select(resolve_versions(_versions(spark)), "testmeasurement", ["avg_spread"])
    got = {r._s: r.value for r in _seconds(series_downsample(series, 15), "window_start").collect()}
    assert got == {0: 2.0, 15: 4.0, 30: 5.0}


def test_retention_keeps_the_cut(spark):
    as_of = T0 + dt.timedelta(days=30, seconds=14)
    kept = retention(resolve_versions(_versions(spark)), as_of, 30)
    assert sorted(r._s for r in _seconds(kept).collect()) == [14, 15, 40]


def test_store_upsert_is_idempotent(spark, scratch):
    store = PointStore(spark, f"{scratch}/store")
    store.write_versions(_versions(spark))
    new = _versions(spark, [(0, 0, 7.0), (99, 0, 8.0)]).drop("batch_id")
    assert store.upsert(new) > 2
    first = spark_rows(store.current())
    assert store.upsert(new) is None
    assert_same_rows(spark_rows(store.current()), first, "rerun")
    got = {r._s: r.avg_spread for r in _seconds(store.current()).collect()}
    assert got == {0: 7.0, 1: 2.0, 14: 3.0, 15: 4.0, 40: 5.0, 99: 8.0}


def test_newest_write_wins_among_streams_and_upserts(spark, scratch):
    store = PointStore(spark, f"{scratch}/store")

    def points(*rows):
        return _versions(spark, [(s, 0, value) for s, value in rows]).drop("batch_id")

    def values(store):
        return {r._s: r.avg_spread for r in _seconds(store.current()).collect()}

    store.write_batch(points((0, 1.0), (1, 1.0), (2, 1.0)), 0, "stream")
    store.upsert(points((0, 2.0), (1, 2.0)))
    store.upsert(points((1, 3.0)))
    store.write_batch(points((0, 1.0), (1, 1.0), (2, 1.0)), 0, "stream")  # replayed
    assert values(store) == {0: 2.0, 1: 3.0, 2: 1.0}
    store.write_batch(points((1, 4.0)), 1, "stream")
    store.write_batch(points((2, 5.0)), 0, "another stream")
    assert values(store) == {0: 2.0, 1: 4.0, 2: 5.0}
    store.compact()
    store.upsert(points((1, 6.0)))
    store.write_batch(points((1, 4.0)), 1, "stream")  # replayed after the compaction
    assert values(store) == {0: 2.0, 1: 6.0, 2: 5.0}


def test_new_points_replace_stored_ones_with_numbers_ahead_of_the_clock(spark, scratch):
    store = PointStore(spark, f"{scratch}/store")
    store.write_versions(_versions(spark, [(0, 5 * 10**15, 1.0), (1, 1, 1.0)]))
    for value in (2.0, 3.0):
        store.upsert(_versions(spark, [(0, 0, value)]).drop("batch_id"))
        assert store.current().where("avg_spread = " + str(value)).count() == 1
    store.write_batch(_versions(spark, [(0, 0, 4.0)]).drop("batch_id"), 0, "stream")
    assert sorted(r.avg_spread for r in store.current().collect()) == [1.0, 4.0]


def test_reads_and_writes_during_a_compaction(spark, scratch, monkeypatch):
    """Readers see all points at every moment, and no write is lost, wherever it was going."""
    store = PointStore(spark, f"{scratch}/store")
    store.write_versions(_versions(spark))
    before = spark_rows(store.current())
    reading = store.current()
    late = _versions(spark, [(7, 9, 9.0)])
    write_to, seen = PointStore._write_to, []

    def write_and_look(self, folder, rows):
        monkeypatch.setattr(PointStore, "_write_to", write_to)
        seen.append(spark_rows(self.current()))
        self.write_versions(_versions(spark, [(99, 9, 8.0)]))
        write_to(self, folder, rows)
        seen.append(spark_rows(self.current()))

    def write_late(self, folder, rows):
        # This write finds its folder, and the store is compacted before it is done.
        monkeypatch.setattr(PointStore, "_write_to", write_to)
        PointStore(spark, store.path).compact()
        write_to(self, folder, rows)

    monkeypatch.setattr(PointStore, "_write_to", write_and_look)
    store.compact()
    assert_same_rows(seen[0], before, "before the switch")
    assert len(seen[1]) == len(before) + 1
    assert_same_rows(spark_rows(reading), before, "a reader that began earlier")
    monkeypatch.setattr(PointStore, "_write_to", write_late)
    store.write_versions(late)
    assert {r._s for r in _seconds(store.current()).collect()} == {0, 1, 7, 14, 15, 40, 99}
    assert store.left_behind()


def test_expiry_keeps_all_younger_versions(spark, scratch):
    day = 86_400
    rows = [(0, 0, 1.0), (day - 1, 0, 2.0), (day, 0, 3.0), (day, 1, 4.0), (day, 1, 4.0), (2 * day, 0, 5.0), (3 * day, 0, 6.0)]
    store = PointStore(spark, f"{scratch}/store")
    store.write_versions(_versions(spark, rows))
    for days, left in ((1, rows[2:]), (1, rows[2:]), (2, rows[5:]), (3, rows[6:])):
        store.expire(T0 + dt.timedelta(days=30 + days))
        store.write_versions(_versions(spark, [(9 * day, 9, 9.0)]).where("false"))
        assert sorted(r.avg_spread for r in store.versions().collect()) == [value for *_, value in left]
    store.write_versions(_versions(spark, [(2 * day, 2, 7.0)]))
    assert store.versions().count() == 2


def test_store_time_range_prunes_days(spark, scratch):
    store = PointStore(spark, f"{scratch}/store")
    store.write_versions(_versions(spark))
    plan = store.current(start=T0 + dt.timedelta(seconds=10))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_compaction_keeps_the_current_points(spark, scratch):
    store = PointStore(spark, f"{scratch}/store")
    store.write_versions(_versions(spark))
    store.write_batch(_versions(spark, [(0, 0, 7.0)]).drop("batch_id"), 5)
    before = spark_rows(store.current())
    store.compact()
    assert store.versions().count() == 5
    assert_same_rows(spark_rows(store.current()), before, "compact")


def test_compaction_drops_expired_points_and_takes_later_writes(spark, scratch):
    store = PointStore(spark, f"{scratch}/store")
    store.write_versions(_versions(spark))
    times = sorted(r.time for r in store.current().selectExpr("cast(time as string) as time").distinct().collect())
    every = spark_rows(store.current())
    unexpired = spark_rows(store.current().where(f"time >= '{times[1]}'"))
    for run in ("once", "twice"):
        store.compact(as_of=times[1], keep_days=0)
        assert_same_rows(spark_rows(store.versions()), unexpired, f"compacted {run}")
    store.write_versions(_versions(spark))
    assert_same_rows(spark_rows(store.current()), every, "later writes")


@pytest.mark.parametrize("mode", ["complete", "append"])
def test_replayed_batch_gives_each_window_once(spark, scratch, mode):
    write = batch_table_writer(f"{scratch}/emitted")
    for mean in (0.3, 0.1 + 0.2):
        row = (T0, T0 + dt.timedelta(seconds=1), 0.1, 0.5, mean, 3)
        write(spark.createDataFrame([row], STATS_SCHEMA.fieldNames()[:-1]), 4)
    assert stats_result(spark, f"{scratch}/emitted", mode).count() == 1


def test_audit_tells_null_and_nan_apart(spark):
    nan = float("nan")
    schema = "time int, min_spread double, max_spread double, avg_spread double, sample_size long"
    expected = [(1, 1.0, 1.0, 1.0, 1), (2, None, None, None, 1), (3, nan, nan, nan, 1), (4, None, 1.0, 1.0, 1), (5, 1.0, 1.0, 1.0, 2)]
    stored = [(1, 1.0, 1.0, 1.0 + 1e-9, 1), (2, None, None, None, 1), (3, nan, nan, nan, 1), (4, nan, 1.0, 1.0, 1), (6, 1.0, 1.0, 1.0, 3)]
    found = audit_points(spark.createDataFrame(expected, schema), spark.createDataFrame(stored, schema))
    assert sorted(map(tuple, found.collect())) == [(4, "different", 1, 1), (5, "missing", 2, None), (6, "extra", None, 3)]
