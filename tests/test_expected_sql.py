"""Every job with an expected SQL statement gives the same rows as DuckDB."""

import os

import pytest

from quotewise.plans import batch, expected_sql, market, market_sql, streams
from tests.compare import assert_matches_sql, duck

CASES = {
    "payload_decode": (batch.payload_decode, expected_sql.PAYLOAD_DECODE),
    "quote_json_parse": (batch.quote_json_parse, expected_sql.QUOTE_JSON_PARSE),
    "quote_flatten": (batch.quote_flatten, expected_sql.QUOTE_FLATTEN),
    "event_time": (batch.event_time, expected_sql.EVENT_TIME_OF_MESSAGES),
    "message_quarantine": (batch.message_quarantine, expected_sql.MESSAGE_QUARANTINE),
    "quote_decode": (batch.quote_decode, expected_sql.QUOTE_DECODE),
    "quote_capture_load": (batch.quote_capture_load, expected_sql.QUOTE_CAPTURE_LOAD),
    "quote_spread": (batch.quote_spread, expected_sql.QUOTE_SPREAD),
    "spread_ticks": (batch.spread_ticks, expected_sql.SPREAD_TICKS),
    "tumbling_window": (batch.tumbling_window, expected_sql.TUMBLING_WINDOW),
    "spread_stats": (batch.spread_stats, expected_sql.SPREAD_STATS),
    "min_spread": (batch.min_spread, expected_sql.MIN_SPREAD),
    "max_spread": (batch.max_spread, expected_sql.MAX_SPREAD),
    "avg_spread": (batch.avg_spread, expected_sql.AVG_SPREAD),
    "sample_size": (batch.sample_size, expected_sql.SAMPLE_SIZE),
    "spread_stats_minute": (batch.spread_stats_minute, expected_sql.SPREAD_STATS_MINUTE),
    "spread_stats_by_symbol": (batch.spread_stats_by_symbol, expected_sql.SPREAD_STATS_BY_SYMBOL),
    "spread_stats_from_captures": (batch.spread_stats_from_captures, expected_sql.SPREAD_STATS_FROM_CAPTURES),
    "metric_points": (batch.metric_points, expected_sql.METRIC_POINTS),
    "quote_delay_stats": (batch.quote_delay_stats, expected_sql.QUOTE_DELAY_STATS),
    "symbol_subscription": (batch.symbol_subscription, expected_sql.SYMBOL_SUBSCRIPTION),
    "subscription_coverage": (batch.subscription_coverage, expected_sql.SUBSCRIPTION_COVERAGE),
    "topic_publish": (batch.topic_publish, expected_sql.TOPIC_PUBLISH),
    "subscribed_symbol_points": (batch.subscribed_symbol_points, expected_sql.SUBSCRIBED_SYMBOL_POINTS),
    "timeseries_upsert": (streams.timeseries_upsert, expected_sql.TIMESERIES_UPSERT),
    "retention": (batch.retention, expected_sql.RETENTION),
    "store_compaction": (batch.store_compaction, expected_sql.STORE_COMPACTION),
    "store_audit": (batch.store_audit, expected_sql.STORE_AUDIT),
    "spread_backfill": (batch.spread_backfill, expected_sql.SPREAD_BACKFILL),
    "metric_select": (batch.metric_select, expected_sql.METRIC_SELECT),
    "moving_average": (batch.moving_average, expected_sql.MOVING_AVERAGE),
    "series_downsample": (batch.series_downsample, expected_sql.SERIES_DOWNSAMPLE),
    "spread_dashboard": (batch.spread_dashboard, expected_sql.SPREAD_DASHBOARD),
    "topic_stream_source": (streams.topic_stream_source, expected_sql.TOPIC_STREAM_SOURCE),
    "complete_mode_stats": (streams.complete_mode_stats, expected_sql.COMPLETE_MODE_STATS),
    "update_mode_stats": (streams.update_mode_stats, expected_sql.UPDATE_MODE_STATS),
    "watermark": (streams.watermark, expected_sql.WATERMARK),
    "spread_stream_store": (streams.spread_stream_store, expected_sql.SPREAD_STREAM_STORE),
    "price_bars": (market.price_bars, market_sql.PRICE_BARS),
    "symbol_day_report": (market.symbol_day_report, market_sql.SYMBOL_DAY_REPORT),
    "best_quotes": (market.best_quotes, market_sql.BEST_QUOTES),
    "capture_comparison": (market.capture_comparison, market_sql.CAPTURE_COMPARISON),
    "quote_history": (market.quote_history, market_sql.QUOTE_HISTORY),
    "latest_quotes": (market.latest_quotes, market_sql.LATEST_QUOTES),
    "feed_outages": (market.feed_outages, market_sql.FEED_OUTAGES),
    "spread_alerts": (market.spread_alerts, market_sql.SPREAD_ALERTS),
    "late_quotes": (market.late_quotes, market_sql.LATE_QUOTES),
    "moving_average_stream": (streams.moving_average_stream, expected_sql.MOVING_AVERAGE_STREAM),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables in the test data folder")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, dataset, name):
    path, con = dataset
    job, sql = CASES[name]
    assert_matches_sql(job(spark, path), con, sql, name)


def test_microbatch_sink_logs_each_record_once(spark, data_root):
    path = f"{data_root}/sf0.001"
    log = streams.microbatch_sink(spark, path)
    keys = [(r.topic, r.partition, r.offset) for r in log.collect()]
    assert len(keys) == len(set(keys)) == tables_count(spark, path)
    ids = sorted({r.batch_id for r in log.collect()})
    assert ids == list(range(len(ids)))


def tables_count(spark, path):
    from quotewise.sources import tables

    return tables.read_messages(spark, path).count()
