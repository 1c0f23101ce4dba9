"""Physical plans: one JSON parse per record, no Python, pruned scans."""

from quotewise.operators.spreads import spread_stats
from quotewise.sources import tables
from quotewise.sources.topic import read_topic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_stats_parses_once_and_reads_one_column(spark, data_root):
    msgs = tables.read_messages(spark, f"{data_root}/sf0.001")
    plan = _plan(spread_stats(msgs))
    assert plan.count("from_json(") == 1
    assert "ReadSchema: struct<value:binary>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # Partial aggregation before the shuffle.
    assert "partial_min" in plan


def test_subscriptions_are_broadcast_after_preaggregation(spark, data_root):
    from quotewise.operators.points import subscribed_symbol_points

    d = f"{data_root}/sf0.001"
    df = subscribed_symbol_points(tables.read_messages(spark, d), tables.read_subscriptions(spark, d))
    df.count()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_subscription_joins_give_the_same_rows_without_broadcast(spark, data_root):
    from quotewise.operators.points import subscribed_symbol_points
    from quotewise.operators.subscriptions import symbol_subscription
    from tests.compare import assert_same_rows, spark_rows

    d = f"{data_root}/sf0.01"
    caps, subs, msgs = tables.read_captures(spark, d), tables.read_subscriptions(spark, d), tables.read_messages(spark, d)
    broadcast_semi = spark_rows(symbol_subscription(caps, subs))
    broadcast_points = spark_rows(subscribed_symbol_points(msgs, subs))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = symbol_subscription(caps, subs)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert_same_rows(spark_rows(shuffled), broadcast_semi, "semi join")
        assert_same_rows(spark_rows(subscribed_symbol_points(msgs, subs)), broadcast_points, "points")
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_jobs_parse_only_the_fields_they_use(spark, data_root):
    from quotewise.operators.messages import event_times
    from quotewise.operators.spreads import tumbling_window

    msgs = tables.read_messages(spark, f"{data_root}/sf0.001")
    for df in (event_times(msgs), tumbling_window(msgs)):
        plan = _plan(df)
        assert plan.count("from_json(") == 1
        assert "StructField(timestamp" in plan and "StructField(bid_price" not in plan


def test_command_line_lists_every_job():
    from quotewise.__main__ import jobs

    names = set(jobs())
    assert {"spread_stats", "moving_average", "spread_stream_store", "topic_publish"} <= names
    assert "topic_stream" not in names


def test_topic_is_parsed_where_it_is_read(spark, data_root):
    from quotewise.operators.messages import quote_json_parse

    d = f"{data_root}/sf0.001"
    for messages in (tables.read_messages(spark, d), read_topic(spark, path=f"{d}/quote_messages.parquet", stream=False)):
        assert "Exchange" not in _plan(quote_json_parse(messages))
