"""Expected results as SQL (DuckDB dialect): what each job computes.

Each constant is a complete query over the dataset tables registered as
views under their own names (``quote_messages``, ``quote_captures``,
``spread_points``, ``subscriptions``). The tests run them in DuckDB and
compare with the Spark jobs of the same name. Times are returned as naive
UTC timestamps.
"""

from __future__ import annotations


def _string(key: str) -> str:
    # A string field holds the JSON string, or the JSON text of another non-null value.
    return (
        f"CASE json_type(js, '$.{key}') WHEN 'VARCHAR' THEN json_extract_string(js, '$.{key}') "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(js, '$.{key}')::VARCHAR END"
    )


def _double(key: str) -> str:
    return (
        f"CASE WHEN json_type(js, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN json_extract(js, '$.{key}')::DOUBLE END"
    )


def _integer(key: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(js, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(js, '$.{key}') AS {sql_type}) END"
    )


def _pmod(x: str, d: str) -> str:
    return f"((({x}) % {d}) + {d}) % {d}"


def _floor_div(x: str, d: str) -> str:
    return f"((({x}) - {_pmod(x, d)}) // {d})"


# Topic records with their JSON text as an object (NULL when the value is
# NULL, not UTF-8, not JSON or not an object), then the ten typed fields.
DECODED_MESSAGES = f"""
msg AS (
    SELECT topic, "partition", "offset", "timestamp" AS broker_time, value, TRY(decode(value)) AS txt
    FROM quote_messages
),
obj AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS js
    FROM msg
),
decoded AS (
    SELECT topic, "partition", "offset", broker_time, value, txt,
        {_string('symbol')} AS symbol,
        {_string('bid_exchange')} AS bid_exchange,
        {_double('bid_price')} AS bid_price,
        {_integer('bid_size', 'INTEGER')} AS bid_size,
        {_string('ask_exchange')} AS ask_exchange,
        {_double('ask_price')} AS ask_price,
        {_integer('ask_size', 'INTEGER')} AS ask_size,
        CASE WHEN json_type(js, '$.conditions') = 'ARRAY' THEN json_extract_string(js, '$.conditions[*]') END AS conditions,
        {_string('tape')} AS tape,
        {_integer('timestamp', 'BIGINT')} AS "timestamp"
    FROM obj
)
"""

QUOTE_COLUMNS = (
    'symbol, bid_exchange, bid_price, bid_size, ask_exchange, ask_price, ask_size, conditions, tape, "timestamp"'
)

# Event time: epoch plus floor(ns / 1000) microseconds.
EVENT_TIME = f'make_timestamp({_floor_div(chr(34) + "timestamp" + chr(34), "1000")})'


def _window_stats(source: str, size_seconds: int, keys: str = "") -> str:
    """Spread statistics per window of ``size_seconds`` over ``source`` (needs prices and timestamp)."""
    ws = f'{_floor_div(chr(34) + "timestamp" + chr(34), str(size_seconds * 1_000_000_000))} * {size_seconds}'
    key_select = f"{keys}, " if keys else ""
    return f"""
SELECT {key_select}make_timestamp(ws * 1000000) AS window_start,
       min(spread) AS min_spread, max(spread) AS max_spread, avg(spread) AS avg_spread,
       count(*) AS sample_size
FROM (SELECT {key_select}{ws} AS ws, ask_price - bid_price AS spread
      FROM {source} WHERE "timestamp" IS NOT NULL) t
GROUP BY {key_select}ws
"""


SPREAD_STATS = f"WITH {DECODED_MESSAGES} {_window_stats('decoded', 1)}"
MIN_SPREAD = f"SELECT window_start, min_spread FROM ({SPREAD_STATS})"
MAX_SPREAD = f"SELECT window_start, max_spread FROM ({SPREAD_STATS})"
AVG_SPREAD = f"SELECT window_start, avg_spread FROM ({SPREAD_STATS})"
SAMPLE_SIZE = f"SELECT window_start, sample_size FROM ({SPREAD_STATS})"
SPREAD_STATS_MINUTE = f"WITH {DECODED_MESSAGES} {_window_stats('decoded', 60)}"
SPREAD_STATS_BY_SYMBOL = f"WITH {DECODED_MESSAGES} {_window_stats('decoded', 1, 'symbol')}"
SPREAD_STATS_FROM_CAPTURES = _window_stats("quote_captures", 1)

SPREAD_STATS_WITH_END = f"""
SELECT window_start, window_start + INTERVAL 1 SECOND AS window_end,
       min_spread, max_spread, avg_spread, sample_size
FROM ({SPREAD_STATS})
"""
COMPLETE_MODE_STATS = SPREAD_STATS_WITH_END
UPDATE_MODE_STATS = SPREAD_STATS_WITH_END

# Append mode with a one-second watermark over one micro-batch: the windows
# ending no later than the latest event time minus one second.
WATERMARK = f"""
WITH {DECODED_MESSAGES},
latest AS (SELECT max({EVENT_TIME}) AS m FROM decoded WHERE "timestamp" IS NOT NULL)
SELECT s.* FROM ({SPREAD_STATS_WITH_END}) s, latest
WHERE s.window_end <= latest.m - INTERVAL 1 SECOND
"""

METRIC_POINTS = f"""
SELECT 'testmeasurement' AS measurement, window_start AS time, min_spread, max_spread, avg_spread, sample_size
FROM ({SPREAD_STATS})
"""
SPREAD_STREAM_STORE = METRIC_POINTS
SPREAD_STREAM_RESTART = METRIC_POINTS

PAYLOAD_DECODE = 'SELECT topic, "partition", "offset", TRY(decode(value)) AS raw_value FROM quote_messages'

QUOTE_JSON_PARSE = f'WITH {DECODED_MESSAGES} SELECT topic, "partition", "offset", {QUOTE_COLUMNS} FROM decoded'

QUOTE_FLATTEN = f"WITH {DECODED_MESSAGES} SELECT {QUOTE_COLUMNS} FROM decoded"

EVENT_TIME_OF_MESSAGES = f"""
WITH {DECODED_MESSAGES}
SELECT topic, "partition", "offset", "timestamp" AS timestamp_ns, {EVENT_TIME} AS event_time FROM decoded
"""

QUOTE_DECODE = f"""
WITH {DECODED_MESSAGES}
SELECT topic, "partition", "offset", {QUOTE_COLUMNS}, {EVENT_TIME} AS event_time
FROM decoded WHERE "timestamp" IS NOT NULL
"""

SPREAD_TICKS = f'WITH {DECODED_MESSAGES} SELECT {EVENT_TIME} AS "timestamp", ask_price - bid_price AS spread FROM decoded'

TUMBLING_WINDOW = f"""
WITH {DECODED_MESSAGES}
SELECT topic, "partition", "offset",
       make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 1) * 1000000) AS window_end
FROM (SELECT *, {_floor_div(chr(34) + "timestamp" + chr(34), "1000000000")} AS ws FROM decoded) t
WHERE ws IS NOT NULL
"""


def _type_in(key: str, types: str) -> str:
    return f"coalesce(json_type(txt, '$.{key}') IN ({types}), true)"


_OK_STRING = " AND ".join(_type_in(k, "'VARCHAR', 'NULL'") for k in ("symbol", "bid_exchange", "ask_exchange", "tape"))
_OK_PRICE = " AND ".join(_type_in(k, "'DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'") for k in ("bid_price", "ask_price"))
_OK_SIZE = " AND ".join(
    f"(json_type(txt, '$.{k}') IS NULL OR json_type(txt, '$.{k}') = 'NULL' "
    f"OR (json_type(txt, '$.{k}') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$.{k}') AS INTEGER) IS NOT NULL))"
    for k in ("bid_size", "ask_size")
)
_OK_CONDITIONS = (
    "(json_type(txt, '$.conditions') IS NULL OR json_type(txt, '$.conditions') = 'NULL' "
    "OR (json_type(txt, '$.conditions') = 'ARRAY' "
    "AND len(list_filter(json_type(txt, '$.conditions[*]'), lambda t: t <> 'VARCHAR')) = 0))"
)

MESSAGE_QUARANTINE = f"""
WITH msg AS (SELECT topic, "partition", "offset", value, TRY(decode(value)) AS txt FROM quote_messages),
classified AS (
    SELECT topic, "partition", "offset",
        CASE
            WHEN value IS NULL THEN 'null_value'
            WHEN txt IS NULL OR NOT json_valid(txt) THEN 'not_object'
            WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
            WHEN NOT coalesce(json_type(txt, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(txt, '$.timestamp') AS BIGINT) IS NOT NULL, false) THEN 'no_timestamp'
            WHEN NOT ({_OK_STRING} AND {_OK_PRICE} AND {_OK_SIZE} AND {_OK_CONDITIONS}) THEN 'bad_field'
        END AS reason
    FROM msg
)
SELECT * FROM classified WHERE reason IS NOT NULL
"""

QUOTE_DELAY_STATS = f"""
WITH {DECODED_MESSAGES},
delays AS (
    SELECT {_floor_div(chr(34) + "timestamp" + chr(34), "60000000000")} * 60 AS ws,
           epoch_us(broker_time) - {_floor_div(chr(34) + "timestamp" + chr(34), "1000")} AS delay_us
    FROM decoded WHERE "timestamp" IS NOT NULL
)
SELECT make_timestamp(ws * 1000000) AS window_start, count(*) AS quotes,
       count(*) FILTER (WHERE delay_us > 1000000) AS delayed_quotes,
       count(*) FILTER (WHERE delay_us < 0) AS ahead_quotes,
       max(delay_us) / 1000000.0 AS max_delay_seconds
FROM delays GROUP BY ws
"""

SUBSCRIPTION_COVERAGE = f"""
WITH {DECODED_MESSAGES},
counts AS (
    SELECT symbol, count(*) AS quotes, max({EVENT_TIME}) AS last_event_time
    FROM decoded WHERE "timestamp" IS NOT NULL GROUP BY symbol
)
SELECT coalesce(c.symbol, s.symbol) AS symbol, s.symbol IS NOT NULL AS subscribed, s.active,
       coalesce(c.quotes, 0) AS quotes, c.last_event_time
FROM counts c FULL OUTER JOIN subscriptions s ON c.symbol = s.symbol
"""

QUOTE_SPREAD = f"SELECT {QUOTE_COLUMNS}, ask_price - bid_price AS spread FROM quote_captures"

QUOTE_CAPTURE_LOAD = f'SELECT {QUOTE_COLUMNS}, {EVENT_TIME} AS event_time FROM quote_captures WHERE "timestamp" IS NOT NULL'

SYMBOL_SUBSCRIPTION = f"""
SELECT {QUOTE_COLUMNS} FROM quote_captures c
WHERE c.symbol IN (SELECT symbol FROM subscriptions WHERE active)
"""

TOPIC_PUBLISH = "SELECT 'raw-data' AS topic, value FROM quote_messages"

TOPIC_STREAM_SOURCE = (
    'SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", value FROM quote_messages'
)

SUBSCRIBED_SYMBOL_POINTS = f"""
WITH {DECODED_MESSAGES},
kept AS (
    SELECT s.measurement, d.bid_price, d.ask_price, d."timestamp"
    FROM decoded d JOIN subscriptions s ON d.symbol = s.symbol AND s.active
)
SELECT measurement, window_start AS time, min_spread, max_spread, avg_spread, sample_size
FROM ({_window_stats('kept', 1, 'measurement')})
"""

# Stored versions resolved to the newest per point.
CURRENT_POINTS = """
current_points AS (
    SELECT measurement, make_timestamp(epoch_us(time)) AS time,
           min_spread, max_spread, avg_spread, sample_size, batch_id
    FROM spread_points
    QUALIFY row_number() OVER (PARTITION BY measurement, time ORDER BY batch_id DESC) = 1
)
"""

TIMESERIES_UPSERT = f"WITH {CURRENT_POINTS} SELECT * FROM current_points"

RETENTION = """
SELECT measurement, make_timestamp(epoch_us(time)) AS time, min_spread, max_spread, avg_spread, sample_size, batch_id
FROM spread_points
WHERE epoch_us(time) >= epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') - 30 * 86400 * 1000000::BIGINT
"""

STORE_COMPACTION = f"""
WITH {CURRENT_POINTS}
SELECT * FROM current_points WHERE epoch_us(time) >= epoch_us(TIMESTAMP '2026-02-14 00:00:00')
"""

STORE_AUDIT = f"""
WITH {CURRENT_POINTS},
e AS (SELECT window_start AS time, * EXCLUDE (window_start) FROM ({SPREAD_STATS})),
s AS (SELECT * FROM current_points WHERE measurement = 'testmeasurement'),
compared AS (
    SELECT coalesce(e.time, s.time) AS time,
        CASE WHEN s.time IS NULL THEN 'missing' WHEN e.time IS NULL THEN 'extra'
            WHEN e.sample_size <> s.sample_size
                OR (e.min_spread IS DISTINCT FROM s.min_spread AND coalesce(abs(e.min_spread - s.min_spread) > 1e-6, true))
                OR (e.max_spread IS DISTINCT FROM s.max_spread AND coalesce(abs(e.max_spread - s.max_spread) > 1e-6, true))
                OR (e.avg_spread IS DISTINCT FROM s.avg_spread AND coalesce(abs(e.avg_spread - s.avg_spread) > 1e-6, true))
            THEN 'different' END AS status,
        e.sample_size AS expected_size, s.sample_size AS stored_size
    FROM e FULL JOIN s ON e.time = s.time
)
SELECT * FROM compared WHERE status IS NOT NULL
"""

SPREAD_BACKFILL = f"""
WITH {CURRENT_POINTS},
new_points AS (
    SELECT 'testmeasurement' AS measurement, window_start AS time, min_spread, max_spread, avg_spread, sample_size
    FROM ({SPREAD_STATS_FROM_CAPTURES})
)
SELECT * FROM new_points
UNION ALL
SELECT measurement, time, min_spread, max_spread, avg_spread, sample_size FROM current_points c
WHERE NOT EXISTS (SELECT 1 FROM new_points n WHERE n.measurement = c.measurement AND n.time = c.time)
"""

# The pooled series in long form: one entry per non-NULL metric of each current point.
SERIES_ENTRIES = f"""
{CURRENT_POINTS},
series AS (
    SELECT time, 'min_spread' AS field, min_spread AS value FROM current_points
        WHERE measurement = 'testmeasurement' AND min_spread IS NOT NULL
    UNION ALL SELECT time, 'max_spread', max_spread FROM current_points
        WHERE measurement = 'testmeasurement' AND max_spread IS NOT NULL
    UNION ALL SELECT time, 'avg_spread', avg_spread FROM current_points
        WHERE measurement = 'testmeasurement' AND avg_spread IS NOT NULL
    UNION ALL SELECT time, 'sample_size', sample_size::DOUBLE FROM current_points
        WHERE measurement = 'testmeasurement' AND sample_size IS NOT NULL
)
"""

METRIC_SELECT = f"WITH {SERIES_ENTRIES} SELECT time, field, value FROM series"

MOVING_AVERAGE = f"""
WITH {SERIES_ENTRIES}
SELECT time, field,
       avg(value) OVER (PARTITION BY field ORDER BY time RANGE BETWEEN INTERVAL 14 SECONDS PRECEDING AND CURRENT ROW) AS value
FROM series
"""

SERIES_DOWNSAMPLE = f"""
WITH {SERIES_ENTRIES}
SELECT make_timestamp({_floor_div('epoch_us(time)', '15000000')} * 15000000) AS window_start, field, avg(value) AS value
FROM series GROUP BY 1, 2
"""

SPREAD_DASHBOARD = f"""
WITH {SERIES_ENTRIES}
SELECT time, field,
       avg(value) OVER (PARTITION BY field ORDER BY time RANGE BETWEEN INTERVAL 14 SECONDS PRECEDING AND CURRENT ROW) AS value
FROM series
WHERE time >= TIMESTAMP '2026-03-16 00:00:00' - INTERVAL 30 DAYS
"""

MOVING_AVERAGE_STREAM = f"""
WITH {SERIES_ENTRIES},
placed AS (
    SELECT field, value, unnest(range(s - 14, s + 1)) AS w
    FROM (SELECT field, value, {_floor_div('epoch_us(time)', '1000000')} AS s FROM series) t
)
SELECT make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 15) * 1000000) AS window_end,
       field, avg(value) AS value
FROM placed GROUP BY w, field
"""
