"""Expected results of the reports on prices and feeds as SQL (DuckDB dialect)."""

from __future__ import annotations

from quotewise.plans.expected_sql import CURRENT_POINTS, DECODED_MESSAGES, EVENT_TIME, QUOTE_COLUMNS, _floor_div

_DAY = f"""(DATE '1970-01-01' + CAST({_floor_div('"timestamp"', '86400000000000')} AS INTEGER))"""

PRICE_BARS = f"""
WITH {DECODED_MESSAGES},
mids AS (
    SELECT symbol, {_floor_div('"timestamp"', '60000000000')} * 60 AS ws, (bid_price + ask_price) / 2 AS mid,
           row("timestamp", broker_time, "partition", "offset") AS arrival
    FROM decoded
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
        AND bid_price > 0 AND NOT isnan(bid_price) AND ask_price > 0 AND NOT isnan(ask_price)
)
SELECT symbol, make_timestamp(ws * 1000000) AS window_start, arg_min(mid, arrival) AS open, max(mid) AS high,
       min(mid) AS low, arg_max(mid, arrival) AS close, count(*) AS quotes
FROM mids GROUP BY symbol, ws
"""

SYMBOL_DAY_REPORT = f"""
WITH {DECODED_MESSAGES},
spreads AS (
    SELECT symbol, {_DAY} AS day, "timestamp" AS ts, ask_price - bid_price AS spread FROM decoded
    WHERE "timestamp" IS NOT NULL AND ask_price - bid_price IS NOT NULL AND NOT isnan(ask_price - bid_price)
),
instants AS (
    SELECT symbol, day, avg(spread) AS spread, lead(ts) OVER (PARTITION BY symbol, day ORDER BY ts) - ts AS stood
    FROM spreads GROUP BY symbol, day, ts
),
weighted AS (SELECT symbol, day, sum(spread * stood) / sum(stood) AS w FROM instants GROUP BY symbol, day)
SELECT s.symbol, s.day, count(*) AS quotes, median(spread) AS median_spread, any_value(w) AS time_weighted_spread
FROM spreads s JOIN weighted t ON s.symbol IS NOT DISTINCT FROM t.symbol AND s.day = t.day
GROUP BY s.symbol, s.day
"""

# Quotes in the order they apply, each with its symbol's day.
_APPLIED = f"""
applied AS (
    SELECT symbol, {_DAY} AS day, "timestamp", bid_exchange, ask_exchange,
           CASE WHEN bid_price > 0 AND NOT isnan(bid_price) THEN bid_price END AS bid,
           CASE WHEN ask_price > 0 AND NOT isnan(ask_price) THEN ask_price END AS ask,
           row("timestamp", broker_time, "partition", "offset") AS arrival
    FROM decoded WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
)
"""


def _standing(venue: str, price: str, best: str) -> str:
    """The best price per instant: every venue's last quote up to then is compared."""
    return f"""
    SELECT m.symbol, m."timestamp", {best}(v.price) AS price
    FROM (SELECT DISTINCT symbol, day, "timestamp" FROM applied) m
    JOIN (
        SELECT symbol, day, "timestamp" AS since, {price} AS price,
               lead("timestamp") OVER (PARTITION BY symbol, day, {venue} ORDER BY arrival) AS until
        FROM applied
    ) v ON v.symbol = m.symbol AND v.day = m.day AND v.since <= m."timestamp"
        AND (v.until IS NULL OR v.until > m."timestamp")
    GROUP BY m.symbol, m."timestamp"
    """


BEST_QUOTES = f"""
WITH {DECODED_MESSAGES}, {_APPLIED},
b AS ({_standing('bid_exchange', 'bid', 'max')}),
a AS ({_standing('ask_exchange', 'ask', 'min')})
SELECT b.symbol, b."timestamp", b.price AS best_bid, a.price AS best_ask, a.price - b.price AS spread
FROM b JOIN a ON a.symbol = b.symbol AND a."timestamp" = b."timestamp"
"""

CAPTURE_COMPARISON = f"""
WITH {DECODED_MESSAGES},
caught AS (
    SELECT symbol, "timestamp" AS capture_timestamp, min(ask_price - bid_price) AS capture_spread
    FROM quote_captures WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT topic, "partition", "offset", d.symbol, "timestamp", ask_price - bid_price AS spread,
       capture_timestamp, capture_spread
FROM (SELECT * FROM decoded WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL) d
ASOF LEFT JOIN caught c ON c.symbol = d.symbol AND c.capture_timestamp <= d."timestamp"
"""

_HISTORY_FIELDS = """symbol, bid_exchange, bid_price + 0.0 AS bid_price, bid_size, ask_exchange, ask_price + 0.0 AS ask_price,
ask_size, conditions, tape, "timestamp" """

QUOTE_HISTORY = f"""
WITH {DECODED_MESSAGES},
held AS (
    SELECT {_HISTORY_FIELDS}, true AS in_topic, false AS in_captures FROM decoded WHERE "timestamp" IS NOT NULL
    UNION ALL
    SELECT {_HISTORY_FIELDS}, false, true FROM quote_captures WHERE "timestamp" IS NOT NULL
)
SELECT {QUOTE_COLUMNS}, {EVENT_TIME} AS event_time, bool_or(in_topic) AS in_topic, bool_or(in_captures) AS in_captures
FROM held GROUP BY {QUOTE_COLUMNS}
"""

LATEST_QUOTES = f"""
WITH {DECODED_MESSAGES}
SELECT {QUOTE_COLUMNS} FROM decoded WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY "timestamp" DESC, broker_time DESC, "partition" DESC, "offset" DESC
) = 1
"""

FEED_OUTAGES = f"""
WITH {DECODED_MESSAGES},
gaps AS (
    SELECT symbol, {_DAY} AS day, "timestamp",
           lead("timestamp") OVER (PARTITION BY symbol, {_DAY} ORDER BY "timestamp") AS onward,
           count(*) OVER (PARTITION BY symbol, {_DAY} ORDER BY "timestamp") AS upto
    FROM decoded WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT symbol, make_timestamp({_floor_div('"timestamp"', '1000')}) AS silent_from,
       make_timestamp({_floor_div('onward', '1000')}) AS silent_until,
       upto - lag(upto, 1, 0) OVER (PARTITION BY symbol, day ORDER BY "timestamp") AS quotes_before
FROM gaps WHERE onward - "timestamp" > 15000000000
"""

SPREAD_ALERTS = f"""
WITH {DECODED_MESSAGES}, {CURRENT_POINTS},
norms AS (
    SELECT measurement, median(avg_spread) AS norm FROM current_points
    WHERE avg_spread IS NOT NULL AND NOT isnan(avg_spread) GROUP BY measurement
),
seconds AS (
    SELECT symbol, {_floor_div('"timestamp"', '1000000000')} AS s, avg(ask_price - bid_price) AS avg_spread
    FROM decoded WHERE "timestamp" IS NOT NULL AND NOT isnan(ask_price - bid_price) GROUP BY 1, 2
)
SELECT symbol, make_timestamp(s * 1000000) AS time, avg_spread, norm
FROM seconds JOIN subscriptions USING (symbol) JOIN norms USING (measurement)
WHERE active AND avg_spread > 3 * norm + 0.000001
"""

LATE_QUOTES = f"""
WITH {DECODED_MESSAGES},
ordered AS (
    SELECT topic, "partition", "offset", {_floor_div('"timestamp"', '1000000000')} AS ws, ask_price - bid_price AS spread,
           max("timestamp") OVER (
               PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM decoded WHERE "timestamp" IS NOT NULL
)
SELECT topic, "partition", "offset", make_timestamp(ws * 1000000) AS window_start, spread, newest_before
FROM ordered WHERE (ws + 1)::HUGEINT * 1000000000 <= newest_before::HUGEINT - 1000000000
"""
