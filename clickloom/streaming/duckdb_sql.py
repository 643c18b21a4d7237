"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from clickloom.functions.duckdb_sql import (
    IS_PRODUCT_EVENT,
    HAS_USER_AND_TIMESTAMP,
    count_event_type,
    money_or_zero,
)
from clickloom.sessions.duckdb_sql import TIMED_SESSIONS

DISTINCT_EVENTS = "SELECT DISTINCT * FROM raw_events"
SESSIONS = f"SELECT * EXCLUDE (session_id, session_no) FROM {TIMED_SESSIONS}"

REVENUE_WINDOWS = f"""
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) - INTERVAL 15 MINUTE * quarters AS window_start
    FROM ({DISTINCT_EVENTS}), range(4) AS back(quarters) WHERE event_timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, traffic_source,
       count(*) AS total_events, {count_event_type("purchase")} AS purchases,
       {money_or_zero("sum(revenue) FILTER (event_type = 'purchase')")} AS revenue
FROM placed GROUP BY window_start, traffic_source
"""

TRENDING_PRODUCTS = f"""
WITH hourly AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, product_id, count(DISTINCT user_id) AS users
    FROM raw_events WHERE {IS_PRODUCT_EVENT} AND {HAS_USER_AND_TIMESTAMP} GROUP BY ALL
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY users DESC, product_id))::INT AS product_rank,
       product_id, users
FROM hourly QUALIFY product_rank <= 10
"""

CART_OUTCOMES = f"""
WITH trade AS (SELECT * FROM raw_events WHERE {HAS_USER_AND_TIMESTAMP} AND product_id IS NOT NULL)
SELECT cart.event_id, cart.user_id, cart.product_id, cart.event_timestamp AS carted_at,
       min(sale.event_timestamp) AS purchased_at,
       CASE WHEN purchased_at IS NULL THEN 'abandoned' ELSE 'purchased' END AS outcome
FROM trade cart
LEFT JOIN trade sale
    ON sale.event_type = 'purchase' AND sale.user_id = cart.user_id AND sale.product_id = cart.product_id
    AND sale.event_timestamp BETWEEN cart.event_timestamp AND cart.event_timestamp + INTERVAL 60 MINUTE
WHERE cart.event_type = 'add_to_cart' GROUP BY 1, 2, 3, 4
"""
