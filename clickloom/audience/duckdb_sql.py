"""DuckDB SQL equivalents of the exact user and channel queries."""

from clickloom.functions.duckdb_sql import (
    DISTINCT_EVENTS,
    HAS_USER_AND_TIMESTAMP,
    count_event_type,
    money_or_zero,
)
from clickloom.sessions.duckdb_sql import timed_events_sql

USER_PROFILES = f"""
WITH events AS (SELECT *, count(category) OVER (PARTITION BY user_id, category) AS liking FROM {timed_events_sql()})
SELECT user_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       first(traffic_source ORDER BY place) AS first_source, max(session_no) AS sessions,
       count(DISTINCT session_no) FILTER (event_type = 'purchase') AS converted_sessions,
       count(DISTINCT event_timestamp::DATE) AS active_days, count(DISTINCT device) AS devices,
       {money_or_zero("sum(revenue)")} AS revenue, first(category ORDER BY liking DESC, category) AS top_category,
       min(session_no) FILTER (event_type = 'purchase') AS first_converted_session
FROM events GROUP BY 1
"""

COHORT_RETENTION = f"""
WITH events AS (
    SELECT *, date_trunc('week', first_value(event_timestamp) OVER life)::DATE AS cohort_week,
           first_value(traffic_source) OVER life AS first_source
    FROM {DISTINCT_EVENTS} WHERE {HAS_USER_AND_TIMESTAMP} WINDOW life AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
),
sized AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week, first_source) AS cohort_users FROM events
)
SELECT cohort_week, first_source, ((event_timestamp::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       {money_or_zero("sum(revenue) FILTER (event_type = 'purchase')")} AS revenue, active_users / cohort_users AS retention
FROM sized GROUP BY 1, 2, 3, 4
"""

ROLLING_ACTIVE_USERS = f"""
WITH active AS (
    SELECT DISTINCT user_id, event_timestamp::DATE AS seen, min(seen) OVER (PARTITION BY user_id) AS first_seen
    FROM raw_events WHERE {HAS_USER_AND_TIMESTAMP}
)
SELECT event_date, count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (seen >= event_date - 6) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_seen = event_date) AS new_users
FROM (SELECT DISTINCT seen AS event_date FROM active) JOIN active ON seen BETWEEN event_date - 27 AND event_date
GROUP BY 1
"""

ROBOTS = f"""
WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, date_trunc('minute', event_timestamp)) AS in_minute,
           count(*) OVER (PARTITION BY session_id) AS in_session
    FROM {timed_events_sql(DISTINCT_EVENTS)}
)
SELECT user_id, count(*) AS total_events, max(in_minute) AS peak_minute_events,
       max(in_session) AS largest_session_events, count(DISTINCT product_id) AS distinct_products,
       CASE WHEN max(in_minute) < 20 THEN 'size' WHEN max(in_session) < 100 THEN 'rate' ELSE 'both' END AS reason
FROM events GROUP BY 1 HAVING max(in_minute) >= 20 OR max(in_session) >= 100
"""

RULE_BASED_ATTRIBUTION = f"""
WITH sessions AS (
    SELECT user_id, session_no, first(traffic_source ORDER BY place) AS traffic_source,
           {count_event_type("purchase")} > 0 AS converted,
           {money_or_zero("sum(revenue) FILTER (event_type = 'purchase')")} AS worth
    FROM {timed_events_sql(DISTINCT_EVENTS)} GROUP BY 1, 2
),
touches AS (
    SELECT s.traffic_source, s.converted, goal.worth, count(*) OVER journey AS steps,
           s.session_no = min(s.session_no) OVER journey AS opens
    FROM sessions s
    ASOF JOIN (SELECT * FROM sessions WHERE converted) goal
        ON s.user_id = goal.user_id AND s.session_no <= goal.session_no
    WINDOW journey AS (PARTITION BY s.user_id, goal.session_no)
)
SELECT traffic_source, count(*) AS touches, {money_or_zero("sum(worth) FILTER (opens)")} AS first_touch_revenue,
       {money_or_zero("sum(worth) FILTER (converted)")} AS last_touch_revenue, sum(worth::DOUBLE / steps) AS linear_revenue
FROM touches GROUP BY 1
"""

TIME_TO_FIRST_PURCHASE = f"""
WITH timed AS (SELECT *, event_timestamp::DATE AS day FROM raw_events WHERE {HAS_USER_AND_TIMESTAMP}),
users AS (
    SELECT first(traffic_source ORDER BY event_timestamp, event_id) AS first_source, min(day) AS started,
        min(day) FILTER (event_type = 'purchase') AS bought
    FROM timed GROUP BY user_id),
waits AS (
    SELECT first_source, (coalesce(bought, (SELECT max(day) FROM timed)) - started)::INTEGER AS days_waited, bought
    FROM users),
steps AS (
    SELECT first_source, days_waited,
        (sum(count(*)) OVER (PARTITION BY first_source ORDER BY days_waited DESC))::BIGINT AS at_risk,
        count(bought) AS buyers, count(*) - count(bought) AS censored
    FROM waits GROUP BY first_source, days_waited)
SELECT *, product(1 - buyers / at_risk) OVER (PARTITION BY first_source ORDER BY days_waited) AS survival FROM steps"""
