"""The session queries in plain DuckDB SQL."""

from clickloom.functions.duckdb_sql import (
    DISTINCT_EVENTS,
    IS_STEP,
    HAS_USER_AND_TIMESTAMP,
    count_event_type,
    money_or_zero,
    rounded_ratio_sql,
)
from clickloom.ingest.duckdb_sql import CURRENT_EVENTS


def numbered(events: str, gap_minutes: int = 30) -> str:
    """Return SQL that sessionizes events with a non-null `user_id`.

    Adds `place` (row number per user), `earlier` (previous timestamp), `session_no` and `session_id`.
    """
    idle_time = "date_trunc('minute', event_timestamp) - date_trunc('minute', earlier)"
    return f"""(
    SELECT *, count(*) FILTER (earlier IS NULL OR {idle_time} > INTERVAL {gap_minutes} MINUTE)
                  OVER (PARTITION BY user_id ORDER BY place) AS session_no,
           format('{{}}-{{}}', user_id, session_no) AS session_id
    FROM (SELECT *, row_number() OVER timeline AS place, lag(event_timestamp) OVER timeline AS earlier
          FROM {events} WHERE user_id IS NOT NULL
          WINDOW timeline AS (PARTITION BY user_id ORDER BY event_timestamp NULLS LAST, event_id))
    )"""


def timed_events_sql(events: str = "raw_events", gap_minutes: int = 30) -> str:
    """Return the `numbered` query restricted to events with a non-null timestamp."""
    return numbered(
        f"(SELECT * FROM {events} WHERE {HAS_USER_AND_TIMESTAMP})", gap_minutes
    )


def session_summary_sql(numbered_events: str) -> str:
    """Return SQL that aggregates the output of `numbered` into one row per session."""
    return f"""(
    SELECT session_id, user_id, session_no,
           min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
           epoch(date_trunc('second', session_end) - date_trunc('second', session_start))::BIGINT
               AS duration_seconds,
           count(*) AS total_events,
           {count_event_type("page_view")} AS page_views, {count_event_type("product_view")} AS product_views,
           {count_event_type("add_to_cart")} AS add_to_carts, {count_event_type("purchase")} AS purchases,
           sum(revenue)::DECIMAL(20, 2) AS session_revenue, purchases > 0 AS converted,
           first(device ORDER BY place) AS device, first(traffic_source ORDER BY place) AS traffic_source
    FROM {numbered_events} GROUP BY session_id, user_id, session_no
    )"""


TIMED_SESSIONS = session_summary_sql(timed_events_sql())

SESSIONS = (
    f"SELECT * EXCLUDE (session_no) FROM {session_summary_sql(numbered('raw_events'))}"
)
SESSION_METRICS = f"SELECT * EXCLUDE (device, traffic_source) FROM ({SESSIONS})"
FIRST_TOUCHES = f"SELECT session_id, device, traffic_source FROM ({SESSIONS})"
UPDATED_SESSIONS = f"SELECT * EXCLUDE (session_no) FROM {session_summary_sql(numbered(CURRENT_EVENTS))}"

SESSION_ID_CHANGES = f"""
SELECT old.session_id AS old_session_id, new.session_id AS new_session_id, count(*) AS event_count
FROM {timed_events_sql(DISTINCT_EVENTS)} old FULL JOIN {timed_events_sql(CURRENT_EVENTS)} new USING (event_id)
GROUP BY ALL
"""

EVENT_LABELS = f"""
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY place) AS event_position,
       event_id, user_id, event_timestamp, earlier AS prev_event_ts, (event_position = 1)::INT AS is_new_session
FROM {numbered("raw_events")}
"""
SESSION_STARTS = f"SELECT * EXCLUDE (session_id, event_position) FROM ({EVENT_LABELS})"

EVENTS_WITH_SESSION_IDS = f"""
SELECT session_id, * EXCLUDE (session_id, session_no, place, earlier) FROM {numbered("raw_events")}
"""

SESSION_SUMMARY = f"""
SELECT count(*) AS total_sessions, count(*) FILTER (converted) AS converted_sessions,
       {rounded_ratio_sql("sum(duration_seconds)", "count(duration_seconds)", 1)} AS avg_duration_sec,
       {rounded_ratio_sql("sum(total_events)", "count(*)", 1)} AS avg_events_per_session
FROM ({SESSIONS})
"""

GAP_COMPARISON = " UNION ALL ".join(f"""
    SELECT {gap} AS gap_minutes, count(*) AS sessions, count(*) FILTER (converted) AS converted_sessions,
           count(*) FILTER (total_events = 1) AS single_event_sessions,
           avg(duration_seconds) AS avg_duration_sec, avg(total_events) AS avg_events
    FROM {session_summary_sql(timed_events_sql(gap_minutes=gap))}
    """ for gap in (5, 15, 30, 60, 120, 720))

DAILY_KPIS = f"""
SELECT session_start::DATE AS session_date, traffic_source, device,
       count(*) AS sessions, count(DISTINCT user_id) AS users, count(*) FILTER (total_events = 1) AS bounces,
       count(*) FILTER (converted) AS converted_sessions, {money_or_zero("sum(session_revenue)")} AS revenue,
       list_sort(list(duration_seconds))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(duration_seconds))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM {TIMED_SESSIONS} GROUP BY 1, 2, 3
"""

CONCURRENCY = f"""
WITH minutes AS (
    SELECT date_trunc('minute', session_start) AS opened, date_trunc('minute', session_end) AS closed,
           unnest(generate_series(opened, closed, INTERVAL 1 MINUTE)) AS minute_start
    FROM {TIMED_SESSIONS}
)
SELECT minute_start, count(*) AS open_sessions, count(*) FILTER (minute_start = opened) AS started_sessions,
       count(*) FILTER (minute_start = closed) AS ended_sessions
FROM minutes GROUP BY 1
"""

TOP_PATHS = f"""
WITH steps AS (
    SELECT * FROM {timed_events_sql()} WHERE {IS_STEP}
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER (PARTITION BY session_id ORDER BY place)
),
routes AS (SELECT user_id, string_agg(event_type, '>' ORDER BY place) AS path FROM steps GROUP BY user_id, session_id)
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS path_rank, path,
       count(*) AS sessions, count(DISTINCT user_id) AS users
FROM routes GROUP BY path QUALIFY path_rank <= 100
"""

EVENT_TRANSITIONS = f"""
WITH states AS (
    SELECT *, CASE WHEN {IS_STEP} THEN event_type ELSE 'other' END AS state FROM {timed_events_sql(DISTINCT_EVENTS)}
),
moves AS (
    SELECT first_value(device) OVER visit AS device, lag(state, 1, 'start') OVER visit AS from_state,
           state AS to_state, epoch(event_timestamp - lag(event_timestamp) OVER visit) AS seconds
    FROM states WINDOW visit AS (PARTITION BY session_id ORDER BY place)
    UNION ALL
    SELECT first(device ORDER BY place), last(state ORDER BY place), 'end', NULL FROM states GROUP BY session_id
)
SELECT device, from_state, to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY device, from_state) AS probability, avg(seconds) AS avg_seconds
FROM moves GROUP BY 1, 2, 3
"""
