"""DuckDB reference SQL for the funnel queries."""

from clickloom.functions.duckdb_sql import (
    STEP_TABLE,
    count_event_type,
    rounded_ratio_sql,
)
from clickloom.functions.events import STEPS
from clickloom.ingest.duckdb_sql import CURRENT_EVENTS
from clickloom.sessions.duckdb_sql import TIMED_SESSIONS, timed_events_sql

_TOTALS = "count(*) AS visits, " + ", ".join(
    f"sum(reached_{step})::BIGINT AS {step}_visits" for step in STEPS
)


def _visits(events: str) -> str:
    step_flags = ", ".join(
        f"({count_event_type(step)} > 0)::INT AS reached_{step}" for step in STEPS
    )
    return f"""
    SELECT user_id, traffic_source, device, event_timestamp::DATE AS event_date, {step_flags}
    FROM {events} GROUP BY ALL
    """


def _funnel_rates_sql(relation: str, step_columns: str) -> str:
    return f"""
    WITH counted AS (
        SELECT traffic_source, device, step, step_order, count(*) AS everyone,
               count(*) FILTER ([{step_columns}][step_order + 1] > 0) AS sessions
        FROM {relation}, {STEP_TABLE} GROUP BY 1, 2, 3, 4
    ),
    compared AS (
        SELECT *, lag(sessions, 1, sessions) OVER (PARTITION BY traffic_source, device ORDER BY step_order) AS prior
        FROM counted
    )
    SELECT traffic_source, device, step, sessions, {rounded_ratio_sql("100 * sessions", "everyone", 2)} AS conversion_rate,
           {rounded_ratio_sql("100 * (prior - sessions)", "prior", 2)} AS drop_off_pct, step_order
    FROM compared
    """


VISIT_STEPS = _visits("raw_events")
FUNNEL_COUNTS = (
    f"SELECT traffic_source, device, {_TOTALS} FROM ({VISIT_STEPS}) GROUP BY ALL"
)
FUNNEL = _funnel_rates_sql(
    f"({VISIT_STEPS})", ", ".join(f"reached_{step}" for step in STEPS)
)
UPDATED_FUNNEL = _funnel_rates_sql(
    f"({_visits(CURRENT_EVENTS)})", ", ".join(f"reached_{step}" for step in STEPS)
)
SESSION_FUNNEL = _funnel_rates_sql(
    TIMED_SESSIONS, "page_views, product_views, add_to_carts, purchases"
)

SEGMENT_TOTALS = f"""
WITH visit AS ({VISIT_STEPS})
SELECT 'segment' AS group_level, traffic_source, device, {_TOTALS} FROM visit GROUP BY traffic_source, device
UNION ALL SELECT 'source', traffic_source, NULL, {_TOTALS} FROM visit GROUP BY traffic_source
UNION ALL SELECT 'device', NULL, device, {_TOTALS} FROM visit GROUP BY device
UNION ALL SELECT 'all', NULL, NULL, {_TOTALS} FROM visit HAVING count(*) > 0
"""

UPDATED_DAILY_FUNNEL = f"""
SELECT event_date, traffic_source, device, {_TOTALS}
FROM ({_visits(CURRENT_EVENTS)}) WHERE event_date IS NOT NULL GROUP BY ALL
"""

CONVERSION_ALERTS = f"""
WITH daily AS (
    SELECT event_date, device, count(*) AS visits, sum(reached_purchase)::BIGINT AS converted_visits
    FROM ({VISIT_STEPS}) WHERE event_date IS NOT NULL GROUP BY ALL
),
based AS (
    SELECT *, (SELECT sum(past.converted_visits) / sum(past.visits) FROM daily past
               WHERE past.device IS NOT DISTINCT FROM daily.device
                 AND daily.event_date - past.event_date BETWEEN 1 AND 7) AS baseline_rate
    FROM daily
)
SELECT *, round((converted_visits - visits * baseline_rate)
                / nullif(sqrt(visits * baseline_rate * (1 - baseline_rate)), 0), 4) AS z_score,
       CASE WHEN z_score < -3 THEN 'drop' WHEN z_score > 3 THEN 'spike' ELSE 'none' END AS alert
FROM based
"""

ORDERED_FUNNEL = f"""
WITH RECURSIVE events AS MATERIALIZED (SELECT * FROM {timed_events_sql()}),
reached(session_id, step_order, place, reached_at, seconds) AS (
    SELECT session_id, 0, min(place), min(event_timestamp), NULL::DOUBLE
    FROM events WHERE event_type = 'page_view' GROUP BY 1
    UNION ALL
    SELECT e.session_id, steps.step_order, min(e.place), min(event_timestamp), epoch(min(event_timestamp - reached_at))
    FROM reached
    JOIN {STEP_TABLE} ON steps.step_order = reached.step_order + 1
    JOIN events e ON e.session_id = reached.session_id AND e.event_type = step AND e.place > reached.place
    GROUP BY 1, 2
)
SELECT traffic_source, device, step, step_order, count(*) AS total_sessions, count(place) AS sessions,
       avg(seconds) AS avg_seconds
FROM {TIMED_SESSIONS} CROSS JOIN {STEP_TABLE} LEFT JOIN reached USING (session_id, step_order)
GROUP BY ALL
"""
