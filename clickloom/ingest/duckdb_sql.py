"""DuckDB reference SQL for the ingestion queries."""

from string import ascii_lowercase, ascii_uppercase

from clickloom.functions.duckdb_sql import DISTINCT_EVENTS, IS_STEP, count_event_type
from clickloom.schemas import EVENTS

CURRENT_EVENTS = """(
SELECT * EXCLUDE (delivery_id, received_at)
FROM (SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM late_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id DESC NULLS LAST) = 1
)"""

ENRICHED_HITS = """
WITH hits AS (
    SELECT *, CASE WHEN event_type <> 'page_view' THEN product_id_raw END AS product_id FROM tracker_hits
)
SELECT hit_id, user_id, event_timestamp, event_type, product_id, category, device, traffic_source,
       (CASE WHEN event_type = 'purchase' THEN round(coalesce(price, 50.00) * price_factor, 2) ELSE 0 END)
           ::DECIMAL(10, 2) AS revenue
FROM hits LEFT JOIN products USING (product_id)
"""

EVENT_PROFILE = f"""
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT product_id) AS unique_products,
       {count_event_type("page_view")} AS page_views, {count_event_type("product_view")} AS product_views,
       {count_event_type("add_to_cart")} AS add_to_carts, {count_event_type("purchase")} AS purchases
FROM raw_events
"""

QUALITY_REPORT = f"""
WITH totals AS (
    SELECT count(*) AS total_rows,
           count(*) - count(user_id) AS null_user,
           count(*) - count(event_timestamp) AS null_timestamp,
           count(*) - count(device || traffic_source) AS null_segment,
           count(*) - count(*) FILTER ({IS_STEP}) AS unknown_type,
           count(*) FILTER ({IS_STEP} AND event_type <> 'page_view' AND e.product_id IS NULL) AS missing_product,
           count(e.product_id) FILTER (event_type = 'page_view') AS product_on_page_view,
           count(e.product_id) - count(p.product_id) AS unlisted_product,
           count(p.product_id) FILTER (e.category IS DISTINCT FROM p.category) AS category_mismatch,
           count(*) FILTER (event_type = 'purchase' AND (revenue > 0) IS NOT TRUE) AS bad_purchase_revenue,
           count(*) FILTER (event_type IS DISTINCT FROM 'purchase' AND revenue <> 0) AS stray_revenue,
           count(*) - count(DISTINCT event_id) AS repeated_row
    FROM raw_events e LEFT JOIN products p ON e.product_id = p.product_id
)
SELECT rule_name, failed_rows, total_rows
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule_name VALUE failed_rows)
"""

_TIDY = ", ".join(
    f"nullif(translate(trim({column}, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS {column}"
    for column in ("event_type", "device", "traffic_source")
)

CURATED_EVENTS = f"""
WITH tidy AS (SELECT * REPLACE ({_TIDY}) FROM {DISTINCT_EVENTS}),
cleaned AS (
    SELECT * REPLACE (CASE WHEN event_type = 'page_view' THEN NULL ELSE product_id END AS product_id) FROM tidy
)
SELECT e.* REPLACE (CASE WHEN e.product_id IS NOT NULL THEN coalesce(p.category, e.category) END AS category),
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN event_timestamp IS NULL THEN 'null_timestamp'
            WHEN ({IS_STEP}) IS NOT TRUE THEN 'unknown_type'
            WHEN e.product_id IS NULL AND event_type <> 'page_view' THEN 'missing_product' END AS reject_reason
FROM cleaned e LEFT JOIN products p ON e.product_id = p.product_id
"""

_DIFFERS = " OR ".join(
    f"now.{name} IS DISTINCT FROM raw.{name}" for name in EVENTS.names
)

MERGED_EVENTS = f"""
SELECT now.*,
       CASE WHEN raw.event_id IS NULL THEN 'inserted' WHEN {_DIFFERS} THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM {CURRENT_EVENTS} now LEFT JOIN {DISTINCT_EVENTS} raw ON now.event_id = raw.event_id
"""

RETAINED_EVENTS = """
SELECT event_timestamp::DATE AS event_date, event_type, product_id,
    if(event_timestamp < '2025-03-08', 'totals', 'events') AS stored_in,
    count(*) AS total_events, sum(revenue)::DECIMAL(20, 2) AS revenue
FROM raw_events GROUP BY ALL"""
