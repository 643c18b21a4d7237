"""DuckDB reference queries for the purchase amount model's training set. Fitted models are tested against NumPy."""

_TRAINING = "FROM raw_events WHERE event_type = 'purchase' AND product_id IS NOT NULL AND revenue IS NOT NULL"

TRAINING_SET = f"SELECT product_id, category, revenue::DOUBLE AS revenue {_TRAINING}"

ENCODED_FEATURES = f"""
SELECT event_id, count(*) AS copies, category,
       (dense_rank() OVER (ORDER BY category NULLS LAST) - 1)::INT AS category_index,
       (count(DISTINCT [category]) OVER () + 1)::INT AS feature_count,
       product_id::DOUBLE AS product_feature, revenue::DOUBLE AS label
{_TRAINING} GROUP BY event_id, category, product_id, revenue
"""

_WEEK = "e.event_timestamp >= p.event_timestamp - INTERVAL 168 HOURS AND e.event_timestamp < p.event_timestamp"
_OF_USER = f"FROM timed e WHERE e.user_id = p.user_id AND {_WEEK}"
_OF_PRODUCT = f"FROM timed e WHERE e.product_id = p.product_id AND {_WEEK}"

HISTORY_FEATURES = f"""
WITH timed AS MATERIALIZED (SELECT DISTINCT * FROM raw_events WHERE event_timestamp IS NOT NULL)
SELECT event_id, user_id, product_id, event_timestamp, revenue,
    if(user_id IS NULL, NULL, (SELECT count(*) {_OF_USER})) AS user_events_7d,
    if(user_id IS NULL, NULL, (SELECT coalesce(sum(e.revenue), 0) {_OF_USER} AND e.event_type = 'purchase'))
        ::DECIMAL(20, 2) AS user_revenue_7d,
    (SELECT max(e.event_timestamp) FROM timed e WHERE e.user_id = p.user_id AND e.event_type = 'purchase'
        AND e.event_timestamp < p.event_timestamp) AS previous_purchase_at,
    (SELECT count(*) {_OF_PRODUCT} AND e.event_type = 'product_view') AS product_views_7d,
    (SELECT avg(e.revenue) {_OF_PRODUCT} AND e.event_type = 'purchase') AS product_avg_revenue_7d
FROM timed p WHERE event_type = 'purchase' AND product_id IS NOT NULL AND revenue IS NOT NULL"""
