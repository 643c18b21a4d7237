"""DuckDB SQL equivalents of the catalog and product queries."""

from clickloom.functions.duckdb_sql import (
    DISTINCT_EVENTS,
    IS_PRODUCT_EVENT,
    money_or_zero,
)
from clickloom.sessions.duckdb_sql import timed_events_sql

# Treat the initial snapshot as upserts with no timestamp, and keep the highest change_id per product and timestamp.
_EDITS = """(
SELECT * FROM (SELECT *, 'upsert' AS change_type FROM products UNION ALL BY NAME SELECT * FROM product_changes)
WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
)"""

CURRENT_PRODUCTS = f"""
SELECT product_id, product_name, category, price, change_id AS last_change_id FROM {_EDITS}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST) = 1
    AND change_type = 'upsert'
"""

PRODUCT_HISTORY = f"""
WITH effective AS (
    SELECT * FROM {_EDITS}
    QUALIFY (change_type, product_name, category, price) IS DISTINCT FROM
        lag((change_type, product_name, category, price)) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM effective
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST) AS version_no,
       product_name, category, price, changed_at AS valid_from, valid_to
FROM periods WHERE change_type = 'upsert'
"""

PRICE_AUDIT = f"""
WITH priced AS (
    SELECT event_id, e.product_id, event_timestamp, revenue,
           CASE WHEN change_type = 'upsert' THEN price END AS list_price
    FROM {DISTINCT_EVENTS} e
    LEFT JOIN {_EDITS} c ON c.product_id = e.product_id AND (changed_at IS NULL OR changed_at <= event_timestamp)
    WHERE event_type = 'purchase' AND e.product_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC NULLS LAST) = 1
)
SELECT *, CASE WHEN revenue IS NULL THEN 'no_revenue'
               WHEN revenue < coalesce(list_price, 50.00) THEN 'below'
               WHEN revenue > round(coalesce(list_price, 50.00) * 2.99, 2) THEN 'above'
               ELSE 'ok' END AS verdict
FROM priced
"""

PRICE_CHANGE_EFFECTS = f"""
WITH prices AS (
    SELECT product_id, changed_at, CASE WHEN change_type = 'upsert' THEN price END AS new_price FROM {_EDITS}
    QUALIFY new_price IS DISTINCT FROM lag(new_price) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
),
repricings AS (
    SELECT *, lag(new_price) OVER life AS old_price,
           greatest(lag(changed_at) OVER life, changed_at - INTERVAL 7 DAY) AS opens,
           least(lead(changed_at) OVER life, changed_at + INTERVAL 7 DAY) AS closes
    FROM prices WINDOW life AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
    QUALIFY old_price <> new_price
)
SELECT r.product_id, changed_at, old_price, new_price,
       count(*) FILTER (event_type = 'product_view' AND event_timestamp < changed_at) AS views_before,
       count(*) FILTER (event_type = 'purchase' AND event_timestamp < changed_at) AS purchases_before,
       count(*) FILTER (event_type = 'product_view' AND event_timestamp >= changed_at) AS views_after,
       count(*) FILTER (event_type = 'purchase' AND event_timestamp >= changed_at) AS purchases_after,
       purchases_after / nullif(views_after, 0) - purchases_before / nullif(views_before, 0) AS rate_change
FROM repricings r
LEFT JOIN {DISTINCT_EVENTS} e ON e.product_id = r.product_id AND event_timestamp >= opens AND event_timestamp < closes
GROUP BY 1, 2, 3, 4
"""

ENTRY_PRODUCTS = f"""
WITH sessions AS (
    SELECT first(product_id ORDER BY place) AS entry, count(DISTINCT product_id) AS products,
           coalesce(list(product_id) FILTER (event_type = 'purchase'), []) AS bought
    FROM {timed_events_sql()} WHERE {IS_PRODUCT_EVENT} GROUP BY session_id
)
SELECT entry AS product_id, count(*) AS sessions, count(*) FILTER (list_contains(bought, entry)) AS bought_it,
       count(*) FILTER (len(bought) > 0) - bought_it AS bought_other,
       count(*) FILTER (len(bought) = 0 AND products = 1) AS dead_ends, avg((len(bought) > 0)::INT) AS conversion
FROM sessions GROUP BY 1
"""

PRODUCT_FUNNEL = f"""
WITH touched AS (
    SELECT product_id,
           count(DISTINCT user_id) FILTER (event_type = 'product_view') AS viewers,
           count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS cart_users,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
           count(DISTINCT user_id) FILTER (event_type <> 'add_to_cart') AS either,
           sum(revenue) FILTER (event_type = 'purchase') AS revenue
    FROM {DISTINCT_EVENTS} WHERE {IS_PRODUCT_EVENT} GROUP BY 1
)
SELECT product_id, products.product_id IS NOT NULL AS listed, category,
       coalesce(viewers, 0) AS viewers, coalesce(cart_users, 0) AS cart_users, coalesce(buyers, 0) AS buyers,
       (viewers + buyers - either) / nullif(viewers, 0) AS view_to_buy_rate, {money_or_zero("revenue")} AS revenue
FROM touched FULL JOIN products USING (product_id)
"""

WEEKLY_BEST_SELLERS = f"""
WITH sales AS (
    SELECT date_trunc('week', event_timestamp)::DATE AS week_start, category, product_id,
           count(*) AS purchases, {money_or_zero("sum(revenue)")} AS revenue
    FROM {DISTINCT_EVENTS}
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_timestamp IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
),
charts AS (
    SELECT week_start, category,
           (row_number() OVER (PARTITION BY week_start, category ORDER BY revenue DESC, product_id))::INT
               AS product_rank,
           product_id, purchases, revenue
    FROM sales
)
SELECT this.*, prior.product_rank AS previous_rank
FROM charts this
LEFT JOIN charts prior ON prior.week_start = this.week_start - 7 AND prior.product_id = this.product_id
    AND prior.category IS NOT DISTINCT FROM this.category
WHERE this.product_rank <= 10
"""

ABANDONED_CARTS = f"""
WITH last_moves AS (
    SELECT * FROM {timed_events_sql()} WHERE event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY place DESC) = 1
)
SELECT session_id, cart.user_id, cart.product_id, cart.event_timestamp AS carted_at, price,
       (SELECT min(sale.event_timestamp) FROM raw_events sale
        WHERE sale.event_type = 'purchase' AND sale.user_id = cart.user_id AND sale.product_id = cart.product_id
          AND sale.event_timestamp > cart.event_timestamp
          AND sale.event_timestamp <= cart.event_timestamp + INTERVAL 168 HOUR) AS recovered_at
FROM last_moves cart LEFT JOIN products ON products.product_id = cart.product_id
WHERE cart.event_type = 'add_to_cart'
"""

HEAVY_HITTERS = """
SELECT product_id, count(*) AS approx_rows, (SELECT count(product_id) FROM raw_events) AS total_rows
FROM raw_events WHERE product_id IS NOT NULL
GROUP BY 1 HAVING 1000 * count(*) >= (SELECT count(product_id) FROM raw_events)
"""
