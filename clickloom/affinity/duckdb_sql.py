"""The product affinity queries in plain DuckDB SQL."""

from clickloom.functions.duckdb_sql import (
    DISTINCT_EVENTS,
    IS_PRODUCT_EVENT,
    count_event_type,
    rounded_ratio_sql,
)
from clickloom.ingest.duckdb_sql import CURRENT_EVENTS
from clickloom.sessions.duckdb_sql import timed_events_sql


def _lift_sql(events: str) -> str:
    return f"""
    WITH touched AS (SELECT DISTINCT user_id, product_id, category FROM {events} WHERE {IS_PRODUCT_EVENT}),
    sized AS (
        SELECT *, count(DISTINCT user_id) OVER (PARTITION BY product_id) AS audience,
               count(DISTINCT [user_id]) OVER () AS everyone
        FROM touched
    )
    SELECT a.product_id AS product_a, a.category AS category_a, b.product_id AS product_b, b.category AS category_b,
           count(*) AS co_occurrence_count,
           {rounded_ratio_sql("count(*) * max(a.everyone)", "max(a.audience * b.audience)", 2)} AS lift
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY 1, 2, 3, 4
    """


def _co_occurrence_ctes(basket_items_sql: str) -> str:
    """Build the CTEs `held` (distinct basket items) and `shared` (ordered pairs of items that share a basket)."""
    return f"""
    held AS (
        SELECT *, count(*) OVER (PARTITION BY item) AS support, count(DISTINCT basket) OVER () AS everyone
        FROM (SELECT DISTINCT {basket_items_sql}) AS memberships(basket, item)
    ),
    shared AS (
        SELECT x.item AS a, y.item AS b, x.support AS of_a, y.support AS of_b, x.everyone, count(*) AS common,
               count(*) * x.everyone / (x.support * y.support) AS lift
        FROM held x JOIN held y ON x.basket = y.basket AND x.item <> y.item GROUP BY 1, 2, 3, 4, 5
    )"""


_KNOWN = f"FROM raw_events WHERE {IS_PRODUCT_EVENT} AND user_id IS NOT NULL"
_BY_USER = _co_occurrence_ctes(f"user_id, product_id {_KNOWN}")
_EDGES = "edges AS MATERIALIZED (SELECT a, b FROM shared WHERE common >= 5 AND common * everyone >= 3 * of_a * of_b)"

USER_PRODUCTS = f"""
SELECT user_id, product_id, category, {count_event_type("product_view")} AS product_views,
       {count_event_type("add_to_cart")} AS add_to_carts, {count_event_type("purchase")} AS purchases,
       max(event_timestamp) AS last_seen
FROM {DISTINCT_EVENTS} WHERE {IS_PRODUCT_EVENT} GROUP BY ALL
"""

PRODUCT_SUPPORT = f"""
WITH touched AS (SELECT *, count(DISTINCT [user_id]) OVER () AS total_users FROM raw_events WHERE {IS_PRODUCT_EVENT})
SELECT product_id, count(DISTINCT user_id) AS users, total_users, users / total_users AS support
FROM touched GROUP BY product_id, total_users
"""

PRODUCT_LIFT = _lift_sql("raw_events")
PAIR_COUNTS = f"SELECT * EXCLUDE (lift) FROM ({PRODUCT_LIFT})"
UPDATED_PRODUCT_LIFT = _lift_sql(CURRENT_EVENTS)

CATEGORY_LIFT = f"""
WITH {_co_occurrence_ctes(f"user_id, category {_KNOWN} AND category IS NOT NULL")}
SELECT a AS category_a, b AS category_b, of_a AS users_a, of_b AS users_b, common AS common_users, lift
FROM shared WHERE a < b
"""

SESSION_BASKET_LIFT = f"""
WITH {_co_occurrence_ctes(f"session_id, product_id FROM {timed_events_sql()} WHERE {IS_PRODUCT_EVENT}")}
SELECT a AS product_a, b AS product_b, common AS sessions, common / of_a AS confidence_a_to_b,
       common / of_b AS confidence_b_to_a, lift
FROM shared WHERE a < b
"""

VIEWED_THEN_BOUGHT = f"""
WITH events AS (SELECT * FROM {timed_events_sql()} WHERE product_id IS NOT NULL),
viewed AS (
    SELECT session_id, product_id, min(place) AS place, count(*) OVER (PARTITION BY product_id) AS viewings
    FROM events WHERE event_type = 'product_view' GROUP BY 1, 2
),
bought AS (SELECT session_id, product_id, max(place) AS place FROM events WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT v.product_id AS viewed_product, b.product_id AS bought_product, count(*) AS sessions,
       count(*) FILTER (same.place IS NULL) AS instead_sessions, count(*) / max(viewings) AS share
FROM viewed v
JOIN bought b ON b.session_id = v.session_id AND b.product_id <> v.product_id AND b.place > v.place
LEFT JOIN bought same ON same.session_id = v.session_id AND same.product_id = v.product_id
GROUP BY 1, 2
"""

RELATED_PRODUCTS = f"""
WITH {_BY_USER}
SELECT a AS product_id, (row_number() OVER (PARTITION BY a ORDER BY lift DESC, common DESC, b))::INT AS related_rank,
       b AS related_product_id, common AS common_users, lift, common / of_a AS confidence
FROM shared WHERE common >= 3 QUALIFY related_rank <= 10
"""

NEIGHBOUR_RECOMMENDATIONS = f"""
WITH {_BY_USER},
neighbours AS (
    SELECT * FROM shared WHERE common >= 2 QUALIFY row_number() OVER (PARTITION BY a ORDER BY common DESC, b) <= 20
),
offers AS (SELECT basket, b AS item, sum(common)::BIGINT AS score FROM held JOIN neighbours ON item = a GROUP BY 1, 2)
SELECT basket AS user_id, (row_number() OVER (PARTITION BY basket ORDER BY score DESC, item))::INT AS rec_rank,
       item AS product_id, score
FROM offers ANTI JOIN held USING (basket, item) QUALIFY rec_rank <= 10
"""

PURCHASE_BUNDLES = f"""
WITH RECURSIVE {_co_occurrence_ctes(f"user_id, product_id {_KNOWN} AND event_type = 'purchase'")},
subsets(basket, members, expected) AS (
    SELECT basket, [item], support::DOUBLE FROM held WHERE support >= 3
    UNION ALL
    SELECT basket, list_append(members, item), expected * support / everyone
    FROM subsets JOIN held USING (basket) WHERE item > members[-1] AND len(members) < 4 AND support >= 3
)
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3, members[4] AS product_4,
       len(members)::INT AS set_size, count(*) AS buyers, count(*) / max(expected) AS lift
FROM subsets WHERE len(members) > 1 GROUP BY members HAVING count(*) >= 3
"""

PRODUCT_COMPONENTS = f"""
WITH RECURSIVE {_BY_USER}, {_EDGES},
reachable(origin, node) AS (SELECT a, a FROM edges UNION SELECT origin, b FROM reachable JOIN edges ON node = a),
members AS (SELECT origin AS product_id, min(node) AS component_id FROM reachable GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size,
       (SELECT count(*) FROM edges WHERE a = product_id) AS degree
FROM members
"""

_TEN_VOTES = ", ".join(f"""labels_{n + 1} AS (
    SELECT b AS node, label FROM voters JOIN labels_{n} ON node = a GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY b ORDER BY count(*) DESC, label) = 1
    )""" for n in range(10))

PRODUCT_COMMUNITIES = f"""
WITH {_BY_USER}, {_EDGES},
voters AS MATERIALIZED (SELECT a, b FROM edges UNION SELECT a, a FROM edges),
labels_0 AS (SELECT DISTINCT a AS node, a AS label FROM edges), {_TEN_VOTES}
SELECT node AS product_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size FROM labels_10
"""

SIMILAR_PRODUCTS = f"""
WITH {_BY_USER}
SELECT a AS product_a, b AS product_b, common AS common_users, common / (of_a + of_b - common) AS jaccard
FROM shared WHERE a < b AND least(of_a, of_b) >= 5 AND 5 * common >= 2 * (of_a + of_b - common)
"""

PAIR_COUNTS_ACROSS_CATEGORIES = f"""
WITH {_BY_USER} SELECT a AS product_a, b AS product_b, common AS co_occurrence_count FROM shared WHERE a < b
"""
