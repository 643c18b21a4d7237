"""DuckDB equivalents of the queries for multi-output jobs."""

from clickloom.affinity.duckdb_sql import PRODUCT_LIFT, UPDATED_PRODUCT_LIFT
from clickloom.funnels.duckdb_sql import FUNNEL, UPDATED_FUNNEL
from clickloom.sessions.duckdb_sql import SESSIONS, UPDATED_SESSIONS


def _table_diff_sql(name: str, key: str, old_sql: str, new_sql: str) -> str:
    return f"""(
    WITH before AS MATERIALIZED ({old_sql}), after AS MATERIALIZED ({new_sql})
    SELECT '{name}' AS output_name,
        (SELECT count(*) FROM before) AS old_rows,
        (SELECT count(*) FROM after) AS new_rows,
        added AS added_rows,
        (SELECT count(*) FROM (SELECT {key} FROM before EXCEPT SELECT {key} FROM after)) AS removed_rows,
        (SELECT count(*) FROM (FROM after EXCEPT FROM before)) - added AS changed_rows
    FROM (SELECT count(*) AS added FROM (SELECT {key} FROM after EXCEPT SELECT {key} FROM before)))"""


RELEASE_CHANGES = " UNION ALL ".join(
    [
        _table_diff_sql("sessions", "session_id", SESSIONS, UPDATED_SESSIONS),
        _table_diff_sql(
            "funnel", "traffic_source, device, step", FUNNEL, UPDATED_FUNNEL
        ),
        _table_diff_sql(
            "product_pairs",
            "product_a, category_a, product_b, category_b",
            PRODUCT_LIFT,
            UPDATED_PRODUCT_LIFT,
        ),
    ]
)
