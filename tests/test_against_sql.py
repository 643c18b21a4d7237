"""Compare every query that can be expressed in SQL against its DuckDB reference implementation."""

import pytest

from clickloom.affinity import duckdb_sql as affinity_sql
from clickloom.affinity import queries as affinity
from clickloom.audience import duckdb_sql as audience_sql
from clickloom.audience import queries as audience
from clickloom.catalog import duckdb_sql as catalog_sql
from clickloom.catalog import queries as catalog
from clickloom.funnels import duckdb_sql as funnels_sql
from clickloom.funnels import queries as funnels
from clickloom.ingest import duckdb_sql as ingest_sql
from clickloom.ingest import queries as ingest
from clickloom.models import duckdb_sql as models_sql
from clickloom.models import queries as models
from clickloom.plans import duckdb_sql as plans_sql
from clickloom.plans import queries as plans
from clickloom.sessions import duckdb_sql as sessions_sql
from clickloom.sessions import queries as sessions
from clickloom.streaming import duckdb_sql as streaming_sql
from clickloom.streaming import queries as streaming
from tests.comparing import assert_matches_sql

MODULE_PAIRS = [
    (ingest, ingest_sql),
    (catalog, catalog_sql),
    (sessions, sessions_sql),
    (funnels, funnels_sql),
    (audience, audience_sql),
    (affinity, affinity_sql),
    (models, models_sql),
    (plans, plans_sql),
    (streaming, streaming_sql),
]
# Each SQL constant is named after its query in uppercase. Queries that reuse another query's SQL are listed explicitly.
CASES = [
    (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in MODULE_PAIRS
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
] + [
    (sessions.stored_sessions, sessions_sql.SESSIONS),
    (plans.analytics_funnel, funnels_sql.FUNNEL),
    (streaming.enriched_hits, ingest_sql.ENRICHED_HITS),
    (streaming.funnel, funnels_sql.FUNNEL),
    (streaming.pair_counts, affinity_sql.PAIR_COUNTS_ACROSS_CATEGORIES),
]
CASE_IDS = [f"{query.__module__.split('.')[1]}.{query.__name__}" for query, _ in CASES]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=CASE_IDS)
def test_query_matches_reference_sql(spark, on_every_shop, query, sql):
    on_every_shop(
        lambda data_dir: assert_matches_sql(query(spark, data_dir), data_dir, sql)
    )
