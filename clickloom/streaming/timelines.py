"""Streaming jobs that depend on event order: sessionization and cart outcomes.

These jobs use their output tables as state. Each micro-batch reads only the date partitions near its events and
uses the same skew-resistant operators as the batch jobs. Per-user state would instead send all of a hot user's
events in a batch to a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.events import product_events, timed_user_events
from clickloom.operators.ordered import as_of_join
from clickloom.plans.running import JobResult
from clickloom.plans.scratch import materialize
from clickloom.schemas import EVENTS, schema_of
from clickloom.sessions import cutting
from clickloom.sources.keyed import KeyedTable, null_safe_isin
from clickloom.streaming.runner import StreamSource, get_affected_dates

_SESSION_SPANS_SCHEMA = schema_of(
    schema_of(user_id="long"), cutting.SESSION_METRICS_SCHEMA, first_event_id="string"
)
_CART_KEY = ["user_id", "product_id"]
_PURCHASES_SCHEMA = schema_of(
    user_id="long", product_id="long", purchased_at="timestamp_ntz"
)
_OUTCOMES_SCHEMA = schema_of(
    event_id="string",
    user_id="long",
    product_id="long",
    carted_at="timestamp_ntz",
    purchased_at="timestamp_ntz",
    outcome="string",
)


def sessions(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    inactivity_minutes: int = cutting.DEFAULT_GAP_MINUTES,
) -> JobResult:
    """Incrementally update `sessions`, including open sessions. A late event can extend a session or merge two."""
    key_cols = ["user_id", "session_start", "session_end"]
    partition_exprs = {
        "first_date": "CAST(session_start AS DATE)",
        "last_date": "CAST(session_end AS DATE)",
    }
    table = KeyedTable(
        spark, f"{output}/sessions", _SESSION_SPANS_SCHEMA, key_cols, partition_exprs
    )
    first_touch = F.expr(
        "struct(false AS untimed, session_start AS event_timestamp, first_event_id AS event_id, device, traffic_source)"
    )

    def aggregate_spans(events: DataFrame) -> DataFrame:
        return cutting.summarize_slots(
            events, inactivity_minutes, *cutting.span_aggregates()
        ).drop("slot")

    def upsert_sessions(new_spans: DataFrame, batch_id: int) -> None:
        dates = get_affected_dates(
            new_spans,
            "session_start",
            "session_end",
            inactivity_minutes + 1,
            inactivity_minutes + 1,
        )
        date_array = F.lit(sorted(dates)).cast("array<date>")
        candidate_sessions = table.read(
            where=F.exists(
                date_array,
                lambda day: day.between(F.col("first_date"), F.col("last_date")),
            )
        )
        affected_sessions = materialize(
            candidate_sessions.join(new_spans, "user_id", "semi")
        )
        spans = new_spans.union(
            affected_sessions.withColumn("first_touch", first_touch).select(
                *new_spans.columns
            )
        )
        merged = cutting.merge_into_sessions(spans, inactivity_minutes)
        updated_sessions = cutting.describe_sessions(
            merged, "user_id", F.expr("first_touch.event_id AS first_event_id")
        )
        table.upsert(updated_sessions, delete=affected_sessions, position=batch_id)

    stream = timed_user_events(feed.read(spark, EVENTS)).drop("product_id", "category")
    return JobResult(
        feed.apply_batches(
            stream, output, table, upsert_sessions, condense=aggregate_spans
        ).drop("first_event_id")
    )


def cart_outcomes(
    spark: SparkSession, feed: StreamSource, output: str, wait_minutes: int = 60
) -> JobResult:
    """Maintain one row per add-to-cart event in `outcomes`: `purchased` within `wait_minutes`, otherwise `abandoned`.

    A row is marked abandoned until a matching purchase is ingested. The two events can arrive in any order, with any delay.
    """
    outcomes_table = KeyedTable(
        spark,
        f"{output}/outcomes",
        _OUTCOMES_SCHEMA,
        ["event_id", "carted_at"],
        _date_partitioning("carted_at"),
    )
    purchases_table = KeyedTable(
        spark,
        f"{output}/purchases",
        _PURCHASES_SCHEMA,
        _PURCHASES_SCHEMA.names,
        _date_partitioning("purchased_at"),
    )

    def upsert_outcomes(events: DataFrame, batch_id: int) -> None:
        cart_events, purchase_events = (
            events.filter(F.col("event_type") == event_type)
            for event_type in ("add_to_cart", "purchase")
        )
        purchases_table.upsert(
            purchase_events.selectExpr(
                *_CART_KEY, "event_timestamp AS purchased_at"
            ).distinct(),
            position=batch_id,
        )
        cart_dates = get_affected_dates(
            purchase_events, "event_timestamp", "event_timestamp", wait_minutes, 0
        )
        affected_carts = outcomes_table.read(
            where=null_safe_isin("date", cart_dates)
        ).join(purchase_events.select(*_CART_KEY).distinct(), _CART_KEY, "semi")
        new_carts = cart_events.selectExpr(
            "event_id", *_CART_KEY, "event_timestamp AS carted_at"
        )
        carts = materialize(
            new_carts.union(affected_carts.select(*new_carts.columns)).distinct()
        )
        # Recomputing a cart's outcome requires all purchases in its conversion window, not just those near the batch.
        candidate_purchases = purchases_table.read(
            where=null_safe_isin(
                "date",
                get_affected_dates(carts, "carted_at", "carted_at", 0, wait_minutes),
            )
        )
        purchases = candidate_purchases.join(
            carts.select(*_CART_KEY).distinct(), _CART_KEY, "semi"
        )
        outcomes_table.upsert(
            resolve_cart_outcomes(carts, purchases, wait_minutes), position=batch_id
        )

    conversion_events = product_events(
        timed_user_events(feed.read(spark, EVENTS)), ("add_to_cart", "purchase")
    )
    stream = conversion_events.select(
        "event_id", *_CART_KEY, "event_type", "event_timestamp"
    )
    return JobResult(
        feed.apply_batches(stream, output, outcomes_table, upsert_outcomes)
    )


def _date_partitioning(timestamp_col: str) -> dict[str, str]:
    return {"date": f"CAST({timestamp_col} AS DATE)"}


def resolve_cart_outcomes(
    carts: DataFrame, purchases: DataFrame, wait_minutes: int
) -> DataFrame:
    """Add `outcome` and the user's first purchase of the product within `wait_minutes`. Expects distinct `purchases`."""
    within_window = f"next.purchased_at <= carted_at + INTERVAL {wait_minutes} MINUTES"
    return as_of_join(
        carts, purchases, _CART_KEY, "carted_at", "purchased_at", "next", forward=True
    ).selectExpr(
        *carts.columns,
        f"IF({within_window}, next.purchased_at, NULL) AS purchased_at",
        f"IF({within_window}, 'purchased', 'abandoned') AS outcome",
    )
