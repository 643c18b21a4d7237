"""Streaming aggregations: the conversion funnel, revenue windows, trending products and product pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import hour_start
from clickloom.functions.events import (
    SEGMENT,
    STEPS,
    event_date,
    money_total,
    product_events,
    step_counts,
)
from clickloom.funnels.visits import funnel_rates
from clickloom.operators.ordered import top_per_group
from clickloom.operators.pairs import pair_count_changes
from clickloom.plans.running import JobResult
from clickloom.plans.scratch import materialize
from clickloom.schemas import EVENTS, schema_of
from clickloom.sources.keyed import USER_PARTITIONING, KeyedTable
from clickloom.streaming.runner import StreamSource, first_seen

_SEGMENT_SCHEMA = schema_of(**dict.fromkeys(SEGMENT, "string"))
_VISIT_COUNTS_SCHEMA = schema_of(
    _SEGMENT_SCHEMA, visits="long", **{f"{step}_visits": "long" for step in STEPS}
)
_FUNNEL_SCHEMA = schema_of(
    _SEGMENT_SCHEMA,
    step="string",
    sessions="long",
    conversion_rate="double",
    drop_off_pct="double",
    step_order="integer",
)
_WINDOWS_SCHEMA = schema_of(
    window_start="timestamp_ntz",
    window_end="timestamp_ntz",
    traffic_source="string",
    total_events="long",
    purchases="long",
    revenue="decimal(20,2)",
)
_HOURLY_USERS_SCHEMA = schema_of(
    hour_start="timestamp_ntz", product_id="long", users="long"
)
_TRENDING_SCHEMA = schema_of(
    hour_start="timestamp_ntz", product_rank="integer", product_id="long", users="long"
)
_INTERACTIONS_SCHEMA = schema_of(user_id="long", product_id="long")
_PAIRS_SCHEMA = schema_of(
    product_a="long", product_b="long", co_occurrence_count="long"
)


def funnel(spark: SparkSession, feed: StreamSource, output: str) -> JobResult:
    """Maintain the conversion `funnel` per source and device. A visit that spans batches is counted once."""
    counts = KeyedTable(
        spark,
        f"{output}/visit_counts",
        _VISIT_COUNTS_SCHEMA,
        key=SEGMENT,
        counters=True,
    )
    rates = KeyedTable(spark, f"{output}/funnel", _FUNNEL_SCHEMA, key=SEGMENT)
    # Every event emits a 'visit' milestone; funnel events also emit one for their step.
    milestone = F.expr(
        f"explode(IF(event_type IN {STEPS}, array('visit', event_type), array('visit'))) AS milestone"
    )
    milestones = first_seen(
        feed.read(spark, EVENTS).select("user_id", *SEGMENT, event_date(), milestone)
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        step_aggs = (
            F.expr(f"count_if(milestone = '{step}') AS {step}_visits") for step in STEPS
        )
        return batch.groupBy(*SEGMENT).agg(
            F.expr("count_if(milestone = 'visit') AS visits"), *step_aggs
        )

    def write_batch(increments: DataFrame, batch_id: int) -> None:
        if batch_id > counts.position:
            counts.add_counts(increments, batch_id)
        rates.overwrite(funnel_rates(counts.read()), batch_id)

    return JobResult(
        feed.apply_batches(
            milestones, output, rates, write_batch, condense=aggregate_batch
        )
    )


def revenue_windows(
    spark: SparkSession,
    feed: StreamSource,
    output: str,
    length_minutes: int = 60,
    step_minutes: int = 15,
) -> JobResult:
    """Maintain event, purchase and revenue totals per source in sliding `windows`, counting each event once."""
    key = ["window_start", "window_end", "traffic_source"]
    table = KeyedTable(spark, f"{output}/windows", _WINDOWS_SCHEMA, key, counters=True)
    timestamped = feed.read(spark, EVENTS).filter("event_timestamp IS NOT NULL")
    events = first_seen(
        timestamped.select(
            "event_id", "event_timestamp", "traffic_source", "event_type", "revenue"
        )
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        window = F.window(
            "event_timestamp", f"{length_minutes} minutes", f"{step_minutes} minutes"
        )
        totals = batch.groupBy(window, "traffic_source").agg(
            F.expr("count(*) AS total_events"),
            *step_counts(("purchase",)),
            money_total("revenue", "event_type = 'purchase'").alias("revenue"),
        )
        return totals.selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )

    return JobResult(
        feed.apply_batches(
            events, output, table, table.add_counts, condense=aggregate_batch
        )
    )


def trending_products(
    spark: SparkSession, feed: StreamSource, output: str, count: int = 10
) -> JobResult:
    """Maintain each hour's top `count` products by distinct users in `trending`."""
    key = ["hour_start", "product_id"]
    partition_by = {"hour_date": "CAST(hour_start AS DATE)"}
    hourly_users = KeyedTable(
        spark,
        f"{output}/hourly_users",
        _HOURLY_USERS_SCHEMA,
        key,
        partition_by,
        counters=True,
    )
    trending = KeyedTable(
        spark, f"{output}/trending", _TRENDING_SCHEMA, key=["hour_start"]
    )
    interactions = (
        product_events(feed.read(spark, EVENTS))
        .filter("user_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .select(
            hour_start("event_timestamp").alias("hour_start"), "product_id", "user_id"
        )
    )

    def count_users(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*hourly_users.key).agg(F.expr("count(*) AS users"))

    def write_batch(increments: DataFrame, batch_id: int) -> None:
        if batch_id > hourly_users.position:
            hourly_users.add_counts(increments, batch_id)
        hours = increments.select("hour_start").distinct()
        affected = hourly_users.read(where=hourly_users.partitions_of(increments)).join(
            hours, "hour_start", "semi"
        )
        top_products = top_per_group(
            affected,
            ["hour_start"],
            [F.desc("users"), "product_id"],
            count,
            "product_rank",
        )
        trending.upsert(top_products, position=batch_id)

    return JobResult(
        feed.apply_batches(
            first_seen(interactions),
            output,
            trending,
            write_batch,
            condense=count_users,
        )
    )


def pair_counts(spark: SparkSession, feed: StreamSource, output: str) -> JobResult:
    """Maintain distinct user counts per product pair in `pairs`, generating only pairs that are new for a user."""
    pairs = KeyedTable(
        spark,
        f"{output}/pairs",
        _PAIRS_SCHEMA,
        key=["product_a", "product_b"],
        counters=True,
    )
    history = KeyedTable(
        spark,
        f"{output}/touches",
        _INTERACTIONS_SCHEMA,
        _INTERACTIONS_SCHEMA.names,
        USER_PARTITIONING,
    )
    interactions = (
        product_events(feed.read(spark, EVENTS))
        .filter("user_id IS NOT NULL")
        .select("user_id", "product_id")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        users = batch.select("user_id").distinct()
        user_history = history.read(where=history.partitions_of(batch)).join(
            users, "user_id", "semi"
        )
        # Exclude this batch: the history already contains it if the job stopped between the two writes below.
        previous = user_history.join(batch, history.key, "anti")
        combined = previous.selectExpr(
            "user_id", "product_id", "true AS existed"
        ).union(batch.selectExpr("*", "false"))
        deltas = pair_count_changes(
            materialize(combined.selectExpr("*", "true AS exists")),
            "user_id",
            "product_id",
        )
        history.upsert(batch, position=batch_id)
        pairs.add_counts(deltas.toDF(*_PAIRS_SCHEMA.names), batch_id)

    return JobResult(
        feed.apply_batches(first_seen(interactions), output, pairs, write_batch)
    )
