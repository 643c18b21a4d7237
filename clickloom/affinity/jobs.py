"""Table-to-table jobs that write product pairs."""

from pyspark.sql import SparkSession

from clickloom import schemas
from clickloom.affinity import lift
from clickloom.affinity.neighbours import related_products
from clickloom.ingest.store import DatedEventStore
from clickloom.operators.joins import null_safe_join
from clickloom.plans.running import JobResult, report_job_result, run_concurrently
from clickloom.plans.scratch import discards_scratch, materialize
from clickloom.sources import files
from clickloom.sources.keyed import USER_PARTITIONING, KeyedTable
from clickloom.sources.tables import (
    read_columns,
    read_table,
    replace_table,
    require_disjoint_paths,
    table_exists,
)

PAIR_COUNTS = schemas.schema_of(
    product_a="long",
    category_a="string",
    product_b="long",
    category_b="string",
    co_occurrence_count="long",
)
_INTERACTIONS = schemas.schema_of(
    user_id="long", product_id="long", category="string", events="long"
)
_AUDIENCES = schemas.schema_of(product_id="long", users="long")


@discards_scratch
def build_product_pairs(spark: SparkSession, source: str, output: str) -> JobResult:
    """Overwrite the product pair table with co-occurrence counts and lift, sorted by descending lift."""
    require_disjoint_paths(spark, [source], [output])
    events = read_columns(
        spark, source, schemas.EVENTS, ("event_type", *lift.INTERACTION)
    )
    return JobResult(replace_table(lift.product_lift(events, ordered=True), output))


@discards_scratch
def update_product_pairs(
    spark: SparkSession, source: str, deliveries: str, state: str, output: str
) -> JobResult:
    """Incrementally apply late deliveries to the pair counts under `state`, then rebuild the pair table from them.

    The first run bootstraps the pair counts, user counts and interactions from `source`. Later runs read only the
    changed events and generate pairs only for added or removed interactions. Lift depends on the total user count,
    so the pair table itself is fully rewritten whenever there is a new delivery.
    """
    require_disjoint_paths(spark, [source, deliveries], [state, output])
    store = DatedEventStore(spark, source, state)
    pair_counts = KeyedTable(
        spark, f"{state}/pair_counts", PAIR_COUNTS, lift.PAIR, counters=True
    )
    audiences = KeyedTable(
        spark, f"{state}/audiences", _AUDIENCES, ["product_id"], counters=True
    )
    interactions = KeyedTable(
        spark,
        f"{state}/interactions",
        _INTERACTIONS,
        lift.INTERACTION,
        USER_PARTITIONING,
        counters=True,
    )
    if interactions.version == 0:
        initial_interactions, version = (
            materialize(lift.count_interaction_events(store.events())),
            store.version,
        )
        initial_diff = initial_interactions.selectExpr(
            "*", "false AS existed", "true AS exists"
        )
        run_concurrently(
            spark,
            lambda: pair_counts.overwrite(
                lift.pair_counts(initial_interactions), version
            ),
            lambda: audiences.overwrite(lift.user_count_deltas(initial_diff), version),
        )
        interactions.overwrite(initial_interactions, version)

    late_deliveries = read_table(spark, deliveries, schemas.DELIVERIES)
    for changed_events, version in store.catch_up(
        [pair_counts, audiences, interactions], late_deliveries
    ):
        deltas = materialize(
            lift.count_interaction_events(changed_events, "sign").filter("events != 0")
        )
        stored = null_safe_join(
            interactions.read(where=interactions.partitions_of(deltas)),
            deltas,
            ["user_id"],
            "semi",
        )
        interaction_diff = materialize(lift.compare_interactions(stored, deltas))
        if pair_counts.position < version:
            pair_counts.add_counts(lift.pair_count_deltas(interaction_diff), version)
        if audiences.position < version:
            audiences.add_counts(lift.user_count_deltas(interaction_diff), version)
        interactions.add_counts(deltas, version)

    marker_path = f"{state}/_published"
    expected_marker = f"{store.version} {output}"
    if files.read_text_file(spark, marker_path) != expected_marker or not table_exists(
        spark, output
    ):
        user_counts = materialize(audiences.read())
        total_users = (
            user_counts.filter("product_id IS NULL")
            .selectExpr("coalesce(sum(users), 0)")
            .first()[0]
        )
        encoder = lift.CategoryEncoder(interactions.read(sieve=True).select("category"))
        scored = lift.with_lift(
            encoder.numbered(pair_counts.read(sieve=True)), user_counts, total_users
        )
        replace_table(encoder.named(lift.sort_by_lift(scored)), output)
        files.write_text(spark, marker_path, expected_marker)
    return report_job_result(
        "update-pairs", read_table(spark, output), event_version=store.version
    )


@discards_scratch
def build_related_products(
    spark: SparkSession, source: str, output: str, count: int = 10, min_users: int = 3
) -> JobResult:
    """Overwrite the related products lookup table used by product pages."""
    require_disjoint_paths(spark, [source], [output])
    related = related_products(
        read_table(spark, source, schemas.EVENTS), count, min_users
    )
    return JobResult(replace_table(related, output))
