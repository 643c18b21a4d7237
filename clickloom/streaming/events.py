"""Append-only streaming jobs that parse, enrich, deduplicate and score incoming events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.events import event_date
from clickloom.ingest import lines
from clickloom.ingest.hits import enrich_hits
from clickloom.models.store import DEFAULT_MODEL_NAME, DEFAULT_VERSION, ModelStore
from clickloom.plans.running import JobResult, run_concurrently
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import read_table
from clickloom.streaming.runner import StreamSource, append_batch, first_seen

_AUDIT_SCHEMA = schemas.schema_of(
    file_name="string", status="string", line_count="long"
)


def ingest_lines(spark: SparkSession, feed: StreamSource, output: str) -> JobResult:
    """Parse incoming JSON lines into `events` and `quarantine`, with line counts per file and status in `audit`."""
    audit = KeyedTable(
        spark,
        f"{output}/audit",
        _AUDIT_SCHEMA,
        key=["file_name", "status"],
        counters=True,
    )

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: append_batch(
                lines.valid_events(parsed), f"{output}/events", batch_id
            ),
            lambda: append_batch(
                lines.invalid_lines(parsed), f"{output}/quarantine", batch_id
            ),
        )
        audit.add_counts(
            parsed.groupBy(*audit.key).agg(F.expr("count(*) AS line_count")), batch_id
        )

    return JobResult(
        feed.apply_batches(
            lines.parse_lines(feed.read(spark, schemas.LINES)),
            output,
            audit,
            write_batch,
        )
    )


def enrich(
    spark: SparkSession, feed: StreamSource, catalog: str, output: str
) -> JobResult:
    """Enrich tracker hits with category and revenue from the catalog and append to `events`, partitioned by date."""
    events = enrich_hits(
        feed.read(spark, schemas.HITS), read_table(spark, catalog, schemas.PRODUCTS)
    )
    stored = feed.append(
        events.select("*", event_date()), output, "events", partition_by=["event_date"]
    )
    return JobResult(stored.drop("event_date"))


def deduplicate(spark: SparkSession, feed: StreamSource, output: str) -> JobResult:
    """Deduplicate an at-least-once feed into `events`, regardless of how late a duplicate arrives."""
    return JobResult(
        feed.append_new(first_seen(feed.read(spark, schemas.EVENTS)), output, "events")
    )


def score_carts(
    spark: SparkSession,
    feed: StreamSource,
    model_store: str,
    output: str,
    model_name: str = DEFAULT_MODEL_NAME,
    version: str = DEFAULT_VERSION,
) -> JobResult:
    """Predict the purchase amount for each add-to-cart event with a stored model and append it to `scores`."""
    model = ModelStore(spark, model_store).load(model_name, version)
    cart_events = feed.read(spark, schemas.EVENTS).filter("event_type = 'add_to_cart'")
    deduplicated = first_seen(
        cart_events.select("event_id", "user_id", "product_id", "category")
    )
    return JobResult(
        feed.append_new(
            model.predict(deduplicated).drop("known_category"), output, "scores"
        )
    )
