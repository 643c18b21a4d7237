"""Table-to-table jobs that maintain the product catalog and its version history."""

from pyspark.sql import SparkSession

from clickloom import schemas
from clickloom.catalog import edits
from clickloom.plans.running import JobResult
from clickloom.plans.scratch import discards_scratch
from clickloom.sources.keyed import KeyedTable
from clickloom.sources.tables import read_table, replace_table, require_disjoint_paths

# Deleted products are kept as tombstones so that a late-arriving change older than the delete cannot restore them.
_STORED_PRODUCTS_SCHEMA = schemas.schema_of(
    schemas.PRODUCTS,
    last_change_id="long",
    last_changed_at="timestamp_ntz",
    listed="boolean",
)


def apply_product_changes(
    spark: SparkSession, catalog: str, changes: str, output: str
) -> JobResult:
    """Upsert catalog changes into the stored product table, initializing it from `catalog` on the first run.

    A change applies only if it is newer than the product's last applied change, so out-of-order and duplicate
    changes are safe.
    """
    require_disjoint_paths(spark, [catalog, changes], [output])
    latest_changes = edits.latest_edits(
        read_table(spark, changes, schemas.PRODUCT_CHANGES)
    )
    table = KeyedTable(spark, output, _STORED_PRODUCTS_SCHEMA, key=["product_id"])
    if table.version == 0:
        products = read_table(spark, catalog, schemas.PRODUCTS)
        table.overwrite(
            products.selectExpr(
                "*",
                "NULL AS last_change_id",
                "NULL AS last_changed_at",
                "true AS listed",
            )
        )
    last_applied = table.read().select(
        "product_id", "last_changed_at", "last_change_id"
    )
    pending_changes = latest_changes.join(last_applied, "product_id", "left").filter(
        "last_change_id IS NULL OR (changed_at, change_id) > (last_changed_at, last_change_id)"
    )
    table.upsert(
        pending_changes.selectExpr(
            "product_id",
            "listing.*",
            "change_id AS last_change_id",
            "changed_at AS last_changed_at",
            "listing IS NOT NULL AS listed",
        )
    )
    return JobResult(table.read().filter("listed").drop("last_changed_at", "listed"))


@discards_scratch
def build_product_history(
    spark: SparkSession, catalog: str, changes: str, output: str
) -> JobResult:
    """Rebuild the SCD Type 2 table of product versions and their validity periods."""
    require_disjoint_paths(spark, [catalog, changes], [output])
    products = read_table(spark, catalog, schemas.PRODUCTS)
    history = edits.product_history(
        products, read_table(spark, changes, schemas.PRODUCT_CHANGES)
    )
    return JobResult(replace_table(history, output))
