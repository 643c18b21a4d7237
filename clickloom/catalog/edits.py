"""Current state and version history of the catalog, derived from an initial snapshot and a change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ordered import with_previous, with_running_total
from clickloom.schemas import LISTING

_LISTING = f"struct({', '.join(LISTING.names)})"


def _latest_edit_by_key(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per `keys`, by `changed_at` and then `change_id`. `listing` is null for deletes."""
    change_expr = f"struct(changed_at, change_id, IF(change_type = 'upsert', {_LISTING}, NULL) AS listing)"
    valid_changes = changes.filter("change_type IN ('upsert', 'delete')")
    return (
        valid_changes.groupBy(*keys)
        .agg(F.expr(f"max({change_expr}) AS edit"))
        .select("product_id", "edit.*")
    )


def latest_edits(changes: DataFrame) -> DataFrame:
    """Return each product's latest change: `changed_at`, `change_id` and `listing` (null for deletes)."""
    return _latest_edit_by_key(changes, "product_id")


def listing_timeline(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's `listing` as of each `changed_at`.

    `listing` is null for deletes, and `changed_at` is null for rows from the initial snapshot.
    """
    deduplicated = _latest_edit_by_key(changes, "product_id", "changed_at").drop(
        "change_id"
    )
    return deduplicated.unionByName(
        products.selectExpr("product_id", f"{_LISTING} AS listing"),
        allowMissingColumns=True,
    )


def _drop_unchanged(timeline: DataFrame, value_col: str) -> DataFrame:
    """Keep the rows where a product's `value_col` changes, adding its previous value in the `before` struct."""
    states = timeline.withColumn("state", F.struct(value_col))
    lagged = with_previous(states, ["product_id"], ["changed_at"], "state", "before")
    return lagged.filter(f"{value_col} IS DISTINCT FROM before.{value_col}").drop(
        "state"
    )


def product_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product version, valid over [`valid_from`, `valid_to`).

    No-op changes do not create a version. `valid_from` is null for versions from the initial snapshot, and
    `valid_to` is null for current versions.
    """
    effective_changes = _drop_unchanged(
        listing_timeline(products, changes), "listing"
    ).selectExpr(
        "product_id",
        "changed_at",
        "listing",
        "int(listing IS NOT NULL) AS opens",
        "before.listing IS NOT NULL AS closes",
    )
    versioned_changes = with_running_total(
        effective_changes, ["product_id"], ["changed_at"], "opens", "opened"
    )
    # Each change supplies valid_from for the version it opens and valid_to for the version it closes.
    version_bounds = versioned_changes.selectExpr(
        "product_id",
        "stack(2, opens = 1, opened, listing, changed_at, NULL, closes, opened - opens, NULL, NULL, changed_at)"
        " AS (applies, version_no, listing, valid_from, valid_to)",
    )
    return (
        version_bounds.filter("applies")
        .groupBy("product_id", "version_no")
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("listing", "valid_from", "valid_to")
            )
        )
        .select("product_id", "version_no", "listing.*", "valid_from", "valid_to")
    )


def price_periods(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's constant-price intervals [`changed_at`, `ended_at`), with `price` and `old_price`.

    The price is null while the product is unpriced or deleted.
    """
    prices = listing_timeline(products, changes).select(
        "product_id", "changed_at", "listing.price"
    )
    period_starts = _drop_unchanged(prices, "price").selectExpr(
        "product_id", "changed_at", "before.price AS old_price", "price"
    )
    return with_previous(
        period_starts,
        ["product_id"],
        ["changed_at"],
        "changed_at",
        "ended_at",
        descending=True,
    )
