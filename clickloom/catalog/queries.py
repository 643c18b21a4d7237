"""Catalog and product reports over a shop's data directory. Job outputs are written to scratch paths."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.catalog import jobs, performance, prices
from clickloom.plans.scratch import scratch_path
from clickloom.sources.shop import EVENTS, PRODUCT_CHANGES, PRODUCTS


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored product table after applying all catalog changes."""
    output = scratch_path(spark, "products")
    return jobs.apply_product_changes(
        spark, PRODUCTS.path(data_dir), PRODUCT_CHANGES.path(data_dir), output
    ).table


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity period."""
    output = scratch_path(spark, "history")
    return jobs.build_product_history(
        spark, PRODUCTS.path(data_dir), PRODUCT_CHANGES.path(data_dir), output
    ).table


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase's revenue with the list price at the time of purchase."""
    inputs = (
        table.read(spark, data_dir) for table in (EVENTS, PRODUCTS, PRODUCT_CHANGES)
    )
    return prices.audit_purchase_prices(*inputs)


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product views and purchases in the week before and after each price change."""
    inputs = (
        table.read(spark, data_dir) for table in (EVENTS, PRODUCTS, PRODUCT_CHANGES)
    )
    return prices.price_change_effects(*inputs)


def entry_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session outcomes by the product each session starts with."""
    return performance.entry_products(EVENTS.read(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view, cart and purchase reach for each product."""
    return performance.product_funnel(
        EVENTS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def weekly_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per week and category."""
    return performance.weekly_best_sellers(EVENTS.read(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products left in the cart at session end and whether they were purchased within a week."""
    return performance.abandoned_carts(
        EVENTS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least one thousandth of all traffic."""
    return performance.heavy_hitters(EVENTS.read(spark, data_dir))
