"""Transform tracker hits into events."""

from decimal import Decimal
from uuid import NAMESPACE_OID

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import look_up

# Default purchase price for products with no catalog price.
FALLBACK_PRICE = Decimal("50.00")


def enrich_hits(
    hits: DataFrame, products: DataFrame, fallback_price: Decimal = FALLBACK_PRICE
) -> DataFrame:
    """Return one event per hit, keyed by `hit_id` and enriched with the catalog category and purchase revenue.

    Page views get a null `product_id`, even if a product was on screen. `hits` may be a streaming DataFrame.
    """
    normalized_hits = hits.withColumn(
        "product_id", F.expr("IF(event_type != 'page_view', product_id_raw, NULL)")
    )
    revenue_expr = f"round(coalesce(price, {fallback_price}) * price_factor, 2)"
    return look_up(
        normalized_hits,
        products.select("product_id", "category", "price"),
        "product_id",
        "hit_id",
    ).selectExpr(
        "hit_id",
        "user_id",
        "event_timestamp",
        "event_type",
        "product_id",
        "category",
        "device",
        "traffic_source",
        f"CAST(IF(event_type = 'purchase', {revenue_expr}, 0) AS DECIMAL(10, 2)) AS revenue",
    )


def event_uuid(hit_id: str = "hit_id") -> Column:
    """Generate a name-based (version 3) UUID from the hit ID.

    Unlike a random UUID, it is deterministic across task retries and job reruns, so downstream references to
    an event stay valid.
    """
    digest = f"md5(concat(X'{NAMESPACE_OID.hex}', encode(string({hit_id}), 'UTF-8')))"
    variant = f"translate(substr({digest}, 17, 1), '0123456789abcdef', '{'89ab' * 4}')"
    digest_with_variant = f"overlay({digest} PLACING {variant} FROM 17)"
    return F.expr(
        f"regexp_replace({digest_with_variant}, '(.{{8}})(.{{4}}).(.{{3}})(.{{4}})(.{{12}})', '$1-$2-3$3-$4-$5')"
    )
