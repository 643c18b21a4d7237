"""Generate a synthetic product catalog and traffic at any scale, for demos and load tests.

Every random value is derived from a hash of the seed and the row id, so the data is independent of
partitioning and task retries are deterministic.

    python -m examples.demo_shop FOLDER [SCALE]
"""

import sys
from collections.abc import Mapping
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from clickloom.ingest.jobs import write_shop_tables
from clickloom.plans.running import JobResult
from clickloom.plans.settings import open_session
from clickloom.sources.shop import EVENTS, PRODUCTS

# Catalog categories, and the percentage of traffic for each device, source and event type.
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Home & Garden",
    "Sports & Outdoors",
    "Books",
    "Beauty",
    "Toys & Games",
    "Food & Grocery",
    "Automotive",
    "Health",
)
DEVICE_WEIGHTS = {"desktop": 50, "mobile": 30, "tablet": 20}
SOURCE_WEIGHTS = {
    "direct": 20,
    "email": 20,
    "paid_search": 30,
    "organic": 20,
    "social": 10,
}
EVENT_TYPE_WEIGHTS = {
    "page_view": 40,
    "product_view": 30,
    "add_to_cart": 20,
    "purchase": 10,
}

# Each user has a preferred group of consecutive product ids, from which this percentage of their hits is sampled.
PRODUCT_GROUP_SIZE = 20
PREFERRED_GROUP_PCT = 95


def _random_int_sql(seed: int, salt: str, key_cols: str, upper_bound: int) -> str:
    return f"pmod(xxhash64({seed}L, '{salt}', {key_cols}), {upper_bound})"


def _weighted_choice_sql(
    seed: int, salt: str, key_cols: str, weights: Mapping[str, int]
) -> str:
    random_int = _random_int_sql(seed, salt, key_cols, sum(weights.values()))
    branches = (
        f"WHEN {random_int} < {threshold} THEN {label!r}"
        for label, threshold in zip(weights, accumulate(weights.values()))
    )
    return f"CASE {' '.join(branches)} END"


def generate_products(
    spark: SparkSession, num_products: int = 200, seed: int = 42
) -> DataFrame:
    """Generate products with ids starting at 1, round-robin categories and prices from 5.00 to 199.99."""
    return spark.range(1, num_products + 1).selectExpr(
        "id AS product_id",
        "concat('Product ', id) AS product_name",
        f"array{CATEGORIES}[int((id - 1) % {len(CATEGORIES)})] AS category",
        f"CAST((500 + {_random_int_sql(seed, 'price', 'id', 19_500)}) * 0.01 AS DECIMAL(8, 2)) AS price",
    )


def generate_bursts(
    spark: SparkSession,
    until: datetime,
    bursts: int = 6000,
    num_users: int = 1000,
    days: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Generate bursts of 5 to 12 hits in the `days` before `until`, each with a user, start time, device and source."""
    offset_seconds = _random_int_sql(seed, "start", "id", days * 86_400)
    return spark.range(bursts).selectExpr(
        "id AS burst_id",
        f"1 + {_random_int_sql(seed, 'user', 'id', num_users)} AS user_id",
        f"TIMESTAMP_NTZ '{until.isoformat()}' - INTERVAL 1 SECOND * {offset_seconds} AS started_at",
        f"5 + {_random_int_sql(seed, 'hits', 'id', 8)} AS hits",
        f"{_weighted_choice_sql(seed, 'device', 'id', DEVICE_WEIGHTS)} AS device",
        f"{_weighted_choice_sql(seed, 'source', 'id', SOURCE_WEIGHTS)} AS traffic_source",
        f"CAST((100 + {_random_int_sql(seed, 'factor', 'id', 200)}) * 0.01 AS DECIMAL(3, 2)) AS price_factor",
    )


def generate_hits(
    bursts: DataFrame, num_products: int = 200, seed: int = 42
) -> DataFrame:
    """Explode `bursts` into tracker hits about a minute apart, mostly within the user's preferred product group."""
    group_size = min(PRODUCT_GROUP_SIZE, num_products)
    hit_key = "burst_id, nth"
    preferred_group = _random_int_sql(
        seed, "shelf", "user_id", num_products // group_size
    )
    preferred_product = f"{preferred_group} * {group_size} + {_random_int_sql(seed, 'near', hit_key, group_size)}"
    random_product = _random_int_sql(seed, "far", hit_key, num_products)
    return bursts.selectExpr("*", "explode(sequence(0L, hits - 1)) AS nth").selectExpr(
        "burst_id * 100 + nth AS hit_id",
        "user_id",
        f"started_at + INTERVAL 1 SECOND * (nth * (10 + {_random_int_sql(seed, 'pace', hit_key, 110)})) AS event_timestamp",
        f"{_weighted_choice_sql(seed, 'type', hit_key, EVENT_TYPE_WEIGHTS)} AS event_type",
        f"1 + IF({_random_int_sql(seed, 'loyal', hit_key, 100)} < {PREFERRED_GROUP_PCT}, {preferred_product}, {random_product}) AS product_id_raw",
        "device",
        "traffic_source",
        "price_factor",
    )


def build_demo_shop(
    spark: SparkSession,
    data_dir: str,
    scale: float = 1.0,
    until: datetime | None = None,
    seed: int = 42,
) -> JobResult:
    """Overwrite the product and event tables in `data_dir` with 30 days of synthetic data.

    Scale 1 has 200 products, 1,000 users and about 51,000 events, ending at `until` (default: now).
    """
    num_products, num_users, num_bursts = (
        max(1, int(scale * base)) for base in (200, 1000, 6000)
    )
    hits = generate_hits(
        generate_bursts(
            spark, until or datetime.now(), num_bursts, num_users, seed=seed
        ),
        num_products,
        seed,
    )
    return write_shop_tables(
        hits,
        generate_products(spark, num_products, seed),
        EVENTS.path(data_dir),
        PRODUCTS.path(data_dir),
    )


if __name__ == "__main__":
    print(
        build_demo_shop(
            open_session("demo shop"), sys.argv[1], *map(float, sys.argv[2:3])
        ).report
    )
