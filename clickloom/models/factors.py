"""Alternating least squares (ALS) models for user recommendations and product embeddings."""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.affinity.in_session import product_transition_edges
from clickloom.affinity.lanes import UserBuckets
from clickloom.affinity.neighbours import (
    top_n_per_user,
    neighbour_candidates,
    popular_candidates,
    co_occurring_products,
)
from clickloom.functions.clock import midnight
from clickloom.functions.events import PRODUCT_STEPS, product_events
from clickloom.operators.ordered import with_row_number
from clickloom.operators.sieve import BloomFilter, distinct_rows
from clickloom.plans.running import run_concurrently
from clickloom.plans.scratch import materialize

# Implicit feedback weight of each event type.
INTEREST = {"product_view": 1, "add_to_cart": 2, "purchase": 4}

# ALS alpha: the extra weight of an entry with confidence 1 relative to an unobserved entry.
_CONFIDENCE_SCALE = 10.0
# Minimum number of matrix entries per ALS block. The block count is also capped at one per core.
_MIN_CELLS_PER_BLOCK = 20_000


def factorize(
    ratings: DataFrame,
    rank: int,
    iterations: int,
    penalty: float,
    seed: int,
    niches: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Factorize a materialized sparse matrix `(row, column, confidence)` into `(row, vector)` and `(column, vector)`.

    MLlib requires 32-bit ids, so rows and columns are indexed first and are limited to 2^31 - 1 each.

    Each iteration shuffles a row's vector to every block that contains one of its columns. `niches`, with schema
    `(column, niche)`, groups the columns that should be co-located in one block. It does not affect the result,
    because column vectors are computed from row vectors before their first use.
    """

    def build_index(axis: str) -> DataFrame:
        return materialize(
            with_row_number(ratings.select(axis).distinct(), [], [axis], f"{axis}_no")
        )

    def restore_ids(factors: DataFrame, index_df: DataFrame, axis: str) -> DataFrame:
        return materialize(
            factors.toDF(f"{axis}_no", "vector")
            .join(index_df, f"{axis}_no")
            .select(axis, "vector")
        )

    spark = ratings.sparkSession
    rows, columns, num_ratings = run_concurrently(
        spark, lambda: build_index("row"), lambda: build_index("column"), ratings.count
    )
    if num_ratings == 0:
        null_vector = "CAST(NULL AS ARRAY<FLOAT>) AS vector"
        return rows.selectExpr("row", null_vector), columns.selectExpr(
            "column", null_vector
        )
    num_blocks = min(
        spark.sparkContext.defaultParallelism, num_ratings // _MIN_CELLS_PER_BLOCK + 1
    )
    if niches is not None and num_blocks > 1:
        columns = _assign_ids_by_group(columns, niches, num_blocks)
    als = ALS(
        userCol="row_no",
        itemCol="column_no",
        ratingCol="confidence",
        implicitPrefs=True,
        alpha=_CONFIDENCE_SCALE,
        rank=rank,
        maxIter=iterations,
        regParam=penalty,
        seed=seed,
    ).setNumBlocks(num_blocks)
    model = als.fit(ratings.join(rows, "row").join(columns, "column"))
    row_vectors, column_vectors = run_concurrently(
        spark,
        lambda: restore_ids(model.userFactors, rows, "row"),
        lambda: restore_ids(model.itemFactors, columns, "column"),
    )
    return row_vectors, column_vectors


def _assign_ids_by_group(
    columns: DataFrame, niches: DataFrame, num_blocks: int
) -> DataFrame:
    """Assign ids that fill evenly sized blocks in `niche` order. MLlib partitions by `id % num_blocks`."""
    block_size = (columns.count() - 1) // num_blocks + 1
    column_groups = columns.join(niches, "column", "left").selectExpr(
        "column", "coalesce(niche, hash(column)) AS niche"
    )
    id_expr = f"(place - 1) % {block_size} * {num_blocks} + (place - 1) DIV {block_size} AS column_no"
    return materialize(
        with_row_number(column_groups, [], ["niche", "column"], "place").selectExpr(
            "column", id_expr
        )
    )


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"


def learn_recommendations(
    events: DataFrame,
    until: date,
    count: int = 10,
    rank: int = 32,
    iterations: int = 5,
    seed: int = 7,
    partners: DataFrame | None = None,
    lanes: UserBuckets | None = None,
) -> DataFrame:
    """Recommend `count` unseen products per user, training on the product events before `until`.

    To avoid a cross join of users and products, only a candidate set is scored: the neighbours of each user's
    products, padded with popular products. The score is the ALS preference plus the item-item similarity to the
    user's products. The latent factors capture broad preferences, while the neighbours capture niche interests
    that a few dozen factors cannot distinguish in a large catalog. Pass `partners` and `lanes` to reuse precomputed
    `co_occurring_products` and `UserBuckets` for the baskets before `until`.
    """
    train_events = (
        product_events(events)
        .filter("user_id IS NOT NULL")
        .filter(F.col("event_timestamp") < midnight(until))
    )
    weight_expr = f"CASE event_type {' '.join(f'WHEN {step!r} THEN {weight}' for step, weight in INTEREST.items())} END"
    feedback = materialize(
        distinct_rows(
            train_events.select("event_id", "user_id", "product_id", "event_type")
        )
        .groupBy("user_id", "product_id")
        .agg(F.expr(f"log1p(sum({weight_expr})) AS confidence"))
    )
    baskets = feedback.drop("confidence")
    ratings = feedback.toDF("row", "column", "confidence")
    partners = co_occurring_products(baskets) if partners is None else partners
    lanes = lanes or UserBuckets(baskets, partners)
    (user_factors, item_factors), candidates = run_concurrently(
        events.sparkSession,
        lambda: factorize(
            ratings,
            rank,
            iterations,
            penalty=1.0,
            seed=seed,
            niches=lanes.niches.toDF("column", "niche"),
        ),
        lambda: _generate_candidates(baskets, count, partners, lanes),
    )
    with_vectors = lanes.look_up(
        candidates,
        product_id=item_factors.toDF("product_id", "traits"),
        user_id=user_factors.toDF("user_id", "tastes"),
    )
    score_expr = f"closeness + {_dot('tastes', 'traits')} AS score"
    return top_n_per_user(
        with_vectors.selectExpr("user_id", "product_id", score_expr, "lane"), count
    ).drop("lane")


def _generate_candidates(
    baskets: DataFrame, count: int, partners: DataFrame, lanes: UserBuckets
) -> DataFrame:
    """Return at least `count` unseen products per user, where available, with `lane` and `closeness` columns."""
    join_keys = ["user_id", "product_id"]
    cosine_expr = "common_users / sqrt(double(audience) * partner_audience)"
    neighbours = neighbour_candidates(
        baskets, strength=cosine_expr, partners=partners, lanes=lanes
    )
    top_neighbours = materialize(top_n_per_user(neighbours, 2 * count))
    covered_users = top_neighbours.filter(f"rec_rank = {count}")
    fallback_users = materialize(lanes.users.join(covered_users, "user_id", "anti"))
    existing_candidates, _ = BloomFilter(fallback_users.select("user_id")).split(
        top_neighbours
    )
    new_candidates = popular_candidates(baskets, count, fallback_users).join(
        existing_candidates, join_keys, "anti"
    )
    popular = materialize(
        new_candidates.join(fallback_users, "user_id").select(*join_keys, "lane")
    )
    return top_neighbours.selectExpr(*join_keys, "lane", "score AS closeness").union(
        popular.selectExpr(*join_keys, "lane", "0D")
    )


def embed_products(
    events: DataFrame, dimensions: int = 32, iterations: int = 6, seed: int = 7
) -> DataFrame:
    """Compute an L2-normalized embedding for each product browsed directly before or after another.

    The dot product of two embeddings is their cosine similarity. The co-occurrence matrix of consecutive products
    in a session is factorized and each product's row and column vectors are summed, so products browsed together
    or in similar contexts get similar embeddings. Unlike MLlib's Word2Vec, this needs neither whole sessions as
    rows nor all vectors on one machine. `context_events` gives the number of observations behind each embedding.
    """
    co_occurrences = materialize(
        product_transition_edges(events, PRODUCT_STEPS)
        .selectExpr(
            "stack(2, source, target, target, source) AS (row, column)", "weight"
        )
        .groupBy("row", "column")
        .agg(
            F.expr("sum(weight) AS weight"), F.expr("log1p(sum(weight)) AS confidence")
        )
    )
    row_vectors, column_vectors = factorize(
        co_occurrences.drop("weight"), dimensions, iterations, penalty=2.0, seed=seed
    )
    normalize_expr = (
        "transform(vector, x -> float(coalesce(try_divide(x, length), 0))) AS embedding"
    )
    return (
        co_occurrences.groupBy(F.expr("row AS product_id"))
        .agg(F.expr("sum(weight) AS context_events"))
        .join(row_vectors.toDF("product_id", "as_row"), "product_id")
        .join(column_vectors.toDF("product_id", "as_column"), "product_id")
        .withColumn("vector", F.expr("zip_with(as_row, as_column, (a, b) -> a + b)"))
        .withColumn("length", F.expr(f"sqrt({_dot('vector', 'vector')})"))
        .selectExpr("product_id", "context_events", normalize_expr)
    )
