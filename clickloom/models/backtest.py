"""Backtest recommenders against held-out user interactions."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.affinity.lanes import UserBuckets
from clickloom.affinity.neighbours import (
    top_n_per_user,
    neighbour_candidates,
    popular_candidates,
    co_occurring_products,
    user_baskets,
)
from clickloom.functions.clock import midnight
from clickloom.models.factors import learn_recommendations
from clickloom.plans.running import run_concurrently


def backtest_recommenders(
    events: DataFrame, holdout_start: date, top_n: int = 10
) -> DataFrame:
    """Return one row of metrics for each of the `popular`, `neighbours` and `learned` recommenders.

    Each is trained on events before `holdout_start`. A hit is a recommended product that the user interacted with
    on or after that date. `products` measures catalog coverage as the number of distinct products recommended.
    """
    is_holdout = F.col("event_timestamp") >= midnight(holdout_start)
    train_baskets_df = user_baskets(events.filter(~is_holdout))
    co_occurrences = co_occurring_products(train_baskets_df)
    user_buckets = UserBuckets(train_baskets_df, co_occurrences)
    recommenders = {
        "popular": lambda: top_n_per_user(
            popular_candidates(train_baskets_df, top_n), top_n
        ),
        "neighbours": lambda: top_n_per_user(
            neighbour_candidates(
                train_baskets_df, partners=co_occurrences, lanes=user_buckets
            ),
            top_n,
        ),
        "learned": lambda: learn_recommendations(
            events, holdout_start, top_n, partners=co_occurrences, lanes=user_buckets
        ),
    }
    holdout_baskets_df = user_baskets(events.filter(is_holdout)).withColumn(
        "hit", F.lit(True)
    )
    metric_dfs = (
        recommendations_df.join(
            holdout_baskets_df, ["user_id", "product_id"], "left"
        ).selectExpr(
            f"'{name}' AS recommender",
            "count_if(rec_rank = 1) AS users",
            "count(DISTINCT product_id) AS products",
            "count(*) AS recommendations",
            "count(hit) AS hits",
            "try_divide(count(hit), count(*)) AS hit_rate",
        )
        for name, recommendations_df in zip(
            recommenders, run_concurrently(events.sparkSession, *recommenders.values())
        )
    )
    return reduce(DataFrame.union, metric_dfs)
