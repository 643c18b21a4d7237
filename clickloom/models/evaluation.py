"""Evaluate the purchase amount model: test metrics, cross-validation, per-segment models and drift.

Squared errors are derived from the same moments used for fitting, so each analysis aggregates the purchases only once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import midnight, week_start
from clickloom.functions.events import SEGMENT
from clickloom.models import ridge
from clickloom.models.ridge import DEFAULT_ALPHA, RidgeModel
from clickloom.operators.joins import null_safe_join
from clickloom.plans.scratch import materialize

# Sentinel fold with no held-out rows. Its moments are used to fit the final model.
_NO_FOLD = -1


def dated_training_rows(events: DataFrame) -> DataFrame:
    """Return training rows with a non-null timestamp, for use in time-based splits."""
    return ridge.training_rows(events).filter("event_timestamp IS NOT NULL")


def evaluate_model(model: RidgeModel, test_df: DataFrame) -> DataFrame:
    """Evaluate on purchases and return one row: `test_rows`, `rmse`, `mae` and `r2` (null for constant revenue)."""
    residual_sql = "(revenue - predicted_revenue)"
    return model.predict(test_df).selectExpr(
        "count(*) AS test_rows",
        f"sqrt(avg(pow({residual_sql}, 2))) AS rmse",
        f"avg(abs({residual_sql})) AS mae",
        f"IF(min(revenue) < max(revenue), 1 - avg(pow({residual_sql}, 2)) / var_pop(revenue), NULL) AS r2",
    )


def _rmse() -> Column:
    return F.sqrt(F.sum(ridge.squared_error()) / F.sum("n"))


def _solve_models(
    stats_df: DataFrame, model_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the coefficients of each model, and `stats_df` with those coefficients and the category weights added."""
    coefficients_df = materialize(ridge.solve_coefficients(stats_df, model_key))
    return coefficients_df, ridge.with_weights(
        null_safe_join(stats_df, coefficients_df, model_key)
    )


def search_alpha(
    train_df: DataFrame, exponents: Sequence[int] = range(-1, 5), folds: int = 5
) -> tuple[DataFrame, RidgeModel | None]:
    """Return the cross-validated RMSE for each alpha (10^exponent) and the best model refit on all of `train_df`.

    Days are assigned to folds round-robin. If fewer than two folds contain data, return an empty DataFrame and None.
    """
    assigned_fold = F.expr(
        f"pmod(unix_date(CAST(event_timestamp AS DATE)), {folds}) AS own_fold"
    )
    fold_moments_df = (
        train_df.groupBy(assigned_fold, "category")
        .agg(*ridge.moment_aggregates(train_df))
        .withColumn("fold", F.expr(f"explode(sequence({_NO_FOLD}, {folds - 1}))"))
    )
    splits_df = fold_moments_df.withColumn("held_out", F.expr("fold = own_fold"))
    stats_df = materialize(
        ridge.merge_moments(splits_df, ["fold", "held_out", "category"])
        .withColumn("alpha_exponent", F.explode(F.lit(list(exponents))))
        .withColumn("alpha", F.expr("pow(10, alpha_exponent)"))
    )
    model_key = ["fold", "alpha_exponent"]
    coefficients_df, fitted_df = _solve_models(
        stats_df.filter(f"NOT held_out AND fold != {_NO_FOLD}"), model_key
    )
    weights_df = fitted_df.select(*model_key, "category", "weight")
    validation_df = null_safe_join(
        stats_df.filter("held_out").join(coefficients_df, model_key),
        weights_df,
        [*model_key, "category"],
        "left",
    )
    scores_df = materialize(
        validation_df.groupBy("alpha_exponent", "alpha").agg(
            F.expr("sum(n) AS scored_rows"), _rmse().alias("cv_rmse")
        )
    )
    best_row = scores_df.orderBy("cv_rmse", "alpha_exponent").first()
    if best_row is None:
        return scores_df.withColumn("is_best", F.lit(False)), None
    is_best = F.col("alpha_exponent") == best_row.alpha_exponent
    best_model, _ = ridge.fit_from_moments(
        stats_df.filter(is_best).filter(f"fold = {_NO_FOLD}")
    )
    return scores_df.withColumn("is_best", is_best), best_model


def fit_segments(
    train_df: DataFrame, min_rows: int = 10, alpha: float = DEFAULT_ALPHA
) -> tuple[DataFrame, DataFrame]:
    """Fit a model for each source and device segment with at least `min_rows` rows.

    Return a comparison with the global model, and the coefficients of each segment model.
    """
    stats_df = materialize(
        train_df.groupingSets(
            [[*SEGMENT, "category"], ["category"]], *SEGMENT, "category"
        ).agg(
            F.expr("grouping_id() > 0 AS pooled"),
            *ridge.moment_aggregates(train_df),
            ridge.alpha_column(alpha),
        )
    )
    coefficients_df, fitted_df = _solve_models(stats_df, ["pooled", *SEGMENT])
    coefficient_cols = ("level", "slope", "weight")
    global_fit_df = fitted_df.filter("pooled").select("category", *coefficient_cols)
    segment_fit_df = fitted_df.filter("NOT pooled").withColumn(
        "own_error", ridge.squared_error()
    )
    comparison_df = materialize(
        null_safe_join(
            segment_fit_df.drop(*coefficient_cols), global_fit_df, ["category"]
        )
        .groupBy(*SEGMENT)
        .agg(
            F.expr("sum(n) AS training_rows"),
            F.expr("count(*) AS category_levels"),
            F.expr("max(intercept) AS intercept"),
            F.expr("sqrt(sum(own_error) / sum(n)) AS segment_rmse"),
            _rmse().alias("global_rmse"),
        )
        .filter(f"training_rows >= {min_rows}")
    )
    linear_terms_df = coefficients_df.filter("NOT pooled").selectExpr(
        *SEGMENT,
        "stack(2, 'intercept', intercept, 'product_id', slope) AS (term, weight)",
    )
    terms_df = segment_fit_df.selectExpr(
        *SEGMENT, "'category' AS term", "category", "weight"
    ).unionByName(linear_terms_df, allowMissingColumns=True)
    return comparison_df, null_safe_join(terms_df, comparison_df, SEGMENT, "semi")


def monitor_drift(
    purchases: DataFrame, training_cutoff: date, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Return weekly error and category distribution drift for a model trained on rows before `training_cutoff`.

    `category_shift` is the total variation distance: the fraction of a week's rows that would have to change
    category to match the training distribution.
    """
    scoring_week = F.when(
        F.col("event_timestamp") >= midnight(training_cutoff),
        week_start("event_timestamp"),
    )
    stats_df = materialize(
        purchases.groupBy(scoring_week.alias("week_start"), "category").agg(
            *ridge.moment_aggregates(purchases), ridge.alpha_column(alpha)
        )
    )
    train_stats_df = stats_df.filter("week_start IS NULL")
    weekly_stats_df = stats_df.filter("week_start IS NOT NULL")
    coefficients_df, fitted_df = _solve_models(train_stats_df, ["alpha"])
    train_share = F.col("n") / train_stats_df.selectExpr("sum(n)").scalar()
    train_categories_df = fitted_df.select(
        "category", "weight", train_share.alias("trained_share")
    )
    with_totals_df = weekly_stats_df.join(
        weekly_stats_df.groupBy("week_start").agg(F.expr("sum(n) AS scored_rows")),
        "week_start",
    )
    return (
        null_safe_join(
            with_totals_df.join(coefficients_df, "alpha"),
            train_categories_df,
            ["category"],
            "left",
        )
        .groupBy("week_start", "scored_rows")
        .agg(
            F.expr("sum(IF(weight IS NULL, n, 0)) AS unseen_rows"),
            F.expr("sum(n * mean_y) / scored_rows AS mean_actual"),
            F.expr(
                "sum(n * (level + slope * mean_x + coalesce(weight, 0))) / scored_rows AS mean_predicted"
            ),
            _rmse().alias("rmse"),
            F.expr(
                "sum(greatest(n / scored_rows - coalesce(trained_share, 0), 0)) AS category_shift"
            ),
        )
    )
