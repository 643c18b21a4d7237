"""The purchase amount model: revenue = intercept + category weight + slope * product id.

This is ridge regression on the one-hot encoded category (including null) and the unscaled product id, with an
unpenalized intercept. The indicators are mutually exclusive, so there is a closed-form solution in terms of six
moments per category. Training is therefore one aggregation with a map-side combine, with no iterations, feature
vectors or cardinality limit, and any number of models (per segment, fold or penalty) can be solved in the same plan.

For a category with n rows and means x and y, the weight is n / (n + alpha) * (y - intercept - slope * x).
Substituting this into the loss leaves a two-parameter problem in which each category mean is weighted by
alpha * n / (n + alpha), stored in the `pull` column.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import null_safe_join
from clickloom.operators.ordered import with_row_number
from clickloom.plans.scratch import materialize

DEFAULT_ALPHA = 1.0

_VALID_ROW_FILTER = "product_id IS NOT NULL AND revenue IS NOT NULL"


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""

    def __init__(self) -> None:
        super().__init__(
            "Cannot fit the purchase amount model: no purchase has both a product and revenue"
        )


@dataclass(frozen=True)
class RidgeModel:
    """A fitted ridge regression model. `weights` has one `(category, weight)` row per training category.

    The linear term is stored as its value (`level`) at the product id `origin`, because an intercept would lose
    precision when ids are far from zero.
    """

    origin: float
    level: float
    slope: float
    weights: DataFrame

    @property
    def intercept(self) -> float:
        """The value of the linear term at product id 0."""
        return self.level - self.slope * self.origin

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `known_category` and `predicted_revenue`. Unseen categories get weight 0. `df` may be streaming."""
        joined = null_safe_join(
            df,
            self.weights.withColumnRenamed("weight", "_weight"),
            ["category"],
            "left",
        )
        linear_expr = (
            f"{self.level!r}D + {self.slope!r}D * {_offset_from_origin(self.origin)}"
        )
        return joined.selectExpr(
            *df.columns,
            "_weight IS NOT NULL AS known_category",
            f"{linear_expr} + coalesce(_weight, 0) AS predicted_revenue",
        )

    def terms(self) -> DataFrame:
        """Return all coefficients as `(term, category, weight)` rows."""
        return self._with_categories(intercept=self.intercept, product_id=self.slope)

    def stored_terms(self) -> DataFrame:
        """Like `terms`, but with the origin and level in place of the intercept."""
        return self._with_categories(
            origin=self.origin, level=self.level, product_id=self.slope
        )

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "RidgeModel":
        """Build a model from the output of `terms` or `stored_terms`."""
        coefficients = dict(
            terms.filter("term != 'category'").select("term", "weight").take(3)
        )
        origin, level = (
            (coefficients["origin"], coefficients["level"])
            if "origin" in coefficients
            else (0.0, coefficients["intercept"])
        )
        return cls(
            origin,
            level,
            coefficients["product_id"],
            terms.filter("term = 'category'").drop("term"),
        )

    def _with_categories(self, **coefficients: float) -> DataFrame:
        values = ", ".join(
            f"'{term}', {weight!r}D" for term, weight in coefficients.items()
        )
        one_row = self.weights.sparkSession.range(1, numPartitions=1)
        linear_terms = one_row.selectExpr(
            f"stack({len(coefficients)}, {values}) AS (term, weight)"
        )
        category_terms = self.weights.selectExpr(
            "'category' AS term", "category", "weight"
        )
        return category_terms.unionByName(linear_terms, allowMissingColumns=True)


def _offset_from_origin(origin: float) -> str:
    """Return SQL for the product id's offset from `origin`, which is exact unless the subtraction overflows."""
    return f"coalesce(double(try_subtract(product_id, {int(origin)}L)), product_id - {origin!r}D)"


def training_rows(events: DataFrame) -> DataFrame:
    """Return the purchases with a non-null product id and revenue."""
    return events.filter(f"event_type = 'purchase' AND {_VALID_ROW_FILTER}")


def encode_features(train_df: DataFrame) -> DataFrame:
    """Return the one-hot category index, numeric feature and label for each distinct event.

    Categories are indexed in code point order, with null last.
    """
    purchases = materialize(
        train_df.groupBy("event_id", "category", "product_id", "revenue").count()
    )
    levels = with_row_number(
        purchases.select("category").distinct(),
        [],
        [F.asc_nulls_last("category")],
        "level",
    )
    return null_safe_join(purchases, levels, ["category"]).select(
        "event_id",
        F.expr("count AS copies"),
        "category",
        F.expr("int(level - 1) AS category_index"),
        levels.selectExpr("int(count(*) + 1)").scalar().alias("feature_count"),
        F.expr("double(product_id) AS product_feature"),
        F.expr("double(revenue) AS label"),
    )


def moment_aggregates(train_df: DataFrame) -> list[Column]:
    """Return aggregate expressions for per-group moments, the sufficient statistics for fitting and squared error.

    Product ids are offset by `origin`, the id nearest to zero, to preserve precision even when all ids are in the
    trillions. Finding the origin triggers a scan of that one column.
    """
    nearest_zero = train_df.selectExpr(
        "coalesce(min_by(product_id, abs(double(product_id))), 0)"
    ).first()[0]
    origin = min(float(nearest_zero), math.nextafter(2.0**63, 0))
    x = _offset_from_origin(origin)
    y = "double(revenue)"
    return [
        F.expr(f"{origin!r}D AS origin"),
        F.expr("count(*) AS n"),
        F.expr(f"avg({x}) AS mean_x"),
        F.expr("double(sum(revenue)) / count(*) AS mean_y"),
        F.expr(f"var_pop({x}) * count(*) AS sxx"),
        F.expr(f"covar_pop({x}, {y}) * count(*) AS sxy"),
        F.expr(f"var_pop({y}) * count(*) AS syy"),
    ]


def merge_moments(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine rows of `moment_aggregates` output into pooled moments, grouped by `keys`."""
    window = Window.partitionBy(*keys)
    means = {
        f"pooled_{axis}": F.expr(f"sum(n * mean_{axis})").over(window)
        / F.sum("n").over(window)
        for axis in "xy"
    }
    sums_of_squares = (
        F.expr(
            f"sum(s{a}{b} + n * (mean_{a} - pooled_{a}) * (mean_{b} - pooled_{b})) AS s{a}{b}"
        )
        for a, b in ("xx", "xy", "yy")
    )
    totals = (
        "max(origin) AS origin",
        "sum(n) AS n",
        "max(pooled_x) AS mean_x",
        "max(pooled_y) AS mean_y",
    )
    return (
        stats.withColumns(means)
        .groupBy(*keys)
        .agg(*map(F.expr, totals), *sums_of_squares)
    )


def alpha_column(alpha: float) -> Column:
    """Validate `alpha` and return it as a literal column for use with `moment_aggregates`."""
    if not alpha > 0:
        raise ValueError(f"The penalty must be positive, got {alpha}")
    return F.lit(float(alpha)).alias("alpha")


def solve_coefficients(stats: DataFrame, model_key: Sequence[str]) -> DataFrame:
    """Solve for each model's `intercept`, `slope` and `level` at the origin from per-category moments and `alpha`."""
    weighted_stats = stats.withColumn("pull", F.expr("alpha * n / (n + alpha)"))
    weighted_means = weighted_stats.groupBy(*model_key).agg(
        F.expr("sum(pull * mean_x) / sum(pull) AS centre_x"),
        F.expr("sum(pull * mean_y) / sum(pull) AS centre_y"),
    )
    sxy_expr = "sum(sxy + pull * (mean_x - centre_x) * (mean_y - centre_y))"
    sxx_expr = "sum(sxx + pull * pow(mean_x - centre_x, 2))"
    return (
        null_safe_join(weighted_stats, weighted_means, model_key)
        .groupBy(*model_key, "origin", "centre_x", "centre_y")
        .agg(F.expr(f"{sxy_expr} / (max(alpha) + {sxx_expr}) AS slope"))
        .withColumn("level", F.expr("centre_y - slope * centre_x"))
        .selectExpr(
            *model_key,
            "slope",
            "level",
            "origin AS level_at",
            "level - slope * origin AS intercept",
        )
    )


def with_weights(stats: DataFrame) -> DataFrame:
    """Add the category `weight` to rows containing training moments, `alpha`, and the model's `level` and `slope`."""
    return stats.withColumn(
        "weight", F.expr("n / (n + alpha) * (mean_y - level - slope * mean_x)")
    )


def squared_error() -> Column:
    """Return a group's sum of squared errors, computed from its moments, `level`, `slope` and `weight`."""
    within_group_sse = "greatest(syy - 2 * slope * sxy + slope * slope * sxx, 0)"
    return F.expr(
        f"{within_group_sse} + n * pow(mean_y - level - slope * mean_x - coalesce(weight, 0), 2)"
    )


def fit_from_moments(stats: DataFrame) -> tuple[RidgeModel, DataFrame]:
    """Fit on materialized per-category moments with one `alpha`. Return the model and `stats` with its coefficients."""
    coefficients = solve_coefficients(stats, ["alpha"]).first()
    if coefficients is None:
        raise NoTrainingRowsError
    fitted = with_weights(
        stats.withColumns(
            {"level": F.lit(coefficients.level), "slope": F.lit(coefficients.slope)}
        )
    )
    return (
        RidgeModel(
            coefficients.level_at,
            coefficients.level,
            coefficients.slope,
            fitted.select("category", "weight"),
        ),
        fitted,
    )


def fit(train_df: DataFrame, alpha: float = DEFAULT_ALPHA) -> RidgeModel:
    """Fit the model on the output of `training_rows` in a single aggregation."""
    model, _ = fit_from_moments(
        materialize(
            train_df.groupBy("category").agg(
                *moment_aggregates(train_df), alpha_column(alpha)
            )
        )
    )
    return model


def fit_and_report(
    events: DataFrame, alpha: float = DEFAULT_ALPHA
) -> tuple[RidgeModel, DataFrame]:
    """Fit the model on all valid purchases and build a one-row training report from the same aggregation.

    The report has `training_rows`, `rejected_rows`, `category_levels` and `r2`, which is null for constant revenue.
    """
    purchases = events.filter("event_type = 'purchase'").withColumn(
        "usable", F.expr(_VALID_ROW_FILTER)
    )
    revenue_bounds = F.expr("min(revenue) AS least_y"), F.expr(
        "max(revenue) AS greatest_y"
    )
    stats = materialize(
        purchases.groupBy("usable", "category").agg(
            *moment_aggregates(purchases), *revenue_bounds, alpha_column(alpha)
        )
    )
    model, fitted = fit_from_moments(stats.filter("usable"))
    num_rejected = stats.selectExpr("sum(IF(usable, 0, n))").scalar()
    mean_revenue = fitted.selectExpr("sum(n * mean_y) / sum(n)").scalar()
    total_sum_of_squares = F.expr(
        "IF(min(least_y) < max(greatest_y), sum(syy + n * pow(mean_y - overall_y, 2)), NULL)"
    )
    report = fitted.withColumn("overall_y", mean_revenue).agg(
        F.expr("sum(n) AS training_rows"),
        F.expr("count(*) AS category_levels"),
        (1 - F.sum(squared_error()) / total_sum_of_squares).alias("r2"),
    )
    return model, report.select(
        "training_rows", num_rejected.alias("rejected_rows"), "category_levels", "r2"
    )
