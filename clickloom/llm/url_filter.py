"""Allow or block URLs using rules, falling back to logistic regression on hashed character n-grams.

Features, gradients and verdicts are all SQL expressions. Filtering is a single projection, with no shuffle and
no Python on the executors.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.plans.scratch import materialize, short_lived_scratch

_NGRAM_LENGTHS = (3, 4, 5)
_GRADIENT_TOLERANCE = 1e-3
_EXAMPLES_PER_TASK = 10_000


class Rule(NamedTuple):
    """An `allow` or `block` rule that matches a host and its subdomains, restricted to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and an intercept."""

    weights: tuple[float, ...]
    intercept: float

    def block_chance(self, features: Column) -> Column:
        """Return the probability that a URL with these hashed n-grams should be blocked."""
        # This takes one JVM call, whereas an array literal takes one per weight. The optimizer constant-folds it.
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )

        def compute_margin(inputs: Column) -> Column:
            weight_sum = F.aggregate(
                inputs.features,
                F.lit(0.0),
                lambda acc, bucket: acc + inputs.weights[bucket],
            )
            return weight_sum / F.sqrt(F.size(inputs.features)) + self.intercept

        # Bind features and weights to a lambda argument so they are evaluated once per row, not once per n-gram.
        bound_inputs = F.array(
            F.struct(features.alias("features"), weights.alias("weights"))
        )
        return 1 / (1 + F.exp(-F.transform(bound_inputs, compute_margin)[0]))


def fit_url_model(
    labelled_df: DataFrame,
    num_buckets: int = 1 << 13,
    penalty: float = 1e-3,
    max_passes: int = 40,
) -> UrlModel:
    """Fit L2-regularised logistic regression on `(url, blocked)` rows, with one aggregation per pass.

    Rows with a null in either column are dropped, and duplicates count as separate examples. With no training
    rows, the model predicts a probability of 0.5 for every URL. Other columns are ignored.
    """
    valid_df = labelled_df.select(
        "url", F.col("blocked").cast("boolean").cast("double")
    ).dropna()
    with short_lived_scratch(labelled_df.sparkSession):
        train_df = materialize(
            _with_host_and_path(valid_df).select(
                _hashed_ngram_features(num_buckets).alias("features"), "blocked"
            )
        )
        num_examples = max(train_df.count(), 1)
        train_df = train_df.coalesce(math.ceil(num_examples / _EXAMPLES_PER_TASK))

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            error = (
                _model_from_params(params).block_chance(F.col("features"))
                - F.col("blocked")
            ).alias("error")
            terms_df = train_df.select("features", error).selectExpr(
                "error",
                "size(features) AS size",
                f"explode(array_append(features, {num_buckets})) AS bucket",
            )
            bucket_sums_df = terms_df.groupBy("bucket").agg(
                F.expr(f"sum(error / IF(bucket = {num_buckets}, 1, sqrt(size)))")
            )
            gradient = penalty * params
            for bucket, total in bucket_sums_df.collect():
                gradient[bucket] += total / num_examples
            return gradient

        return _model_from_params(
            _minimize(compute_gradient, np.zeros(num_buckets + 1), max_passes)
        )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_chance` columns to a DataFrame with a `url` column.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path runs from
    there to the next `?` or `#`. The longest matching rule takes precedence and is recorded in `rule`; block rules
    win ties. If no rule matches, `rule` is null and the URL is blocked when the predicted probability exceeds
    `threshold`.

    A null or empty URL, or one without `://`, gets an empty host and path and is classified by the model. Long URLs
    are not truncated. Every row is classified independently and returned, so empty input produces an empty result.
    Other columns are preserved, unless an added column of the same name overwrites them.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict is allow or block, got {sorted(invalid_verdicts)}"
        )
    rules_by_precedence = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rules_array = F.array(
        *(F.struct(*map(F.lit, rule)) for rule in rules_by_precedence)
    )
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matching_rules = F.filter(
        rules_array.cast("array<struct<verdict: string, host: string, path: string>>"),
        lambda rule: host.endswith(F.concat(F.lit("."), rule.host))
        & path.startswith(rule.path),
    )
    scored_df = _with_host_and_path(pages).withColumns(
        {
            "rule": F.get(matching_rules, 0),
            "verdict": F.lit(None),
            "block_chance": model.block_chance(
                _hashed_ngram_features(len(model.weights))
            ),
        }
    )
    model_verdict = F.when(F.col("block_chance") > threshold, "block").otherwise(
        "allow"
    )
    return scored_df.withColumns(
        {
            "rule": F.concat("rule.host", "rule.path"),
            "verdict": F.coalesce("rule.verdict", model_verdict),
        }
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    def extract_url_part(group: int) -> Column:
        return F.regexp_extract(
            F.coalesce(F.col("url").cast("string"), F.lit("")),
            "://([^/?#]*)([^?#]*)",
            group,
        )

    host = F.translate(
        extract_url_part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return df.withColumns({"host": host, "path": extract_url_part(2)})


def _hashed_ngram_features(num_buckets: int) -> Column:
    """Return the hash buckets of the `host` and `path` n-grams, including start and end markers. Never empty."""
    # UTF-32 gives constant-time character indexing, so even very long URLs are processed in linear time.
    ngrams_sql = ", ".join(
        f"transform(sequence(0, greatest(length(part.chars) div 4 - {length}, 0)), "
        f"at -> pmod(hash(part.name, substring(part.chars, 4 * at + 1, {4 * length})), {num_buckets}))"
        for length in _NGRAM_LENGTHS
    )
    parts_sql = ", ".join(
        f"struct('{name}' AS name, encode(concat('^', lower({name}), '$'), 'UTF-32') AS chars)"
        for name in ("host", "path")
    )
    return F.expr(
        f"flatten(transform(array({parts_sql}), part -> concat({ngrams_sql})))"
    )


def _model_from_params(params: np.ndarray) -> UrlModel:
    return UrlModel(tuple(params[:-1].round(6).tolist()), round(float(params[-1]), 6))


def _minimize(
    compute_gradient: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Minimize a strongly convex function with L-BFGS, halving the step size after a large overshoot."""
    gradient = compute_gradient(params)
    history = deque(maxlen=10)
    step_size = 1.0
    for _ in range(max_passes - 1):
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_gradient = compute_gradient(params + step)
        if new_gradient @ step > -0.9 * (gradient @ step):
            step_size /= 2
        else:
            history.append((step, new_gradient - gradient))
            params = params + step
            gradient = new_gradient
            step_size = 1.0
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    result, alphas = vector.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result
