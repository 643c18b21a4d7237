"""Test the purchase amount model and its analyses against an exact solution, and test the model store."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from functools import partial
from statistics import fmean

import numpy as np
import pytest

from clickloom.models import jobs, queries, ridge
from clickloom.models.evaluation import evaluate_model
from clickloom.models.queries import FROZEN_ON, HELD_OUT_FROM
from clickloom.models.store import (
    DEFAULT_MODEL_NAME,
    ModelStore,
    UnknownModelError,
    VersionExistsError,
)
from clickloom.plans.running import run_concurrently
from clickloom.plans.scratch import materialize
from clickloom.sources import files
from clickloom.sources.shop import EVENTS, PRODUCTS
from tests.comparing import assert_rows, sql_rows
from tests.exact_ridge import ExactRidge, purchases
from tests.made_up import event, events_frame, read_rows, write_shop
from tests.stopping import Stopped


def get_model_terms(model):
    weights = [
        ("category", category, float(weight))
        for category, weight in model.weights.items()
    ]
    return [
        ("intercept", None, float(model.intercept)),
        ("product_id", None, float(model.slope)),
        *weights,
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def split_by_date(rows, cutoff_date):
    splits = group_rows(rows, lambda row: row.event_timestamp.date() >= cutoff_date)
    return splits[False], splits[True]


def test_coefficients_and_predictions_match_exact_solution(spark, on_every_shop):
    def check(data_dir):
        rows = purchases(data_dir)
        model = ExactRidge(rows)
        assert_rows(queries.coefficients(spark, data_dir), get_model_terms(model))
        expected = [
            (*row[:4], model.predict(row.product_id, row.category)) for row in set(rows)
        ]
        assert_rows(queries.predictions(spark, data_dir), expected)
        assert_rows(queries.reloaded_predictions(spark, data_dir), expected)
        catalog = [
            (product_id, category)
            for product_id, _, category, _ in read_rows(PRODUCTS.path(data_dir))
        ]
        scores = [
            (*product, product[1] in model.weights, model.predict(*product))
            for product in catalog
        ]
        assert_rows(queries.catalog_scores(spark, data_dir), scores)

    on_every_shop(check, empty=False)


def test_large_product_ids_in_narrow_range_do_not_lose_precision(spark, tmp_path):
    rows = [
        event(
            str(n),
            1,
            None,
            "purchase",
            5 * 10**12 + n % 17,
            "ab"[n % 2],
            revenue=str(n % 23),
        )
        for n in range(99)
    ]
    data_dir = write_shop(tmp_path, raw_events=rows)
    assert_rows(
        queries.coefficients(spark, data_dir),
        get_model_terms(ExactRidge(purchases(data_dir))),
    )


@pytest.mark.parametrize("shift", [3 * 10**6, 5 * 10**12])
def test_analyses_are_invariant_to_product_id_shift(spark, small_shop, tmp_path, shift):
    rows = [
        (*row[:4], row[4] + shift, *row[5:])
        for row in read_rows(EVENTS.path(small_shop))
        if row[4] is not None
    ]
    shifted_dir = write_shop(tmp_path, raw_events=rows[::-1])

    def check(query):
        actual, expected = (
            query(spark, path).drop("intercept", "product_id")
            for path in (shifted_dir, small_shop)
        )
        assert_rows(actual, expected, tolerance=1e-8)

    analyses = (
        queries.drift,
        queries.version_comparison,
        queries.alpha_search,
        queries.segment_models,
    )
    run_concurrently(
        spark,
        *(
            partial(check, q)
            for q in (*analyses, queries.training_fit, queries.predictions)
        ),
    )


def test_r2_is_null_for_constant_test_revenue_across_partitions(spark, small_shop):
    model = ridge.fit(ridge.training_rows(EVENTS.read(spark, small_shop)))
    test_df = spark.range(0, 300, 1, 4).selectExpr(
        "id AS product_id", "'Tea' AS category", "19.99 AS revenue"
    )
    assert evaluate_model(model, materialize(test_df)).first().r2 is None


def test_training_report(spark, on_every_shop):
    def check(data_dir):
        rows = purchases(data_dir)
        model = ExactRidge(rows)
        [(num_purchases,)] = sql_rows(
            data_dir, "SELECT count(*) FROM raw_events WHERE event_type = 'purchase'"
        )
        expected = (
            DEFAULT_MODEL_NAME,
            "v1",
            len(rows),
            num_purchases - len(rows),
            len(model.weights),
            model.r2(rows),
        )
        assert_rows(queries.training_report(spark, data_dir), [expected])
        assert_rows(
            queries.training_fit(spark, data_dir), [(len(rows), model.r2(rows))]
        )

    on_every_shop(check, empty=False)


def test_r2_is_null_for_constant_training_revenue(spark):
    rows = [
        event(str(n), 1, None, "purchase", n, "abc"[n % 3], revenue="19.99")
        for n in range(11)
    ]
    model, report_df = ridge.fit_and_report(events_frame(spark, rows))
    assert report_df.first().r2 is None
    assert (model.intercept, model.slope) == pytest.approx((19.99, 0))


def test_empty_training_set_raises_and_writes_nothing(spark, empty_shop, tmp_path):
    with pytest.raises(ridge.NoTrainingRowsError, match="no purchase"):
        jobs.train(spark, EVENTS.path(empty_shop), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_model_versions_are_saved_atomically_and_never_overwritten(
    spark, small_shop, tmp_path, monkeypatch
):
    def simulate_failure(*args):
        raise Stopped

    store = ModelStore(spark, str(tmp_path))
    train_args = (spark, EVENTS.path(small_shop), str(tmp_path), "amounts")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "touch", simulate_failure)
        jobs.train(*train_args)
    with pytest.raises(UnknownModelError, match="amounts with version v1"):
        store.load("amounts", "v1")
    jobs.train(*train_args)
    with pytest.raises(VersionExistsError):
        jobs.train(*train_args)
    jobs.train(*train_args, version="v2", alpha=50.0)
    for version, alpha in [("v1", 1), ("v2", 50)]:
        assert_rows(
            store.load("amounts", version).terms(),
            get_model_terms(ExactRidge(purchases(small_shop), alpha)),
        )
    assert store.sample("amounts", "v1").count() == 5
    with pytest.raises(ValueError, match="letters"):
        store.has("..", "v1")


def test_version_comparison(spark, on_every_shop):
    def check(data_dir):
        rows = purchases(data_dir, dated=True)
        expected = []
        _, test_rows = split_by_date(rows, HELD_OUT_FROM)
        for version, cutoff_date in [("v1", FROZEN_ON), ("v2", HELD_OUT_FROM)]:
            if train_rows := split_by_date(rows, cutoff_date)[0]:
                model = ExactRidge(train_rows)
                metrics = (
                    model.rmse(test_rows),
                    fmean(abs(model.errors(test_rows))),
                    model.r2(test_rows),
                )
                expected.append((version, len(train_rows), len(test_rows), *metrics))
        assert_rows(queries.version_comparison(spark, data_dir), expected)

    on_every_shop(check)


def test_alpha_search_refits_and_saves_best_model(
    spark, on_every_shop, tmp_path_factory
):
    def check(data_dir):
        rows = purchases(data_dir, dated=True)
        store_dir = str(tmp_path_factory.mktemp("models"))
        folds = group_rows(
            rows, lambda row: (row.event_timestamp.date() - date(1970, 1, 1)).days % 5
        )
        rmse = {}
        for exponent in range(-1, 5) if rows else []:
            train_sets = (
                [row for other in folds if other != fold for row in folds[other]]
                for fold in folds
            )
            errors = [
                ExactRidge(train, Fraction(10) ** exponent).errors(folds[f])
                for f, train in zip(folds, train_sets)
            ]
            rmse[exponent] = math.sqrt(np.mean(np.concatenate(errors) ** 2))
        best_exponent = min(rmse, key=rmse.get, default=None)
        actual_df = jobs.tune(spark, EVENTS.path(data_dir), store_dir, "tuned").table
        assert_rows(
            actual_df,
            [
                (e, 10.0**e, len(rows), error, e == best_exponent)
                for e, error in rmse.items()
            ],
        )
        if rows:
            best_model = ModelStore(spark, store_dir).load(DEFAULT_MODEL_NAME, "tuned")
            assert_rows(
                best_model.terms(),
                get_model_terms(ExactRidge(rows, Fraction(10) ** best_exponent)),
            )

    on_every_shop(check)


def test_analyses_with_single_day_of_training_data(spark, tmp_path):
    rows = [
        event(str(n), 1, "2025-03-12T10:00:00", "purchase", n, revenue=str(n))
        for n in range(3)
    ]
    data_dir = write_shop(tmp_path, raw_events=rows)
    assert queries.alpha_search(spark, data_dir).isEmpty()
    assert queries.drift(spark, data_dir).isEmpty()
    assert queries.segment_models(spark, data_dir).isEmpty()
    assert_rows(
        queries.version_comparison(spark, data_dir), [("v2", 3, 0, None, None, None)]
    )


def test_segment_models_and_saved_coefficients_match_exact_solution(
    spark, on_every_shop, tmp_path_factory
):
    def check(data_dir):
        rows = purchases(data_dir)
        output_dir = str(tmp_path_factory.mktemp("weights"))
        global_model = ExactRidge(rows) if rows else None
        expected, terms = [], []
        for segment, group in group_rows(
            rows, lambda row: (row.traffic_source, row.device)
        ).items():
            if len(group) >= 10:
                model = ExactRidge(group)
                expected.append(
                    (
                        *segment,
                        len(group),
                        len(model.weights),
                        float(model.intercept),
                        model.rmse(group),
                        global_model.rmse(group),
                    )
                )
                terms += [(*segment, *term) for term in get_model_terms(model)]
        assert_rows(
            jobs.train_segments(spark, EVENTS.path(data_dir), output_dir).table,
            expected,
        )
        assert_rows(spark.read.parquet(output_dir), terms, tolerance=1e-7)

    on_every_shop(check)


def test_drift(spark, on_every_shop):
    def get_category_shares(rows):
        return Counter(
            {
                category: n / len(rows)
                for category, n in Counter(row.category for row in rows).items()
            }
        )

    def check(data_dir):
        train_rows, test_rows = split_by_date(
            purchases(data_dir, dated=True), FROZEN_ON
        )
        model = ExactRidge(train_rows) if train_rows else None
        expected = []
        weeks = group_rows(
            test_rows,
            lambda row: row.event_timestamp.date()
            - timedelta(row.event_timestamp.weekday()),
        )
        for week, rows in weeks.items():
            current, reference = get_category_shares(rows), get_category_shares(
                train_rows
            )
            mean_revenue = fmean(row.revenue for row in rows)
            shift = (
                sum(
                    abs(current[category] - reference[category])
                    for category in current | reference
                )
                / 2
            )
            unseen = sum(row.category not in model.weights for row in rows)
            expected.append(
                (
                    week,
                    len(rows),
                    unseen,
                    mean_revenue,
                    mean_revenue - fmean(model.errors(rows)),
                    model.rmse(rows),
                    shift,
                )
            )
        assert_rows(queries.drift(spark, data_dir), expected)

    on_every_shop(check)
