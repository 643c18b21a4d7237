import random

import numpy as np
import pytest

from clickloom.llm.url_filter import Rule, UrlModel, filter_urls, fit_url_model
from tests.comparing import assert_rows
from tests.llm.corpus import table

LABELLED_SCHEMA = "url string, blocked boolean"
BLOCK_ALL = UrlModel((0.0,) * 8, 1.0)
RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("allow", "a.example.org", "/es/1"),
    Rule("allow", "tie.test"),
    Rule("block", "tie.test"),
]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # All URLs are synthetic test data.
    expected = [
        (
            "https://WWW.Example.ORG/en/Page?x=/es/#y",
            "www.example.org",
            "/en/Page",
            "org/",
            "allow",
        ),
        ("http://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
        (
            "http://b.a.example.org/es/12",
            "b.a.example.org",
            "/es/12",
            "a.example.org/es/1",
            "allow",
        ),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://example.org?to=http://other.org/", "example.org", "", None, "block"),
        ("http://example.org:80/", "example.org:80", "/", None, "block"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
        ("x://É.borg/\n🙂", "É.borg", "/\n🙂", None, "block"),
        ("http://org/" + "é" * 200_000, "org", "/" + "é" * 200_000, "org/", "allow"),
        ("example.org/es/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages_df = table(
        spark,
        [row[:1] for row in expected],
        "url string",
        clashing=["part", "at", "rule", "host"],
    )
    result_df = filter_urls(pages_df, BLOCK_ALL, RULES).select(
        "url", "host", "path", "rule", "verdict", "part"
    )
    assert_rows(result_df, [(*row, "extra") for row in expected])


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    rng = random.Random(1)

    def random_name():
        return "".join(rng.choices("bdfgklmnprstaeiou", k=7))

    # Synthetic URLs. The blocked half contain a distinguishing keyword in the host or path.
    templates = [
        ("https://{}casino.test/{}", True),
        ("https://{}.test/pills/{}", True),
        ("https://{}.test/{}", False),
    ]
    templates += [("https://{}news.test/story/{}", False)]
    rows = [
        (template.format(random_name(), random_name()), blocked)
        for _ in range(100)
        for template, blocked in templates
    ]
    model = fit_url_model(
        table(
            spark,
            [*rows[:200], (None, True), ("a", None)],
            LABELLED_SCHEMA,
            clashing=["features"],
        )
    )
    predictions = filter_urls(
        table(spark, rows[200:], LABELLED_SCHEMA), model
    ).collect()
    assert (
        np.mean([row.blocked == (row.verdict == "block") for row in predictions])
        >= 0.97
    )


def test_model_learns_base_rate_when_features_are_identical(spark):
    labelled_df = table(
        spark, [("https://same.test/", i < 3) for i in range(4)], LABELLED_SCHEMA
    )
    model = fit_url_model(labelled_df, penalty=1e-6)
    assert filter_urls(labelled_df, model).first().block_chance == pytest.approx(
        0.75, abs=0.005
    )


def test_handles_empty_tables(spark):
    model = fit_url_model(table(spark, [], LABELLED_SCHEMA))
    assert filter_urls(table(spark, [], "url string"), model).collect() == []
    prediction = filter_urls(
        table(spark, [("https://a.test/",)], "url string"), model
    ).first()
    assert (prediction.verdict, prediction.block_chance) == ("allow", 0.5)


def test_filter_plan_has_no_python_udf_or_shuffle_and_prunes_html_column(
    spark, small_shop
):
    result_df = filter_urls(
        spark.read.parquet(f"{small_shop}/pages.parquet"), BLOCK_ALL, RULES
    ).select("verdict")
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )
