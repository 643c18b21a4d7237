"""Check the profile, sessions, funnel, lift and amount model against hand-computed results for 11 synthetic events."""

import pytest

from clickloom.affinity.lift import product_lift
from clickloom.funnels.visits import funnel
from clickloom.ingest.quality import profile_events
from clickloom.models.ridge import fit_and_report
from clickloom.sessions.cutting import sessionize
from clickloom.sessions.reports import summarize_sessions
from tests.comparing import assert_rows
from tests.made_up import event, events_frame


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        event("e01", 1, "2024-01-01T10:00:00"),
        event("e02", 1, "2024-01-01T10:30:59", "product_view", 1, "A"),
        event("e03", 1, "2024-01-01T11:01:00", "add_to_cart", 2, "B"),
        event(
            "e04", 1, "2024-01-01T11:02:00", "purchase", 2, "B", "phone", "social", "40"
        ),
        event("e05", 2, "2024-01-01T23:59:59.9"),
        event("e06", 2, "2024-01-02T00:00:00.1", "purchase", 1, "A", revenue="10"),
        event("e07", 2, "2024-01-02T09:00:00", "product_view", 2, "B"),
        event("e08", 3, "2024-01-01T12:00:00", "purchase", 3, "A", revenue="30"),
        event(
            "e09", 3, "2024-01-01T12:00:00", "product_view", 1, "A", "phone", "social"
        ),
        event("e10", 4, "2024-01-01T08:00:00", "purchase", 3, "A", revenue="20"),
        event("e11", 5, "2024-01-01T08:00:00", "error", revenue=None),
    ]
    return events_frame(spark, rows)


def test_profile(events):
    assert_rows(profile_events(events), [(11, 5, 3, 2, 3, 1, 4)])


def test_session_summary(events):
    assert_rows(summarize_sessions(sessionize(events)), [(7, 4, 274.3, 1.6)])


def test_drop_off_can_be_negative_or_undefined(events):
    assert_rows(
        funnel(events).select(
            "device", "step", "sessions", "conversion_rate", "drop_off_pct"
        ),
        [
            ("pc", "page_view", 2, 33.33, 0.0),
            ("pc", "product_view", 2, 33.33, 0.0),
            ("pc", "add_to_cart", 1, 16.67, 50.0),
            ("pc", "purchase", 3, 50.0, -200.0),
            ("phone", "page_view", 0, 0.0, None),
            ("phone", "product_view", 1, 50.0, None),
            ("phone", "add_to_cart", 0, 0.0, 100.0),
            ("phone", "purchase", 1, 50.0, None),
        ],
    )


def test_lift(events):
    assert_rows(
        product_lift(events), [(1, "A", 2, "B", 2, 1.33), (1, "A", 3, "A", 1, 0.67)]
    )


def test_amount_model(spark, events):
    model, report_df = fit_and_report(events)
    assert (model.intercept, model.slope, report_df.first().r2) == pytest.approx(
        (17.297297, 4.864865, 0.750767)
    )
    assert_rows(model.weights, [("A", -6.486486), ("B", 6.486486)], tolerance=1e-6)
    unseen_category_df = spark.sql("SELECT 2L AS product_id, 'C' AS category")
    assert_rows(
        model.predict(unseen_category_df), [(2, "C", False, 27.027027)], tolerance=1e-6
    )
