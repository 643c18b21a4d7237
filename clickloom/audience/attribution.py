"""Multi-touch attribution of purchases to traffic sources.

A session's channel is the traffic source of its first event. Each user's sessions are split into journeys that
end with a converted session; the user's last journey may end without a conversion.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import SEGMENT, deduplicate_purchases, money_total
from clickloom.operators.chains import compute_passage_probabilities
from clickloom.plans.scratch import materialize
from clickloom.sessions.cutting import DEFAULT_GAP_MINUTES, timed_sessions

# Number of highest-traffic channels that the Markov chain is reduced to before it is solved in memory.
DEFAULT_HUBS = 500
_START, _WON = -2, -1


def rule_based_attribution(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Attribute purchase revenue to each channel using first-touch, last-touch and linear models."""
    sessions = timed_sessions(
        deduplicate_purchases(events, "user_id", "event_timestamp", *SEGMENT),
        gap_minutes,
    )
    # A reverse running count of conversions identifies each journey. Sessions after the last purchase get 0.
    user_window_desc = Window.partitionBy("user_id").orderBy(F.desc("session_no"))
    journey_window = Window.partitionBy("user_id", "journey")
    touchpoints = (
        sessions.withColumn("journey", F.count_if("converted").over(user_window_desc))
        .filter("journey > 0")
        .withColumns(
            {
                "value": F.expr("max(session_revenue)").over(journey_window),
                "length": F.expr("count(*)").over(journey_window),
                "opener": F.expr("min(session_no)").over(journey_window),
            }
        )
    )
    return touchpoints.groupBy("traffic_source").agg(
        F.expr("count(*) AS touches"),
        money_total("value", "session_no = opener").alias("first_touch_revenue"),
        money_total("value", "converted").alias("last_touch_revenue"),
        F.expr("coalesce(sum(double(value) / length), 0) AS linear_revenue"),
    )


def markov_attribution(sessions: DataFrame, num_hubs: int = DEFAULT_HUBS) -> DataFrame:
    """Compute each channel's removal effect (the share of conversions lost without it) and credit share.

    Journeys are modelled as a first-order Markov chain. Removing a channel loses exactly the conversions that pass
    through it, so the chain is solved only once for all channels. Both metrics are null if there are no conversions.
    """
    channels, transitions = _build_markov_chain(sessions)
    hub_states = (
        channels.orderBy(F.desc("sessions"), "state").limit(num_hubs).select("state")
    )
    passage_probs = materialize(
        compute_passage_probabilities(transitions, _START, _WON, hub_states)
    )
    conversion_prob = (
        passage_probs.filter(f"state = {_START}").select("chance").scalar()
    )
    total_removal_loss = (
        passage_probs.filter(f"state NOT IN ({_START}, {_WON})")
        .selectExpr("sum(chance)")
        .scalar()
    )
    return channels.join(passage_probs, "state").select(
        "here.traffic_source",
        "sessions",
        F.try_divide("chance", conversion_prob).alias("removal_effect"),
        F.try_divide("chance", total_removal_loss).alias("credit_share"),
    )


def _build_markov_chain(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the channels with their `state` IDs, and the transition probabilities between states.

    Transitions that end a journey without a conversion are omitted.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_no")
    # The struct distinguishes a null channel from a missing previous session and makes the join key null-safe.
    transition_counts = materialize(
        sessions.withColumn(
            "before",
            F.lag(F.expr("IF(converted, NULL, struct(traffic_source))")).over(
                user_window
            ),
        )
        .groupBy("before", F.expr("struct(traffic_source) AS here"))
        .agg(F.expr("count(*) AS arrivals"), F.expr("count_if(converted) AS wins"))
    )
    channels = materialize(
        transition_counts.groupBy("here")
        .agg(
            F.expr("sum(arrivals) AS sessions"),
            F.expr("sum(IF(before IS NULL, arrivals, 0)) AS entries"),
            F.expr("sum(wins) AS wins"),
        )
        .withColumn("state", F.monotonically_increasing_id())
    )
    channel_transitions = (
        transition_counts.join(
            channels.selectExpr("here AS before", "state AS source", "sessions"),
            "before",
        )
        .join(channels.selectExpr("here", "state AS target"), "here")
        .selectExpr("source", "target", "arrivals / sessions AS chance")
    )
    boundary_transitions = channels.withColumn(
        "journeys", channels.selectExpr("sum(entries)").scalar()
    ).selectExpr(
        f"stack(2, {_START}L, state, entries / journeys, state, {_WON}L, wins / sessions)"
    )
    return channels, materialize(
        channel_transitions.union(boundary_transitions).filter("chance > 0")
    )
