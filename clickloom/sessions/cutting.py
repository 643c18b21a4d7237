"""Sessionization of each user's events by inactivity gap.

A user's events are ordered by timestamp, then event id. A session ends when the next event is more than
`gap_minutes` clock minutes later.

The data is heavily skewed: one account can hold a third of all events, and its sessions can last for days. To
avoid windowing over all events of a user or session, events are first pre-aggregated into time buckets (*slots*)
too short to contain a gap. This uses map-side aggregation and yields at most 144 rows per user per day at the
default gap, regardless of event volume. Only the slots are then sorted per user and merged into sessions.

Slots, partial sessions and complete sessions are all *spans*: they share the same columns and can be merged.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.functions.clock import (
    clock_minutes_between,
    clock_seconds_between,
    period_number,
)
from clickloom.functions.events import STEP_COUNTS, step_counts, timed_user_events
from clickloom.operators.ordered import with_row_number_for_duplicates
from clickloom.operators.skew import crowded
from clickloom.plans.scratch import materialize
from clickloom.schemas import schema_of

DEFAULT_GAP_MINUTES = 30
SLOT_KEY = ["user_id", "slot"]
SESSION_KEY = ["user_id", "session_no"]
# Event columns required for sessionization.
INPUT_COLUMNS = (
    "user_id",
    "event_timestamp",
    "event_id",
    "event_type",
    "device",
    "traffic_source",
    "revenue",
)
# Sort key for a user's timestamped events.
EVENT_ORDER = "struct(event_timestamp, event_id)"
# Output columns of the session table, following the key columns.
SESSION_METRICS_SCHEMA = schema_of(
    session_start="timestamp_ntz",
    session_end="timestamp_ntz",
    duration_seconds="long",
    total_events="long",
    **dict.fromkeys(STEP_COUNTS.values(), "long"),
    session_revenue="decimal(20,2)",
    converted="boolean",
    device="string",
    traffic_source="string",
)

_MAX_SLOT_MINUTES = 10
# Spacing between slot numbers, which leaves room to split a skewed slot into sub-slots.
_SLOT_SPACING = 2**24
# Sentinel slot that sorts null-timestamp events last.
_NULL_TIMESTAMP_SLOT = 2**63 - 1
_COUNT_COLUMNS = ("total_events", *STEP_COUNTS.values())


def session_id() -> Column:
    """Return the `session_id` column, formatted as `<user_id>-<session_no>`."""
    return F.expr("concat(user_id, '-', session_no) AS session_id")


def slot_of(timestamp_col: str, gap_minutes: int) -> Column:
    """Return a timestamp's slot number. A user's timestamped events in one slot always belong to the same session."""
    if gap_minutes < 0:
        raise ValueError(
            f"The inactivity limit must not be negative, got {gap_minutes}"
        )
    period = period_number(timestamp_col, min(gap_minutes + 1, _MAX_SLOT_MINUTES))
    return F.coalesce(period * _SLOT_SPACING, F.lit(_NULL_TIMESTAMP_SLOT))


def with_slot(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Add each event's `slot`."""
    return events.withColumn("slot", slot_of("event_timestamp", gap_minutes))


def slot_window() -> WindowSpec:
    """Return a window partitioned by user and slot, ordered by timestamp and event id."""
    return Window.partitionBy(*SLOT_KEY).orderBy("event_timestamp", "event_id")


def preceding_slots_window() -> WindowSpec:
    """Return a window over the preceding slots of the same session."""
    return (
        Window.partitionBy(*SESSION_KEY)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _span_bound_aggregates() -> list[Column]:
    return [
        F.expr("min(event_timestamp) AS session_start"),
        F.expr("max(event_timestamp) AS session_end"),
        F.expr("count(*) AS total_events"),
    ]


def first_touch() -> Column:
    """Return an aggregate that takes both device and traffic source from the earliest event, even if they are null."""
    return F.expr(
        "min(struct(event_timestamp IS NULL AS untimed, event_timestamp, event_id, device, traffic_source))"
        " AS first_touch"
    )


def span_aggregates() -> list[Column]:
    """Return the aggregates for a span's funnel step counts, revenue and first touch."""
    return [*step_counts(), F.expr("sum(revenue) AS session_revenue"), first_touch()]


def _without_tie_break(slots: DataFrame) -> DataFrame:
    """Null out `first_touch.event_id`. Complete slots never tie on timestamp, and the id is half of their size."""
    null_id = F.lit(None).cast(
        slots.schema["first_touch"].dataType["event_id"].dataType
    )
    return slots.withColumn(
        "first_touch", F.col("first_touch").withField("event_id", null_id)
    )


def aggregate_slots(slotted_events: DataFrame, *aggregates: Column) -> DataFrame:
    """Group events by user and `slot`, computing time bounds, event count and `aggregates`."""
    return slotted_events.groupBy(*SLOT_KEY).agg(*_span_bound_aggregates(), *aggregates)


def summarize_slots(
    events: DataFrame, gap_minutes: int, *aggregates: Column
) -> DataFrame:
    """Assign events to slots and apply `aggregate_slots`."""
    return aggregate_slots(with_slot(events, gap_minutes), *aggregates)


def daily_slots(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate full days of timestamped events into spans, splitting slots at midnight to keep days independent."""
    slot = slot_of("event_timestamp", gap_minutes) + F.dayofmonth("event_timestamp")
    return _without_tie_break(
        aggregate_slots(events.withColumn("slot", slot), *span_aggregates())
    )


def with_idle_time(spans: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add `previous_end`, the user's last activity before the span, and `idle_minutes`, the gap since then.

    Both are null for a user's first span and after a null-timestamp span. `tiebreakers` order null-timestamp spans.
    """
    window = _user_timeline_window(*tiebreakers)
    latest_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = (
        F.when(F.lag("session_end").over(window).isNotNull(), latest_end)
        if tiebreakers
        else latest_end
    )
    idle_minutes = clock_minutes_between("previous_end", "session_start")
    return spans.withColumn("previous_end", previous_end).withColumn(
        "idle_minutes", idle_minutes
    )


def session_number(gap_minutes: int, *tiebreakers: str) -> Column:
    """Return a span's 1-based session number per user. Requires the columns added by `with_idle_time`."""
    return F.expr(
        f"count_if(previous_end IS NULL OR idle_minutes > {gap_minutes})"
    ).over(_user_timeline_window(*tiebreakers))


def _user_timeline_window(*tiebreakers: str) -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(
        F.asc_nulls_last("session_start"), *tiebreakers
    )


def number_sessions(spans: DataFrame, gap_minutes: int, *tiebreakers: str) -> DataFrame:
    """Add `session_no` and the idle time columns to spans, which may overlap."""
    return with_idle_time(spans, *tiebreakers).withColumn(
        "session_no", session_number(gap_minutes, *tiebreakers)
    )


def session_slots(
    events: DataFrame, gap_minutes: int, *aggregates: Column
) -> DataFrame:
    """Group events that have a user and timestamp into slots, each with `aggregates` and its `session_no`."""
    return number_sessions(
        summarize_slots(timed_user_events(events), gap_minutes, *aggregates),
        gap_minutes,
    )


def with_session_no(
    slot_rows: DataFrame, events: DataFrame, gap_minutes: int
) -> DataFrame:
    """Add `session_no` to rows keyed by user and slot, using the sessions computed from all `events`."""
    return slot_rows.join(
        session_slots(events, gap_minutes).select(*SLOT_KEY, "session_no"), SLOT_KEY
    )


def merge_into_sessions(
    spans: DataFrame, gap_minutes: int, *tiebreakers: str
) -> DataFrame:
    """Merge spans not separated by an inactivity gap into one span per user and `session_no`."""
    return (
        number_sessions(spans, gap_minutes, *tiebreakers)
        .groupBy(*SESSION_KEY)
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in (*_COUNT_COLUMNS, "session_revenue")
            ),
            F.expr("min(first_touch) AS first_touch"),
        )
    )


def describe_sessions(spans: DataFrame, *keys: str | Column) -> DataFrame:
    """Select `keys` and the session output columns from session-level spans."""
    return spans.select(
        *keys,
        "session_start",
        "session_end",
        clock_seconds_between("session_start", "session_end").alias("duration_seconds"),
        *_COUNT_COLUMNS,
        F.expr("CAST(session_revenue AS DECIMAL(20, 2)) AS session_revenue"),
        F.expr("purchases > 0 AS converted"),
        "first_touch.device",
        "first_touch.traffic_source",
    )


def timed_sessions(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Sessionize the events that have a user and timestamp, returning one row per user and `session_no`."""
    slots = summarize_slots(timed_user_events(events), gap_minutes, *span_aggregates())
    return describe_sessions(merge_into_sessions(slots, gap_minutes), *SESSION_KEY)


def sessionize(
    events: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    stored_spans: DataFrame | None = None,
) -> DataFrame:
    """Build the session table, counting every event with a non-null `user_id` in exactly one session.

    Null-timestamp events sort last. The first continues the user's last session, and each subsequent one forms
    its own session, since there is no evidence linking it to the previous event. `stored_spans` holds
    pre-aggregated spans of additional timestamped events.
    """
    user_events = events.select(*INPUT_COLUMNS).filter("user_id IS NOT NULL")
    is_skewed = crowded(user_events.filter("event_timestamp IS NULL"), "user_id")
    spans = (
        _build_session_spans(user_events, gap_minutes, stored_spans)
        if is_skewed is None
        else _build_session_spans_with_skew(
            user_events, is_skewed, gap_minutes, stored_spans
        )
    )
    return describe_sessions(spans, session_id(), "user_id")


def _build_session_spans(
    events: DataFrame, gap_minutes: int, stored_spans: DataFrame | None
) -> DataFrame:
    """Build one span per session. Each null-timestamp row enters the user's timeline as a separate span."""
    untimed_id = F.expr("IF(event_timestamp IS NULL, event_id, NULL) AS untimed_id")
    aggregated = (
        with_slot(events, gap_minutes)
        .groupBy(*SLOT_KEY, untimed_id)
        .agg(*_span_bound_aggregates(), *span_aggregates())
    )
    spans = aggregated.withColumn(
        "copies", F.expr("IF(session_start IS NULL, total_events, 1)")
    ).selectExpr(
        "user_id",
        "untimed_id",
        "explode(sequence(1, copies)) AS copy",
        "session_start",
        "session_end",
        "first_touch",
        "IF(copies = 1, session_revenue, CAST(session_revenue / copies AS DECIMAL(20, 2))) AS session_revenue",
        *(f"{name} DIV copies AS {name}" for name in _COUNT_COLUMNS),
    )
    spans = (
        _without_tie_break(spans)
        if stored_spans is None
        else spans.unionByName(stored_spans, allowMissingColumns=True)
    )
    return merge_into_sessions(spans, gap_minutes, "untimed_id", "copy")


def _build_session_spans_with_skew(
    events: DataFrame,
    is_skewed: Column,
    gap_minutes: int,
    stored_spans: DataFrame | None,
) -> DataFrame:
    """Variant of `_build_session_spans` for when skewed users have too many null-timestamp rows to sort in one task.

    All but the first of a user's null-timestamp rows are single-event sessions, so they only need to be
    numbered after that user's other sessions.
    """
    is_skewed_untimed = is_skewed & F.col("event_timestamp").isNull()
    ranked = materialize(
        with_row_number_for_duplicates(
            events.filter(is_skewed_untimed), ["user_id"], ["event_id"], "place"
        )
    )
    regular_events = events.filter(~is_skewed_untimed).union(
        ranked.filter("place = 1").drop("place")
    )
    sessions = materialize(
        _build_session_spans(regular_events, gap_minutes, stored_spans)
    )
    last_session_numbers = materialize(
        sessions.filter(is_skewed)
        .groupBy("user_id")
        .agg(F.expr("max(session_no) AS last_no"))
    )
    single_event_sessions = (
        ranked.filter("place > 1")
        .join(last_session_numbers, "user_id")
        .groupBy("user_id", F.expr("last_no + place - 1 AS session_no"))
        .agg(*_span_bound_aggregates(), *span_aggregates())
    )
    return sessions.unionByName(single_event_sessions)


def split_skewed_slots(slotted_events: DataFrame) -> DataFrame:
    """Deduplicate the rows of skewed slots and split each slot into sub-slots small enough for one task.

    Range partitioning ensures that the sub-slots and their numbers follow event order, even when timestamps tie.
    """
    range_partitioned = slotted_events.distinct().repartitionByRange(
        *SLOT_KEY, "event_timestamp", "event_id"
    )
    return materialize(
        range_partitioned.withColumn("slot", F.col("slot") + F.spark_partition_id())
    )


def deduplicate_within_slots(slotted_events: DataFrame) -> DataFrame:
    """Deduplicate events in `slot_window` order. Duplicates are adjacent, so no additional shuffle is needed."""
    with_previous_id = slotted_events.withColumn(
        "previous_id", F.lag("event_id").over(slot_window())
    )
    return with_previous_id.filter("previous_id IS DISTINCT FROM event_id").drop(
        "previous_id"
    )


def distinct_slotted_events(
    events: DataFrame, gap_minutes: int, *columns: str
) -> DataFrame:
    """Deduplicate timestamped user events and split skewed slots. Returns id, user, timestamp, `columns` and `slot`."""
    slotted_events = with_slot(
        timed_user_events(events).select(
            "event_id", "user_id", "event_timestamp", *columns
        ),
        gap_minutes,
    )
    is_skewed = crowded(slotted_events, *SLOT_KEY)
    if is_skewed is not None:
        slotted_events = slotted_events.filter(~is_skewed).union(
            split_skewed_slots(slotted_events.filter(is_skewed))
        )
    return deduplicate_within_slots(slotted_events)
