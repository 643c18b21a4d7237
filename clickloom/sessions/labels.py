"""Event-level session context: session id, position within the session and previous event.

Events are sorted only within their slot. Values carried over from earlier in the session are computed on the
slot aggregates and joined back on the key that the events are already partitioned by.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.events import SEGMENT, timed_user_events
from clickloom.operators.ordered import with_row_number_for_duplicates, with_previous
from clickloom.operators.skew import crowded
from clickloom.plans.scratch import materialize
from clickloom.sessions import cutting
from clickloom.sessions.cutting import DEFAULT_GAP_MINUTES, SESSION_KEY, SLOT_KEY


def label_events(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return events that have a `user_id`, adding `session_id`, `event_position`, `prev_event_ts` and `is_new_session`.

    Sessions match those of `sessionize`. `prev_event_ts` is the user's previous timestamp, even across sessions.
    """
    user_events = events.filter("user_id IS NOT NULL")
    slots = cutting.number_sessions(
        cutting.summarize_slots(user_events, gap_minutes), gap_minutes
    )
    preceding_event_count = (
        F.sum("total_events").over(cutting.preceding_slots_window()).alias("earlier")
    )
    numbered_events = _with_slot_position(cutting.with_slot(user_events, gap_minutes))
    is_own_session = "event_timestamp IS NULL AND place > 1"
    labels = {
        "session_no": F.expr(f"session_no + IF({is_own_session}, place - 1, 0)"),
        "event_position": F.expr(
            f"IF({is_own_session}, 1, coalesce(earlier, 0) + place)"
        ),
        "prev_event_ts": F.expr(
            f"IF({is_own_session}, NULL, coalesce(previous_in_slot, previous_end))"
        ),
    }
    is_new_session = F.expr("IF(event_position = 1, 1, 0) AS is_new_session")
    return (
        numbered_events.join(
            slots.select(
                *SLOT_KEY, "session_no", "previous_end", preceding_event_count
            ),
            SLOT_KEY,
        )
        .withColumns(labels)
        .select(
            cutting.session_id(),
            "event_position",
            *events.columns,
            "prev_event_ts",
            is_new_session,
        )
    )


def _with_slot_position(df: DataFrame) -> DataFrame:
    """Add `place` (row number in the slot) and the `previous_in_slot` timestamp. Skewed slots are sorted in chunks."""
    window = cutting.slot_window()
    window_columns = {
        "place": F.row_number().over(window).cast("long"),
        "previous_in_slot": F.lag("event_timestamp").over(window),
    }
    is_skewed = crowded(df, *SLOT_KEY)
    if is_skewed is None:
        return df.withColumns(window_columns)
    numbered = with_row_number_for_duplicates(
        df.filter(is_skewed), SLOT_KEY, ["event_timestamp", "event_id"], "place"
    )
    skewed_events = with_previous(
        numbered, SLOT_KEY, ["place"], "event_timestamp", "previous_in_slot"
    )
    return df.filter(~is_skewed).withColumns(window_columns).unionByName(skewed_events)


def session_sequences(
    events: DataFrame, value: Column, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return each session's deduplicated events with a non-null `value`, each linked to its predecessor.

    Events with a null `value` are omitted but still count as session activity. Rows contain the user, `slot`,
    `session_no`, timestamp, event id and `value`; `previous`, a struct of the predecessor's timestamp, id and
    `value` (null on the session's first row); `is_last`; and the session's `first_touch`. The output is
    partitioned and sorted by `cutting.slot_window`.
    """
    columns = "event_id", "user_id", "event_timestamp", *SEGMENT, value.alias("value")
    slotted_events = cutting.with_slot(
        timed_user_events(events).select(*columns), gap_minutes
    )
    entry_struct = "struct(event_timestamp, event_id, value)"
    aggregates = (
        F.expr(f"max(IF(value IS NOT NULL, {entry_struct}, NULL)) AS last_entry"),
        cutting.first_touch(),
    )
    summaries = materialize(cutting.aggregate_slots(slotted_events, *aggregates))
    is_skewed = crowded(summaries, *SLOT_KEY, weight="total_events")
    if is_skewed is not None:
        split_events = cutting.split_skewed_slots(slotted_events.filter(is_skewed))
        slotted_events = slotted_events.filter(~is_skewed).union(split_events)
        summaries = summaries.filter(~is_skewed).union(
            cutting.aggregate_slots(split_events, *aggregates)
        )
    session_window = Window.partitionBy(*SESSION_KEY)
    slots = cutting.number_sessions(summaries, gap_minutes).select(
        *SLOT_KEY,
        "session_no",
        F.last("last_entry", ignorenulls=True)
        .over(cutting.preceding_slots_window())
        .alias("inherited"),
        F.max("last_entry").over(session_window)["event_id"].alias("last_event_id"),
        F.min("first_touch").over(session_window).alias("first_touch"),
    )
    return (
        cutting.deduplicate_within_slots(
            slotted_events.filter("value IS NOT NULL").drop(*SEGMENT)
        )
        .withColumn("previous", F.lag(F.expr(entry_struct)).over(cutting.slot_window()))
        .join(slots, SLOT_KEY)
        .withColumns(
            {
                "previous": F.coalesce("previous", "inherited"),
                "is_last": F.expr("event_id = last_event_id"),
            }
        )
        .drop("inherited", "last_event_id")
    )


def aggregate_session_products(
    events: DataFrame,
    filtered_events: DataFrame,
    gap_minutes: int,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Aggregate `filtered_events`, a subset of `events`, by session and `product_id`.

    Sessions are computed from all `events`. Each keyword adds an aggregate column, such as
    `first_view=("min", "IF(event_type = 'product_view', event_timestamp, NULL)")`. The function is applied per
    slot and again per session, so it must be able to merge its own partial results.
    """
    slotted_events = cutting.with_slot(timed_user_events(filtered_events), gap_minutes)
    if not aggregates:
        slot_products = slotted_events.select(*SLOT_KEY, "product_id").distinct()
        return (
            cutting.with_session_no(slot_products, events, gap_minutes)
            .select(*SESSION_KEY, "product_id")
            .distinct()
        )
    slot_products = slotted_events.groupBy(*SLOT_KEY, "product_id").agg(
        *(
            F.expr(f"{function}({value}) AS {name}")
            for name, (function, value) in aggregates.items()
        )
    )
    return (
        cutting.with_session_no(slot_products, events, gap_minutes)
        .groupBy(*SESSION_KEY, "product_id")
        .agg(
            *(
                F.expr(f"{function}({name}) AS {name}")
                for name, (function, _) in aggregates.items()
            )
        )
    )


def remap_session_ids(
    events: DataFrame, corrections: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Count events per (old, new) session id pair after applying `corrections`, which has one row per event id.

    A session id is null on the side where the event is absent or has no user or timestamp. Events are shuffled
    once to count them by old and new slot, and both sessionizations are derived from those aggregates.
    """
    sessionization_cols = ("user_id", "event_timestamp")
    user_time_struct = f"struct({', '.join(sessionization_cols)})"
    old_events = events.groupBy("event_id").agg(
        *(F.expr(f"max({name}) AS {name}") for name in sessionization_cols)
    )
    joined = (
        old_events.selectExpr("event_id", f"{user_time_struct} AS old")
        .join(
            corrections.selectExpr("event_id", f"{user_time_struct} AS new"),
            "event_id",
            "full",
        )
        .withColumn("new", F.coalesce("new", "old"))
    )
    keys, bounds = [], []
    for side in ("old", "new"):
        timestamp_col = f"{side}.event_timestamp"
        keys += [
            F.expr(f"{side}.user_id AS {side}_user"),
            cutting.slot_of(timestamp_col, gap_minutes).alias(f"{side}_slot"),
        ]
        bounds += [
            F.expr(f"min({timestamp_col}) AS {side}_start"),
            F.expr(f"max({timestamp_col}) AS {side}_end"),
        ]
    slot_mapping = materialize(
        joined.groupBy(*keys).agg(F.expr("count(*) AS events"), *bounds)
    )

    def build_session_lookup(side: str) -> DataFrame:
        endpoints = slot_mapping.selectExpr(
            f"{side}_user AS user_id",
            f"stack(2, {side}_start, {side}_end) AS event_timestamp",
        )
        slots = cutting.session_slots(endpoints, gap_minutes).select(
            *SLOT_KEY, cutting.session_id()
        )
        return slots.toDF(f"{side}_user", f"{side}_slot", f"{side}_session_id")

    return (
        slot_mapping.join(build_session_lookup("old"), ["old_user", "old_slot"], "left")
        .join(build_session_lookup("new"), ["new_user", "new_slot"], "left")
        .filter("coalesce(old_session_id, new_session_id) IS NOT NULL")
        .groupBy("old_session_id", "new_session_id")
        .agg(F.expr("sum(events) AS event_count"))
    )
