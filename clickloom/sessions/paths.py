"""Path analysis within sessions: event transitions and the most common funnel paths."""

from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import elapsed_seconds
from clickloom.functions.events import STEPS
from clickloom.operators.ordered import with_row_number, with_running_total
from clickloom.plans.scratch import materialize
from clickloom.sessions.cutting import DEFAULT_GAP_MINUTES, SESSION_KEY, slot_window
from clickloom.sessions.labels import session_sequences

# Encode each step as one letter, assigned so that encoded paths sort in the same order as decoded paths.
_STEP_LETTERS = dict(zip(sorted(STEPS), ascii_uppercase))
# Paths are processed in chunks of at most this many steps.
_STEPS_PER_CHUNK = 256


def event_transitions(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Compute the count, probability and mean elapsed time of event type transitions, per first-touch device.

    Every session begins in state `start` and finishes in state `end`. Non-funnel event types are grouped as `other`.
    """
    state = F.when(F.col("event_type").isin(*STEPS), F.col("event_type")).otherwise(
        "other"
    )
    sequences = session_sequences(events, state, gap_minutes).withColumn(
        "wait", elapsed_seconds("previous.event_timestamp", "event_timestamp")
    )
    transitions = sequences.selectExpr(
        "first_touch.device",
        "stack(2, coalesce(previous.value, 'start'), value, wait, value, IF(is_last, 'end', NULL), NULL)"
        " AS (from_state, to_state, seconds)",
    )
    counts = (
        transitions.filter("to_state IS NOT NULL")
        .groupBy("device", "from_state", "to_state")
        .agg(F.expr("count(*) AS transitions"), F.expr("avg(seconds) AS avg_seconds"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("device", "from_state")
    )
    probability = (F.col("transitions") / outgoing_total).alias("probability")
    return counts.select(
        "device", "from_state", "to_state", "transitions", probability, "avg_seconds"
    )


def top_paths(
    events: DataFrame,
    top_n: int = 100,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    piece_steps: int = _STEPS_PER_CHUNK,
) -> DataFrame:
    """Return the `top_n` most common funnel paths, collapsing consecutive repeats of a step.

    A shared account's session can have millions of steps, so each path is keyed by its first chunk (`opening`)
    and a compact, collision-free, order-preserving suffix key (`remainder`). Only the top paths are fully
    assembled and decoded.
    """
    if piece_steps < 2:
        raise ValueError(f"A piece must hold at least two steps, got {piece_steps}")
    chunks = materialize(
        _align_chunks(_build_path_chunks(events, gap_minutes, piece_steps), piece_steps)
    )
    prefixes = chunks.filter("piece = 0").selectExpr(*SESSION_KEY, "letters AS opening")
    sort_order = (F.desc("sessions"), "opening", F.asc_nulls_first("remainder"))
    ranked_paths = materialize(
        prefixes.join(
            _compute_suffix_keys(chunks.filter("piece > 0"), piece_steps),
            SESSION_KEY,
            "left",
        )
        .groupBy("opening", "remainder", "user_id")
        .agg(F.expr("count(*) AS sessions"), F.expr("min(session_no) AS session_no"))
        .groupBy("opening", "remainder")
        .agg(
            F.expr("sum(sessions) AS sessions"),
            F.expr("count(*) AS users"),
            F.expr("min(struct(user_id, session_no)) AS example"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("path_rank"),
            "example.*",
            "sessions",
            "users",
        )
    )
    encoded_paths = (
        chunks.join(ranked_paths, SESSION_KEY)
        .groupBy("path_rank", "sessions", "users")
        .agg(_concat_in_order("struct(piece, letters)").alias("letters"))
    )
    return encoded_paths.select(
        "path_rank", _decode_path("letters"), "sessions", "users"
    ).orderBy("path_rank")


def _build_path_chunks(
    events: DataFrame, gap_minutes: int, piece_steps: int
) -> DataFrame:
    encoded_step = F.expr(
        f"CASE event_type {' '.join(f'WHEN {s!r} THEN {c!r}' for s, c in _STEP_LETTERS.items())} END"
    )
    return (
        session_sequences(events, encoded_step, gap_minutes)
        .filter("previous.value IS DISTINCT FROM value")
        .withColumn("step_no", F.row_number().over(slot_window()))
        .groupBy(
            *SESSION_KEY, "slot", F.expr(f"(step_no - 1) DIV {piece_steps} AS piece")
        )
        .agg(_concat_in_order("struct(step_no, value AS letters)").alias("letters"))
    )


def _align_chunks(chunks: DataFrame, piece_steps: int) -> DataFrame:
    """Realign each path's chunks so that chunk `n` starts at step `n * piece_steps`."""
    with_offsets = with_running_total(
        materialize(chunks),
        SESSION_KEY,
        ["slot", "piece"],
        "length(letters)",
        "steps_so_far",
    )
    capacity = f"int({piece_steps} - before % {piece_steps})"
    chunk_index = f"before DIV {piece_steps}"
    split_expr = f"stack(2, {chunk_index}, left(letters, {capacity}), {chunk_index} + 1, substr(letters, {capacity} + 1)) AS (piece, letters)"
    return (
        with_offsets.withColumn("before", F.expr("steps_so_far - length(letters)"))
        .selectExpr(*SESSION_KEY, "before", split_expr)
        .filter("letters != ''")
        .groupBy(*SESSION_KEY, "piece")
        .agg(_concat_in_order("struct(before, letters)").alias("letters"))
    )


def _compute_suffix_keys(chunks: DataFrame, piece_steps: int) -> DataFrame:
    """Reduce each session's aligned chunks to a compact `remainder` key that preserves equality and sort order.

    Each iteration replaces every chunk with its rank among all distinct chunks, then groups the ranks into new chunks.
    """
    current_chunks = chunks.withColumn("piece", F.expr("piece - 1"))
    max_chunk_index = current_chunks.agg(F.max("piece")).first()[0]
    while max_chunk_index:
        ranks = with_row_number(
            current_chunks.select("letters").distinct(), [], ["letters"], "rank"
        )
        current_chunks = materialize(
            current_chunks.join(materialize(ranks), "letters")
            .selectExpr(
                *SESSION_KEY, "piece AS place", "lpad(hex(rank), 16, '0') AS letters"
            )
            .groupBy(*SESSION_KEY, F.expr(f"place DIV {piece_steps} AS piece"))
            .agg(_concat_in_order("struct(place, letters)").alias("letters"))
        )
        max_chunk_index //= piece_steps
    return current_chunks.selectExpr(*SESSION_KEY, "letters AS remainder")


def _concat_in_order(struct_expr: str) -> Column:
    return F.expr(f"concat_ws('', sort_array(collect_list({struct_expr})).letters)")


def _decode_path(encoded_col: str) -> Column:
    map_entries = ", ".join(
        f"{letter!r}, {step!r}" for step, letter in _STEP_LETTERS.items()
    )
    return F.expr(
        f"array_join(transform(split({encoded_col}, ''), letter -> map({map_entries})[letter]), '>') AS path"
    )
