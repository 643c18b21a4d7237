"""Absorbing Markov chains with a few high-traffic states (hubs) and any number of rare states.

Matrices are DataFrames of `(source, target, chance)`. Walks through the rare states are short and are summed
with joins. This reduces the chain to its hubs, whose number is bounded by the caller, so the hub matrix can be
solved in memory. The elimination (a Schur complement) is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.plans.scratch import materialize

# Probabilities below this threshold do not affect a double-precision sum that starts at 1.
_MIN_PROBABILITY = 1e-18


def compute_passage_probabilities(
    transitions: DataFrame, start: int, goal: int, hubs: DataFrame
) -> DataFrame:
    """Return `(state, chance)`: the probability that a walk from `start` visits the state and ends at `goal`.

    `transitions` must be materialized, and `hubs` is a single column with a bounded number of states. Given the
    fundamental matrix N (expected visits between states), the probability is N[start, s] / N[s, s] * N[s, goal].
    """
    hub_ids = sorted({start, goal, *(row[0] for row in hubs.collect())})
    hub_ids_sql = ", ".join(map(str, hub_ids))
    from_hub = F.expr(f"source IN ({hub_ids_sql})")
    to_hub = F.expr(f"target IN ({hub_ids_sql})")
    if transitions.filter(~(from_hub & to_hub)).isEmpty():
        return _passage_probabilities_from_visits(
            _compute_hub_visits(transitions, hub_ids), start, goal
        )

    states = transitions.selectExpr("stack(2, source, target) AS source").distinct()
    identity = states.selectExpr("source", "source AS target", "1D AS chance")
    rare_visits = _visits(
        identity.filter(~from_hub), transitions.filter(~from_hub & ~to_hub)
    )
    hub_entry_probs = materialize(
        identity.filter(from_hub).union(
            _multiply_matrices(rare_visits, transitions.filter(to_hub))
        )
    )
    visits_between_hubs = materialize(
        identity.filter(from_hub).union(
            _multiply_matrices(transitions.filter(from_hub), rare_visits)
        )
    )
    hub_visits = _compute_hub_visits(
        _multiply_matrices(transitions.filter(from_hub), hub_entry_probs), hub_ids
    )
    # N = rare_visits + hub_entry_probs x hub_visits x visits_between_hubs.
    # Only one row, one column and the diagonal of N are needed.
    cycles = (
        hub_entry_probs.toDF("state", "source", "out")
        .join(visits_between_hubs.toDF("target", "state", "back"), "state")
        .join(hub_visits, ["source", "target"])
        .selectExpr(
            "state AS source", "state AS target", "out * chance * back AS chance"
        )
    )
    diagonal = _summed(cycles.union(rare_visits.filter("source = target")))
    start_row = _multiply_matrices(
        hub_visits.filter(f"source = {start}"), visits_between_hubs
    )
    goal_column = _multiply_matrices(
        hub_entry_probs.filter(f"source != {start}"),
        hub_visits.filter(f"target = {goal}"),
    )
    return _passage_probabilities_from_visits(
        start_row.union(goal_column).filter("source != target").union(diagonal),
        start,
        goal,
    )


def _passage_probabilities_from_visits(
    visits: DataFrame, start: int, goal: int
) -> DataFrame:
    start_row = visits.filter(f"source = {start}").selectExpr(
        "target AS state", "chance AS arriving"
    )
    goal_column = visits.filter(f"target = {goal}").selectExpr(
        "source AS state", "chance AS finishing"
    )
    return (
        visits.filter("source = target")
        .withColumnRenamed("source", "state")
        .join(start_row, "state", "left")
        .join(goal_column, "state", "left")
        .selectExpr("state", "coalesce(arriving / chance * finishing, 0) AS chance")
    )


def _summed(terms: DataFrame) -> DataFrame:
    return terms.groupBy("source", "target").agg(F.expr("sum(chance) AS chance"))


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    paths = left.toDF("source", "via", "there").join(
        right.toDF("via", "target", "onward"), "via"
    )
    return _summed(paths.withColumn("chance", F.expr("there * onward")))


def _visits(identity: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute N = (I + T)(I + T^2)(I + T^4)... by repeated squaring. Each factor doubles the walk length covered."""
    visits, matrix_power = identity, transitions
    while not matrix_power.isEmpty():
        visits = materialize(
            _summed(visits.union(_multiply_matrices(visits, matrix_power)))
        )
        matrix_power = materialize(
            _multiply_matrices(matrix_power, matrix_power).filter(
                f"chance > {_MIN_PROBABILITY}"
            )
        )
    return visits


def _compute_hub_visits(transitions: DataFrame, hub_ids: list[int]) -> DataFrame:
    """Compute N for distinct transitions among the ascending `hub_ids`, adding one intermediate state at a time.

    Updates are purely additive, so unreachable entries stay exactly 0. This also avoids `numpy.linalg.inv`, which
    deadlocks with some OpenBLAS builds once the process has forked, as it does when starting Spark.
    """
    source, target, probability = (
        column.to_numpy() for column in transitions.toArrow().columns
    )
    num_hubs = len(hub_ids)
    matrix = np.zeros((num_hubs, num_hubs))
    matrix[np.searchsorted(hub_ids, source), np.searchsorted(hub_ids, target)] = (
        probability
    )
    for pivot in range(num_hubs):
        matrix += np.outer(matrix[:, pivot], matrix[pivot]) / (1 - matrix[pivot, pivot])
    visits = {
        "source": np.repeat(hub_ids, num_hubs),
        "target": np.tile(hub_ids, num_hubs),
        "chance": (matrix + np.eye(num_hubs)).ravel(),
    }
    return materialize(transitions.sparkSession.createDataFrame(pa.table(visits)))
