"""Behavioural user segmentation with k-means.

MLlib's k-means uses random initialization and may leave clusters empty. This implementation initializes centroids
from equal-sized quantile buckets of overall activity, a typical manual segmentation. Each iteration can only improve
on that baseline, and the result is deterministic. An iteration is one aggregation that returns one row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickloom.functions.events import (
    PRODUCT_STEPS,
    STEP_COUNTS,
    deduplicate_events,
    event_date,
    money_total,
    step_counts,
)
from clickloom.operators.ordered import with_row_number
from clickloom.plans.scratch import materialize

MEASURES = ("active_days", *(STEP_COUNTS[step] for step in PRODUCT_STEPS), "revenue")

_SCALED_COLUMNS = tuple(f"z_{measure}" for measure in MEASURES)
_Centroids = list[Sequence[float]]


def user_activity(events: DataFrame) -> DataFrame:
    """Aggregate active days, distinct event counts per product step, and revenue for each identified user."""
    user_events = events.filter("user_id IS NOT NULL").select("*", event_date())
    return (
        deduplicate_events(
            user_events, "user_id", "event_date", "event_type", "revenue"
        )
        .groupBy("user_id")
        .agg(
            F.expr("count(DISTINCT event_date) AS active_days"),
            *step_counts(PRODUCT_STEPS),
            money_total("revenue").alias("revenue"),
        )
    )


def segment_users(
    events: DataFrame, num_segments: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return `user_activity` with a `segment` column, numbered from 1 by descending segment size.

    Users are clustered on the log-transformed, standardised measures until the fraction closer to another segment's
    mean is at most `tolerance`. Fewer segments are returned only if there are too few distinct points.
    """
    users = materialize(user_activity(events))
    points, num_users = _standardise(users)
    if num_users == 0:
        return users.withColumn("segment", F.lit(1))
    centroids, clusters = _run_kmeans(
        points,
        _init_centroids(points, num_users, num_segments),
        num_segments,
        tolerance * num_users,
    )
    ids_by_size = [
        cluster.cluster
        for cluster in sorted(clusters, key=lambda cluster: -cluster.size)
    ]
    segment = F.array_position(F.lit(ids_by_size), _nearest_centroid(centroids)).cast(
        "int"
    )
    return points.select(*users.columns, segment.alias("segment"))


def _standardise(users: DataFrame) -> tuple[DataFrame, int]:
    log_exprs = [f"log1p(greatest({measure}, 0))" for measure in MEASURES]
    num_users, *stats = users.selectExpr(
        "count(*)", *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    scaled = {
        name: F.expr(f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D")
        for name, expr, (mean, stddev) in zip(_SCALED_COLUMNS, log_exprs, stats)
    }
    return materialize(users.withColumns(scaled)), num_users


def _mean_vector() -> Column:
    return F.expr(
        f"array({', '.join(f'avg({name})' for name in _SCALED_COLUMNS)}) AS mean"
    )


def _init_centroids(points: DataFrame, num_points: int, k: int) -> _Centroids:
    activity_scores = points.selectExpr(
        "user_id", *_SCALED_COLUMNS, f"{' + '.join(_SCALED_COLUMNS)} AS level"
    )
    ranked = with_row_number(activity_scores, [], ["level", "user_id"], "place")
    bucket_size, remainder = divmod(num_points, k)
    bucket_expr = " + ".join(
        f"int(place > {bucket * bucket_size + min(bucket, remainder)})"
        for bucket in range(k)
    )
    return [
        row.mean
        for row in sorted(
            ranked.groupBy(F.expr(bucket_expr)).agg(_mean_vector()).collect()
        )
    ]


def _squared_distances(centroids: _Centroids) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(_SCALED_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centroid(centroids: _Centroids) -> Column:
    return F.expr(
        f"int(array_position({_squared_distances(centroids)}, array_min({_squared_distances(centroids)})))"
    )


def _run_kmeans(
    points: DataFrame, centroids: _Centroids, k: int, max_reassignments: float
) -> tuple[_Centroids, list[Row]]:
    """Return centroids and their clusters once another iteration would move at most `max_reassignments` points."""
    clusters = _assign_clusters(points, centroids, previous=centroids)
    while True:
        replacement = (
            _find_replacement_centroid(points, centroids) if len(clusters) < k else []
        )
        new_centroids = [cluster.mean for cluster in clusters] + replacement
        new_clusters = _assign_clusters(points, new_centroids, previous=centroids)
        same_cluster_ids = not replacement and len(clusters) == len(centroids)
        if (
            same_cluster_ids
            and sum(cluster.moved for cluster in new_clusters) <= max_reassignments
        ):
            return centroids, clusters
        centroids, clusters = new_centroids, new_clusters


def _assign_clusters(
    points: DataFrame, centroids: _Centroids, previous: _Centroids
) -> list[Row]:
    """Return each non-empty cluster's mean, size and number of points reassigned since `previous`, ordered by id."""
    assigned = points.withColumns(
        {"cluster": _nearest_centroid(centroids), "before": _nearest_centroid(previous)}
    )
    count_exprs = F.expr("count(*) AS size"), F.expr(
        "count_if(cluster != before) AS moved"
    )
    return sorted(
        assigned.groupBy("cluster").agg(_mean_vector(), *count_exprs).collect()
    )


def _find_replacement_centroid(points: DataFrame, centroids: _Centroids) -> _Centroids:
    """Find the point farthest from its centroid, to reseed an empty cluster.

    Only clusters with more than one distinct point are considered. Return an empty list if there are none.
    """
    farthest_point = F.expr(
        f"max(struct(array_min({_squared_distances(centroids)}) AS distance, point)) AS outlier"
    )
    splittable_clusters = (
        points.withColumn("point", F.array(*_SCALED_COLUMNS))
        .groupBy(_nearest_centroid(centroids))
        .agg(farthest_point, F.expr("min(point) != max(point) AS mixed"))
        .filter("mixed")
    )
    return [
        row.outlier.point
        for row in splittable_clusters.orderBy(F.desc("outlier")).take(1)
    ]
