"""k-means with custom initial centroids, which MLlib's DataFrame API does not support."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.projection import derive

Centroid = Sequence[float]

# Floating-point error alone can put identical points this far from their mean.
SAME_POINT_TOLERANCE = 1e-9


def group_means(
    points_df: DataFrame, group_col: str, feature_cols: Sequence[str]
) -> list[Centroid]:
    """Collect each group's centroid, ordered by group. Assumes a small number of groups."""
    means_df = aggregate_by(
        points_df, [group_col], mean=F.array(*map(F.avg, feature_cols))
    )
    return [mean for _, mean in sorted(means_df.collect())]


def k_means(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    initial_centroids: Sequence[Centroid],
    tolerance: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Add each point's zero-based `cluster` and its `centre`. Materialize `points_df` first.

    On convergence, every point is assigned to its nearest centroid and every centroid is within
    `tolerance` of its cluster's mean. There are k clusters, or one per distinct point if there are
    fewer. Each iteration is one aggregation and never increases the sum of squared distances, so
    the final cost is no higher than that of `initial_centroids`.
    """
    centroids = list(initial_centroids) or [[0.0] * len(feature_cols)]
    for _ in range(max_steps):
        assigned_df = _assign_clusters(points_df, feature_cols, centroids).drop(
            "squared_distance"
        )
        means = group_means(assigned_df, "cluster", feature_cols)
        if not means:
            return assigned_df
        if len(means) < k and (
            outlier := _farthest_point(points_df, feature_cols, means)
        ):
            means.append(outlier)
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= tolerance
        ):
            return assigned_df
        centroids = means
    raise RuntimeError(
        f"The centres still move by over {tolerance} after {max_steps} steps"
    )


def _assign_clusters(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    candidate_exprs = []
    for cluster, centroid in enumerate(centroids):
        squared_diffs = (
            f"pow({name} - {x!r}D, 2)"
            for name, x in zip(feature_cols, centroid, strict=True)
        )
        centroid_literals = ", ".join(f"{x!r}D" for x in centroid)
        candidate_exprs.append(
            f"({' + '.join(squared_diffs)} AS squared_distance, {cluster} AS cluster,"
            f" array({centroid_literals}) AS centre)"
        )
    nearest_df = derive(
        points_df, _nearest=f"array_min(array({', '.join(candidate_exprs)}))"
    )
    return nearest_df.select(*points_df.columns, "_nearest.*")


def _farthest_point(
    points_df: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    farthest = F.max(F.struct("squared_distance", *feature_cols))
    squared_distance, *point = (
        _assign_clusters(points_df, feature_cols, centroids).select(farthest).first()[0]
    )
    return point if squared_distance > SAME_POINT_TOLERANCE**2 else None
