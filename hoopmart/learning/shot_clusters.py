"""K-means clustering of shooting styles, as an alternative to the rule-based shot profiles."""

from pyspark.sql import DataFrame

from hoopmart.models.zones import AT_RIM, MID_RANGE, classify_shot_profile
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.clustering import group_means, k_means
from hoopmart.operators.lineage import materialize
from hoopmart.operators.projection import derive

NUM_CLUSTERS = 5
RATE_COLUMNS = ("three_rate", "rim_rate", "mid_rate")


def shot_profile_clusters(
    shots: DataFrame, min_attempts: int = 50, tolerance: float = 0.002
) -> DataFrame:
    """Return the shot rates and cluster of each player-season with at least `min_attempts` shots.

    Centroids are initialized from the means of the rule-based profiles. This makes the result
    deterministic and ensures that the clusters fit the data at least as well as the profiles.
    """
    shot_rates = aggregate_by(
        shots,
        ["season_start_year", "player_id"],
        attempts="count(season_start_year)",
        three_rate="avg(int(is_three_pointer))",
        rim_rate=f"avg(int({AT_RIM}))",
        mid_rate=f"avg(int({MID_RANGE}))",
    )
    shooters = materialize(
        shot_rates.filter(shot_rates.attempts >= max(min_attempts, 1))
    )
    initial_centroids = group_means(
        derive(shooters, profile=classify_shot_profile(*RATE_COLUMNS)),
        "profile",
        RATE_COLUMNS,
    )
    return k_means(
        shooters, RATE_COLUMNS, NUM_CLUSTERS, initial_centroids, tolerance
    ).selectExpr(
        *shooters.columns,
        "cluster",
        "centre[0] AS centre_three",
        "centre[1] AS centre_rim",
        "centre[2] AS centre_mid",
    )
