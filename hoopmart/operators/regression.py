"""Ordinary least squares for many groups at once, in a single aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.projection import derive

# A feature is collinear if the preceding features explain all but this fraction of its variance,
# and constant if its variance is within floating-point error of zero.
COLLINEARITY_TOLERANCE = 1e-10
ZERO_VARIANCE_TOLERANCE = 1e-24


def grouped_least_squares(
    df: DataFrame, by: Sequence[str], features: Mapping[str, str], target: str
) -> DataFrame:
    """Return `observations`, `intercept`, one coefficient per feature, and `r_squared` per group.

    Rows are aggregated to means and covariances on the map side. The normal equations are then
    solved by Gaussian elimination, using column expressions on each group's single row. All
    estimates are null if the fit is not unique. `r_squared` is also null if the target is constant.
    """
    variables = [*features.values(), target]
    y = len(features)
    indexes = range(len(variables))
    equations = aggregate_by(
        df,
        by,
        observations="count(*)",
        **{f"mean_{i}": f"avg({variables[i]})" for i in indexes},
        **{
            f"variance_{i}": f"covar_pop({variables[i]}, {variables[i]})"
            for i in indexes
        },
        **{
            f"c_{i}_{j}": f"covar_pop({variables[i]}, {variables[j]})"
            for i, j in combinations_with_replacement(indexes, 2)
        },
    )
    for pivot in range(y):
        # A near-zero pivot becomes null, which propagates to every estimate.
        noise_floor = f"{ZERO_VARIANCE_TOLERANCE} * (1 + mean_{pivot} * mean_{pivot})"
        threshold = (
            f"greatest({COLLINEARITY_TOLERANCE} * variance_{pivot}, {noise_floor})"
        )
        safe_pivot = f"IF(c_{pivot}_{pivot} > {threshold}, c_{pivot}_{pivot}, NULL)"
        submatrix = {
            f"c_{i}_{j}": f"c_{i}_{j} - c_{pivot}_{i} * c_{pivot}_{j} / {safe_pivot}"
            for i, j in combinations_with_replacement(indexes[pivot + 1 :], 2)
        }
        equations = derive(equations, **submatrix, **{f"pivot_{pivot}": safe_pivot})

    feature_names = list(features)
    for i in reversed(range(y)):
        solved_terms = "".join(
            f" - c_{i}_{j} * {feature_names[j]}" for j in range(i + 1, y)
        )
        equations = derive(
            equations, **{feature_names[i]: f"(c_{i}_{y}{solved_terms}) / pivot_{i}"}
        )
    mean_terms = " + ".join(
        f"{name} * mean_{i}" for i, name in enumerate(feature_names)
    )
    return equations.selectExpr(
        *by,
        "observations",
        f"mean_{y} - ({mean_terms}) AS intercept",
        *feature_names,
        f"IF(variance_{y} > {ZERO_VARIANCE_TOLERANCE} * (1 + mean_{y} * mean_{y}),"
        f" 1 - c_{y}_{y} / variance_{y}, NULL) AS r_squared",
    )
