"""Batched conjugate gradient solver for large sparse linear systems.

Each system must be symmetric positive definite. Convergence takes about 20 passes over the matrix,
where simple fixed-point iteration would need hundreds. This is the Chronopoulos and Gear (1989)
variant, which computes all of an iteration's dot products in one aggregation.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.lineage import Scratch
from hoopmart.operators.projection import derive


class _StepScalars(NamedTuple):
    """Per-system scalars: squared preconditioned residual norm, step length (alpha), momentum (beta)."""

    energy: float
    length: float
    momentum: float


def solve(
    equations_df: DataFrame,
    system: str,
    unknown: str,
    matvec: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    *,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve each system and add a `solution` column.

    `equations_df` has one row per unknown, with its right-hand side `target` and matrix `diagonal`.
    `system` is a low-cardinality integer column, such as a season, and all other columns except
    `unknown` must be numeric. `matvec` takes the equations with a `value` column and returns rows
    of `system`, `unknown` and `product` that sum to the matrix-vector product.

    On convergence, every residual is within `tolerance` times its diagonal. A system stops updating
    once it converges, so systems do not affect each other. The result is stored in `scratch`.
    """
    key_cols, step_scalars = [system, unknown], {}
    initial_df = derive(
        equations_df,
        solution="0D",
        residual="double(target)",
        direction="0D",
        image="0D",
    )
    state_df = checkpoint_df = scratch.write(initial_df)
    for _ in range(max_steps):
        # Union the state with the product terms before aggregating to avoid joining it back.
        terms_df = matvec(derive(state_df, value="residual / diagonal"))
        combined_df = state_df.unionByName(terms_df, allowMissingColumns=True)
        sum_exprs = {
            name: f"sum({name})" for name in combined_df.columns if name not in key_cols
        }
        checkpoint_df = scratch.write(
            aggregate_by(combined_df, key_cols, **sum_exprs), replacing=checkpoint_df
        )
        unconverged = [
            row
            for row in _collect_convergence_stats(checkpoint_df, system)
            if row.worst_error > tolerance
        ]
        if not unconverged:
            return checkpoint_df.select(*equations_df.columns, "solution")
        step_scalars = {
            row[system]: _compute_step_scalars(row, step_scalars.get(row[system]))
            for row in unconverged
        }
        state_df = _apply_step(checkpoint_df, system, step_scalars)
    raise RuntimeError(
        f"The solution is not within {tolerance} after {max_steps} steps"
    )


def _collect_convergence_stats(state_df: DataFrame, system: str) -> list[Row]:
    """Collect each system's maximum error and the two dot products needed for the next step."""
    return aggregate_by(
        derive(state_df, error="residual / diagonal"),
        [system],
        worst_error="max(abs(error))",
        energy="sum(error * residual)",
        curvature="sum(error * product)",
    ).collect()


def _compute_step_scalars(stats: Row, previous: _StepScalars | None) -> _StepScalars:
    if previous is None:
        return _StepScalars(stats.energy, stats.energy / stats.curvature, 0.0)
    momentum = stats.energy / previous.energy
    step_length = stats.energy / (
        stats.curvature - momentum * stats.energy / previous.length
    )
    return _StepScalars(stats.energy, step_length, momentum)


def _apply_step(
    state_df: DataFrame, system: str, step_scalars: dict[int, _StepScalars]
) -> DataFrame:
    """Update the search `direction` and its matrix product `image`, then the solution and residual."""
    map_entries = ", ".join(
        f"{system_id}, array({step.length!r}D, {step.momentum!r}D)"
        for system_id, step in step_scalars.items()
    )
    scalars_expr = (
        f"coalesce(try_element_at(map({map_entries}), {system}), array(0D, 0D))"
    )
    updated_df = derive(
        state_df,
        length=f"{scalars_expr}[0]",
        direction=f"residual / diagonal + {scalars_expr}[1] * direction",
        image=f"product + {scalars_expr}[1] * image",
    )
    return derive(
        updated_df,
        solution="solution + length * direction",
        residual="residual - length * image",
    ).drop("length", "product")
