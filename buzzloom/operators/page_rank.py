"""Weighted PageRank using iterative joins.

Teleportation and dangling nodes both distribute rank uniformly, so the ranks are proportional to the solution
of x = 1 + A x, where A is the damped transition matrix. This form needs no global sum between steps.

Each node tracks its current `rank` and a residual: rank it has received but not yet accumulated and
propagated. If no residual exceeds e, no node's relative error does. A step shrinks the residuals only by the
damping factor, so each pass runs several steps and continues from the linear combination of their results with
the smallest residual (reduced rank extrapolation; Sidi, 2008). This eliminates most of the steps.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.operators.joins import look_up
from buzzloom.storage.workspace import materialize, materialize_with_metrics

_STEPS_PER_PASS = 6
# Column names for the residual at the start of a pass and after each of its steps.
_RESIDUALS = [f"residual{step}" for step in range(_STEPS_PER_PASS + 1)]
_LAST_STEP_ONLY = np.eye(len(_RESIDUALS))[-1]


def page_rank(
    edges: DataFrame, group_col: str, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the `rank` of each `node` per group, for a small number of groups. Each group's ranks sum to 1.

    `edges` has one row per `source` and `target` with their `weight`. Each rank's relative error from the
    fixed point is at most `tolerance`.
    """
    transitions_df = materialize(_build_transition_edges(edges, group_col, damping))
    state = transitions_df.filter("share IS NULL").selectExpr(
        group_col, "node", "0D AS rank", f"1D AS {_RESIDUALS[0]}"
    )
    dot_products = F.expr(
        f"array({', '.join(f'sum({left} * {right})' for left in _RESIDUALS for right in _RESIDUALS)})"
    )
    abs_residual = F.abs(_RESIDUALS[-1])

    extrapolate, prev_residual_norm = True, np.inf
    while True:
        for step in range(1, len(_RESIDUALS)):
            state = _propagate_residual(state, transitions_df, group_col, step)
        state, metrics = materialize_with_metrics(
            state,
            products=dot_products,
            worst=F.max(abs_residual),
            size=F.sum(abs_residual),
        )
        # Normalizing the ranks to sum to 1 can double the relative error.
        if (metrics["worst"] or 0) <= tolerance / (2 + tolerance):
            break
        # Fall back to plain iteration, which always converges, if extrapolation stalls.
        extrapolate = extrapolate and metrics["size"] < prev_residual_norm * damping
        prev_residual_norm = metrics["size"]
        state = _combine_steps(
            state,
            (
                _least_residual_weights(metrics["products"])
                if extrapolate
                else _LAST_STEP_ONLY
            ),
        )

    ranks_df = _combine_steps(state, _LAST_STEP_ONLY)
    totals_df = ranks_df.groupBy(group_col).agg(F.sum("rank").alias("total"))
    return ranks_df.join(F.broadcast(totals_df), group_col).selectExpr(
        group_col, "node", "rank / total AS rank"
    )


def _build_transition_edges(
    edges: DataFrame, group_col: str, damping: float
) -> DataFrame:
    """Return edges with their damped transition probability (`share`), plus a null-`share` self-loop per node."""
    out_weights_df = edges.groupBy(group_col, "source").agg(
        F.sum("weight").alias("sent")
    )
    probability = (F.col("weight") * damping / F.col("sent")).alias("share")
    transitions_df = look_up(edges, out_weights_df, [group_col, "source"]).select(
        group_col, F.col("source").alias("node"), "target", probability
    )
    nodes_df = edges.selectExpr(
        group_col, "explode(array(source, target)) AS node"
    ).distinct()
    return transitions_df.unionByName(
        nodes_df.withColumn("target", F.col("node")), allowMissingColumns=True
    )


def _propagate_residual(
    state: DataFrame, transitions_df: DataFrame, group_col: str, step: int
) -> DataFrame:
    """Add the residual column for `step`. Self-loops carry each node's state forward, so `state` is read once."""
    state_exprs = (
        f"sum({name}) FILTER (WHERE share IS NULL) AS {name}"
        for name in ("rank", *_RESIDUALS[:step])
    )
    residual_expr = (
        f"coalesce(sum(share * {_RESIDUALS[step - 1]}), 0) AS {_RESIDUALS[step]}"
    )
    contributions_df = look_up(transitions_df, state, [group_col, "node"], "inner")
    return contributions_df.groupBy(group_col, F.col("target").alias("node")).agg(
        *map(F.expr, (*state_exprs, residual_expr))
    )


def _least_residual_weights(dot_products: list[float]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the L2 norm of the combined residual."""
    gram = np.reshape(dot_products, (len(_RESIDUALS), -1))
    weights = np.linalg.solve(gram + 1e-10 * np.diag(np.diag(gram)), np.ones(len(gram)))
    return weights / weights.sum()


def _combine_steps(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the weighted combination of a pass's steps. The rank after a step includes all earlier residuals."""

    def combine_residuals(coefficients: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{coefficient:.17e} * {name}"
                for coefficient, name in zip(coefficients, _RESIDUALS)
            )
        )

    updated_cols = {
        "rank": F.col("rank") + combine_residuals(1 - np.cumsum(weights)),
        _RESIDUALS[0]: combine_residuals(weights),
    }
    return state.withColumns(updated_cols).drop(*_RESIDUALS[1:])
