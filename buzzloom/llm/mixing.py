"""Resample a corpus to meet token targets using entropy balancing (Hainmueller, Political Analysis 2012).

Among all sampling rates that meet the targets, exponential tilting minimizes the per-token KL divergence from the
original corpus: a document's rate is exp of the sum of the Lagrange multipliers of the constraints it matches.
The multipliers are found by running Newton's method on the convex dual, with the gradient and Hessian aggregated
in Spark. Documents with the same values in all constrained columns form a cell (stratum) and share a rate, so each
iteration scans only the per-cell totals. Document text is never shuffled if the cell table is small enough to
broadcast.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from buzzloom.llm.corpus import (
    broadcast_if_small,
    stage,
    unique_column_name,
    word_count,
)

# Maximum number of distinct values per constrained column, since their multipliers are broadcast.
MAX_CONSTRAINTS = 1_000_000

_MAX_STEPS, _TOLERANCE = 60, 1e-7
_BUCKET_SHIFT = 52

Targets = Mapping[str, Mapping[Hashable, float]]


class _DualObjective(NamedTuple):
    """Value, gradient and sparse Hessian (in COO format) of the dual objective at a given set of multipliers."""

    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    entries: np.ndarray


class CorpusMixer:
    """Resample documents to meet per-value token targets on the `by` columns, treating null as a regular value.

    `size` is an expression for a document's token count. It defaults to the word count, which is 0 for null text.
    Each document is sampled at most `max_copies` times.
    """

    def __init__(
        self,
        docs: DataFrame,
        by: Sequence[str],
        size: Column | None = None,
        max_copies: int = 3,
    ):
        self._docs = docs
        self._by = list(by)
        self._max_copies = max_copies
        self._size = (
            word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
        )
        doc_hash = F.xxhash64("doc_id", "text")
        self._sizes = stage(
            docs.select(
                F.struct(*by).alias("cell"),
                self._size.alias("size"),
                doc_hash.alias("draw"),
            )
        )
        self._cells = stage(
            self._sizes.groupBy("cell").agg(F.sum("size").alias("tokens"))
        )

    def sizes(self, column: str) -> dict[Hashable, int]:
        """Return the total token count for each distinct value of `column`."""
        totals = self._cells.groupBy(F.col("cell")[column]).agg(F.sum("tokens"))
        if totals.count() > MAX_CONSTRAINTS:
            raise ValueError(
                f"{column} has more than {MAX_CONSTRAINTS} values; group them before mixing"
            )
        return dict(totals.collect())

    def plan(self, targets: Targets, seed: int = 0) -> DataFrame:
        """Build a sampling plan by adding each row's `size`, sampling `rate` and integer number of `copies`.

        `targets[column][value]` is the target token count; values without a target contribute no tilt. Infeasible
        targets raise a ValueError. Within each cell, the fractional part of the rate is met by giving documents one
        extra copy, in order of a hash of id, text and seed. The plan is therefore deterministic, and each cell's
        token count is off by at most half a document. Duplicate rows are counted separately and get the same number
        of copies.
        """
        thresholds = broadcast_if_small(stage(self._round(self._rates(targets), seed)))
        tmp_col = unique_column_name(self._docs, "_cell")
        cell = F.col(tmp_col)
        df = self._docs.join(
            thresholds.select(F.struct("*").alias(tmp_col)),
            F.struct(*self._by) == cell["cell"],
        )
        has_extra_copy = (
            F.xxhash64(F.xxhash64("doc_id", "text"), F.lit(seed)) <= cell["last_draw"]
        )
        copies = F.floor(cell["rate"]) + F.when(has_extra_copy, 1).otherwise(0)
        return df.withColumns(
            {"size": self._size, "rate": cell["rate"], "copies": copies.cast("int")}
        ).drop(tmp_col)

    def _rates(self, targets: Targets) -> DataFrame:
        """Solve for each cell's sampling `rate` using Newton's method with backtracking line search."""
        if targets.keys() != set(self._by):
            raise ValueError(f"targets are needed for exactly the columns {self._by}")
        target_tokens = np.array(
            [
                tokens
                for col_targets in targets.values()
                for tokens in col_targets.values()
            ],
            float,
        )
        multipliers = np.zeros(len(target_tokens))
        dual = self._dual(targets, target_tokens, multipliers)
        step_size = 1.0
        if (
            target_tokens
            > self._max_copies * (dual.gradient + target_tokens) * (1 + _TOLERANCE)
        ).any():
            raise ValueError(
                f"some target needs more than {self._max_copies} copies of its documents"
            )
        for _ in range(_MAX_STEPS):
            if (np.abs(dual.gradient) <= _TOLERANCE * target_tokens).all():
                return self._tilted(targets, multipliers).select(
                    "cell", "tokens", "rate"
                )
            step = step_size * _newton_step(dual)
            candidate = self._dual(targets, target_tokens, multipliers + step)
            if (
                candidate.value
                <= dual.value
                + 1e-4 * (dual.gradient @ step)
                + 1e-12 * target_tokens.sum()
            ):
                multipliers = multipliers + step
                dual = candidate
                step_size = 1.0
            else:
                step_size /= 2
        raise ValueError(
            f"the targets contradict each other, or need more than {self._max_copies} copies"
        )

    def _tilted(self, targets: Targets, multipliers: np.ndarray) -> DataFrame:
        """Return the cells with their constraint index for each column (`at0`, ...), `tilt` and `rate`."""
        cells = self._cells.withColumn("tilt", F.lit(0.0))
        offset = 0
        for i, (column, col_targets) in enumerate(targets.items()):
            indices = offset + np.arange(len(col_targets))
            tilts = np.where(
                np.array(list(col_targets.values())) > 0, multipliers[indices], -np.inf
            )
            keys = pa.array(
                list(col_targets),
                to_arrow_type(self._docs.select(column).schema[0].dataType),
            )
            lookup = cells.sparkSession.createDataFrame(
                pa.table({"value": keys, f"at{i}": indices, "own": tilts})
            )
            cells = cells.join(
                F.broadcast(lookup),
                F.col("cell")[column].eqNullSafe(F.col("value")),
                "left",
            )
            cells = cells.withColumn("tilt", F.expr("tilt + coalesce(own, 0)")).drop(
                "value", "own"
            )
            offset += len(col_targets)
        return cells.withColumn(
            "rate", F.least(F.exp("tilt"), F.lit(float(self._max_copies)))
        )

    def _dual(
        self, targets: Targets, target_tokens: np.ndarray, multipliers: np.ndarray
    ) -> _DualObjective:
        """Evaluate the dual and its derivatives in one pass over the cells, aggregating by constraint pair."""
        pairs = [
            F.struct(
                F.expr(f"coalesce(at{i}, -1) AS one"),
                F.expr(f"coalesce(at{j}, -1) AS other"),
            )
            for i, j in combinations_with_replacement(range(len(targets)), 2)
        ]
        # Extend the dual linearly once the rate reaches the max_copies cap.
        excess = F.greatest(F.col("tilt") - math.log(self._max_copies), F.lit(0.0))
        tokens = F.expr("tokens * rate")
        terms = {
            "value": tokens * (1 + excess),
            "slope": tokens,
            "curvature": F.when(excess == 0, tokens).otherwise(0.0),
        }
        cells = (
            self._tilted(targets, multipliers)
            .withColumns(terms)
            .select(F.inline(F.array(*pairs)), *terms)
        )
        totals = cells.groupBy("one", "other").sum(*terms).toArrow()
        rows, cols, value, slope, curvature = (
            column.to_numpy() for column in totals.columns
        )

        on_diagonal = (rows >= 0) & (rows == cols)
        off_diagonal = (rows >= 0) & (cols > rows)
        return _DualObjective(
            value.sum() / len(pairs) - multipliers @ target_tokens,
            np.bincount(rows[on_diagonal], slope[on_diagonal], len(target_tokens))
            - target_tokens,
            np.concatenate([rows[on_diagonal], rows[off_diagonal], cols[off_diagonal]]),
            np.concatenate([rows[on_diagonal], cols[off_diagonal], rows[off_diagonal]]),
            np.concatenate(
                [
                    curvature[on_diagonal],
                    curvature[off_diagonal],
                    curvature[off_diagonal],
                ]
            ),
        )

    def _round(self, rates: DataFrame, seed: int) -> DataFrame:
        """Return each cell's `rate` and `last_draw`, the inclusive hash threshold for an extra copy.

        Token counts are first aggregated into 4,096 buckets by hash range. Hashes are sorted only within the bucket
        that exhausts the cell's extra token budget, so no task has to sort a large cell.
        """
        hashed = self._sizes.withColumn("draw", F.xxhash64("draw", F.lit(seed)))
        hashed = hashed.withColumn("bucket", F.shiftright("draw", _BUCKET_SHIFT))

        def sum_preceding_tokens(order_col: str) -> Column:
            return F.sum("size").over(
                Window.partitionBy("cell").orderBy(order_col)
            ) - F.col("size")

        buckets = (
            hashed.groupBy("cell", "bucket")
            .agg(F.sum("size").alias("size"))
            .join(rates, "cell")
        )
        budget = F.round(F.expr("(rate - floor(rate)) * tokens")).cast(
            "long"
        ) - sum_preceding_tokens("bucket")
        cutoffs = (
            buckets.withColumn("left", budget)
            .where("left > 0 AND left <= size")
            .select("cell", "bucket", "left")
        )
        cutoff_docs = hashed.join(
            broadcast_if_small(stage(cutoffs)), ["cell", "bucket"]
        )
        hashes = cutoff_docs.groupBy("cell", "left", "draw").agg(
            F.sum("size").alias("size")
        )
        hashes = hashes.withColumn(
            "taken", sum_preceding_tokens("draw") + F.col("size") / 2 <= F.col("left")
        )
        threshold = F.expr(
            "coalesce(max(draw) FILTER (WHERE taken), try_subtract(min(draw), 1)) AS last_draw"
        )
        return rates.select("cell", "rate").join(
            hashes.groupBy("cell").agg(threshold), "cell", "left"
        )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a sampling plan `copies` times, adding a zero-based `copy` index."""
    return plan.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def compute_capped_targets(
    sizes: Mapping[Hashable, int],
    weights: Mapping[Hashable, float],
    token_budget: float,
    max_copies: int = 3,
) -> dict[Hashable, float]:
    """Allocate tokens by weight, capping each target at `max_copies` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_keys = [key for key in sizes if weights.get(key, 0) > 0]
    remaining_weight = sum(weights[key] for key in weighted_keys)
    for key in sorted(weighted_keys, key=lambda k: sizes[k] / weights[k]):
        targets[key] = min(
            token_budget * weights[key] / remaining_weight,
            float(max_copies * sizes[key]),
        )
        token_budget = token_budget - targets[key]
        remaining_weight = remaining_weight - weights[key]
    return targets


def _newton_step(dual: _DualObjective) -> np.ndarray:
    """Solve Hessian * step = -gradient using the preconditioned conjugate gradient method.

    Half the absolute gradient is added to the diagonal as damping. This bounds the step where the dual is flat and
    vanishes at the solution, preserving quadratic convergence.
    """
    n = len(dual.gradient)
    on_diagonal = dual.rows == dual.columns
    diagonal = np.bincount(dual.rows[on_diagonal], dual.entries[on_diagonal], n)
    damping = np.abs(dual.gradient) / 2 + 1e-9 * (diagonal + 1)
    step, residual = np.zeros(n), -dual.gradient
    direction = residual / (diagonal + damping)
    rho = initial_rho = residual @ direction
    for _ in range(2 * n):
        if rho <= 1e-20 * initial_rho:
            break
        hessian_product = (
            np.bincount(dual.rows, dual.entries * direction[dual.columns], n)
            + damping * direction
        )
        alpha = rho / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        precond_residual = residual / (diagonal + damping)
        direction = precond_residual + (residual @ precond_residual) / rho * direction
        rho = residual @ precond_residual
    return step
