"""Minimum covariance determinant (MCD) estimation for many groups of any size (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the fraction of a group's points whose covariance has the smallest
determinant, which makes it robust to outliers. Random blocks of each group are fitted in separate tasks to get an
initial estimate. Concentration steps (C-steps) then run over all points: Spark aggregates their moments into narrow
distance bins (shells), and the innermost bins give the next estimate. No group has to be collected on a single node.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.corpus import broadcast_if_small, stage

BLOCK_POINTS = 4096
_SHELLS_PER_UNIT = 64
_MAX_STEPS, _TOLERANCE = 30, 5e-3
_MODEL_SCHEMA = "centre ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_determinant DOUBLE"


class RobustCovariance:
    """MCD estimator fitted on the `support` fraction of each group. Points `x` have the same length as `resolution`.

    The squared `resolution` values are added to the variances. They set the scale below which differences are
    negligible, and keep the covariance non-singular when most points are identical.
    """

    def __init__(self, resolution: Sequence[float], support: float = 0.75):
        self._floor = np.diag(np.square(resolution))
        self._support = support
        self._size = len(resolution)
        self._lower = np.tril_indices(self._size)

    def fit(self, points: DataFrame, min_points: int) -> DataFrame:
        """Fit a reweighted `model` for each `group` with at least `min_points` points.

        `points` must be materialized and have a random `draw` column.
        """
        group_sizes = stage(
            points.groupBy("group").count().filter(F.col("count") >= min_points)
        )
        block_id = F.pmod("draw", F.ceil(F.col("count") / BLOCK_POINTS))
        blocks = (
            points.distinct()
            .join(broadcast_if_small(group_sizes), "group")
            .withColumn("block", block_id)
        )
        block_moments = self._fit_blocks(blocks)
        pooled_moments = F.array(
            *(F.avg(F.col("moments")[i]) for i in range(len(self._terms())))
        )
        models = stage(
            self._models(
                block_moments.groupBy("group").agg(pooled_moments.alias("moments")),
                self._support,
            )
        )

        for _ in range(_MAX_STEPS):
            models = stage(
                self._models(
                    self._concentrate(self._measured(points, models)), self._support
                )
            )
            if models.filter(
                F.col("before") - F.col("model.log_determinant") > _TOLERANCE
            ).isEmpty():
                break

        # Reweighting step: compute the final estimate from all inliers of the raw estimate.
        inliers = self._measured(points, models).filter(
            F.col("distance") <= chi_square_quantile(0.975, self._size)
        )
        moments = inliers.groupBy("group").agg(
            F.array(*map(F.avg, self._terms())).alias("moments")
        )
        return stage(self._models(moments, 0.975))

    def squared_distance(self, x: str, model: str) -> Column:
        """Return the squared Mahalanobis distance of the point in column `x` under the model in column `model`."""
        terms_by_axis = [[] for _ in range(self._size)]
        for i, (axis, column) in enumerate(zip(*self._lower)):
            terms_by_axis[axis].append(
                f"{model}.whitening[{i}] * ({x}[{column}] - {model}.centre[{column}])"
            )
        return F.expr(
            " + ".join(f"pow({' + '.join(terms)}, 2)" for terms in terms_by_axis)
        )

    def _terms(self) -> list[Column]:
        """Return the coordinates and their pairwise products, whose means are the first and second moments."""
        x = F.col("x")
        return [x[i] for i in range(self._size)] + [
            x[int(i)] * x[int(j)] for i, j in zip(*self._lower)
        ]

    def _measured(self, points: DataFrame, models: DataFrame) -> DataFrame:
        points_with_models = points.join(broadcast_if_small(models), "group")
        return points_with_models.withColumn(
            "distance", self.squared_distance("x", "model")
        )

    def _concentrate(self, scored_points: DataFrame) -> DataFrame:
        """Compute the moments of each group's nearest points. The shell at the support cutoff gets a partial weight."""
        shell = F.floor(F.log1p("distance") * _SHELLS_PER_UNIT).alias("shell")
        shells = scored_points.groupBy(
            "group", F.col("model.log_determinant").alias("before"), shell
        ).agg(
            F.count("*").alias("points"),
            F.array(*map(F.sum, self._terms())).alias("sums"),
        )
        window = Window.partitionBy("group")
        excess_points = F.sum("points").over(
            window.orderBy("shell")
        ) - self._support * F.sum("points").over(window)
        weighted = shells.withColumn(
            "weight", F.least(1 - excess_points / F.col("points"), F.lit(1.0))
        ).filter("weight > 0")
        moments = (
            F.expr(f"sum(weight * sums[{i}]) / sum(weight * points)")
            for i in range(len(self._terms()))
        )
        return weighted.groupBy("group", "before").agg(
            F.array(*moments).alias("moments")
        )

    def _models(self, group_moments: DataFrame, share: float) -> DataFrame:
        """Build each group's `model` from the `moments` of its innermost `share`, applying a consistency correction."""
        num_dims = self._size
        lower_indices = self._lower
        regularizer = self._floor
        consistency_factor = share / chi_square_cdf(
            chi_square_quantile(share, num_dims), num_dims + 2
        )

        @F.arrow_udf(_MODEL_SCHEMA)
        def build_model(column: pa.Array) -> pa.Array:
            moments = column.flatten().to_numpy().reshape(len(column), -1)
            centres = moments[:, :num_dims]
            second_moments = np.zeros((len(column), num_dims, num_dims))
            second_moments[:, *lower_indices] = second_moments[
                :, *lower_indices[::-1]
            ] = moments[:, num_dims:]
            covariances = (
                consistency_factor
                * (second_moments - centres[:, :, None] * centres[:, None, :])
                + regularizer
            )
            return arrays.struct_array(
                centre=pa.array(centres.tolist()),
                whitening=pa.array(
                    np.linalg.inv(np.linalg.cholesky(covariances))[
                        :, *lower_indices
                    ].tolist()
                ),
                log_determinant=np.linalg.slogdet(covariances)[1],
            )

        return group_moments.withColumn("model", build_model("moments")).drop("moments")

    def _fit_blocks(self, blocks: DataFrame) -> DataFrame:
        """Compute the `moments` of each block's support points."""
        support = self._support
        lower_indices = self._lower
        regularizer = self._floor

        def fit_block(block: pa.Table) -> pa.Table:
            x = (
                block.sort_by("draw")["x"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(block), -1)
            )
            subset = _select_support_points(x, math.ceil(support * len(x)), regularizer)
            moments = np.concatenate(
                [subset.mean(axis=0), (subset.T @ subset)[lower_indices] / len(subset)]
            )
            return pa.table({"group": block["group"][:1], "moments": [moments]})

        return blocks.groupBy("group", "block").applyInArrow(
            fit_block, "group STRING, moments ARRAY<DOUBLE>"
        )


def _select_support_points(
    x: np.ndarray, count: int, regularizer: np.ndarray
) -> np.ndarray:
    """Run C-steps from two initial subsets and return the result with the smaller covariance determinant.

    The initial subsets are the points nearest the median and the full set of points.
    """

    def select_nearest(distances: np.ndarray) -> np.ndarray:
        return x[np.sort(np.argsort(distances, kind="stable")[:count])]

    def estimate_covariance(subset: np.ndarray) -> np.ndarray:
        return np.cov(subset.T, bias=True) + regularizer

    def run_c_steps(subset: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_STEPS):
            deviations = x - subset.mean(axis=0)
            previous = subset
            subset = select_nearest(
                (
                    deviations @ np.linalg.inv(estimate_covariance(subset)) * deviations
                ).sum(axis=1)
            )
            if np.array_equal(previous, subset):
                break
        return subset

    median_deviations = x - np.median(x, axis=0)
    robust_variances = (
        1.4826 * np.median(np.abs(median_deviations), axis=0)
    ) ** 2 + regularizer.diagonal()
    initial_subsets = (
        select_nearest((median_deviations**2 / robust_variances).sum(axis=1)),
        x,
    )
    return min(
        map(run_c_steps, initial_subsets),
        key=lambda subset: np.linalg.slogdet(estimate_covariance(subset))[1],
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    powers = (shape + k for k in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
