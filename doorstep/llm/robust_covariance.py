"""Robust Mahalanobis distances per group, using the minimum covariance determinant (MCD).

The MCD is the mean and covariance of the most concentrated subset of a group, so outliers cannot
mask themselves by inflating it. It is fitted with the concentration steps (C-steps) of Rousseeuw
and Van Driessen (1999): select the points nearest to the current estimate and refit on them.

Each step processes all groups in a single scan. The scan aggregates moments by group and narrow
distance bin, so the nearest points can then be selected from a few hundred rows per group,
regardless of group size.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    hypot,
    isnull,
    lit,
    log2,
    percentile,
    posexplode,
    rint,
    xxhash64,
)

from doorstep.llm.corpus import store
from doorstep.operators.joins import broadcast_if_small, union_by_name

_RINGS_PER_DOUBLING = 16
# A group has converged once a step reduces its log-determinant by less than this.
_TOLERANCE = 0.02


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3
    )


class RobustEstimates:
    """MCD estimates of the `features` for each group in `df`.

    Estimates are fitted on all rows matching `fit_condition`, with `support_fraction` of them
    forming the MCD support. The squares of `min_scales` are added to the variances, which keeps the
    covariance nonsingular when most of a group is identical. `df` is read several times, so it
    should be materialised.

    Each group's estimate is shrunk towards that of its parent group, which omits the last of the
    `group_cols`, and so on up to the whole table. A group of n rows gives its own estimate the
    weight n / (n + `prior_rows`). The two are averaged as precision matrices, so a few scattered
    rows can neither inflate the covariance much nor shift the mean far.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[Column],
        min_scales: Sequence[float],
        group_cols: Sequence[str],
        fit_condition: Column,
        support_fraction: float,
        prior_rows: float,
    ):
        null_flags = [isnull(name) for name in group_cols]
        level_keys = [
            xxhash64(lit(n), *group_cols[:n], *null_flags[:n])
            for n in range(len(group_cols) + 1)
        ]
        self._placing = {
            "point": array(lit(1.0), *features),
            "narrowest": level_keys[-1],
        }
        self._distance = _squared_mahalanobis_distance(len(features)).alias(
            "squared_distance"
        )
        points = df.where(fit_condition).withColumns(
            self._placing | {"nested": array(level_keys)}
        )
        points = store(points.select("point", "narrowest", "nested"))
        cohort_points = points.select("point", explode("nested").alias("cohort"))
        estimates = _fit_mcd(cohort_points, np.array(min_scales), support_fraction)

        def apply_shrinkage(hierarchy: pd.DataFrame) -> pd.DataFrame:
            return _shrink_estimates(hierarchy, prior_rows)

        hierarchies = points.select("narrowest", "nested").distinct()
        hierarchies = hierarchies.select(
            "narrowest", posexplode("nested").alias("level", "cohort")
        )
        hierarchies = hierarchies.join(estimates, "cohort").groupBy("narrowest")
        schema = "narrowest long, whitener array<array<double>>"
        models = store(hierarchies.applyInPandas(apply_shrinkage, schema))
        self._models = broadcast_if_small(
            models, models.count() * _estimate_model_bytes(len(features))
        )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add `squared_distance`, each row's squared Mahalanobis distance within its group.

        The distance is null for groups in which no row matched `fit_condition`.
        """
        points = df.withColumns(self._placing).join(self._models, "narrowest", "left")
        return points.select(*df.columns, self._distance)


def _estimate_model_bytes(dimensions: int) -> int:
    return 8 * (dimensions + 3) ** 2


def _squared_mahalanobis_distance(dimensions: int) -> Column:
    """Map (1, features) to independent z-scores with the triangular `whitener`; sum the squares."""
    z_scores = (
        " + ".join(f"whitener[{i}][{j}] * point[{j}]" for j in range(i + 2))
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({z_score}, 2)" for z_score in z_scores))


def _fit_mcd(
    cohort_points: DataFrame, min_scales: np.ndarray, support_fraction: float
) -> DataFrame:
    """Return each cohort's `size` and MCD `mean` and `covariance`.

    Determinants are bounded below, so every cohort converges.
    """
    dimensions = len(min_scales)
    index_pairs = combinations_with_replacement(range(dimensions + 1), 2)
    moments = expr(
        f"array({', '.join(f'sum(point[{i}] * point[{j}])' for i, j in index_pairs)})"
    )
    distance_bin = floor(
        _RINGS_PER_DOUBLING * log2(_squared_mahalanobis_distance(dimensions) + 0.01)
    )
    estimate_schema = "size double, mean array<double>, covariance array<array<double>>, settled boolean"

    def run_step(bins: pd.DataFrame) -> pd.DataFrame:
        return _run_concentration_step(bins, min_scales, support_fraction)

    active = store(_compute_initial_estimates(cohort_points, min_scales))
    converged, active_count = [], active.count()
    while active_count or not converged:
        updated = store(
            cohort_points.join(
                broadcast_if_small(
                    active, active_count * _estimate_model_bytes(dimensions)
                ),
                "cohort",
            )
            .groupBy("cohort", "log_det", distance_bin.alias("ring"))
            .agg(moments.alias("moments"))
            .groupBy("cohort")
            .applyInPandas(run_step, f"{active.schema.toDDL()}, {estimate_schema}")
        )
        converged.append(updated.where("settled"))
        active = updated.where("NOT settled").select(active.columns)
        active_count = active.count()
    return union_by_name(converged).select("cohort", "size", "mean", "covariance")


def _compute_initial_estimates(
    cohort_points: DataFrame, min_scales: np.ndarray
) -> DataFrame:
    """Initialise from medians and interquartile ranges, quantising values to limit cardinality."""
    quartile_aggs, whitener = [], []
    for n, min_scale in enumerate(min_scales.tolist(), start=1):
        grid_step = min_scale / 4
        quartiles = col(f"quartiles_{n}")
        quantised = rint(col("point")[n] / grid_step)
        quartile_aggs.append(
            percentile(quantised, [0.25, 0.5, 0.75]).alias(f"quartiles_{n}")
        )
        scale = hypot(
            (quartiles[2] - quartiles[0]) * (grid_step / 1.349), lit(min_scale)
        )
        whitener.append(
            array(-grid_step * quartiles[1] / scale, *[lit(0.0)] * (n - 1), 1 / scale)
        )
    return (
        cohort_points.groupBy("cohort")
        .agg(*quartile_aggs)
        .select(
            "cohort", array(whitener).alias("whitener"), lit(np.inf).alias("log_det")
        )
    )


def _run_concentration_step(
    bins: pd.DataFrame, min_scales: np.ndarray, support_fraction: float
) -> pd.DataFrame:
    """Refit one cohort on its nearest distance bins, weighting the boundary bin fractionally."""
    dimensions = len(min_scales)
    moment_sums = np.stack(bins.sort_values("ring")["moments"])
    bin_sizes = moment_sums[:, 0]
    support_size = max(round(support_fraction * bin_sizes.sum()), 1)
    weights = np.clip(
        (support_size - (bin_sizes.cumsum() - bin_sizes)) / bin_sizes, 0, 1
    )
    moments = np.zeros((dimensions + 1, dimensions + 1))
    moments[np.triu_indices(dimensions + 1)] = (
        weights @ moment_sums / (weights @ bin_sizes)
    )
    moments += np.triu(moments, 1).T

    mean = moments[0, 1:]
    scatter = (moments[1:, 1:] - np.outer(mean, mean)) * _consistency_factor(
        support_fraction, dimensions
    )
    covariance = scatter + np.diag(min_scales**2)
    log_det = np.linalg.slogdet(covariance).logabsdet
    model = {
        "cohort": bins["cohort"].iloc[0],
        "whitener": _compute_whitening_matrix(mean, covariance),
        "log_det": log_det,
        "size": bin_sizes.sum(),
        "mean": mean.tolist(),
        "covariance": covariance.tolist(),
        "settled": log_det > bins["log_det"].iloc[0] - _TOLERANCE,
    }
    return pd.DataFrame([model])


def _shrink_estimates(hierarchy: pd.DataFrame, prior_rows: float) -> pd.DataFrame:
    """Build one group's model by shrinking each level's estimate towards its parent, top down."""
    precision = precision_weighted_mean = 0
    for _, estimate in hierarchy.sort_values("level").iterrows():
        weight = (
            estimate["size"] / (estimate["size"] + prior_rows)
            if estimate["level"]
            else 1
        )
        level_precision = np.linalg.inv(np.stack(estimate["covariance"]))
        precision = weight * level_precision + (1 - weight) * precision
        precision_weighted_mean = (
            weight * level_precision @ estimate["mean"]
            + (1 - weight) * precision_weighted_mean
        )
    whitener = _compute_whitening_matrix(
        np.linalg.solve(precision, precision_weighted_mean), np.linalg.inv(precision)
    )
    return pd.DataFrame([{"narrowest": estimate["narrowest"], "whitener": whitener}])


def _compute_whitening_matrix(
    mean: np.ndarray, covariance: np.ndarray
) -> list[list[float]]:
    centring = np.column_stack([-mean, np.eye(len(mean))])
    return np.linalg.solve(np.linalg.cholesky(covariance), centring).tolist()


def _consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the factor that corrects the covariance for truncating a normal distribution."""
    degrees_of_freedom = dimensions + 2
    variance = 2 / (9 * degrees_of_freedom)
    cutoff = (
        chi_squared_quantile(support_fraction, dimensions) / degrees_of_freedom
    ) ** (1 / 3)
    return support_fraction / NormalDist(1 - variance, variance**0.5).cdf(cutoff)
