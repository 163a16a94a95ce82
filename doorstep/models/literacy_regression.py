"""Per-survey logistic regression of literacy on age, sex and schooling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorstep.functions.totals import sum_if

_TERMS = ["age_decades", "male", "attended"]
_ODDS_COLUMNS = ["base_odds", "age_odds_ratio", "male_odds_ratio", "school_odds_ratio"]
_GRADIENT_TOLERANCE_PER_RESPONDENT = 1e-13
_MAX_ITERATIONS = 500


def fit_per_survey(respondents: DataFrame) -> DataFrame:
    """Fit each survey's `literacy_by_background` counts and return baseline odds and odds ratios.

    Age is centred at 30 and scaled to decades. A ridge penalty of 1 on all four coefficients keeps
    them finite when all outcomes are identical. Spark pre-aggregates each survey by age, sex and
    schooling (140 cells for integer ages), and only those counts are passed to the solver.
    """
    cells = (
        respondents.dropna(subset=["age", "literate", "ever_attended"])
        .groupBy(
            "survey",
            ((col("age") - 30) / 10).alias("age_decades"),
            (col("module") == "mn").cast("double").alias("male"),
            col("ever_attended").cast("double").alias("attended"),
        )
        .agg(
            F.sum("records").alias("respondents"),
            sum_if(col("literate"), "records").alias("literate"),
        )
    )
    schema = ", ".join(
        [
            "survey string",
            "respondents bigint",
            *(f"{name} double" for name in _ODDS_COLUMNS),
        ]
    )
    return cells.groupBy("survey").applyInArrow(_fit_survey, schema)


def _fit_survey(cells: pa.Table) -> pa.Table:
    design = np.column_stack(
        [np.ones(len(cells)), *(cells[term].to_numpy() for term in _TERMS)]
    )
    trials = cells["respondents"].to_numpy()
    odds = np.exp(fit_ridge_logistic(design, trials, cells["literate"].to_numpy()))
    row = {
        "survey": cells["survey"][0].as_py(),
        "respondents": trials.sum(),
        **dict(zip(_ODDS_COLUMNS, odds)),
    }
    return pa.Table.from_pylist([row])


def fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method with backtracking line search."""

    def loss(coefficients: np.ndarray) -> float:
        log_losses = np.logaddexp(0, np.outer([-1, 1], design @ coefficients))
        neg_log_likelihood = log_losses[0] @ successes + log_losses[1] @ (
            trials - successes
        )
        return neg_log_likelihood + coefficients @ coefficients / 2

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        p_success, p_failure = np.exp(
            -np.logaddexp(0, np.outer([-1, 1], design @ coefficients))
        )
        gradient = (
            design.T @ ((trials - successes) * p_success - successes * p_failure)
            + coefficients
        )
        if np.abs(gradient).max() <= _GRADIENT_TOLERANCE_PER_RESPONDENT * trials.sum():
            return coefficients
        hessian = (design.T * (trials * p_success * p_failure)) @ design + np.eye(
            len(gradient)
        )
        step = np.linalg.solve(hessian, gradient)
        # Allow a tolerance: near the minimum, improvements fall below floating-point error.
        max_loss = loss(coefficients) * (1 + 1e-12)
        while loss(coefficients - step) > max_loss - gradient @ step / 4:
            step /= 2
        coefficients -= step
    raise ArithmeticError("the regression does not converge")
