"""Least squares and elastic net, solved from ``Moments`` whose last column is the label.

Spark aggregates the moments in one pass. That leaves a system with one equation per feature, so
additional grid points, folds or feature subsets need no further scan of the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.values import double_sql
from hearthcast.models.scores import Score
from hearthcast.models.settings import Penalty
from hearthcast.operators.moments import Moments, compute_total_moments

# Directions that explain less than this fraction of the feature variance are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-12
_MAX_SWEEPS = 1000


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, in the original (unscaled) units."""

    intercept: float
    coefficients: np.ndarray

    def prediction(self, features: Sequence[str]) -> Column:
        """Return the prediction as a column expression."""
        terms = (
            f"{double_sql(weight)} * {name}"
            for weight, name in zip(self.coefficients, features, strict=True)
        )
        return F.expr(" + ".join([double_sql(self.intercept), *terms]))

    def bias(self, rows: Moments) -> float:
        """Compute the mean error (prediction minus label) from the moments."""
        return float(
            self.intercept + self.coefficients @ rows.mean[:-1] - rows.mean[-1]
        )

    def mse(self, rows: Moments) -> float:
        """Compute the mean squared error from the moments."""
        weights = np.append(self.coefficients, -1)
        centered_sse = weights @ rows.scatter @ weights
        rounding_error = (
            8
            * np.finfo(float).eps
            * (np.abs(weights) @ np.abs(rows.scatter) @ np.abs(weights))
        )
        return (
            float(centered_sse) / rows.count if centered_sse > rounding_error else 0.0
        ) + self.bias(rows) ** 2


def fit_linear(rows: Moments, penalty: Penalty = Penalty()) -> LinearModel | None:
    """Fit the model that minimizes ``objective`` for the moments, or return ``None`` if there are no rows.

    Features are min-max scaled and then standardized for the solver; the coefficients are converted back
    to the original units. Constant features get a coefficient of 0, and collinear features share their weight.
    """
    if not rows.count:
        return None
    coefficients = np.zeros(len(rows.mean) - 1)
    nonconstant_idx = np.flatnonzero(rows.varies[:-1])
    if len(nonconstant_idx) and rows.varies[-1]:
        ranges = (rows.high - rows.low)[nonconstant_idx]
        covariance = (
            rows.scatter[np.ix_(nonconstant_idx, nonconstant_idx)]
            / rows.count
            / np.outer(ranges, ranges)
        )
        feature_stds = np.sqrt(np.diag(covariance))
        correlation = covariance / np.outer(feature_stds, feature_stds)
        label_std = _standard_deviations(rows)[-1]
        label_correlation = (
            rows.scatter[nonconstant_idx, -1]
            / rows.count
            / (ranges * feature_stds * label_std)
        )

        reg_strength = penalty.reg_param / label_std
        hessian = correlation + reg_strength * (1 - penalty.elastic_net) * np.eye(
            len(nonconstant_idx)
        )
        standardized_coefs = _minimize(
            hessian, label_correlation, reg_strength * penalty.elastic_net
        )
        coefficients[nonconstant_idx] = (
            standardized_coefs * label_std / (ranges * feature_stds)
        )
    return LinearModel(
        float(rows.mean[-1] - coefficients @ rows.mean[:-1]), coefficients
    )


def objective(model: LinearModel, rows: Moments, penalty: Penalty) -> float:
    """Return half the mean squared error plus the penalty, as defined by Spark ML's ``LinearRegression``.

    The penalty applies to coefficients scaled by their feature's standard deviation, and its L2 term
    is divided by the label's standard deviation.
    """
    stds = _standard_deviations(rows)
    scaled_coefs = model.coefficients * stds[:-1]
    l2_term = (
        scaled_coefs @ scaled_coefs / (2 * stds[-1]) if scaled_coefs.any() else 0.0
    )
    regularization = (
        penalty.elastic_net * np.abs(scaled_coefs).sum()
        + (1 - penalty.elastic_net) * l2_term
    )
    return float(model.mse(rows) / 2 + penalty.reg_param * regularization)


def score_linear(model: LinearModel | None, rows: Moments) -> Score:
    """Compute the model's score from the moments."""
    if model is None or not rows.count:
        return Score(rows.count)
    return Score.of(rows.count, model.mse(rows), _standard_deviations(rows)[-1] ** 2)


def fit_least_squares(rows: DataFrame, features: Sequence[str]) -> LinearModel | None:
    """Fit an ordinary least squares model for ``label`` on all rows."""
    return fit_linear(compute_total_moments(rows, [*features, "label"]))


def predict(
    model: LinearModel | None, rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a ``prediction`` column. The result is empty if ``model`` is ``None``."""
    if model is None:
        return rows.withColumn("prediction", F.lit(None).cast("double")).filter("false")
    return rows.withColumn("prediction", model.prediction(features))


def _standard_deviations(rows: Moments) -> np.ndarray:
    return np.sqrt(np.where(rows.varies, np.diag(rows.scatter), 0) / rows.count)


def _minimize(hessian: np.ndarray, linear_term: np.ndarray, l1: float) -> np.ndarray:
    """Return the b that minimizes b'(hessian)b / 2 - linear_term'b + l1 * sum(|b|).

    Coordinate descent selects the active set of non-zero coefficients. It converges slowly on highly
    correlated features such as prices, so each sweep is followed by an exact solve on the active set.
    """
    if not l1:
        return np.linalg.lstsq(hessian, linear_term, rcond=COLLINEARITY_TOLERANCE)[0]
    b = np.zeros(len(linear_term))
    for _ in range(_MAX_SWEEPS):
        for j in range(len(b)):
            residual_corr = linear_term[j] - hessian[j] @ b + hessian[j, j] * b[j]
            b[j] = (residual_corr - min(max(residual_corr, -l1), l1)) / hessian[j, j]
        _solve_active_set(b, hessian, linear_term, l1)
        neg_grad = linear_term - hessian @ b
        if (
            np.where(
                b == 0, np.abs(neg_grad) - l1, np.abs(neg_grad - l1 * np.sign(b))
            ).max()
            < COLLINEARITY_TOLERANCE
        ):
            return b
    raise ArithmeticError(f"The elastic net did not converge in {_MAX_SWEEPS} sweeps.")


def _solve_active_set(
    b: np.ndarray, hessian: np.ndarray, linear_term: np.ndarray, l1: float
) -> None:
    """Jointly optimize the non-zero coefficients in place, removing any that reach zero from the active set."""
    while len(active := np.flatnonzero(b)):
        active_hessian = hessian[np.ix_(active, active)]
        start = b[active]
        neg_grad = linear_term[active] - active_hessian @ start - l1 * np.sign(start)
        step = np.linalg.solve(
            active_hessian + COLLINEARITY_TOLERANCE * np.eye(len(active)), neg_grad
        )
        zero_crossings = np.flatnonzero(start * (start + step) < 0)
        if not len(zero_crossings):
            b[active] = start + step
            return
        first_crossing = zero_crossings[
            np.argmin(-start[zero_crossings] / step[zero_crossings])
        ]
        b[active] = start - step * (start[first_crossing] / step[first_crossing])
        b[active[first_crossing]] = 0
