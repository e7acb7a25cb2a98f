"""Outlier-robust (Huber) linear regression, fitting all groups in shared passes over the data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.session import cached

_MAX_PASSES = 200
# A fit has converged when no component of its mean gradient exceeds this in magnitude.
_GRADIENT_TOLERANCE = 1e-10
# Relative tolerance for floating-point summation error in the loss.
_LOSS_NOISE = 1e-13
_MIN_DAMPING = 1e-8


@dataclass(frozen=True)
class LinearFit:
    """``y = intercept + slope * x``, fitted to ``point_count`` points."""

    point_count: int
    intercept: float
    slope: float


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss, negative gradient and curvature matrices for one set of coefficients."""

    line: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray


@dataclass
class _SolverState:
    """Solver state for one group, with x standardised by mean ``centre`` and stddev ``spread``.

    ``caution`` is the damping factor. At 1 the solver takes a reweighted least squares step, which
    always descends but slowly. Near 0 it takes a Newton step, which reaches the minimum once the
    outliers are identified.
    """

    point_count: int
    centre: float
    spread: float
    candidate: np.ndarray
    best: _LossEvaluation | None = None
    caution: float = 1.0

    def advance(self, evaluation: _LossEvaluation) -> None:
        if self.best is None or evaluation.loss <= self.best.loss * (1 + _LOSS_NOISE):
            self.best, self.caution = evaluation, max(self.caution / 10, _MIN_DAMPING)
        else:
            self.caution = min(self.caution * 10, 1.0)
        curvature = (
            self.best.inlier_curvature + self.caution * self.best.outlier_curvature
        )
        self.candidate = (
            self.best.line + np.linalg.lstsq(curvature, self.best.descent)[0]
        )

    def is_done(self) -> bool:
        tolerance = _GRADIENT_TOLERANCE * self.point_count
        return self.best is not None and np.abs(self.best.descent).max() <= tolerance

    def result(self) -> LinearFit:
        z_intercept, z_slope = self.best.line.tolist()
        slope = z_slope / self.spread
        return LinearFit(self.point_count, z_intercept - slope * self.centre, slope)


def fit_huber_regression(
    df: DataFrame, key: str, x: Column, y: Column
) -> dict[object, LinearFit]:
    """Fit a line for each value of ``key`` by minimising the Huber loss with delta = 1.

    Each pass is one aggregation that returns nine sums per unconverged group, and about five
    passes are needed. ``key`` must have low cardinality, such as decades.
    """
    with cached(
        df.select(F.col(key).alias("group"), x.alias("x"), y.alias("y"))
    ) as points:
        states = _init_from_least_squares(points)
        for _ in range(_MAX_PASSES):
            unconverged = {
                group: state for group, state in states.items() if not state.is_done()
            }
            if not unconverged:
                return {group: state.result() for group, state in states.items()}
            for group, evaluation in _evaluate_candidates(points, unconverged).items():
                unconverged[group].advance(evaluation)
    raise ArithmeticError(
        f"the fit of {sorted(unconverged)} didn't settle in {_MAX_PASSES} passes"
    )


def _init_from_least_squares(points: DataFrame) -> dict[object, _SolverState]:
    moments = points.groupBy("group").agg(
        F.count("*"), F.avg("x"), F.stddev_pop("x"), F.avg("y"), F.covar_pop("x", "y")
    )
    states = {}
    for group, count, x_mean, x_std, y_mean, covariance in moments.collect():
        x_std = x_std or 1.0
        states[group] = _SolverState(
            count, x_mean, x_std, np.array([y_mean, covariance / x_std])
        )
    return states


def _evaluate_candidates(
    points: DataFrame, states: dict[object, _SolverState]
) -> dict[object, _LossEvaluation]:
    params = [[s.centre, s.spread, *s.candidate.tolist()] for s in states.values()]
    params_by_group = F.map_from_arrays(F.lit(list(states)), F.lit(params))
    x_mean, x_std, z_intercept, z_slope = (
        F.col("setting")[index] for index in range(4)
    )
    z, residual = F.col("z"), F.col("residual")
    clipped_residual = F.greatest(F.lit(-1.0), F.least(residual, F.lit(1.0)))
    is_inlier = F.abs(residual) <= 1
    weights = is_inlier.cast("double"), F.when(is_inlier, 0.0).otherwise(
        1 / F.abs(residual)
    )
    terms = [
        clipped_residual * (residual - clipped_residual / 2),
        clipped_residual,
        clipped_residual * z,
    ]
    terms += [weight * power for weight in weights for power in (1.0, z, z * z)]

    sums = (
        points.withColumn("setting", F.try_element_at(params_by_group, F.col("group")))
        .filter(F.col("setting").isNotNull())
        .withColumn("z", (F.col("x") - x_mean) / x_std)
        .withColumn("residual", F.col("y") - z_intercept - z_slope * z)
        .groupBy("group")
        .agg(F.array(*(F.sum(term) for term in terms)))
    )
    return {
        group: _LossEvaluation(
            states[group].candidate,
            s[0],
            np.array(s[1:3]),
            _to_symmetric_matrix(s[3:6]),
            _to_symmetric_matrix(s[6:]),
        )
        for group, s in sums.collect()
    }


def _to_symmetric_matrix(moments: list[float]) -> np.ndarray:
    return np.array([moments[:2], moments[1:]])
