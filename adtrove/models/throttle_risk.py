"""Model the probability of being throttled as a function of the visits in the preceding hour.

The model is a logistic regression, fitted with damped Newton steps of one aggregation each. Throttles are
rare and the counts highly skewed; on such data Spark ML's IRLS can diverge and its L-BFGS stops early.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.functions.times import SECONDS_PER_HOUR
from adtrove.operators.activity import load_timeline
from adtrove.session import checkpoint

MAX_ITERATIONS = 200

# The fit has converged when a step's predicted log-likelihood gain is below this threshold.
TOLERANCE = 1e-12


def events_by_load(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Count total events and throttles at each load, defined as the number of visits in the preceding hour."""
    timeline = load_timeline(inventory, log, {"visits_1h": SECONDS_PER_HOUR})
    return timeline.groupBy("visits_1h").agg(
        F.sum(F.col("n_visits") + F.col("n_throttles")).alias("n_events"),
        F.sum("n_throttles").alias("n_throttles"),
    )


def with_throttle_risk(loads: DataFrame) -> DataFrame:
    """Add a risk column to `events_by_load`, from an unregularised logistic regression on ln(1 + visits_1h).

    The counts act as sample weights, so the cost of the fit does not depend on the number of events. The risk is
    null if a load threshold separates throttles from visits, because the likelihood then has no maximum.
    """
    counts = checkpoint(
        loads.withColumn("n_visits", F.col("n_events") - F.col("n_throttles"))
    )
    throttles, visits = counts.agg(
        _summarise_load("n_throttles"), _summarise_load("n_visits")
    ).first()
    if not (
        throttles.total
        and visits.total
        and throttles.low < visits.high
        and visits.low < throttles.high
    ):
        return counts.select(*loads.columns, F.lit(None).cast("double").alias("risk"))
    coefficients = _maximise_likelihood(
        counts, start=np.array([math.log(throttles.total / visits.total), 0.0])
    )
    return _with_log_odds(counts, coefficients).select(*loads.columns, "risk")


def _summarise_load(count_column: str) -> Column:
    load = F.when(F.col(count_column) > 0, F.col("visits_1h"))
    return F.struct(
        F.sum(count_column).alias("total"),
        F.min(load).alias("low"),
        F.max(load).alias("high"),
    )


def _with_log_odds(counts: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Add the regressor x, the log odds z, and the probabilities of a throttle (risk) and of a visit (safety)."""
    intercept, slope = coefficients.tolist()
    x = F.log1p("visits_1h")
    fitted = counts.withColumns({"x": x, "z": intercept + slope * x})
    return fitted.selectExpr(
        "*", "1 / (1 + exp(-z)) AS risk", "1 / (1 + exp(z)) AS safety"
    )


class _LogLikelihood(NamedTuple):
    """The log-likelihood at given coefficients, with its gradient and negative Hessian (`curvature`)."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def _compute_log_likelihood(
    counts: DataFrame, coefficients: np.ndarray
) -> _LogLikelihood:
    value, gradient, (h00, h01, h11) = (
        _with_log_odds(counts, coefficients)
        .selectExpr(
            "*",
            "n_throttles * safety - n_visits * risk AS residual",
            "n_events * risk * safety AS spread",
        )
        .selectExpr(
            "sum(n_throttles * least(z, 0) + n_visits * least(-z, 0) - n_events * log1p(exp(-abs(z))))",
            "array(sum(residual), sum(residual * x))",
            "array(sum(spread), sum(spread * x), sum(spread * x * x))",
        )
        .first()
    )
    return _LogLikelihood(value, np.array(gradient), np.array([[h00, h01], [h01, h11]]))


def _maximise_likelihood(counts: DataFrame, start: np.ndarray) -> np.ndarray:
    coefficients = start
    current = _compute_log_likelihood(counts, start)
    trust_radius = 4.0
    for _ in range(MAX_ITERATIONS):
        step = np.linalg.solve(current.curvature, current.gradient)
        if current.gradient @ step < TOLERANCE:
            return coefficients + step
        step_size = min(trust_radius, np.linalg.norm(step))
        trial_coefficients = coefficients + step * step_size / np.linalg.norm(step)
        trial = _compute_log_likelihood(counts, trial_coefficients)
        if trial.value >= current.value or math.isclose(
            trial.value, current.value, rel_tol=TOLERANCE
        ):
            coefficients = trial_coefficients
            current = trial
            trust_radius = max(trust_radius, 2 * step_size)
        else:
            trust_radius = step_size / 2
    raise ArithmeticError(f"the fit did not settle within {MAX_ITERATIONS} steps")
