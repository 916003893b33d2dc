"""Logistic regression predicting abnormal readings from age and the person's previous reading."""

from __future__ import annotations

import sys

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
)

from gatepulse.operators.readings import is_abnormal
from gatepulse.operators.running import last, running
from gatepulse.workspace import cache_or_materialize

MAX_AGE = 100

# Weak L2 regularization keeps the weights finite when a feature separates the classes perfectly.
_L2_PENALTY = 1e-12
_MAX_ITERATIONS = 200


def risk_cells(readings: DataFrame) -> DataFrame:
    """Count total and abnormal readings per clamped age and previous outcome."""
    age = least(greatest("age", lit(0)), lit(MAX_AGE)).alias("age")
    examples = readings.select("seq", "name", age, is_abnormal().alias("abnormal"))
    lagged = running(
        examples, ["name"], ["seq"], {"previous": last("abnormal").before()}
    )
    previous_abnormal = isnotnull("name") & col("previous").eqNullSafe(True)
    return lagged.groupBy("age", previous_abnormal.alias("previous_abnormal")).agg(
        count("*").alias("reading_count"), count_if("abnormal").alias("abnormal_count")
    )


def fit_risk_model(readings: DataFrame) -> DataFrame:
    """Fit the model and return ``risk_cells`` with the predicted probability of an abnormal reading.

    The cell counts are sufficient statistics for the likelihood, so the readings are aggregated
    once and the fit uses at most 2 * (MAX_AGE + 1) rows.
    """
    cells = cache_or_materialize(risk_cells(readings), "risk-cells")
    age, previous_abnormal, trials, positives = (
        np.array(cells.collect(), dtype=float).reshape(-1, 4).T
    )
    features = np.column_stack([np.ones_like(age), age / MAX_AGE, previous_abnormal])
    intercept, age_coef, previous_coef = fit_logistic(
        features, trials, positives
    ).tolist()

    log_odds = (
        intercept
        + age_coef / MAX_AGE * col("age")
        + previous_coef * col("previous_abnormal").cast("int")
    )
    probability = 1 / (1 + exp(-log_odds))
    eps = sys.float_info.epsilon
    return cells.withColumn(
        "risk", least(greatest(probability, lit(eps)), lit(1 - eps))
    )


def fit_logistic(
    features: np.ndarray, trials: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize log loss on grouped outcomes, using a damped Newton method."""
    weights = np.zeros(features.shape[1])
    if not trials.size:
        return weights
    trial_frac = trials / trials.sum()
    positive_frac = positives / trials.sum()

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        penalty = _L2_PENALTY * (candidate @ candidate) / 2
        return (
            trial_frac @ np.logaddexp(0, log_odds) - positive_frac @ log_odds + penalty
        )

    for _ in range(_MAX_ITERATIONS):
        probability = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (trial_frac * probability - positive_frac)
            + _L2_PENALTY * weights
        )
        hessian = (features.T * trial_frac * probability * (1 - probability)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-13:
            break
        weights = next_weights
    return weights
