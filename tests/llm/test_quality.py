"""Tests for the robust covariance estimates used in quality filtering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gatepulse.llm.covariance import consistency_factor, fit_robust
from gatepulse.llm.quality import compute_text_statistics


def test_robust_fit_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, -0.3], [0.0, -0.3, 2.0]])
    means = {"near": np.zeros(3), "far": np.full(3, 50.0)}
    rows = [
        {"group": group, "point": point.tolist()}
        for group, mean in means.items()
        for shift, count in ((0, 4000), (np.array([6, -6, 0]), 2000))
        for point in rng.multivariate_normal(mean + shift, covariance, count)
    ]
    estimates = fit_robust(
        spark.createDataFrame(pa.Table.from_pylist(rows)), [0.01] * 3
    ).collect()
    # The 60% support fraction covers 90% of the inliers, so the consistency factor overcorrects.
    scale = consistency_factor(3, 0.6) / consistency_factor(3, 0.9)
    assert len(estimates) == 2
    for group, mean, precision in estimates:
        assert mean == pytest.approx(means[group], abs=0.1)
        estimated_covariance = np.linalg.inv(np.reshape(precision, (3, 3)))
        assert estimated_covariance / scale == pytest.approx(covariance, abs=0.15)


def test_consistency_factor_matches_closed_form_in_two_dimensions():
    assert consistency_factor(2, 0.5) == pytest.approx(0.5 / (0.5 + 0.5 * np.log(0.5)))
