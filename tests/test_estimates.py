"""Test sketches against exact counts, and the risk model against MLlib and held-out data."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from gatepulse import schemas
from gatepulse.jobs.monitor import start_sliding_visitors
from gatepulse.operators import risk, words
from gatepulse.plans import dashboards, monitor, readings
from gatepulse.plans import words as word_plans
from gatepulse.plans.inputs import (
    AGE_BAND_EXPR,
    ARRIVAL_MS_EXPR,
    classified_cte,
    floor_sql,
    table_path,
    table,
)
from tests import awkward
from tests.support import add_parquet_file, bag, create_df, run_sql

HOURLY_VISITORS_SQL = f"""
SELECT DISTINCT age_range, hour_start, count(*) OVER hour, count(DISTINCT name) OVER hour,
       count(DISTINCT name) OVER (PARTITION BY age_range ORDER BY hour_start)
FROM (SELECT name, {AGE_BAND_EXPR} AS age_range, {floor_sql(ARRIVAL_MS_EXPR, 3600000)} AS hour_start
      FROM readings)
WINDOW hour AS (PARTITION BY age_range, hour_start)
"""
SLIDING_VISITORS_SQL = f"""
WITH {classified_cte("readings")}
SELECT classify, {floor_sql(ARRIVAL_MS_EXPR, 60000)} - 60000 * back AS start, start + 600000,
       count(*), count(DISTINCT name)
FROM (SELECT *, unnest(range(10)) AS back FROM classified) GROUP BY classify, start
"""
RISK_CELLS_SQL = """
SELECT least(greatest(age, 0), 100), previous, count(*), count(*) FILTER (temp > 37)
FROM (SELECT *, name IS NOT NULL AND lag(temp, 1, 0) OVER (PARTITION BY name ORDER BY seq) > 37
                AS previous
      FROM readings)
GROUP BY ALL
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    if request.param == "large":
        return os.path.join(request.getfixturevalue("samples"), "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def assert_close(result_df, expected, num_exact_cols, share, slack):
    """Assert that the leading columns match exactly and the rest are within tolerance.

    ``share`` is the relative tolerance and ``slack`` the absolute tolerance; the larger applies.
    """
    estimates_by_key = {
        row[:num_exact_cols]: row[num_exact_cols:] for row in bag(result_df)
    }
    exact_by_key = {row[:num_exact_cols]: row[num_exact_cols:] for row in bag(expected)}
    assert estimates_by_key.keys() == exact_by_key.keys()
    for key, values in exact_by_key.items():
        for estimate, exact in zip(estimates_by_key[key], values, strict=True):
            assert abs(estimate - exact) <= max(share * exact, slack)


def test_hourly_visitor_estimates(spark, data_dir):
    result_df = dashboards.visitor_estimates(spark, data_dir)
    assert_close(
        result_df, run_sql(data_dir, HOURLY_VISITORS_SQL), 3, share=0.05, slack=2
    )


def test_sliding_visitor_estimates(spark, data_dir):
    result_df = monitor.sliding_visitors(spark, data_dir)
    assert_close(
        result_df, run_sql(data_dir, SLIDING_VISITORS_SQL), 4, share=0.1, slack=3
    )


def test_sliding_sketches_merge_across_restarts(spark, tmp_path, awkward_dir):
    rules_path = table_path(awkward_dir, "temp_rules")
    rows = awkward.TABLES["readings"]
    for part in range(3):
        source = add_parquet_file(tmp_path / "source", schemas.READINGS, rows[part::3])
        result = start_sliding_visitors(
            spark, source, rules_path, str(tmp_path / "output")
        ).wait()
    # Sketches are exact at this low cardinality, so this also verifies that the empty name is
    # counted and null is not.
    assert bag(result) == bag(run_sql(awkward_dir, SLIDING_VISITORS_SQL))


def assert_frequent_word_estimates(result_df, counts):
    total = sum(counts.values())
    reported = {
        word: (estimate, n_tokens) for word, estimate, n_tokens in bag(result_df)
    }
    assert {
        word for word, count in counts.items() if count >= total / 1000
    } <= reported.keys()
    for word, (estimate, n_tokens) in reported.items():
        assert n_tokens == total
        assert counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 2000


def test_frequent_words(spark, data_dir):
    counts = dict(bag(run_sql(data_dir, word_plans.WORD_COUNTS_SQL)).keys())
    assert_frequent_word_estimates(word_plans.frequent_words(spark, data_dir), counts)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    line_expr = (
        "concat_ws(' ', 'once' || id, 'edge' || id % 250, 'under' || id % 501, 'a')"
    )
    lines_df = spark.range(0, 200_000, 1, 5).select(expr(line_expr).alias("line"))
    result_df = words.find_frequent_words(lines_df)
    assert_frequent_word_estimates(
        result_df, dict(bag(words.count_words(lines_df)).keys())
    )
    assert result_df.count() == 251


def log_loss(cells):
    trials, positives, probs = np.array([row[2:] for row in cells], dtype=float).T
    return (
        -(positives @ np.log(probs) + (trials - positives) @ np.log1p(-probs))
        / trials.sum()
    )


@pytest.mark.usefixtures("as_if_large")
def test_risk_cells_match_reference_sql(spark, data_dir):
    result = bag(readings.abnormal_risk(spark, data_dir))
    assert bag(row[:4] for row in result) == bag(run_sql(data_dir, RISK_CELLS_SQL))
    assert all(0 < row[4] < 1 for row in result)


def test_risk_model_log_loss_matches_mllib(spark, sample_dir):
    cells_df = risk.fit_risk_model(table(spark, sample_dir, "readings"))
    train_df = cells_df.selectExpr(
        "array(double(age), double(previous_abnormal)) AS inputs",
        "stack(2, 1, abnormal_count, 0, reading_count - abnormal_count) AS (label, weight)",
    ).withColumn("features", array_to_vector("inputs"))
    mllib_loss = (
        LogisticRegression(weightCol="weight")
        .fit(train_df)
        .summary.objectiveHistory[-1]
    )
    assert log_loss(cells_df.collect()) == pytest.approx(mllib_loss, abs=1e-6)


def test_risk_model_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = np.array(
        [(1, age / 100, previous) for age in range(101) for previous in (0, 1)]
    )
    trials = np.full(len(features), 20_000)
    positives = rng.binomial(trials, 1 / (1 + np.exp(-features @ [-3, 1.5, 2])))
    assert risk.fit_logistic(features, trials, positives) == pytest.approx(
        [-3, 1.5, 2], abs=0.02
    )


@pytest.mark.parametrize("abnormal_from_age", [0, 50, 100, 101])
def test_risk_model_handles_perfect_separation(spark, abnormal_from_age):
    rows = [
        (age, None, age, 38 if age >= abnormal_from_age else 36, 0)
        for age in range(101)
    ]
    cells = risk.fit_risk_model(
        create_df(spark, schemas.READING_FIELDS, rows)
    ).collect()
    assert all(0 < cell.risk < 1 for cell in cells)
    assert log_loss(cells) < 0.0005
