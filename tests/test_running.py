"""Tests for running aggregates against a sequential reference, and for slicing of skewed keys."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5

from gatepulse.operators import running as R
from gatepulse.operators import skew
from gatepulse.operators.skew import MIN_SLICE_ROWS_SETTING, SLICE_COLUMN, plan_slices
from tests.support import bag, create_df, settings

SCHEMA = "key string, time bigint, tie string, value int"
REFERENCE_AGGREGATES = {
    "total": sum,
    "lowest": lambda values: min(values, default=None),
    "highest": lambda values: max(values, default=None),
    "first": lambda values: values[0] if values else None,
    "last": lambda values: values[-1] if values else None,
}


def make_rows(count=300):
    rng = Random(count)
    times = [-(2**62), 0, 0, 0, 0, 1, 2, 2**62]
    values = [None, None, None, 2**31 - 1, *range(-5, 5)]
    keys = ["hot", "hot", "hot", None, None, "", "x", "y"]
    rows = [
        (rng.choice(keys), rng.choice(times), f"é'{n}", rng.choice(values))
        for n in range(count)
    ]
    return sorted([*rows, ("only nulls", 1, "", None)], key=lambda row: row[1:3])


def build_all_measures():
    inclusive = {name: getattr(R, name)("value") for name in REFERENCE_AGGREGATES}
    return inclusive | {
        f"{name}_before": measure.before() for name, measure in inclusive.items()
    }


def compute_expected_rows(rows, keyed):
    values_by_key = defaultdict(list)
    for row in rows:
        values = values_by_key[row[0] if keyed else ()]
        before = [agg(values) for agg in REFERENCE_AGGREGATES.values()]
        values += [] if row[3] is None else [row[3]]
        yield (*row, *(agg(values) for agg in REFERENCE_AGGREGATES.values()), *before)


@pytest.mark.parametrize("slice_rows", [1, 7, 100, 10_000])
@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole", "keyed"])
def test_matches_sequential_result_for_any_slice_size(spark, keys, slice_rows):
    rows = make_rows()
    with settings(spark, {MIN_SLICE_ROWS_SETTING: slice_rows}):
        result = R.running(
            create_df(spark, SCHEMA, rows[::-1]),
            keys,
            ["time", "tie"],
            build_all_measures(),
        )
    assert bag(result) == bag(compute_expected_rows(rows, bool(keys)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [[], ["key"]], ids=["whole", "keyed"])
def test_running_aggregates_resume_from_previous_totals(spark, keys):
    rows = make_rows()
    order = ["time", "tie"]
    measures = build_all_measures()
    totals_df = R.totals(create_df(spark, SCHEMA, rows[:50]), keys, order, measures)
    totals_df = R.totals(
        create_df(spark, SCHEMA, rows[50:120]), keys, order, measures, totals_df
    )
    result = R.running(
        create_df(spark, SCHEMA, rows[120:]), keys, order, measures, start=totals_df
    )
    assert bag(result) == bag(list(compute_expected_rows(rows, bool(keys)))[120:])


@pytest.mark.usefixtures("as_if_large")
def test_stage_can_reference_previous_stage(spark):
    stages = {"n": R.count()}, {"sum_of_n": R.total("n")}
    result = R.running(spark.range(100), [], ["id"], *stages)
    assert bag(result) == bag((n - 1, n, n * (n + 1) // 2) for n in range(1, 101))


@pytest.mark.parametrize(
    "order",
    [
        {"a": "id"},
        {"a": "id + shiftleft(id % 2, 60)"},
        {"a": "if(id < 150000, 0L, id)", "b": "id"},
    ],
    ids=["even", "two_far_clusters", "one_instant"],
)
def test_only_hot_keys_are_split_across_slices(spark, order):
    column_exprs = {"key": "if(id % 3 = 0, NULL, id % 1000)", **order}
    df = spark.range(300_000).withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    slice_sizes_df = (
        plan_slices(df, ["key"], list(order))
        .assign(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    groups = slice_sizes_df.collect()
    assert max(group["count"] for group in groups) < 100_000 / 3
    assert sum(group.key is not None for group in groups) == 1000


def test_handles_cluster_scale_slice_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "SLICES_PER_CORE", skew.MAX_SLICES)
    df = spark.range(100_000).withColumn("key", col("id") % 100)
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 10}):
        assert len(plan_slices(df, ["key"], ["id"]).cuts) > 2**13
        result = R.running(df, ["key"], ["id"], {"n": R.count()})
    assert result.where("n = id div 100 + 1").count() == 100_000


def test_input_rows_are_shuffled_once(spark):
    df = spark.range(100_000).withColumns(
        {"key": col("id") % 2, "wide": md5(F.hex("id"))}
    )
    result = R.running(df, ["key"], ["id"], {"n": R.count()}, {"top": R.highest("n")})

    def iter_exchange_columns(node):
        if node.nodeName() == "Exchange":
            yield node.schema().fieldNames()
        for i in range(node.children().size()):
            yield from iter_exchange_columns(node.children().apply(i))

    plan = result._jdf.queryExecution().executedPlan().executedPlan()
    assert sum("wide" in list(columns) for columns in iter_exchange_columns(plan)) == 1
