"""Tests for lookups, rule tables and connected components on small- and large-input code paths."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from gatepulse import schemas
from gatepulse.operators.components import connected_components
from gatepulse.operators.joins import BROADCAST_BYTES_SETTING, DimensionLookup
from gatepulse.operators.rows import explode_range
from gatepulse.operators.rules import RuleClassifier, match_rules
from gatepulse.workspace import caching, cache_or_materialize
from tests.support import add_parquet_file, bag, create_df, settings


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, how):
    rng = Random(2)
    fact_keys = ["both", "facts", "unknown", None] * 40 + [
        "dimension",
        "rare",
        "missing",
    ] * 2
    dim_keys = ["both", "dimension", None] * 40 + ["facts", "rare", "unused"]
    facts = create_df(
        spark, "key string, a int", [(key, rng.randrange(99)) for key in fact_keys]
    )
    dimension = create_df(
        spark, "key string, b int", [(key, rng.randrange(3)) for key in dim_keys]
    )

    lookup = DimensionLookup(dimension, "key")
    assert not lookup.is_small
    assert bag(lookup.enrich(facts, how)) == bag(facts.join(dimension, "key", how))


@pytest.mark.parametrize(
    "value", ["repeat('x', {0})", "struct(repeat('x', {0}) AS text)"]
)
def test_broadcast_depends_on_uncompressed_size(spark, value):
    def is_small(length):
        dimension = spark.range(10).selectExpr("id", f"{value.format(length)} AS value")
        return DimensionLookup(dimension, "id").is_small

    with settings(spark, {BROADCAST_BYTES_SETTING: 100_000}):
        assert is_small(10)
        assert not is_small(20_000)


def test_rule_matching_handles_many_overlapping_rules(spark):
    rng = Random(4)
    edge_values = [
        -(2**31),
        -(2**31) + 1,
        -1025,
        2**30,
        2**31 - 2,
        2**31 - 1,
        *range(-20, 20),
    ]
    bounds = [*edge_values, None]
    rules = [
        (n, *rng.choices(bounds, k=2), rng.choice([f"c{n}", None])) for n in range(99)
    ]
    rules.append((-1, -(2**31), 2**31 - 1, "widest"))
    expected = []
    for temp in edge_values:
        matching = [
            rule
            for rule in rules
            if None not in rule[1:3] and rule[1] <= temp < rule[2]
        ]
        latest_rule = max(matching, default=[None] * 4)
        expected.append((temp, len(matching), latest_rule[0], latest_rule[3]))

    rules_df = create_df(spark, schemas.RULES, rules)
    temps_df = create_df(spark, "temp int", zip(edge_values))
    assert bag(match_rules(temps_df, rules_df)) == bag(expected)
    for threshold in (-1, 10**9):
        with settings(spark, {BROADCAST_BYTES_SETTING: threshold}):
            classified = RuleClassifier(rules_df).classify(temps_df.union(temps_df))
        assert bag(classified) == bag([(row[0], row[3]) for row in expected] * 2)


@pytest.mark.parametrize("count", [0, 65])
def test_rule_classifier_supports_streaming_dataframes(spark, tmp_path, count):
    rules = create_df(
        spark, schemas.RULES, [(n, n, n + 2, f"c{n}") for n in range(count)]
    )
    source = add_parquet_file(tmp_path / "source", "temp int", list(zip(range(-1, 68))))
    classified = RuleClassifier(rules).classify(
        spark.readStream.schema("temp int").parquet(source)
    )
    writer = classified.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "output")).awaitTermination()
    assert bag(spark.read.parquet(str(tmp_path / "output"))) == bag(
        (temp, f"c{min(temp, 64)}" if count and 0 <= temp <= 65 else None)
        for temp in range(-1, 68)
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = [f"n{number}" for number in Random(6).sample(range(999), 120)]
    chain = nodes[:60]
    star = nodes[60:100]
    cycle = nodes[100:118]
    pair = nodes[118:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(cycle * 2),
        pair,
    ]

    source = create_df(spark, "a string, b string", [*edges, ("alone", "alone")])
    assert bag(connected_components(source)) == bag(
        (node, min(group)) for group in (chain, star, cycle, pair) for node in group
    )


def test_connected_components_truncates_lineage_when_caching_is_enabled(spark, capsys):
    def count_plan_lines(length):
        chain = create_df(spark, "a int, b int", pairwise(range(length)))
        with caching():
            components = connected_components(chain)
            assert bag(components) == bag((node, 0) for node in range(length))
            assert cache_or_materialize(chain, "chain").is_cached
            components.explain()
        return len(capsys.readouterr().out.splitlines())

    assert count_plan_lines(40) == count_plan_lines(2)


def test_explode_range_emits_all_values_across_chunks(spark):
    ranges = [(1, 0), (5, 5), (-3, 4), (1, 8), (1, 9), (None, 3)]
    df = create_df(spark, "low bigint, high bigint", ranges)
    assert bag(explode_range(df, col("low"), col("high"), "n", chunk=4)) == bag(
        (low, high, n) for low, high in ranges[:-1] for n in range(low, high + 1)
    )
