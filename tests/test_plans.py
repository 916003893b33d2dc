"""Tests for each predefined query against its DuckDB SQL equivalent or a reference model."""

from __future__ import annotations

import importlib
import pkgutil
import time

import pytest

from gatepulse import plans
from gatepulse.plans import messages, monitor, readings, salaries
from tests import awkward
from tests.support import assert_results_equal, bag, run_sql, write_tables


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                query_name = attr_name.removesuffix("_SQL").lower()
                yield pytest.param(getattr(module, query_name), sql, id=query_name)


@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_sql_on_sample_data(concurrently, spark, sample_dir, query, sql):
    concurrently(
        lambda query, sql: assert_results_equal(
            query(spark, sample_dir), run_sql(sample_dir, sql)
        )
    )


@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_matches_sql_on_edge_cases(
    concurrently, spark, large_spark, awkward_dir, empty_dir, tables, query, sql
):
    data_dirs = {"awkward": awkward_dir, "empty": empty_dir}

    def check(tables, query, sql):
        expected = run_sql(data_dirs[tables], sql)
        if tables == "awkward":
            assert expected.num_rows > 0
        assert_results_equal(
            query(large_spark if tables == "awkward" else spark, data_dirs[tables]),
            expected,
        )

    concurrently(check)


def test_stored_offsets_keep_latest_offset_per_partition(spark, awkward_dir):
    start_ms = time.time() * 1000
    entries = bag(messages.stored_offsets(spark, awkward_dir))
    latest = {f"{row[1]}{row[2]}": row[1:4] for row in awkward.TABLES["temp_messages"]}
    assert bag(row[:4] for row in entries) == bag(
        (key, *entry) for key, entry in latest.items()
    )
    assert all(start_ms <= row[4] <= time.time() * 1000 for row in entries)


def test_spread_readings_preserves_rows_and_uses_all_writers(spark, awkward_dir):
    result = list(bag(readings.spread_readings(spark, awkward_dir)).elements())
    assert bag(row[:5] for row in result) == bag(
        row[:5] for row in awkward.TABLES["readings"]
    )
    assert {row[5] for row in result} == {0, 1, 2, 3}


def test_watermarked_windows_drop_no_post_epoch_rows_in_single_batch(
    spark, awkward_dir
):
    post_epoch_sql = f"""
        SELECT * EXCLUDE (missed_count) FROM ({salaries.BACKFILLED_WINDOWS_SQL})
        WHERE window_end >= 0
    """
    assert_results_equal(
        salaries.watermarked_windows(spark, awkward_dir),
        run_sql(awkward_dir, post_epoch_sql),
    )


def test_ticked_maxima_republish_open_window_on_each_tick(spark, tmp_path):
    # Exclude the last edge-case message because it would close every possible window.
    tables = awkward.TABLES | {"temp_messages": awkward.TABLES["temp_messages"][:-1]}
    data_dir = write_tables(tmp_path, tables)
    open_window_sql = (
        f"FROM ({monitor.AGE_MAXIMA_SQL}) QUALIFY window_end = max(window_end) OVER ()"
    )

    published = monitor.ticked_maxima(spark, data_dir)
    ticks = sorted(tick for (tick,) in bag(published.select("tick_ms")))
    assert ticks[-1] - ticks[-2] == 10_000 and ticks[-1] % 10_000 == 2_000
    for tick in ticks:
        tick_df = published.where(f"tick_ms = {tick}").drop("tick_ms")
        assert_results_equal(tick_df, run_sql(data_dir, open_window_sql))
