"""Tests for file-based tables: reruns, failed writes, replays, versioning, deletes and compaction."""

from __future__ import annotations

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from gatepulse import schemas, workspace
from gatepulse.sinks.tables import (
    AppendTable,
    KeyedTable,
    get_latest_run_path,
    read_table,
    build_pushdown_filter,
    write_run,
)
from tests.support import bag, create_df


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    failing_col = when(col("id") == 3, raise_error("made-up failure")).otherwise(
        col("id")
    )
    return spark.range(0, 4, 1, 4).select(failing_col.alias("id"))


def test_rerun_overwrites_table_only_on_success(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        get_latest_run_path(spark, path)
    write_run(spark.range(5), path)
    write_run(spark.range(7, 9), path)
    with pytest.raises(Exception, match="made-up failure"):
        write_run(create_failing_df(spark), path)
    assert bag(read_table(spark, path)) == bag([(7,), (8,)])


def test_append_is_idempotent_across_failures_and_replays(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "a table"), "id bigint")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(create_failing_df(spark), 0)
    assert table.read().count() == 0
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert bag(table.read()) == bag(read_table(spark, table.path)) == bag([(0,), (1,)])
    assert bag(spark.read.parquet(table.path)) == bag([(0, 0), (1, 1)])


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    schema, rng = "key string, value int", Random(8)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], merge_every=3)
    snapshots = [{}]
    for batch_id in range(14):
        deleted_key, *upserted_keys = rng.sample([None, "", "a", "b", "c"], 3)
        rows = [(key, rng.choice([batch_id, None])) for key in upserted_keys]
        table.upsert(
            create_df(spark, schema, rows),
            batch_id,
            create_df(spark, schema, [(deleted_key, None)]),
        )
        snapshots.append(
            {k: v for k, v in (snapshots[-1] | dict(rows)).items() if k != deleted_key}
        )

    assert bag(table.read()) == bag(snapshots[-1].items())
    for batch_id, snapshot in enumerate(snapshots):
        assert bag(table.read(before=batch_id)) == bag(snapshot.items())
    lookup_df = create_df(spark, "key string", [(None,), ("a",), ("a",)])
    assert bag(table.read(keys_of=lookup_df)) == bag(
        item for item in snapshots[-1].items() if item[0] in (None, "a")
    )
    scanned_dirs = {tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()}
    assert scanned_dirs == {
        ("level-2", "batch=8"),
        ("level-1", "batch=11"),
        ("level-0", "batch=12"),
        ("level-0", "batch=13"),
    }


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_upsert_keeps_highest_version(spark, tmp_path, file_format):
    schema = "key string, seq bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], "seq", file_format, merge_every=2
    )
    for batch_id, seq in enumerate([5, 9, 7]):
        table.upsert(create_df(spark, schema, [("k", seq)]), batch_id)
    assert bag(table.read()) == bag(read_table(spark, str(tmp_path))) == bag([("k", 9)])


INVALID_UTF8_EXPR = "concat(string(X'FF'), id)"


@pytest.mark.parametrize("key", ["id", "concat('é', id)", INVALID_UTF8_EXPR])
@pytest.mark.parametrize("wanted", [0, 3, 700])
def test_pushdown_filter_prunes_scan_without_dropping_requested_keys(
    spark, tmp_path, key, wanted
):
    def add_key_column(ids_df):
        return ids_df.selectExpr(f"{key} AS key", "id")

    df = add_key_column(spark.range(5000))
    lookup_df = add_key_column(spark.range(1000, 1000 + 2 * wanted, 2))
    table = KeyedTable(spark, str(tmp_path), schemas.of(df), ["key"])
    table.upsert(df, 0)
    assert bag(table.read(keys_of=lookup_df).select("id")) == bag(
        lookup_df.select("id")
    )
    scan_count = df.where(build_pushdown_filter(lookup_df, "key")).count()
    assert (
        scan_count == 5000
        if wanted and key == INVALID_UTF8_EXPR
        else wanted <= scan_count <= 3 * wanted
    )


def test_keyed_table_rejects_mismatched_table_definition(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), "id bigint", ["id"]).upsert(spark.range(1), 0)
    with pytest.raises(ValueError, match="another table"):
        KeyedTable(spark, str(tmp_path), "id bigint", []).upsert(spark.range(1), 1)


def make_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_shared_dir(spark):
    files = workspace.materialize(spark.range(3), "example").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_shared_dir_is_required_outside_local_mode():
    assert workspace.get_shared_dir(
        make_session_without_shared_dir("local[2]")
    ).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_session_without_shared_dir("yarn"))
