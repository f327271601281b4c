from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from flowsift.functions.documents import parse_json_object
from flowsift.sources.keyed_table import KeyedTable
from flowsift.sources.tables import read_table, register_table, create_small_df
from flowsift.storage import job_dir, shared_dir

SCHEMA = "key int, value string"


def test_upserts_replace_rows_across_compactions_and_are_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=2)
    expected = {}
    for increment, rows in {
        "a": {1: "x", 2: "x"},
        "b": {2: None},
        "c": {3: "y"},
        "d": {},
        "e_f": {1: "z"},
    }.items():
        table.upsert(spark.createDataFrame(list(rows.items()), SCHEMA), increment)
        expected |= rows
        assert dict(table.read().collect()) == expected
    table.upsert(spark.createDataFrame([(1, "again")], SCHEMA), "b")
    assert dict(table.read().collect()) == expected
    assert table.increments() == ["a", "b", "c", "d", "e_f"]


def test_compaction_rewrites_only_recent_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=2)
    for key in range(6):
        table.upsert(create_small_df(spark, [(key, "x")], SCHEMA), str(key))
    assert sorted(
        row.key for row in spark.read.parquet(f"{tmp_path}/version=5").collect()
    ) == [4, 5]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "version=3",
        "version=5",
    }
    assert sorted(row.key for row in table.read().collect()) == list(range(6))


def test_clustered_table_pushes_down_key_range_filter(spark, tmp_path, capsys):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], SCHEMA, compact_every=2, clustered_by="key"
    )
    for increment, keys in {"a": (1, 5, 9), "b": (2, 5), "c": (7,)}.items():
        table.upsert(
            create_small_df(spark, [(key, increment) for key in keys], SCHEMA),
            increment,
        )
    result_df = table.read(
        create_small_df(spark, [(5,), (9,), (9,), (None,)], "key int")
    )
    assert sorted(result_df.collect()) == [(5, "b"), (9, "a")]
    result_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(key,5), LessThanOrEqual(key,9)" in capsys.readouterr().out
    )
    assert table.read(create_small_df(spark, [], "key int")).isEmpty()


def test_key_lookup_skips_files_without_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    for increment, keys in {"a": (1, 9), "b": (2, 8), "c": (3, 7), "d": (1, 6)}.items():
        table.upsert(
            create_small_df(spark, [(key, increment) for key in keys], SCHEMA),
            increment,
        )
    result_df = table.read(create_small_df(spark, [(1,), (5,)], "key int"))
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "version=0",
        "version=3",
    }
    assert result_df.collect() == [(1, "d")]
    assert all(map(table.has_increment, "abcd")) and not table.has_increment("e")


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    spark.createDataFrame([(9, "half written")], SCHEMA).write.parquet(
        str(tmp_path / "version=0")
    )
    assert table.read().isEmpty()
    table.upsert(spark.createDataFrame([(1, "x")], SCHEMA), "a")
    assert table.read().collect() == [(1, "x")]


def test_job_dirs_are_unique_and_under_shared_dir(spark):
    assert job_dir(spark).startswith(shared_dir(spark))
    assert job_dir(spark) != job_dir(spark)


def test_shared_dir_must_be_configured_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_read_table_fails_on_missing_columns(spark, tmp_path):
    spark.range(1).toDF("verdict_id").write.parquet(str(tmp_path / "verdicts.parquet"))
    with pytest.raises(ValueError, match="flow_id, labelled_at, label"):
        read_table(spark, str(tmp_path), "verdicts")


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "precious", str(tmp_path), spark.range(1).schema)
    assert spark.table("precious").count() == 3


def test_only_strict_json_objects_are_parsed(spark):
    # Synthetic payloads that are intentionally not valid JSON objects.
    invalid_bodies = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": 1}]',
        '{"a": 1},0]',
        '{"a": "\t"}',
        "[{}]",
    ]
    valid_bodies = ["{}", ' {"a": [1, {"b": "}"}]}\n']
    bodies_df = spark.createDataFrame(
        [(text,) for text in invalid_bodies + valid_bodies], "body string"
    )
    assert [
        row.body
        for row in bodies_df.filter(
            parse_json_object(spark, col("body")).isNotNull()
        ).collect()
    ] == valid_bodies
