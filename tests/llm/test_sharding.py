from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from flowsift.llm import queries
from flowsift.llm.sharding import shard_documents, write_shards
from tests.building import read_rows
from tests.llm.texts import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)


def contiguous_shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shard_sizes_meet_tolerance_despite_duplicate_text_skew(spark):
    texts = [random_text(n, 1 + n % 7) for n in range(4000)] + [
        random_text("copied", 4)
    ] * 3000
    rows = shard_documents(
        documents(spark, enumerate(texts)), 7, tolerance=0.002
    ).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == list(enumerate(texts))
    sizes = contiguous_shard_sizes(rows)
    assert sorted(sizes) == list(range(7))
    assert list(sizes.values()) == pytest.approx([sizes.total() / 7] * 7, rel=0.0041)


def test_edge_case_rows_keep_columns_and_assignments_regardless_of_partitioning(
    spark, tmp_path
):
    docs_df = documents(spark, edge_case_rows()).withColumnRenamed("lang", "shard")
    sharded_df = shard_documents(docs_df, 40)
    assert sharded_df.columns == [*docs_df.drop("shard").columns, "shard", "slot"]
    assert collect_sorted_tuples(sharded_df, "doc_id", "text", "key") == sort_rows(
        (*row, "extra") for row in edge_case_rows()
    )
    assert set(contiguous_shard_sizes(sharded_df.collect())) <= set(range(40))

    write_shards(shard_documents(docs_df.repartition(7), 40), str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard", "slot"
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted_tuples(sharded_df, *columns)


@pytest.mark.parametrize(
    ("rows", "shards"), [([], 4), ([(1, "same")] * 500, 4), ([(1, "a"), (2, "b")], 1)]
)
def test_unsplittable_corpus_uses_at_most_one_shard(spark, rows, shards):
    sharded_rows = shard_documents(documents(spark, rows), shards).collect()
    assert len(sharded_rows) == len(rows) and len(
        contiguous_shard_sizes(sharded_rows)
    ) == bool(rows)


def test_job_balances_bytes_without_python_udfs_or_shuffling_text(
    spark, medium_dir, capsys
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    assignments_df = queries.assign_shards(spark, medium_dir)
    expected = (
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert collect_sorted_tuples(
        assignments_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    sizes = [size for _, size in assignments_df.groupBy("shard").sum("size").collect()]
    assert sizes == pytest.approx(
        [sum(sizes) / 16] * 16, abs=max(map(len, texts.values())) + 2
    )

    assignments_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
    assert not any(
        "text#" in node for node in plan.split("\n\n") if ") Exchange" in node
    )


def test_job_computes_checksums_from_sharded_text(spark, small_dir, monkeypatch):
    def shard_and_replace_text(docs_df, shards):
        return shard_documents(docs_df, shards).withColumn("text", lit("arrived"))

    monkeypatch.setattr(queries.sharding, "shard_documents", shard_and_replace_text)
    checksums = collect_sorted_tuples(
        queries.assign_shards(spark, small_dir), "size", "text_crc32"
    )
    assert set(checksums) == {(len("arrived") + 1, zlib.crc32(b"arrived"))}
