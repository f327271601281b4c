from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from tests.llm.texts import (
    documents,
    replace_words,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)

# Synthetic benchmark item.
BENCHMARK_ITEM = random_text("benchmark item", 30)


def write_corpus(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "removed": lit("extra")}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    shared_line = random_text("shared line", 12)
    clean_texts = {1: random_text(1, 200), 2: f"{random_text(2, 60)}\n{shared_line}"}
    near_duplicate = replace_words(clean_texts[1], [50, 120])
    contaminated = f"{random_text(7, 60)} {BENCHMARK_ITEM}"
    dirty_texts = {
        3: "spam " * 50,
        4: near_duplicate,
        5: f"{shared_line}\n{random_text(5, 60)}",
        6: shared_line,
        7: contaminated,
    }
    docs_df = write_corpus(
        spark, tmp_path, [*clean_texts.items(), *dirty_texts.items(), *edge_case_rows()]
    )
    schema, doc_ids_by_stage = docs_df.schema, []
    for name, apply_stage in corpus_pipeline.STAGES:
        assert (
            docs_df.schema == schema
            and docs_df.filter(col("n_chars") != length("text")).isEmpty()
        )
        apply_stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append(
            [
                doc_id
                for doc_id, in collect_sorted_tuples(
                    docs_df.filter("doc_id < 10"), "doc_id"
                )
            ]
        )
    assert doc_ids_by_stage == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 5, 7],
        [1, 2, 5],
        [1, 2, 5],
    ]

    texts = [
        *clean_texts.items(),
        (5, random_text(5, 60)),
        *{row for row in edge_case_rows() if 30 <= len((row[1] or "").split()) < 100},
    ]
    tokenized = (
        (n, [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        for n, text in texts
    )
    expected = sort_rows((n, zlib.crc32(np.array(ids, "<u4"))) for n, ids in tokenized)
    assert (
        collect_sorted_tuples(
            docs_df.filter(~col("doc_id").eqNullSafe(1050)), "doc_id", "ids_crc32"
        )
        == expected
    )


def test_packing_stage_writes_every_token_id(spark, tmp_path, tokenizer):
    texts = {n: random_text(n, 20 + 90 * n) for n in range(6)}
    placements_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, texts.items()), "", str(tmp_path / "out")
    )
    sequences = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "out/sequences")), "sequence_id", "ids"
        )
    )
    restored_ids = {n: [] for n in texts}
    for piece in placements_df.orderBy("piece").collect():
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert restored_ids == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in texts.items()
    }
    assert sum(map(len, sequences.values())) == sum(map(len, restored_ids.values()))


def test_span_deduplication_preserves_null_and_empty_texts(spark, tmp_path):
    docs_df = write_corpus(spark, tmp_path, edge_case_rows())
    assert collect_sorted_tuples(
        corpus_pipeline.cut_repeated_text(spark, docs_df, str(tmp_path)), "*"
    ) == collect_sorted_tuples(docs_df, "*")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
