from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from flowsift.llm.corpus import select_texts, exclude_documents
from flowsift.llm.line_dedup import remove_duplicate_spans
from flowsift.operators.joins import BROADCAST_LIMIT_CONF
from tests.llm.texts import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)


@pytest.fixture
def room_for_one_bitmap(spark):
    """Lower the broadcast limit so that a few hundred findings exceed it but their Bloom filter fits."""
    spark.conf.set(BROADCAST_LIMIT_CONF, "4096")
    yield
    spark.conf.unset(BROADCAST_LIMIT_CONF)


def test_bloom_filtered_join_excludes_only_matching_documents(
    spark, room_for_one_bitmap
):
    excluded_rows = [(n or None, f"unwanted {n}") for n in range(400)] + [
        (1052, "unwanted, and its id is shared")
    ]
    docs_df = documents(spark, [*edge_case_rows(), *excluded_rows]).withColumns(
        dict.fromkeys(("document", "_bitmap"), lit(1))
    )
    filtered_df = exclude_documents(
        docs_df, select_texts(docs_df).filter(col("text").startswith("unwanted"))
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(
        edge_case_rows()
    )


def test_texts_that_bypass_bloom_filtered_join_are_unchanged(
    spark, room_for_one_bitmap
):
    footer = random_text("footer", 8)
    texts = {n: random_text(n, 8) for n in range(400)}
    docs_df = documents(
        spark,
        [*edge_case_rows(), *((n, f"{text}\n{footer}") for n, text in texts.items())],
    )
    texts[0] += f"\n{footer}"
    assert collect_sorted_tuples(
        remove_duplicate_spans(docs_df), "doc_id", "text"
    ) == sort_rows([*edge_case_rows(), *texts.items()])
