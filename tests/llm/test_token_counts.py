from __future__ import annotations

import os
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from flowsift.llm import byte_pairs, queries
from flowsift.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    longest_prefix_within,
    build_prefix_tables,
    tokens_in_prefix,
)
from tests.building import read_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    edge_case_rows,
    collect_sorted_tuples,
)

FRAGMENTS = [
    *" \n\t  '.,-=0a<é日👧\x1c",
    " ",
    "\n",
    "aaaa",
    "the",
    "ing",
    "'ll",
    "'re",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def counter(tokenizer):
    return PrefixTokenCounter(tokenizer)


def make_chunk_memo(compute):
    return byte_pairs.ChunkCache(
        lambda chunks: pa.array(
            map(compute, chunks.to_pylist()), pa.large_list(pa.int32())
        )
    )


def n_tokens(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def prefix_token_counts(tokenizer, text):
    return [
        n_tokens(tokenizer, (text or "")[:end]) for end in range(len(text or "") + 1)
    ]


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)
    | st.text(max_size=12)
)
def test_prefix_table_matches_encoding_each_prefix(tokenizer, counter, text):
    cache = make_chunk_memo(counter.steps)
    deltas, _ = cache(pa.array([text]))
    assert list(accumulate(deltas, initial=0)) == prefix_token_counts(tokenizer, text)


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MEMO_BYTES", 100)
    length_cache = make_chunk_memo(lambda chunk: [len(chunk)])
    for size in range(1, 30):
        assert length_cache(pa.array([f"a {'b' * size} cc {'d' * size}"]))[
            0
        ].tolist() == [1, size + 1, 3, size + 1]


def test_prefix_tables_support_truncation_and_token_budget_lookups(spark, tokenizer):
    result_df = build_prefix_tables(
        documents(spark, enumerate(EDGE_CASE_TEXTS))
    ).withColumns(
        {
            "of_nine": tokens_in_prefix(col("prefix_tokens"), lit(9)),
            "within_five": longest_prefix_within(col("prefix_tokens"), lit(5)),
        }
    )
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        counts = prefix_token_counts(tokenizer, EDGE_CASE_TEXTS[row.doc_id])
        assert row.prefix_tokens == counts
        assert row.of_nine == counts[:10][-1]
        assert row.within_five == max(
            end for end, count in enumerate(counts) if count <= 5
        )


def test_counts_all_tokens_in_edge_case_rows(spark, tokenizer):
    rows = [*edge_case_rows(), (1, "a" * 50_001), (2, " " * 20_000 + "x")]
    expected = [
        (doc_id, len((text or "").encode()), n_tokens(tokenizer, text))
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        count_tokens(documents(spark, rows), 7), "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)
    assert count_tokens(documents(spark, []), 7).isEmpty()


def test_document_token_counts_match_tokenizer(spark, small_dir, tokenizer):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    rows = queries.count_document_tokens(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.n_tokens == n_tokens(tokenizer, texts[row.doc_id])
        assert row.over_limit == (row.n_tokens > 512)
        assert (
            row.fit_tokens
            == n_tokens(tokenizer, texts[row.doc_id][: row.fit_chars])
            <= 512
        )


def test_rejects_tokenizer_that_merges_across_chunks(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []),
            7,
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
