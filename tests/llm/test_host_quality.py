from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit, try_parse_url

from flowsift.llm import queries
from flowsift.llm.host_quality import (
    drop_rejected,
    fit_prior,
    evaluate_document_quality,
)
from flowsift.llm.queries_sql import JUDGE_DOCUMENT_QUALITY
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(5)
    repetitive_rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#\v", "\n"], k=n)))
        for n in range(150)
    ]
    threshold_row = 200, f"{random_text(1, 5)} {random_text(2, 40)} {random_text(1, 5)}"
    rows = [
        *edge_case_rows(),
        *repetitive_rows,
        threshold_row,
        (201, "again and " * 50_000),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_sorted_tuples(
        evaluate_document_quality(documents(spark, rows)), "doc_id", *columns
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_drops_entire_low_quality_host_unless_sample_is_small(
    spark, without_broadcasts
):
    counts_by_host = {f"good{n}": (45, 5) for n in range(12)} | {
        "spam": (20, 180),
        "unlucky": (1, 2),
        None: (1, 30),
    }
    texts = [
        (host, text)
        for host, (n_good, n_bad) in counts_by_host.items()
        for text in [random_text(host, 30)] * n_good + ["junk"] * n_bad
    ]
    docs_df = documents(
        spark,
        [
            (n, text, host and f"https://{host}/{n}")
            for n, (host, text) in enumerate(texts)
        ],
    )
    host_col = try_parse_url("source", lit("HOST"))
    accepted_df = drop_rejected(docs_df, host_col)
    assert accepted_df.columns == docs_df.columns
    expected = {
        name: n_good for name, (n_good, _) in counts_by_host.items() if name != "spam"
    }
    assert dict(accepted_df.groupBy(host_col).count().collect()) == expected


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(2, 200, 4000)
    host_counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    prior = fit_prior(
        spark.createDataFrame(
            host_counts, "host_documents bigint, host_failures bigint"
        )
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(JUDGE_DOCUMENT_QUALITY)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(
        collect_rows(queries.judge_document_quality(spark, small_dir)), expected
    )
