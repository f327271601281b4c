from __future__ import annotations

import re

import numpy as np

from flowsift.llm import queries
from flowsift.llm.alignment import smith_waterman
from flowsift.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from tests.building import read_rows
from tests.llm.texts import (
    documents,
    replace_words,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)

# Synthetic benchmark whose items all start with the same boilerplate prefix.
COMMON_PREFIX = "which of the following is"
BENCHMARK_ITEMS = {
    item_id: f"{COMMON_PREFIX} {random_text(('item', item_id), 35)}"
    for item_id in range(30)
}


def benchmark(spark, rows=None):
    edge_cases = [
        (40, None),
        (41, ""),
        (42, "too short"),
        (0, BENCHMARK_ITEMS[0]),
        (None, random_text("unnamed item", 20)),
    ]
    return spark.createDataFrame(
        [*BENCHMARK_ITEMS.items(), *edge_cases] if rows is None else rows,
        "item_id bigint, text string",
    )


def test_finds_offsets_of_verbatim_and_edited_items(spark, without_broadcasts):
    words = BENCHMARK_ITEMS[3].split()
    passages = {
        1: BENCHMARK_ITEMS[1].upper().replace(" ", ",\n"),
        2: replace_words(BENCHMARK_ITEMS[2], range(4, 39, 5)),
        3: " ".join([*words[:12], "so", "to", "speak", *words[12:20], *words[23:]]),
        None: random_text("unnamed item", 20),
    }
    rows = [
        (n, f"Ünï {random_text(n, 20_000 * n)} {passage} {random_text(-n, 9)}")
        for n, passage in enumerate(passages.values())
    ]
    clean_rows = [
        (n, f"{random_text(n, 10)} {COMMON_PREFIX} {random_text(-n, 10)}")
        for n in range(10, 60)
    ]
    leaks = find_leaks(documents(spark, rows + clean_rows), benchmark(spark)).collect()
    assert {
        leak.item_id: rows[leak.doc_id][1][leak.start : leak.end] for leak in leaks
    } == passages
    assert [leak.similarity == 1 for leak in sorted(leaks)] == [
        True,
        False,
        False,
        True,
    ]


def test_drops_all_contaminated_documents_and_keeps_edge_case_rows(spark):
    contaminated_rows = [
        (doc_id, f"{random_text(doc_id, 5)} {BENCHMARK_ITEMS[0]}")
        for doc_id in [*range(300), 7, None, 1052]
    ]
    docs_df = documents(spark, edge_case_rows() + contaminated_rows)
    decontaminated_df = drop_contaminated(docs_df, benchmark(spark))
    assert decontaminated_df.columns == docs_df.columns
    assert collect_sorted_tuples(decontaminated_df, "doc_id", "text") == sort_rows(
        edge_case_rows()
    )


def test_finds_edited_copies_and_excerpts_with_high_document_frequency(spark):
    items = {n: random_text(("common item", n), 60) for n in range(2)}
    passages = {
        0: replace_words(items[0], range(4, 59, 5)),
        1: " ".join(items[1].split()[20:33]),
    }
    rows = [
        (n, f"{random_text(n, 5)} {passages[n % 2]} {random_text(-n - 1, 5)}")
        for n in range(600)
    ]
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, list(items.items()))
    ).collect()
    actual = sorted(
        (leak.doc_id, leak.item_id, rows[leak.doc_id][1][leak.start : leak.end])
        for leak in leaks
    )
    assert actual == [(n, n % 2, passages[n % 2]) for n in range(600)]


def test_empty_benchmark_produces_no_leaks(spark):
    assert find_leaks(
        documents(spark, BENCHMARK_ITEMS.items()), benchmark(spark, [])
    ).isEmpty()


def test_job_matches_brute_force_alignment(spark, small_dir):
    def with_word_hashes(rows):
        return [
            (row, np.array([*map(hash, re.findall(r"[^\W_]+", row["text"].lower()))]))
            for row in rows
        ]

    items = with_word_hashes(read_rows(small_dir, "benchmark"))
    rules = LeakRules()
    expected = [
        (
            row["doc_id"],
            sum(
                smith_waterman(item_hashes, doc_hashes)[0]
                >= rules.needed_score(len(item_hashes))
                for _, item_hashes in items
            ),
        )
        for row, doc_hashes in with_word_hashes(read_rows(small_dir, "documents"))
    ]
    report = collect_sorted_tuples(
        queries.find_benchmark_leaks(spark, small_dir),
        "doc_id",
        "n_items",
        "contaminated",
    )
    assert report == sort_rows(
        (doc_id, n_items, n_items > 0) for doc_id, n_items in expected
    )
    assert any(n_items for _, n_items in expected)
