from __future__ import annotations

import random

from flowsift.llm import queries
from flowsift.llm.line_dedup import remove_duplicate_spans
from tests.building import read_rows
from tests.llm.texts import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)


def remove_spans(text, spans):
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


def minimal_line_windows(lines, min_bytes):
    """Return the shortest line windows of at least ``min_bytes`` that start or end at each line."""
    windows = set()
    for index in range(len(lines)):
        forward = [(index, end) for end in range(index + 1, len(lines) + 1)]
        backward = [(start, index + 1) for start in range(index, -1, -1)]
        for candidates in (forward, backward):
            windows.update(
                [
                    window
                    for window in candidates
                    if len("\n".join(lines[slice(*window)]).encode()) >= min_bytes
                ][:1]
            )
    return sorted(windows)


def test_line_deduplication_matches_sequential_reference(spark, without_broadcasts):
    rng = random.Random(2)
    line_pool = [f"É{random_text(n, 1 + n % 6)}" for n in range(300)]
    transforms = str, str.upper, lambda line: line.replace(" ", " \t")
    texts = [
        [rng.choice(transforms)(rng.choice(line_pool)) for _ in range(n % 9)]
        for n in range(120)
    ]
    first_seen, expected = {}, []
    for doc_id, lines in enumerate(texts):
        normalized_lines, removed_indices = [
            " ".join(line.lower().split()) for line in lines
        ], set()
        for start, end in minimal_line_windows(normalized_lines, 20):
            first_id, first_end = first_seen.setdefault(
                tuple(normalized_lines[start:end]), (doc_id, end)
            )
            removed_indices.update(
                range(start, end) if first_id < doc_id or first_end <= start else ()
            )
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        expected.append((doc_id, "\n".join(retained_lines)))
    deduplicated_df = remove_duplicate_spans(
        documents(spark, enumerate(map("\n".join, texts))), passage_words=None
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        expected
    )


def test_removes_short_lines_in_duplicate_blocks_or_above_chance_frequency(spark):
    block = f"Hi.\n{random_text('boilerplate', 8)}\nBye.\nEnd"
    bodies = {n: random_text(n, 9) for n in range(70)}
    footers = (
        dict.fromkeys(range(3), block)
        | dict.fromkeys(range(3, 6), "Bye.")
        | dict.fromkeys(range(6, 70), "Top.")
    )
    rows = [(n, f"{bodies[n]}\n{footers[n]}") for n in bodies]
    expected = [(n, text if n in (0, 3, 4, 5, 6) else bodies[n]) for n, text in rows]
    assert collect_sorted_tuples(
        remove_duplicate_spans(documents(spark, rows)), "doc_id", "text"
    ) == sort_rows(expected)


def test_keeps_only_first_occurrence_of_inline_passage(spark):
    passages = {n: random_text(("passage", n), 50 + n) for n in range(12)}
    short_passage = random_text("short enough to stay", 40)
    texts = [
        f"{random_text(n, n + 1)} {passages[n % 12]} {random_text(-n - 1, 7)} {short_passage} {n}"
        for n in range(36)
    ]
    rows = remove_duplicate_spans(documents(spark, enumerate(texts))).collect()
    assert len(rows) == 36
    for row in rows:
        assert row.text == remove_spans(texts[row.doc_id], row.removed)
        removed_words = set(texts[row.doc_id].split()) - set(row.text.split())
        passage_words = passages[row.doc_id % 12].split()
        assert (
            not removed_words
            if row.doc_id < 12
            else removed_words == set(passage_words)
        )


def test_removes_frequent_passage_exactly_regardless_of_case_whitespace_or_offset(
    spark, without_broadcasts
):
    passage = f"É{random_text('frequent', 57)}"
    variants = passage, passage.upper(), passage.replace(" ", "\u00a0 ")
    contexts = {
        n: (random_text(n, n % 12), random_text(-n - 1, n % 5)) for n in range(1, 90)
    }
    rows = [
        (n, f"{prefix} {variants[n % 3]} {suffix}".strip())
        for n, (prefix, suffix) in contexts.items()
    ]
    expected = [rows[0], *((n, " ".join(contexts[n]).strip()) for n, _ in rows[1:])]
    assert collect_sorted_tuples(
        remove_duplicate_spans(documents(spark, rows * 2)), "doc_id", "text"
    ) == sort_rows(expected * 2)


def test_result_is_independent_of_arrow_batch_boundaries(spark):
    line = random_text("in every document", 8)
    rows = [(n // 3, f"{line}\n{random_text(n // 3, 8)}\n{line}") for n in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        actual = collect_sorted_tuples(
            remove_duplicate_spans(documents(spark, rows).coalesce(1)), "doc_id", "text"
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == sort_rows(
        (n, f"{line}\n" * (n == 0) + random_text(n, 8)) for n, _ in rows
    )


def test_preserves_edge_case_rows_and_empties_their_duplicates(spark):
    line = random_text("line", 8)
    paragraph = random_text("paragraph", 8)
    expected_text_by_row = {
        (2000, random_text("long", 40_000)): "",
        (None, random_text("repeated", 70)): "",
        (
            2001,
            f"{line}\n  {line}\n\n    {paragraph}\n{line}\n",
        ): f"{line}\n\n    {paragraph}\n",
        (2002, "echo " * 500 + "end"): "echo " * 41 + "end",
    }
    docs_df = documents(
        spark, [*edge_case_rows(), *expected_text_by_row]
    ).withColumnRenamed("lang", "removed")
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        *edge_case_rows(),
        *((doc_id, text) for (doc_id, _), text in expected_text_by_row.items()),
    ]
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "starts"
    ) == sort_rows((*row, "extra") for row in expected)


def test_job_reports_removed_spans_and_leaves_no_long_duplicates(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    rows = queries.remove_repeated_text(spark, small_dir).collect()
    doc_id_by_ngram = {}
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.text == remove_spans(texts[row.doc_id], row.removed)
        assert row.n_chars_removed == len(texts[row.doc_id]) - len(row.text)
        for ngram in zip(*(row.text.split()[offset:] for offset in range(50))):
            assert doc_id_by_ngram.setdefault(ngram, row.doc_id) == row.doc_id
