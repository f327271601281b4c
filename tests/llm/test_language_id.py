from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pytest

from flowsift.llm import language_id, queries
from flowsift.llm.language_id import viterbi_spans, fit_model, label_spans
from tests.building import read_rows
from tests.llm.texts import documents, sort_rows, edge_case_rows, random_text

# Synthetic languages, each with its own alphabet.
ALPHABETS = {
    "front": "abcdefghijklmno",
    "back": "klmnopqrstuvwxyzé",
    "cyrillic": "абвгдежзик",
    "kana": "あいうえおかきく",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, random_text(lang, 3000, alphabet), None, lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    invalid_rows = [
        (2, None, None, "silent"),
        (3, "123 ...", None, "digits"),
        (4, "unlabelled", None, None),
    ]
    return fit_model(documents(spark, rows + invalid_rows))


@pytest.mark.parametrize("penalty", [0, 3, 10, 1000])
def test_viterbi_span_score_matches_per_word_recurrence(monkeypatch, penalty):
    monkeypatch.setattr(language_id, "_VITERBI_BLOCK", 16)
    for n_words in (1, 2, 16, 17, 200):
        scores = np.random.default_rng(n_words).integers(-9, 0, (3, n_words))
        best_scores = np.zeros(3)
        for word_scores in scores.T:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        spans = viterbi_spans(scores, penalty)
        assert (
            spans[0][0] == 0
            and spans[-1][1] == n_words
            and all(a[1] == b[0] for a, b in pairwise(spans))
        )
        assert (
            sum(scores[lang, start:end].sum() - penalty for start, end, lang in spans)
            + penalty
            == best_scores.max()
        )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    word_counts = {"front": 40, "cyrillic": 1, "back": 9, "kana": 3}
    segments = [
        (lang, random_text((lang, n), n, ALPHABETS[lang]))
        for lang, n in word_counts.items()
    ]
    text = " 42 ".join(segment for _, segment in segments)
    (row,) = label_spans(documents(spark, [(1, text, None, "back")]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert (row.lang, row.share) == (
        "front",
        sum(map(str.isalpha, segments[0][1])) / sum(map(str.isalpha, text)),
    )


def test_assigns_known_language_to_every_edge_case_row_with_letters(spark, model):
    assert model.languages == sorted(ALPHABETS)
    rows = [*edge_case_rows(), (1, "ελληνικά"), (2, "3.14")]
    predictions = label_spans(documents(spark, rows), model).collect()
    expected = ((doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows)
    assert sort_rows(
        (row.doc_id, row.lang in ALPHABETS) for row in predictions
    ) == sort_rows(expected)
    assert all(
        (
            0 < row.share <= 1
            if row.lang in ALPHABETS
            else (row.lang, row.share) == ("und", 0)
        )
        for row in predictions
    )


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert label_spans(documents(spark, []), model).isEmpty()
    empty_model = fit_model(documents(spark, []))
    assert label_spans(documents(spark, [(1, "text")]), empty_model).collect() == [
        (1, "und", 0.0, [])
    ]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    rows = queries.identify_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
