from __future__ import annotations

from itertools import product
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsift.llm import alignment
from flowsift.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    has_common_subsequence,
    lcs_length,
    smith_waterman,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14).map(np.array)


def reference_alignment_score(left, right, match, mismatch, gap):
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in product(range(len(left)), range(len(right))):
        diagonal = scores[i, j] + (match if left[i] == right[j] else mismatch)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + gap, scores[i + 1, j] + gap
        )
    return scores.max()


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_banded_lcs_matches_full_matrix_reference(left, right):
    expected = reference_alignment_score(left, right, 1, 0, 0)
    for first_band, min_length in product((1, 100), range(15)):
        with patch.object(alignment, "FIRST_BAND", first_band):
            assert has_common_subsequence(left, right, min_length) == (
                expected >= min_length
            )
            actual = lcs_length(left, right, min_length)
            assert actual == expected if expected >= min_length else actual <= expected


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_returns_optimal_score_and_span(pattern, text):
    score, start, end = smith_waterman(pattern, text)
    assert score == reference_alignment_score(pattern, text, MATCH, MISMATCH, GAP)
    assert score == reference_alignment_score(
        pattern, text[start:end], MATCH, MISMATCH, GAP
    )
