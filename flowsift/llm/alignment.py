"""Alignment of two hash sequences, computing the dynamic programming table one row at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from flowsift.llm.runs import isin_sorted

MATCH, MISMATCH, GAP = 2, -1, -1
FIRST_BAND = 256


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _banded_lcs_length(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Compute the LCS length within a band that allows ``band`` skipped symbols in ``left``, the shorter sequence."""
    row = np.zeros(len(right) + 1, np.int32)
    for i, symbol in enumerate(left):
        low = max(0, i - band)
        high = min(len(right), i + len(right) - len(left) + band + 1)
        best = np.maximum(
            row[low + 1 : high + 1], row[low:high] + (right[low:high] == symbol)
        )
        np.maximum.accumulate(best, out=row[low + 1 : high + 1])
    return int(row.max())


def _iter_banded_lcs_lengths(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> Iterator[int]:
    """Yield successive lower bounds on the LCS length. The last is exact if the LCS reaches ``min_length``.

    The minimum length limits skipped symbols, confining the alignment to a band around the diagonal. Narrower bands
    are tried first. Symbols unique to one sequence and the common prefix and suffix are stripped beforehand.
    """
    left, right = sorted(
        (
            left[isin_sorted(left, np.sort(right))],
            right[isin_sorted(right, np.sort(left))],
        ),
        key=len,
    )
    max_band, affix_length = len(left) - min_length, 0
    for _ in ("start", "end"):
        n_common = _common_prefix_length(left, right)
        affix_length = affix_length + n_common
        left = left[n_common:][::-1]
        right = right[n_common:][::-1]
    yield affix_length

    band = -1
    while band < max_band:
        band = min(max(8 * band, FIRST_BAND), max_band)
        banded_length = _banded_lcs_length(left, right, band)
        max_band = min(max_band, len(left) - banded_length)
        yield affix_length + banded_length


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Check whether the sequences share a subsequence of at least ``min_length`` symbols."""
    return any(
        length >= min_length
        for length in _iter_banded_lcs_lengths(left, right, min_length)
    )


def lcs_length(left: np.ndarray, right: np.ndarray, min_length: int) -> int:
    """Return the longest common subsequence (LCS) length. Lengths below ``min_length`` may be underestimated."""
    return max(_iter_banded_lcs_lengths(left, right, min_length))


def _find_best_alignment_cell(
    pattern: np.ndarray, text: np.ndarray
) -> tuple[int, int, int]:
    gap_penalties = GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    best = (0, 0, 0)
    for i, symbol in enumerate(pattern, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(text == symbol, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        j = int(row.argmax())
        if row[j] > best[0]:
            best = int(row[j]), i, j
    return best


def smith_waterman(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in ``text``."""
    score, pattern_end, end = _find_best_alignment_cell(pattern, text)
    _, _, length = _find_best_alignment_cell(
        pattern[:pattern_end][::-1], text[:end][::-1]
    )
    return score, end - length, end
