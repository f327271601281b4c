from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsift.llm.corpus import split_batches_by_bytes
from flowsift.llm.words import (
    LETTER_OR_DIGIT,
    NON_WHITESPACE,
    WordBatch,
    mix64,
    window_hashes,
)

TEXTS = st.lists(st.text("aaaaabB \n.İẞKé 日👧", max_size=40), min_size=1, max_size=5)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS, st.sampled_from([LETTER_OR_DIGIT, NON_WHITESPACE]))
def test_words_spans_and_hashes_match_regex_reference(texts, character_class):
    words = WordBatch(pa.array(["cut off", *texts])[1:], character_class)
    matches = [list(regex.finditer(f"{character_class}+", text)) for text in texts]
    assert words.counts.tolist() == list(map(len, matches))

    indices = np.arange(len(words.starts))
    assert list(zip(*words.character_spans(indices, indices))) == [
        match.span() for text_matches in matches for match in text_matches
    ]
    expected_words = [
        pc.utf8_lower(match[0]).as_py()
        for text_matches in matches
        for match in text_matches
    ]
    assert words.strings().to_pylist() == expected_words
    assert (
        len(set(expected_words))
        == len(set(words.hashes()))
        == len(set(zip(expected_words, words.hashes())))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = window_hashes(mix64(np.array(values, int)), width)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_split_batches_by_bytes_preserves_all_rows():
    texts = ["x" * size for size in (4, 4, 4, 30, 0, 1)]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": texts})], limit=10
        )
    ]
    assert batches == [texts[:3], texts[3:4], texts[4:]]
