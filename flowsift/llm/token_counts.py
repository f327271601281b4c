"""Exact token counts for every prefix of a text, computed by dynamic programming.

Dropping the last token of a BPE encoding leaves the encoding of the preceding text. Among the vocabulary
entries ending at a position, exactly one can therefore follow the last token of its preceding prefix, and the
count at that position is that prefix's count plus one. One pass builds the table used for truncation and budget
queries. Counts are not monotonic: a partial word can take more tokens than the whole word.

Each input row produces one output row, regardless of its id. Null text is treated as empty and has no tokens.
Texts are processed in full at any length, special tokens count as one token each, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, pairwise
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, get, least, transform, when
from tokenizers import Tokenizer

from flowsift.llm.byte_pairs import ChunkCache, load_tokenizer, broadcast_tokenizer
from flowsift.llm.corpus import split_batches_by_bytes, select_texts

PAIR_CACHE_SIZE = 1 << 18

# Fast path: most chunks match this pattern and form a single pre-token, so they can skip the pre-tokenizer.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_IS_UTF8_START_BYTE = bytes(byte & 0xC0 != 0x80 for byte in range(256))


class PrefixTokenCounter:
    """Computes the change in token count for each successive character of a text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._plain_words = not any(map(_PLAIN_WORD_PATTERN.fullmatch, self._specials))
        self._spellings = [
            self._split(chr(code_point))[0][0] for code_point in range(256)
        ]
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._vocabulary = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._vocabulary.add_word(token, token)
        self._vocabulary.make_automaton()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly those tokens. ``left`` may be empty."""
        tokens = self._model.tokenize(left + right)
        return len(tokens) == 1 + bool(left) and tokens[-1].value == right

    def _counts(self, pre_token: str, symbols: str) -> list[int]:
        """Return the token count of each prefix of a pre-token. ``symbols`` encodes it as one character per byte."""
        last_tokens = [""]
        counts = [0]
        next_position = 0
        is_valid_pair = self._may_follow
        for position, token in self._vocabulary.iter(symbols):
            if position == next_position:
                start = position + 1 - len(token)
                if is_valid_pair(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    next_position += 1
        if len(symbols) == len(pre_token):
            return counts
        return [
            *compress(counts, pre_token.encode().translate(_IS_UTF8_START_BYTE)),
            counts[-1],
        ]

    def _pieces(self, text: str) -> Iterator[tuple[str, list[int]]]:
        """Yield each pre-token or special token with its prefix token counts."""
        for segment in self._around_specials(text):
            if segment in self._specials:
                yield segment, [0] * len(segment) + [1]
            else:
                for symbols, (start, end) in self._split(segment):
                    yield segment[start:end], self._counts(segment[start:end], symbols)

    def _unsettled(self, previous: str, pre_token: str) -> int:
        """Return the maximum prefix length of ``pre_token`` at which truncation changes how the text is split."""
        if pre_token in self._specials or pre_token in ("'re", "'ve", "'ll"):
            return len(pre_token) - 1
        return int(previous.isspace() and pre_token[0].isspace())

    def steps(self, text: str) -> list[int]:
        if self._plain_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            counts = self._counts(text, text.translate(self._spellings))
            return list(map(sub, counts[1:], counts))
        deltas: list[int] = []
        previous, previous_count, excess = "", 0, 0
        for pre_token, counts in self._pieces(text):
            count, counts[0] = counts[-1], excess
            for size in range(1, self._unsettled(previous, pre_token) + 1):
                counts[size] = (
                    sum(
                        table[-1]
                        for _, table in self._pieces(previous + pre_token[:size])
                    )
                    - previous_count
                )
            deltas += map(sub, counts[1:], counts)
            previous, previous_count, excess = pre_token, count, counts[-1] - count
        return deltas


def _iter_prefix_tables(
    batches: Iterable[pa.RecordBatch], tokenizer_spec: str
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield each batch with one table per text, holding the token counts of its first 0, 1, 2, ... characters."""
    counter = PrefixTokenCounter(load_tokenizer(tokenizer_spec))
    cache = ChunkCache(
        lambda chunks: pa.array(
            map(counter.steps, chunks.to_pylist()), pa.large_list(pa.int32())
        )
    )
    for batch in split_batches_by_bytes(batches):
        deltas, offsets = cache(batch["text"])
        prefix_sums = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=prefix_sums[1:])
        yield batch, [
            prefix_sums[start : end + 1] - prefix_sums[start]
            for start, end in pairwise(offsets)
        ]


def build_prefix_tables(
    docs_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``prefix_tokens``, whose element ``i`` is the token count of the first ``i`` characters.

    Persist the result to query it later with ``tokens_in_prefix`` and ``longest_prefix_within``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)

    def build_batch_tables(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tables in _iter_prefix_tables(batches, tokenizer_broadcast.value):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "prefix_tokens": pa.array(tables, pa.list_(pa.int32())),
                }
            )

    return select_texts(docs_df).mapInArrow(
        build_batch_tables, "doc_id bigint, prefix_tokens array<int>"
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return get(prefix_tokens, least(n_chars, F.size(prefix_tokens) - 1).cast("int"))


def longest_prefix_within(prefix_tokens: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    return array_max(
        transform(prefix_tokens, lambda count, n_chars: when(count <= budget, n_chars))
    )


def count_tokens(
    docs_df: DataFrame, budget: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Count tokens and find the longest prefix within ``budget``, without persisting the prefix tables.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, and that prefix's length in characters (``fit_chars``)
    and in tokens (``fit_tokens``).
    """
    if budget < 0:
        raise ValueError("The token budget must not be negative.")
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tables in _iter_prefix_tables(batches, tokenizer_broadcast.value):
            cutoffs = [np.flatnonzero(table <= budget)[-1] for table in tables]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": pa.array([table[-1] for table in tables], pa.int64()),
                    "fit_chars": pa.array(cutoffs, pa.int64()),
                    "fit_tokens": pa.array(
                        [table[i] for table, i in zip(tables, cutoffs, strict=True)],
                        pa.int64(),
                    ),
                }
            )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, fit_chars bigint, fit_tokens bigint"
    return select_texts(docs_df).mapInArrow(count_batch_tokens, schema)
