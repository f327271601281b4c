"""Byte-level BPE tokenization with per-chunk caching.

These tokenizers never merge across a boundary where whitespace follows a visible character, or a period or
comma follows a letter, regardless of what comes next. Texts are split at these boundaries into roughly word-sized
chunks. Most chunks repeat, so a task tokenizes each distinct chunk once and reuses the cached result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from flowsift.llm.runs import isin_sorted
from flowsift.llm.words import utf8_to_strings, byte_mask, span_hashes, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20
MEMO_BYTES = 24 << 20

_VISIBLE = r"[\p{L}\p{M}\p{N}\p{P}\p{S}]"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Validate and broadcast a ``tokenizers`` JSON file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is larger than {MAX_TOKENIZER_BYTES} bytes.")
    tokenizer_json = file.read_text(encoding="utf-8")
    if not _supports_chunking(load_tokenizer(tokenizer_json)):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
    return spark.sparkContext.broadcast(tokenizer_json)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # A task has one core, so the library's own thread pool would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(re.search(r"[\s.,]", token.content) for token in added_tokens)
    )


class ChunkCache:
    """Maps text chunks to integer lists, caching up to ``MEMO_BYTES`` of results keyed by 64-bit hash."""

    def __init__(self, compute: Callable[[pa.Array], pa.LargeListArray]) -> None:
        self._compute = compute
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)
        self._numbers = pa.array([], pa.large_list(pa.int32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened results for all texts and the offsets that delimit each text's results."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        before, after = data[:-1], data[1:]
        is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & byte_mask(
            data, _VISIBLE
        )[:-1]
        is_boundary[1:-1] |= (
            ((after == ord(".")) | (after == ord(",")))
            & (before >= ord("a"))
            & (before <= ord("z"))
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded_chunks = utf8_to_strings(data, chunk_offsets).dictionary_encode()
        results = self._look_up(encoded_chunks.dictionary).take(encoded_chunks.indices)
        return (
            results.values.to_numpy(),
            results.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.LargeListArray:
        """Look up distinct chunks, computing cache misses. ``_rows`` maps the sorted ``_hashes`` to ``_numbers``."""
        while (
            self._hashes.nbytes + self._rows.nbytes + self._numbers.nbytes > MEMO_BYTES
        ):
            # Evict the newer half: the earliest chunks tend to be the most frequent.
            self._numbers = self._numbers[: len(self._numbers) // 2]
            keep_mask = self._rows < len(self._numbers)
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]

        data, offsets = utf8_bytes(chunks)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        hashes, first_indices, inverse_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        is_miss = ~isin_sorted(hashes, self._hashes)
        insert_indices = self._hashes.searchsorted(hashes[is_miss])
        self._hashes = np.insert(self._hashes, insert_indices, hashes[is_miss])
        self._rows = np.insert(
            self._rows,
            insert_indices,
            len(self._numbers) + np.arange(len(insert_indices)),
        )
        self._numbers = pa.concat_arrays(
            [self._numbers, self._compute(chunks.take(first_indices[is_miss]))]
        )
        return self._numbers.take(
            self._rows[self._hashes.searchsorted(hashes)][inverse_indices]
        )
