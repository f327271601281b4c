"""Vectorised word splitting and hashing for batches of texts, operating directly on Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from flowsift.llm.runs import lengths_to_offsets, positions_within_runs

LETTER_OR_DIGIT = r"[\p{L}\p{M}\p{N}]"
NON_WHITESPACE = r"\S"

# Constants of the SplitMix64 generator, all odd.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to pseudorandom 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN)
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` values, in about log2(width) passes."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    base_hashes = hashes.astype(np.uint64, copy=False)
    windows, current_width = base_hashes, 1
    for bit in f"{width:b}"[1:]:
        windows = (
            windows[:-current_width] * np.uint64(pow(_GOLDEN, current_width, 1 << 64))
            + windows[current_width:]
        )
        current_width *= 2
        if bit == "1":
            windows = windows[:-1] * np.uint64(_GOLDEN) + base_hashes[current_width:]
            current_width += 1
    return mix64(windows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts

    def read_blocks(block_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return uint64_view[block_starts] << (
            8 * np.maximum(block_starts + 8 - span_ends, 0)
        ).astype(np.uint64)

    hashes = mix64(read_blocks(starts, ends)) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_blocks)
    block_indices = positions_within_runs(n_blocks) + 1
    tail_hashes = mix64(
        read_blocks(starts[span_indices] + 8 * block_indices, ends[span_indices])
        ^ mix64(block_indices)
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_blocks)[:-1]
    )
    return hashes


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def code_point_mask(points: np.ndarray, character_class: str) -> np.ndarray:
    """Return a mask of the code points in ``character_class``, testing each distinct code point once."""
    match = regex.compile(character_class).match
    lookup = np.bincount(points) > 0
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        match(chr(point)) is not None for point in distinct_points
    ]
    return lookup[points]


def byte_mask(data: np.ndarray, character_class: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a character in ``character_class``."""
    ascii_table = code_point_mask(np.arange(256), character_class).tobytes()
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    non_ascii = np.flatnonzero(data >= 0x80)
    high_bytes = data[non_ascii]
    mask[non_ascii] = code_point_mask(code_points(high_bytes), character_class)[
        np.cumsum(high_bytes >= 0xC0) - 1
    ]
    return mask


class WordBatch:
    """The lowercased words of a batch of texts, flattened into one sequence.

    A word is a maximal run of characters in a class. Text ``i`` contains words ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, character_class: str = LETTER_OR_DIGIT) -> None:
        self.data, self.text_starts = utf8_bytes(pc.utf8_lower(texts))
        self._inside = byte_mask(self.data, character_class)
        padded = np.concatenate(([False], self._inside, [False]))
        word_before, word_after = padded[:-1], padded[1:]
        is_boundary = word_before != word_after
        is_boundary[self.text_starts] = True
        self.starts = np.flatnonzero(is_boundary & word_after)
        self.ends = np.flatnonzero(is_boundary & word_before)
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values into one array per text."""
        return np.split(values, self.first[1:-1])

    def strings(self) -> pa.Array:
        return utf8_to_strings(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the sliding windows of ``width`` words that do not cross a text boundary."""
        text_indices = self.owners()
        end_text_indices = text_indices[width - 1 :]
        return text_indices[: len(end_text_indices)] == end_text_indices

    def character_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word ranges, in code points relative to the containing text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        base = to_char_offsets(self.text_starts)[
            np.searchsorted(self.first, first_words, "right") - 1
        ]
        return (
            to_char_offsets(self.starts[first_words]) - base,
            to_char_offsets(self.ends[last_words]) - base,
        )
