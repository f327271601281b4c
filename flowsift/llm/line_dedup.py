"""Hash-based deduplication of lines and passages across a corpus.

Text units are normalised (lowercased, whitespace collapsed), hashed and grouped by digest across the corpus.
The occurrence with the lowest id and offset is kept and the others are removed. There are two kinds of unit:

* lines, which correspond to paragraphs in extracted text. A line short enough to repeat by chance is removed only
  if its neighbouring lines repeat with it, or if its document frequency is far higher than expected by chance;
* passages, which catch text pasted into the middle of a line. Of every ten consecutive 41-word windows, the one
  with the minimum hash is selected (winnowing; Schleimer et al., 2003). Selection depends only on the words, so
  every duplicate of 50 words or more is found. ``passage_ends`` then extends the match to its exact boundaries.

Digests are shuffled once. Each task reads its documents in rank order and resolves frequent duplicates locally,
so a line present in every document sends two rows per task to its group, and task retries are deterministic.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lead,
    lit,
    rank,
    shiftright,
    sort_array,
    struct,
    when,
)

from flowsift.llm.corpus import (
    DOCUMENT_KEY,
    split_batches_by_bytes,
    join_document_results,
    select_texts,
    sanitize_text,
)
from flowsift.llm.passage_ends import extend_boundary_windows
from flowsift.llm.runs import isin_sorted, positions_within_runs, run_starts
from flowsift.llm.words import NON_WHITESPACE, WordBatch, mix64, window_hashes
from flowsift.operators.joins import lookup_join
from flowsift.operators.partitioning import with_columns_evaluated_once
from flowsift.sources.tables import stage

WINNOWING_WINDOW_SIZE = 10
# A short line is boilerplate if its document frequency is at least factor * (count expected by chance) + margin.
CHANCE_FACTOR, CHANCE_MARGIN = 4, 10

# The least significant bit of a digest is 1 for passages and 0 for lines.
_PASSAGE_BIT = np.uint64(1)
_WHITESPACE_PATTERN = re.compile(r"\s*")
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})
_SPANS_DDL = "array<struct<start: int, end: int>>"

# Parallel arrays: digest, first word index, last word index, and byte length (0 unless the unit is one short line).
DedupUnits = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _short_line_context_ranges(
    short_lines: np.ndarray, sizes: np.ndarray, doc_indices: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the minimal (first, last) line ranges of ``min_bytes`` in one document that start or end at a short line."""
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes
    first_lines = np.append(
        short_lines, np.searchsorted(starts, ends[short_lines] - min_bytes, "right") - 1
    )
    last_lines = np.append(
        np.searchsorted(ends, starts[short_lines] + min_bytes), short_lines
    )
    ranges = np.stack([first_lines, last_lines])[
        :, (first_lines >= 0) & (last_lines < len(sizes))
    ]
    return np.unique(
        ranges[:, doc_indices[ranges[0]] == doc_indices[ranges[1]]], axis=1
    )


def _line_units(
    words: WordBatch, hashes: np.ndarray, min_bytes: int
) -> Iterator[DedupUnits]:
    """Yield units for all lines, then for short lines extended to ``min_bytes`` with preceding or following lines."""

    def combine_hashes(item_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        positional_hashes = mix64(
            item_hashes + positions_within_runs(counts).astype(np.uint64)
        )
        return (
            np.add.reduceat(positional_hashes, np.cumsum(counts) - counts)
            & ~_PASSAGE_BIT
        )

    boundaries = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A)), words.first
    )
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    digests = combine_hashes(hashes, np.diff(boundaries))
    sizes = np.add.reduceat(words.ends - words.starts + 1, first_words) - 1
    yield digests, first_words, last_words, np.where(sizes < min_bytes, sizes, 0)

    doc_indices = np.searchsorted(words.first, first_words, "right")
    first_lines, last_lines = _short_line_context_ranges(
        np.flatnonzero(sizes < min_bytes), sizes, doc_indices, min_bytes
    )
    counts = last_lines - first_lines + 1
    context_digests = digests[
        np.repeat(first_lines, counts) + positions_within_runs(counts)
    ]
    yield combine_hashes(context_digests, counts), first_words[first_lines], last_words[
        last_lines
    ], np.zeros_like(first_lines)


def _passage_units(
    words: WordBatch, hashes: np.ndarray, passage_words: int
) -> DedupUnits:
    width = passage_words - WINNOWING_WINDOW_SIZE + 1
    windows = window_hashes(hashes, width)
    within_document = words.fits(passage_words)
    shifts = [
        slice(offset, offset + len(within_document))
        for offset in range(WINNOWING_WINDOW_SIZE)
    ]
    min_hashes = reduce(np.minimum, (windows[shift] for shift in shifts))
    is_selected = np.zeros(len(windows), bool)
    for shift in shifts:
        is_selected[shift] |= within_document & (windows[shift] == min_hashes)
    first_words = np.flatnonzero(is_selected)
    return (
        windows[first_words] | _PASSAGE_BIT,
        first_words,
        first_words + width - 1,
        np.zeros_like(first_words),
    )


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted batches by dropping rows with the same document key as the previous row."""
    last_key = None
    for batch in batches:
        keys = list(
            zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY), strict=True)
        )
        yield batch.filter(
            [previous_key != key for previous_key, key in pairwise([last_key, *keys])]
        )
        last_key = keys[-1]


def _extract_dedup_units(
    batch: pa.RecordBatch,
    seen_digests: np.ndarray,
    min_line_bytes: int,
    passage_words: int | None,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a batch's units, and the digests that repeat within it or are already in ``seen_digests``.

    Two occurrences are enough to detect a duplicate in a group. Further ones get a non-zero ``salt`` to avoid skew.
    """
    words = WordBatch(batch["text"], NON_WHITESPACE)
    hashes = words.hashes()
    unit_groups = list(_line_units(words, hashes, min_line_bytes))
    if passage_words:
        unit_groups.append(_passage_units(words, hashes, passage_words))
    digests, first_words, last_words, short_bytes = map(
        np.concatenate, zip(*unit_groups, strict=True)
    )
    order = np.lexsort((first_words, digests))
    digests = digests[order]
    first_words = first_words[order]
    last_words = last_words[order]
    rows = words.owners()[first_words]

    # Skip windows that overlap their own first occurrence, since removing them would delete part of it.
    first_in_doc = run_starts(digests, rows)
    is_valid = (first_in_doc == np.arange(len(digests))) | (
        first_words > last_words[first_in_doc]
    )
    digests, rows, short_bytes = (
        digests[is_valid],
        rows[is_valid],
        short_bytes[order][is_valid].astype(np.int32),
    )
    starts, ends = words.character_spans(first_words[is_valid], last_words[is_valid])
    keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
    spans = starts << 32 | ends

    n_previous = (
        np.arange(len(digests))
        - run_starts(digests)
        + 2 * isin_sorted(digests, seen_digests)
    )
    needs_salt = n_previous >= 2
    salts = np.zeros(len(digests), np.int32)
    salt_seeds = mix64(keys["doc_id"].fill_null(0).to_numpy()[needs_salt]) + spans[
        needs_salt
    ].astype(np.uint64)
    salts[needs_salt] = 1 + mix64(salt_seeds).astype(np.uint16).astype(np.int32)
    units = pa.record_batch(
        keys
        | {
            "span": spans,
            "digest": digests.view(np.int64),
            "salt": salts,
            "short_bytes": short_bytes,
        }
    )
    return units, digests[n_previous > 0]


def _find_overrepresented_lines(short_lines: DataFrame) -> DataFrame:
    """Return the ``digest`` of each short line whose document frequency is far higher than expected by chance.

    Text has about one bit of entropy per byte or more (Shannon, 1951), so 1 in 2^n n-byte lines may match by chance.
    """
    doc_lines = short_lines.select("digest", "short_bytes", *DOCUMENT_KEY).distinct()
    totals = short_lines.groupBy("short_bytes").agg(count("*").alias("n_lines"))
    doc_frequencies = (
        doc_lines.groupBy("digest", "short_bytes")
        .count()
        .join(broadcast(totals), "short_bytes")
    )
    expected_count = col("n_lines") * F.pow(0.5, "short_bytes")
    return doc_frequencies.filter(
        col("count") >= CHANCE_FACTOR * expected_count + CHANCE_MARGIN
    ).select("digest")


def find_duplicate_spans(
    docs: DataFrame, min_line_bytes: int = 20, passage_words: int | None = 50
) -> DataFrame:
    """For each document that duplicates earlier text, return the ``starts`` and ``ends`` of those spans in code points.

    If ``passage_words`` is None, only whole lines are compared.
    """
    if passage_words is not None and passage_words < WINNOWING_WINDOW_SIZE:
        raise ValueError(f"Passages must have at least {WINNOWING_WINDOW_SIZE} words.")

    def hash_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_digests = np.empty(0, np.uint64)
        for batch in _deduplicate_sorted_batches(split_batches_by_bytes(batches)):
            units, frequent_digests = _extract_dedup_units(
                batch, frequent_digests, min_line_bytes, passage_words
            )
            yield units

    schema = "doc_id bigint, text_hash int, span bigint, digest bigint, salt int, short_bytes int"
    sort_keys = asc_nulls_last("doc_id"), "text_hash"
    hashed = (
        select_texts(docs)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(hash_units, schema)
    )
    digest_window = Window.partitionBy("digest", "salt").orderBy(*sort_keys, "span")
    is_duplicate = (col("salt") != 0) | (rank().over(digest_window) > 1)
    ranked = hashed.withColumns(
        {
            "later": is_duplicate,
            "followed": lead("salt").over(digest_window).isNotNull(),
        }
    )
    start = shiftright("span", 32).cast("int")
    end = col("span").bitwiseAND(0xFFFFFFFF).cast("int")
    is_short = col("short_bytes") > 0
    candidates = ranked.filter(expr("later OR followed") | is_short).withColumns(
        {"start": start, "end": end}
    )
    span_key = *DOCUMENT_KEY, "start", "end"
    staged = stage(candidates.select(*span_key, "digest", "later", "short_bytes"))
    units = staged.filter(~is_short).drop("short_bytes")
    short_lines = staged.filter(is_short)

    boilerplate = lookup_join(
        short_lines.filter("later"),
        _find_overrepresented_lines(short_lines),
        ["digest"],
        "inner",
        span_key,
    )
    duplicates = (
        units.filter("later").select(*span_key).union(boilerplate.select(*span_key))
    )
    if passage_words:
        windows = units.filter(col("digest").bitwiseAND(int(_PASSAGE_BIT)) != 0)
        duplicates = duplicates.union(
            extend_boundary_windows(docs, windows, WINNOWING_WINDOW_SIZE - 1)
        )
    spans = with_columns_evaluated_once(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("start", "end")).alias("spans")
        ),
        lows=sort_array("spans.start"),
        highs=sort_array("spans.end"),
    )
    # Merge intervals: with starts and ends sorted separately, gaps occur exactly where a start exceeds the previous end.
    merged_starts = F.filter(
        "lows",
        lambda start, index: coalesce(start > get("highs", index - 1), lit(True)),
    )
    merged_ends = F.filter(
        "highs", lambda end, index: coalesce(get("lows", index + 1) > end, lit(True))
    )
    return spans.select(
        *DOCUMENT_KEY, merged_starts.alias("starts"), merged_ends.alias("ends")
    )


def _remove_spans(
    text: str, starts: list[int], ends: list[int]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove each span along with the adjacent whitespace on the side with fewer newlines."""
    merged_spans: list[tuple[int, int]] = []
    for start, end in zip(starts, ends, strict=True):
        is_adjacent = (
            merged_spans
            and _WHITESPACE_PATTERN.match(text, merged_spans[-1][1]).end() >= start
        )
        merged_spans.append((merged_spans.pop()[0] if is_adjacent else start, end))

    segments, removed_spans, cursor = [], [], 0
    for start, end in merged_spans:
        content_end = cursor + len(text[cursor:start].rstrip())
        space_before = text[content_end:start]
        space_after = _WHITESPACE_PATTERN.match(text, end).group()
        if not content_end:
            start = 0
            end = end + (space_after.rfind("\n") + 1 or len(space_after))
        elif end + len(space_after) == len(text) or space_after.count(
            "\n"
        ) >= space_before.count("\n"):
            start = content_end
        else:
            end += len(space_after)
        segments.append(text[cursor:start])
        removed_spans.append((start, end))
        cursor = end
    return "".join(segments) + text[cursor:], removed_spans


def _remove_spans_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(texts, starts.to_pylist(), ends.to_pylist(), strict=True)
    return pa.array(
        (
            row_starts and _remove_spans(text.as_py(), row_starts, row_ends)
            for text, row_starts, row_ends in rows
        ),
        _REMOVAL_RESULT_TYPE,
        size=len(texts),
    )


def remove_duplicate_spans(
    docs: DataFrame, min_line_bytes: int = 20, passage_words: int | None = 50
) -> DataFrame:
    """Remove duplicate spans from each row's ``text`` and record their original offsets in ``removed``.

    Texts without duplicates, including null and empty ones, are unchanged; fully duplicated texts become empty.
    Texts are processed in full regardless of length. Null ids rank last, and ties on id are broken by text hash.
    Rows that match on both are treated as one document and get the same result. An existing ``removed`` column
    is overwritten and all other columns are preserved. Empty input produces empty output.
    """
    joined = join_document_results(
        docs, find_duplicate_spans(docs, min_line_bytes, passage_words), "left"
    )
    affected_text = when(col("starts").isNotNull(), sanitize_text("row.text"))
    removal_result = arrow_udf(
        _remove_spans_batch, f"text string, removed {_SPANS_DDL}"
    )(affected_text, "starts", "ends")
    results = joined.select("row", removal_result.alias("cut"))
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    row = row.withField("removed", coalesce("cut.removed", array().cast(_SPANS_DDL)))
    return results.select(row.alias("row")).select("row.*")
