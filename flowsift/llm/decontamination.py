"""Finding benchmark items in training text, also when they were edited.

Four-word seeds join passages of documents to items, and Smith-Waterman alignment of the words scores each such
passage. Case and punctuation do not count. A bitmap of the benchmark's seeds keeps nearly all of the corpus out
of the join. Every shared seed is followed up, however common, so what is found in a document does not depend on
the other documents. A passage with too few of the item's words to reach the score, as around a stock phrase, needs
no alignment, and the copies of a passage in a batch share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from flowsift.llm.alignment import MATCH, smith_waterman
from flowsift.llm.corpus import (
    DOCUMENT_KEY,
    split_batches_by_bytes,
    join_document_results,
    select_texts,
    sanitize_text,
    exclude_documents,
)
from flowsift.llm.runs import isin_sorted
from flowsift.llm.words import WordBatch, window_hashes
from flowsift.operators.joins import broadcast_if_small, lookup_join_materialized
from flowsift.sources.tables import stage

FILTER_BITS_PER_SEED = 1024
# 32 MiB. A fuller filter passes more false positives to the join, but never produces false negatives.
MAX_FILTER_BITS = 1 << 28
ALIGNMENT_CACHE_SIZE = 4096

Alignment = tuple[int, int, int]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a passage as a leaked benchmark item.

    A passage must score at least ``min_similarity`` times an exact match. That threshold is clamped between the
    scores of ``min_words`` and ``sure_words`` consecutive matching words, and never exceeds the exact-match score.
    """

    seed_words: int = 4
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def needed_score(self, n_words: int) -> float:
        return MATCH * min(
            max(self.min_similarity * n_words, self.min_words), self.sure_words, n_words
        )


def _hash_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def hash_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = WordBatch(batch["text"])
            hashes = words.per_text(words.hashes())
            seeds = pa.array(
                [window_hashes(item, seed_words).view(np.int64) for item in hashes],
                pa.list_(pa.int64()),
            )
            packed = pa.array([item.tobytes() for item in hashes], pa.binary())
            yield batch.drop_columns("text").append_column(
                "words", packed
            ).append_column("seeds", seeds)

    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).distinct()
    keyed_items = items.select(
        xxhash64("item_id", "text").alias("item"), "item_id", "text"
    )
    return keyed_items.mapInArrow(
        hash_items, "item bigint, item_id bigint, words binary, seeds array<bigint>"
    )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a membership bitmap indexed by the low bits of each seed hash."""
    n_bits = min(
        1 << (FILTER_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(),
        MAX_FILTER_BITS,
    )
    block_index = shiftright(col("seed").bitwiseAND(n_bits - 1), 6).alias("place")
    blocks = (
        seeds.groupBy(block_index)
        .agg(bit_or(expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[blocks["place"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap


def _find_seed_hits(docs: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(seeds)
    )

    def probe_bitmap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = bitmap_broadcast.value
        for batch in split_batches_by_bytes(batches):
            words = WordBatch(batch["text"])
            ngrams = window_hashes(words.hashes(), seed_words).view(np.int64)
            hits = np.flatnonzero(
                bitmap[(ngrams >> 6) & (len(bitmap) - 1)] >> (ngrams & 63)
                & words.fits(seed_words)
            )
            rows = np.searchsorted(words.first, hits, "right") - 1
            keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            yield pa.record_batch(
                keys | {"seed": ngrams[hits], "position": hits - words.first[rows]}
            )

    return select_texts(docs).mapInArrow(
        probe_bitmap, "doc_id bigint, text_hash int, seed bigint, position bigint"
    )


def _align_packed(item: bytes, passage: bytes) -> Alignment:
    return smith_waterman(
        np.frombuffer(item, np.uint64), np.frombuffer(passage, np.uint64)
    )


def _find_best_passage(
    item: np.ndarray,
    text: np.ndarray,
    positions: list[int],
    min_score: float,
    align: Callable[[bytes, bytes], Alignment],
) -> Alignment:
    """Return the item's best alignment in the text windows around the sorted seed positions.

    Ties resolve to the earliest window. Windows that cannot reach ``min_score`` are skipped.
    """
    radius = 2 * len(item)
    seed_positions = np.array(positions)
    vocabulary = np.sort(item)
    alignments = [(0, 0, 0)]
    for cluster in np.split(
        seed_positions, np.flatnonzero(np.diff(seed_positions) > 2 * radius) + 1
    ):
        window_start = max(0, cluster[0] - radius)
        window = text[window_start : cluster[-1] + radius]
        is_shared = isin_sorted(window, vocabulary)
        shared_indices = np.flatnonzero(is_shared)
        if len(shared_indices) and MATCH * len(shared_indices) >= min_score:
            # Mask and trim words absent from the item: they all score the same and never start or end an alignment.
            passage = (window * is_shared)[shared_indices[0] : shared_indices[-1] + 1]
            score, start, end = align(item.tobytes(), passage.tobytes())
            alignments.append(
                (
                    score,
                    window_start + shared_indices[0] + start,
                    window_start + shared_indices[0] + end,
                )
            )
    return max(alignments, key=lambda alignment: alignment[0])


def _align_batch(batch: pa.RecordBatch, rules: LeakRules) -> pa.RecordBatch:
    words = WordBatch(batch["text"])
    word_hashes = words.per_text(words.hashes())
    item_ids = []
    leaks = []
    align = lru_cache(ALIGNMENT_CACHE_SIZE)(_align_packed)
    for row, candidates in enumerate(batch["candidates"]):
        for candidate in candidates.as_py():
            item = np.frombuffer(candidate["words"], np.uint64)
            min_score = rules.needed_score(len(item))
            score, start, end = _find_best_passage(
                item, word_hashes[row], candidate["positions"], min_score, align
            )
            if score >= min_score:
                item_ids.append(candidate["item_id"])
                leaks.append((row, score, len(item), start, end - 1))
    rows, scores, n_words, first_words, last_words = (
        np.array(leaks, np.int64).reshape(-1, 5).T
    )
    starts, ends = words.character_spans(
        words.first[rows] + first_words, words.first[rows] + last_words
    )
    keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY} | {
        "item_id": pa.array(item_ids, pa.int64())
    }
    passages = {
        "score": scores,
        "similarity": scores / (MATCH * n_words),
        "start": starts,
        "end": ends,
    }
    return pa.record_batch(keys | passages)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best-aligned passage for each pair of ``docs`` row and leaked benchmark item.

    Output columns are ``doc_id``, ``text_hash``, ``item_id``, ``score``, ``similarity`` (1 for an exact match), and
    ``start`` and ``end`` in code points. Texts are never truncated. Null or empty texts and items shorter than a
    seed never match. Items are deduplicated, null ids are preserved, and other input columns are ignored.
    The result is empty if either input is empty.
    """
    items = stage(_hash_benchmark_items(benchmark, rules.seed_words))
    # Deduplicate seeds within each item: the window around a hit already covers the whole item.
    seeds = items.select("item", explode(array_distinct("seeds")).alias("seed"))
    hits = stage(_find_seed_hits(docs, seeds, rules.seed_words))
    matched_seeds = stage(
        seeds.join(hits.select("seed").distinct(), "seed", "left_semi")
    )

    item_hits = lookup_join_materialized(
        hits, matched_seeds, ["seed"], "inner", [*DOCUMENT_KEY, "position"]
    )
    pairs = item_hits.groupBy(*DOCUMENT_KEY, "item").agg(
        sort_array(collect_set("position")).alias("positions")
    )
    with_items = lookup_join_materialized(
        pairs, items.drop("seeds"), ["item"], "inner", DOCUMENT_KEY
    )
    candidates = collect_list(struct("item_id", "words", "positions")).alias(
        "candidates"
    )
    candidate_docs = join_document_results(
        docs, with_items.groupBy(*DOCUMENT_KEY).agg(candidates), "inner"
    )

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_align_batch(batch, rules) for batch in split_batches_by_bytes(batches))

    schema = "doc_id bigint, text_hash int, item_id bigint, score bigint, similarity double, start bigint, end bigint"
    return candidate_docs.select(
        "document.*", "candidates", sanitize_text("row.text").alias("text")
    ).mapInArrow(align_batches, schema)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Report each row's ``contaminated`` flag, leaked item count and most similar passage, aggregated by ``doc_id``."""
    passage = struct("similarity", "item_id", "start", "end")
    per_item = (
        find_leaks(docs, benchmark, rules)
        .groupBy("doc_id", "item_id")
        .agg(F.max(passage).alias("best"))
    )
    per_doc = (
        per_item.groupBy("doc_id")
        .agg(count("*"), F.max("best"))
        .toDF("leaking", "n", "best")
    )
    joined = docs.select("doc_id").join(
        broadcast_if_small(stage(per_doc)), expr("doc_id <=> leaking"), "left"
    )
    n_items = coalesce("n", lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rules))
