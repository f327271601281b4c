"""Find the exact word boundaries of duplicate passages.

Sampled windows can miss a few words at either end of a duplicate passage. To recover them, the context around the
outermost windows is compared with the context around their first occurrences. Only these context words are
extracted from the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    get,
    lag,
    lead,
    lit,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowsift.llm.corpus import (
    DOCUMENT_KEY,
    split_batches_by_bytes,
    join_document_results,
    sanitize_text,
)
from flowsift.operators.joins import lookup_join_materialized
from flowsift.sources.tables import stage

_FORWARDS = regex.compile(r"\S+")
_BACKWARDS = regex.compile(r"\S+", regex.REVERSE)
# Word hashes ordered outwards from a window, and the boundary offset after extending it by 0, 1, 2, ... words.
_CONTEXT_SIDE_TYPE = pa.struct(
    {"words": pa.list_(pa.int64()), "borders": pa.list_(pa.int32())}
)
_KEY_FIELDS = {"doc_id": pa.int64(), "text_hash": pa.int32()}
_CONTEXT_SCHEMA = pa.schema(
    _KEY_FIELDS
    | {
        "digest": pa.int64(),
        "later": pa.bool_(),
        "before": _CONTEXT_SIDE_TYPE,
        "after": _CONTEXT_SIDE_TYPE,
    }
)


def _select_boundary_windows(windows: DataFrame) -> DataFrame:
    """Return the first and last window in each run of overlapping windows. All windows have the same word count."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    is_inner = (lag("end").over(window_spec) > col("start")) & (
        lead("start").over(window_spec) < col("end")
    )
    return (
        windows.withColumn("inner", is_inner)
        .where(~col("inner").eqNullSafe(True))
        .drop("inner")
    )


def _extract_side_context(
    words: Iterator[regex.Match], boundary: int, max_words: int
) -> dict[str, list[int]]:
    context_words = list(islice(words, max_words))
    return {
        "words": [
            xxhash.xxh3_64_intdigest(word[0].lower().encode()) >> 1
            for word in context_words
        ],
        "borders": [
            boundary,
            *(
                word.start() if word.start() < boundary else word.end()
                for word in context_words
            ),
        ],
    }


def _extract_window_contexts(
    docs: DataFrame, windows: DataFrame, max_words: int
) -> DataFrame:
    def add_context(text: str, window: dict) -> dict:
        start, end = window["start"], window["end"]
        before = _BACKWARDS.finditer(text, 0, start)
        after = _FORWARDS.finditer(text, end)
        return window | {
            "before": _extract_side_context(before, start, max_words),
            "after": _extract_side_context(after, end, max_words),
        }

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            rows = [
                row["document"] | add_context(row["text"], window)
                for row in batch.to_pylist()
                for window in row["windows"]
            ]
            yield pa.RecordBatch.from_pylist(rows, _CONTEXT_SCHEMA)

    windows_agg = collect_set(struct("digest", "later", "start", "end")).alias(
        "windows"
    )
    docs_with_windows = join_document_results(
        docs, windows.groupBy(*DOCUMENT_KEY).agg(windows_agg), "inner"
    )
    texts = docs_with_windows.select(
        "document", "windows", sanitize_text("row.text").alias("text")
    )
    return texts.mapInArrow(extract_contexts, from_arrow_schema(_CONTEXT_SCHEMA))


def _last_common_boundary(side: str) -> Column:
    mismatches = zip_with(
        f"{side}.words",
        f"first_{side}",
        lambda word, original: coalesce(word != original, lit(True)),
    )
    n_common = array_position(array_append(mismatches, True), True) - 1
    return get(f"{side}.borders", n_common.cast("int"))


def extend_boundary_windows(
    docs: DataFrame, windows: DataFrame, max_words: int
) -> DataFrame:
    """Extend the outermost windows of each duplicate passage by up to ``max_words`` matching words per side.

    ``windows`` is a staged table of windows that occur more than once, with the document key, ``digest``,
    ``start``, ``end``, and a ``later`` flag for occurrences after the first. Returns the document key,
    ``start`` and ``end``.
    """
    boundary_windows = stage(_select_boundary_windows(windows.where("later")))
    boundary_digests = stage(boundary_windows.select("digest").distinct())
    first_occurrences = lookup_join_materialized(
        windows.where(~col("later")),
        boundary_digests,
        ["digest"],
        "inner",
        DOCUMENT_KEY,
    )
    contexts = stage(
        _extract_window_contexts(
            docs, boundary_windows.unionByName(first_occurrences), max_words
        )
    )

    side_columns = (
        col(f"{side}.words").alias(f"first_{side}") for side in ("before", "after")
    )
    first_contexts = stage(
        contexts.where(~col("later")).select("digest", *side_columns).distinct()
    )
    joined = lookup_join_materialized(
        contexts.where("later").distinct(),
        first_contexts,
        ["digest"],
        "inner",
        DOCUMENT_KEY,
    )
    start = _last_common_boundary("before").alias("start")
    end = _last_common_boundary("after").alias("end")
    return joined.select(*DOCUMENT_KEY, start, end)
