"""Shared helpers for the text operators: document keys and size-bounded Arrow batches.

Documents are keyed by ``doc_id`` and ``text_hash``, a short hash of the text. The composite key prevents
results for one text from being applied to another when ids are duplicated or null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from flowsift.operators.joins import join_wide
from flowsift.operators.partitioning import repartition_small_files
from flowsift.sources.tables import stage

DOCUMENT_KEY = ("doc_id", "text_hash")
BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def prepare_for_arrow_tasks(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition small files ahead of expensive text processing.

    Spark sends Python batches of up to 64 MiB, and the JVM and worker each hold several off-heap copies.
    A lower limit is set on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))
    return repartition_small_files(df)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text_hash``, sanitized ``text`` and ``extra_cols`` to avoid name collisions."""
    key_cols = col("doc_id").cast("bigint"), F.hash("text").alias("text_hash")
    return prepare_for_arrow_tasks(
        docs.select(*key_cols, sanitize_text("text").alias("text"), *extra_cols)
    )


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Materialize per-document results and join them to ``docs`` without shuffling unmatched texts.

    Returns the join key as the struct ``document``, all ``docs`` columns as the struct ``row``, and the result columns.
    """
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("text_hash")
    )
    keyed_docs = docs.select(join_key.alias("document"), struct("*").alias("row"))
    staged_results = (
        stage(results).withColumn("document", struct(*DOCUMENT_KEY)).drop(*DOCUMENT_KEY)
    )
    return join_wide(keyed_docs, staged_results, ["document"], how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on the document key, preserving all columns."""
    return join_document_results(
        docs, rejected.select(*DOCUMENT_KEY).distinct(), "left_anti"
    ).select("row.*")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``limit`` bytes of ``column`` plus one row.

    Workers are reused across tasks, and Arrow's default memory pool would retain its peak allocation. This switches
    Arrow to the system allocator, shared with NumPy, and releases unused memory after the last batch.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // limit
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, n_rows in zip(
            starts, np.diff(starts, append=len(sizes)), strict=True
        ):
            yield batch.slice(start, n_rows)
    pa.system_memory_pool().release_unused()
