"""Byte-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only Spark SQL functions.

The sort key is a hash of the text followed by a hash of the id, which randomises the corpus order and keeps
duplicate texts adjacent. Each pass scans a staged table of keys and sizes and computes exact cumulative byte
counts at 256 probes around every splitter still outside the tolerance. The documents are shuffled only once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    lit,
    lpad,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from flowsift.functions.values import typed_literal
from flowsift.operators.ordering import search_sorted, with_row_numbers
from flowsift.sources.tables import stage

# Keys are hexadecimal, so each pass examines 16 ** PROBE_DIGITS buckets per splitter.
PROBE_DIGITS = 2
MAX_SHARDS = 4096


def document_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text plus one separator byte. Null text is treated as empty."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def _sort_key(doc_id: Column, text: Column) -> Column:
    return concat(
        *(
            lpad(F.hex(xxhash64(part)), 16, "0")
            for part in (coalesce(text, lit("")), doc_id)
        )
    )


def _key_histograms(
    outline: DataFrame, prefixes: Collection[str]
) -> dict[str, list[Row]]:
    """Return the sorted non-empty buckets of each key prefix, with total ``bytes`` and ``low``/``high`` keys."""
    key = F.col("key")
    candidates = [
        left(key, lit(length))
        for length in sorted({len(prefix) for prefix in prefixes})
    ]
    prefixed_df = outline.withColumn(
        "prefix", coalesce(*(when(col.isin(*prefixes), col) for col in candidates))
    )
    grouped = prefixed_df.dropna(subset="prefix").groupBy(
        "prefix", left(key, F.length("prefix") + PROBE_DIGITS)
    )
    buckets_df = grouped.agg(
        F.sum("size").alias("bytes"), F.min(key).alias("low"), F.max(key).alias("high")
    )
    histograms = defaultdict(list)
    for bucket in sorted(buckets_df.collect(), key=lambda bucket: bucket.low):
        histograms[bucket.prefix].append(bucket)
    return histograms


def find_splitters(outline: DataFrame, n_shards: int, tolerance: float) -> list[str]:
    """Return the lower-bound ``key`` of every shard except the first, given rows of ``key`` and ``size``.

    A splitter is accepted once its cumulative byte count differs from the target by at most ``tolerance`` times
    the mean shard size, or by half the largest document if greater, since no tighter bound can be guaranteed.
    """
    total_bytes, max_doc_bytes = outline.agg(F.sum("size"), F.max("size")).first()
    if not total_bytes:
        return []
    max_error = max(tolerance * total_bytes / n_shards, max_doc_bytes / 2)
    splitters = []
    # Each pending search is (target byte offset, key prefix containing it, total bytes before that prefix).
    pending = [(total_bytes * shard // n_shards, "", 0) for shard in range(1, n_shards)]
    while pending:
        histograms = _key_histograms(outline, {prefix for _, prefix, _ in pending})
        next_pending = []
        for target, prefix, bytes_before in pending:
            edges = list(
                accumulate(
                    (bucket.bytes for bucket in histograms[prefix]),
                    initial=bytes_before,
                )
            )
            index = bisect_right(edges, target) - 1
            bucket, low_error, high_error = (
                histograms[prefix][index],
                target - edges[index],
                edges[index + 1] - target,
            )
            if min(low_error, high_error) <= max_error or bucket.low == bucket.high:
                splitters.append(
                    bucket.low if low_error <= high_error else bucket.high + "0"
                )
            else:
                next_pending.append(
                    (target, commonprefix([bucket.low, bucket.high]), edges[index])
                )
        pending = next_pending
    return sorted(splitters)


def shard_documents(
    docs_df: DataFrame, n_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, adding ``shard`` and a zero-based row index ``slot``.

    Duplicate texts share a shard unless their group is too large for the tolerance, in which case it is split by
    id. Rows with the same id and text share a shard and get consecutive slots. Null text is treated as empty, and
    a null id like any other id. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved.
    With fewer rows than shards, some shards are empty. No shard has to be processed by a single task.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"There can be 1 to {MAX_SHARDS} shards.")
    docs_df = docs_df.drop("shard", "slot")
    key = _sort_key(F.col("doc_id"), F.col("text")).alias("key")
    key_sizes_df = stage(
        docs_df.select(key, document_size(F.col("text")).alias("size"))
    )
    splitters = find_splitters(key_sizes_df, n_shards, tolerance)
    shard = search_sorted(
        F.col("key"), typed_literal(splitters, ArrayType(StringType())), len(splitters)
    )

    passthrough_cols = [f"carried_{index}" for index in range(len(docs_df.columns))]
    keyed_df = (
        docs_df.select("*", key)
        .toDF(*passthrough_cols, "key")
        .withColumn("shard", shard)
    )
    ranked_df = with_row_numbers(
        keyed_df,
        ["shard"],
        ["key"],
        "slot",
        outline=key_sizes_df.withColumn("shard", shard),
    )
    return ranked_df.select(*passthrough_cols, "shard", "slot").toDF(
        *docs_df.columns, "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shard_documents`` output to a new directory, partitioned by shard, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
