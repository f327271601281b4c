"""Pack documents into training sequences with best-fit decreasing, using lower bounds to check optimality.

Pieces are hash-partitioned into partitions of bounded size. Each partition is packed, and dual feasible functions
(Fekete and Schepers, 2001) give a lower bound on its sequence count. A partition that meets its bound is final.
The others keep their full sequences, and their remaining pieces are reshuffled and repacked in an exchange round.
Packing only shuffles piece metadata; token ids are not shuffled until ``assemble_sequences``.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from flowsift.llm.byte_pairs import ChunkCache, load_tokenizer, broadcast_tokenizer
from flowsift.llm.corpus import split_batches_by_bytes, select_texts
from flowsift.llm.runs import lengths_to_offsets, positions_within_runs
from flowsift.operators.dedup import first_row_per_key
from flowsift.operators.partitioning import union_all
from flowsift.sources.tables import stage

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
MAX_EXCHANGES = 15
_NUM_ROUNDING_FUNCTIONS = 20
_CHUNKS_PER_CALL = 512


def _chunk_encoder(tokenizer: Tokenizer) -> ChunkCache:
    vocab_tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = np.fromiter(map(len, vocab_tokens), np.int64)
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(token.content.encode())

    def tokenize(chunks: pa.Array) -> list[int]:
        return tokenizer.encode_batch_fast(
            [chunks.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def encode(chunks: pa.Array) -> pa.LargeListArray:
        batches = (
            chunks.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(tokenize, batches)), np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(chunks).to_numpy()),
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    return ChunkCache(encode)


def tokenize_and_split(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_file: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Every piece except a document's first is full. Each has ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids) and, if ``with_ids`` is set, ``ids``. Null or empty text yields only
    ``end_id``. Rows are processed independently, including duplicates and null ids. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _chunk_encoder(load_tokenizer(tokenizer_broadcast.value))
        for batch in split_batches_by_bytes(batches):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // capacity)
            row_idx = np.repeat(np.arange(len(sizes)), n_pieces)
            piece_idx = positions_within_runs(n_pieces)
            end = sizes[row_idx] - capacity * (n_pieces[row_idx] - 1 - piece_idx)
            length = np.minimum(end, capacity)
            piece_offsets = lengths_to_offsets(length)
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids_crc32": pa.array(
                    map(zlib.crc32, np.split(ids, piece_offsets[1:-1])), pa.int64()
                ),
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": pa.ListArray.from_arrays(piece_offsets, ids)}
                    if with_ids
                    else {}
                )
            )

    return select_texts(docs).mapInArrow(
        split_documents, PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in input order, to the fullest bin it fits in. Return the items' bin ids and offsets."""
    bins_by_residual: dict[int, list[int]] = {}
    residuals: list[int] = []
    bins, offsets, n_bins = [], [], 0
    for length in lengths:
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            bin_id = n_bins
            residual = capacity
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[best_fit_idx]
        bins.append(bin_id)
        offsets.append(capacity - residual)
        if new_residual := residual - length:
            if new_residual not in bins_by_residual:
                insort(residuals, new_residual)
            bins_by_residual.setdefault(new_residual, []).append(bin_id)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function transforms lengths so that items that fit in one bin still fit, so the transformed
    total bounds the bin count. One family drops items below a threshold and rounds their complements up to a full
    bin. The other rounds down to multiples of 1/k of a bin. All compositions are evaluated in integer arithmetic.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(capacity + 1 - sizes[2 * sizes > capacity], 0)
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    n_large = counts.sum() - lengths_to_offsets(counts)[large_start]

    def compute_bound(weights: np.ndarray, bin_weight: int) -> int:
        prefix_sums = lengths_to_offsets(weights * counts)
        return int(
            -(
                -(
                    prefix_sums[large_start]
                    - prefix_sums[small_end]
                    + bin_weight * n_large
                ).max()
                // bin_weight
            )
        )

    def round_sizes(k: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, quotient * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(round_sizes(k), k * capacity)
            for k in range(1, _NUM_ROUNDING_FUNCTIONS + 1)
        ),
    )


def _pack_partitions(
    pieces: DataFrame, capacity: int, n_partitions: int, exchange_round: int
) -> DataFrame:
    """Run one packing round. ``open`` flags pieces in underfilled sequences of partitions above their lower bound."""

    def pack_partition(table: pa.Table) -> pa.Table:
        partition = table["partition"][0].as_py()
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in PIECE_COLUMNS if name != "length"),
        ]
        table = table.select(PIECE_COLUMNS).sort_by(sort_keys)
        lengths = table["length"].to_numpy()
        if lengths[0] > capacity or lengths[-1] < 1:
            raise ValueError(f"Pieces must hold 1 to {capacity} tokens.")
        bins, offsets = map(np.array, pack_best_fit(lengths.tolist(), capacity))
        gap = bins.max() + 1 - bin_count_lower_bound(lengths, capacity)
        placement_columns = {
            "sequence_id": (bins * n_partitions + partition) * (MAX_EXCHANGES + 1)
            + exchange_round,
            "offset": offsets,
            "partition_id": np.full(
                len(bins), partition * (MAX_EXCHANGES + 1) + exchange_round
            ),
            "partition_gap": np.full(len(bins), gap),
            "open": (np.bincount(bins, lengths) < capacity)[bins] & (gap > 0),
        }
        return pa.table(
            {name: table[name] for name in PIECE_COLUMNS} | placement_columns
        )

    partition = pmod(
        xxhash64(lit(exchange_round), *PIECE_COLUMNS, "copy"), lit(n_partitions)
    )
    placement_schema = "sequence_id bigint, offset bigint, partition_id bigint, partition_gap bigint, open boolean"
    schema = f"{PIECE_SCHEMA}, {placement_schema}"
    return stage(
        pieces.withColumn("partition", partition)
        .groupBy("partition")
        .applyInArrow(pack_partition, schema)
    )


def _with_copy_index(pieces: DataFrame, block_size: int) -> DataFrame:
    """Salt identical pieces with a ``copy`` index so that any number of them spreads across partitions."""
    piece_counts = pieces.groupBy(*PIECE_COLUMNS).agg((count("*") - 1).alias("last"))
    blocks = piece_counts.withColumn(
        "first", explode(sequence(lit(0), "last", lit(block_size)))
    )
    copy_indices = sequence(
        "first", least(col("first") + (block_size - 1), col("last"))
    )
    return blocks.repartition(*PIECE_COLUMNS, "first").select(
        *PIECE_COLUMNS, explode(copy_indices).alias("copy")
    )


def pack(
    pieces: DataFrame, capacity: int, partition_pieces: int = 20_000, exchanges: int = 3
) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and ``offset``, with no gaps between pieces.

    ``partition_gap`` is the number of sequences by which the piece's partition (``partition_id``) exceeded its
    lower bound; 0 proves it optimal. An exchange round is kept only if it reduces the sequence count, and the
    search stops at the first that does not. Ties are broken by id, so the result is independent of input
    partitioning. Duplicate pieces are all placed, and empty input produces empty output.
    """
    if not 0 <= exchanges <= MAX_EXCHANGES:
        raise ValueError(f"There can be 0 to {MAX_EXCHANGES} exchanges.")

    def run_round(df: DataFrame, n_rows: int, exchange_round: int) -> DataFrame:
        return _pack_partitions(
            df, capacity, max(1, math.ceil(n_rows / partition_pieces)), exchange_round
        )

    staged_pieces = stage(pieces.select(*PIECE_COLUMNS))
    finalized = []
    current = run_round(
        _with_copy_index(staged_pieces, partition_pieces), staged_pieces.count(), 0
    )
    is_sequence_start = col("offset") == 0
    for exchange_round in range(1, exchanges + 1):
        candidates = current.filter("open")
        n_pieces, n_sequences, n_tokens = candidates.agg(
            count("*"), count_if(is_sequence_start), F.sum("length")
        ).first()
        if not n_pieces or n_tokens > (n_sequences - 1) * capacity:
            break
        repacked = run_round(
            candidates.withColumn("copy", xxhash64("sequence_id", "offset")),
            n_pieces,
            exchange_round,
        )
        if repacked.filter(is_sequence_start).count() >= n_sequences:
            break
        finalized.append(current.filter(~col("open")))
        current = repacked
    return union_all([*finalized, current]).drop("open")


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build training rows with a ``sequence_id``, its token ``ids``, and the start ``offsets`` of its pieces.

    Token ids are compressed for their two shuffles, each of which would otherwise use more disk than the raw text.
    """

    @arrow_udf("binary")
    def compress_ids(ids: pa.Array) -> pa.Array:
        # The ids' high bytes are mostly identical, so splitting into byte planes improves compression.
        planes = (
            piece.values.to_numpy().astype("<i4").view(np.uint8).reshape(-1, 4).T
            for piece in ids
        )
        return pa.array(
            [zlib.compress(piece.tobytes(), 1) for piece in planes], pa.binary()
        )

    @arrow_udf("array<int>")
    def decompress_ids(sequences: pa.Array) -> pa.Array:
        planes = (
            np.frombuffer(zlib.decompress(piece), np.uint8)
            for piece in sequences.flatten().to_pylist()
        )
        ids = [piece.reshape(4, -1).T.ravel().view("<i4") for piece in planes]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))[
            lengths_to_offsets(sequences.value_lengths().to_numpy())
        ]
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    join_key = struct(*PIECE_COLUMNS).alias("key")
    # Deduplicate on the join key so that the deduplication and the join share one shuffle of the ids.
    unique_pieces = first_row_per_key(
        pieces.select(join_key, "length", compress_ids("ids").alias("ids")),
        ["key"],
        ["length"],
    )
    keyed_placements = placements.select(join_key, "sequence_id", "offset")
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = (
        keyed_placements.join(unique_pieces, "key").groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        decompress_ids("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )
