from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsift.llm import queries
from flowsift.llm.packing import (
    PIECE_COLUMNS,
    PIECE_SCHEMA,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    bin_count_lower_bound,
    pack,
)
from tests.building import read_rows
from tests.llm.texts import documents, sort_rows, edge_case_rows, collect_sorted_tuples


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        (*loads[:i], load + first, *loads[i + 1 :]) for i, load in enumerate(loads)
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece_tokens = ids[max(0, end - capacity) : end]
            yield doc_id, piece_index, end - len(piece_tokens), len(
                piece_tokens
            ), zlib.crc32(np.array(piece_tokens, "<u4")), piece_tokens


def count_contiguous_sequences(placements_df, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(placements_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    bins, _ = pack_best_fit(sorted(lengths, reverse=True), 24)
    lower_bound = bin_count_lower_bound(np.array(lengths), 24)
    assert (
        math.ceil(sum(lengths) / 24)
        <= lower_bound
        <= optimal_bin_count(lengths, 24)
        <= max(bins) + 1
    )


def test_dual_feasible_functions_give_tighter_bound_than_total_length():
    assert bin_count_lower_bound(np.array([34] * 30), 100) == 15
    assert bin_count_lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_best_fit_chooses_the_fullest_bin():
    assert pack_best_fit([7, 4, 4, 2], 10) == ([0, 1, 1, 1], [0, 0, 4, 8])


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark, tokenizer):
    rows = edge_case_rows()
    pieces_df = tokenize_and_split(documents(spark, rows), 64, 2)
    placements_df = pack(pieces_df, 64, partition_pieces=700)
    expected = list(expected_pieces(tokenizer, rows, 64))
    assert collect_sorted_tuples(placements_df, *PIECE_COLUMNS) == sort_rows(
        piece[:-1] for piece in expected
    )

    sequences = assemble_sequences(pieces_df, placements_df).collect()
    assert len(sequences) == count_contiguous_sequences(placements_df, 64)
    recovered = [
        part.tolist()
        for row in sequences
        for part in np.split(np.array(row.ids), row.offsets[1:])
    ]
    assert sorted(recovered) == sorted(piece[-1] for piece in expected)


def test_exchanges_reduce_sequence_count_regardless_of_input_partitioning(spark):
    lengths = random.Random(1).choices(range(1, 101), k=1500)
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, 0, length, 0) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    baseline_df, exchanged_df = (
        pack(pieces_df, 100, partition_pieces=50, exchanges=exchanges)
        for exchanges in (0, 2)
    )
    assert count_contiguous_sequences(exchanged_df, 100) < count_contiguous_sequences(
        baseline_df, 100
    )
    assert set(baseline_df.filter("partition_gap = 0").collect()) <= set(
        exchanged_df.collect()
    )
    assert set(pack(pieces_df.repartition(5), 100, 50, 2).collect()) == set(
        exchanged_df.collect()
    )


def test_duplicate_rows_do_not_skew_partitions(spark):
    placements_df = pack(
        spark.createDataFrame([(7, 0, 0, 10, 0)] * 1000, PIECE_SCHEMA),
        100,
        partition_pieces=100,
    )
    sizes = [
        row["count"] for row in placements_df.groupBy("partition_id").count().collect()
    ]
    assert sum(sizes) == 1000 and max(sizes) < 200


def test_empty_input_produces_no_pieces(spark):
    assert pack(tokenize_and_split(documents(spark, []), 64, 2), 64).isEmpty()


def test_job_packs_all_documents_close_to_lower_bound(spark, small_dir, tokenizer):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [piece[:-1] for piece in expected_pieces(tokenizer, rows, 1024)]
    placements_df = queries.pack_documents(spark, small_dir)
    assert collect_sorted_tuples(placements_df, *PIECE_COLUMNS) == sort_rows(expected)
    assert count_contiguous_sequences(
        placements_df, 1024
    ) <= 1.02 * bin_count_lower_bound(np.array([piece[3] for piece in expected]), 1024)


def test_token_ids_of_any_size_round_trip_through_binary_shuffle(spark, capsys):
    ids = [[0, 255, 256, 65_535, 65_536], [2**31 - 1, 2]]
    rows = [
        (doc_id, 0, 0, len(piece_tokens), 0, piece_tokens)
        for doc_id, piece_tokens in enumerate(ids)
    ]
    pieces_df = spark.createDataFrame(rows, f"{PIECE_SCHEMA}, ids array<int>")
    sequences_df = assemble_sequences(pieces_df, pack(pieces_df, 8))
    sequences_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("inflate") < plan.index("Exchange") and plan.rindex(
        "Exchange"
    ) < plan.index("deflate")
    assert [(row.ids, row.offsets) for row in sequences_df.collect()] == [
        (ids[0] + ids[1], [0, 5])
    ]
