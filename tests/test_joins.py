from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, count_if

from flowsift.operators.joins import (
    BROADCAST_LIMIT_CONF,
    DEFAULT_BROADCAST_BYTES,
    join_wide,
)
from flowsift.operators.screens import (
    BLOCK_BITS,
    get_bloom_block_count,
    split_by_bloom_filter,
)


@pytest.mark.parametrize(
    "limit",
    [-1, 1 << 13, DEFAULT_BROADCAST_BYTES],
    ids=["shuffled", "screened", "broadcast"],
)
def test_join_wide_matches_builtin_join_for_each_strategy(spark, limit):
    df = spark.range(6000).selectExpr(
        "string(id) AS payload", "int(nullif(id % 4000, 7)) AS key"
    )
    lookup_df = spark.range(900).selectExpr(
        "nullif(7 * (id % 800), 14) AS key", "id AS finding"
    )
    spark.conf.set(BROADCAST_LIMIT_CONF, str(limit))
    try:
        for how in ("inner", "left", "left_semi", "left_anti"):
            actual_df, expected_df = join_wide(df, lookup_df, ["key"], how), df.join(
                lookup_df, "key", how
            )
            assert sorted(actual_df.collect(), key=repr) == sorted(
                expected_df.collect(), key=repr
            )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_CONF)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    lookup_df = spark.range(0, 200_000, 10)
    candidates_df, unmatched_df = split_by_bloom_filter(
        df,
        lookup_df,
        ["id"],
        20_000,
        get_bloom_block_count(20_000, DEFAULT_BROADCAST_BYTES),
    )
    n_candidates, n_matches = candidates_df.agg(
        count("*"), count_if(col("id") % 10 == 0)
    ).first()
    assert n_matches == 20_000 and n_candidates < 21_000
    assert unmatched_df.count() == 200_000 - n_candidates


def test_bloom_filter_size_stays_within_broadcast_limit():
    for n_keys in (1, 10**4, 10**7, 10**8):
        assert (
            0
            < get_bloom_block_count(n_keys, DEFAULT_BROADCAST_BYTES) * BLOCK_BITS
            <= 8 * DEFAULT_BROADCAST_BYTES
        )
    assert (
        get_bloom_block_count(10**9, DEFAULT_BROADCAST_BYTES)
        == get_bloom_block_count(5, -1)
        == get_bloom_block_count(0, -1)
        == 0
    )
