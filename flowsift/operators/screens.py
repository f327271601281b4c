"""A Bloom filter built from DataFrame functions, used to identify rows with no matching join key in a table.

This is a blocked Bloom filter (Putze et al., 2007): a table of 4 KiB bitmaps, where each key sets a few bits in one
bitmap. It is built by an aggregation and probed with a broadcast join. Its maximum size is independent of the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from flowsift.storage import materialize

# Size of one bitmap produced by ``bitmap_construct_agg``.
BLOCK_BITS = 1 << 15
# The false positive rate is about 40% at the minimum and 0.25% at the maximum.
MIN_BITS_PER_KEY, MAX_BITS_PER_KEY = 2, 16
MAX_HASH_FUNCTIONS = 4


def get_bloom_block_count(n_keys: int, max_bytes: int) -> int:
    """Return the number of blocks to allocate for ``n_keys``, or 0 if no useful filter fits in ``max_bytes``."""
    n_blocks = min(
        math.ceil(MAX_BITS_PER_KEY * n_keys / BLOCK_BITS), 8 * max_bytes // BLOCK_BITS
    )
    return n_blocks if n_blocks * BLOCK_BITS >= MIN_BITS_PER_KEY * n_keys else 0


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = conv(
        F.hex(substring(bitmap, shiftright(position, 3) + 1, lit(1))), 16, 10
    ).cast("int")
    return getbit(byte, position % 8).eqNullSafe(1)


def split_by_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    join_keys: Sequence[str],
    n_keys: int,
    n_blocks: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into possible matches and definite non-matches for the ``n_keys`` keys in ``build_df``."""
    n_hashes = min(
        max(round(math.log(2) * n_blocks * BLOCK_BITS / n_keys), 1), MAX_HASH_FUNCTIONS
    )
    # Cast to the build side's types so that equal keys have the same hash on both sides.
    key_hash = xxhash64(
        *(col(key).cast(build_df.schema[key].dataType) for key in join_keys)
    )
    block_id = pmod(key_hash, lit(n_blocks))
    positions = [
        F.hash(key_hash, lit(seed)).bitwiseAND(BLOCK_BITS - 1)
        for seed in range(n_hashes)
    ]

    # Repartition by block before aggregating; otherwise every task would shuffle a full-size partial filter.
    bits_df = build_df.select(
        block_id.alias("_block"), explode(array(*positions)).alias("bit")
    ).repartition("_block")
    bitmaps_df = materialize(
        bits_df.groupBy("_block").agg(bitmap_construct_agg("bit").alias("_bitmap"))
    )
    joined_df = probe_df.join(broadcast(bitmaps_df), block_id == col("_block"), "left")
    might_match = least(
        lit(True), *(_is_bit_set(col("_bitmap"), position) for position in positions)
    )
    return joined_df.filter(might_match).drop(*bitmaps_df.columns), joined_df.filter(
        ~might_match
    ).drop(*bitmaps_df.columns)
