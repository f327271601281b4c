"""Size-aware joins that handle key skew and avoid shuffling wide rows where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from flowsift.operators.partitioning import get_shuffle_parallelism
from flowsift.operators.screens import get_bloom_block_count, split_by_bloom_filter
from flowsift.storage import materialize

BROADCAST_LIMIT_CONF = "spark.flowsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
MAX_SALTS = 2048


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` ('inner' or 'left') with ``lookup_df``, which has at most a few rows per join key.

    The lookup table is materialized first, and broadcast if its estimated size is within the session's
    ``spark.flowsift.broadcastBytes``. Otherwise both sides are shuffled, and hot keys are salted using
    the ``spread_by`` columns, which should distinguish rows that share a key.
    """
    return lookup_join_materialized(df, materialize(lookup_df), keys, how, spread_by)


def lookup_join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Like ``lookup_join``, for a lookup table that is already materialized and so is cheap to read twice."""
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return _salted_join(df, lookup_df, keys, how, spread_by)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized table for broadcast if small. Otherwise Spark shuffles it and splits skewed partitions."""
    return broadcast(df) if _is_broadcastable(df) else df


def join_wide(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a wide ``df`` ('inner', 'left', 'left_semi' or 'left_anti') with a materialized table matching some rows.

    A small lookup table is broadcast. For a larger one, a Bloom filter within the same size limit is broadcast and
    only the rows that pass it are shuffled; 'left' and 'left_anti' then read ``df`` twice. The default limit supports
    134 million keys, beyond which all rows are shuffled. Every strategy gives the same result.
    """
    n_rows, n_bytes = _estimate_table_size(lookup_df)
    limit = _get_broadcast_limit(lookup_df)
    if n_bytes <= limit:
        return df.join(broadcast(lookup_df), list(keys), how)
    if not (n_blocks := get_bloom_block_count(n_rows, limit)):
        return df.join(lookup_df, list(keys), how)
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, keys, n_rows, n_blocks)
    joined = candidates.join(lookup_df, list(keys), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_table_size(df: DataFrame) -> tuple[int, int]:
    n_rows, n_bytes = df.agg(count("*"), F.sum(estimate_row_bytes(df))).first()
    return n_rows, n_bytes or 0


def _is_broadcastable(df: DataFrame) -> bool:
    return _estimate_table_size(df)[1] <= _get_broadcast_limit(df)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    variable_types = ArrayType, BinaryType, StringType, StructType
    variable_fields = [
        field for field in df.schema if isinstance(field.dataType, variable_types)
    ]
    fixed_bytes = lit(8 * (1 + len(df.schema) - len(variable_fields))).cast("bigint")
    return sum(
        (
            _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
            for field in variable_fields
        ),
        fixed_bytes,
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value within a row."""
    word_size = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return coalesce(word_size * (2 + array_size(value)), word_size)
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, word_size)
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(word_size + octet_length(value), word_size)
    return word_size


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    n_salts = min(4 * get_shuffle_parallelism(df.sparkSession), MAX_SALTS)
    key_hash = xxhash64(*keys)
    # freqItems returns at most `n_salts` keys, including every key with more than 1/n_salts of the rows.
    hot_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], 1 / n_salts).first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    row_salt = when(is_hot, pmod(F.hash(*spread_by), n_salts)).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    # Join keys need the same type on both sides so that equal values have equal hashes.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    salted = df.withColumn("_salt", row_salt)
    return salted.join(
        lookup_df.withColumn("_salt", exploded_salts), [*keys, "_salt"], how
    ).drop("_salt")
