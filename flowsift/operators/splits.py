"""Deterministic splits, samples and folds with exact sizes.

Rows are ordered randomly by a seeded hash of their id, and a split is defined by cutoffs in that ordering.
Computing the cutoffs reads only the id and class columns. Applying them is a comparison, so the full
rows are never shuffled, and the result does not depend on the table's physical layout.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from flowsift.operators.ordering import get_bucket_count, with_range_bucket
from flowsift.schemas import SEED
from flowsift.sources.tables import stage

HOLDOUT_PERCENT = 20
MIN_SAMPLE_SIZE = 100


class StratifiedOrdering:
    """A total ordering of rows, optionally stratified by the binary label ``y``.

    The ordering is divided into a bounded number of range buckets, whose sizes determine which bucket
    contains a given rank. Only the buckets containing a requested rank are sorted.
    """

    def __init__(self, bucketed_df: DataFrame, sort_key: Column, stratified: bool):
        self._order = sort_key
        self._class = (col("y") > 0).cast("int") if stratified else lit(0)
        self._rows = bucketed_df.select(
            self._class.alias("class"), "_slice", sort_key.alias("value")
        )
        self._slice_sizes: dict[int, dict[int, int]] = defaultdict(dict)
        for label, bucket, size in sorted(
            self._rows.groupBy("class", "_slice").count().collect()
        ):
            self._slice_sizes[label][bucket] = size
        self.sizes = {
            label: sum(bucket_sizes.values())
            for label, bucket_sizes in self._slice_sizes.items()
        }

    @classmethod
    def shuffled(
        cls, rows: DataFrame, seed: int, *, stratified: bool
    ) -> StratifiedOrdering:
        """Create a seeded random ordering. The hash of a single 64-bit integer is uniform and collision-free."""
        sort_key = xxhash64(lit(seed), "row_id")
        bucket_bits = get_bucket_count(rows.sparkSession).bit_length()
        return cls(
            rows.withColumn("_slice", shiftright(sort_key, 64 - bucket_bits)),
            sort_key,
            stratified,
        )

    @classmethod
    def in_file_order(cls, rows: DataFrame) -> StratifiedOrdering:
        """Create an unstratified ordering by ``row_id``.

        The ids are staged because they are read three times and an upstream filter may need every column.
        """
        return cls(
            with_range_bucket(stage(rows.select("row_id")), ["row_id"]),
            col("row_id"),
            stratified=False,
        )

    def among_first(
        self, counts_fn: Callable[[int, int], Sequence[int]]
    ) -> list[Column]:
        """Return predicates that check whether a row is among the first N rows of its class.

        ``counts_fn`` takes a class label and the class size, and returns one N per predicate.
        """
        positions = [
            [
                self._locate(label, rank)
                for rank in counts_fn(label, self.sizes.get(label, 0))
            ]
            for label in (0, 1)
        ]
        targets = [
            position
            for class_positions in positions
            for position in class_positions
            if position
        ]
        offset = (
            row_number().over(Window.partitionBy("class", "_slice").orderBy("value"))
            - 1
        )
        ranked_df = self._rows.filter(
            col("_slice").isin({bucket for _, bucket, _ in targets})
        ).withColumn("offset", offset)
        cutoff_rows = ranked_df.filter(
            col("offset").isin({offset for _, _, offset in targets})
        ).collect()
        cutoffs = {
            (row["class"], row["_slice"], row.offset): row.value for row in cutoff_rows
        }

        def build_predicate(
            normal_position: tuple | None, attack_position: tuple | None
        ) -> Column:
            cutoff = when(self._class == 0, cutoffs.get(normal_position)).otherwise(
                cutoffs.get(attack_position)
            )
            return coalesce(self._order < cutoff, lit(True))

        return [build_predicate(*pair) for pair in zip(*positions)]

    def _locate(self, label: int, rank: int) -> tuple[int, int, int] | None:
        """Return the class, bucket and offset of the row at ``rank``, or None if the class has too few rows."""
        bucket_sizes = self._slice_sizes[label]
        start_ranks = [0, *accumulate(bucket_sizes.values())]
        index = bisect_right(start_ranks, rank) - 1
        return (
            (label, list(bucket_sizes)[index], rank - start_ranks[index])
            if 0 <= index < len(bucket_sizes)
            else None
        )


def with_stratified_subset(
    rows: DataFrame, held_out: str = "validation", seed: int = SEED
) -> DataFrame:
    """Add ``subset``: ``held_out`` for a random 20% of each class ``y``, rounded to the nearest row, else 'train'."""
    ordering = StratifiedOrdering.shuffled(rows, seed, stratified=True)
    (is_holdout,) = ordering.among_first(
        lambda _, size: [(size * HOLDOUT_PERCENT + 50) // 100]
    )
    return rows.withColumn("subset", when(is_holdout, held_out).otherwise("train"))


def with_ordered_subset(rows: DataFrame) -> DataFrame:
    """Add ``subset``: 'train' for the first 80% of rows by ``row_id``, and 'validation' for the rest."""
    (is_train,) = StratifiedOrdering.in_file_order(rows).among_first(
        lambda _, size: [size * (100 - HOLDOUT_PERCENT) // 100]
    )
    return rows.withColumn("subset", when(is_train, "train").otherwise("validation"))


def with_folds(
    rows: DataFrame, n_folds: int, fold_col: str = "fold", seed: int = SEED
) -> DataFrame:
    """Add a random zero-based fold number. Within each class ``y``, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    ordering = StratifiedOrdering.shuffled(rows, seed, stratified=True)
    predicates = ordering.among_first(
        lambda _, size: [size * fold // n_folds for fold in range(1, n_folds)]
    )
    return rows.withColumn(
        fold_col,
        sum((~is_before_cutoff).cast("int") for is_before_cutoff in predicates),
    )


def with_sample_flags(
    rows: DataFrame, sizes: Mapping[str, int], seed: int = SEED
) -> DataFrame:
    """Add a flag column per entry in ``sizes``, marking a random sample of exactly that size, stratified by ``y``.

    A flag column is entirely null if its sample size exceeds the row count.
    """
    if min(sizes.values()) < MIN_SAMPLE_SIZE:
        raise ValueError(f"A training sample needs at least {MIN_SAMPLE_SIZE} rows")
    ordering = StratifiedOrdering.shuffled(rows, seed, stratified=True)
    n_rows = sum(ordering.sizes.values())
    n_attacks = ordering.sizes.get(1, 0)

    def get_class_sample_size(label: int, size: int) -> int:
        n_sampled_attacks = (2 * size * n_attacks + n_rows) // max(2 * n_rows, 1)
        return n_sampled_attacks if label == 1 else size - n_sampled_attacks

    flags = ordering.among_first(
        lambda label, _: [get_class_sample_size(label, size) for size in sizes.values()]
    )
    return rows.withColumns(
        {
            name: when(lit(sizes[name] <= n_rows), flag)
            for name, flag in zip(sizes, flags)
        }
    )
