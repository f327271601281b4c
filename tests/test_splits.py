from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from flowsift.operators import splits
from flowsift.plans import splits as jobs


def _rows(spark, n_normal: int, n_attack: int):
    return spark.range(n_normal + n_attack).select(
        (3 * col("id")).alias("row_id"), (col("id") >= n_normal).cast("int").alias("y")
    )


@pytest.mark.parametrize("sizes", [(67_343, 58_630), (3, 2), (0, 8), (0, 0)])
def test_stratified_split_holds_out_20_percent_per_class(spark, sizes):
    validation_df = splits.with_stratified_subset(_rows(spark, *sizes)).filter(
        "subset = 'validation'"
    )
    counts = dict(validation_df.groupBy("y").count().collect())
    assert [counts.get(y, 0) for y in (0, 1)] == [
        math.floor(0.2 * size + 0.5) for size in sizes
    ]


def test_split_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def get_validation_ids(df, seed: int) -> set[int]:
        split_df = splits.with_stratified_subset(df, seed=seed)
        return {row.row_id for row in split_df.filter("subset != 'train'").collect()}

    df = _rows(spark, 5000, 0)
    validation_ids = get_validation_ids(df, 42)
    assert (
        validation_ids
        == get_validation_ids(df.orderBy(desc("row_id")).repartition(3), 42)
        != get_validation_ids(df, 43)
    )
    assert all(
        200 < count < 300
        for count in Counter(row_id // 3750 for row_id in validation_ids).values()
    )


def test_ordered_split_holds_out_last_rows(spark):
    validation_df = splits.with_ordered_subset(_rows(spark, 7, 6)).filter(
        "subset = 'validation'"
    )
    assert sorted(row.row_id for row in validation_df.collect()) == [30, 33, 36]


def test_split_report_records_seed_and_row_counts(spark, awkward_dir, tmp_path):
    counts = Counter(
        (row.subset, row.y)
        for row in jobs.stratified_split(spark, awkward_dir, str(tmp_path)).collect()
    )
    report = spark.read.json(f"{tmp_path}/split_report").filter("seed = 42").collect()
    assert {(row.subset, row.y): row.n_rows for row in report} == counts


def test_folds_are_balanced_within_each_class(spark, awkward_dir):
    rows = jobs.stratified_folds(spark, awkward_dir).collect()
    for n_folds in (10, 5):
        for y in (0, 1):
            fold_sizes = Counter(
                row[f"fold_of_{n_folds}"] for row in rows if row.y == y
            )
            assert set(fold_sizes) == set(range(n_folds))
            assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_class_smaller_than_fold_count_has_at_most_one_row_per_fold(spark):
    assert (
        splits.with_folds(_rows(spark, 3, 9), 10).select("y", "fold").distinct().count()
        == 12
    )


def test_samples_have_exact_size_and_invalid_sizes_are_rejected(spark, awkward_dir):
    rows = jobs.stratified_subsample(spark, awkward_dir).collect()
    sample_labels = [row.y for row in rows if row.in_100]
    assert len(sample_labels) == 100
    assert sum(sample_labels) == math.floor(
        100 * sum(row.y for row in rows) / len(rows) + 0.5
    )
    assert {(row.in_8000, row.in_30000) for row in rows} == {(None, None)}
    assert (
        splits.with_sample_flags(_rows(spark, 60, 40), {"all": 100})
        .filter("all")
        .count()
        == 100
    )
    with pytest.raises(ValueError, match="at least 100"):
        splits.with_sample_flags(_rows(spark, 60, 40), {"few": 99})


@pytest.mark.parametrize(("n_rows", "size"), [(10_400, 5000), (7, 3), (1, 0)])
def test_drift_samples_are_disjoint_and_equal_in_size(
    spark, tables, tmp_path, n_rows, size
):
    data_dir = tables(
        labelled_flows=[{"row_id": n, "split": "train"} for n in range(n_rows)]
    )
    rows = jobs.drift_reference_sample(spark, data_dir, str(tmp_path)).collect()
    assert Counter(row.side for row in rows) == Counter(
        reference=size, stable=size, unused=n_rows - 2 * size
    )
    assert {row.full_size for row in rows} == {size == 5000}
