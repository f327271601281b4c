from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flowsift.operators.ordering import (
    exact_percentiles,
    with_row_numbers,
    with_running_totals,
    with_range_bucket,
)
from flowsift.operators.sequences import build_tumbling_windows, full_windows


def test_row_numbers_and_running_totals_match_local_sort_with_skewed_null_and_tied_keys(
    spark,
):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 90}"]),
            rng.choice([None, 1.5, 1.5, -2.0]),
            n,
            rng.randrange(9),
        )
        for n in range(3000)
    ]
    df = spark.createDataFrame(
        rows, "key string, tied double, id bigint, amount bigint"
    )
    numbered_df = with_row_numbers(df, ["key"], ["tied", "id"], "no", start=1)
    totals_df = with_running_totals(
        df, ["key"], ["tied", "id"], {"total": col("amount")}
    )

    counts = Counter()
    totals = Counter()
    expected = {}
    for key, _, row_id, amount in sorted(
        rows, key=lambda row: (-9 if row[1] is None else row[1], row[2])
    ):
        counts[key] += 1
        totals[key] += amount
        expected[row_id] = counts[key], totals[key]
    assert {
        row.id: (row.no, row.total)
        for row in numbered_df.join(totals_df, "id").collect()
    } == expected


def test_hot_key_is_distributed_across_range_buckets(spark):
    df = spark.range(50_000).withColumn("key", lit("only"))
    bucket_sizes = [
        row["count"]
        for row in with_range_bucket(df, ["key", "id"])
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert max(bucket_sizes) < 50_000 / 6


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    samples = {
        "mostly zero": np.where(rng.random(2001) < 0.8, 0, rng.lognormal(size=2001)),
        "spread": rng.normal(size=777),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([4.0]),
    }
    counts = [
        (key, float(value), n)
        for key, values in samples.items()
        for value, n in Counter(values).items()
    ]
    percentiles = [0, 10, 50, 95, 99, 100]
    actual_df = exact_percentiles(
        spark.createDataFrame(counts, "key string, value double, n bigint"),
        ["key"],
        percentiles,
    )
    assert dict(actual_df.collect()) == {
        key: pytest.approx(np.percentile(v, percentiles)) for key, v in samples.items()
    }


def test_incomplete_windows_are_dropped(spark):
    df = spark.createDataFrame(
        [(size, -n) for size in (19, 20, 45) for n in range(size)], "size int, id int"
    )
    windows = (
        full_windows(df, ["size"], ["id"])
        .select("size", "window_no", "steps.id")
        .collect()
    )
    assert sorted(windows) == [
        (20, 0, [*range(-19, 1)]),
        (45, 0, [*range(-44, -24)]),
        (45, 1, [*range(-24, -4)]),
    ]


def test_window_size_of_one_is_rejected(spark):
    with pytest.raises(ValueError, match="at least 2"):
        build_tumbling_windows(spark.range(5), [], ["id"], 1)
