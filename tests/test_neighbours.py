from __future__ import annotations

import numpy as np
import pytest
from flowsift.operators.preprocessing import Preprocessor
from flowsift.plans import features
from flowsift.plans.inputs import read_usable_flows
from flowsift.sources.tables import stage

SCHEMA = "row_id bigint, y int, features array<double>"


def _brute_force_neighbours(
    rows: list[tuple], row_id: int, k: int = 5
) -> list[tuple[int, float]]:
    _, label, query_point = next(row for row in rows if row[0] == row_id)
    ids, points = zip(*((row[0], row[2]) for row in rows if row[1] == label))
    distances = np.sqrt(np.square(np.array(points) - query_point).sum(axis=1))
    ranked = sorted(zip(ids, distances), key=lambda pair: (round(pair[1], 9), pair[0]))
    return [pair for pair in ranked if pair[0] != row_id][:k]


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Return points covering clusters, tied distances, many exact and near duplicates, and classes too small for k=5."""
    rng = np.random.default_rng(8)
    points_by_class = [
        np.vstack(
            [rng.normal(centre, 0.05, (150, 4)) for centre in (0, 0.2, 3)]
            + [[[50] * 4]]
        ),
        np.vstack(
            [
                rng.integers(0, 4, (300, 4)),
                np.ones((400, 4)),
                1 + rng.integers(0, 9, (80, 4)) * 3e-9,
            ]
        ),
        rng.random((3, 4)),
        rng.random((1, 4)),
    ]
    rows = [
        (label, [float(x) for x in point])
        for label, class_points in enumerate(points_by_class)
        for point in class_points
    ]
    return [
        (int(row_id), *row) for row_id, row in zip(rng.permutation(len(rows)), rows)
    ]


def test_smote_output_is_balanced_and_deterministic(spark, awkward_dir, tmp_path):
    initial_rows = sorted(
        features.smote_balance(spark, awkward_dir, str(tmp_path)).collect()
    )
    balanced_df = spark.read.parquet(f"{tmp_path}/balanced_by_y")
    assert balanced_df.filter("y = 0").count() == balanced_df.filter("y = 1").count()
    assert initial_rows and initial_rows == sorted(
        features.smote_balance(spark, awkward_dir).collect()
    )


def test_smote_balances_all_five_families(spark, awkward_dir, tmp_path):
    features.smote_families(spark, awkward_dir, str(tmp_path))
    family_counts = dict(
        spark.read.parquet(f"{tmp_path}/balanced_by_family_code")
        .groupBy("family_code")
        .count()
        .collect()
    )
    assert family_counts == dict.fromkeys(range(5), family_counts[0])
