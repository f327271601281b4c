"""Isolation forest (Liu, Ting and Zhou, 2008): flows isolated by only a few random splits are anomalies."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from flowsift.detectors.training import bounded_sample, fit_in_task
from flowsift.operators.anomaly import compute_error_thresholds
from flowsift.operators.matrices import register_pickle_by_value, to_matrix
from flowsift.schemas import SEED
from flowsift.storage import read_json_document, write_json_document


def _expected_path_length(n_rows: int) -> float:
    """Return the average number of random splits needed to isolate one row out of ``n_rows``."""
    return (
        2 * (math.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)
        if n_rows > 2
        else max(n_rows - 1, 0)
    )


def _grow_trees(
    pool: pa.Table, trees: int, tree_rows: int, seed: int
) -> dict[str, list]:
    """Grow isolation trees, stored as complete binary trees in level order.

    Rows that reach a leaf early keep going left to the bottom level, where that leaf's path length is stored.
    """
    points = to_matrix(pool["features"])
    rng = np.random.RandomState(seed)
    sample_size = min(tree_rows, len(points))
    depth = max(1, math.ceil(math.log2(sample_size)))
    slots = np.zeros((trees, 1 << depth), int)
    cuts = np.full((trees, 1 << depth), np.finfo(float).max)
    path_lengths = np.zeros((trees, 1 << depth))
    for tree_no in range(trees):
        pending = [(1, 0, points[rng.choice(len(points), sample_size, replace=False)])]
        for node, level, rows in pending:
            varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
            if level == depth or not len(varying_features):
                path_lengths[tree_no, (node << (depth - level)) - (1 << depth)] = (
                    level + _expected_path_length(len(rows))
                )
                continue
            feature = slots[tree_no, node] = varying_features[
                rng.randint(len(varying_features))
            ]
            cut = cuts[tree_no, node] = rng.uniform(
                rows[:, feature].min(), rows[:, feature].max()
            )
            pending += [
                (2 * node + side, level + 1, rows[(rows[:, feature] > cut) == side])
                for side in (0, 1)
            ]
    return {
        "slots": slots.tolist(),
        "cuts": cuts.tolist(),
        "paths": (path_lengths / (_expected_path_length(sample_size) or 1)).tolist(),
    }


@dataclass(frozen=True)
class IsolationForest:
    slots: list[list[int]]
    cuts: list[list[float]]
    paths: list[list[float]]
    threshold: float = 0.0

    @classmethod
    def fit(
        cls, df: DataFrame, *, trees: int = 200, tree_rows: int = 256, seed: int = SEED
    ) -> IsolationForest:
        """Fit each tree on a random subsample of the normal rows.

        The threshold is the 95th percentile of the anomaly scores of all normal rows.
        """
        normal_df = df.filter(col("y") == 0)
        sample_df, _, _ = bounded_sample(normal_df, trees * tree_rows)
        model = cls(
            **fit_in_task(
                sample_df,
                partial(_grow_trees, trees=trees, tree_rows=tree_rows, seed=seed),
            )
        )
        scores_df = model.score(normal_df).select(
            col("anomaly_score").alias("recon_error")
        )
        return replace(
            model, threshold=compute_error_thresholds(scores_df).first().threshold
        )

    def score(self, df: DataFrame) -> DataFrame:
        slots, cuts, path_lengths = map(np.array, (self.slots, self.cuts, self.paths))

        @arrow_udf("double")
        def compute_anomaly_score(vectors: pa.Array) -> pa.Array:
            points = to_matrix(vectors)
            row_offsets = np.arange(len(points)) * points.shape[1]
            total_path_length = np.zeros(len(points))
            for tree_slots, tree_cuts, tree_path_lengths in zip(
                slots, cuts, path_lengths
            ):
                node = 1
                for _ in range(len(tree_path_lengths).bit_length() - 1):
                    node = 2 * node + (
                        points.take(row_offsets + tree_slots.take(node))
                        > tree_cuts.take(node)
                    )
                total_path_length += tree_path_lengths.take(
                    node - len(tree_path_lengths)
                )
            return pa.array(2 ** (-total_path_length / len(path_lengths)))

        score = col("anomaly_score")
        return df.withColumn(
            "anomaly_score", compute_anomaly_score("features")
        ).withColumns(
            {
                "threshold": lit(self.threshold),
                "prediction": (score > self.threshold).cast("int"),
                "p_attack": score,
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json_document(spark, f"{folder}/isolation_forest.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> IsolationForest:
        return cls(**read_json_document(spark, f"{folder}/isolation_forest.json"))


register_pickle_by_value(__name__)
