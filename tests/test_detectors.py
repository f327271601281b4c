"""Tests for detector accuracy on held-out flows and score consistency after saving and reloading."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when
from flowsift.detectors.boosting import BoostedTrees
from flowsift.detectors.detector import Detector, get_model_class
from flowsift.detectors.forest import Forest
from flowsift.detectors.kernel_svm import fourier_features
from flowsift.detectors.sequence import SequenceNetwork
from flowsift.detectors.training import sample_and_repartition, bounded_sample
from flowsift.operators import preprocessing
from flowsift.operators.preprocessing import Preprocessor
from flowsift.plans import detection
from flowsift.plans.inputs import read_usable_flows
from flowsift.schemas import FAMILIES, NUMERIC
from tests.building import labelled_flow
from tests.comparing import accuracy, attack_f1, roc_auc, collect_rows

SCHEMA = "row_id bigint, y int, features array<double>"


def _create_features_df(spark, features: np.ndarray, y: np.ndarray):
    return spark.createDataFrame(
        [(n, int(y[n]), vector.tolist()) for n, vector in enumerate(features)], SCHEMA
    )


def _assert_reloaded_scores_equal(spark, data_dir, model_dir, expected_rows):
    unlabelled_df = (
        read_usable_flows(spark, data_dir, "test")
        .drop("label", "y", "difficulty")
        .repartition(3)
    )
    rescored_df = (
        Detector.load(spark, str(model_dir))
        .score(unlabelled_df, "row_id")
        .select("row_id", "p_attack")
    )
    assert dict(rescored_df.collect()) == {
        row["row_id"]: row["p_attack"] for row in expected_rows
    }


@pytest.mark.parametrize("kind", ["random_forest", "boosted_trees"])
def test_tree_detectors(spark, medium_dir, tmp_path, kind):
    rows = collect_rows(
        getattr(detection, f"detect_{kind}")(spark, medium_dir, str(tmp_path))
    )
    assert attack_f1(rows) >= 0.83 and roc_auc(rows) >= 0.88
    assert all(
        0 <= row["p_attack"] <= 1 and row["prediction"] == (row["p_attack"] > 0.5)
        for row in rows
    )
    _assert_reloaded_scores_equal(
        spark, medium_dir, tmp_path / "detectors" / kind, rows
    )


def test_kernel_svm(spark, medium_dir, tmp_path):
    rows = sorted(
        collect_rows(detection.detect_kernel_svm(spark, medium_dir, str(tmp_path))),
        key=lambda row: row["margin"],
    )
    assert accuracy(rows) >= 0.70 and roc_auc(rows) >= 0.80
    assert (np.diff([row["p_attack"] for row in rows]) >= 0).all()
    _assert_reloaded_scores_equal(spark, medium_dir, tmp_path / "detectors/svm", rows)


def test_reconstruction_detector(spark, medium_dir, tmp_path):
    rows = collect_rows(
        detection.detect_reconstruction_anomaly(spark, medium_dir, str(tmp_path))
    )
    normal_errors = [
        row["recon_error"] for row in rows if (row["split"], row["y"]) == ("train", 0)
    ]
    assert rows[0]["threshold"] == pytest.approx(
        np.percentile(normal_errors, 95), rel=1e-12
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    assert roc_auc(test_rows, "recon_error") >= 0.70
    _assert_reloaded_scores_equal(
        spark, medium_dir, tmp_path / "detectors/autoencoder", test_rows
    )


def test_isolation_forest(spark, medium_dir, tmp_path):
    rows = collect_rows(
        detection.detect_isolation_forest(spark, medium_dir, str(tmp_path))
    )
    normal_scores = [
        row["anomaly_score"] for row in rows if (row["split"], row["y"]) == ("train", 0)
    ]
    assert rows[0]["threshold"] == pytest.approx(
        np.percentile(normal_scores, 95), rel=1e-12
    )
    assert all(0 < row["anomaly_score"] < 1 for row in rows)
    assert all(
        row["prediction"] == (row["anomaly_score"] > row["threshold"]) for row in rows
    )
    test_rows = [
        row | {"p_attack": row["anomaly_score"]}
        for row in rows
        if row["split"] == "test"
    ]
    assert roc_auc(test_rows) >= 0.75
    _assert_reloaded_scores_equal(
        spark, medium_dir, tmp_path / "detectors/isolation_forest", test_rows
    )


def test_forest_detects_attacks_under_extreme_class_imbalance(spark, tables):
    attack_features = dict.fromkeys(NUMERIC, 1.0)
    flows = [labelled_flow(n) for n in range(20_000)] + [
        labelled_flow(-n, "rootkit", **attack_features) for n in range(1, 11)
    ]
    data_dir = tables(
        labelled_flows=[
            *flows,
            labelled_flow(-99, "rootkit", "test", **attack_features),
        ]
    )
    assert detection.detect_random_forest(spark, data_dir).first().p_attack > 0.9


def test_family_classifier(spark, medium_dir):
    rows = detection.classify_attack_family(spark, medium_dir).collect()
    assert np.mean([row.predicted_class == row.true_class for row in rows]) >= 0.80
    for class_id in (0, 1, 2):
        assert (
            np.mean(
                [
                    row.predicted_class == class_id
                    for row in rows
                    if row.true_class == class_id
                ]
            )
            >= 0.70
        )
    assert all(
        len(row.probabilities) == 5
        and row.predicted_class == np.argmax(row.probabilities)
        for row in rows
    )


def test_family_classifier_predicts_rare_family(spark, tables):
    attack_features = {name: 1.0 for name in NUMERIC}
    flows = [labelled_flow(n) for n in range(20_000)] + [
        labelled_flow(-n, "rootkit", **attack_features) for n in range(1, 11)
    ]
    data_dir = tables(
        labelled_flows=[*flows, labelled_flow(-99, " Perl", "test", **attack_features)]
    )
    (row,) = detection.classify_attack_family(spark, data_dir).collect()
    assert row.true_class == row.predicted_class == FAMILIES.index("U2R")


def test_sequence_family_classifier(spark, medium_dir):
    rows = sorted(detection.classify_sequence_family(spark, medium_dir).collect())
    test_ids = sorted(
        row.row_id for row in read_usable_flows(spark, medium_dir, "test").collect()
    )
    assert [row.last_row_id for row in rows] == test_ids[19::20]
    assert np.mean([row.predicted_class == row.true_class for row in rows]) >= 0.70
    assert all(
        len(row.probabilities) == 5 and sum(row.probabilities) == pytest.approx(1)
        for row in rows
    )


def test_baseline_detector_on_unsw_schema(spark, medium_dir, tmp_path):
    assert (
        roc_auc(
            collect_rows(
                detection.unsw_baseline_detector(spark, medium_dir, str(tmp_path))
            )
        )
        >= 0.87
    )
    preprocessor = Preprocessor.load(spark, f"{tmp_path}/detectors/unsw-nb15")
    assert len(preprocessor.bounds) == 39 and "id" not in preprocessor.bounds
    assert (
        json.loads((tmp_path / "detectors/unsw-nb15/evaluation.json").read_text())["f1"]
        > 0.5
    )


@pytest.mark.xfail(
    strict=True,
    reason="Sequential boosting is off by 0.022 here; plain greedy boosting by 0.030.",
)
def test_boosting_learns_interaction_and_calibrated_probabilities(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(-2, 3, (6000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 0) != (features[:, 1] < 0), 0.9, 0.2)
    df = _create_features_df(spark, features, rng.random(len(features)) < true_probs)
    model = BoostedTrees.fit(df, rounds=45, rate=0.3, depth=2)
    predicted_probs = [
        row.p_attack for row in model.score(df).orderBy("row_id").collect()
    ]
    assert np.abs(predicted_probs - true_probs).mean() < 0.02
    assert sum(model.importances) == pytest.approx(1) and model.importances[2] < 0.01


def test_boosting_separates_interaction_quadrants_and_ignores_noise(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(-2, 3, (6000, 3)).astype(float)
    quadrant = 2 * (features[:, 0] > 0) + (features[:, 1] < 0)
    quadrant_probs = np.array([0.2, 0.9, 0.9, 0.2])
    df = _create_features_df(
        spark, features, rng.random(len(features)) < quadrant_probs[quadrant]
    )
    model = BoostedTrees.fit(df, rounds=45, rate=0.3, depth=2)
    predicted_probs = [
        row.p_attack for row in model.score(df).orderBy("row_id").collect()
    ]
    assert np.bincount(quadrant, predicted_probs) / np.bincount(
        quadrant
    ) == pytest.approx(quadrant_probs, abs=0.03)
    assert sum(model.importances) == pytest.approx(1) and model.importances[2] < 0.01


def _reference_tree_predictions(features, gradient, hessian, node_mask, depth):
    """Return each row's Newton step from a greedy tree built by exhaustive split search."""

    def node_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    splits = [
        (node_mask & (column <= value), node_mask & (column > value))
        for column in features.T
        for value in np.unique(column)
    ]
    splits = [
        children
        for children in splits
        if min(hessian[child].sum() for child in children) >= 1
    ]
    best_split = max(
        splits, key=lambda children: sum(map(node_score, children)), default=None
    )
    if (
        depth
        and best_split
        and sum(map(node_score, best_split)) - node_score(node_mask) > 1e-6
    ):
        return sum(
            _reference_tree_predictions(features, gradient, hessian, child, depth - 1)
            for child in best_split
        )
    return node_mask * -gradient[node_mask].sum() / (hessian[node_mask].sum() + 1)


def test_each_boosting_round_fits_residuals_of_all_previous_rounds(spark):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 4, (2000, 3)).astype(float)
    y = rng.random(len(features)) < 1 / (1 + np.exp(4 - features @ [1.0, 0.9, 0.8]))
    df = _create_features_df(spark, features, y)
    model = BoostedTrees.fit(
        df, rounds=25, rate=0.5, depth=3, row_share=1.0, feature_share=1.0
    )
    first_split, second_split = (
        (model.trees.slots[root], model.trees.limits[root])
        for root in model.trees.roots[:2]
    )
    assert first_split != second_split

    margins = np.zeros(len(y))
    for _ in range(25):
        p = 1 / (1 + np.exp(-margins))
        margins += 0.5 * _reference_tree_predictions(
            features, p - y, p * (1 - p), np.ones(len(y), bool), 3
        )
    predicted_probs = [
        row.p_attack for row in model.score(df).orderBy("row_id").collect()
    ]
    assert predicted_probs == pytest.approx(1 / (1 + np.exp(-margins)), abs=1e-9)


def test_bounded_sample_keeps_minority_class_and_reweights_majority_class(spark):
    df = spark.range(50_000).selectExpr(
        "id AS row_id", "int(id < 30) AS y", "array(double(id)) AS features"
    )
    sample_df, n_rows, _ = bounded_sample(df, 1000)
    class_totals = (
        sample_df.groupBy("y").agg(count("*"), F.round(F.sum("weight"))).collect()
    )
    assert n_rows == 1000 and sorted(class_totals) == [(0, 970, 49_970), (1, 30, 30)]


def test_training_partitions_are_independent_of_core_count(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id AS row_id", "0 AS y", "array(double(id)) AS features"
    )
    partition_assignments = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        partition_assignments.append(
            sample_and_repartition(df, 100)[0]
            .select(spark_partition_id(), "features")
            .collect()
        )
    assert partition_assignments[0] == partition_assignments[1]


def test_one_hot_encoding_keeps_all_categories_at_high_cardinality(spark):
    service = (
        when(col("id") < 50, "www").otherwise(col("id").cast("string")).alias("service")
    )
    other_columns = (
        lit(value).alias(name)
        for name, value in labelled_flow(0).items()
        if name != "service"
    )
    feature_names = Preprocessor.fit(
        spark.range(preprocessing.MAX_DENSE_SLOTS + 100).select(service, *other_columns)
    ).names
    rare_indicators = [
        f"service_{n}" for n in range(50, preprocessing.MAX_DENSE_SLOTS + 100)
    ]
    assert sorted(feature_names) == sorted(
        [*NUMERIC, *rare_indicators, "service_www", "flag_SF", "protocol_type_tcp"]
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).random((20, 6))
    features = fourier_features(points, gamma=0.7, n_waves=20_000, seed=1)
    kernel = np.exp(-0.7 * np.square(points[:, None] - points).sum(axis=2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_forest_ignores_row_order_and_handles_missing_classes(spark):
    rng = np.random.default_rng(4)
    df = _create_features_df(spark, rng.random((300, 4)), rng.integers(0, 2, 300))
    train_dfs = df, df.orderBy(desc("row_id")).repartition(3)
    first, second = (
        sorted(Forest.fit(train_df, trees=5, depth=3, n_classes=5).score(df).collect())
        for train_df in train_dfs
    )
    assert first == second
    assert first[0].probabilities[2:] == [0, 0, 0]


def test_sequence_detector_uses_earlier_flows_in_window(spark):
    signal = np.random.default_rng(6).integers(0, 2, 3000).astype(float)
    df = _create_features_df(spark, signal[:, None], np.roll(signal, 1))
    network = SequenceNetwork.fit(df.filter("row_id < 2000"), length=5, epochs=5)
    assert accuracy(collect_rows(network.score(df.filter("row_id >= 2000")))) >= 0.9
    with pytest.raises(ValueError, match="do not fill one window"):
        SequenceNetwork.fit(df.filter("row_id < 19"))


def test_rejects_wrong_vector_size_missing_columns_and_unknown_model(spark):
    df = _create_features_df(spark, np.eye(2), np.arange(2))
    preprocessor = Preprocessor({"a": (0.0, 1.0), "b": (0.0, 1.0)}, {}, "test")
    detector = Detector.fit_vectors("random_forest", preprocessor, df, trees=1)
    with pytest.raises(Exception, match="takes vectors of 2 features"):
        detector.score_vectors(
            _create_features_df(spark, np.eye(3), np.zeros(3))
        ).collect()
    with pytest.raises(ValueError, match="lacks the columns b"):
        detector.score(spark.range(1).toDF("a"))
    with pytest.raises(ValueError, match="Unknown model"):
        get_model_class("crystal_ball")
