"""Jobs that train individual detectors and score the test flows."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, isnull, when

from flowsift.detectors.detector import Detector
from flowsift.detectors.serving import load_approved_detector
from flowsift.operators import lines as line_ops
from flowsift.operators.evaluation import evaluate
from flowsift.operators.labels import UNKNOWN_FAMILY_CODE, learnable, with_attack_family
from flowsift.operators.partitioning import spread
from flowsift.operators.splits import with_ordered_subset
from flowsift.plans.inputs import read_usable_flows, read_taxonomy
from flowsift.schemas import FAMILIES, UNSW
from flowsift.sources.flow_files import read_delivery
from flowsift.sources.tables import read_table, stage
from flowsift.storage import job_dir, write_json_document

__all__ = [
    "detect_random_forest",
    "detect_boosted_trees",
    "detect_kernel_svm",
    "detect_reconstruction_anomaly",
    "detect_isolation_forest",
    "classify_attack_family",
    "classify_sequence_family",
    "unsw_baseline_detector",
]


def _train_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: str, **settings: Any
) -> Detector:
    detector = Detector.fit(
        kind, read_usable_flows(spark, data_dir, "train"), **settings
    )
    detector.save(spark, f"{job_dir(spark, out_dir)}/detectors/{kind}")
    return detector


def saved_forest(
    spark: SparkSession, data_dir: str, out: str, model_dir: str | None = None
) -> Detector:
    """Load the detector in ``model_dir``, or default to the job's random forest, training it if it is missing.

    ``model_dir`` may also be ``<registry folder>#<model>``, which resolves to that model's serving version.
    """
    if model_dir and "#" in model_dir:
        return load_approved_detector(spark, *model_dir.rsplit("#", 1))
    detector_dir = model_dir or f"{out}/detectors/random_forest"
    if not model_dir and not Detector.is_saved(spark, detector_dir):
        _train_detector(spark, data_dir, out, "random_forest")
    return Detector.load(spark, detector_dir)


def _score_test(
    spark: SparkSession, data_dir: str, detector: Detector, *columns: str
) -> DataFrame:
    scored_df = detector.score(
        spread(read_usable_flows(spark, data_dir, "test")), "row_id", "y"
    )
    return scored_df.select("row_id", "y", *columns, "p_attack", "prediction")


def _score_both_splits(
    spark: SparkSession, data_dir: str, detector: Detector
) -> DataFrame:
    flows_df = learnable(read_table(spark, data_dir, "labelled_flows")).filter(
        col("split").isin("train", "test")
    )
    return detector.score(spread(flows_df), "row_id", "split", "y")


def detect_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest of 200 deep trees, and score the test flows."""
    return _score_test(
        spark, data_dir, _train_detector(spark, data_dir, out_dir, "random_forest")
    )


def detect_boosted_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a gradient-boosted tree model with 500 boosting rounds, and score the test flows."""
    return _score_test(
        spark, data_dir, _train_detector(spark, data_dir, out_dir, "boosted_trees")
    )


def detect_kernel_svm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a calibrated RBF-kernel SVM on all training flows, and score the test flows."""
    return _score_test(
        spark, data_dir, _train_detector(spark, data_dir, out_dir, "svm"), "margin"
    )


def detect_reconstruction_anomaly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an autoencoder on normal training flows, and flag train and test flows with high reconstruction error.

    Training requires no attack examples, so this detector can find attack types that have never been labelled.
    """
    return _score_both_splits(
        spark, data_dir, _train_detector(spark, data_dir, out_dir, "autoencoder")
    )


def detect_isolation_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an isolation forest on normal training flows, and flag anomalies in the train and test splits."""
    return _score_both_splits(
        spark, data_dir, _train_detector(spark, data_dir, out_dir, "isolation_forest")
    ).drop("p_attack")


def _with_family_target(flows_df: DataFrame, data_dir: str) -> DataFrame:
    """Set the target column ``y`` to each flow's attack family code."""
    family_code = col("family_code")
    target = when(family_code.between(0, len(FAMILIES) - 1), family_code).otherwise(
        UNKNOWN_FAMILY_CODE
    )
    return with_attack_family(
        flows_df, read_taxonomy(flows_df.sparkSession, data_dir)
    ).withColumn("y", target)


def _classify_test(
    spark: SparkSession, data_dir: str, detector: Detector, *ids: Column | str
) -> DataFrame:
    test_df = _with_family_target(
        spread(read_usable_flows(spark, data_dir, "test")), data_dir
    )
    predicted_class = array_position("probabilities", array_max("probabilities")) - 1
    return detector.score(test_df, "row_id", "y").select(
        *ids,
        col("y").alias("true_class"),
        predicted_class.cast("int").alias("predicted_class"),
        "probabilities",
    )


def classify_attack_family(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a five-class random forest, and predict the traffic family of each test flow."""
    train_df = _with_family_target(
        read_usable_flows(spark, data_dir, "train"), data_dir
    )
    detector = Detector.fit(
        "random_forest", train_df, trees=100, n_classes=len(FAMILIES)
    )
    detector.metadata["classes"] = FAMILIES
    detector.save(spark, f"{job_dir(spark, out_dir)}/detectors/attack_family")
    return _classify_test(spark, data_dir, detector, "row_id")


def classify_sequence_family(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a five-class sequence detector, and predict the family of each test window's last flow."""
    train_df = _with_family_target(
        with_ordered_subset(read_usable_flows(spark, data_dir, "train")), data_dir
    )
    detector = Detector.fit_sequence(train_df, n_classes=len(FAMILIES))
    detector.metadata["classes"] = FAMILIES
    detector.save(spark, f"{job_dir(spark, out_dir)}/detectors/sequence_family")
    return _classify_test(
        spark, data_dir, detector, "window_no", col("row_id").alias("last_row_id")
    )


def unsw_baseline_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a separate random forest on valid lines of the 45-field UNSW training files, and score the test files."""
    detector_dir = f"{job_dir(spark, out_dir)}/detectors/{UNSW.dataset_id}"
    id_cols = ("file_id", "line_no")
    lines_df = line_ops.extract_data_lines(
        line_ops.with_header_checks(read_delivery(spark, data_dir), [UNSW])
    )
    valid_df = line_ops.validate_lines(
        lines_df.filter(col("split").isin("train", "test")), None
    ).filter(isnull("reason"))
    flows_df = line_ops.select_fields(valid_df, UNSW, [*id_cols, "split"], typed=True)
    flows_df = stage(
        flows_df.withColumn("y", (col("label") != UNSW.normal_label).cast("int")),
        ["split"],
    )

    detector = Detector.fit(
        "random_forest", flows_df.filter(col("split") == "train"), id_cols, UNSW
    )
    detector.save(spark, detector_dir)
    scored_df = detector.score(flows_df.filter(col("split") == "test"), *id_cols, "y")
    scored_df = stage(scored_df.select(*id_cols, "y", "p_attack", "prediction"))
    write_json_document(spark, f"{detector_dir}/evaluation.json", evaluate(scored_df))
    return scored_df
