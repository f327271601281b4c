"""Scoring and monitoring with saved detectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, explode, lit, sequence, when

from flowsift.detectors.detector import MODEL_CLASSES, Detector
from flowsift.detectors.training import map_concurrently
from flowsift.functions.decisions import access_decision, confidence, risk_score
from flowsift.functions.metrics import binary_metrics, confusion_counts
from flowsift.functions.values import (
    has_usable_features,
    timestamp_ntz_literal,
    uniform,
    utc_now,
)
from flowsift.operators import drift_reports, psi
from flowsift.operators.evaluation import evaluate
from flowsift.operators.labels import learnable
from flowsift.operators.messages import validate_records, extract_record_features
from flowsift.operators.noise import with_noise
from flowsift.operators.partitioning import get_shuffle_parallelism, spread, union_all
from flowsift.operators.preprocessing import fit_bounds
from flowsift.plans.detection import saved_forest
from flowsift.plans.inputs import (
    read_daily_flows,
    read_host_flows,
    read_usable_flows,
    read_split,
    read_ground_truth,
)
from flowsift.plans.training import (
    latest_artifact,
    train_missing,
    train_sequence_detector,
)
from flowsift.schemas import NUMERIC, SEED
from flowsift.sources.reports import write_daily_reports, write_drift_reports
from flowsift.sources.tables import read_table, stage, write_json, write_table
from flowsift.storage import cached, job_dir, materialize

__all__ = [
    "score_raw_records",
    "score_host_sequences",
    "batch_score_detectors",
    "monitor_live_detector",
    "drift_noise_drill",
]


def score_raw_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score raw JSON records with a saved detector, and write invalid records with their rejection reason.

    If ``model_dir`` is not set, use the job's own random forest, training it first if needed.
    """
    output_dir = job_dir(spark, out_dir)
    detector = saved_forest(spark, data_dir, output_dir, model_dir)
    validation_cols = (
        "message_id",
        "outcome",
        "missing_fields",
        "extra_fields",
        "bad_fields",
    )
    lineage = {
        "dataset_id": lit(detector.preprocessor.dataset_id),
        "dataset_version": lit(detector.preprocessor.dataset_version),
        "model": lit(detector.kind),
        "model_version": lit(detector.version),
        "scored_at": timestamp_ntz_literal(utc_now()),
    }
    validated = validate_records(
        read_table(spark, data_dir, "replay_messages").distinct()
    )
    with cached(extract_record_features(validated, *validation_cols)) as records:
        is_valid = col("outcome") == "ok"
        rejected = write_table(
            records.filter(~is_valid).select(*validation_cols),
            f"{output_dir}/rejected_records",
        )
        scored = detector.score(records.filter(is_valid), "message_id").select(
            "message_id", "p_attack", "prediction"
        )
        predictions = write_table(
            scored.withColumns(lineage), f"{output_dir}/record_predictions"
        )
    results = predictions.withColumn("accepted", lit(True)).unionByName(
        rejected.withColumn("accepted", lit(False)), allowMissingColumns=True
    )
    return results.select(
        "message_id",
        "accepted",
        "p_attack",
        "prediction",
        "dataset_id",
        "dataset_version",
    )


def score_host_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score windows of each host's live flows with a saved sequence detector, and add alert decisions.

    Flows are ordered by event time. If ``model_dir`` is not set, use the job's own detector, training it
    first if needed.
    """
    output_dir = job_dir(spark, out_dir)
    detector_dir = model_dir or f"{output_dir}/detectors/sequence"
    if not model_dir and not Detector.is_saved(spark, detector_dir):
        train_sequence_detector(spark, data_dir, output_dir)
    detector = Detector.load(spark, detector_dir)
    if detector.kind != "sequence":
        raise ValueError(f"A {detector.kind} detector cannot score sequences")

    order_cols = ("event_time", "flow_id")
    vectors = stage(
        detector.preprocessor.transform(
            read_host_flows(spark, data_dir), "host_id", *order_cols
        )
    )
    windows = detector.model.score(vectors, ["host_id"], order_cols).select(
        "host_id",
        "window_no",
        col("flow_id").alias("last_flow_id"),
        col("event_time").alias("end_time"),
        lit(detector.version).alias("model_version"),
        "p_attack",
        "prediction",
        access_decision(risk_score(col("p_attack"))).alias("decision"),
    )
    return write_table(windows, f"{output_dir}/host_sequence_predictions")


def batch_score_detectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Score the test flows with all five tracked detectors, or only ``model``, and write the predictions.

    Detectors missing from the output directory are trained first. Each run writes a new partition per model.
    """
    output_dir = job_dir(spark, out_dir)
    run_id = f"{utc_now():%Y%m%dT%H%M%S%f}"
    kinds = [model] if model else list(MODEL_CLASSES)
    train_missing(spark, data_dir, output_dir, kinds)
    test_flows = spread(read_usable_flows(spark, data_dir, "test"))

    def score_detector(kind: str) -> DataFrame:
        artifact = latest_artifact(spark, output_dir, kind)
        if not artifact:
            raise RuntimeError(
                f"There is no {kind} detector to score with, because its training failed"
            )
        detector = Detector.load(spark, artifact)
        scored = detector.score_vectors(
            detector.preprocessor.transform(test_flows, "row_id", "y")
        ).select(
            "row_id",
            lit(detector.version).alias("model_version"),
            "y",
            "prediction",
            "p_attack",
            confidence(col("p_attack")).alias("confidence"),
        )
        return write_table(
            scored, f"{output_dir}/predictions/model={kind}/run={run_id}"
        ).select(lit(kind).alias("model"), "*")

    predictions = union_all(map_concurrently(spark, score_detector, kinds))
    summary = predictions.groupBy("model").agg(
        count("*").alias("n_samples"), avg("prediction").alias("attack_rate")
    )
    write_json(summary, f"{output_dir}/prediction_summaries/run={run_id}")
    return predictions


def _build_monitoring_summary(
    detector: Detector,
    reference: DataFrame,
    flows: DataFrame,
    predictions: DataFrame,
    window: str,
) -> DataFrame:
    """Return one row per window with feature drift, prediction metrics and baseline metrics.

    The baseline is computed on the labelled ``reference``. ``predictions`` has ``y`` where ground truth is available.
    """
    prediction_stats = predictions.groupBy(window).agg(
        count("*").alias("n_scored"),
        avg("prediction").alias("attack_rate"),
        *confusion_counts("y", "prediction"),
    )
    drift = psi.feature_drift(flows, psi.fit_baseline(reference), [window])
    summary = drift_reports.summarise_drift(drift, [window]).join(
        prediction_stats.withColumns(binary_metrics()), window, "left"
    )
    baseline_metrics = evaluate(detector.score(spread(learnable(reference)), "y"))
    metric_cols = {
        "accuracy": when(col("n_cases") > 0, col("accuracy")),
        "weighted_f1": when(col("n_cases") > 0, col("weighted_f1")),
        "reference_attack_rate": lit(
            (baseline_metrics["tp"] + baseline_metrics["fp"])
            / baseline_metrics["n_cases"]
        ),
        "reference_accuracy": lit(baseline_metrics["accuracy"]),
        "reference_f1": lit(baseline_metrics["weighted_f1"]),
    }
    return materialize(
        summary.fillna(0, ["n_scored", "n_cases"]).withColumns(metric_cols)
    )


def monitor_live_detector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score live traffic, and report feature, prediction and performance drift for each day.

    The detector's predictions on its training flows are the baseline. Performance is measured
    only on flows with an analyst verdict. Verdicts are never used for training.
    """
    output_dir = job_dir(spark, out_dir)
    detector = saved_forest(spark, data_dir, output_dir, model_dir)
    flows = stage(read_daily_flows(spark, data_dir))
    scored = detector.score(flows.filter(has_usable_features()), "flow_id", "event_day")
    scored = scored.select("flow_id", "event_day", "p_attack", "prediction")
    predictions = write_table(
        scored.withColumn("model_version", lit(detector.version)),
        f"{output_dir}/live_predictions",
    )

    labelled = predictions.join(read_ground_truth(spark, data_dir), "flow_id", "left")
    summary = _build_monitoring_summary(
        detector, read_split(spark, data_dir, "train"), flows, labelled, "event_day"
    )
    write_daily_reports(
        summary, output_dir, utc_now(), **drift_reports.detector_sections()
    )
    return summary.select(
        "event_day",
        "n_scored",
        (col("n_current") - col("n_scored")).alias("n_rejected"),
        col("n_cases").alias("n_labelled"),
        col("overall_status").alias("feature_status"),
        *_detector_drift_columns(),
    )


def _detector_drift_columns() -> list[Column | str]:
    alert = drift_reports.rate_alert(col("reference_attack_rate"), col("attack_rate"))
    return [
        "reference_attack_rate",
        "attack_rate",
        alert.alias("rate_alert"),
        "reference_accuracy",
        "accuracy",
    ]


def drift_noise_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    windows: int = 5,
    max_noise: float = 0.1,
    growth: float = 4.0,
) -> DataFrame:
    """Inject measurement noise to test the drift monitor's sensitivity and the impact on detector performance.

    Window 0 is the reference and contains the unmodified usable test flows. In the last window, every flow gets
    Gaussian noise of ``max_noise`` times each feature's training range. Each earlier window divides both the noise
    level and the fraction of perturbed flows by ``growth``. The fraction is scaled because many features have low
    cardinality and would drift completely if any noise were applied to all flows. A drift report is written for
    every window.
    """
    if windows < 1 or growth <= 1:
        raise ValueError(
            "The drill needs at least one noisy window, and noise that grows"
        )
    output_dir = job_dir(spark, out_dir)
    detector = saved_forest(spark, data_dir, output_dir, model_dir)
    bounds = fit_bounds(read_usable_flows(spark, data_dir, "train"), NUMERIC)
    noisy_fraction = when(
        col("window_no") > 0, F.pow(growth, col("window_no") - windows)
    ).otherwise(0.0)
    noise_level = noisy_fraction * max_noise
    window_no = explode(sequence(lit(0), lit(windows)))
    test_flows = read_usable_flows(spark, data_dir, "test")
    row_noise_level = when(
        uniform(lit(SEED), "row_id") < noisy_fraction, noise_level
    ).otherwise(0.0)
    # Repartition first: if the test flows are in a single input split, one task would perturb and score every window.
    replicated = test_flows.repartition(
        get_shuffle_parallelism(spark), "row_id"
    ).withColumn("window_no", window_no)
    flows = stage(with_noise(replicated, bounds, row_noise_level, ["row_id"]))

    summary = _build_monitoring_summary(
        detector,
        test_flows,
        flows,
        detector.score(flows, "window_no", "y"),
        "window_no",
    )
    report_name = concat(lit("noise_"), "window_no")
    report = drift_reports.build_nested_report(
        report_name, utc_now(), **drift_reports.detector_sections()
    )
    write_drift_reports(summary, lit(f"{output_dir}/noise_drill"), report_name, report)
    noise_cols = noise_level.alias("noise_level"), noisy_fraction.alias("noisy_share")
    drift_cols = ("drift_share", "overall_status", "max_psi", "top_feature")
    return summary.select(
        "window_no", *noise_cols, *drift_cols, *_detector_drift_columns()
    )
