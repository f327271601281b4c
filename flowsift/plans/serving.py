"""Jobs on served predictions: responses, risk scores, alerts and evaluation against analyst verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    stddev_pop,
    struct,
    to_date,
    transform,
    when,
)

from flowsift.functions.decisions import (
    ALERT_RISK_THRESHOLD,
    access_decision,
    confidence,
    risk_score,
)
from flowsift.functions.labels import binary_label
from flowsift.functions.metrics import CONFUSION_COLUMNS
from flowsift.functions.values import clip, finite_or_null, is_finite, safe_divide
from flowsift.operators.evaluation import estimate_auc, compute_metrics
from flowsift.operators.labels import (
    get_latest_verdicts,
    with_attack_family,
    with_ground_truth,
)
from flowsift.operators.sequences import build_tumbling_windows
from flowsift.plans.inputs import (
    read_labelled_predictions,
    read_live_flows,
    read_predictions,
    read_taxonomy,
)
from flowsift.sources.tables import read_table, stage, write_table
from flowsift.storage import job_dir

__all__ = [
    "batch_score_responses",
    "batch_score_pages",
    "risk_decisions",
    "risk_detection_rates",
    "ensemble_host_alerts",
    "join_late_labels",
    "metrics_by_family",
    "roc_auc_approx",
]

ENSEMBLE = ("lstm", "random_forest", "boosted_trees")


def _response_columns(predictions: Column) -> list[Column]:
    """Build the response columns from an ordered array of predictions."""
    p_attacks = transform(
        predictions["p_attack"], lambda p: clip(finite_or_null(p), 0.0, 1.0)
    )
    flagged = F.filter(predictions["prediction"], lambda prediction: prediction > 0)
    return [
        size(predictions).cast("bigint").alias("n_samples"),
        (size(flagged) / size(predictions)).alias("attack_rate"),
        predictions["flow_id"].alias("flow_ids"),
        predictions["prediction"].alias("predictions"),
        p_attacks.alias("p_attacks"),
        transform(p_attacks, confidence).alias("confidences"),
    ]


def batch_score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one response per request and model, with predictions, probabilities, confidences and attack rate.

    A response is a single row, so it must fit in one task's memory. ``batch_score_pages`` has no such limit.
    """
    predictions = read_predictions(
        spark, data_dir, "request_id", "model", "flow_id", "prediction", "p_attack"
    )
    record = struct("prediction_id", "flow_id", "prediction", "p_attack")
    requests = predictions.groupBy("request_id", "model").agg(
        sort_array(collect_list(record)).alias("answers")
    )
    return requests.select("request_id", "model", *_response_columns(col("answers")))


def batch_score_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 500
) -> DataFrame:
    """Build paginated responses to support requests of any size."""
    predictions = read_predictions(
        spark, data_dir, "request_id", "model", "flow_id", "prediction", "p_attack"
    )
    pages = build_tumbling_windows(
        stage(predictions), ["request_id", "model"], ["prediction_id"], page_size
    )
    return pages.select(
        "request_id",
        "model",
        col("window_no").alias("page_no"),
        *_response_columns(col("steps")),
    )


def risk_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each served attack probability to a risk score from 0 to 100 and an alert or allow decision."""
    predictions = read_predictions(spark, data_dir, "flow_id", "model", "p_attack")
    risk_scores = predictions.withColumn("risk", risk_score(col("p_attack"))).drop(
        "p_attack"
    )
    return risk_scores.withColumn("decision", access_decision(col("risk")))


def risk_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's risk score statistics and alert rate for confirmed attacks and normal flows."""
    labelled = read_labelled_predictions(spark, data_dir, "model", "p_attack").filter(
        is_finite("p_attack")
    )
    labelled = labelled.withColumns(
        {"truth": binary_label(col("y") == 1), "risk": risk_score(col("p_attack"))}
    )
    n_alerts = count_if(col("risk") >= ALERT_RISK_THRESHOLD)
    return labelled.groupBy("model", "truth").agg(
        F.count("*").alias("n_predictions"),
        n_alerts.alias("n_alerts"),
        (100 * n_alerts / F.count("*")).alias("alert_pct"),
        avg("risk").alias("risk_mean"),
        stddev_pop("risk").alias("risk_std"),
    )


def ensemble_host_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average three detectors' latest scores into a risk score per flow, and aggregate alerts by host and day."""
    predictions = read_table(spark, data_dir, "prediction_log").filter(
        col("model").isin(*ENSEMBLE) & is_finite("p_attack")
    )
    recency_key = struct("scored_at", "prediction_id")
    latest_scores = (
        max_by("p_attack", when(col("model") == model, recency_key))
        for model in ENSEMBLE
    )
    scored = predictions.groupBy("flow_id").agg(
        array_compact(array(*latest_scores)).alias("scores")
    )
    mean_score = aggregate("scores", lit(0.0), lambda acc, score: acc + score) / size(
        "scores"
    )
    risk_scores = scored.select(
        "flow_id", F.round(clip(100 * mean_score, 0.0, 100.0), 9).alias("risk")
    )

    flows = read_live_flows(spark, data_dir).dropna(subset=["host_id", "event_time"])
    risk_desc_key = when(isnotnull("risk"), struct(-col("risk"), "flow_id"))
    return (
        flows.join(risk_scores, "flow_id", "left")
        .groupBy("host_id", to_date("event_time").alias("event_day"))
        .agg(
            F.count("*").alias("n_flows"),
            F.count("risk").alias("n_scored"),
            count_if(col("risk") >= ALERT_RISK_THRESHOLD).alias("n_alerts"),
            F.max("risk").alias("max_risk"),
            min_by("flow_id", risk_desc_key).alias("top_flow_id"),
        )
    )


def join_late_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every prediction with its flow's latest verdict, and evaluate each model version on the labelled rows."""
    columns = ("model", "model_version", "scored_at", "prediction", "p_attack")
    predictions = read_labelled_predictions(spark, data_dir, *columns, how="left")
    stored = write_table(predictions, f"{job_dir(spark, out_dir)}/judged_predictions")
    return compute_metrics(stored, ["model", "model_version"]).select(
        "model",
        "model_version",
        col("n_rows").alias("n_predictions"),
        col("n_cases").alias("n_labelled"),
        safe_divide("n_cases", "n_rows").alias("coverage"),
        *CONFUSION_COLUMNS,
        *(
            when(col("n_cases") > 0, col(name)).alias(name)
            for name in ("attack_recall", "fpr", "f1")
        ),
    )


def metrics_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection metrics per deployed model and attack family, using verdicts as ground truth.

    Each family's F1 is computed against normal traffic only.
    """
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "verdicts"))
    families = with_attack_family(verdicts, read_taxonomy(spark, data_dir)).select(
        "flow_id", "attack_family"
    )
    counts = (
        with_ground_truth(
            read_predictions(spark, data_dir, "flow_id", "model", "prediction"),
            families,
        )
        .groupBy("model", "attack_family")
        .agg(
            F.count("*").alias("n_predictions"),
            count_if(col("prediction") > 0).alias("n_flagged"),
        )
    )
    is_normal = col("attack_family") == "Normal"
    n_predictions = col("n_predictions")
    n_flagged = col("n_flagged")
    n_normal, false_positives = (
        F.sum(when(is_normal, count).otherwise(0)).over(Window.partitionBy("model"))
        for count in (n_predictions, n_flagged)
    )
    return counts.withColumns(
        {
            "family_recall": when(~is_normal, n_flagged / n_predictions),
            "f1": when(
                ~is_normal,
                2 * n_flagged / (n_flagged + n_predictions + false_positives),
            ),
            "fpr": safe_divide(false_positives, n_normal),
        }
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's ROC AUC over all its labelled predictions, to within 0.0022."""
    labelled = read_labelled_predictions(
        spark, data_dir, "model", "model_version", "p_attack"
    )
    return estimate_auc(labelled, ["model", "model_version"], "y")
