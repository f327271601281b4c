"""Jobs that measure feature, prediction and performance drift against the training data and holdout metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    to_date,
)

from flowsift.functions.decisions import (
    ACCURACY_TOLERANCE,
    MAX_PSI,
    PSI_CRITICAL,
    PSI_WARNING,
    feature_status,
)
from flowsift.functions.values import (
    finite_or_null,
    timestamp_ntz_literal,
    safe_divide,
    utc_now,
)
from flowsift.operators import psi
from flowsift.operators.drift_reports import (
    collect_by_psi_desc,
    build_nested_report,
    rate_alert,
    rate_change,
    summarise_drift,
)
from flowsift.operators.evaluation import compute_metrics, compute_holdout_metrics
from flowsift.operators.ordering import exact_percentiles, with_row_numbers
from flowsift.operators.partitioning import union_all
from flowsift.plans.features import build_feature_store
from flowsift.plans.inputs import (
    read_daily_flows,
    read_labelled_predictions,
    read_live_flows,
    read_predictions,
    read_split,
)
from flowsift.schemas import DATASET_VERSION, NSL, NUMERIC, SEED
from flowsift.sources import reports
from flowsift.sources.feature_store import FeatureStore
from flowsift.sources.tables import read_table, stage, write_json, write_table
from flowsift.storage import exists, job_dir, materialize

__all__ = [
    "drift_reference_bins",
    "drift_report_test_set",
    "drift_daily_reports",
    "feature_drift_smoothed",
    "feature_drift_approx",
    "model_feature_drift",
    "drift_alarm_drill",
    "calibrate_psi_thresholds",
    "prediction_drift",
    "performance_drift",
]

CALIBRATION_WINDOWS = (100, 1000, 5000)


def _with_dataset_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"dataset_id": lit(NSL.dataset_id), "dataset_version": lit(DATASET_VERSION)}
    )


def drift_reference_bins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the drift baseline (exact decile bins for each training feature) and save it for downstream jobs."""
    baseline_df = _with_dataset_metadata(
        psi.fit_baseline(read_split(spark, data_dir, "train"))
    )
    saved_df = write_table(baseline_df, f"{job_dir(spark, out_dir)}/drift_baseline")
    bins_df = saved_df.select(
        "*",
        posexplode(psi.bin_proportions("reference_counts")).alias("bin_no", "share"),
    )
    return bins_df.select(
        "feature",
        "bin_no",
        get("edges", "bin_no").alias("lower_edge"),
        get("edges", col("bin_no") + 1).alias("upper_edge"),
        get("reference_counts", "bin_no").alias("n_values"),
        "share",
    )


def drift_report_test_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write JSON and CSV reports of each feature's PSI between the test and training splits."""
    output_root = job_dir(spark, out_dir)
    run_time = utc_now()
    baseline_df = psi.fit_baseline(read_split(spark, data_dir, "train"))
    summary_df = materialize(
        summarise_drift(
            psi.feature_drift(read_split(spark, data_dir, "test"), baseline_df)
        )
    )
    report = build_nested_report(lit("test"), run_time)
    report_name = concat_ws("_", report["window"], report["timestamp"])
    reports.write_drift_reports(
        summary_df, lit(f"{output_root}/drift_reports"), report_name, report
    )

    features_df = summary_df.select(
        "*", posexplode("features").alias("position", "entry")
    )
    summary_cols = (
        "n_reference",
        "n_current",
        "n_drifted",
        "drift_share",
        "overall_status",
    )
    return features_df.select(
        "entry.*", (col("position") + 1).alias("place"), *summary_cols
    )


def drift_daily_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Compare each day of live traffic, or a single ``day``, with the training data.

    Each day gets a folder with its report and a MaxPSI metric point for the alarm; rerunning a day overwrites
    only that day's output. The summary covers all stored days. Set ``baseline_dir`` to load a saved baseline
    instead of fitting one.
    """
    output_root = job_dir(spark, out_dir)
    run_time = utc_now()
    if baseline_dir:
        baseline_df = spark.read.parquet(baseline_dir)
    else:
        baseline_df = psi.fit_baseline(read_split(spark, data_dir, "train"))
    flows_df = read_daily_flows(spark, data_dir, day)
    daily_df = materialize(
        summarise_drift(
            psi.feature_drift(flows_df, baseline_df, ["event_day"]), ["event_day"]
        )
    )

    reports.write_daily_reports(daily_df, output_root, run_time)
    if exists(spark, f"{output_root}/daily_drift"):
        reports_df = reports.parse_reports(
            reports.read_report_folders(spark, f"{output_root}/daily_drift")
        )
        summary_df = reports_df.select(
            "report.window", "report.feature_drift.*"
        ).select(
            "window",
            "overall_status",
            "drift_share",
            col("top_drifted")[0]["feature"].alias("top_feature"),
        )
        write_json(summary_df.orderBy("window"), f"{output_root}/drift_summary")

    summary_cols = (
        "n_drifted",
        "drift_share",
        "overall_status",
        "max_psi",
        "top_feature",
    )
    return daily_df.select(
        "event_day", col("n_current").alias("n_flows"), *summary_cols
    )


def feature_drift_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily smoothed PSI per feature, which also covers rare flags and values outside the training range."""
    baseline_df = psi.fit_baseline(read_split(spark, data_dir, "train"), smoothed=True)
    drift_df = psi.smoothed_drift(
        read_daily_flows(spark, data_dir), baseline_df, ["event_day"]
    )
    return drift_df.select(
        "event_day",
        "feature",
        "n_values",
        "psi",
        (col("psi") > PSI_CRITICAL).alias("critical"),
    )


def feature_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI over all live traffic using approximate training deciles, for when exact ones are too expensive."""
    baseline_df = psi.fit_approximate_baseline(read_split(spark, data_dir, "train"))
    drift_df = psi.feature_drift(read_live_flows(spark, data_dir), baseline_df)
    count_cols = col("reference_values").alias("n_reference"), col("n_values").alias(
        "n_current"
    )
    return drift_df.select("feature", *count_cols, "deciles", "psi", "status")


def model_feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute smoothed PSI for the 25 selected model inputs, comparing the validation and test subsets with train.

    This reports only drift that can affect a detector, and covers protocols, services and flags through
    their one-hot encodings. Features already saved in ``out_dir`` by ``prepare_features`` are reused.
    """
    output_root = job_dir(spark, out_dir)
    features_dir = f"{output_root}/features"
    store = FeatureStore.load(spark, features_dir) or build_feature_store(
        spark, data_dir, features_dir, "stratified"
    )
    baseline_df = psi.fit_baseline(
        store.subset("train"),
        smoothed=True,
        vector="features",
        names=store.preprocessor.names,
    )
    counts_df = psi.count_bins(
        store.rows.filter(col("subset") != "train"),
        baseline_df,
        ["subset"],
        vector="features",
    )
    drift_df = psi.smoothed_psi(counts_df, baseline_df).withColumn(
        "status", feature_status(col("psi"))
    )
    return write_table(
        drift_df.select("subset", "feature", "n_values", "psi", "status"),
        f"{output_root}/model_feature_drift",
    )


def drift_alarm_drill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the drift alarm on three windows, using the training flows with an even ``row_id`` as the reference.

    The remaining training flows should not trigger the alarm. The same flows with every duration shifted by
    the full training range must trigger it. The test split provides real drift for comparison.
    """
    output_root = job_dir(spark, out_dir)
    run_time = utc_now()
    train_df = read_split(spark, data_dir, "train")
    is_reference = col("row_id") % 2 == 0
    baseline_df = psi.fit_baseline(train_df.filter(is_reference), smoothed=True)
    duration = finite_or_null("duration")
    shift = train_df.agg(F.max(duration) - F.min(duration)).first()[0] or 1.0
    windows = {
        "stable": train_df.filter(~is_reference),
        "synthetic_shift": train_df.filter(~is_reference).withColumn(
            "duration", col("duration") + shift
        ),
        "official_test": read_split(spark, data_dir, "test"),
    }
    counts_df = union_all(
        psi.count_bins(df, baseline_df).withColumn("window_name", lit(name))
        for name, df in windows.items()
    )

    n_critical = count_if(col("psi") > PSI_CRITICAL)
    summary_df = (
        psi.smoothed_psi(counts_df, baseline_df)
        .groupBy("window_name")
        .agg(
            F.max("reference_rows").alias("reference_rows"),
            F.max("n_rows").alias("current_rows"),
            F.max("psi").alias("max_psi"),
            n_critical.cast("int").alias("critical_count"),
            (n_critical / count("*")).alias("critical_share"),
            (col("window_name") == "synthetic_shift").alias("synthetic"),
            (n_critical > 0).alias("alarm"),
            collect_by_psi_desc("feature", "psi").alias("features"),
        )
    )
    summary_df = materialize(summary_df)
    write_json(
        _with_dataset_metadata(summary_df).withColumn("threshold", lit(PSI_CRITICAL)),
        f"{output_root}/drill",
        ["window_name"],
    )
    reports.publish_max_psi(
        summary_df,
        output_root,
        col("window_name"),
        timestamp_ntz_literal(run_time),
        run_time,
    )
    return summary_df.drop("features")


def calibrate_psi_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the PSI caused by sampling noise at each window size, and the resulting false alarm rate.

    The training flows are ordered randomly by a hash. One half is the reference; the other is split into windows.
    """
    sort_key = sha2(concat(lit(f"{SEED}|"), col("row_id").cast("string")), 256)
    flows_df = read_split(spark, data_dir, "train").select(
        sort_key.alias("draw"), *NUMERIC
    )
    flows_df = stage(
        with_row_numbers(
            flows_df, [], ["draw"], "row_no", start=-(flows_df.count() // 2)
        ).drop("draw")
    )
    baseline_df = psi.fit_baseline(flows_df.filter("row_no < 0"), smoothed=True)

    exploded_df = flows_df.filter("row_no >= 0").withColumn(
        "window_size", explode(lit(list(CALIBRATION_WINDOWS)))
    )
    window_cols = ["window_size", "window_no"]
    drift_df = psi.smoothed_drift(
        exploded_df.withColumn("window_no", expr("row_no DIV window_size")),
        baseline_df,
        window_cols,
    )
    drift_df = materialize(
        drift_df.filter(col("n_rows") == col("window_size")).select(
            *window_cols, "feature", "psi"
        )
    )
    max_psi_df = drift_df.groupBy(*window_cols).agg(
        lit(MAX_PSI).alias("feature"), F.max("psi").alias("psi")
    )

    keys = ["window_size", "feature"]
    counts_df = materialize(
        drift_df.union(max_psi_df)
        .groupBy(*keys, col("psi").alias("value"))
        .agg(count("*").alias("n"))
    )
    thresholds = {"warning_share": PSI_WARNING, "critical_share": PSI_CRITICAL}
    rate_aggs = (
        F.sum(col("n") * (col("value") > threshold).cast("int")) / F.sum("n")
        for threshold in thresholds.values()
    )
    alarm_rates_df = (
        counts_df.groupBy(*keys)
        .agg(F.sum("n"), *rate_aggs)
        .toDF(*keys, "n_windows", *thresholds)
    )
    median, p95 = (col("percentiles")[index] for index in (0, 1))
    summary_df = alarm_rates_df.join(exact_percentiles(counts_df, keys, [50, 95]), keys)
    return summary_df.select(
        *keys,
        "n_windows",
        median.alias("psi_median"),
        p95.alias("psi_p95"),
        *thresholds,
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a model's daily attack rate differs from its holdout rate by more than ten percentage points."""
    holdout_df = compute_holdout_metrics(read_table(spark, data_dir, "holdout_scores"))
    reference_df = holdout_df.select(
        "model",
        safe_divide(col("tp") + col("fp"), "n_cases").alias("reference_attack_rate"),
    )
    daily_df = (
        read_predictions(spark, data_dir, "model", "scored_at", "prediction")
        .groupBy("model", to_date("scored_at").alias("scored_day"))
        .agg(
            count("*").alias("n_predictions"),
            count_if(col("prediction") > 0).alias("n_flagged"),
        )
    )
    reference_rate = col("reference_attack_rate")
    attack_rate = safe_divide("n_flagged", "n_predictions")
    return daily_df.join(reference_df, "model", "left").select(
        "model",
        "scored_day",
        "n_predictions",
        reference_rate,
        attack_rate.alias("attack_rate"),
        safe_divide(col("n_predictions") - col("n_flagged"), "n_predictions").alias(
            "normal_rate"
        ),
        rate_change(reference_rate, attack_rate).alias("delta_attack_rate"),
        coalesce(rate_alert(reference_rate, attack_rate), lit(False)).alias("alert"),
    )


def performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's daily accuracy and weighted F1 on labelled flows with its holdout metrics."""
    reference_df = compute_holdout_metrics(
        read_table(spark, data_dir, "holdout_scores")
    ).select(
        "model",
        col("accuracy").alias("reference_accuracy"),
        col("weighted_f1").alias("reference_f1"),
    )
    labelled_df = read_labelled_predictions(
        spark, data_dir, "model", "scored_at", "prediction"
    )
    daily_df = compute_metrics(
        labelled_df.withColumn("scored_day", to_date("scored_at")),
        ["model", "scored_day"],
    )
    accuracy_delta = rate_change(col("reference_accuracy"), col("accuracy"))
    return daily_df.join(reference_df, "model", "left").select(
        "model",
        "scored_day",
        col("n_cases").alias("n_labelled"),
        "accuracy",
        "weighted_f1",
        "reference_accuracy",
        "reference_f1",
        accuracy_delta.alias("accuracy_delta"),
        rate_change(col("reference_f1"), col("weighted_f1")).alias("f1_delta"),
        coalesce(accuracy_delta < -ACCURACY_TOLERANCE, lit(False)).alias("degraded"),
    )
