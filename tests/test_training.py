"""End-to-end tests for the feature, training and scoring jobs: counts and metrics, input validation and reuse."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pytest
from flowsift.detectors.detector import Detector, get_default_hyperparameters
from flowsift.functions.values import has_usable_features
from flowsift.operators.dedup import deduplicate_flows
from flowsift.plans import drift_sql, features, model_choice, scoring, sequences_sql
from flowsift.plans.shared_sql import FIRST_ARRIVALS, GROUND_TRUTH
from flowsift.schemas import FEATURES
from flowsift.sources.registry import read_registry
from flowsift.sources.tables import read_table
from flowsift.streaming.flows import stream_score_flows
from tests import building as make
from tests.comparing import accuracy, attack_f1, collect_rows, query_duckdb

# The accuracy and ROC AUC that each kind of detector must reach on the test flows.
MIN_METRIC_THRESHOLDS = {
    "random_forest": (0.82, 0.88),
    "boosted_trees": (0.82, 0.88),
    "svm": (0.70, 0.80),
    "autoencoder": (0.62, 0.70),
    "sequence": (0.60, 0.70),
}


@pytest.fixture(scope="module")
def model_dir(spark, small_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("forest"))
    Detector.fit(
        "random_forest", features.read_usable_flows(spark, small_dir, "train"), trees=20
    ).save(spark, path)
    return path


def test_prepared_features_do_not_depend_on_test_rows(spark, tables, small_dir):
    rows = features.prepare_features(spark, small_dir).collect()
    counts = Counter((row.subset, row.y) for row in rows)
    for y in (0, 1):
        assert counts["validation", y] == math.floor(
            0.2 * (counts["train", y] + counts["validation", y]) + 0.5
        )
    assert {(len(row.feature_names), len(row.features)) for row in rows} == {(25, 25)}
    assert all(
        0 <= min(row.features) and max(row.features) <= 1
        for row in rows
        if row.subset == "train"
    )

    train = [
        row
        for row in make.read_rows(small_dir, "labelled_flows")
        if row["split"] == "train"
    ]
    new_dir = tables(
        labelled_flows=[
            make.labelled_flow(-1, split="test", src_bytes=1e18, service="new"),
            *train[::-1],
        ]
    )
    rerun_rows = (
        features.prepare_features(spark, new_dir).filter("subset != 'test'").collect()
    )
    assert sorted(rerun_rows) == sorted(row for row in rows if row.subset != "test")


def test_importance_selects_predictive_features(spark, tables):
    flows = [
        make.labelled_flow(
            n, "smurf" if n % 2 else "normal", flag="S0" if n % 2 else "SF"
        )
        for n in range(100)
    ]
    rows = features.select_features_importance(
        spark, tables(labelled_flows=flows)
    ).collect()
    assert {row.feature for row in rows if row.importance > 0} == {"flag_S0", "flag_SF"}
    assert [(row.new_slot, row.slot) for row in rows if row.selected] == list(
        enumerate([*range(23), 40, 41])
    )


def test_forest_on_saved_feature_selection_meets_f1_threshold(
    spark, medium_dir, tmp_path
):
    features.select_features_importance(spark, medium_dir, str(tmp_path))
    names = [
        row.feature
        for row in spark.read.csv(
            f"{tmp_path}/selected_features", header=True
        ).collect()
    ]
    train_df, test_df = (
        features.read_usable_flows(spark, medium_dir, split)
        for split in ("train", "test")
    )
    preproc = features.Preprocessor.fit(train_df).narrowed_to(names)
    assert preproc.names == names and len(names) == 25
    detector = Detector.fit_vectors(
        "random_forest", preproc, preproc.transform(train_df, "row_id", "y"), trees=40
    )
    assert attack_f1(collect_rows(detector.score(test_df, "y"))) >= 0.83


def test_only_training_subset_is_balanced(spark, medium_dir, tmp_path):
    summary_df = features.prepare_balanced_features(
        spark, medium_dir, str(tmp_path), step=200
    )
    stats = {(row.subset, row.y): row for row in summary_df.collect()}
    assert (
        len(
            {
                stats["train", y].n_original + stats["train", y].n_synthetic
                for y in (0, 1)
            }
        )
        == 1
    )
    assert stats["holdout", 0].n_synthetic == stats["holdout", 1].n_synthetic == 0
    assert stats["train", 0].cv_f1 >= 0.90
    df = spark.read.parquet(f"{tmp_path}/balanced_features/vectors")
    assert (
        df.select("row_id", "family_code", "subset").distinct().count()
        == df.filter("NOT synthetic").count()
    )


def test_cross_validation_uses_same_folds_for_all_models(spark, medium_dir):
    rows = model_choice.cross_validate_detectors(spark, medium_dir).collect()
    forest, boosted = (
        sorted(row for row in rows if row.model == kind)
        for kind in model_choice.TREE_MODELS
    )
    assert [row[1:4] for row in forest] == [row[1:4] for row in boosted]
    assert (
        sum(row.n_rows for row in forest)
        == features.read_usable_flows(spark, medium_dir, "train").count()
    )
    for folds in (forest, boosted):
        assert folds[0].accuracy_std == pytest.approx(
            np.std([row.accuracy for row in folds])
        )
        assert (
            len(folds) == 10 and min(folds[0].accuracy_mean, folds[0].f1_mean) >= 0.90
        )


def test_search_grid_includes_default_hyperparameters():
    for kind, grid in model_choice.SEARCH_GRID.items():
        assert all(
            get_default_hyperparameters(kind)[name] in values
            for name, values in grid.items()
        )


def test_tuning_selects_best_hyperparameters(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        model_choice,
        "SEARCH_GRID",
        {"random_forest": {"trees": (10,), "depth": (0, 6)}},
    )
    best_rows = (
        model_choice.tune_detectors(spark, small_dir, folds=2)
        .filter("is_best")
        .collect()
    )
    assert [row.settings for row in best_rows] == ["trees=10, depth=6"]


def test_both_tree_detectors_report_top_features(spark, small_dir):
    rows = model_choice.feature_importance_top(spark, small_dir).collect()
    feature_counts = Counter(row.feature for row in rows)
    assert len(rows) == 30 and "num_outbound_cmds" not in feature_counts
    assert all(row.in_both == (feature_counts[row.feature] == 2) for row in rows)


def test_scores_do_not_depend_on_json_key_order_or_number_format(
    spark, tables, model_dir, tmp_path
):
    reformatted = json.dumps(
        {"record": dict(reversed(make.features(src_bytes="2.5e2").items()))}
    )
    bodies = [
        make.body(src_bytes=250),
        reformatted,
        make.body(service="unseen"),
        make.body(service=None),
        "{}",
    ]
    data_dir = tables(
        replay_messages=[make.message(n, body) for n, body in enumerate(bodies)] * 2
    )
    rows = sorted(
        scoring.score_raw_records(
            spark, data_dir, str(tmp_path), model_dir=model_dir
        ).collect()
    )
    assert [row.accepted for row in rows] == [True, True, True, True, False]
    assert rows[0][1:] == rows[1][1:] and rows[4][2:] == (None,) * 4
    assert [
        row[:2] for row in spark.read.parquet(f"{tmp_path}/rejected_records").collect()
    ] == [(4, "no_record")]


def test_host_sequence_scores_match_scoring_flows_in_event_order(
    spark, small_dir, awkward_dir, tmp_path
):
    detector = Detector.fit(
        "sequence", features.read_usable_flows(spark, small_dir, "train"), epochs=2
    )
    detector.save(spark, str(tmp_path))
    scored_rows = scoring.score_host_sequences(
        spark, awkward_dir, model_dir=str(tmp_path)
    ).collect()
    windows = query_duckdb(awkward_dir, sequences_sql.HOST_SEQUENCE_WINDOWS)

    flows_by_id = {
        row["flow_id"]: row
        for row in query_duckdb(awkward_dir, f"WITH {FIRST_ARRIVALS} FROM arrivals")
    }
    ordered_flows = [
        flows_by_id[flow_id] for window in windows for flow_id in window["flow_ids"]
    ]
    df = spark.createDataFrame(
        [
            {"row_id": n} | {f: row[f] for f in FEATURES}
            for n, row in enumerate(ordered_flows)
        ]
    )
    p_attack = dict(
        detector.score(df, "row_id").select("window_no", "p_attack").collect()
    )
    assert windows and {
        (row.host_id, row.window_no, row.last_flow_id): row.p_attack
        for row in scored_rows
    } == {
        (window["host_id"], window["window_no"], window["flow_ids"][-1]): pytest.approx(
            p_attack[n]
        )
        for n, window in enumerate(windows)
    }


def test_host_sequence_scoring_requires_sequence_detector(spark, small_dir, model_dir):
    with pytest.raises(ValueError, match="cannot score sequences"):
        scoring.score_host_sequences(spark, small_dir, model_dir=model_dir)


def test_stream_scores_equal_batch_scores(spark, awkward_dir, model_dir):
    stream_rows = stream_score_flows(spark, awkward_dir, model_dir=model_dir).collect()
    flows_df = deduplicate_flows(read_table(spark, awkward_dir, "live_flows"))
    batch_df = Detector.load(spark, model_dir).score(
        flows_df.filter(has_usable_features()), "record_id"
    )
    assert len(stream_rows) == flows_df.count()
    batch_scores = dict(batch_df.select("record_id", "p_attack").collect())
    assert {
        row.record_id: row.p_attack for row in stream_rows if row.accepted
    } == batch_scores
    assert all(
        (row.decision == "alert") == (row.p_attack >= 0.75)
        for row in stream_rows
        if row.accepted
    )


def test_monitor_reports_performance_only_for_days_with_labels(
    spark, awkward_dir, model_dir, tmp_path
):
    days = scoring.monitor_live_detector(
        spark, awkward_dir, str(tmp_path), model_dir=model_dir
    ).collect()
    drift_by_day = {
        row["event_day"]: row
        for row in query_duckdb(awkward_dir, drift_sql.DRIFT_DAILY_REPORTS)
    }
    assert len(days) == len(drift_by_day) and any(day.n_scored == 0 for day in days)
    for day in days:
        assert day.n_scored + day.n_rejected == drift_by_day[day.event_day]["n_flows"]
        assert day.feature_status == drift_by_day[day.event_day]["overall_status"]
        assert (day.rate_alert is None) == (day.n_scored == 0)
        (report_path,) = tmp_path.glob(
            f"daily_drift/day={day.event_day}/drift_report_*.json"
        )
        assert ("performance_drift" in json.loads(report_path.read_text())) == (
            day.n_labelled > 0
        )
        assert (day.accuracy is None) == (day.n_labelled == 0)


def test_drift_increases_with_noise_level(spark, medium_dir, model_dir):
    windows = sorted(
        scoring.drift_noise_drill(spark, medium_dir, model_dir=model_dir).collect()
    )
    assert [window.noise_level for window in windows] == [
        0,
        *(0.1 / 4**step for step in (4, 3, 2, 1, 0)),
    ]
    drift_shares = [window.drift_share for window in windows]
    assert drift_shares == sorted(drift_shares) and len(set(drift_shares)) >= 3
    assert 0 == windows[0].max_psi < windows[-2].max_psi < windows[-1].max_psi
    assert (
        windows[0].overall_status
        == windows[1].overall_status
        == "STABLE"
        != windows[-1].overall_status
    )
    assert windows[-1].accuracy < windows[0].accuracy
